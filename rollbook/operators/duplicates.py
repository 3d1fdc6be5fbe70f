"""Detect, number and remove duplicate rows. All comparisons are null-safe.

Groups are partially aggregated before the shuffle, so each task emits a single record even for a
row with a billion duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, greatest, least, lit, sequence, struct

from rollbook.functions.numbers import total
from rollbook.operators.frames import ColumnNames, as_list, get_other_columns
from rollbook.operators.ranking import with_preceding_sum
from rollbook.operators.sieves import Sieve
from rollbook.session import get_shuffle_partitions

# Maximum number of duplicate rows to explode from a single record.
COPIES_PER_CHUNK = 50_000


def count_identical_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return df.groupBy(*df.columns).agg(count("*").alias(name))


def duplicate_composite_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated composite keys with their ``duplicate_count``."""
    return count_identical_rows(df.select(*keys), "duplicate_count").filter(
        F.col("duplicate_count") > 1
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated key values with their ``duplicate_count``. Empty for a candidate key."""
    return duplicate_composite_keys(df, [key])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return fully duplicated rows with their ``duplicate_count``."""
    return duplicate_composite_keys(df, df.columns)


def count_duplicate_rows(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return a single ``surplus_rows`` count of the rows beyond the first in each group."""
    counts_df = count_identical_rows(df.select(*as_list(cols)))
    return counts_df.agg(total(F.col("copies") - 1).alias("surplus_rows"))


def _group_for_sort_aggregate(df: DataFrame, keys: ColumnNames) -> GroupedData:
    """Group by the keys with a leading hash, to speed up sort-based min/max over structs.

    Spark's sort is only fast when the eight-byte sort prefixes differ, and tagged IDs all share
    the same prefix.
    """
    return df.groupBy(F.hash(*as_list(keys)).alias("_hash"), *as_list(keys))


def deduplicate(
    df: DataFrame,
    cols: ColumnNames,
    order: Sequence[Column | str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row that ranks highest by ``order`` in each group. Nulls rank lowest.

    The remaining columns break ties, so the result is independent of input order. If set,
    ``count_as`` names an extra column containing the group size.
    """
    rank_cols = (
        (F.col(expr) if isinstance(expr, str) else expr).alias(f"_rank_{index}")
        for index, expr in enumerate(order)
    )
    value_cols = get_other_columns(df, cols)
    grouped_df = _group_for_sort_aggregate(df, cols).agg(
        F.max(struct(*rank_cols, *value_cols)).alias("_winner"),
        count("*").alias("_rows"),
    )
    output_cols = [
        F.col("_winner")[col].alias(col) if col in value_cols else col
        for col in df.columns
    ]
    return grouped_df.select(
        *output_cols, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def deduplicate_consistent_keys(
    df: DataFrame,
    keys: ColumnNames,
    count_as: str = "copies",
    repeats: Sieve | None = None,
) -> DataFrame:
    """Return one row per key with its row count, dropping keys that have conflicting rows.

    ``repeats`` is an optional Bloom filter of duplicate keys. Non-matching rows skip the shuffle.
    """
    if repeats:
        unique_df = repeats.others(df).withColumn(count_as, lit(1))
        return deduplicate_consistent_keys(
            repeats.suspects(df), keys, count_as
        ).unionByName(unique_df)
    values = struct(*get_other_columns(df, keys))
    grouped_df = _group_for_sort_aggregate(df, keys).agg(
        F.min(values).alias("_least"),
        F.max(values).alias("_greatest"),
        count("*").alias(count_as),
    )
    consistent_df = grouped_df.filter(F.col("_least") == F.col("_greatest"))
    return consistent_df.select(*as_list(keys), "_least.*", count_as)


def number_duplicates(
    df: DataFrame, cols: ColumnNames, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Add a 1-based ``row_num`` within each ``cols`` group, and a ``copies`` count.

    ``copies`` is the number of rows identical in every column. Each group is sorted by ``order``
    and then by the remaining columns.
    """
    return _assign_row_numbers(df, as_list(cols), order, first=1)


def surplus_rows(
    df: DataFrame, cols: ColumnNames, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the output of :func:`number_duplicates` without the first row of each group."""
    return _assign_row_numbers(df, as_list(cols), order, first=2)


def _assign_row_numbers(
    df: DataFrame, keys: list[str], order: Sequence[Column | str], first: int
) -> DataFrame:
    """Aggregate identical rows, assign each a row number range, and explode the ranges."""
    counts_df = count_identical_rows(df)
    value_cols = get_other_columns(df, keys)
    if value_cols:
        counts_df = with_preceding_sum(
            counts_df, keys, [*order, *value_cols], "copies", "_before"
        )
    else:
        counts_df = counts_df.withColumn("_before", lit(0).cast("bigint"))
    ranges_df = counts_df.withColumns(
        {
            "_from": greatest(F.col("_before") + 1, lit(first)),
            "_to": F.col("_before") + F.col("copies"),
        }
    ).filter(F.col("_from") <= F.col("_to"))

    fits_in_chunk = F.col("copies") <= COPIES_PER_CHUNK
    chunks_df = (
        ranges_df.filter(~fits_in_chunk)
        .withColumn("_from", explode(sequence("_from", "_to", lit(COPIES_PER_CHUNK))))
        .withColumn("_to", least("_to", F.col("_from") + (COPIES_PER_CHUNK - 1)))
        .repartition(get_shuffle_partitions(df.sparkSession), "_from", *keys)
    )
    row_num = explode(sequence("_from", "_to")).alias("row_num")
    return (
        ranges_df.filter(fits_in_chunk)
        .unionByName(chunks_df)
        .select(*df.columns, row_num, "copies")
    )
