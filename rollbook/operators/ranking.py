"""Exact order statistics and sampling without sorting a whole group in one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.functions.dates import time_bucket
from rollbook.operators.frames import ColumnNames, as_list
from rollbook.operators.joins import join_lookup
from rollbook.sources.folders import materialize

SKETCH_ACCURACY = 10_000


def histogram(df: DataFrame, group_cols: ColumnNames, value_col: str) -> DataFrame:
    """Count ``rows`` per group and value, with inclusive cumulative ``rows_up_to`` and ``group_rows``.

    One task handles a group's distinct values, so keep cardinality low: days, hours or buckets.
    """
    group_window = Window.partitionBy(*as_list(group_cols))
    counts_df = df.groupBy(*as_list(group_cols), value_col).agg(
        count("*").alias("rows")
    )
    return counts_df.withColumns(
        {
            "rows_up_to": F.sum("rows").over(group_window.orderBy(value_col)),
            "group_rows": F.sum("rows").over(group_window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Build an aggregate for the nearest-rank percentile of a :func:`histogram`."""
    return F.min(
        when(col("rows_up_to") * 100 >= col("group_rows") * percent, col(value_col))
    )


def exact_median(
    df: DataFrame,
    group_cols: ColumnNames,
    value_col: str,
    output_col: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for an even count.

    A quantile sketch with a known rank error gives lower and upper bounds for the median. Clamping
    to these bounds preserves the median and leaves few distinct values to sort.
    ``df`` is scanned twice.
    """
    keys = as_list(group_cols)
    values_df = df.filter(isnotnull(value_col)).select(*keys, value_col)
    margin = 3 / accuracy
    bounds_df = values_df.groupBy(*keys).agg(
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bounds"
        )
    )
    clamped_df = join_lookup(values_df, bounds_df, keys, match_nulls=True).withColumn(
        value_col, least(greatest(value_col, col("_bounds")[0]), col("_bounds")[1])
    )
    lower = histogram_percentile(value_col, 50)
    upper = F.min(when(col("rows_up_to") * 2 > col("group_rows"), col(value_col)))
    return (
        histogram(clamped_df, keys, value_col)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias(output_col))
    )


def get_nth_event_time(
    events_df: DataFrame, key: str, time_col: str, ranks_df: DataFrame, rank_col: str
) -> DataFrame:
    """Return the timestamp of each key's nth event, if it exists, with n given by ``ranks_df``.

    Hourly counts locate the hour containing that event, so only that hour's events are sorted.
    """
    bucketed_df = events_df.filter(isnotnull(time_col)).select(
        key, time_col, time_bucket(time_col, timedelta(hours=1)).alias("_hour")
    )
    rows_before = col("rows_up_to") - col("rows")
    contains_rank = (rows_before < col(rank_col)) & (col(rank_col) <= col("rows_up_to"))
    target_hours_df = (
        histogram(bucketed_df, key, "_hour")
        .join(ranks_df.select(key, rank_col), key)
        .filter(contains_rank)
        .select(key, "_hour", (col(rank_col) - rows_before).alias(rank_col))
    )
    within_hour_df = histogram(
        join_lookup(bucketed_df, target_hours_df, [key, "_hour"]),
        [key, rank_col],
        time_col,
    )
    return within_hour_df.filter(contains_rank).select(key, time_col)


def add_range_partition_id(
    df: DataFrame, keys: ColumnNames, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, and add the partition ID as ``_slice``.

    The result is materialized because range bounds are sampled and would change on recomputation.
    """
    partitioned_df = df.repartitionByRange(*as_list(keys), *order)
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))


def with_preceding_sum(
    df: DataFrame,
    keys: ColumnNames,
    order: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a per-group running total of ``value_col`` that excludes the current row.

    Only per-partition subtotals are combined in one task. With no keys, the table is one group.
    """
    keys = as_list(keys)
    partitioned_df = add_range_partition_id(df, keys, order)
    partition_keys = [*keys, "_slice"]

    def sum_preceding(
        partition_by: list[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(value_col).over(frame) - col(value_col)

    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(value_col).alias(value_col))
        .select(*partition_keys, sum_preceding(keys, ["_slice"]).alias("_offset"))
        .filter(col("_offset") != 0)
    )
    joined_df = join_lookup(
        partitioned_df, offsets_df, partition_keys, "left", match_nulls=True
    )
    result_df = joined_df.withColumn(
        output_col, zeroifnull("_offset") + sum_preceding(partition_keys, order)
    )
    return result_df.drop("_slice", "_offset")


def sample_per_group(
    df: DataFrame,
    group_cols: ColumnNames,
    row_key: Sequence[str],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` rows per group uniformly. Deterministic for the same keys and seed.

    Rows are ranked by the hash of their key, and each task emits at most ``size`` rows per group.
    """
    window = Window.partitionBy(*as_list(group_cols)).orderBy(
        xxhash64(lit(seed), *row_key), *row_key
    )
    ranked_df = df.withColumn("_draw", row_number().over(window))
    return ranked_df.filter(col("_draw") <= size).drop("_draw")
