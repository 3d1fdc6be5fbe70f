"""Lookup joins and referential integrity checks that tolerate skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    equal_null,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    to_csv,
    when,
)

from rollbook.functions.identifiers import remove_token
from rollbook.functions.logic import all_of
from rollbook.functions.numbers import total
from rollbook.operators.frames import ColumnNames, as_list, get_other_columns, union_all
from rollbook.operators.sieves import Sieve

# Maximum table size, measured as CSV, for forcing a broadcast to avoid a much larger shuffle.
BROADCAST_BYTES = 32 * 2**20


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for a broadcast hint. Triggers a full scan."""
    return (
        df.agg(total(octet_length(to_csv(struct("*"))))).first()[0] <= BROADCAST_BYTES
    )


def join_lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    match_nulls: bool = False,
    only_if: Column | None = None,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on the ``on`` columns, keeping one copy of each join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys match only when
    ``match_nulls`` is set. ``only_if`` is an additional join condition.

    No broadcast hint is applied: Spark broadcasts a side that is under its size threshold and
    shuffles otherwise. AQE splits skewed partitions across tasks only if both sides come directly
    from the join's own shuffle. A ``dim`` that was just grouped by the join key would skip that
    shuffle, so its key is wrapped in an identity expression to hide the existing partitioning.
    """
    key_aliases = {key: f"_lookup_{key}" for key in as_list(on)}
    dim = dim.select(
        *(greatest(key, key).alias(alias) for key, alias in key_aliases.items()),
        *get_other_columns(dim, on),
    )
    conditions = [
        equal_null(key, alias) if match_nulls else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    if only_if is not None:
        conditions.append(only_if)
    return fact.join(dim, all_of(conditions), how).drop(*key_aliases.values())


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, on: ColumnNames) -> DataFrame:
    """Filter a large table to the rows whose join keys appear in ``batch``.

    Spark cannot broadcast the left side of a left outer or anti join, so joining a small batch to
    a large table shuffles that table. Prefiltering avoids this, provided that the batch is stored
    or cached: Spark then knows its size and broadcasts its keys if they are small enough.
    """
    return join_lookup(df, batch.select(*as_list(on)).distinct(), on, "left_semi")


def bloom_filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, on: ColumnNames
) -> DataFrame:
    """Apply a Bloom filter before :func:`filter_by_batch_keys` to support any batch size.

    Only the matching rows of ``df`` and a few false positives can reach the shuffle.
    """
    return filter_by_batch_keys(Sieve.of(batch, on).suspects(df), batch, on)


def join_derived_key(
    left: DataFrame, right: DataFrame, on: str, key_expr: Column, how: str = "inner"
) -> DataFrame:
    """Derive the join key ``on`` for ``left`` from ``key_expr``, then join to ``right``."""
    return join_lookup(left.withColumn(on, key_expr), right, on, how)


def with_group_total(
    df: DataFrame, keys: ColumnNames, value_col: str, out_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over each row's group as ``out_col``.

    Aggregates in parallel and joins back, as a window would process a whole group in one task.
    """
    totals = df.groupBy(*as_list(keys)).agg(F.sum(value_col).alias(out_col))
    return join_lookup(df, totals, keys, match_nulls=True)


def _find_unmatched_keys(
    child: DataFrame, column: str, key: Column, parent: DataFrame, parent_key: str
) -> DataFrame:
    parent_keys = parent.select(col(parent_key).alias("_key"))
    # Null if the parent is empty; otherwise, whether any parent key is null.
    parent_has_null = parent_keys.agg(bool_or(isnull("_key"))).scalar()
    child_keys = child.select(column, key.alias("_key"))
    eligible = child_keys.filter(
        parent_has_null.isNull() | (~parent_has_null & isnotnull(column))
    )
    return join_lookup(eligible, parent_keys.distinct(), "_key", "left_anti").select(
        column
    )


def orphans(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the key of each child row with no parent, using SQL ``NOT IN`` null semantics.

    Null child keys are excluded, and any null parent key makes the result empty. If the parent is
    empty, every child row is an orphan. Unlike Spark's ``NOT IN``, this does not force a broadcast
    of the parent.
    """
    return _find_unmatched_keys(child, key, col(key), parent, parent_key)


def find_orphans_by_derived_key(
    child: DataFrame, key: str, token: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Find :func:`orphans` with every ``token`` removed from the key; return the original keys."""
    return _find_unmatched_keys(
        child, key, remove_token(key, token), parent, parent_key
    )


def orphan_rows(children: str, parents: str) -> str:
    """Build a SQL aggregate that counts orphans from child and parent row counts per ``key``."""
    return f"""CASE
        WHEN sum({parents}) = 0 THEN sum({children})
        WHEN sum(if(key IS NULL, {parents}, 0)) = 0
            THEN sum(if(key IS NOT NULL AND {parents} = 0, {children}, 0))
        ELSE 0 END"""


def count_orphans(
    child: DataFrame,
    key: str,
    parent: DataFrame,
    parent_key: str,
    token: str | None = None,
) -> DataFrame:
    """Return a single row with counts of :func:`orphans` and the null keys that can mask them.

    Columns: ``child_rows``, ``null_keys``, ``orphan_rows``, ``orphan_values`` and
    ``parent_null_keys``. Both tables are aggregated by key, so no join is needed.
    """
    child_keys = (
        child.groupBy(key)
        .count()
        .select(
            (remove_token(key, token) if token else col(key)).alias("key"),
            col("count").alias("children"),
            lit(1).alias("spellings"),
        )
    )
    parent_keys = parent.select(col(parent_key).alias("key"), lit(1).alias("parents"))
    counts_by_key = (
        union_all([child_keys, parent_keys], fill_missing=True)
        .groupBy("key")
        .agg(
            *(
                total(column).alias(column)
                for column in ("children", "spellings", "parents")
            )
        )
    )
    is_unmatched = isnotnull("key") & (col("parents") == 0)
    parent_null_count = total("parents", isnull("key"))
    orphan_values = when(
        parent_null_count == 0, total("spellings", is_unmatched)
    ).otherwise(0)
    return counts_by_key.agg(
        total("children").alias("child_rows"),
        total("children", isnull("key")).alias("null_keys"),
        expr(orphan_rows("children", "parents")).alias("orphan_rows"),
        orphan_values.alias("orphan_values"),
        parent_null_count.alias("parent_null_keys"),
    )
