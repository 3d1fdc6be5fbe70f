"""Temporal operators over each key's history.

A plain window processes all rows for a key in one task. These operators pre-aggregate by key and
time range, so that task only receives a few rows per range.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    length,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    unix_micros,
)

from rollbook.functions.dates import add_duration, time_bucket
from rollbook.functions.logic import is_true
from rollbook.operators.frames import ColumnNames, as_list, record
from rollbook.operators.joins import join_lookup
from rollbook.operators.ranking import add_range_partition_id

# Upper bound in epoch microseconds, later than any real timestamp.
_MAX_TIME_MICROS = (1 << 62) - 1


def collapse_consecutive_rows(
    df: DataFrame,
    keys: ColumnNames,
    time_col: str,
    value_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_cols`` into its first row.

    The ``next`` struct holds the timestamp and values of the key's next run, or null. Histories
    are range-partitioned by row volume rather than fixed time buckets, so bursts are split too.
    """
    keys, order = as_list(keys), [time_col, *tiebreak]
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    run_start = struct(time_col, *value_cols)

    def equals_previous(window: WindowSpec) -> Column:
        return struct(*value_cols).eqNullSafe(lag(struct(*value_cols)).over(window))

    partition_runs_df = (
        add_range_partition_id(df.select(*keys, *order, *value_cols), keys, order)
        .withColumn("_repeats", equals_previous(partition_window))
        .filter(~col("_repeats"))
        .withColumn("next", lead(run_start).over(partition_window))
        .withColumn("_place", row_number().over(partition_window))
    )
    # Only three runs depend on adjacent partitions: the first may continue an earlier run, the
    # second then follows that earlier run, and the last has no successor in its own partition.
    is_interior = (col("_place") > 2) & isnotnull("next")
    boundary_runs_df = (
        partition_runs_df.filter(~is_interior)
        .withColumn("_repeats", (col("_place") == 1) & equals_previous(key_window))
        .filter(~col("_repeats"))
        .withColumn("next", coalesce("next", lead(run_start).over(key_window)))
    )
    runs_df = partition_runs_df.filter(is_interior).unionByName(boundary_runs_df)
    return runs_df.select(*keys, time_col, *value_cols, "next")


def _time_bin(microseconds: Column) -> Column:
    return call_function("shiftright", microseconds, col("grid"))


def bin_periods(periods_df: DataFrame) -> DataFrame:
    """Assign ``[valid_from, valid_to)`` periods to time bins for :func:`join_as_of`.

    Joining on the key alone pairs all of its events with all of its periods, so the join key must
    include time. Each period is assigned to the one or two bins (``cell``) it overlaps. The bin
    width, 2 ** ``grid`` microseconds, is the next power of 16 above the period's length, so a bin
    holds at most 17 non-overlapping periods per key. A null ``valid_to`` means open-ended.
    """
    first_micros = unix_micros("valid_from")
    last_micros = coalesce(unix_micros("valid_to") - 1, lit(_MAX_TIME_MICROS))
    grid_df = periods_df.withColumn(
        "grid", least(4 * length(F.hex(last_micros - first_micros)), lit(62))
    )
    return grid_df.withColumn(
        "cell", explode(sequence(_time_bin(first_micros), _time_bin(last_micros)))
    )


def join_as_of(
    events_df: DataFrame, binned_periods_df: DataFrame, keys: ColumnNames, time_col: str
) -> DataFrame:
    """Join events to the periods valid at ``time_col``. Each event needs a row per ``grid`` of its key."""
    in_period = (col(time_col) >= col("valid_from")) & ~is_true(
        col(time_col) >= col("valid_to")
    )
    binned_events_df = events_df.withColumn("cell", _time_bin(unix_micros(time_col)))
    joined_df = join_lookup(
        binned_events_df,
        binned_periods_df,
        [*as_list(keys), "grid", "cell"],
        only_if=in_period,
    )
    return joined_df.drop("grid", "cell")


def compute_interval_coverage(
    intervals_df: DataFrame, keys: ColumnNames, start_col: str, end_col: str
) -> DataFrame:
    """Return the days on which each key's active interval count changes. Both ends are inclusive.

    Columns: ``day`` since the Unix epoch, the net ``change``, the new count (``level``), and its
    duration in ``days``. Intervals are never exploded into days, so cost is independent of length.
    """
    keys = as_list(keys)
    boundaries = array(
        record(day=unix_date(start_col), change=1),
        record(day=unix_date(end_col) + 1, change=-1),
    )
    key_window = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals_df.select(*keys, inline(boundaries))
        .groupBy(*keys, "day")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .withColumn("level", F.sum("change").over(key_window))
        .withColumn("days", lead("day").over(key_window) - col("day"))
    )


def merge_sessions(
    activity_df: DataFrame,
    keys: ColumnNames,
    start_col: str,
    end_col: str,
    value_col: str,
    gap: timedelta,
) -> DataFrame:
    """Sessionize each key's activity, merging rows at most ``gap`` apart and summing ``value_col``.

    Input rows can be single events or existing sessions, so results can be merged incrementally.
    """
    keys = as_list(keys)
    aggregates = (
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(value_col).alias(value_col),
    )
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        # Rows that start in the same gap-sized time bucket always belong to the same session.
        activity_df.groupBy(*keys, time_bucket(start_col, gap).alias("_slot"))
        .agg(*aggregates)
        .withColumn("_opens", col(start_col) > add_duration(max_previous_end, gap))
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(*aggregates)
        .drop("_session")
    )
