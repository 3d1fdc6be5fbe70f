"""Cohort capacity and scheduling metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_diff,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from rollbook.functions.dates import utc_day
from rollbook.functions.numbers import safe_divide, total
from rollbook.functions.text import is_blank
from rollbook.operators.frames import record
from rollbook.operators.ranking import (
    histogram,
    histogram_percentile,
    get_nth_event_time,
)
from rollbook.operators.timelines import compute_interval_coverage
from rollbook.plans.master import applications
from rollbook.sources.folders import materialize


def sizes(cohorts: DataFrame) -> DataFrame:
    """Return the maximum ``size`` per ``cohort_code``, or null if no size is positive."""
    return (
        cohorts.filter(isnotnull("cohort_code"))
        .groupBy("cohort_code")
        .agg(F.max(when(col("size") > 0, col("size"))).alias("size"))
    )


def get_first_arrivals(placements: DataFrame) -> DataFrame:
    """Return the earliest application time per cohort and user as ``arrival``."""
    return (
        placements.filter(isnotnull("cohort_code") & ~is_blank(col("user_id")))
        .groupBy("cohort_code", "user_id")
        .agg(F.min("apply_date").alias("arrival"))
        .drop("user_id")
    )


def compute_fill_rates(cohorts: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Compute each cohort's fill rate and when it reached capacity, from cleaned enrollments."""
    capacities = sizes(cohorts)
    arrivals = materialize(get_first_arrivals(applications(enrollments)))
    learner_counts = arrivals.groupBy("cohort_code").count()
    fill_times = get_nth_event_time(
        arrivals, "cohort_code", "arrival", capacities, "size"
    )
    assigned = zeroifnull("count")
    size = col("size")
    return (
        capacities.join(learner_counts, "cohort_code", "left")
        .join(fill_times, "cohort_code", "left")
        .select(
            "cohort_code",
            size,
            assigned.alias("assigned"),
            safe_divide(assigned, size).alias("fill_rate"),
            when(size.isNotNull(), greatest(assigned - size, lit(0))).alias(
                "overbooked"
            ),
            col("arrival").alias("filled_at"),
        )
    )


def _get_valid_schedules(master: DataFrame) -> DataFrame:
    intervals = master.select("user_id", "cohort_code", "start_date", "end_date")
    return intervals.filter(col("start_date") <= col("end_date"))


def compute_daily_load(master: DataFrame) -> DataFrame:
    """Count placements, cohorts and distinct learners for each day with an active cohort.

    Deltas are aggregated only at interval boundaries, so the running sum processes at most one
    row per calendar day. The days between boundaries are forward-filled last.
    """
    entities = array(
        record(is_user=True, subject=col("user_id")),
        record(is_user=False, subject=col("cohort_code")),
    )
    intervals = _get_valid_schedules(master).select(
        inline(entities), "start_date", "end_date"
    )
    coverage = compute_interval_coverage(
        intervals, ["is_user", "subject"], "start_date", "end_date"
    )
    level, is_user = col("level"), col("is_user")
    active_delta = when(level == 0, -1).when(level == col("change"), 1)
    deltas = {
        "placements": total("change", is_user),
        "running_cohorts": total(active_delta, ~is_user),
        "learners": total(active_delta, is_user),
    }
    day_window = Window.orderBy("day")
    return (
        coverage.groupBy("day")
        .agg(*(delta.alias(name) for name, delta in deltas.items()))
        .withColumns({name: F.sum(name).over(day_window) for name in deltas})
        .withColumn("last_day", lead("day").over(day_window) - 1)
        .filter(col("placements") > 0)
        .withColumn("day", explode(sequence("day", "last_day")))
        .select(date_from_unix_date("day").alias("calendar_day"), *deltas)
    )


def find_overlapping_bookings(master: DataFrame) -> DataFrame:
    """Find learners with overlapping cohorts.

    Report each learner's peak concurrency, the first day of that peak and total days of overlap.
    """
    coverage = compute_interval_coverage(
        _get_valid_schedules(master).distinct(), "user_id", "start_date", "end_date"
    )
    peak_sort_key = struct(-col("level"), "day")
    return (
        coverage.filter(col("level") > 1)
        .groupBy("user_id")
        .agg(
            F.max("level").alias("peak_cohorts"),
            date_from_unix_date(F.min(peak_sort_key)["day"]).alias("peak_day"),
            F.sum("days").alias("overlap_days"),
        )
    )


def compute_lead_times(master: DataFrame) -> DataFrame:
    """Compute exact percentiles of days from application to cohort start, per category."""
    lead_days = date_diff("start_date", utc_day("apply_date")).alias("lead")
    lead_times = master.select("category", lead_days).filter(isnotnull("lead"))
    return (
        histogram(lead_times, "category", "lead")
        .groupBy("category")
        .agg(
            total("rows").alias("applications"),
            total("rows", col("lead") < 0).alias("after_start"),
            *(
                histogram_percentile("lead", p).alias(f"p{p}_days")
                for p in (10, 50, 90)
            ),
        )
    )
