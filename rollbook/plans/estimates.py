"""Approximate metrics with known error bounds, using sketches and samples to minimize shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from rollbook.functions.dates import hours_between, utc_day, utc_period
from rollbook.functions.numbers import safe_divide
from rollbook.functions.text import is_missing
from rollbook.operators.frames import TableMap, prepend_literal_columns, union_all
from rollbook.operators.joins import join_lookup
from rollbook.operators.profiling import aggregate_columns
from rollbook.operators.ranking import sample_per_group
from rollbook.plans.journeys import signups
from rollbook.plans.master import applications
from rollbook.schemas import MASTER_KEY
from rollbook.sources.folders import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14

WAIT_PERCENTILES = (25, 50, 75, 90, 99)

# Key and free-text columns that tend to be skewed towards a few values.
SKEWED_COLUMNS = {
    "enrollments": ["enrollment_id", "learner_id", "assigned_cohort"],
    "learners": ["institution"],
}


def _distinct_sketch(col: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch does not support decimals and skips empty strings.
    """
    return hll_sketch_agg(when(isnotnull(col), xxhash64(col)), HLL_BITS)


def estimate_column_cardinality(tables: TableMap) -> DataFrame:
    """Compute non-null and approximate distinct counts per column, scanning each table once."""

    def build_metrics(col: str) -> dict[str, Column]:
        estimate = least(hll_sketch_estimate(_distinct_sketch(col)), count(col))
        return {"filled_rows": count(col), "distinct_estimate": estimate}

    return union_all(
        prepend_literal_columns(aggregate_columns(df, build_metrics), table_name=name)
        for name, df in tables.items()
    )


def estimate_rolling_applicants(master: DataFrame) -> DataFrame:
    """Compute rolling 30-day application counts and estimated applicants per category and day."""
    window_30d = (
        Window.partitionBy("category")
        .orderBy(unix_date("apply_day"))
        .rangeBetween(-29, 0)
    )
    applicants = hll_sketch_estimate(hll_union_agg("applicants").over(window_30d))
    return (
        master.filter(isnotnull("apply_date"))
        .groupBy("category", utc_day("apply_date").alias("apply_day"))
        .agg(
            count("*").alias("applications"),
            _distinct_sketch("user_id").alias("applicants"),
        )
        .select(
            "category",
            "apply_day",
            F.sum("applications").over(window_30d).alias("applications_30d"),
            applicants.alias("applicants_estimate"),
        )
    )


def estimate_time_to_first_application(
    accounts: DataFrame, enrollments: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of hours from sign-up to first application, per sign-up quarter.

    The relative rank error is at most 1/``accuracy``.
    """
    first_applications = (
        applications(enrollments)
        .groupBy("user_id")
        .agg(F.min("apply_date").alias("first"))
    )
    fractions = [percent / 100 for percent in WAIT_PERCENTILES]
    hours_by_percentile = map_from_arrays(lit(list(WAIT_PERCENTILES)), "hours")
    return (
        signups(accounts)
        .join(first_applications, "user_id")
        .withColumn("hours", hours_between("signed_up_at", "first"))
        .groupBy(utc_period("signed_up_at", "quarter").alias("signup_quarter"))
        .agg(
            count("hours").alias("users"),
            percentile_approx("hours", fractions, accuracy).alias("hours"),
        )
        .select(
            "*", explode(hours_by_percentile).alias("fraction_percent", "wait_hours")
        )
        .select("signup_quarter", "fraction_percent", "users", "wait_hours")
    )


def find_frequent_values(
    tables: TableMap,
    columns: Mapping[str, Sequence[str]] = SKEWED_COLUMNS,
    support: float = 0.002,
) -> DataFrame:
    """Find every value that occurs in at least a ``support`` fraction of its table's rows.

    Values below half of ``support`` are never returned. The frequent-items sketch has an error of
    at most 3.5 * rows / tracked items, and is sized to keep that below a fifth of ``support``.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(20 / support)

    def build_metrics(col: str) -> dict[str, Column]:
        top_values = call_function("approx_top_k", col, lit(top_k), lit(max_tracked))
        return {"top": top_values, "total_rows": count("*")}

    sketches = union_all(
        aggregate_columns(tables[name].select(*cols), build_metrics)
        for name, cols in columns.items()
    )
    values = inline("top").alias("column_value", "rows_estimate")
    return (
        sketches.select("column_name", values, "total_rows")
        .filter(~is_missing(F.col("column_value")))
        .filter(F.col("rows_estimate") >= F.col("total_rows") * (0.75 * support))
    )


def draw_stratified_sample(
    master: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` master rows per category and add each row's sampling ``weight``."""
    population = materialize(
        master.select(*MASTER_KEY, "category", "apply_date", "status")
    )
    category_counts = population.groupBy("category").agg(
        count("*").alias("category_rows")
    )
    sample = sample_per_group(population, "category", MASTER_KEY, size, seed)
    weight = safe_divide("category_rows", least("category_rows", lit(size)))
    return join_lookup(
        sample, category_counts, "category", match_nulls=True
    ).withColumn("weight", weight)
