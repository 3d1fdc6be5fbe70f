"""Learner journey metrics, from sign-up through application to completion or dropout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)

from rollbook.functions.dates import month_index, read_instant, utc_period
from rollbook.functions.numbers import safe_divide, total
from rollbook.operators.baskets import (
    collect_items_by_owner,
    count_co_occurrences,
    count_distinct_baskets,
)
from rollbook.operators.frames import unpivot_columns
from rollbook.operators.joins import join_lookup
from rollbook.plans.master import applications
from rollbook.schemas import COMPLETED, DROPPED_OUT, STARTED

DROPOUT_DIMENSIONS = ("category", "opportunity_code", "degree", "country", "gender")
FUNNEL_STAGES = ("applied", "placed", "started", "completed")


def signups(accounts: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``signed_up_at``, which is null if the timestamp is unparseable."""
    return accounts.select(
        "user_id", read_instant(col("user_create_date")).alias("signed_up_at")
    )


def _get_signup_months(accounts: DataFrame) -> DataFrame:
    return signups(accounts).select(
        "user_id", utc_period("signed_up_at").alias("signup_month")
    )


def build_journey_funnel(accounts: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Count users reaching each funnel stage per sign-up month, from cleaned enrollments."""
    stage = (
        when(isnull("cohort_code"), FUNNEL_STAGES.index("applied"))
        .when(col("status") == COMPLETED, FUNNEL_STAGES.index("completed"))
        .when(col("status").isin(STARTED, DROPPED_OUT), FUNNEL_STAGES.index("started"))
        .otherwise(FUNNEL_STAGES.index("placed"))
    )
    max_stages = (
        applications(enrollments).groupBy("user_id").agg(F.max(stage).alias("stage"))
    )
    stage_counts = (
        count_if(col("stage") >= index).alias(name)
        for index, name in enumerate(FUNNEL_STAGES)
    )
    return (
        _get_signup_months(accounts)
        .join(max_stages, "user_id", "left")
        .groupBy("signup_month")
        .agg(count("*").alias("signed_up"), *stage_counts)
    )


def signup_retention(accounts: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Compute the share of each month's sign-ups who apply, by months since sign-up."""
    users = _get_signup_months(accounts)
    active_months = (
        applications(enrollments)
        .select("user_id", utc_period("apply_date").alias("active_month"))
        .distinct()
    )
    months_since = month_index("active_month") - month_index("signup_month")
    active_counts = (
        join_lookup(active_months, users, "user_id")
        .groupBy("signup_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .filter(col("months_since") >= 0)
    )
    signup_counts = users.groupBy("signup_month").agg(count("*").alias("signups"))
    retention = safe_divide("active_users", "signups")
    return active_counts.join(signup_counts, "signup_month").withColumn(
        "retention", retention
    )


def learner_summary(master: DataFrame) -> DataFrame:
    """Summarize each learner's activity, outcomes, latest status and most frequent category."""
    recency_sort_key = struct(
        isnull("apply_date"),
        -unix_micros("apply_date"),
        "opportunity_code",
        "cohort_code",
        "status",
    )
    # Pre-aggregate so each user has at most one row per opportunity, however often they applied.
    per_opportunity = master.groupBy("user_id", "opportunity_code", "category").agg(
        count("*").alias("applications"),
        count_if(col("status") == COMPLETED).alias("completed"),
        count_if(col("status") == DROPPED_OUT).alias("dropped"),
        F.min("apply_date").alias("first_apply"),
        F.max("apply_date").alias("last_apply"),
        F.min(recency_sort_key).alias("latest"),
    )
    user_window = Window.partitionBy("user_id")
    category_total = F.sum("applications").over(
        user_window.orderBy("category").rangeBetween(0, 0)
    )
    ranked = per_opportunity.withColumns(
        {
            "code_number": dense_rank().over(user_window.orderBy("opportunity_code")),
            "liking": when(isnotnull("category"), struct(-category_total, "category")),
        }
    )
    return ranked.groupBy("user_id").agg(
        F.sum("applications").alias("applications"),
        F.max("code_number").cast("bigint").alias("opportunities"),
        F.sum("completed").alias("completed"),
        F.sum("dropped").alias("dropped"),
        F.min("first_apply").alias("first_apply"),
        F.max("last_apply").alias("last_apply"),
        F.min("latest")["status"].alias("latest_status"),
        F.min("liking")["category"].alias("favourite_category"),
    )


def get_finished_applications(master: DataFrame) -> DataFrame:
    """Return completed and dropped-out applications, with a boolean ``dropped`` column."""
    finished = master.filter(col("status").isin(COMPLETED, DROPPED_OUT))
    return finished.withColumn("dropped", col("status") == DROPPED_OUT)


def dropout_rates(master: DataFrame) -> DataFrame:
    """Compute the dropout rate per dimension value and its ratio to the overall rate."""
    unpivoted = unpivot_columns(
        get_finished_applications(master), DROPOUT_DIMENSIONS, keep=["dropped"]
    )
    counts = unpivoted.groupBy("column_name", "column_value", "dropped").count()
    finished = total("count")
    dropped = total("count", col("dropped"))
    overall_rate = counts.agg(safe_divide(dropped, finished)).scalar()
    rates = counts.groupBy("column_name", "column_value").agg(
        finished.alias("finished"),
        dropped.alias("dropped"),
        safe_divide(dropped, finished).alias("dropout_rate"),
    )
    return rates.withColumn("relative_rate", safe_divide("dropout_rate", overall_rate))


def compute_co_applications(
    accounts: DataFrame, enrollments: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of opportunities that share applicants."""
    valid_applications = join_lookup(
        applications(enrollments), opportunities, "opportunity_id", "left_semi"
    )
    user_baskets = collect_items_by_owner(
        valid_applications, "user_id", "opportunity_id"
    )
    baskets = count_distinct_baskets(
        user_baskets.join(accounts, "user_id", "left_semi")
    )
    pairs = count_co_occurrences(baskets).toDF(
        "opportunity_a", "opportunity_b", "shared_users", "users_a", "users_b"
    )
    total_users = baskets.agg(F.sum("owners")).scalar()
    lift = safe_divide("shared_users", "users_a") * safe_divide(total_users, "users_b")
    return pairs.withColumn("lift", lift)
