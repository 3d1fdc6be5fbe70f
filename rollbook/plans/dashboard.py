"""Dashboard aggregations. An application is a master row; a learner is a distinct ``user_id``.

Window functions run over counts pre-aggregated by day, month or label, never over master rows.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    rank,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from rollbook.functions.dates import (
    age_in_years,
    month_index,
    utc_day,
    utc_month_label,
    utc_period,
)
from rollbook.functions.numbers import safe_divide, total
from rollbook.operators.frames import record, unpivot_columns
from rollbook.operators.joins import join_lookup, with_group_total

FILTER_COLUMNS = ("gender", "country", "degree", "category")
VIEWS = (*FILTER_COLUMNS, "month")


def _count_applications() -> Column:
    return count("*").alias("applications")


def _count_distinct_learners() -> Column:
    return count_distinct("user_id").alias("learners")


def count_applications_by(master: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count applications per group. Null values form their own group."""
    return master.groupBy(*group_cols).agg(_count_applications())


def gender_distribution(master: DataFrame) -> DataFrame:
    """Count applications per gender."""
    return count_applications_by(master, "gender")


def count_applications_by_country(
    master: DataFrame, grain: str | None = None
) -> DataFrame:
    """Count applications per country, and per ``period`` if ``grain`` is set, largest first."""
    period_cols = [utc_period("apply_date", grain).alias("period")] if grain else []
    return count_applications_by(master, "country", *period_cols).orderBy(
        desc("applications"), "country"
    )


def count_applications_by_period(master: DataFrame, grain: str = "month") -> DataFrame:
    """Count applications per ``period``. Undated applications are grouped under a null period."""
    return count_applications_by(
        master, utc_period("apply_date", grain).alias("period")
    )


def build_dashboard_view(master: DataFrame, view: str, total_rows: int) -> DataFrame:
    """Aggregate one of ``VIEWS`` by ``label``: applications, learners and ``total_rows`` share."""
    label = utc_month_label("apply_date") if view == "month" else F.col(view)
    counts = master.groupBy(label.alias("label")).agg(
        _count_applications(), _count_distinct_learners()
    )
    return counts.withColumn("share", safe_divide("applications", lit(total_rows)))


def gender_gap_by_segment(master: DataFrame) -> DataFrame:
    """Compare the female share of applications per country and category with the overall share."""
    counts = count_applications_by(master, "country", "category", "gender")
    female = total("applications", F.col("gender") == "Female")
    male = total("applications", F.col("gender") == "Male")
    overall_share = counts.agg(safe_divide(female, female + male)).scalar()
    segments = counts.groupBy("country", "category").agg(
        total("applications").alias("applications"),
        female.alias("female"),
        male.alias("male"),
        (total("applications") - female - male).alias("other_gender"),
        safe_divide(female, female + male).alias("female_share"),
    )
    return segments.withColumn(
        "share_index", safe_divide("female_share", overall_share)
    )


def country_application_trend(master: DataFrame) -> DataFrame:
    """Count monthly applications per country, with growth, running total and monthly rank."""
    dated = master.filter(isnotnull("apply_date"))
    counts = count_applications_by(
        dated, "country", utc_period("apply_date").alias("apply_month")
    )
    trend_window = Window.partitionBy("country").orderBy(month_index("apply_month"))
    rank_window = Window.partitionBy("apply_month").orderBy(desc("applications"))
    previous_count = zeroifnull(
        F.sum("applications").over(trend_window.rangeBetween(-1, -1))
    )
    return counts.withColumns(
        {
            "previous_month": previous_count,
            "growth": safe_divide("applications", previous_count),
            "running_total": F.sum("applications").over(trend_window),
            "month_rank": rank().over(rank_window),
        }
    )


def build_education_breakdown(master: DataFrame) -> DataFrame:
    """Count applications and learners per degree and age band at application time."""
    age = age_in_years(F.col("birth_date"), utc_day("apply_date"))
    age_band = (
        when(F.col("age") >= 35, "35+")
        .when(F.col("age") >= 25, "25-34")
        .when(F.col("age") >= 18, "18-24")
        .when(F.col("age") >= 0, "under 18")
        .otherwise("unknown")
    )
    degree_total = F.sum("applications").over(Window.partitionBy("degree"))
    return (
        master.withColumn("age", age)
        .groupBy("degree", age_band.alias("age_band"))
        .agg(_count_applications(), _count_distinct_learners())
        .withColumn("share_of_degree", safe_divide("applications", degree_total))
    )


def count_applications_by_institution(
    master: DataFrame, entities: DataFrame
) -> DataFrame:
    """Count applications and learners per institution, resolved to ``entity_name`` by ``entities``.

    Each user has one institution in the master, so learner counts are additive across spellings.
    """
    variant_counts = master.groupBy("institution").agg(
        _count_applications(), _count_distinct_learners()
    )
    return (
        variant_counts.join(
            entities.select("institution", "entity_name"), "institution", "left"
        )
        .groupBy("entity_name")
        .agg(
            count("entity_name").alias("spellings"),
            *(F.sum(metric).alias(metric) for metric in ("applications", "learners")),
        )
    )


def category_popularity(master: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Compare demand with supply per catalogue category, including those with no applications."""
    # Grouping sets compute the distinct user and cohort counts with a single shuffle.
    grouped_counts = master.groupingSets(
        [["category", "user_id"], ["category", "cohort_code"]],
        "category",
        "user_id",
        "cohort_code",
    ).agg(_count_applications())
    applications = total("applications", isnotnull("user_id"))
    demand = grouped_counts.groupBy("category").agg(
        applications.alias("applications"),
        count("user_id").alias("learners"),
        count("cohort_code").alias("cohorts_used"),
    )
    supply = opportunities.groupBy("category").agg(count("*").alias("offered"))
    return (
        join_lookup(supply, demand, "category", "left", match_nulls=True)
        .fillna(0, ["applications", "learners", "cohorts_used"])
        .withColumn(
            "applications_per_opportunity", safe_divide("applications", "offered")
        )
        .withColumn(
            "share",
            safe_divide("applications", grouped_counts.agg(applications).scalar()),
        )
    )


def daily_application_trend(master: DataFrame) -> DataFrame:
    """Count applications and new learners per category and day, with a 7-day moving average."""
    application_days = master.select(
        "category", "user_id", utc_day("apply_date").alias("day")
    )
    # Compute the daily counts and each user's first application day in a single pass.
    grouped_counts = (
        application_days.withColumn("apply_day", F.col("day"))
        .groupingSets(
            [["category", "day"], ["category", "user_id"]], "category", "day", "user_id"
        )
        .agg(_count_applications(), F.min("apply_day").alias("apply_day"))
    )
    has_date = isnotnull("apply_day")
    window_7d = (
        Window.partitionBy("category")
        .orderBy(unix_date("apply_day"))
        .rangeBetween(-6, 0)
    )
    return (
        grouped_counts.groupBy("category", "apply_day")
        .agg(
            total("applications", isnull("user_id")).alias("applications"),
            when(has_date, count("user_id")).alias("new_learners"),
        )
        .withColumn(
            "average_7d", when(has_date, F.sum("applications").over(window_7d) / 7)
        )
    )


def build_filter_cube(master: DataFrame) -> DataFrame:
    """Compute exact application and learner counts for all 16 combinations of the four filters.

    Each user has one gender, country and degree in the master, so learner counts are additive
    across those dimensions. Users are therefore deduplicated twice (with and without category)
    rather than 16 times.
    """
    profile_cols = ["gender", "country", "degree"]
    user_cols = ["user_id", *profile_cols]
    users = master.groupingSets(
        [[*user_cols, "category"], user_cols], *user_cols, "category"
    ).agg(_count_applications(), (grouping("category") == 0).alias("by_category"))
    base_counts = users.groupBy(*FILTER_COLUMNS, "by_category").agg(
        F.sum("applications").alias("applications"), count("*").alias("learners")
    )
    grouping_sets = [
        [*subset, "category", "by_category"]
        for size in range(len(profile_cols) + 1)
        for subset in combinations(profile_cols, size)
    ]
    grouped_by = concat_ws(
        ",",
        *(when(grouping(col) == 0, col) for col in profile_cols),
        when(F.col("by_category"), "category"),
    )
    cube = base_counts.groupingSets(grouping_sets, *FILTER_COLUMNS, "by_category").agg(
        grouped_by.alias("grouped_by"),
        F.sum("applications").alias("applications"),
        F.sum("learners").alias("learners"),
    )
    return cube.select("grouped_by", *FILTER_COLUMNS, "applications", "learners")


def get_top_opportunities_by_country(master: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` opportunities in each country, ranked by distinct learners."""
    rank_window = Window.partitionBy("country").orderBy(
        desc("learners"), desc("applications"), "opportunity_code"
    )
    return (
        master.groupBy("country", "opportunity_code")
        .agg(
            F.min("opportunity_name").alias("opportunity_name"),
            _count_distinct_learners(),
            _count_applications(),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "country",
            "place",
            "opportunity_code",
            "opportunity_name",
            "learners",
            "applications",
        )
    )


def monthly_mix_drift(master: DataFrame) -> DataFrame:
    """Compute month-over-month distribution drift (total variation distance) per filter column."""
    group_cols = ["column_name", "apply_month"]
    unpivoted = unpivot_columns(
        master.filter(isnotnull("apply_date")),
        FILTER_COLUMNS,
        keep=[utc_period("apply_date").alias("apply_month")],
    )
    counts = with_group_total(
        count_applications_by(unpivoted, *group_cols, "column_value"),
        group_cols,
        "applications",
        "month_rows",
    )
    share = safe_divide("applications", "month_rows")
    this_month = F.col("apply_month")
    # Emit each share twice: for its own month and as the baseline for the next month.
    share_records = array(
        record(
            apply_month=this_month, rows=F.col("applications"), share=share, earlier=0.0
        ),
        record(apply_month=add_months(this_month, 1), rows=0, share=0.0, earlier=share),
    )
    return (
        counts.select("column_name", "column_value", inline(share_records))
        .groupBy(*group_cols, "column_value")
        .agg(*(F.sum(metric).alias(metric) for metric in ("rows", "share", "earlier")))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("applications"),
            count_if(F.col("earlier") == 0).alias("new_values"),
            least(F.sum(F.abs(F.col("share") - F.col("earlier"))) / 2, lit(1.0)).alias(
                "drift"
            ),
            (F.max("earlier") > 0).alias("has_earlier"),
        )
        .filter((F.col("applications") > 0) & F.col("has_earlier"))
        .drop("has_earlier")
    )
