"""Reporting jobs. Master table reports read the published version if ``warehouse_dir`` is set."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.loads import (
    MASTER_TABLE,
    get_current_master,
    ensure_warehouse_loaded,
)
from rollbook.operators.frames import prepend_literal_columns, union_all
from rollbook.plans import cohorts, dashboard, estimates, journeys, marketing, matching
from rollbook.plans.changes import compute_dwell_times
from rollbook.plans.cleaning import CLEANERS
from rollbook.session import run_concurrently
from rollbook.sources.raw import read_table


def _read_cleaned_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [CLEANERS[name](read_table(spark, data_dir, name)) for name in table_names]


def dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all five dashboard tables in one transaction from the same master snapshot."""
    with ensure_warehouse_loaded(spark, data_dir, warehouse_dir).release() as release:
        master_df = release.read(MASTER_TABLE)
        master_row_count = master_df.count()

        def publish_view(view: str) -> DataFrame:
            view_df = dashboard.build_dashboard_view(master_df, view, master_row_count)
            return prepend_literal_columns(
                release.replace(f"dashboard_{view}", view_df), view_name=view
            )

        return union_all(
            run_concurrently(
                spark, *(partial(publish_view, view) for view in dashboard.VIEWS)
            )
        )


def category_popularity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare demand with supply for each opportunity category."""
    master_df = get_current_master(spark, data_dir, warehouse_dir)
    return dashboard.category_popularity(
        master_df, read_table(spark, data_dir, "opportunities")
    )


def gender_distribution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count applications per gender."""
    return dashboard.gender_distribution(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def applications_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count applications per country, sorted by descending count."""
    return dashboard.count_applications_by_country(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def application_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count applications per month."""
    return dashboard.count_applications_by_period(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def gender_gap_by_segment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Identify countries and categories where women are underrepresented, to target outreach."""
    return dashboard.gender_gap_by_segment(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def country_application_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count monthly applications per country, with growth, running total and rank."""
    return dashboard.country_application_trend(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def education_breakdown(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate applications by education level and age at application time."""
    return dashboard.build_education_breakdown(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def applications_by_institution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count applications and learners per institution after resolving name variants."""
    institutions_df = matching.resolve_institutions(
        *_read_cleaned_tables(spark, data_dir, "learners")
    )
    master_df = get_current_master(spark, data_dir, warehouse_dir)
    return dashboard.count_applications_by_institution(master_df, institutions_df)


def daily_application_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count daily applications per category, with new applicants and a seven-day moving average."""
    return dashboard.daily_application_trend(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def dashboard_filter_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Precompute application and learner counts for every combination of dashboard filters."""
    return dashboard.build_filter_cube(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def top_opportunities_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top five opportunities by learner count in each country."""
    return dashboard.get_top_opportunities_by_country(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def monthly_mix_drift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure month-over-month drift in the applicant and opportunity distributions."""
    return dashboard.monthly_mix_drift(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def learner_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize each learner's activity, outcomes and top category."""
    return journeys.learner_summary(get_current_master(spark, data_dir, warehouse_dir))


def dropout_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute learner dropout rates by segment."""
    return journeys.dropout_rates(get_current_master(spark, data_dir, warehouse_dir))


def daily_cohort_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count active cohorts and their learners per day."""
    return cohorts.compute_daily_load(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def overlapping_cohorts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find learners enrolled in cohorts with overlapping date ranges."""
    return cohorts.find_overlapping_bookings(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def application_lead_times(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute lead times in days from application to cohort start, by category."""
    return cohorts.compute_lead_times(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def approx_rolling_applicants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct applicants over a rolling 30-day window, per day and category."""
    return estimates.estimate_rolling_applicants(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def stratified_review_sample(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Draw a reproducible random sample, stratified by category, for manual review."""
    return estimates.draw_stratified_sample(
        get_current_master(spark, data_dir, warehouse_dir)
    )


def learner_journey_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the application, placement, start and completion funnel by sign-up month."""
    return journeys.build_journey_funnel(
        *_read_cleaned_tables(spark, data_dir, "accounts", "enrollments")
    )


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retention by sign-up month, based on applications in later months."""
    return journeys.signup_retention(
        *_read_cleaned_tables(spark, data_dir, "accounts", "enrollments")
    )


def approx_time_to_first_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from sign-up to first application, by sign-up quarter."""
    accounts, enrollments = _read_cleaned_tables(
        spark, data_dir, "accounts", "enrollments"
    )
    return estimates.estimate_time_to_first_application(accounts, enrollments)


def opportunity_co_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of opportunities that share applicants."""
    tables = _read_cleaned_tables(
        spark, data_dir, "accounts", "enrollments", "opportunities"
    )
    return journeys.compute_co_applications(*tables)


def cohort_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's fill rate and when it reached capacity."""
    return cohorts.compute_fill_rates(
        *_read_cleaned_tables(spark, data_dir, "cohorts", "enrollments")
    )


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize application status transitions and their dwell times."""
    return compute_dwell_times(read_table(spark, data_dir, "enrollment_updates"))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend, results and cost per result by ad account and result type."""
    return marketing.summarize_campaigns(
        *_read_cleaned_tables(spark, data_dir, "campaigns")
    )


def campaign_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag campaigns whose cost per result is misreported or far above that of their peers."""
    return marketing.find_cost_outliers(
        *_read_cleaned_tables(spark, data_dir, "campaigns")
    )
