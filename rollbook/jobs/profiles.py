"""Data profiling jobs for the raw tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import isnull, row_number

from rollbook.operators import filters
from rollbook.operators.cleaning import parse_date_strict
from rollbook.operators.profiling import value_counts
from rollbook.plans import estimates, profiles, rule_suggestions
from rollbook.schemas import RAW_TABLES
from rollbook.sources.raw import read_tables, read_table


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, literal ``NULL`` strings and empty strings in every raw column."""
    return profiles.profile_missing_values(read_tables(spark, data_dir, RAW_TABLES))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for the descriptive columns."""
    return profiles.value_frequencies(
        read_tables(spark, data_dir, profiles.DESCRIPTIVE_COLUMNS)
    )


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ only by case and would be grouped separately in reports."""
    return profiles.find_case_variants(
        read_tables(spark, data_dir, profiles.FREE_TEXT_COLUMNS)
    )


def candidate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column-level and row-level uniqueness to identify candidate keys."""
    return profiles.profile_candidate_keys(read_tables(spark, data_dir, RAW_TABLES))


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign key candidates from column values alone."""
    return profiles.find_foreign_key_candidates(read_tables(spark, data_dir))


def pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw rows by value, prefix, pattern or null to investigate audit findings."""
    return profiles.run_drilldown_queries(read_tables(spark, data_dir))


def largest_cohorts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank the largest cohorts, including those with a null size, to identify outliers."""
    tiebreak_cols = ["cohort_code", "start_date", "end_date", "cohort_id"]
    largest_df = filters.top_k(
        read_table(spark, data_dir, "cohorts"), "size", limit, tiebreak_cols
    )
    rank = row_number().over(
        Window.orderBy(*filters.build_outlier_order("size", tiebreak_cols))
    )
    return largest_df.select(rank.alias("place"), "*")


def preview_enrollments(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Preview rows from enrollments, the largest raw table."""
    return filters.preview(read_table(spark, data_dir, "enrollments"), rows)


def parse_reporting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct reporting date in day-first format and flag parse failures."""
    date_counts_df = value_counts(
        read_table(spark, data_dir, "campaigns"), "reporting_starts"
    )
    parsed_df = parse_date_strict(
        date_counts_df, "reporting_starts", "parsed_date", on_error="null"
    )
    would_fail = isnull("parsed_date").alias("would_fail")
    return parsed_df.select("reporting_starts", "parsed_date", would_fail, "row_count")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column as a low-cost initial profile."""
    return estimates.estimate_column_cardinality(
        read_tables(spark, data_dir, RAW_TABLES)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent users, opportunities, cohorts and institutions without listing every value."""
    return estimates.find_frequent_values(
        read_tables(spark, data_dir, estimates.SKEWED_COLUMNS)
    )


def quality_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest data quality rules by inferring each raw column's format, range and domain."""
    return rule_suggestions.suggest_rules(read_tables(spark, data_dir, RAW_TABLES))
