"""Exact and fuzzy duplicate detection for enrollments, accounts and institution names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.dates import read_instant
from rollbook.operators.duplicates import deduplicate, surplus_rows
from rollbook.plans import cleaning, matching
from rollbook.sources.raw import read_table


def surplus_enrollment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number identical enrollment rows and return the duplicates after the first occurrence."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return surplus_rows(enrollments, enrollments.columns)


def deduplicate_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest row per user, opportunity and cohort. The master load does not do this."""
    return deduplicate(
        cleaning.clean_enrollments(read_table(spark, data_dir, "enrollments")),
        ["enrollment_id", "learner_id", "assigned_cohort"],
        order=[read_instant(col("apply_date")), "status"],
        count_as="group_rows",
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that likely belong to the same person."""
    accounts = cleaning.clean_accounts(read_table(spark, data_dir, "accounts"))
    return matching.cluster_accounts(accounts)


def institution_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of institution names and assign each cluster a canonical name."""
    return matching.cluster_spelling_variants(read_table(spark, data_dir, "learners"))


def institution_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve institution names, abbreviations, acronyms and descriptions to entities."""
    return matching.resolve_institutions(read_table(spark, data_dir, "learners"))
