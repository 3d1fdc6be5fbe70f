"""Single-table profiling queries for row counts, value counts, missing values and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import duplicates, profiling
from rollbook.plans.profiles import get_missing_value_kinds
from rollbook.sources.raw import read_table

ENROLLMENT_COUNT_SQL = "SELECT count(*) AS row_count FROM enrollments"


def enrollment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw enrollments."""
    return profiling.row_count(read_table(spark, data_dir, "enrollments"))


UNPLACED_ENROLLMENT_COUNT_SQL = """
SELECT count(*) AS row_count FROM enrollments WHERE assigned_cohort = 'NULL'
"""


def unplaced_enrollment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments whose assigned cohort is the ``NULL`` sentinel string."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return profiling.count_where(enrollments, F.col("assigned_cohort") == "NULL")


STATUS_COUNTS_SQL = (
    "SELECT status, count(*) AS row_count FROM enrollments GROUP BY status"
)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments by raw status."""
    return profiling.value_counts(read_table(spark, data_dir, "enrollments"), "status")


DISTINCT_LOCATIONS_SQL = "SELECT DISTINCT state, city FROM accounts"


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (state, city) pairs in accounts."""
    return profiling.distinct_values(
        read_table(spark, data_dir, "accounts"), ["state", "city"]
    )


REPEAT_APPLICANTS_SQL = """
SELECT enrollment_id, count(*) AS duplicate_count
FROM enrollments GROUP BY ALL HAVING duplicate_count > 1
"""


def repeat_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with more than one enrollment."""
    return duplicates.duplicate_keys(
        read_table(spark, data_dir, "enrollments"), "enrollment_id"
    )


DUPLICATE_PLACEMENTS_SQL = """
SELECT enrollment_id, learner_id, assigned_cohort, count(*) AS duplicate_count
FROM enrollments GROUP BY ALL HAVING duplicate_count > 1
"""


def duplicate_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (user, opportunity, cohort) keys in enrollments."""
    keys = ["enrollment_id", "learner_id", "assigned_cohort"]
    return duplicates.duplicate_composite_keys(
        read_table(spark, data_dir, "enrollments"), keys
    )


DUPLICATE_CAMPAIGN_ROWS_SQL = """
SELECT *, count(*) AS duplicate_count FROM campaigns GROUP BY ALL HAVING duplicate_count > 1
"""


def duplicate_campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign rows that have exact duplicates."""
    return duplicates.duplicate_rows(read_table(spark, data_dir, "campaigns"))


ACCOUNT_NULL_COUNTS_SQL = r"""
SELECT count(*) - count(COLUMNS(*)) AS "null_\0" FROM accounts
"""


def account_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in accounts, excluding sentinel strings."""
    accounts = read_table(spark, data_dir, "accounts")
    return profiling.null_profile(accounts, accounts.columns)


ACCOUNT_SENTINEL_COUNTS_SQL = r"""
SELECT count(if(COLUMNS(*) = 'NULL', 1, NULL)) AS "sentinel_\0" FROM accounts
"""


def account_sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``NULL`` sentinel strings per column in accounts."""
    accounts = read_table(spark, data_dir, "accounts")
    return profiling.sentinel_profile(accounts, accounts.columns)


ENROLLMENT_EMPTY_COUNTS_SQL = r"""
SELECT count(if(COLUMNS(*) = '', 1, NULL)) AS "empty_\0" FROM enrollments
"""


def enrollment_empty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty strings per column in enrollments."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return profiling.empty_profile(enrollments, enrollments.columns)


LEARNER_MISSING_COUNTS_SQL = r"""
SELECT count(*) AS total_records, count(*) - count(nullif(learner_id, '')) AS missing_learner_id,
       count(if(COLUMNS(* EXCLUDE (learner_id)) IN ('', 'NULL'), 1, NULL)) AS "missing_\0"
FROM learners
"""


def learner_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in learner profiles, using each column's definition of missing."""
    learners = read_table(spark, data_dir, "learners")
    missing_kinds = {
        col: get_missing_value_kinds("learners", col) for col in learners.columns
    }
    return profiling.missing_profile(learners, missing_kinds, total=True)


NUMBERED_PROFILES_SQL = """
SELECT *,
       row_number() OVER (
           PARTITION BY learner_id
           ORDER BY country NULLS FIRST, degree NULLS FIRST, institution NULLS FIRST,
                    major NULLS FIRST) AS row_num,
       count(*) OVER (PARTITION BY learner_id, country, degree, institution, major) AS copies
FROM learners
"""


def numbered_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all learner profiles with a row number partitioned by learner ID."""
    return duplicates.number_duplicates(
        read_table(spark, data_dir, "learners"), "learner_id"
    )


DUPLICATE_PROFILES_SQL = NUMBERED_PROFILES_SQL + "QUALIFY row_num > 1"


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate learner profiles, excluding the first row per learner ID."""
    return duplicates.surplus_rows(
        read_table(spark, data_dir, "learners"), "learner_id"
    )


DUPLICATE_EMAIL_COUNT_SQL = """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT email FROM accounts)) AS surplus_rows
FROM accounts
"""


def duplicate_email_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that deduplicating by email would remove."""
    return duplicates.count_duplicate_rows(
        read_table(spark, data_dir, "accounts"), "email"
    )


LARGEST_ROW_PER_COHORT_SQL = """
SELECT DISTINCT ON (cohort_code) * FROM cohorts
ORDER BY size DESC NULLS LAST, cohort_id DESC NULLS LAST, start_date DESC NULLS LAST,
         end_date DESC NULLS LAST
"""


def largest_row_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cohorts by code, keeping the row with the largest size."""
    return duplicates.deduplicate(
        read_table(spark, data_dir, "cohorts"), "cohort_code", ["size"]
    )
