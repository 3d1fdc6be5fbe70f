"""Drill-down queries for the rows that fail each data quality check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.dates import DAY_FIRST, DAY_FIRST_DASHED, ISO_DATE, read_instant
from rollbook.functions.identifiers import COHORT_TAG, USER_PREFIX
from rollbook.functions.text import NULL_SENTINEL
from rollbook.jobs.loads import (
    MASTER_TABLE,
    get_current_master,
    ensure_warehouse_loaded,
    master_extract,
)
from rollbook.operators import checks, rules
from rollbook.plans import load_audit, raw_audit
from rollbook.plans.cleaning import clean_cohorts, clean_enrollments, unreadable_instant
from rollbook.plans.raw_audit import CODE_LENGTH, INVALID_CODE_CHAR_PATTERN
from rollbook.schemas import CAMPAIGN_MEASURES, EXPORT_TIME, MASTER_KEY, RAW_TABLES
from rollbook.sources.raw import read_tables, read_table

UNTRIMMED_ACCOUNTS_SQL = """
SELECT * FROM accounts
WHERE list_contains([part <> trim(part, ' ') FOR part IN [email, city, zipcode, state]], true)
"""


def untrimmed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with leading or trailing spaces in the email or address."""
    accounts = read_table(spark, data_dir, "accounts")
    return checks.check_whitespace(accounts, ["email", "city", "zipcode", "state"])


MALFORMED_BIRTH_DATES_SQL = r"""
SELECT * FROM accounts
WHERE NOT regexp_full_match(birth_date, 'NULL|\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4}|\d{4}-\d\d-\d\d')
"""


def malformed_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose birth date matches none of the three expected formats."""
    accounts = read_table(spark, data_dir, "accounts")
    date_formats = [DAY_FIRST, DAY_FIRST_DASHED, ISO_DATE]
    return checks.check_date_shape(
        accounts, "birth_date", date_formats, ignore=[NULL_SENTINEL]
    )


COHORTS_WITH_INVALID_CHARACTERS_SQL = """
SELECT * FROM cohorts SEMI JOIN {{audit_cohorts}}
ON rule = 'characters' AND column_name = 'cohort_code' AND bad_value = cohort_code
"""


def cohorts_with_invalid_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohorts whose code contains an invalid character."""
    cohorts = read_table(spark, data_dir, "cohorts")
    return checks.check_characters(cohorts, "cohort_code", INVALID_CODE_CHAR_PATTERN)


MALFORMED_EMAILS_SQL = """
SELECT * FROM accounts SEMI JOIN {{audit_accounts}}
ON rule = 'email_shape' AND column_name = 'email' AND bad_value = email
"""


def malformed_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a malformed email address."""
    return checks.check_email(read_table(spark, data_dir, "accounts"), "email")


UNEXPECTED_COHORT_IDS_SQL = """
SELECT bad_value AS cohort_id FROM {{audit_cohorts}} WHERE rule = 'constant'
"""


def unexpected_cohort_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort IDs that differ from the expected constant."""
    return checks.check_constant(
        read_table(spark, data_dir, "cohorts"), "cohort_id", COHORT_TAG
    )


APPLICANTS_WITHOUT_PREFIX_SQL = """
SELECT * FROM enrollments SEMI JOIN {{audit_enrollments}}
ON rule = 'prefix' AND column_name = 'enrollment_id' AND bad_value = enrollment_id
"""


def applicants_without_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose ``enrollment_id`` lacks the user prefix."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return checks.check_prefix(enrollments, "enrollment_id", USER_PREFIX)


INVALID_LENGTH_COHORT_CODES_SQL = """
SELECT * FROM enrollments SEMI JOIN {{audit_enrollments}}
ON rule = 'length' AND column_name = 'assigned_cohort' AND bad_value = assigned_cohort
"""


def invalid_length_cohort_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with an assigned cohort code of invalid length."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return checks.check_length(
        enrollments, "assigned_cohort", CODE_LENGTH, ignore=[NULL_SENTINEL]
    )


APPLICATIONS_NOT_IN_UTC_SQL = """
SELECT * FROM enrollments SEMI JOIN {{audit_enrollments}}
ON rule = 'suffix' AND column_name = 'apply_date' AND bad_value = apply_date
"""


def applications_not_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose ``apply_date`` lacks the UTC suffix ``Z``."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return checks.check_suffix(enrollments, "apply_date", "Z", ignore=[NULL_SENTINEL])


COHORTS_WITH_INVALID_START_DATES_SQL = """
SELECT * FROM cohorts SEMI JOIN {{audit_cohorts}}
ON rule = 'epoch' AND column_name = 'start_date' AND bad_value = start_date
"""


def cohorts_with_invalid_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohorts whose start date is not a valid epoch value."""
    return checks.check_epoch(read_table(spark, data_dir, "cohorts"), "start_date")


MALFORMED_TRACKING_QUESTIONS_SQL = """
SELECT * FROM opportunities SEMI JOIN {{audit_opportunities}}
ON rule = 'braces' AND column_name = 'tracking_questions' AND bad_value = tracking_questions
"""


def malformed_tracking_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities whose tracking questions are missing a brace."""
    opportunities = read_table(spark, data_dir, "opportunities")
    return checks.check_braces(
        opportunities, "tracking_questions", ignore=[NULL_SENTINEL]
    )


ACCOUNTS_WITH_BAD_IDS_SQL = (
    "SELECT * FROM accounts WHERE {{well_formed_uuid(user_id)}} IS NOT TRUE"
)


def accounts_with_bad_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose ID is not a well-formed UUID."""
    return checks.check_uuid(read_table(spark, data_dir, "accounts"), "user_id")


FUTURE_MASTER_ROWS_SQL = """
SELECT * FROM {{etl_master_refresh}}
WHERE greatest(birth_date, apply_date) > TIMESTAMP '2025-07-01'
"""


def future_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master rows with a birth or application date after the export time."""
    master = get_current_master(spark, data_dir)
    return checks.find_future_dates(master, ["birth_date", "apply_date"], EXPORT_TIME)


COHORTS_BEFORE_1970_SQL = """
SELECT * FROM {{clean_cohorts}} WHERE year(least(start_date, end_date)) < 1970
"""


def cohorts_before_1970(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned cohorts that start or end before 1970."""
    cohorts = clean_cohorts(read_table(spark, data_dir, "cohorts"))
    return checks.check_not_before(cohorts, ["start_date", "end_date"])


COHORTS_ENDING_BEFORE_START_SQL = (
    "SELECT * FROM {{clean_cohorts}} WHERE end_date < start_date"
)


def cohorts_ending_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned cohorts that end before they start."""
    cohorts = clean_cohorts(read_table(spark, data_dir, "cohorts"))
    return checks.check_date_order(cohorts, "start_date", "end_date")


CAMPAIGNS_WITH_NEGATIVE_MEASURES_SQL = """
SELECT * FROM campaigns
WHERE least(reach, outbound, "empty", result, cost_per_result, amount_spent_aed,
            cost_per_link_click) < 0
"""


def campaigns_with_negative_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns with a negative value in any measure column."""
    return checks.check_non_negative(
        read_table(spark, data_dir, "campaigns"), CAMPAIGN_MEASURES
    )


COHORTS_WITH_INVALID_SIZE_SQL = """
SELECT DISTINCT cohort_code, size FROM cohorts WHERE (size > 0) IS NOT TRUE
"""


def cohorts_with_invalid_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and size of cohorts whose size is null, zero or negative."""
    return checks.check_positive(
        read_table(spark, data_dir, "cohorts"), "cohort_code", "size"
    )


JOINED_ROWS_WITHOUT_KEY_SQL = """
SELECT * FROM {{master_extract}} WHERE user_id || opportunity_code || cohort_code IS NULL
"""


def joined_rows_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master extract rows with a null in any key column."""
    return checks.check_required(master_extract(spark, data_dir), MASTER_KEY)


KEY_VALIDATED_ACCOUNTS_SQL = "SELECT * FROM accounts"


def key_validated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts, enforcing that ``user_id`` is non-null and unique."""
    return checks.enforce_key(
        read_table(spark, data_dir, "accounts"), "user_id", "accounts"
    )


MASTER_ROW_COUNT_RECONCILIATION_SQL = """
SELECT (SELECT count(*) FROM {{master_extract}}) AS extracted_rows,
       count(*) AS loaded_rows,
       (SELECT count(*) FROM {{master_extract}}) - count(*) AS difference
FROM {{etl_master_refresh}}
"""


def master_row_count_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile row counts between the master extract and the loaded master table."""
    loaded_df = ensure_warehouse_loaded(spark, data_dir, warehouse_dir).read(
        MASTER_TABLE
    )
    return checks.reconcile_counts(master_extract(spark, data_dir), loaded_df)


ENROLLMENT_SCORECARD_SQL = """
WITH keys AS (
    SELECT count(*) AS copies FROM {{clean_enrollments}}
    GROUP BY enrollment_id, learner_id, assigned_cohort
)
SELECT count(*) AS total_rows,
       count(*) - count(enrollment_id || learner_id || assigned_cohort) AS nulls_in_critical,
       (SELECT count(*) FROM keys WHERE copies > 1) AS duplicate_rows,
       count(apply_date) FILTER ({{instant(apply_date)}} IS NULL) AS invalid_dates,
       count(*) FILTER ({{instant(apply_date)}} > TIMESTAMP '2025-07-01') AS future_dates
FROM {{clean_enrollments}}
"""


def enrollment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data quality of cleaned enrollments before the load resolves their keys."""
    applied_at = read_instant(col("apply_date"))
    date_rules = [
        unreadable_instant("apply_date").named("invalid_dates"),
        rules.future("apply_date", EXPORT_TIME, applied_at).named("future_dates"),
    ]
    enrollments = clean_enrollments(read_table(spark, data_dir, "enrollments"))
    keys = ["enrollment_id", "learner_id", "assigned_cohort"]
    return checks.summarize_quality(enrollments, keys, date_rules)


DEFECTS_IN_MASTER_SQL = """
SELECT * REPLACE (1::BIGINT AS row_count)
FROM {{master_audit}}
SEMI JOIN {{etl_master_refresh}} USING (user_id, opportunity_code, cohort_code)
WHERE rule <> 'duplicate_key'
"""


def defects_in_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit findings that remain in the master table after the load."""
    return load_audit.audit_master(get_current_master(spark, data_dir), EXPORT_TIME)


FAILED_RAW_CHECKS_SQL = (
    "SELECT * EXCLUDE (passed) FROM {{raw_audit_report}} WHERE NOT passed"
)


def failed_raw_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed raw audit checks without publishing a report."""
    report = raw_audit.audit_raw(
        read_tables(spark, data_dir, RAW_TABLES), EXPORT_TIME.date()
    )
    return report.filter("NOT passed").drop("passed")
