"""Ad hoc row lookups, single joins and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.identifiers import USER_PREFIX, user_key
from rollbook.operators import filters, joins
from rollbook.plans.profiles import OPEN_COHORT
from rollbook.sources.raw import read_table

OPEN_COHORT_ENROLLMENTS_SQL = (
    "SELECT * FROM enrollments WHERE assigned_cohort = 'BOPEN01'"
)


def open_cohort_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments in the catch-all cohort."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return filters.filter_equals(enrollments, "assigned_cohort", OPEN_COHORT)


LEARNERS_WITH_NULLS_SQL = (
    "SELECT * FROM learners WHERE country IS NULL OR major IS NULL"
)


def learners_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learner profiles whose country or major is null (not a sentinel string)."""
    return filters.filter_null(
        read_table(spark, data_dir, "learners"), ["country", "major"]
    )


ACCOUNTS_WITH_ENCODED_GENDER_SQL = (
    "SELECT * FROM accounts WHERE contains(gender, '%27')"
)


def accounts_with_encoded_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose gender contains a percent-encoded apostrophe."""
    return filters.filter_like(
        read_table(spark, data_dir, "accounts"), "gender", r"%\%27%"
    )


COHORTS_WITH_SCIENTIFIC_NOTATION_SQL = """
SELECT * FROM cohorts WHERE regexp_matches(start_date, '[0-9][eE][+]')
"""


def cohorts_with_scientific_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohorts whose start date was converted to scientific notation by a spreadsheet."""
    cohorts = read_table(spark, data_dir, "cohorts")
    return filters.filter_regex(cohorts, "start_date", "[0-9][eE][+]")


def some_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 30 arbitrary accounts."""
    return filters.preview(read_table(spark, data_dir, "accounts"), 30)


TOP_CAMPAIGNS_BY_SPEND_SQL = """
SELECT campaign_name, amount_spent_aed FROM campaigns
WHERE campaign_name IS NOT NULL AND amount_spent_aed IS NOT NULL
ORDER BY amount_spent_aed DESC, campaign_name LIMIT 10
"""


def top_campaigns_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by spend, excluding rows with a null name or spend."""
    spend = read_table(spark, data_dir, "campaigns").select(
        "campaign_name", "amount_spent_aed"
    )
    return filters.top_k(
        spend.dropna(), "amount_spent_aed", 10, tiebreak=["campaign_name"]
    )


ENROLLMENTS_WITH_CATEGORIES_SQL = """
SELECT enrollments.*, opportunity_code, category
FROM enrollments JOIN opportunities ON opportunity_id = learner_id
"""


def enrollments_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join enrollments to opportunities to add the opportunity code and category."""
    opportunities = read_table(spark, data_dir, "opportunities").selectExpr(
        "opportunity_id AS learner_id", "opportunity_code", "category"
    )
    return joins.join_lookup(
        read_table(spark, data_dir, "enrollments"), opportunities, "learner_id"
    )


LEARNERS_WITH_EMAILS_SQL = """
SELECT learners.*, user_id, email
FROM learners JOIN accounts ON user_id = replace(learner_id, 'Learner#', '')
"""


def learners_with_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join learner profiles to accounts to add the user ID and email."""
    emails = read_table(spark, data_dir, "accounts").select("user_id", "email")
    learners = read_table(spark, data_dir, "learners")
    return joins.join_derived_key(learners, emails, "user_id", user_key("learner_id"))


UNKNOWN_OPPORTUNITIES_SQL = """
SELECT child_value AS learner_id FROM {{orphan_keys}}
WHERE child_table = 'enrollments' AND child_column = 'learner_id'
"""


def unknown_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opportunity ID of each enrollment with no matching opportunity."""
    enrollments = read_table(spark, data_dir, "enrollments")
    opportunities = read_table(spark, data_dir, "opportunities")
    return joins.orphans(enrollments, "learner_id", opportunities, "opportunity_id")


UNKNOWN_APPLICANTS_SQL = """
SELECT child_value AS enrollment_id FROM {{orphan_keys}} WHERE child_column = 'enrollment_id'
"""


def unknown_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefixed user ID of each enrollment with no matching account."""
    enrollments = read_table(spark, data_dir, "enrollments")
    accounts = read_table(spark, data_dir, "accounts")
    return joins.find_orphans_by_derived_key(
        enrollments, "enrollment_id", USER_PREFIX, accounts, "user_id"
    )
