"""Preview individual cleaning steps and schema changes on raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.identifiers import USER_PREFIX
from rollbook.operators import cleaning, columns
from rollbook.plans.cleaning import COUNTRY_REPLACEMENTS, DEFAULT_LABEL, COLUMN_RENAMES
from rollbook.schemas import CAMPAIGN_LABELS
from rollbook.sources.raw import read_table

RENAMED_ACCOUNTS_SQL = """
SELECT * RENAME (user_modified_last_date AS user_last_modified_date) FROM accounts
"""


def renamed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename account columns to match the staging schema."""
    return columns.rename_columns(
        read_table(spark, data_dir, "accounts"), COLUMN_RENAMES["accounts"]
    )


COHORTS_WITH_DATE_COLUMNS_SQL = """
SELECT *, NULL::DATE AS starts_on, NULL::DATE AS ends_on FROM cohorts
"""


def cohorts_with_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two null date columns to cohorts, to be populated later."""
    cohorts = read_table(spark, data_dir, "cohorts")
    return columns.add_columns(cohorts, {"starts_on": "date", "ends_on": "date"})


COHORTS_WITHOUT_ID_COLUMN_SQL = "SELECT * EXCLUDE (cohort_id) FROM cohorts"


def cohorts_without_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the constant ``cohort_id`` column from cohorts."""
    return columns.drop_columns(read_table(spark, data_dir, "cohorts"), "cohort_id")


ACCOUNTS_WITH_UUIDS_SQL = """
SELECT * EXCLUDE (digits) REPLACE (
    CASE WHEN length(digits) = 32 THEN try_cast(digits AS UUID)::VARCHAR END AS user_id)
FROM (SELECT *, replace(if(user_id LIKE '{%}', user_id[2:-2], user_id), '-', '') AS digits
      FROM accounts)
"""


def accounts_with_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize account IDs to canonical UUIDs, setting invalid IDs to null."""
    return cleaning.normalize_uuid(
        read_table(spark, data_dir, "accounts"), "user_id", on_error="null"
    )


ENROLLMENT_KEYS_SQL = """
SELECT replace(enrollment_id, 'Learner#', '') AS user_id, learner_id AS opportunity_id,
       assigned_cohort AS cohort_code
FROM enrollments
"""


def enrollment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each enrollment's keys as ``user_id``, ``opportunity_id`` and ``cohort_code``."""
    key_exprs = {
        "user_id": f"replace(enrollment_id, '{USER_PREFIX}')",
        "opportunity_id": "learner_id",
        "cohort_code": "assigned_cohort",
    }
    return columns.project(read_table(spark, data_dir, "enrollments"), key_exprs)


ADDRESSES_WITH_NORMALIZED_NULLS_SQL = """
SELECT * REPLACE (nullif(city, 'NULL') AS city, nullif(zipcode, 'NULL') AS zipcode,
                  nullif(state, 'NULL') AS state)
FROM accounts
"""


def addresses_with_normalized_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``NULL`` sentinel strings with null in account address columns."""
    accounts = read_table(spark, data_dir, "accounts")
    return cleaning.nullify_sentinel(accounts, ["city", "zipcode", "state"])


FEED_WITH_NORMALIZED_NULLS_SQL = """
SELECT * REPLACE ({{utc(changed_at)}} AS changed_at, {{utc(received_at)}} AS received_at)
FROM {{cleaned_enrollments_of(enrollment_updates)}}
"""


def feed_with_normalized_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``NULL`` sentinels and empty strings with null in the enrollment feed."""
    feed = read_table(spark, data_dir, "enrollment_updates")
    return cleaning.nullify_tokens(feed, ["assigned_cohort", "apply_date", "status"])


CAMPAIGNS_WITH_DEFAULT_NAMES_SQL = """
SELECT * REPLACE (coalesce(campaign_name, 'Unknown') AS campaign_name) FROM campaigns
"""


def campaigns_with_default_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null campaign names with the default label."""
    return cleaning.fill_text(
        read_table(spark, data_dir, "campaigns"), {"campaign_name": DEFAULT_LABEL}
    )


CAMPAIGNS_WITH_ZERO_CLICKS_SQL = """
SELECT * REPLACE (coalesce(outbound, 0) AS outbound,
                  coalesce(cost_per_link_click, 0) AS cost_per_link_click)
FROM campaigns
"""


def campaigns_with_zero_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null campaign clicks and click costs with zero."""
    campaigns = read_table(spark, data_dir, "campaigns")
    return cleaning.fill_zero(campaigns, ["outbound", "cost_per_link_click"])


LEARNERS_WITH_REPAIRED_COUNTRIES_SQL = """
SELECT * REPLACE (if(country = 'Cote d%27ivoire', 'Côte d''Ivoire', country) AS country)
FROM learners
"""


def learners_with_repaired_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the percent-encoded country name in learner profiles."""
    learners = read_table(spark, data_dir, "learners")
    return cleaning.recode_values(learners, "country", COUNTRY_REPLACEMENTS)


ACCOUNTS_WITH_TITLE_CASE_CITIES_SQL = (
    "SELECT * REPLACE ({{title_case(city)}} AS city) FROM accounts"
)


def accounts_with_title_case_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each account's city to title case."""
    return cleaning.title_case(read_table(spark, data_dir, "accounts"), "city")


ACCOUNTS_WITH_UPPER_STATES_SQL = (
    "SELECT * REPLACE (upper(state) AS state) FROM accounts"
)


def accounts_with_upper_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each account's state to upper case."""
    return cleaning.upper_case(read_table(spark, data_dir, "accounts"), "state")


LEARNERS_WITH_TRIMMED_TEXT_SQL = """
SELECT * REPLACE (trim(institution, ' ') AS institution, trim(major, ' ') AS major) FROM learners
"""


def learners_with_trimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the free-text columns of learner profiles."""
    return cleaning.trim_spaces(
        read_table(spark, data_dir, "learners"), ["institution", "major"]
    )


LEARNERS_WITH_USER_IDS_SQL = """
SELECT *, replace(learner_id, 'Learner#', '') AS user_id FROM learners
"""


def learners_with_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``user_id``, the join key for accounts, to learner profiles."""
    learners = read_table(spark, data_dir, "learners")
    return cleaning.derive_key(learners, "learner_id", USER_PREFIX, "user_id")


ACCOUNTS_WITH_BIRTH_DATES_SQL = """
SELECT * REPLACE ({{day_first_date(birth_date)}} AS birth_date) FROM accounts
"""


def accounts_with_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse account birth dates as day-first dates, setting invalid values to null."""
    accounts = read_table(spark, data_dir, "accounts")
    return cleaning.parse_date_guarded(accounts, "birth_date", on_error="null")


CAMPAIGNS_WITH_PARSED_START_DATES_SQL = """
SELECT campaigns.*, parsed_date
FROM campaigns JOIN {{parse_reporting_dates}} USING (reporting_starts)
"""


def campaigns_with_parsed_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns that have a reporting start, parsing it day-first into ``parsed_date``."""
    campaigns = read_table(spark, data_dir, "campaigns")
    return cleaning.parse_date_strict(
        campaigns, "reporting_starts", "parsed_date", on_error="null"
    )


COHORTS_WITH_PARSED_START_DATES_SQL = (
    "SELECT *, {{epoch_date(start_date)}} AS starts_on FROM cohorts"
)


def cohorts_with_parsed_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``starts_on`` date to cohorts, converted from epoch milliseconds in ``start_date``."""
    cohorts = read_table(spark, data_dir, "cohorts").withColumn(
        "starts_on", col("start_date")
    )
    return cleaning.epoch_ms_to_date(cohorts, "starts_on")


ENROLLMENTS_WITH_TIMESTAMPS_SQL = """
SELECT * REPLACE ({{instant(apply_date)}} AS apply_date) FROM enrollments
"""


def enrollments_with_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each enrollment's ``apply_date`` as a timestamp, setting invalid values to null."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return cleaning.iso_to_timestamp(enrollments, "apply_date", on_error="null")


CAMPAIGNS_WITHOUT_REFUNDS_SQL = (
    "SELECT * FROM campaigns WHERE (amount_spent_aed < 0) IS NOT TRUE"
)


def campaigns_without_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop campaigns with negative spend, keeping those with null spend."""
    campaigns = read_table(spark, data_dir, "campaigns")
    return cleaning.delete_where(campaigns, col("amount_spent_aed") < 0)


CAMPAIGNS_WITHOUT_FOOTERS_SQL = """
SELECT * FROM campaigns
WHERE coalesce(ad_account_name, campaign_name, delivery_status, delivery_level, result_type)
      IS NOT NULL
"""


def campaigns_without_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop footer and blank rows from campaigns."""
    return cleaning.drop_non_data_rows(
        read_table(spark, data_dir, "campaigns"), CAMPAIGN_LABELS
    )
