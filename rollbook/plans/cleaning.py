"""Cleaning transformations for the raw tables. Each runs in a single pass without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from rollbook.functions import dates
from rollbook.functions.identifiers import USER_PREFIX
from rollbook.functions.text import matches
from rollbook.operators import cleaning as repair
from rollbook.operators.columns import rename_columns
from rollbook.operators.frames import TableMap
from rollbook.operators.rules import Rule
from rollbook.schemas import CAMPAIGN_LABELS

# Defaults for missing labels, and exact-match fixes for values the sign-up form percent-encoded.
DEFAULT_GENDER = "Not Specified"
DEFAULT_LABEL = "Unknown"
GENDER_REPLACEMENTS = {"Don%27t want to specify": "Don't want to specify"}
COUNTRY_REPLACEMENTS = {"Cote d%27ivoire": "Côte d'Ivoire"}

# Raw-to-staging column name mappings, by table.
COLUMN_RENAMES = {
    "accounts": {"user_modified_last_date": "user_last_modified_date"},
    "campaigns": {"empty": "unnamed"},
}


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Nullify sentinels, fill missing gender, normalize city and state case, and parse birth dates.

    Sentinels are nullified before case normalization, or ``NULL`` would become the city ``Null``.
    """
    return (
        rename_columns(accounts, COLUMN_RENAMES["accounts"])
        .transform(repair.nullify_sentinel, ["gender", "city", "zipcode", "state"])
        .transform(repair.fill_text, {"gender": DEFAULT_GENDER})
        .transform(repair.recode_values, "gender", GENDER_REPLACEMENTS)
        .transform(repair.title_case, "city")
        .transform(repair.upper_case, "state")
        .transform(repair.parse_date_guarded, "birth_date", on_error="null")
    )


def clean_learners(learners: DataFrame) -> DataFrame:
    """Nullify sentinels, fix country encoding, title-case institutions and derive ``user_id``."""
    profile_cols = ["country", "degree", "institution", "major"]
    return (
        repair.nullify_sentinel(learners, profile_cols)
        .transform(repair.recode_values, "country", COUNTRY_REPLACEMENTS)
        .transform(repair.title_case, "institution")
        .transform(repair.derive_key, "learner_id", USER_PREFIX, "user_id")
        .select("learner_id", "user_id", *profile_cols)
    )


def clean_enrollments(enrollments: DataFrame) -> DataFrame:
    """Nullify sentinels in cohort, application time and status. ``apply_date`` stays a string."""
    return repair.nullify_tokens(
        enrollments, ["assigned_cohort", "apply_date", "status"]
    )


def clean_opportunities(opportunities: DataFrame) -> DataFrame:
    """Trim opportunity names and nullify sentinels in tracking questions."""
    without_sentinels = repair.nullify_sentinel(opportunities, "tracking_questions")
    return repair.trim_spaces(without_sentinels, "opportunity_name")


def clean_cohorts(cohorts: DataFrame) -> DataFrame:
    """Convert cohort start and end from epoch milliseconds to dates."""
    return repair.epoch_ms_to_date(cohorts, ["start_date", "end_date"])


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Drop footer and blank rows, fill missing labels and click metrics, and parse the date.

    Footers are dropped before labels are filled, or they would look like campaigns of an unknown
    account.
    """
    defaults = dict.fromkeys(
        ["ad_account_name", "campaign_name", "delivery_status"], DEFAULT_LABEL
    )
    formats = [dates.ISO_DATE, dates.DAY_FIRST]
    return (
        rename_columns(campaigns, COLUMN_RENAMES["campaigns"])
        .transform(repair.drop_non_data_rows, CAMPAIGN_LABELS)
        .transform(repair.fill_text, defaults)
        .transform(repair.fill_zero, ["outbound", "unnamed", "cost_per_link_click"])
        .transform(
            repair.parse_date_guarded, "reporting_starts", formats, on_error="null"
        )
    )


CLEANERS = {
    "accounts": clean_accounts,
    "learners": clean_learners,
    "enrollments": clean_enrollments,
    "opportunities": clean_opportunities,
    "cohorts": clean_cohorts,
    "campaigns": clean_campaigns,
}


def clean_tables(raw_tables: TableMap) -> dict[str, DataFrame]:
    """Clean each raw table and return the results keyed by table name."""
    return {name: CLEANERS[name](df) for name, df in raw_tables.items()}


def impossible_date(col: str) -> Rule:
    """Build a rule flagging ``DD/MM/YYYY`` strings that cleaning nullifies as invalid dates."""
    is_invalid = (
        matches(F.col(col), dates.DAY_FIRST) & dates.read_date(F.col(col)).isNull()
    )
    return Rule("impossible_date", col, is_invalid)


def unreadable_instant(col: str) -> Rule:
    """Build a rule flagging unparseable timestamps, which become null in the master table."""
    is_invalid = isnotnull(col) & dates.read_instant(F.col(col)).isNull()
    return Rule("unreadable_instant", col, is_invalid)


def unreadable_epoch(col: str) -> Rule:
    """Build a rule flagging unparseable epoch values, which become null during cleaning."""
    is_invalid = isnotnull(col) & dates.read_epoch_date(F.col(col)).isNull()
    return Rule("unreadable_epoch", col, is_invalid)
