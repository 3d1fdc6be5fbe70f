"""Column expressions for user keys and UUIDs."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, when

from rollbook.functions.text import matches

# Entity type prefixes that the platform adds to its ids.
USER_PREFIX = "Learner#"
OPPORTUNITY_PREFIX = "Opportunity#"
COHORT_TAG = "Cohort#"

# A hyphenated RFC 4122 UUID: version 1 to 5, variant 8, 9, a or b.
_UUID_PATTERN = (
    "(?i)[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def remove_token(text: Column | str, token: str) -> Column:
    """Remove every occurrence of ``token``, at any position in the string."""
    return replace(text, lit(token), lit(""))


def user_key(tagged_id: Column | str) -> Column:
    """Convert an id from ``learners`` or ``enrollments`` to the ``accounts.user_id`` join key."""
    return remove_token(tagged_id, USER_PREFIX)


def is_well_formed_uuid(text: Column) -> Column:
    """Check for a hyphenated UUID with a valid version and variant, ignoring case."""
    return matches(text, _UUID_PATTERN)


def canonical_uuid(text: Column) -> Column:
    """Normalize 32 hex digits (braces and hyphens optional) to lowercase 8-4-4-4-12, else null."""
    digits = remove_token(regexp_replace(text, r"\A\{(.*)\}\z", "$1"), "-")
    hyphenated = regexp_replace(
        digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    # Fast path: nearly all ids are already well formed and only need lowercasing.
    well_formed_uuid = when(is_well_formed_uuid(text), text)
    return lower(well_formed_uuid.when(matches(digits, "[0-9a-fA-F]{32}"), hyphenated))
