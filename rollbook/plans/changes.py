"""Merge change data capture (CDC) feeds and cohort files into the stored tables.

Conflicts are resolved by version order rather than arrival order, so merges are idempotent and
independent of batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from rollbook.functions.dates import hours_between, read_instant
from rollbook.functions.identifiers import user_key
from rollbook.functions.text import is_blank, is_missing
from rollbook.operators.columns import add_columns
from rollbook.operators.duplicates import deduplicate, deduplicate_consistent_keys
from rollbook.operators.frames import ColumnNames, TableMap, as_list, union_all
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.operators.ranking import exact_median
from rollbook.operators.timelines import (
    bin_periods,
    join_as_of,
    collapse_consecutive_rows,
)
from rollbook.plans.cleaning import clean_accounts, clean_enrollments
from rollbook.schemas import ENROLLMENTS
from rollbook.sources.folders import materialize

# Composite key of an application: (user, opportunity), using the raw table's column names.
APPLICATION_KEY = ("enrollment_id", "learner_id")

# A change to any of these columns starts a new validity period in the account history.
TRACKED_COLUMNS = ("email", "gender", "birth_date", "city", "zipcode", "state")

ENROLLMENT_VERSION_ORDER = ("changed_at", "update_id")
COHORT_VERSION_ORDER = ("landed_at", "file_name")


def account_version_order() -> list[Column]:
    """Return the sort keys for account versions: modification time, then ``update_id``.

    Snapshot rows have no ``update_id``, so updates take precedence on a tie.
    """
    return [read_instant(F.col("user_last_modified_date")), F.col("update_id")]


def is_missing_application_key() -> Column:
    """Check whether an enrollment change has an incomplete application key."""
    return is_blank(F.col("enrollment_id")) | is_blank(F.col("learner_id"))


def is_delete() -> Column:
    """Check whether an enrollment change is a delete."""
    return F.col("change_type") == "delete"


def is_insert() -> Column:
    """Check whether an enrollment change is an insert."""
    return F.col("change_type") == "insert"


def filter_newer_records(
    incoming: DataFrame,
    stored: DataFrame,
    key: ColumnNames,
    version_order: Sequence[Column | str],
) -> DataFrame:
    """Return the incoming records that are newer than every stored version of their key."""
    sort_cols = (F.col(col) if isinstance(col, str) else col for col in version_order)
    version = struct(
        *(col.alias(f"term_{index}") for index, col in enumerate(sort_cols))
    )
    stored_versions = stored.select(*as_list(key), version.alias("_held"))
    return join_lookup(
        incoming, stored_versions, key, "left_anti", only_if=F.col("_held") >= version
    )


def get_latest_enrollment_changes(updates: DataFrame) -> DataFrame:
    """Return the latest cleaned change for each application, including deletes."""
    valid_updates = updates.filter(~is_missing_application_key()).drop("received_at")
    return clean_enrollments(
        deduplicate(valid_updates, APPLICATION_KEY, ENROLLMENT_VERSION_ORDER)
    )


def get_enrollment_upserts(latest_changes: DataFrame) -> DataFrame:
    """Return the enrollment rows to upsert, with their ``update_id``."""
    return latest_changes.filter(~is_delete()).select(*ENROLLMENTS.names, "update_id")


def merge_enrollment_updates(enrollments: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a full change feed into cleaned enrollments in a single batch."""
    latest_changes = get_latest_enrollment_changes(updates)
    unchanged = join_lookup(
        enrollments,
        latest_changes.select(*APPLICATION_KEY),
        APPLICATION_KEY,
        "left_anti",
    )
    return union_all(
        [unchanged, get_enrollment_upserts(latest_changes)], fill_missing=True
    )


def clean_account_updates(updates: DataFrame) -> DataFrame:
    """Apply account cleaning to the change feed and move ``update_id`` to the last column."""
    cleaned = clean_accounts(updates).drop("received_at")
    return cleaned.select(*cleaned.drop("update_id").columns, "update_id")


def get_latest_accounts(versions: DataFrame) -> DataFrame:
    """Return the latest full account record for each user."""
    return deduplicate(versions, "user_id", account_version_order())


def merge_account_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a full change feed into cleaned accounts in a single batch."""
    return get_latest_accounts(
        union_all([accounts, clean_account_updates(updates)], fill_missing=True)
    )


def merge_table_updates(
    tables: TableMap, enrollment_updates: DataFrame, account_updates: DataFrame
) -> dict[str, DataFrame]:
    """Merge the enrollment and account change feeds into the cleaned tables."""
    return {
        **tables,
        "accounts": merge_account_updates(tables["accounts"], account_updates),
        "enrollments": merge_enrollment_updates(
            tables["enrollments"], enrollment_updates
        ),
    }


def get_affected_users(
    enrollment_updates: DataFrame, account_updates: DataFrame
) -> DataFrame:
    """Return each distinct ``user_id`` whose master rows the updates could affect."""
    applicants = enrollment_updates.select(user_key("enrollment_id").alias("user_id"))
    return applicants.unionByName(account_updates.select("user_id")).dropna().distinct()


def deduplicate_cohort_records(records: DataFrame) -> DataFrame:
    """Deduplicate by file and cohort code, dropping null codes and conflicts within a file."""
    keyed_records = records.filter(isnotnull("cohort_code"))
    return deduplicate_consistent_keys(
        keyed_records, ["file_name", "cohort_code"]
    ).select(*records.columns)


def get_rejected_cohort_records(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`deduplicate_cohort_records`, with a ``reason``."""
    key = ["file_name", "cohort_code"]
    reason = when(isnull("cohort_code"), "null_code").otherwise("conflict_in_file")
    return join_lookup(records, accepted.select(*key), key, "left_anti").withColumn(
        "reason", reason
    )


def account_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history from cleaned accounts and their change feed."""

    def select_dated_versions(versions: DataFrame) -> DataFrame:
        valid_from = read_instant(F.col("user_last_modified_date")).alias("valid_from")
        rows = versions.select("user_id", valid_from, "update_id", *TRACKED_COLUMNS)
        return rows.filter(isnotnull("valid_from"))

    snapshot = select_dated_versions(add_columns(accounts, {"update_id": "bigint"}))
    updated_users = updates.select("user_id").distinct()
    # Most accounts have no updates. They have a single validity period and can skip the sort.
    unchanged = join_lookup(snapshot, updated_users, "user_id", "left_anti")
    changed = join_lookup(snapshot, updated_users, "user_id", "left_semi")
    versions = changed.unionByName(
        select_dated_versions(clean_account_updates(updates))
    )
    deduplicated = deduplicate(versions, ["user_id", "valid_from"], ["update_id"])
    periods = collapse_consecutive_rows(
        deduplicated, "user_id", "valid_from", TRACKED_COLUMNS
    )
    return union_all([periods, unchanged], fill_missing=True).select(
        "user_id",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        *TRACKED_COLUMNS,
    )


def join_profiles_as_of(
    updates: DataFrame, accounts: DataFrame, account_updates: DataFrame
) -> DataFrame:
    """Join each inserted application to the account version valid at application time."""
    inserts = updates.filter(is_insert()).select(
        "update_id",
        user_key("enrollment_id").alias("user_id"),
        F.col("changed_at").alias("applied_at"),
    )
    inserts = materialize(inserts.distinct())
    versions = (
        filter_by_batch_keys(df, inserts, "user_id")
        for df in (accounts, account_updates)
    )
    periods = materialize(bin_periods(account_history(*versions)))
    history_summary = periods.groupBy("user_id").agg(
        collect_set("grid").alias("grids"), F.min("valid_from").alias("since")
    )
    # A user's periods are contiguous, so any timestamp from the first valid_from on has a match.
    outcome = (
        when(isnull("since"), "no_history")
        .when(F.col("applied_at") < F.col("since"), "before_history")
        .otherwise("matched")
    )
    classified = join_lookup(inserts, history_summary, "user_id", "left").withColumn(
        "outcome", outcome
    )
    probes = classified.filter("outcome = 'matched'").withColumn(
        "grid", explode("grids")
    )
    matched = join_as_of(probes, periods, "user_id", "applied_at")
    return union_all(
        [matched, classified.filter("outcome != 'matched'")], fill_missing=True
    ).select(
        *(
            *inserts.columns,
            "outcome",
            "valid_from",
            "gender",
            "birth_date",
            "city",
            "state",
        ),
        when(isnotnull("valid_from"), isnotnull("valid_to")).alias("superseded"),
    )


def compute_dwell_times(updates: DataFrame) -> DataFrame:
    """Compute the count and the mean and median dwell time in hours per status transition."""
    transition_key = ["from_status", "to_status"]
    changes = (
        updates.filter(
            ~is_delete() & ~is_missing_application_key() & ~is_missing(F.col("status"))
        )
        .select(*APPLICATION_KEY, "changed_at", "update_id", "status")
        .distinct()
    )
    periods = collapse_consecutive_rows(
        changes, APPLICATION_KEY, "changed_at", ["status"], tiebreak=["update_id"]
    )
    transitions = materialize(
        periods.filter(isnotnull("next")).select(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
            hours_between("changed_at", "next.changed_at").alias("hours"),
        )
    )
    means = transitions.groupBy(*transition_key).agg(
        count("*").alias("moves"), avg("hours").alias("mean_hours")
    )
    return means.join(
        exact_median(transitions, transition_key, "hours", "median_hours"),
        transition_key,
    )
