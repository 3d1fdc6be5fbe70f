"""Incrementally merge change feeds into warehouse tables. Each batch writes only changed rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.loads import (
    MASTER_TABLE,
    REJECTED_TABLE,
    build_cleaned_tables,
    run_etl,
    read_staged_tables,
)
from rollbook.jobs.staging import (
    LAST_LOAD,
    ensure_staged,
    feed_ledger_name,
    merge_log_name,
)
from rollbook.operators.checks import enforce_key
from rollbook.operators.frames import TableMap
from rollbook.operators.joins import filter_by_batch_keys
from rollbook.operators.sieves import Sieve
from rollbook.plans import changes, cleaning, master
from rollbook.plans.changes import APPLICATION_KEY, ENROLLMENT_VERSION_ORDER
from rollbook.schemas import FEEDS, MASTER_KEY
from rollbook.session import run_concurrently
from rollbook.sources.feeds import (
    split_into_arrival_batches,
    note_applied,
    filter_unapplied_updates,
)
from rollbook.sources.folders import materialize, materialize_all
from rollbook.sources.layout import COMPRESSION
from rollbook.sources.raw import read_tables, read_table
from rollbook.sources.warehouse import Transaction, Warehouse


def merge_in_batches(
    warehouse: Warehouse,
    table: str,
    feeds: TableMap,
    merge_fn: Callable[..., object],
    batches: int,
) -> None:
    """Call ``merge_fn(release, *feed_dfs)`` for each batch of updates not yet applied to the table.

    Each batch is committed together with its update IDs, so every update is applied exactly once,
    regardless of its timestamp. Pending rows are materialized so that Spark plans queries using
    their actual size.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    pending = {}
    for name, feed in feeds.items():
        ledger = feed_ledger_name(table, name)
        is_first_run = not snapshot.has(ledger)
        pending[ledger] = (
            feed
            if is_first_run
            else materialize(filter_unapplied_updates(snapshot, ledger, feed))
        )
    for batch in split_into_arrival_batches(pending.values(), batches):
        updates = {ledger: batch.of(feed) for ledger, feed in pending.items()}
        with warehouse.release() as release:
            ledger_writes = (
                partial(note_applied, release, *item) for item in updates.items()
            )
            run_concurrently(
                spark, partial(merge_fn, release, *updates.values()), *ledger_writes
            )


def _quarantine(release: Transaction, table: str, updates: DataFrame) -> None:
    invalid_df = updates.filter(changes.is_missing_application_key()).distinct()
    if release.has(table):
        existing_df = filter_by_batch_keys(release.read(table), invalid_df, "update_id")
        invalid_df = invalid_df.join(existing_df, "update_id", "left_anti")
    release.log(table, invalid_df)


def merge_enrollment_changes(
    release: Transaction, updates: DataFrame, table: str = "enrollments"
) -> DataFrame:
    """Merge a batch of changes into the enrollments table and return the applied changes.

    Applied changes, including deletes, are logged so late-arriving older updates cannot undo them.
    """

    def merge() -> DataFrame:
        latest_df = changes.get_latest_enrollment_changes(updates)
        log_table = merge_log_name(table)
        if release.has(log_table):
            logged_df = Sieve.of(updates, APPLICATION_KEY).suspects(
                release.read(log_table)
            )
            latest_df = changes.filter_newer_records(
                latest_df, logged_df, APPLICATION_KEY, ENROLLMENT_VERSION_ORDER
            )
        latest_df = release.log(log_table, latest_df)
        deletes_df = latest_df.filter(changes.is_delete())
        release.widen(table, {"update_id": "bigint"})
        release.upsert(
            table,
            changes.get_enrollment_upserts(latest_df),
            APPLICATION_KEY,
            remove=deletes_df,
        )
        return latest_df

    quarantine = partial(_quarantine, release, f"{table}_quarantine", updates)
    return run_concurrently(release.spark, merge, quarantine)[0]


def merge_account_changes(release: Transaction, updates: DataFrame) -> None:
    """Upsert a batch of account versions into the accounts table."""
    release.widen("accounts", {"update_id": "bigint"})
    latest_df = changes.get_latest_accounts(changes.clean_account_updates(updates))
    existing_df = Sieve.of(updates, "user_id").suspects(release.read("accounts"))
    upserts_df = changes.filter_newer_records(
        latest_df, existing_df, "user_id", changes.account_version_order()
    )
    # Upserted rows replace all existing rows with the same key, so only they can break uniqueness.
    enforce_key(
        release.upsert("accounts", upserts_df, ["user_id"]), "user_id", "accounts"
    )


def _materialize_for_users(tables: TableMap, users: DataFrame) -> dict[str, DataFrame]:
    """Filter the tables to the given users and materialize them to avoid full scans downstream."""
    return {
        **tables,
        **materialize_all(master.filter_tables_by_users(tables, users), COMPRESSION),
    }


def refresh_touched_users(
    release: Transaction, enrollment_updates: DataFrame, account_updates: DataFrame
) -> None:
    """Merge a batch from both feeds into staging and rebuild the affected users' master rows."""
    spark = release.spark
    affected_users, *_ = run_concurrently(
        spark,
        partial(
            materialize, changes.get_affected_users(enrollment_updates, account_updates)
        ),
        partial(merge_enrollment_changes, release, enrollment_updates),
        partial(merge_account_changes, release, account_updates),
    )
    tables = _materialize_for_users(read_staged_tables(release), affected_users)
    tables["cohorts"] = materialize(
        master.get_referenced_cohorts(tables, tables["enrollments"])
    )
    duplicate_key_filters = master.build_duplicate_key_filters(tables)

    def upsert_master_rows() -> None:
        master_df = master.build_master(tables, duplicate_key_filters)
        upserted_df = release.upsert(
            MASTER_TABLE, master_df, ["user_id"], remove=affected_users
        )
        # The master key starts with the user ID, so these rows cannot collide with other users'.
        enforce_key(upserted_df, MASTER_KEY, MASTER_TABLE)

    def upsert_rejected_rows() -> None:
        rejected_df = master.rejected_rows(tables, duplicate_key_filters)
        release.upsert(REJECTED_TABLE, rejected_df, ["user_id"], remove=affected_users)

    run_concurrently(spark, upsert_master_rows, upsert_rejected_rows)


def enrollment_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge inserts, updates and deletes from the change feed into the enrollments table."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_staged(warehouse, data_dir, "enrollments", update_id="bigint")
    feeds = read_tables(spark, data_dir, ["enrollment_updates"])
    merge_in_batches(warehouse, "enrollments", feeds, merge_enrollment_changes, batches)
    return warehouse.read("enrollments")


def account_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert new and updated accounts, keeping the latest version for each user."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_staged(warehouse, data_dir, "accounts", update_id="bigint")
    feeds = read_tables(spark, data_dir, ["account_updates"])
    merge_in_batches(warehouse, "accounts", feeds, merge_account_changes, batches)
    return warehouse.read("accounts")


def account_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish account history with a validity interval for each version (SCD Type 2)."""
    history_df = changes.account_history(
        cleaning.clean_accounts(read_table(spark, data_dir, "accounts")),
        read_table(spark, data_dir, "account_updates"),
    )
    with Warehouse(spark, warehouse_dir).release() as release:
        return release.replace("account_history", history_df)


def application_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new application to its account profile as of the application time."""
    enrollment_updates, account_updates = read_tables(spark, data_dir, FEEDS).values()
    accounts = cleaning.clean_accounts(read_table(spark, data_dir, "accounts"))
    return changes.join_profiles_as_of(enrollment_updates, accounts, account_updates)


def master_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Incrementally refresh the published master table from both change feeds."""
    warehouse = Warehouse(spark, warehouse_dir)
    # An incremental refresh is only correct if the master was built from the same staging tables.
    if LAST_LOAD not in warehouse.snapshot().marks:
        run_etl(read_tables(spark, data_dir), warehouse)
    feeds = read_tables(spark, data_dir, FEEDS)
    merge_in_batches(warehouse, MASTER_TABLE, feeds, refresh_touched_users, batches)
    return warehouse.read(MASTER_TABLE)


def master_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the master table before and after applying the feeds, rebuilding only affected users."""
    feeds = read_tables(spark, data_dir, FEEDS).values()
    before = _materialize_for_users(
        build_cleaned_tables(spark, data_dir),
        materialize(changes.get_affected_users(*feeds)),
    )
    after = changes.merge_table_updates(before, *feeds)
    after["enrollments"] = materialize(after["enrollments"], COMPRESSION)
    return master.diff_masters(
        master.build_master_for_diff(before), master.build_master_for_diff(after)
    )
