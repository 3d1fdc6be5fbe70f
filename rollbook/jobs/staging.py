"""Jobs that build and maintain the staging tables, which hold cleaned raw data."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import read_date
from rollbook.operators.checks import enforce_key
from rollbook.operators.columns import add_columns, drop_columns, rename_columns
from rollbook.operators.frames import TableMap
from rollbook.operators.rules import Rule, find_invalid_values
from rollbook.plans import cleaning, profiles, raw_audit
from rollbook.schemas import FEEDS, MASTER_SOURCES, RAW_TABLES, STAGING_KEYS
from rollbook.session import run_concurrently
from rollbook.sources.raw import read_tables, read_table
from rollbook.sources.sinks import delete_rows, migrate
from rollbook.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Placeholder account name for ad reports of unknown origin. The two leading spaces are intentional.
UNKNOWN_AD_ACCOUNT = "  unknown"

# Metadata key for the last full load's report. Cleared when staging is rebuilt without a full load.
LAST_LOAD = "last_load"


def merge_log_name(table: str) -> str:
    """Return the name of the log table that records changes applied to ``table``."""
    return f"{table}_merged"


def feed_ledger_name(table: str, feed: str) -> str:
    """Return the name of the ledger table that tracks ``feed`` updates processed for ``table``."""
    return f"{table}_applied_{feed}"


def reset_merge_state(release: Transaction, table: str) -> None:
    """Drop a rebuilt table's merge log and feed ledgers so that all changes can be replayed."""
    for name in (
        merge_log_name(table),
        *(feed_ledger_name(table, feed) for feed in FEEDS),
    ):
        release.tables.pop(name, None)


def stage_tables(release: Transaction, raw: TableMap) -> dict[str, DataFrame]:
    """Overwrite each staging table with cleaned raw data. Raises on a key constraint violation."""
    writes = [
        partial(release.replace, name, df)
        for name, df in cleaning.clean_tables(raw).items()
    ]
    key_checks = [
        partial(enforce_key, raw[name], key, name)
        for name, key in STAGING_KEYS.items()
        if name in raw
    ]
    for name in raw:
        reset_merge_state(release, name)
        if name in MASTER_SOURCES:
            release.marks.pop(LAST_LOAD, None)
    return dict(zip(raw, run_concurrently(release.spark, *writes, *key_checks)))


def ensure_staged(
    warehouse: Warehouse, data_dir: str, table: str, **lineage_columns: str
) -> None:
    """Stage a table if it does not exist and add lineage columns for merged rows."""
    with warehouse.release() as release:
        if not release.has(table):
            stage_tables(release, read_tables(warehouse.spark, data_dir, [table]))
        release.widen(table, lineage_columns)


def _stage_single_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: str,
    invalid_value_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Stage one table and record invalid values nulled by cleaning in ``<table>_lost_values``."""
    raw = read_tables(spark, data_dir, [table])
    with Warehouse(spark, warehouse_dir).release() as release:
        tasks = [partial(stage_tables, release, raw)]
        if invalid_value_rules:
            invalid_df = find_invalid_values(raw[table], invalid_value_rules)
            tasks.append(partial(release.replace, f"{table}_lost_values", invalid_df))
        return run_concurrently(spark, *tasks)[0][table]


def clean_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage cleaned accounts and report birth dates that are not valid calendar dates."""
    invalid_value_rules = [cleaning.impossible_date("birth_date")]
    return _stage_single_table(
        spark, data_dir, warehouse_dir, "accounts", invalid_value_rules
    )


def clean_learners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage cleaned education profiles."""
    return _stage_single_table(spark, data_dir, warehouse_dir, "learners")


def clean_enrollments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage cleaned enrollments."""
    return _stage_single_table(spark, data_dir, warehouse_dir, "enrollments")


def clean_opportunities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the cleaned opportunity catalogue."""
    return _stage_single_table(spark, data_dir, warehouse_dir, "opportunities")


def clean_cohorts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the cleaned cohort schedule and report unparseable dates."""
    invalid_value_rules = [
        cleaning.unreadable_epoch(col) for col in ("start_date", "end_date")
    ]
    return _stage_single_table(
        spark, data_dir, warehouse_dir, "cohorts", invalid_value_rules
    )


def clean_campaigns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage cleaned ad reports."""
    return _stage_single_table(spark, data_dir, warehouse_dir, "campaigns")


def staging_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all six staging tables in one transaction and profile cleaning effects per column."""
    raw = read_tables(spark, data_dir, RAW_TABLES)
    with Warehouse(spark, warehouse_dir).release() as release:
        staged = stage_tables(release, raw)
        release.replace(
            "staging_orphans", raw_audit.count_orphans_by_relationship(staged)
        )
    return profiles.profile_cleaning_effects(raw, staged)


def _ensure_working_copy(warehouse: Warehouse, table: str, raw: DataFrame) -> None:
    """Create an uncleaned copy of a raw table if the copy does not already exist."""
    with warehouse.release() as release:
        if not release.has(table):
            release.create(table, dict(raw.dtypes))
            release.append(table, raw)


def typed_birth_dates(accounts: DataFrame) -> DataFrame:
    """Migrate raw accounts to a schema with a date-typed ``birth_date`` as the last column."""
    return (
        rename_columns(accounts, cleaning.COLUMN_RENAMES["accounts"])
        .transform(add_columns, {"birth_date_iso": "date"})
        .withColumn("birth_date_iso", read_date(F.col("birth_date")))
        .transform(drop_columns, "birth_date")
        .transform(rename_columns, {"birth_date_iso": "birth_date"})
    )


def staging_schema_evolution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently migrate a copy of accounts to typed birth dates in a single rewrite."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = "accounts_copy"
    _ensure_working_copy(warehouse, table, read_table(spark, data_dir, "accounts"))
    return migrate(warehouse, table, "typed_birth_dates", typed_birth_dates)


def delete_unknown_campaigns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete rows with an unknown ad account from a copy of the campaigns table."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = "campaigns_copy"
    _ensure_working_copy(warehouse, table, read_table(spark, data_dir, "campaigns"))
    deleted_count = delete_rows(
        warehouse, table, F.col("ad_account_name") == UNKNOWN_AD_ACCOUNT
    )
    log.info("deleted %d rows from %s", deleted_count, table)
    return warehouse.read(table)
