"""ETL jobs that load and publish the master table."""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, nullif

from rollbook.functions.numbers import total
from rollbook.jobs.staging import LAST_LOAD, reset_merge_state, stage_tables
from rollbook.operators.checks import enforce_key, reconcile_counts
from rollbook.operators.frames import (
    TableMap,
    create_literal_df,
    prepend_literal_columns,
    union_all,
)
from rollbook.operators.joins import join_lookup, bloom_filter_by_batch_keys
from rollbook.operators.sieves import Sieve
from rollbook.plans import changes, cleaning, load_audit, master
from rollbook.schemas import (
    ALLOCATED,
    ENROLLMENTS,
    MASTER,
    MASTER_COLUMNS,
    MASTER_KEY,
    MASTER_SOURCES,
    get_column_types,
)
from rollbook.session import run_concurrently
from rollbook.sources.folders import materialize, materialize_all
from rollbook.sources.layout import TableLayout
from rollbook.sources.raw import read_tables, read_table
from rollbook.sources.sinks import full_refresh
from rollbook.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

MASTER_TABLE = "master"
REJECTED_TABLE = "master_rejected"
REFUSED_TABLE = "master_refused"
UUID_TABLE = "master_uuid"
UUID_QUARANTINE_TABLE = "master_uuid_set_aside"
ATTEMPTS_TABLE = "load_attempts"

LOOKUP_COLUMNS = (*MASTER_KEY, "email", "gender", "category", "degree")
MASTER_LAYOUT = TableLayout(
    "category", buckets=16, sort=MASTER_KEY, bloom=(*MASTER_KEY, "email")
)


class IncompleteLoadError(RuntimeError):
    """Raised when a table's row count does not match the number of rows written to it."""


@dataclass(frozen=True)
class LoadReport:
    """Row counts by load outcome. The three counts sum to the extract's row count."""

    loaded_rows: int
    dropped_copies: int
    rejected_rows: int


def build_cleaned_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read and clean the five source tables without materializing them."""
    return cleaning.clean_tables(read_tables(spark, data_dir))


def get_current_master(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the master table from ``warehouse_dir``, or build it from the raw tables if missing."""
    if warehouse_dir:
        snapshot = Warehouse(spark, warehouse_dir).snapshot()
        if snapshot.has(MASTER_TABLE):
            return snapshot.read(MASTER_TABLE)
    return master.build_master(build_cleaned_tables(spark, data_dir))


def _count_rows_and_duplicates(counted: DataFrame) -> tuple[int, int]:
    """Return the row count and the number of dropped duplicates, based on the ``copies`` column."""
    return tuple(counted.agg(F.count("*"), total(col("copies") - 1)).first())


def run_etl(raw_tables: TableMap, warehouse: Warehouse) -> LoadReport:
    """Stage and join five raw tables, then atomically publish staging, master and rejected rows.

    Nothing is published on a key constraint violation or any other failure.
    """
    with warehouse.release() as txn:
        staged = stage_tables(txn, raw_tables)
        duplicate_filters = master.build_duplicate_key_filters(staged)

        def write_master() -> tuple[int, int]:
            master_df = master.build_partitioned_master(
                staged, duplicate_filters, MASTER_LAYOUT
            )
            counted = txn.replace(MASTER_TABLE, master_df, MASTER_LAYOUT)
            stored = txn.narrow(MASTER_TABLE, get_column_types(MASTER))
            check_key = partial(enforce_key, stored, MASTER_KEY, MASTER_TABLE)
            return run_concurrently(
                warehouse.spark, partial(_count_rows_and_duplicates, counted), check_key
            )[0]

        def write_rejected() -> tuple[int, int]:
            rejected_df = master.rejected_rows(staged, duplicate_filters)
            return _count_rows_and_duplicates(txn.replace(REJECTED_TABLE, rejected_df))

        (loaded_count, loaded_duplicates), (rejected_count, rejected_duplicates) = (
            run_concurrently(warehouse.spark, write_master, write_rejected)
        )
        report = LoadReport(
            loaded_count, loaded_duplicates + rejected_duplicates, rejected_count
        )
        reset_merge_state(txn, MASTER_TABLE)
        txn.marks[LAST_LOAD] = asdict(report)
    log.info("published the master in %s: %s", warehouse.root, report)
    return report


def ensure_warehouse_loaded(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the warehouse, first publishing a master table from the raw tables if it has none."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(MASTER_TABLE):
        tables = build_cleaned_tables(spark, data_dir)
        master_df = master.build_partitioned_master(
            tables, master.build_duplicate_key_filters(tables), MASTER_LAYOUT
        ).to(MASTER)
        full_refresh(master_df, warehouse, MASTER_TABLE, MASTER_KEY, MASTER_LAYOUT)
    return warehouse


def read_staged_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read the master's five staged source tables, skipping any missing from the snapshot."""
    return {name: snapshot.read(name) for name in MASTER_SOURCES if snapshot.has(name)}


def master_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five cleaned tables into the master schema without enforcing key constraints."""
    return master.build_extract(build_cleaned_tables(spark, data_dir))


def etl_master_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a full refresh and return the newly published master table."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_etl(read_tables(spark, data_dir), warehouse)
    return warehouse.read(MASTER_TABLE)


def run_strict_etl(raw_tables: TableMap, warehouse: Warehouse) -> DataFrame:
    """Run the load only if all quality checks pass. Record and return the check results."""
    checks = load_audit.run_load_checks(raw_tables).collect()
    failed = [check.gate for check in checks if not check.passed]
    if failed:
        log.warning("kept the published master; failed gates: %s", ", ".join(failed))
    else:
        run_etl(raw_tables, warehouse)
    with warehouse.release() as txn:
        master_count = txn.read(MASTER_TABLE).count() if txn.has(MASTER_TABLE) else 0
        report = create_literal_df(
            warehouse.spark,
            [
                dict(check.asDict(), published=not failed, master_rows=master_count)
                for check in checks
            ],
            "gate string, violations bigint, passed boolean, published boolean, master_rows bigint",
        )
        txn.append(
            ATTEMPTS_TABLE,
            prepend_literal_columns(report, attempted_at=current_timestamp()),
        )
    return report


def etl_all_or_nothing_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the master table only if no rows or values would be lost; return the check results.

    If there is no master table yet, a non-strict load creates it first, so readers always have one.
    """
    warehouse = ensure_warehouse_loaded(spark, data_dir, warehouse_dir)
    return run_strict_etl(read_tables(spark, data_dir), warehouse)


def master_build_with_uuid(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish ``master_uuid``, keyed by canonical UUIDs, and return each row's load outcome."""
    with ensure_warehouse_loaded(spark, data_dir, warehouse_dir).release() as txn:
        master_df = txn.read(MASTER_TABLE)
        validated = master.check_uuid_normalization(master_df)
        is_loadable = col("outcome") == "loaded"
        normalized = validated.filter(is_loadable).withColumn(
            "user_id", col("user_uuid")
        )
        normalized = master.repartition_master_rows(
            normalized.select(*MASTER_COLUMNS), master_df, MASTER_LAYOUT
        )
        loaded, quarantined = run_concurrently(
            spark,
            partial(txn.replace, UUID_TABLE, normalized, MASTER_LAYOUT),
            partial(txn.replace, UUID_QUARANTINE_TABLE, validated.filter(~is_loadable)),
        )
        written = loaded.unionByName(quarantined.select(*MASTER_COLUMNS))
        _, counts = run_concurrently(
            spark,
            partial(enforce_key, loaded, MASTER_KEY, UUID_TABLE),
            reconcile_counts(master_df, written).first,
        )
        if counts.difference:
            raise IncompleteLoadError(f"{UUID_TABLE} is incomplete: {counts.asDict()}")
    return validated.select(*MASTER_KEY, "user_uuid", "well_formed", "outcome")


def load_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the master table and reconcile its row count with the source enrollments."""
    warehouse = Warehouse(spark, warehouse_dir)
    report = run_etl(read_tables(spark, data_dir), warehouse)
    snapshot = warehouse.snapshot()
    outcome_counts = {
        "dropped_copies": report.dropped_copies,
        "rejected_rows": report.rejected_rows,
        "loaded_rows": snapshot.read(MASTER_TABLE).count(),
    }
    return (
        load_audit.count_enrollment_join_outcomes(read_staged_tables(snapshot))
        .withColumns(
            {name: lit(count).cast("bigint") for name, count in outcome_counts.items()}
        )
        .withColumn("unexplained", col("extract_rows") - sum(outcome_counts.values()))
    )


def lookup_master(snapshot: Snapshot, column: str, value: str) -> DataFrame:
    """Return the master rows where ``column``, one of ``LOOKUP_COLUMNS``, equals ``value``."""
    if column not in LOOKUP_COLUMNS:
        raise ValueError(
            f"the master is stored for lookups on {LOOKUP_COLUMNS}, not {column!r}"
        )
    return snapshot.lookup(MASTER_TABLE, column, value)


def master_lookup_layout(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a point lookup on the master table for each lookup column's minimum non-empty value."""
    snapshot = ensure_warehouse_loaded(spark, data_dir, warehouse_dir).snapshot()
    min_exprs = (F.min(nullif(column, lit(""))) for column in LOOKUP_COLUMNS)
    min_values = snapshot.read(MASTER_TABLE).agg(*min_exprs).first()
    return union_all(
        lookup_master(snapshot, column, value).select(
            lit(column).alias("lookup_column"),
            col(column).alias("lookup_value"),
            *MASTER_KEY,
            "apply_date",
            "status",
        )
        for column, value in zip(LOOKUP_COLUMNS, min_values)
    )


def append_enrollments(
    warehouse: Warehouse, enrollments: DataFrame, parents: TableMap
) -> DataFrame:
    """Append master rows for raw enrollments with new, non-conflicting keys, and reject the rest.

    ``parents`` are the other four cleaned tables. Returns each key's ``outcome``, and publishes the
    batch's rejected rows as ``master_refused``.
    """
    with warehouse.release() as txn:
        incoming = cleaning.clean_enrollments(enrollments)
        user_filter = Sieve.of(master.applications(incoming), "user_id")
        filtered_parents = {
            "accounts": user_filter.suspects(parents["accounts"]),
            "learners": user_filter.suspects(parents["learners"]),
            "cohorts": master.get_referenced_cohorts(parents, incoming),
        }
        tables = {
            **parents,
            **materialize_all(filtered_parents),
            "enrollments": incoming,
        }
        batch = materialize(master.build_distinct_extract(tables).drop("copies"))
        outcomes = materialize(master.check_append_batch(batch, txn.read(MASTER_TABLE)))
        validated = join_lookup(
            batch, outcomes.drop("batch_rows"), MASTER_KEY, match_nulls=True
        )
        should_append = col("outcome") == "appended"
        txn.append(MASTER_TABLE, validated.filter(should_append).drop("outcome"))
        # Existing and new rows can only conflict on keys present in the batch.
        affected_rows = bloom_filter_by_batch_keys(
            txn.read(MASTER_TABLE), outcomes, MASTER_KEY
        )
        run_concurrently(
            warehouse.spark,
            partial(enforce_key, affected_rows, MASTER_KEY, MASTER_TABLE),
            partial(txn.replace, REFUSED_TABLE, validated.filter(~should_append)),
        )
    return outcomes


def master_append_batch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the change feed's newly allocated applications to the master, keeping keys unique."""
    warehouse = ensure_warehouse_loaded(spark, data_dir, warehouse_dir)
    updates = read_table(spark, data_dir, "enrollment_updates")
    allocated = updates.filter((col("status") == ALLOCATED) & ~changes.is_delete())
    parents = {
        **build_cleaned_tables(spark, data_dir),
        **read_staged_tables(warehouse.snapshot()),
    }
    outcomes = append_enrollments(
        warehouse, allocated.select(*ENROLLMENTS.names), parents
    )
    master_count = warehouse.read(MASTER_TABLE).count()
    return outcomes.withColumn("master_rows", lit(master_count).cast("bigint"))
