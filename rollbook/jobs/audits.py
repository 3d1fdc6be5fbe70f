"""Data quality audits of the raw tables and the joined data."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.loads import REJECTED_TABLE, build_cleaned_tables
from rollbook.operators.frames import prepend_literal_columns
from rollbook.operators.profiling import distinct_values
from rollbook.plans import cleaning, load_audit, master, raw_audit
from rollbook.schemas import EXPORT_TIME, RAW_TABLES
from rollbook.session import run_concurrently
from rollbook.sources.raw import read_tables, read_table
from rollbook.sources.sinks import full_refresh
from rollbook.sources.warehouse import Warehouse


def _run_audit(
    spark: SparkSession, data_dir: str, table: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    as_of_date = as_of.astimezone(timezone.utc).date()
    return raw_audit.audit_table(table, read_table(spark, data_dir, table), as_of_date)


def audit_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untrimmed strings, malformed emails and birth dates, and duplicate ids."""
    return _run_audit(spark, data_dir, "accounts")


def audit_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untrimmed strings, missing id prefixes and duplicate ids in education profiles."""
    return _run_audit(spark, data_dir, "learners")


def audit_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed keys, cohort codes and application timestamps."""
    return _run_audit(spark, data_dir, "enrollments")


def audit_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untrimmed strings, invalid or duplicate ids and codes, and invalid tracking questions."""
    return _run_audit(spark, data_dir, "opportunities")


def audit_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Find wrong constants, invalid or duplicate codes, out-of-range epochs and negative sizes."""
    return _run_audit(spark, data_dir, "cohorts", as_of)


def audit_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untrimmed labels, negative metrics and duplicate campaign names."""
    return _run_audit(spark, data_dir, "campaigns")


def raw_audit_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Publish a combined report of all duplicate, format, missing-value and orphan checks."""
    as_of_date = as_of.astimezone(timezone.utc).date()
    report = raw_audit.audit_raw(read_tables(spark, data_dir, RAW_TABLES), as_of_date)
    return full_refresh(report, Warehouse(spark, warehouse_dir), "raw_audit")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows that reference a nonexistent user, opportunity or cohort."""
    return raw_audit.orphan_keys(read_tables(spark, data_dir))


def orphan_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan and null keys before and after cleaning, which can introduce null keys."""
    raw = read_tables(spark, data_dir)
    raw_counts = prepend_literal_columns(
        raw_audit.count_orphans_by_relationship(raw), stage="raw"
    )
    cleaned_counts = prepend_literal_columns(
        raw_audit.count_orphans_by_relationship(cleaning.clean_tables(raw)),
        stage="cleaned",
    )
    return raw_counts.unionByName(cleaned_counts)


def master_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Audit the joined data and publish violations by key, rule results and distinct statuses."""
    tables = build_cleaned_tables(spark, data_dir)
    extract = master.build_weighted_extract(tables, load_audit.AUDITED_COLUMNS)
    findings = load_audit.audit_master(extract, as_of, weight="copies")
    statuses = distinct_values(
        master.build_weighted_extract(tables, ["status"]), "status"
    )
    with Warehouse(spark, warehouse_dir).release() as txn:
        stored_findings, _ = run_concurrently(
            spark,
            partial(txn.replace, "master_findings", findings),
            partial(txn.replace, "master_statuses", statuses),
        )
        txn.replace(
            "master_verdicts", load_audit.summarize_audit(stored_findings, as_of)
        )
    return stored_findings


def master_quality_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Build a single-row data quality scorecard for the joined data."""
    extract = master.build_weighted_extract(
        build_cleaned_tables(spark, data_dir), load_audit.SCORECARD_COLUMNS
    )
    return load_audit.build_scorecard(extract, as_of, weight="copies")


def rejected_key_causes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Identify the source table responsible for each key that the load rejects."""
    snapshot = Warehouse(spark, warehouse_dir).snapshot()
    if snapshot.has(REJECTED_TABLE):
        return load_audit.find_rejection_causes(snapshot.read(REJECTED_TABLE))
    return load_audit.find_rejection_causes(
        master.rejected_rows(build_cleaned_tables(spark, data_dir))
    )
