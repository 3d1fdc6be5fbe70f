"""Ingestion jobs for CSV exports from the ad platform and the cohort planners."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from rollbook.jobs.staging import ensure_staged, merge_log_name
from rollbook.operators.duplicates import deduplicate
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.plans import changes, cleaning, marketing
from rollbook.schemas import CAMPAIGNS, COHORTS
from rollbook.session import run_concurrently
from rollbook.sources import csv_files
from rollbook.sources.csv_files import malformed_records, get_valid_records
from rollbook.sources.folders import materialize, new_temp_path
from rollbook.sources.landing import land_files
from rollbook.sources.raw import read_table
from rollbook.sources.warehouse import Transaction, Warehouse

# Warehouse property that stores the directory of the current cleaned CSV files.
CLEANED_CAMPAIGN_FILES = "campaigns_csv"


def write_landing_files(files: DataFrame) -> str:
    """Write the file contents to a new shared landing directory and return its path."""
    landing_dir = new_temp_path(files.sparkSession, "landing")
    land_files(files, landing_dir)
    return landing_dir


def clean_campaign_files(landing_dir: str, warehouse: Warehouse) -> DataFrame:
    """Clean a directory of raw ad reports and publish them as CSV, replacing the previous output."""
    records = materialize(csv_files.ingest_csv(warehouse.spark, landing_dir, CAMPAIGNS))
    cleaned = cleaning.clean_campaigns(get_valid_records(records).drop("file_name"))
    with warehouse.release() as txn:
        output_dir = f"{warehouse.root}/{CLEANED_CAMPAIGN_FILES}/{uuid4().hex}"
        txn.marks[CLEANED_CAMPAIGN_FILES] = output_dir
        return run_concurrently(
            warehouse.spark,
            partial(csv_files.csv_export, cleaned, output_dir),
            partial(
                txn.replace, "campaign_files_quarantine", malformed_records(records)
            ),
        )[0]


def campaign_export_cleanup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the exported ad reports, write them as CSV, and quarantine malformed records."""
    landing_dir = write_landing_files(read_table(spark, data_dir, "campaign_exports"))
    return clean_campaign_files(landing_dir, Warehouse(spark, warehouse_dir))


def export_footer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ad report's footer totals with its data rows."""
    files = read_table(spark, data_dir, "campaign_exports")
    records = csv_files.parse_records(csv_files.split_lines(files), CAMPAIGNS)
    return marketing.reconcile_footers(files, records)


def _filter_new_files(df: DataFrame, txn: Transaction, log_table: str) -> DataFrame:
    if not txn.has(log_table):
        return df
    return join_lookup(
        df, txn.read(log_table).select("file_name"), "file_name", "left_anti"
    )


def ingest_cohort_files(landing_dir: str, warehouse: Warehouse) -> DataFrame:
    """Append records from unprocessed cohort files to ``cohort_records`` and return that table.

    ``cohort_files`` tracks the processed files, with their loaded and malformed record counts.
    """
    with warehouse.release() as txn:
        lines = csv_files.read_lines(warehouse.spark, landing_dir)
        new_lines = _filter_new_files(lines, txn, "cohort_files")
        records = materialize(csv_files.parse_records(new_lines, COHORTS))
        file_stats = records.groupBy("file_name").agg(
            count_if(~col("malformed")).alias("loaded_records"),
            count_if("malformed").alias("malformed_records"),
        )
        outputs = {
            "cohort_records": cleaning.clean_cohorts(get_valid_records(records)),
            "cohort_files_quarantine": malformed_records(records),
            "cohort_files": file_stats,
        }
        run_concurrently(
            txn.spark, *(partial(txn.append, *item) for item in outputs.items())
        )
    return txn.read("cohort_records")


def cohort_export_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the exported cohort files into a typed table, processing each file exactly once."""
    landing_dir = write_landing_files(read_table(spark, data_dir, "cohort_exports"))
    return ingest_cohort_files(landing_dir, Warehouse(spark, warehouse_dir))


def merge_cohort_files(txn: Transaction, files: DataFrame) -> None:
    """Upsert exported files into ``cohorts``, keeping each cohort's record from the latest file."""
    log_table = merge_log_name("cohorts")
    new_files = _filter_new_files(files, txn, log_table)
    parsed = materialize(
        csv_files.parse_records(csv_files.split_lines(new_files), COHORTS)
    )
    records = cleaning.clean_cohorts(get_valid_records(parsed))
    deduplicated = changes.deduplicate_cohort_records(records)
    latest = deduplicate(deduplicated, "cohort_code", changes.COHORT_VERSION_ORDER)
    existing = filter_by_batch_keys(txn.read("cohorts"), parsed, "cohort_code")
    already_merged = existing.filter(isnotnull("file_name"))
    updates = changes.filter_newer_records(
        latest, already_merged, "cohort_code", changes.COHORT_VERSION_ORDER
    )
    rejected = changes.get_rejected_cohort_records(records, deduplicated)
    # Without a merge log all files are reprocessed, so appending would duplicate earlier rejects.
    write_rejects = txn.append if txn.has(log_table) else txn.replace
    run_concurrently(
        txn.spark,
        partial(txn.upsert, "cohorts", updates, ["cohort_code"]),
        partial(write_rejects, "cohorts_quarantine", malformed_records(parsed)),
        partial(write_rejects, "cohorts_rejected", rejected),
        partial(txn.append, log_table, new_files.select("file_name")),
    )


def cohort_export_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the exported cohort files into the ``cohorts`` table."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_staged(
        warehouse, data_dir, "cohorts", file_name="string", landed_at="timestamp"
    )
    with warehouse.release() as txn:
        merge_cohort_files(txn, read_table(spark, data_dir, "cohort_exports"))
    return txn.read("cohorts").drop("landed_at")
