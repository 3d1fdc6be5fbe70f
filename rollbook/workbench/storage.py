"""Queries that read, create, load and export tables."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.exports import write_landing_files
from rollbook.jobs.loads import get_current_master, run_etl
from rollbook.operators.frames import create_literal_df
from rollbook.plans.cleaning import (
    clean_accounts,
    clean_campaigns,
    clean_cohorts,
    clean_learners,
)
from rollbook.schemas import COHORTS, LEARNERS, MASTER, MASTER_KEY
from rollbook.sources import csv_files, sinks
from rollbook.sources.folders import new_temp_path
from rollbook.sources.raw import read_tables, read_table
from rollbook.sources.warehouse import Warehouse

ALL_ENROLLMENTS_SQL = "SELECT * FROM enrollments"


def all_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw enrollments table unchanged."""
    return read_table(spark, data_dir, "enrollments")


RAW_COHORT_RECORDS_SQL = r"""
SELECT file_name, fields[1] AS cohort_id, fields[2] AS cohort_code, fields[3] AS start_date,
       fields[4] AS end_date, try_cast(fields[5] AS INT) AS size
FROM {{csv_fields(cohort_exports)}}
WHERE len(fields) = 5
  AND (fields[5] IS NULL OR regexp_full_match(fields[5], '[+-]?\d+') AND size IS NOT NULL)
"""


def raw_cohort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records from the cohort landing files, before cleaning."""
    landing_dir = write_landing_files(read_table(spark, data_dir, "cohort_exports"))
    return csv_files.get_valid_records(
        csv_files.ingest_csv(spark, landing_dir, COHORTS)
    )


CAMPAIGNS_AS_CSV_SQL = "SELECT * FROM {{clean_campaigns}}"


def campaigns_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned campaigns as CSV and read them back."""
    campaigns_df = clean_campaigns(read_table(spark, data_dir, "campaigns"))
    return csv_files.csv_export(
        campaigns_df, new_temp_path(spark, "campaigns"), multi_line=True
    )


TYPED_LEARNER_TABLE_SQL = "SELECT * FROM learners"


def typed_learner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from an explicit schema and load the raw learner profiles into it."""
    warehouse = Warehouse(spark)
    sinks.create_table(warehouse, "learners", LEARNERS)
    return sinks.append_by_name(
        read_table(spark, data_dir, "learners"), warehouse, "learners"
    )


CLONED_COHORT_TABLE_SQL = "SELECT * FROM {{clean_cohorts}}"


def cloned_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with the schema of the cleaned cohorts and load them into it."""
    warehouse = Warehouse(spark)
    cohorts_df = clean_cohorts(read_table(spark, data_dir, "cohorts"))
    sinks.clone_schema(cohorts_df, warehouse, "cohorts")
    return sinks.append_by_name(cohorts_df, warehouse, "cohorts")


STAGED_ENROLLMENT_COPY_SQL = """
SELECT * FROM enrollments AS staged (learner_id, opportunity_id, cohort_code, apply_date, status)
"""


def staged_enrollment_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the raw enrollments by position into a staging table with descriptive column names."""
    warehouse = Warehouse(spark)
    raw_df = read_table(spark, data_dir, "enrollments")
    column_names = [
        "learner_id",
        "opportunity_id",
        "cohort_code",
        "apply_date",
        "status",
    ]
    sinks.clone_schema(raw_df.toDF(*column_names), warehouse, "enrollments")
    return sinks.append_by_position(raw_df, warehouse, "enrollments")


INSERTED_MASTER_SQL = "SELECT * FROM {{etl_master_refresh}}"


def inserted_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the master table and insert the joined rows, keyed by ``MASTER_KEY``."""
    warehouse = Warehouse(spark)
    sinks.create_table(warehouse, "master", MASTER)
    return sinks.append_by_name(
        get_current_master(spark, data_dir), warehouse, "master", MASTER_KEY
    )


REFRESHED_ACCOUNTS_SQL = "SELECT * FROM {{clean_accounts}}"


def refreshed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw accounts, then overwrite both data and schema with the cleaned accounts."""
    warehouse = Warehouse(spark)
    stored_df = sinks.full_refresh(
        read_table(spark, data_dir, "accounts"), warehouse, "accounts"
    )
    return sinks.full_refresh(
        clean_accounts(stored_df), warehouse, "accounts", key=["user_id"]
    )


SEARCHABLE_LEARNERS_SQL = "SELECT * FROM {{clean_learners}}"


def searchable_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned learner profiles, optimized for lookups by degree, country and user ID."""
    learners_df = clean_learners(read_table(spark, data_dir, "learners"))
    return sinks.write_for_lookup(
        learners_df,
        Warehouse(spark),
        "learners",
        "degree",
        sort=["user_id"],
        bloom=["country"],
    )


TRIAL_LOAD_REPORT_SQL = """
SELECT loaded_rows, dropped_copies, rejected_rows FROM {{load_reconciliation}}
"""


def trial_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL against a temporary warehouse and return the reconciliation row counts."""
    report = asdict(run_etl(read_tables(spark, data_dir), Warehouse(spark)))
    return create_literal_df(
        spark, [report], ", ".join(f"{name} bigint" for name in report)
    )
