"""Validate streaming enrollment changes, staging valid rows and quarantining invalid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.frames import TableMap, cached, prepend_literal_columns
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.plans.cleaning import clean_enrollments
from rollbook.plans.master import applications
from rollbook.schemas import STAGING_KEYS
from rollbook.session import run_concurrently
from rollbook.sources.raw import read_tables
from rollbook.sources.warehouse import Transaction, Warehouse
from rollbook.streaming.replay import replay
from rollbook.streaming.sinks import (
    create_tables_if_missing,
    build_deduplicating_writer,
)

ACCEPTED = "accepted_changes"
QUARANTINED = "quarantined_changes"
COLUMNS = {
    "update_id": "bigint",
    "change_type": "string",
    "user_id": "string",
    "opportunity_id": "string",
    "cohort_code": "string",
    "apply_date": "timestamp",
    "status": "string",
    "verdict": "string",
}
PARENT_KEYS = {
    "opportunities": "opportunity_id",
    "cohorts": "cohort_code",
    "accounts": "user_id",
}


def validate_changes(updates: DataFrame, parents: TableMap) -> DataFrame:
    """Clean and cast changes, setting ``verdict`` to the first rejection reason or ``accepted``."""
    joined_df = batch_df = applications(
        clean_enrollments(updates),
        keep=["update_id", "change_type", isnotnull("apply_date").alias("has_date")],
    )
    for name, join_key in PARENT_KEYS.items():
        keys_df = filter_by_batch_keys(
            parents[name].select(join_key), batch_df, join_key
        )
        lookup_df = prepend_literal_columns(
            keys_df if name in STAGING_KEYS else keys_df.distinct(),
            **{f"in_{name}": True},
        )
        joined_df = join_lookup(joined_df, lookup_df, join_key, "left")
    verdict = (
        when(isnull("in_accounts"), "unknown_user")
        .when(isnull("in_opportunities"), "unknown_opportunity")
        .when(isnotnull("cohort_code") & isnull("in_cohorts"), "unknown_cohort")
        .when(col("has_date") & isnull("apply_date"), "bad_date")
        .otherwise("accepted")
    )
    return joined_df.withColumn("verdict", verdict).select(*COLUMNS)


def staging_writer(
    updates: DataFrame, parents: TableMap, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends each change exactly once to the staging or quarantine table."""
    create_tables_if_missing(warehouse, {ACCEPTED: COLUMNS, QUARANTINED: COLUMNS})

    def route_changes(txn: Transaction, batch_df: DataFrame) -> None:
        is_accepted = col("verdict") == "accepted"
        with cached(validate_changes(batch_df, parents)) as validated_df:
            run_concurrently(
                txn.spark,
                partial(txn.log, ACCEPTED, validated_df.filter(is_accepted)),
                partial(txn.log, QUARANTINED, validated_df.filter(~is_accepted)),
            )

    return build_deduplicating_writer(updates, warehouse, ACCEPTED, route_changes)


def stream_enrollment_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Validate the enrollment stream and return the union of accepted and quarantined changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    parents = read_tables(spark, data_dir, PARENT_KEYS)
    build_writer = partial(staging_writer, parents=parents, warehouse=warehouse)
    replay(warehouse, ACCEPTED, data_dir, ["enrollment_updates"], build_writer, batches)
    snapshot = warehouse.snapshot()
    return snapshot.read(ACCEPTED).unionByName(snapshot.read(QUARANTINED))
