"""Streaming daily metrics for the enrollment feed: new applications and data quality."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.dates import utc_day
from rollbook.operators.joins import join_lookup
from rollbook.operators.rules import violates_any
from rollbook.plans.changes import is_insert, is_missing_application_key
from rollbook.plans.raw_audit import enrollment_rules
from rollbook.sources.feeds import first_deliveries
from rollbook.sources.raw import read_table
from rollbook.sources.warehouse import Transaction, Warehouse
from rollbook.streaming.feeds import is_late
from rollbook.streaming.replay import replay
from rollbook.streaming.sinks import (
    merge_totals,
    create_tables_if_missing,
    get_ledger_table_name,
    build_batch_writer,
    build_deduplicating_writer,
)

DAILY_APPLICATIONS_TABLE = "daily_applications"
FEED_QUALITY_TABLE = "feed_quality"

# Raise an alert when more than this percentage of a day's changes are malformed.
ALERT_THRESHOLD_PERCENT = 2
SLOW_DELIVERY_THRESHOLD = timedelta(hours=24)


def _flags_to_ints(flags: Mapping[str, Column]) -> list[Column]:
    return [when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()]


def applications_writer(
    updates: DataFrame, opportunities: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build the ``daily_applications`` writer: on-time and late insert counts per day and category."""
    key_schema = {"apply_day": "date", "category": "string"}
    flags = {"applications": ~is_late(), "late_applications": is_late()}
    create_tables_if_missing(
        warehouse,
        {DAILY_APPLICATIONS_TABLE: {**key_schema, **dict.fromkeys(flags, "bigint")}},
    )
    categories_df = opportunities.select(
        col("opportunity_id").alias("learner_id"), "category"
    )

    def process_batch(release: Transaction, inserts_df: DataFrame) -> None:
        deltas_df = join_lookup(inserts_df, categories_df, "learner_id", "left").select(
            utc_day("changed_at").alias("apply_day"), "category", *_flags_to_ints(flags)
        )
        totals_df = merge_totals(
            release.read(DAILY_APPLICATIONS_TABLE), deltas_df, list(key_schema)
        )
        release.replace(DAILY_APPLICATIONS_TABLE, totals_df)

    return build_deduplicating_writer(
        updates.filter(is_insert()), warehouse, DAILY_APPLICATIONS_TABLE, process_batch
    )


def quality_writer(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build the ``feed_quality`` writer: delivery, change and defect counts per day received."""
    received_day = utc_day("received_at").alias("received_day")
    flags = {
        "changes": lit(True),
        "late_changes": is_late(SLOW_DELIVERY_THRESHOLD),
        "missing_keys": is_missing_application_key(),
        "malformed": violates_any(enrollment_rules()),
    }
    count_schema = dict.fromkeys(["deliveries", *flags], "bigint")
    create_tables_if_missing(
        warehouse,
        {
            FEED_QUALITY_TABLE: {
                "received_day": "date",
                **count_schema,
                "alert": "boolean",
            }
        },
    )
    exceeds_threshold = (
        col("malformed") * 100 > col("changes") * ALERT_THRESHOLD_PERCENT
    )

    def process_batch(release: Transaction, batch_df: DataFrame) -> None:
        with first_deliveries(
            release, get_ledger_table_name(FEED_QUALITY_TABLE), batch_df
        ) as changes_df:
            deltas_df = batch_df.select(
                received_day, lit(1).alias("deliveries")
            ).unionByName(
                changes_df.select(received_day, *_flags_to_ints(flags)),
                allowMissingColumns=True,
            )
            totals_df = merge_totals(
                release.read(FEED_QUALITY_TABLE).drop("alert"),
                deltas_df,
                ["received_day"],
            )
            release.replace(
                FEED_QUALITY_TABLE, totals_df.withColumn("alert", exceeds_threshold)
            )

    return build_batch_writer(updates, warehouse, FEED_QUALITY_TABLE, process_batch)


def stream_daily_applications(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Update the dashboard's daily application counts, counting late arrivals separately."""
    warehouse = Warehouse(spark, warehouse_dir)
    opportunities = read_table(spark, data_dir, "opportunities")
    writer_factory = partial(
        applications_writer, opportunities=opportunities, warehouse=warehouse
    )
    replay(
        warehouse,
        DAILY_APPLICATIONS_TABLE,
        data_dir,
        ["enrollment_updates"],
        writer_factory,
        num_batches,
    )
    return warehouse.read(DAILY_APPLICATIONS_TABLE)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Run data quality checks on the enrollment feed and flag days above the alert threshold."""
    warehouse = Warehouse(spark, warehouse_dir)
    writer_factory = partial(quality_writer, warehouse=warehouse)
    replay(
        warehouse,
        FEED_QUALITY_TABLE,
        data_dir,
        ["enrollment_updates"],
        writer_factory,
        num_batches,
    )
    return warehouse.read(FEED_QUALITY_TABLE)
