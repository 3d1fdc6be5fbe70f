"""Sessionize each learner's new applications into visits.

Spark's session windows emit a session only after it closes. Storing sessions in a table instead
makes open sessions visible immediately and lets an out-of-order event merge two existing sessions.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.dates import add_duration
from rollbook.functions.identifiers import user_key
from rollbook.functions.text import is_blank
from rollbook.operators.joins import filter_by_batch_keys
from rollbook.operators.timelines import merge_sessions
from rollbook.plans.changes import is_insert
from rollbook.sources.warehouse import Transaction, Warehouse
from rollbook.streaming.feeds import is_late
from rollbook.streaming.replay import replay
from rollbook.streaming.sinks import (
    create_tables_if_missing,
    build_deduplicating_writer,
)

VISITS = "application_visits"
COLUMNS = {
    "user_id": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "applications": "bigint",
}
SESSION_GAP = timedelta(minutes=30)


def extend_visits(release: Transaction, inserts: DataFrame) -> None:
    """Merge new applications with stored visits within the session gap and upsert the result."""
    applications = inserts.select(
        user_key("enrollment_id").alias("user_id"),
        col("changed_at").alias("first_at"),
        col("changed_at").alias("last_at"),
        lit(1).alias("applications"),
    )
    cutoff = applications.agg(add_duration(F.min("first_at"), -SESSION_GAP)).scalar()
    recent_visits = release.read(VISITS).filter(col("last_at") >= cutoff)
    candidate_visits = filter_by_batch_keys(recent_visits, applications, "user_id")
    intervals = candidate_visits.unionByName(applications)
    visits = merge_sessions(
        intervals, "user_id", "first_at", "last_at", "applications", SESSION_GAP
    )
    release.upsert(VISITS, visits, ["user_id", "first_at"], remove=candidate_visits)


def visits_writer(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that updates ``application_visits`` from inserts, excluding late arrivals."""
    create_tables_if_missing(warehouse, {VISITS: COLUMNS})
    inserts = updates.filter(
        is_insert() & ~is_late() & ~is_blank(user_key("enrollment_id"))
    )
    return build_deduplicating_writer(inserts, warehouse, VISITS, extend_visits)


def stream_application_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Sessionize each learner's new applications into visits as a real-time engagement metric."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_writer = partial(visits_writer, warehouse=warehouse)
    replay(warehouse, VISITS, data_dir, ["enrollment_updates"], build_writer, batches)
    return warehouse.read(VISITS)
