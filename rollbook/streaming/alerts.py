"""Alerts for new applications that have had no decision by their deadline.

An alert is raised only once the late-arrival threshold has passed after the deadline. Files can
still land out of order, so all decisions are retained, and an on-time decision that arrives after
its alert retracts that alert.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.dates import to_micros, add_duration, time_bucket
from rollbook.functions.logic import is_true
from rollbook.functions.text import is_missing
from rollbook.operators.frames import cached, record
from rollbook.operators.joins import join_lookup, filter_by_batch_keys
from rollbook.plans.changes import (
    APPLICATION_KEY,
    is_delete,
    is_insert,
    is_missing_application_key,
)
from rollbook.schemas import REJECTED, WITHDRAWN
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import Transaction, Warehouse
from rollbook.streaming.feeds import LATE_ARRIVAL_THRESHOLD, is_late
from rollbook.streaming.replay import replay
from rollbook.streaming.sinks import (
    create_tables_if_missing,
    build_deduplicating_writer,
)

DECISION_TIMEOUT = timedelta(hours=336)

ALERTS_TABLE = "undecided_alerts"
UNDECIDED_TABLE = "undecided_applications"
DECISIONS_TABLE = "application_decisions"
_DECISION_SCHEMA = {
    "enrollment_id": "string",
    "learner_id": "string",
    "changed_at": "timestamp",
}
_INSERT_SCHEMA = {"update_id": "bigint", **_DECISION_SCHEMA, "deadline": "timestamp"}
TABLE_SCHEMAS = {
    ALERTS_TABLE: _INSERT_SCHEMA,
    UNDECIDED_TABLE: _INSERT_SCHEMA,
    DECISIONS_TABLE: _DECISION_SCHEMA,
}

# Key in ``marks`` for the maximum event time seen so far, in epoch microseconds.
LATEST_CHANGE_MARKER = "undecided_latest_change"


def _is_decision() -> Column:
    has_cohort = ~is_missing(col("assigned_cohort"))
    return is_delete() | col("status").isin(REJECTED, WITHDRAWN) | has_cohort


def find_undecided_applications(
    inserts_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return inserts whose application has no decision between ``changed_at`` and ``deadline``.

    Event time is bucketed by ``DECISION_TIMEOUT``. Each insert is then compared only with the last
    decision in its own bucket and the first in the next, however many its application has.
    """
    bucket = time_bucket("changed_at", DECISION_TIMEOUT)
    event_time = col("changed_at")
    bucket_entries = array(
        record(slot=bucket, own=event_time, following=None),
        record(slot=bucket - 1, own=None, following=event_time),
    )
    decision_bounds_df = (
        decisions_df.select(*APPLICATION_KEY, inline(bucket_entries))
        .groupBy(*APPLICATION_KEY, "slot")
        .agg(F.max("own").alias("own"), F.min("following").alias("following"))
    )
    is_decided_on_time = is_true(
        (col("own") >= event_time) | (col("following") <= col("deadline"))
    )
    bucketed_df = inserts_df.withColumn("slot", bucket)
    join_key = [*APPLICATION_KEY, "slot"]
    return join_lookup(
        bucketed_df,
        decision_bounds_df,
        join_key,
        "left_anti",
        only_if=is_decided_on_time,
    ).drop("slot")


def track_decisions(release: Transaction, updates: DataFrame) -> None:
    """Process a micro-batch: alert on overdue applications and retract alerts for those decided on time."""
    [batch_max_micros] = updates.agg(F.max(unix_micros("changed_at"))).first()
    if batch_max_micros is None:
        return
    release.marks[LATEST_CHANGE_MARKER] = max_event_micros = max(
        batch_max_micros, release.marks.get(LATEST_CHANGE_MARKER, batch_max_micros)
    )
    is_overdue = unix_micros("deadline") < max_event_micros - to_micros(
        LATE_ARRIVAL_THRESHOLD
    )

    new_decisions_df = release.log(
        DECISIONS_TABLE, updates.filter(_is_decision()).select(*_DECISION_SCHEMA)
    )
    new_inserts_df = updates.filter(is_insert()).withColumn(
        "deadline", add_duration("changed_at", DECISION_TIMEOUT)
    )
    inserts_df = release.read(UNDECIDED_TABLE).unionByName(
        new_inserts_df.select(*_INSERT_SCHEMA)
    )
    decisions_df = filter_by_batch_keys(
        release.read(DECISIONS_TABLE), updates, APPLICATION_KEY
    )
    alerts_df = filter_by_batch_keys(
        release.read(ALERTS_TABLE), new_decisions_df, APPLICATION_KEY
    )
    retracted_df = alerts_df.subtract(
        find_undecided_applications(alerts_df, new_decisions_df)
    )
    with cached(find_undecided_applications(inserts_df, decisions_df)) as undecided_df:
        run_concurrently(
            release.spark,
            partial(release.replace, UNDECIDED_TABLE, undecided_df.filter(~is_overdue)),
            partial(
                release.upsert,
                ALERTS_TABLE,
                undecided_df.filter(is_overdue),
                ["update_id"],
                retracted_df,
            ),
        )


def alerts_writer(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that adds each overdue application to ``undecided_alerts`` once."""
    create_tables_if_missing(warehouse, TABLE_SCHEMAS)
    valid_df = updates.filter(~is_late() & ~is_missing_application_key())
    return build_deduplicating_writer(
        valid_df, warehouse, ALERTS_TABLE, track_decisions
    )


def stream_unassigned_applications(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Raise an alert for each new application that has had no decision after 14 days."""
    warehouse = Warehouse(spark, warehouse_dir)
    writer_factory = partial(alerts_writer, warehouse=warehouse)
    replay(
        warehouse,
        ALERTS_TABLE,
        data_dir,
        ["enrollment_updates"],
        writer_factory,
        num_batches,
    )
    return warehouse.read(ALERTS_TABLE)
