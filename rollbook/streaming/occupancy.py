"""Streaming cohort head counts, updated as applications are assigned, moved, completed or deleted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from rollbook.jobs.merges import merge_enrollment_changes
from rollbook.operators.joins import filter_by_batch_keys
from rollbook.plans.changes import APPLICATION_KEY, get_enrollment_upserts
from rollbook.plans.cleaning import clean_enrollments
from rollbook.schemas import ALLOCATED, COMPLETED, DROPPED_OUT, STARTED
from rollbook.sources.folders import materialize
from rollbook.sources.raw import read_table
from rollbook.sources.warehouse import Transaction, Warehouse
from rollbook.streaming.replay import replay
from rollbook.streaming.sinks import merge_totals, build_batch_writer

OCCUPANCY_TABLE = "cohort_occupancy"
LIVE_ENROLLMENTS_TABLE = "live_enrollments"


def count_placements(enrollments: DataFrame, sign: int = 1) -> DataFrame:
    """Count placements per cohort by status. A ``sign`` of -1 gives the deltas for removed rows."""
    status = col("status")
    predicates = {
        "placements": lit(True),
        "active": status.isin(ALLOCATED, STARTED),
        "completed": status == COMPLETED,
        "dropped": status == DROPPED_OUT,
    }
    return (
        enrollments.filter(isnotnull("assigned_cohort"))
        .groupBy("assigned_cohort")
        .agg(
            *(
                (count_if(predicate) * sign).alias(name)
                for name, predicate in predicates.items()
            )
        )
    )


def move_head_counts(release: Transaction, updates: DataFrame) -> None:
    """Merge a micro-batch and incrementally update the counts from the replaced and added rows."""
    pre_merge_df = release.read(LIVE_ENROLLMENTS_TABLE)
    applied_changes_df = merge_enrollment_changes(
        release, updates, LIVE_ENROLLMENTS_TABLE
    )
    decrements_df = count_placements(
        filter_by_batch_keys(pre_merge_df, applied_changes_df, APPLICATION_KEY), -1
    )
    deltas_df = materialize(
        decrements_df.unionByName(
            count_placements(get_enrollment_upserts(applied_changes_df))
        )
    )
    cohort_key = ["assigned_cohort"]
    counts_df = merge_totals(
        filter_by_batch_keys(release.read(OCCUPANCY_TABLE), deltas_df, cohort_key),
        deltas_df,
        cohort_key,
    )
    release.upsert(
        OCCUPANCY_TABLE,
        counts_df.filter(col("placements") > 0),
        cohort_key,
        remove=deltas_df,
    )


def occupancy_writer(
    updates: DataFrame, enrollments: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that maintains ``cohort_occupancy``, seeded from the raw ``enrollments`` export."""
    with warehouse.release() as release:
        if not release.has(OCCUPANCY_TABLE):
            initial_df = release.replace(
                LIVE_ENROLLMENTS_TABLE, clean_enrollments(enrollments)
            )
            release.replace(OCCUPANCY_TABLE, count_placements(initial_df))
    return build_batch_writer(updates, warehouse, OCCUPANCY_TABLE, move_head_counts)


def stream_cohort_occupancy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Incrementally update each cohort's head count from the enrollment feed."""
    warehouse = Warehouse(spark, warehouse_dir)
    enrollments = read_table(spark, data_dir, "enrollments")
    writer_factory = partial(
        occupancy_writer, enrollments=enrollments, warehouse=warehouse
    )
    replay(
        warehouse,
        OCCUPANCY_TABLE,
        data_dir,
        ["enrollment_updates"],
        writer_factory,
        num_batches,
    )
    return warehouse.read(OCCUPANCY_TABLE)
