"""Jobs that propose changes for staff review, published separately from the source data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.loads import build_cleaned_tables
from rollbook.operators.frames import prepend_literal_columns, union_all
from rollbook.plans import cleaning, key_repair, raw_audit, waitlist
from rollbook.schemas import EXPORT_TIME
from rollbook.session import run_concurrently
from rollbook.sources.raw import read_tables
from rollbook.sources.sinks import full_refresh
from rollbook.sources.warehouse import Warehouse

REPAIR_LOG = "key_repairs"
REPAIR_EFFECT = "key_repair_effect"
PLACEMENTS = "proposed_placements"


def orphan_key_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair foreign keys with padding, case or prefix errors and report the remaining orphans.

    Publishes the cleaned tables as ``learners_repaired`` and ``enrollments_repaired``, and the
    orphan counts before and after repair as ``key_repair_effect``.
    """
    raw = read_tables(spark, data_dir)
    with Warehouse(spark, warehouse_dir).release() as release:
        repairs_df = release.replace(REPAIR_LOG, key_repair.build_repair_log(raw))
        child_tables = cleaning.clean_tables(
            key_repair.apply_key_repairs(raw, repairs_df)
        )
        writes = (
            partial(release.replace, f"{name}_repaired", df)
            for name, df in child_tables.items()
        )
        before = cleaning.clean_tables(raw)
        after = {**before, **dict(zip(child_tables, run_concurrently(spark, *writes)))}
        stages = {"before": before, "after": after}.items()
        orphan_counts = (
            prepend_literal_columns(
                raw_audit.count_orphans_by_relationship(tables), stage=name
            )
            for name, tables in stages
        )
        release.replace(REPAIR_EFFECT, union_all(orphan_counts))
    return repairs_df


def waitlist_placement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_start: date = EXPORT_TIME.date(),
) -> DataFrame:
    """Propose cohorts for waitlisted applications in FIFO order without exceeding capacity."""
    tables = build_cleaned_tables(spark, data_dir)
    placements_df = waitlist.place(
        waitlist.get_waiting_requests(tables),
        waitlist.get_available_cohorts(tables, first_start),
    )
    return full_refresh(placements_df, Warehouse(spark, warehouse_dir), PLACEMENTS)
