"""Resumable backfill of the master table's history, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from rollbook.functions.dates import utc_month_label
from rollbook.jobs.loads import get_current_master
from rollbook.operators.frames import create_literal_df
from rollbook.sources.folders import materialize
from rollbook.sources.layout import TableLayout
from rollbook.sources.warehouse import Warehouse

HISTORY_TABLE = "master_by_month"
UNKNOWN_MONTH = "unknown"

# Warehouse properties: the id of the last run with pending months, and each loaded month's run id.
LAST_RUN_PROPERTY = "backfill_run"
COMPLETED_MONTHS = "finished_months"


def materialize_by_month(master: DataFrame) -> DataFrame:
    """Add ``apply_month``, sort each partition by it, and materialize for reuse across batches."""
    month = coalesce(utc_month_label("apply_date"), lit(UNKNOWN_MONTH))
    return materialize(
        master.withColumn("apply_month", month).sortWithinPartitions("apply_month")
    )


def load_months(
    df: DataFrame,
    warehouse: Warehouse,
    before: str | None = None,
    months_per_step: int = 12,
) -> list[str]:
    """Load pending months from :func:`materialize_by_month` output and return the months loaded.

    ``before`` is an exclusive ``YYYY-MM`` upper bound. Each batch commits its rows atomically with
    the progress checkpoint, so a partially written month is never visible and is retried.
    """
    # Safe to collect: at most one row per calendar month.
    months = sorted(
        row.apply_month for row in df.select("apply_month").distinct().collect()
    )
    with warehouse.release() as txn:
        txn.create(HISTORY_TABLE, dict(df.dtypes), TableLayout(partition="apply_month"))
        completed, run_id = (
            txn.marks.get(COMPLETED_MONTHS, {}),
            txn.marks.get(LAST_RUN_PROPERTY, 0) + 1,
        )
        pending = [month for month in months if month not in completed]
        if pending:
            txn.marks[LAST_RUN_PROPERTY] = run_id
    months_to_load = [month for month in pending if before is None or month < before]
    for offset in range(0, len(months_to_load), months_per_step):
        batch_months = months_to_load[offset : offset + months_per_step]
        with warehouse.release() as txn:
            txn.append(HISTORY_TABLE, df.filter(col("apply_month").isin(*batch_months)))
            completed = {**completed, **dict.fromkeys(batch_months, run_id)}
            txn.marks[COMPLETED_MONTHS] = completed
    return months_to_load


def reload_month(df: DataFrame, warehouse: Warehouse, month: str) -> None:
    """Overwrite one completed month from :func:`materialize_by_month` output.

    Files in other partitions are not rewritten.
    """
    with warehouse.release() as txn:
        if month not in txn.marks.get(COMPLETED_MONTHS, {}):
            raise ValueError(f"{month} has not been loaded yet")
        month_key = create_literal_df(
            warehouse.spark, [{"apply_month": month}], "apply_month string"
        )
        month_df = df.filter(col("apply_month") == month)
        txn.upsert(HISTORY_TABLE, month_df, ["apply_month"], remove=month_key)


def build_month_report(warehouse: Warehouse) -> DataFrame:
    """Report each loaded month's run id, row and learner counts, and application date range."""
    snapshot = warehouse.snapshot()
    completed = snapshot.marks.get(COMPLETED_MONTHS, {})
    runs = create_literal_df(
        warehouse.spark,
        [
            {"apply_month": month, "loaded_by_run": run_id}
            for month, run_id in completed.items()
        ],
        "apply_month string, loaded_by_run int",
    )
    grouped = snapshot.read(HISTORY_TABLE).groupBy("apply_month")
    monthly_stats = grouped.agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("learners"),
        F.min("apply_date").alias("first_apply"),
        F.max("apply_date").alias("last_apply"),
    )
    return runs.join(monthly_stats, "apply_month")


def master_month_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pause_at: str = "2024-01",
) -> DataFrame:
    """Backfill the history in two runs: months before ``pause_at``, then all remaining months."""
    warehouse = Warehouse(spark, warehouse_dir)
    master_df = materialize_by_month(get_current_master(spark, data_dir))
    load_months(master_df, warehouse, before=pause_at)
    load_months(master_df, warehouse)
    return build_month_report(warehouse)
