"""Streaming sinks that commit each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.frames import cached
from rollbook.sources.feeds import first_deliveries
from rollbook.sources.warehouse import Transaction, Warehouse


def get_job_folder(warehouse: Warehouse, job: str) -> str:
    """Return the folder that holds a streaming job's checkpoint, alongside its output tables."""
    return f"{warehouse.root}/streams/{job}"


def create_tables_if_missing(
    warehouse: Warehouse, schemas: Mapping[str, Mapping[str, str]]
) -> None:
    """Create a job's missing tables so that they can be read before its first batch."""
    with warehouse.release() as txn:
        for name, columns in schemas.items():
            txn.create(name, columns)


@contextmanager
def _rebind_to_session(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield the batch bound to ``spark``, since a stream's session cannot optimize skewed joins."""
    view = f"batch_{uuid4().hex}"
    batch.createGlobalTempView(view)
    try:
        yield spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def build_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build an idempotent writer that calls ``process_batch(txn, batch_df)`` per micro-batch.

    The batch ID is committed in the same transaction as the changes. If the job stops before Spark
    checkpoints a committed batch, the retry is detected by its ID and skipped.
    """
    batch_id_key = f"{job}_batch"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _rebind_to_session(batch, warehouse.spark) as rebound_df, cached(
            rebound_df
        ) as batch_df:
            # Materialize the cache so that Spark plans joins using the batch's actual size.
            batch_df.write.format("noop").mode("append").save()
            with warehouse.release() as txn:
                if batch_id > txn.marks.get(batch_id_key, -1):
                    process_batch(txn, batch_df)
                    txn.marks[batch_id_key] = batch_id

    checkpoint = f"{get_job_folder(warehouse, job)}/checkpoint"
    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )


def get_ledger_table_name(job: str) -> str:
    """Return the name of the table that tracks a streaming job's ingested updates or files."""
    return f"{job}_seen"


def build_deduplicating_writer(
    updates: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Like :func:`build_batch_writer`, but deduplicate on ``update_id`` across all batches.

    Uses a ledger of processed IDs because a watermark would drop late-arriving updates.
    """

    def deduplicate_and_process(txn: Transaction, batch: DataFrame) -> None:
        with first_deliveries(txn, get_ledger_table_name(job), batch) as changes:
            process_batch(txn, changes)

    return build_batch_writer(updates, warehouse, job, deduplicate_and_process)


def merge_totals(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add deltas to the stored totals by key, preserving stored types. All-null sums stay null."""
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in keys
    )
    return totals.unionByName(deltas).groupBy(*keys).agg(*sums)
