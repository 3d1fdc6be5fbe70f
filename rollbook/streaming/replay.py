"""Replay archived data through a streaming job for backfills or scheduled incremental runs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollbook.schemas import DELIVERED_FILES, INPUT_SCHEMAS
from rollbook.session import (
    SHUFFLE_PARTITIONS_SETTING,
    run_concurrently,
    limit_listing_parallelism,
    is_local,
    temporary_settings,
    get_unset_settings,
)
from rollbook.sources.feeds import ArrivalBatch, split_into_arrival_batches
from rollbook.sources.folders import Folder, materialize
from rollbook.sources.landing import land_files, read_landed_file_names
from rollbook.sources.raw import read_table
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.feeds import read_feed_stream, read_file_stream
from rollbook.streaming.sinks import get_job_folder


class LandingFolder:
    """The streaming source folder for one archive, with a numbered subfolder per batch.

    Progress is derived from the landed data: ``pending`` holds the archive rows that had not
    landed at initialization, regardless of their timestamps.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, folder: str
    ) -> None:
        self._spark = spark
        self._schema = INPUT_SCHEMAS[name]
        self._folder = Folder(spark, folder)
        self._holds_files = self._schema == DELIVERED_FILES
        self.arrival_column = "landed_at" if self._holds_files else "received_at"
        self._folder.make()
        self.pending = read_table(spark, data_dir, name)
        if self._batches():
            self.pending = materialize(self._not_landed(self.pending))

    def _batches(self) -> list[str]:
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.names()
            if name.isdigit()
        ]

    def _not_landed(self, archive_df: DataFrame) -> DataFrame:
        if self._holds_files:
            landed_names = read_landed_file_names(self._spark, self._batches())
            return archive_df.join(landed_names, "file_name", "left_anti")
        return archive_df.exceptAll(
            self._spark.read.schema(self._schema).parquet(*self._batches())
        )

    def land(self, batch: ArrivalBatch) -> None:
        """Atomically write a batch of pending rows to the landing folder."""
        temp_name = self._folder.draft_name()
        if self._holds_files:
            land_files(batch.of(self.pending), f"{self._folder.path}/{temp_name}")
        else:
            batch.of(self.pending).write.parquet(f"{self._folder.path}/{temp_name}")
        self._folder.reveal(temp_name, str(len(self._batches())))

    def watch(self) -> DataFrame:
        """Read the landing folder as a streaming DataFrame."""
        if self._holds_files:
            return read_file_stream(self._spark, self._folder.path, self._batches())
        return read_feed_stream(self._spark, self._folder.path, self._schema)


def process_available_data(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    # A cached batch keeps all its shuffle partitions, and Spark defaults to 200 even in local mode.
    local_defaults = {
        SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    settings = get_unset_settings(spark, local_defaults) if is_local(spark) else {}
    with limit_listing_parallelism(spark), temporary_settings(spark, settings):
        writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    warehouse: Warehouse,
    job: str,
    data_dir: str,
    archive_names: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    batches: int,
) -> None:
    """Land archives in arrival order and run ``build_writer(*streams)`` after each batch.

    The query restarts from its checkpoint for each batch. A later call resumes where this one ended.
    """
    spark = warehouse.spark
    folder = get_job_folder(warehouse, job)
    sources = [
        LandingFolder(spark, data_dir, name, f"{folder}/{name}")
        for name in archive_names
    ]
    pending = (source.pending for source in sources)
    # Run at least once: a previous call may have landed its last batch without processing it.
    for batch in split_into_arrival_batches(
        pending, batches, sources[0].arrival_column
    ) or [None]:
        if batch:
            run_concurrently(
                spark, *(partial(source.land, batch) for source in sources)
            )
        with limit_listing_parallelism(spark):
            streams = [source.watch() for source in sources]
        process_available_data(spark, build_writer(*streams))
