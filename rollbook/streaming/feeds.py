"""Streaming file sources and late-arrival detection shared by the change feed jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rollbook.functions.dates import add_duration
from rollbook.sources.landing import read_landed_file_names, with_file_names

# A change is late if it is received more than this long after its event time.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=168)


def read_feed_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream rows from Parquet files under ``path``, recursively. Files may arrive in any order."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def read_file_stream(
    spark: SparkSession, path: str, landing_dirs: Sequence[str] = ()
) -> DataFrame:
    """Stream the ``file_name`` and ``file_text`` of each file under ``path``, recursively.

    ``landing_dirs`` are the subfolders of ``path`` written by ``land_files``.
    """
    files_df = spark.readStream.text(path, wholetext=True, recursiveFileLookup=True)
    return with_file_names(
        files_df,
        read_landed_file_names(spark, landing_dirs),
        col("value").alias("file_text"),
    )


def is_late(threshold: timedelta = LATE_ARRIVAL_THRESHOLD) -> Column:
    """Return a predicate for changes received more than ``threshold`` after their event time."""
    return col("received_at") > add_duration("changed_at", threshold)
