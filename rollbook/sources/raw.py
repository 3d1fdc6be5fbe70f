"""Readers for the immutable input tables, each a ``<name>.parquet`` or ``<name>.csv`` file or folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rollbook import schemas
from rollbook.sources.csv_files import has_multiline_fields, read_csv_table
from rollbook.sources.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schemas.INPUT_SCHEMAS[name]
    folder = Folder(spark, data_dir)
    if not folder.has(f"{name}.parquet") and folder.has(f"{name}.csv"):
        path = f"{data_dir}/{name}.csv"
        return read_csv_table(
            spark, path, schema, multiLine=has_multiline_fields(spark, path)
        )
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = schemas.MASTER_SOURCES
) -> dict[str, DataFrame]:
    """Read several input tables, by default the five sources of the master table."""
    return {name: read_table(spark, data_dir, name) for name in names}
