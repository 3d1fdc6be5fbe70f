"""Helpers for running vectorized code on size-bounded Arrow batches and materializing results."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from rollbook.llm.arrays import counts_to_offsets, run_start_mask
from rollbook.session import (
    SKEW_SETTINGS,
    is_local,
    temporary_settings,
    get_unset_settings,
)
from rollbook.sources.folders import materialize

# Intermediate arrays use roughly twenty times as much memory as the input text.
BATCH_BYTES = 2 << 20

# Shuffle files are not read again once the result is materialized, so they can be deleted.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Columns = Mapping[str, object]


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and reload it."""
    spark = df.sparkSession
    with temporary_settings(
        spark, get_unset_settings(spark, SKEW_SETTINGS | _SHUFFLE_CLEANUP)
    ):
        return materialize(df)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls coalesced to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def make_batch_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct with the given ``schema``.

    ``func`` takes one Arrow array per argument and returns one sequence per field. Its first
    argument is the text column, in batches of about ``BATCH_BYTES`` or a single longer text.
    """
    _configure_local_worker_path(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_columns(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in _split_by_bytes(columns[0])
        )
        structs = [
            _to_record_batch(result, arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(structs, to_arrow_type(return_type)).combine_chunks()

    return arrow_udf(process_columns, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterable[Columns]],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of ``df`` in size-bounded batches. The first must be text."""
    _configure_local_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_by_bytes(batch[0], batch_bytes):
                yield from (
                    _to_record_batch(result, arrow_schema)
                    for result in func(*batch[chunk].columns)
                )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group's iterator of record batches."""
    _configure_local_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(result, arrow_schema) for result in func(batches))

    return df.groupBy(key).applyInArrow(process_group, schema)


def _split_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(byte_offsets // batch_bytes)),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _configure_local_worker_path(spark: SparkSession) -> None:
    """In local mode, extend the workers' PYTHONPATH so this package need not be installed."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            Path(__file__).parents[2],
        ]
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(map(str, filter(None, paths)))
        )
