"""Shared test helpers for comparing DataFrames, running SQL definitions and inspecting plans."""

import math
import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.definitions import expand_includes
from rollbook.schemas import INPUT_SCHEMAS
from rollbook.sources.warehouse import Transaction

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _to_arrow_table(records, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, records) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def write_inputs(data_dir: Path, **records) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(records.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in deterministic order, with timestamps normalized to UTC."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(records) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.9e}" for value in row if isinstance(value, float)]

    return sorted((tuple(map(_normalize_value, row)) for row in records), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, duplicates included, in any order."""
    actual_rows = rows(actual)
    expected_rows = (
        rows(expected) if isinstance(expected, DataFrame) else _sort_rows(expected)
    )
    if len(actual_rows) == len(expected_rows) and all(
        all(map(_is_close, a, b)) for a, b in zip(actual_rows, expected_rows)
    ):
        assert not actual_rows or len(actual_rows[0]) == len(expected_rows[0])
        return
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows for {len(expected_rows)}; "
        f"unexpected {str(list(extra)[:3])[:900]}; missing {str(list(missing)[:3])[:900]}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the SQL run on the input tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        columns = list(
            zip(expected.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        assert actual.dtypes == columns, f"{actual.dtypes} are not {columns}"
        assert_rows(actual, expected.fetchall())


def query(data_dir: str, sql: str) -> list[tuple]:
    """Expand any included definitions, run the SQL on the input tables and return sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return _sort_rows(connection.sql(expand_includes(sql)).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, omitting AQE's initial plans."""
    df.collect()
    lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        lines.append(line)
    return "\n".join(lines)


def inject_failure_after_write(
    monkeypatch, method: str, table_name: str, call: int = 1
) -> None:
    """Fail a job right after its nth write to a table (n = ``call``), before it publishes."""
    original_write = getattr(Transaction, method)
    calls = []

    def write_then_fail(transaction, name, *args, **kwargs):
        result = original_write(transaction, name, *args, **kwargs)
        calls.append(name)
        if name == table_name and calls.count(name) == call:
            raise InterruptedError
        return result

    monkeypatch.setattr(Transaction, method, write_then_fail)
