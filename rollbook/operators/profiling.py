"""Data profiling metrics. Single-row summaries return a row even for empty input."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, get, isnull, posexplode

from rollbook.functions.logic import any_of
from rollbook.functions.text import NULL_SENTINEL
from rollbook.operators.frames import (
    ColumnNames,
    TableMap,
    aggregate_to_rows,
    as_list,
    build_literal_array,
    create_literal_df,
    union_all,
)

# Supported kinds of missing value.
NULL = "null"
SENTINEL_TEXT = "sentinel"
EMPTY = "empty"

_COLUMN_METADATA_SCHEMA = "table_name string, column_name string"


def is_missing_value(
    col: str, kinds: Sequence[str], token: str = NULL_SENTINEL
) -> Column:
    """Build a predicate that matches any of the given kinds of missing value."""
    placeholders = {SENTINEL_TEXT: token, EMPTY: ""}
    return any_of(
        isnull(col) if kind == NULL else F.col(col).cast("string") == placeholders[kind]
        for kind in kinds
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with the total ``row_count``."""
    return df.agg(count("*").alias("row_count"))


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Return one row with the ``row_count`` of rows matching the predicate."""
    return row_count(df.filter(predicate))


def value_counts(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return the ``row_count`` of each distinct value, including null."""
    return df.groupBy(*as_list(cols)).agg(count("*").alias("row_count"))


def distinct_values(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return the distinct values or value combinations in ``cols``."""
    return df.select(*as_list(cols)).distinct()


def missing_profile(
    df: DataFrame,
    kinds_by_col: Mapping[str, Sequence[str]],
    total: bool = False,
    *,
    prefix: str = "missing",
    token: str = NULL_SENTINEL,
) -> DataFrame:
    """Return one row of ``missing_<column>`` counts, with missing defined by ``kinds_by_col``."""
    counts = [
        count_if(is_missing_value(col, kinds, token)).alias(f"{prefix}_{col}")
        for col, kinds in kinds_by_col.items()
    ]
    return df.agg(*([count("*").alias("total_records")] if total else []), *counts)


def null_profile(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return one row of ``null_<column>`` counts of SQL nulls."""
    return missing_profile(df, dict.fromkeys(as_list(cols), [NULL]), prefix=NULL)


def sentinel_profile(
    df: DataFrame, cols: ColumnNames, token: str = NULL_SENTINEL
) -> DataFrame:
    """Return one row of ``sentinel_<column>`` counts of the null sentinel string."""
    kinds = dict.fromkeys(as_list(cols), [SENTINEL_TEXT])
    return missing_profile(df, kinds, prefix=SENTINEL_TEXT, token=token)


def empty_profile(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return one row of ``empty_<column>`` counts of empty strings."""
    return missing_profile(df, dict.fromkeys(as_list(cols), [EMPTY]), prefix=EMPTY)


def aggregate_columns(
    df: DataFrame, build_metrics: Callable[[str], Mapping[str, Column]]
) -> DataFrame:
    """Compute the ``build_metrics`` aggregates in one scan, with one row per ``column_name``."""
    column_metrics = [build_metrics(col) for col in df.columns]
    aggregates = {
        name: [metrics[name] for metrics in column_metrics]
        for name in column_metrics[0]
    }
    return aggregate_to_rows(
        df, [{"column_name": col} for col in df.columns], aggregates
    )


def _get_column_metadata(tables: TableMap) -> list[dict[str, str]]:
    return [
        {"table_name": name, "column_name": col}
        for name, df in tables.items()
        for col in df.columns
    ]


def list_columns(tables: TableMap) -> DataFrame:
    """Return ``table_name`` and ``column_name`` for every column, including in empty tables."""
    spark = next(iter(tables.values())).sparkSession
    return create_literal_df(
        spark, _get_column_metadata(tables), _COLUMN_METADATA_SCHEMA
    )


def unpivot_tables(tables: TableMap) -> DataFrame:
    """Unpivot tables into a string ``column_value`` and a ``column_id`` numbered across tables."""
    unpivoted_dfs, id_offset = [], 0
    for df in tables.values():
        string_values = array(*(F.col(col).cast("string") for col in df.columns))
        exploded_df = df.select(
            posexplode(string_values).alias("column_id", "column_value")
        )
        unpivoted_dfs.append(
            exploded_df.withColumn("column_id", F.col("column_id") + id_offset)
        )
        id_offset += len(df.columns)
    return union_all(unpivoted_dfs)


def count_column_values(tables: TableMap) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, ``column_name`` and ``column_value``.

    Uses one scan per table and a single shuffle, which carries column IDs instead of names.
    """
    counts_df = value_counts(unpivot_tables(tables), ["column_id", "column_value"])
    names = get(
        build_literal_array(_get_column_metadata(tables), _COLUMN_METADATA_SCHEMA),
        "column_id",
    )
    return counts_df.withColumn("names", names).select(
        "names.*", "column_value", "row_count"
    )
