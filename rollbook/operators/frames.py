"""Helpers for building, combining and unpivoting DataFrames."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, posexplode, struct

TableMap = Mapping[str, DataFrame]
ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def get_other_columns(df: DataFrame, names: ColumnNames) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, in schema order."""
    excluded_cols = set(as_list(names))
    return [column for column in df.columns if column not in excluded_cols]


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def prepend_literal_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def record(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def build_literal_array(rows: Sequence[Mapping[str, object]], schema: str) -> Column:
    """Build a literal array of structs from config rows and a DDL ``schema``."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from config rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(build_literal_array(rows, schema))
    )


def aggregate_to_rows(
    df: DataFrame,
    labels: Sequence[Mapping[str, str]],
    aggregates: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Return one row per ``labels`` entry, paired by index with each list in ``aggregates``.

    The input is scanned once regardless of the number of labels. Empty input still yields all rows.
    """
    aggregated_df = df.agg(
        *(array(*exprs).alias(name) for name, exprs in aggregates.items())
    )
    label_array = build_literal_array(
        labels, ", ".join(f"{name} string" for name in labels[0])
    )
    exploded_df = aggregated_df.select(
        "*", posexplode(label_array).alias("_place", "_label")
    )
    return exploded_df.selectExpr(
        "_label.*", *(f"{name}[_place] AS {name}" for name in aggregates)
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str | Column] = (),
    name_col: str = "column_name",
    value_col: str = "column_value",
) -> DataFrame:
    """Unpivot ``columns`` into name/value rows, casting the values to strings."""
    id_cols = df.select(*keep).columns
    string_df = df.select(*keep, *(col(column).cast("string") for column in columns))
    return string_df.unpivot(id_cols, list(columns), name_col, value_col)
