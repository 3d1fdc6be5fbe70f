"""Schema changes that reject unknown or duplicate column names that Spark would silently accept."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from rollbook.operators.frames import ColumnNames, as_list


class SchemaChangeError(ValueError):
    """Raised when a schema change references a missing column or would duplicate a column name."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`SchemaChangeError` if any of the columns is missing."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise SchemaChangeError(
            f"unknown columns {missing}; the table has {df.columns}"
        )


def _require_unique_names(names: list[str]) -> None:
    lowercase_names = [name.lower() for name in names]
    duplicates = sorted(
        {name for name in lowercase_names if lowercase_names.count(name) > 1}
    )
    if duplicates:
        raise SchemaChangeError(f"columns {duplicates} would exist twice")


def project(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Select columns or SQL expressions in mapping order, aliasing each to its key."""
    return df.select(
        *(
            (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
            for name, expr in exprs.items()
        )
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Renames apply simultaneously, so names can be swapped."""
    require_columns(df, mapping)
    new_names = [mapping.get(column, column) for column in df.columns]
    _require_unique_names(new_names)
    return df.toDF(*new_names)


def add_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Append all-null columns with the given data types."""
    _require_unique_names([*df.columns, *types])
    return df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in types.items()}
    )


def drop_columns(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Drop the given columns, which must all exist."""
    require_columns(df, as_list(cols))
    return df.drop(*as_list(cols))
