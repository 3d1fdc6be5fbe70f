"""Case-sensitive row filters, with predicate pushdown where Parquet supports it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, lit

from rollbook.functions.logic import any_null
from rollbook.operators.frames import ColumnNames, as_list


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Return rows where ``col`` equals ``value``."""
    return df.filter(F.col(col) == lit(value))


def filter_null(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return rows where any of ``cols`` is null."""
    return df.filter(any_null(as_list(cols)))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Return rows where ``col`` matches a SQL ``LIKE`` pattern."""
    return df.filter(F.col(col).like(pattern))


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Return rows where ``col`` matches a regex. Unanchored patterns match any substring."""
    return df.filter(F.col(col).rlike(pattern))


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Return up to ``n`` arbitrary rows."""
    return df.limit(n)


def build_outlier_order(col: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Build a sort order: ``col`` descending, nulls first; ``tiebreak`` ascending, nulls last."""
    return [desc_nulls_first(col), *(asc_nulls_last(column) for column in tiebreak)]


def top_k(df: DataFrame, col: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows by :func:`build_outlier_order`. Each task keeps only ``k`` rows."""
    return df.orderBy(*build_outlier_order(col, tiebreak)).limit(k)
