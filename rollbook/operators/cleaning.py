"""Row-level cleaning transformations. They compose into a single pass and never shuffle."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    raise_error,
    trim,
    upper,
    when,
)

from rollbook.functions import dates, identifiers, text
from rollbook.functions.logic import any_of, is_true
from rollbook.operators.frames import ColumnNames, as_list

OnError = Literal["fail", "null"]


def _transform_columns(
    df: DataFrame, cols: ColumnNames, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({col: transform(F.col(col)) for col in as_list(cols)})


def _check_conversion(
    col: str, converted: Column, is_required: Column, type_label: str, on_error: OnError
) -> Column:
    """Return ``converted``. In ``fail`` mode, fail the job if it is null where ``is_required`` is true."""
    if on_error == "null":
        return converted
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    message = concat(lit(f"{col} is not {type_label}: "), F.col(col))
    return coalesce(converted, when(is_required, raise_error(message)))


def nullify_tokens(
    df: DataFrame, cols: ColumnNames, tokens: Sequence[str] = text.NULL_PLACEHOLDERS
) -> DataFrame:
    """Replace values that exactly match any of ``tokens`` with null."""
    return _transform_columns(df, cols, lambda value: text.null_if_in(value, tokens))


def nullify_sentinel(
    df: DataFrame, cols: ColumnNames, token: str = text.NULL_SENTINEL
) -> DataFrame:
    """Replace exact, case-sensitive matches of ``token`` with null. Empty strings are preserved."""
    return nullify_tokens(df, cols, [token])


def fill_text(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls with a default string per column."""
    return df.withColumns(
        {col: coalesce(col, lit(value)) for col, value in defaults.items()}
    )


def fill_zero(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Fill nulls with zero, preserving each column's data type."""
    zeros = {col: lit(0).cast(df.schema[col].dataType) for col in as_list(cols)}
    return df.withColumns({col: coalesce(col, zero) for col, zero in zeros.items()})


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace values that exactly match a key in ``mapping``, leaving all others unchanged."""
    return df.replace(dict(mapping), subset=[col])


def title_case(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Convert strings to title case, treating each alphanumeric sequence as a word."""
    return _transform_columns(df, cols, text.title_case)


def upper_case(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Convert strings to Unicode uppercase."""
    return _transform_columns(df, cols, upper)


def trim_spaces(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return _transform_columns(df, cols, trim)


def derive_key(df: DataFrame, col: str, token: str, out: str) -> DataFrame:
    """Derive the join key ``out`` by removing every occurrence of ``token`` from ``col``."""
    return df.withColumn(out, identifiers.remove_token(col, token))


def parse_date_guarded(
    df: DataFrame,
    col: str,
    formats: Sequence[str] = (dates.DAY_FIRST,),
    on_error: OnError = "fail",
) -> DataFrame:
    """Parse a string column to dates. Values that match none of the formats become null.

    ``on_error`` applies to values that match a format but are invalid dates, like ``31/02/2000``.
    """
    matches_format = any_of(text.matches(F.col(col), pattern) for pattern in formats)
    parsed = dates.read_date(F.col(col), formats)
    return df.withColumn(
        col, _check_conversion(col, parsed, matches_format, "a real date", on_error)
    )


def parse_date_strict(
    df: DataFrame, col: str, out: str, on_error: OnError = "fail"
) -> DataFrame:
    """Parse ``col`` as a day-first date into ``out``, dropping rows where ``col`` is null."""
    parsed = dates.read_date(trim(col), [dates.DAY_FIRST_UNPADDED])
    is_not_null = isnotnull(col)
    return df.filter(is_not_null).withColumn(
        out, _check_conversion(col, parsed, is_not_null, "a day-first date", on_error)
    )


def epoch_ms_to_date(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Convert epoch milliseconds to UTC dates. Unparseable values become null."""
    return _transform_columns(
        df, cols, lambda value: dates.read_epoch_date(value.cast("string"))
    )


def iso_to_timestamp(
    df: DataFrame, cols: ColumnNames, on_error: OnError = "fail"
) -> DataFrame:
    """Convert ISO 8601 strings to timestamps."""

    def parse_timestamp(col: str) -> Column:
        parsed = dates.read_instant(F.col(col))
        return _check_conversion(col, parsed, isnotnull(col), "an instant", on_error)

    return df.withColumns({col: parse_timestamp(col) for col in as_list(cols)})


def normalize_uuid(df: DataFrame, col: str, on_error: OnError = "fail") -> DataFrame:
    """Normalize UUIDs to canonical form. Previously distinct keys may become duplicates."""
    uuid = identifiers.canonical_uuid(F.col(col))
    return df.withColumn(
        col, _check_conversion(col, uuid, isnotnull(col), "a UUID", on_error)
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where the predicate is true. Rows where it evaluates to null are kept."""
    return df.filter(~is_true(predicate))


def drop_non_data_rows(df: DataFrame, label_cols: ColumnNames) -> DataFrame:
    """Drop a report's blank and footer rows, identified by nulls in all of ``label_cols``."""
    return df.filter(any_of(isnotnull(col) for col in as_list(label_cols)))
