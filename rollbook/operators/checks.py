"""Data quality checks. Each ``check_*`` function returns violations, so an empty result is a pass."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, first, lit, struct, when
from pyspark.sql.types import DateType

from rollbook.functions.dates import DAY_FIRST
from rollbook.functions.logic import any_null
from rollbook.functions.numbers import total
from rollbook.operators import rules
from rollbook.operators.frames import ColumnNames, as_list, union_all
from rollbook.operators.rules import Rule, offending_rows
from rollbook.operators.sieves import fingerprint


class KeyViolationError(ValueError):
    """Raised when a key violates its not-null or uniqueness constraint."""


def check_whitespace(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return rows with a leading or trailing space in any of the columns."""
    return offending_rows(df, [rules.outer_space(col) for col in as_list(cols)])


def check_date_shape(
    df: DataFrame,
    col: str,
    shapes: Sequence[str] = (DAY_FIRST,),
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose value matches none of the date formats in ``shapes``."""
    return offending_rows(df, [rules.date_shape(col, shapes).ignoring(*ignore)])


def check_characters(df: DataFrame, col: str, forbidden: str) -> DataFrame:
    """Return rows whose value contains a character matching the ``forbidden`` pattern."""
    return offending_rows(df, [rules.characters(col, forbidden)])


def check_email(df: DataFrame, col: str) -> DataFrame:
    """Return rows whose value has no ``@`` with a dot somewhere after it."""
    return offending_rows(df, [rules.email_shape(col)])


def check_constant(df: DataFrame, col: str, value: str) -> DataFrame:
    """Return the distinct values that differ from ``value``, ignoring case."""
    return offending_rows(df, [rules.constant(col, value)]).select(col).distinct()


def check_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Return rows whose value does not start with ``prefix``."""
    return offending_rows(df, [rules.prefix(col, prefix)])


def check_length(
    df: DataFrame, col: str, n: int, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose value is not exactly ``n`` code points long."""
    return offending_rows(df, [rules.length(col, n).ignoring(*ignore)])


def check_suffix(
    df: DataFrame, col: str, suffix: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose value does not end with ``suffix``."""
    return offending_rows(df, [rules.suffix(col, suffix).ignoring(*ignore)])


def check_epoch(df: DataFrame, col: str) -> DataFrame:
    """Return rows whose value is not a non-negative integer number of epoch milliseconds."""
    return offending_rows(df, [rules.epoch(col)])


def check_braces(df: DataFrame, col: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Return rows whose value is not enclosed in braces."""
    return offending_rows(df, [rules.braces(col).ignoring(*ignore)])


def check_uuid(df: DataFrame, col: str) -> DataFrame:
    """Return rows whose value is null or not a well-formed UUID."""
    return offending_rows(df, [rules.uuid_rule(col)])


def find_future_dates(
    df: DataFrame, cols: ColumnNames, as_of: datetime | None = None
) -> DataFrame:
    """Return rows with a timestamp after ``as_of`` (default: now) or a date after its UTC date."""
    as_of_utc = (as_of or datetime.now(timezone.utc)).astimezone(timezone.utc)

    def get_cutoff(col: str) -> date:
        return as_of_utc.date() if df.schema[col].dataType == DateType() else as_of_utc

    return offending_rows(
        df, [rules.future(col, get_cutoff(col)) for col in as_list(cols)]
    )


def check_not_before(
    df: DataFrame, cols: ColumnNames, floor: date = date(1970, 1, 1)
) -> DataFrame:
    """Return rows with a date before ``floor``."""
    return offending_rows(df, [rules.before(col, floor) for col in as_list(cols)])


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Return rows where ``start`` is after ``end``."""
    return offending_rows(df, [rules.date_order(start, end)])


def check_non_negative(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return rows with a negative value in any of the columns."""
    return offending_rows(df, [rules.negative(col) for col in as_list(cols)])


def check_positive(df: DataFrame, key: str, col: str) -> DataFrame:
    """Return the distinct ``(key, col)`` pairs where ``col`` is null, zero or negative."""
    return offending_rows(df, [rules.not_positive(col)]).select(key, col).distinct()


def check_required(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return rows with a null in any required column."""
    return offending_rows(df, [rules.required(*as_list(cols))])


def find_key_violations(
    df: DataFrame, keys: ColumnNames, weight: str | None = None
) -> DataFrame:
    """Return keys that contain a null or are duplicated, with their ``row_count``.

    For pre-aggregated input, ``weight`` names the column with the row count each row represents.
    """
    key_counts = df.groupBy(*as_list(keys)).agg(
        F.sum(weight or lit(1)).alias("row_count")
    )
    return key_counts.filter(any_null(as_list(keys)) | (F.col("row_count") > 1))


def enforce_key(
    df: DataFrame, keys: ColumnNames, table: str = "the table"
) -> DataFrame:
    """Return ``df`` if its key is non-null and unique; otherwise raise :class:`KeyViolationError`.

    Distinct hashes imply distinct keys, so full keys are only compared if a duplicate hash or a
    null key is found.
    """
    weight = when(any_null(as_list(keys)), 2).otherwise(1)
    hash_counts = df.groupBy(fingerprint(keys)).agg(F.sum(weight).alias("weight"))
    if not hash_counts.filter(F.col("weight") > 1).count():
        return df
    first_key = first(struct(*as_list(keys)))
    num_violations, sample_key = (
        find_key_violations(df, keys).agg(total("row_count"), first_key).first()
    )
    if num_violations:
        raise KeyViolationError(
            f"{num_violations} rows of {table} have a null or repeated key, such as {sample_key.asDict()}"
        )
    return df


def reconcile_counts(extracted: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return one row with ``extracted_rows``, ``loaded_rows`` and their ``difference``."""
    tagged_df = union_all(
        df.select(lit(is_loaded).alias("loaded"))
        for df, is_loaded in ((extracted, False), (loaded, True))
    )
    counts = tagged_df.agg(
        count_if(~F.col("loaded")).alias("extracted_rows"),
        count_if("loaded").alias("loaded_rows"),
    )
    return counts.withColumn(
        "difference", F.col("extracted_rows") - F.col("loaded_rows")
    )


def count_violations_by_key(
    df: DataFrame, keys: ColumnNames, checks: Sequence[Rule], weight: str | None = None
) -> DataFrame:
    """Return one row per key with its ``row_count`` and a violation count named after each rule."""
    row_weight = weight or lit(1)
    return df.groupBy(*as_list(keys)).agg(
        total(row_weight).alias("row_count"),
        *(total(row_weight, rule.broken).alias(rule.name) for rule in checks),
    )


def summarize_quality(
    df: DataFrame, keys: ColumnNames, checks: Sequence[Rule], weight: str | None = None
) -> DataFrame:
    """Compute a one-row data quality summary in a single scan, with a violation count per rule.

    ``nulls_in_critical`` counts rows with a null in the key. ``duplicate_rows`` counts duplicated
    keys, not rows: three rows with the same key count once.
    """
    return count_violations_by_key(df, keys, checks, weight).agg(
        total("row_count").alias("total_rows"),
        total("row_count", any_null(as_list(keys))).alias("nulls_in_critical"),
        count_if(F.col("row_count") > 1).alias("duplicate_rows"),
        *(total(rule.name).alias(rule.name) for rule in checks),
    )
