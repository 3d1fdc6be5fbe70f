"""Null-safe aggregation and safe division for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# A decimal number with optional sign, fraction and exponent, and no spaces.
DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 instead of null."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator.cast("double"), denominator)
