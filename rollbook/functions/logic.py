"""Helpers for combining predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with SQL ``OR``; false if there are none."""
    return reduce(operator.or_, list(predicates) or [lit(False)])


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with SQL ``AND``; true if there are none."""
    return reduce(operator.and_, list(predicates) or [lit(True)])


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def is_true(predicate: Column) -> Column:
    """Coalesce a null predicate to false, which makes it safe to negate."""
    return coalesce(predicate, lit(False))
