"""Row-level data quality rules.

A rule consists of a name, a column and a predicate, so one definition can list invalid rows, list
invalid values, or be counted with other rules in a single scan. Nulls only count as violations
where the rule says so.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    lower,
    posexplode,
)

from rollbook.functions import dates, identifiers, text
from rollbook.functions.logic import any_null, any_of, is_true
from rollbook.operators.frames import aggregate_to_rows, build_literal_array, record


@dataclass(frozen=True, eq=False)
class Rule:
    """A named data quality check on ``column``. ``broken`` is true for rows that violate it."""

    name: str
    column: str
    broken: Column

    def named(self, name: str) -> "Rule":
        """Return a copy of this rule with a different name."""
        return replace(self, name=name)

    def ignoring(self, *values: str) -> "Rule":
        """Return this rule with the given values exempted."""
        if not values:
            return self
        return replace(
            self, broken=self.broken & ~is_true(F.col(self.column).isin(*values))
        )


def outer_space(col: str) -> Rule:
    """Reject leading or trailing spaces. Tabs are allowed."""
    return Rule(
        "outer_space", col, F.col(col).startswith(" ") | F.col(col).endswith(" ")
    )


def date_shape(col: str, patterns: Sequence[str] = (dates.DAY_FIRST,)) -> Rule:
    """Require one of the date formats. Well-formatted but invalid calendar dates pass."""
    return Rule(
        "date_shape",
        col,
        ~any_of(text.matches(F.col(col), pattern) for pattern in patterns),
    )


def characters(col: str, forbidden_pattern: str) -> Rule:
    """Reject strings that contain a match for ``forbidden_pattern``."""
    return Rule("characters", col, F.col(col).rlike(forbidden_pattern))


def email_shape(col: str) -> Rule:
    """Require an ``@`` with a dot somewhere after it."""
    return Rule("email_shape", col, ~F.col(col).rlike(r"\A[^@]*+@[^.]*+\."))


def constant(col: str, value: str) -> Rule:
    """Require a case-insensitive match with ``value``."""
    return Rule("constant", col, lower(col) != value.lower())


def prefix(col: str, expected_prefix: str) -> Rule:
    """Require strings to start with ``expected_prefix``."""
    return Rule("prefix", col, ~F.col(col).startswith(expected_prefix))


def suffix(col: str, expected_suffix: str) -> Rule:
    """Require strings to end with ``expected_suffix``."""
    return Rule("suffix", col, ~F.col(col).endswith(expected_suffix))


def length(col: str, expected_length: int) -> Rule:
    """Require an exact string length, in code points."""
    return Rule("length", col, F.length(col) != expected_length)


def braces(col: str) -> Rule:
    """Require strings to be enclosed in braces."""
    return Rule("braces", col, ~(F.col(col).startswith("{") & F.col(col).endswith("}")))


def epoch(col: str) -> Rule:
    """Require non-negative integer epoch milliseconds. Scientific notation is allowed."""
    value = F.col(col).cast("string")
    millis = dates.parse_epoch_millis(value)
    is_zero = ~value.rlike(r"\A[^eE]*[1-9]")
    is_valid = (millis % 1 == 0) & (is_zero | (millis >= 1))
    return Rule("epoch", col, value.isNotNull() & ~is_true(is_valid))


def uuid_rule(col: str) -> Rule:
    """Require a well-formed UUID. Null is a violation."""
    return Rule("bad_uuid", col, ~is_true(identifiers.is_well_formed_uuid(F.col(col))))


def future(col: str, max_date: date, value: Column | None = None) -> Rule:
    """Reject rows where the column, or a derived ``value``, is after a date or timestamp."""
    return Rule("future", col, (F.col(col) if value is None else value) > lit(max_date))


def before(col: str, min_date: date, value: Column | None = None) -> Rule:
    """Reject rows where the column, or a derived ``value``, is before ``min_date``."""
    is_too_early = (F.col(col) if value is None else value) < lit(min_date)
    return Rule(f"before_{min_date.year}", col, is_too_early)


def date_order(start_col: str, end_col: str) -> Rule:
    """Reject rows where ``start_col`` is after ``end_col``."""
    return Rule("date_order", start_col, F.col(start_col) > F.col(end_col))


def negative(col: str) -> Rule:
    """Reject negative numbers."""
    return Rule("negative", col, F.col(col) < 0)


def not_positive(col: str) -> Rule:
    """Require a positive number. Null is a violation."""
    return Rule("not_positive", col, isnull(col) | (F.col(col) <= 0))


def required(*cols: str) -> Rule:
    """Require all of the columns to be non-null."""
    return Rule(f"missing_{cols[0]}", cols[0], any_null(cols))


def missing(col: str) -> Rule:
    """Reject nulls and the export's null sentinels."""
    return Rule("missing", col, text.is_missing(F.col(col).cast("string")))


def sql_rule(name: str, col: str, condition: str) -> Rule:
    """Require a SQL condition to be true. A null result is a violation."""
    return Rule(name, col, ~is_true(expr(condition)))


def violates_any(rules: Sequence[Rule]) -> Column:
    """Build a predicate that is true when a row violates any of the rules."""
    return any_of(rule.broken for rule in rules)


def offending_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate any of the rules."""
    return df.filter(violates_any(rules))


def _get_rule_labels(rules: Sequence[Rule]) -> list[dict[str, str]]:
    return [{"rule": rule.name, "column_name": rule.column} for rule in rules]


def find_invalid_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``row_count`` per ``rule``, ``column_name`` and ``bad_value``."""
    rule_results = (
        record(bad_value=F.col(rule.column).cast("string"), broken=rule.broken)
        for rule in rules
    )
    label_array = build_literal_array(
        _get_rule_labels(rules), "rule string, column_name string"
    )
    return (
        offending_rows(df, rules)
        .select(posexplode(array(*rule_results)).alias("place", "verdict"))
        .filter("verdict.broken")
        .withColumn("label", get(label_array, "place"))
        .select("label.*", "verdict.bad_value")
        .groupBy("rule", "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``rows_checked`` and ``violations`` per ``rule`` and ``column_name``."""
    counts = {
        "rows_checked": [count("*")] * len(rules),
        "violations": [count_if(rule.broken) for rule in rules],
    }
    return aggregate_to_rows(df, _get_rule_labels(rules), counts)
