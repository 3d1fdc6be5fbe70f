"""Infer data quality rules by profiling the data.

Each value has *features*, such as its length or format. When a small set or range of feature
values covers nearly all rows of a column, it becomes a rule and the remaining rows are violations.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    create_map,
    desc,
    expr,
    format_string,
    inline,
    isnotnull,
    least,
    lit,
    regexp_replace,
    replace,
    sort_array,
    when,
)
from pyspark.sql.types import NumericType

from rollbook.functions.numbers import safe_divide, total
from rollbook.functions.text import NULL_PLACEHOLDERS, is_missing
from rollbook.operators.frames import TableMap, record, union_all
from rollbook.operators.profiling import count_column_values
from rollbook.sources.folders import materialize

COLUMN_KEY = ["table_name", "column_name"]

# Features are SQL templates with $v as the column placeholder. These produce allowed-value rules.
CATEGORICAL_FEATURES = {
    "domain": "$v",
    "trimmed": "string($v = trim($v))",
    "prefix": "nullif(left($v, instr($v, '#')), '')",
    "format": r"regexp_replace($v, r'[\p{L}\p{Nd}]+', 'w')",
}
# These produce range rules on string length, date year and signed count of integer digits.
TEXT_RANGE_FEATURES = {
    "length": "length($v)",
    "year_range": r"try_cast(regexp_extract($v, r'^\d{4}(?=-\d\d-)|(?<=\d/)\d{4}$', 0) AS int)",
}
NUMERIC_RANGE_FEATURES = {
    "magnitude": "int(sign(double($v)) * ceil(log10(abs(double($v)) + 1)))"
}

_IS_MISSING_SQL = f"coalesce(string($v), '') IN {NULL_PLACEHOLDERS}"


def _substitute_column_name(template: Column) -> Column:
    return replace(template, lit("$v"), format_string("`%s`", "column_name"))


def _count_feature_values(
    values_df: DataFrame, features: Mapping[str, str], rare: float
) -> DataFrame:
    """Count ``rows`` per column, ``rule`` and ``outcome``, with the feature's SQL in ``trait``."""
    feature_structs = (
        record(rule=rule, outcome=expr(sql.replace("$v", "column_value")))
        for rule, sql in features.items()
    )
    sql_by_rule = create_map(*(lit(text) for pair in features.items() for text in pair))
    return (
        values_df.select(
            *COLUMN_KEY, "rows_checked", "row_count", inline(array(*feature_structs))
        )
        # Values are already counted, so rare ones can be filtered out before the shuffle.
        .filter(
            (col("rule") != "domain")
            | (safe_divide("row_count", "rows_checked") >= rare)
        )
        .groupBy(*COLUMN_KEY, "rows_checked", "rule", "outcome")
        .agg(F.sum("row_count").alias("rows"))
        .filter(isnotnull("outcome"))
        .withColumn("trait", sql_by_rule[col("rule")])
    )


def _build_rules(accepted_df: DataFrame, predicate_sql: Column) -> DataFrame:
    """Build one rule per column and feature, allowing the accepted outcomes and missing values."""
    condition_prefix = _substitute_column_name(
        concat(lit(f"{_IS_MISSING_SQL} OR "), "trait")
    )
    return accepted_df.groupBy(*COLUMN_KEY, "rows_checked", "rule", "trait").agg(
        concat(condition_prefix, predicate_sql).alias("condition"),
        (col("rows_checked") - F.sum("rows")).alias("violations"),
    )


def _suggest_allowed_value_rules(values_df: DataFrame, rare: float) -> DataFrame:
    """Suggest ``IN`` rules listing the frequent feature values, at most 1 / ``rare`` per rule."""
    frequent_df = _count_feature_values(values_df, CATEGORICAL_FEATURES, rare).filter(
        safe_divide("rows", "rows_checked") >= rare
    )
    literal = format_string("'%s'", regexp_replace("outcome", r"['\\]", r"\\$0"))
    predicate_sql = format_string(
        " IN (%s)", array_join(sort_array(collect_list(literal)), ", ")
    )
    return _build_rules(frequent_df, predicate_sql)


def _suggest_range_rules(feature_counts_df: DataFrame, rare: float) -> DataFrame:
    """Suggest ``BETWEEN`` rules that trim less than a ``rare`` fraction of rows from each tail."""
    feature_window = Window.partitionBy(*COLUMN_KEY, "rule")
    tail_count = least(
        F.sum("rows").over(feature_window.orderBy("outcome")),
        F.sum("rows").over(feature_window.orderBy(desc("outcome"))),
    )
    inliers_df = feature_counts_df.withColumn("tail", tail_count).filter(
        safe_divide("tail", "rows_checked") >= rare
    )
    predicate_sql = format_string(
        " BETWEEN %d AND %d", F.min("outcome"), F.max("outcome")
    )
    return _build_rules(inliers_df, predicate_sql)


def suggest_rules(
    tables: TableMap, min_support: float = 0.95, rare: float = 0.005
) -> DataFrame:
    """Suggest rules that hold for at least ``min_support`` of rows, with exact violation counts.

    ``condition`` is a SQL predicate that valid rows satisfy, suitable for ``rules.sql_rule``. It is
    null for the ``unique`` rule, which is only suggested when the duplicate rate is at most
    ``rare``, because timestamps and amounts are often nearly unique without being keys.
    """
    value_counts_df = materialize(count_column_values(tables))
    is_present = ~is_missing(col("column_value"))
    column_stats_df = materialize(
        value_counts_df.groupBy(*COLUMN_KEY).agg(
            total("row_count").alias("table_rows"),
            total("row_count", is_present).alias("rows_checked"),
            count_if(is_present).alias("values"),
        )
    )
    column_rules = array(
        record(
            rule="required",
            condition=_substitute_column_name(lit(f"NOT {_IS_MISSING_SQL}")),
            rows_checked=col("table_rows"),
            violations=col("table_rows") - col("rows_checked"),
        ),
        record(
            rule="unique",
            condition=lit(None).cast("string"),
            rows_checked=col("rows_checked"),
            violations=col("rows_checked") - col("values"),
        ),
    )
    # Safe to broadcast: the stats have one row per column, regardless of table size.
    values_df = value_counts_df.filter(is_present).join(
        broadcast(column_stats_df), COLUMN_KEY
    )
    is_numeric = concat_ws(".", *COLUMN_KEY).isin(
        [
            f"{name}.{field.name}"
            for name, df in tables.items()
            for field in df.schema
            if isinstance(field.dataType, NumericType)
        ]
    )
    text_df = values_df.filter(~is_numeric)
    numeric_df = values_df.filter(is_numeric)
    range_feature_dfs = [
        _count_feature_values(text_df, TEXT_RANGE_FEATURES, rare),
        _count_feature_values(numeric_df, NUMERIC_RANGE_FEATURES, rare),
    ]
    candidate_dfs = [
        column_stats_df.select(*COLUMN_KEY, inline(column_rules)),
        _suggest_allowed_value_rules(text_df, rare),
        _suggest_range_rules(union_all(range_feature_dfs), rare),
    ]
    support_threshold = when(col("rule") == "unique", 1 - rare).otherwise(min_support)
    return (
        union_all(candidate_dfs, fill_missing=True)
        .select(*COLUMN_KEY, "rule", "condition", "rows_checked", "violations")
        .withColumn("support", 1 - safe_divide("violations", "rows_checked"))
        .filter(col("support") >= support_threshold)
    )
