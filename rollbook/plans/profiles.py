"""Data profiling for the raw tables: missing values, duplicates and foreign key candidates."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count_if,
    expr,
    inline,
    isnull,
    lower,
    struct,
    zeroifnull,
)

from rollbook.functions.dates import DAY_FIRST
from rollbook.functions.identifiers import user_key
from rollbook.functions.numbers import safe_divide, total
from rollbook.functions.text import is_missing
from rollbook.operators import filters, profiling
from rollbook.operators.duplicates import count_identical_rows
from rollbook.operators.frames import (
    TableMap,
    build_literal_array,
    prepend_literal_columns,
    union_all,
)
from rollbook.operators.joins import join_lookup
from rollbook.operators.profiling import EMPTY, NULL, SENTINEL_TEXT, is_missing_value
from rollbook.plans.cleaning import COLUMN_RENAMES

COLUMN_KEY = ["table_name", "column_name"]

# User-entered columns, and the wider set of columns whose value frequencies are profiled.
FREE_TEXT_COLUMNS = {
    "accounts": ["gender", "city", "state"],
    "learners": ["country", "degree", "institution"],
}
DESCRIPTIVE_COLUMNS = {
    **FREE_TEXT_COLUMNS,
    "enrollments": ["status"],
    "opportunities": ["category"],
    "campaigns": ["ad_account_name", "reporting_starts"],
}

# The catch-all cohort, which holds far more enrollments than any other.
OPEN_COHORT = "BOPEN01"

# Columns that foreign keys in other tables might reference.
KEY_COLUMNS = (
    ("accounts", "user_id"),
    ("learners", "learner_id"),
    ("opportunities", "opportunity_id"),
    ("opportunities", "opportunity_code"),
    ("cohorts", "cohort_code"),
)


def _select_columns(tables: TableMap, columns: Mapping[str, Sequence[str]]) -> TableMap:
    return {name: tables[name].select(*cols) for name, cols in columns.items()}


def get_missing_value_kinds(table: str, column: str) -> list[str]:
    """Return the kinds of values treated as missing in a raw column, which vary by source."""
    if column in ("tracking_questions", "country", "degree", "institution", "major"):
        return [SENTINEL_TEXT, EMPTY]
    if table in ("opportunities", "learners", "campaigns"):
        return [NULL, EMPTY]
    return [NULL, SENTINEL_TEXT, EMPTY]


def profile_missing_values(tables: TableMap) -> DataFrame:
    """Count nulls, ``NULL`` sentinels, empty strings and values treated as missing per column."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        def build_aggregates(col: str) -> dict[str, Column]:
            counts_by_kind = {
                kind: count_if(is_missing_value(col, [kind]))
                for kind in (NULL, SENTINEL_TEXT, EMPTY)
            }
            return {
                "total_rows": F.count("*"),
                **{f"{kind}_rows": count for kind, count in counts_by_kind.items()},
                "missing_rows": reduce(
                    add,
                    (
                        counts_by_kind[kind]
                        for kind in get_missing_value_kinds(table, col)
                    ),
                ),
            }

        return prepend_literal_columns(
            profiling.aggregate_columns(df, build_aggregates), table_name=table
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def value_frequencies(
    tables: TableMap, columns: Mapping[str, Sequence[str]] = DESCRIPTIVE_COLUMNS
) -> DataFrame:
    """Return each distinct column value with its row count and share of the table."""
    counts = profiling.count_column_values(_select_columns(tables, columns))
    # Safe to broadcast: one row per profiled column, regardless of table size.
    totals = broadcast(
        counts.groupBy(*COLUMN_KEY).agg(F.sum("row_count").alias("table_rows"))
    )
    joined = join_lookup(counts, totals, COLUMN_KEY, match_nulls=True)
    return joined.select(
        *counts.columns, safe_divide("row_count", "table_rows").alias("share")
    )


def find_case_variants(
    tables: TableMap, columns: Mapping[str, Sequence[str]] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Find values that differ only by case and report the most frequent variant."""
    value_counts = profiling.count_column_values(_select_columns(tables, columns))
    sort_key = struct(-F.col("row_count"), "column_value")
    return (
        value_counts.filter(~is_missing(F.col("column_value")))
        .groupBy("column_name", lower("column_value").alias("folded"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("row_count").alias("row_count"),
            F.min(sort_key)["column_value"].alias("commonest"),
            F.max("row_count").alias("commonest_rows"),
        )
        .filter(F.col("spellings") > 1)
    )


def profile_candidate_keys(tables: TableMap) -> DataFrame:
    """Compute uniqueness metrics for each column and for full rows, reported as column ``*``."""
    row_count = F.col("row_count")
    uniqueness_metrics = (
        F.count(row_count).alias("distinct_values"),
        count_if(row_count > 1).alias("repeated_values"),
        total(row_count - 1).alias("surplus_rows"),
        zeroifnull(F.max(row_count)).alias("largest_group"),
        (total(row_count, (row_count > 1) | F.col("is_null")) == 0).alias("is_key"),
    )
    value_counts = profiling.count_column_values(tables).withColumn(
        "is_null", isnull("column_value")
    )
    per_column = union_all(
        [value_counts, profiling.list_columns(tables)], fill_missing=True
    )
    profiles = [per_column.groupBy(*COLUMN_KEY).agg(*uniqueness_metrics)]
    for name, df in tables.items():
        row_profile = prepend_literal_columns(
            count_identical_rows(df, "row_count"), is_null=False
        ).agg(*uniqueness_metrics)
        profiles.append(
            prepend_literal_columns(row_profile, table_name=name, column_name="*")
        )
    return union_all(profiles)


def profile_cleaning_effects(raw: TableMap, staged: TableMap) -> DataFrame:
    """Compare row, null and distinct counts for each raw column before and after cleaning."""
    before = {
        name: df.withColumnsRenamed(COLUMN_RENAMES.get(name, {}))
        for name, df in raw.items()
    }
    after = {name: staged[name].select(*df.columns) for name, df in before.items()}

    def profile_stage(stage: str, tables: TableMap) -> DataFrame:
        dfs = [profiling.count_column_values(tables), profiling.list_columns(tables)]
        return (
            union_all(dfs, fill_missing=True)
            .groupBy(*COLUMN_KEY)
            .agg(
                total("row_count").alias(f"{stage}_rows"),
                total("row_count", isnull("column_value")).alias(f"{stage}_nulls"),
                F.count("column_value").alias(f"{stage}_distinct"),
            )
        )

    metric_cols = (
        f"{stage}_{metric}"
        for metric in ("rows", "nulls", "distinct")
        for stage in ("raw", "staged")
    )
    joined = profile_stage("raw", before).join(
        profile_stage("staged", after), COLUMN_KEY
    )
    return joined.select(*COLUMN_KEY, *metric_cols)


def find_foreign_key_candidates(
    tables: TableMap, keys: Sequence[tuple[str, str]] = KEY_COLUMNS
) -> DataFrame:
    """Find string columns that share values with another table's key column and count the overlap.

    One shuffle builds a bitmask per value of the columns that contain it. Overlaps for all column
    pairs are then computed from the few distinct masks, which avoids a join per pair.
    """
    string_tables = {
        name: df.select(*(col for col, dtype in df.dtypes if dtype == "string"))
        for name, df in tables.items()
    }
    columns = [(name, col) for name, df in string_tables.items() for col in df.columns]
    mask_words = (
        expr(
            f"bit_or(if(column_id div 64 = {word_index}, shiftleft(1L, column_id % 64), 0))"
        )
        for word_index in range(len(columns) // 64 + 1)
    )
    mask_counts = (
        profiling.unpivot_tables(string_tables)
        .withColumn("column_value", user_key("column_value"))
        .filter(~is_missing(F.col("column_value")))
        .groupBy("column_value")
        .agg(array(*mask_words).alias("mask"))
        .groupBy("mask")
        .count()
    )
    group_cols = ["child_table", "child_column", "parent_table", "parent_column"]
    column_pairs = [
        dict(
            zip(group_cols, child + key),
            child=columns.index(child),
            parent=columns.index(key),
        )
        for key in keys
        for child in columns
        if child[0] != key[0]
    ]
    pair_schema = ", ".join(
        [*(f"{name} string" for name in group_cols), "child int", "parent int"]
    )
    in_child, in_parent = (
        expr(f"getbit(mask[{side} div 64], {side} % 64) = 1")
        for side in ("child", "parent")
    )
    return (
        mask_counts.select(
            "mask", "count", inline(build_literal_array(column_pairs, pair_schema))
        )
        .groupBy(*group_cols)
        .agg(
            total("count", in_child).alias("child_values"),
            total("count", in_parent).alias("parent_values"),
            total("count", in_child & in_parent).alias("shared_values"),
        )
        .filter(F.col("shared_values") > 0)
        .withColumn("containment", safe_divide("shared_values", "child_values"))
    )


def run_drilldown_queries(tables: TableMap) -> DataFrame:
    """Return the rows behind common audit findings, labeled with the query that matched them."""
    queries = {
        "gender_do": ("accounts", "gender", filters.filter_like, "Do%"),
        "state_nul": ("accounts", "state", filters.filter_like, "NUL%"),
        "slash_birth_date": (
            "accounts",
            "birth_date",
            filters.filter_regex,
            rf"\A{DAY_FIRST}\z",
        ),
        "country_co": ("learners", "country", filters.filter_like, "Co%"),
        "null_major": ("learners", "major", filters.filter_null),
        "empty_questions": (
            "opportunities",
            "tracking_questions",
            filters.filter_equals,
            "",
        ),
        "one_cohort": (
            "enrollments",
            "assigned_cohort",
            filters.filter_equals,
            OPEN_COHORT,
        ),
    }
    results = []
    for name, (table, col, filter_fn, *args) in queries.items():
        df = tables[table]
        matches = filter_fn(df, col, *args).select(df.columns[0], col)
        results.append(
            prepend_literal_columns(
                matches.toDF("row_id", "matched_value"), search_name=name
            )
        )
    return union_all(results)
