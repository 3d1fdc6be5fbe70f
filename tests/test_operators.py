"""Unit tests for single-step operators, using a small table and hand-written expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from rollbook.functions.identifiers import user_key
from rollbook.operators import checks, columns, duplicates, filters, joins, profiling
from tests.support import assert_rows, table

EPOCH, EVE = date(1970, 1, 1), date(1969, 12, 31)
ROWS = [
    (1, "Learner#a", 0, EPOCH, EPOCH),
    (1, "Learner#a", 0, EPOCH, EPOCH),
    (2, "aLearner#Learner#", -1, EPOCH, EVE),
    (3, "learner#a", 5, EVE, None),
    (4, "NULL", None, None, EVE),
    (5, "", 5, None, None),
    (6, None, 5, None, None),
    (7, None, 5, None, None),
]


@pytest.fixture(scope="module")
def df(spark):
    return table(spark, "id int, key string, size int, start date, end date", ROWS)


@pytest.mark.parametrize(
    "operator, arguments, ids",
    [
        (filters.filter_equals, ["key", ""], [5]),
        (filters.filter_equals, ["key", "Learner#a"], [1, 1]),
        (filters.filter_null, [["key", "size"]], [4, 6, 7]),
        (filters.filter_like, ["key", "Learner#_"], [1, 1]),
        (filters.filter_like, ["key", "%"], [1, 1, 2, 3, 4, 5]),
        (filters.filter_regex, ["key", "Learner#"], [1, 1, 2]),
        (checks.check_not_before, [["start", "end"]], [2, 3, 4]),
        (checks.check_date_order, ["start", "end"], [2]),
        (checks.check_non_negative, ["size"], [2]),
        (checks.check_positive, ["id", "size"], [1, 2, 4]),
        (checks.check_required, [["key", "end"]], [3, 5, 6, 7]),
    ],
)
def test_filters_and_checks_return_expected_rows(df, operator, arguments, ids):
    assert_rows(operator(df, *arguments).select("id"), zip(ids))


@pytest.mark.parametrize(
    "operator, arguments, expected, if_empty",
    [
        (profiling.row_count, [], [(8,)], [(0,)]),
        (profiling.value_counts, ["size"], [(0, 2), (-1, 1), (5, 4), (None, 1)], []),
        (profiling.distinct_values, ["start"], [(EPOCH,), (EVE,), (None,)], []),
        (duplicates.duplicate_keys, ["key"], [("Learner#a", 2), (None, 2)], []),
        (
            duplicates.duplicate_composite_keys,
            [["size", "end"]],
            [(0, EPOCH, 2), (5, None, 4)],
            [],
        ),
        (duplicates.duplicate_rows, [], [(*ROWS[0], 2)], []),
        (
            profiling.missing_profile,
            [
                {
                    "key": [profiling.SENTINEL_TEXT, profiling.EMPTY],
                    "size": [profiling.NULL],
                }
            ],
            [(2, 1)],
            [(0, 0)],
        ),
    ],
)
def test_aggregations_on_populated_and_empty_input(
    df, operator, arguments, expected, if_empty
):
    assert_rows(operator(df, *arguments), expected)
    assert_rows(operator(df.limit(0), *arguments), if_empty)


def test_counts_exclude_null_conditions_and_include_duplicates(df):
    assert_rows(profiling.count_where(df, col("size") != 5), [(3,)])
    assert_rows(checks.reconcile_counts(df, df.distinct()), [(8, 7, 1)])


def test_project_renames_and_derives_columns(df):
    projected = columns.project(
        df.filter("id < 3"), {"number": "id", "twice": col("size") * 2}
    )
    assert projected.columns == ["number", "twice"]
    assert_rows(projected, [(1, 0), (1, 0), (2, -2)])


def test_derived_keys_strip_all_prefix_occurrences_and_match_exactly(spark, df):
    users = table(spark, "user_id string", [("a",), ("",)])
    joined = joins.join_derived_key(df, users, "user_id", user_key("key"))
    assert_rows(joined.select("id", "user_id"), [(1, "a"), (1, "a"), (2, "a"), (5, "")])
    orphans = joins.find_orphans_by_derived_key(df, "key", "Learner#", users, "user_id")
    assert_rows(orphans, [("learner#a",), ("NULL",)])
