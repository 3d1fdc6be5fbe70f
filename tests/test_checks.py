"""Tests for quality checks, key constraints and orphan detection. Malformed values are synthetic."""

from datetime import date

import pytest

from rollbook.operators import checks, filters, joins, profiling, rules
from tests.support import assert_rows, rows, table, utc

NIL_UUID = "00000000-0000-0000-0000-000000000000"


@pytest.mark.parametrize(
    ("check", "arguments", "passing", "offending"),
    [
        (checks.check_whitespace, [], ["a\t", "a b", "", None], ["a ", " "]),
        (
            checks.check_email,
            [],
            ["@.", "a@b\n.c", "a@b@c.d", None],
            ["a@b", "a.b@c", ""],
        ),
        (
            checks.check_date_shape,
            [],
            ["31/02/2000", None],
            ["NULL", "01/01/2000\n", ""],
        ),
        (checks.check_characters, ["[A-Za-z]"], ["01/01", None], ["NULL"]),
        (checks.check_constant, ["Cohort#"], ["COHORT#", None], ["Cohort# ", ""]),
        (checks.check_prefix, ["L#"], ["L#", None], ["l#1", ""]),
        (checks.check_suffix, ["Z", ["NULL"]], ["1Z", "NULL", None], ["1z", ""]),
        (checks.check_length, [2, ["NULL"]], ["a😀", "NULL", None], ["abc", ""]),
        (checks.check_braces, [["NULL"]], ["{}", "NULL", None], ["{", "}", ""]),
        (
            checks.check_epoch,
            [],
            ["12", "1.5E+3", "-0", None],
            ["12\n", "-1", "1.5", "1e-30"],
        ),
        (
            checks.check_uuid,
            [],
            ["00000000-0000-4000-8000-000000000000"],
            [NIL_UUID, None],
        ),
    ],
)
def test_check_returns_exactly_the_invalid_rows(
    spark, check, arguments, passing, offending
):
    df = table(spark, "value string", [(value,) for value in passing + offending])
    assert_rows(check(df, "value", *arguments), [(value,) for value in offending])


def test_future_date_check_compares_dates_by_day_and_timestamps_exactly(spark):
    as_of = utc("2025-07-01T01:00:00")
    records = [
        (date(2025, 7, 1), as_of),
        (date(2025, 7, 2), None),
        (None, utc("2025-07-01T01:00:00.000001")),
    ]
    df = table(spark, "day date, at timestamp", records)
    assert_rows(checks.find_future_dates(df, ["day", "at"], as_of), records[1:])


@pytest.mark.parametrize(
    ("parent", "expected"), [([1, 1], [2, 2]), ([1, None], []), ([], [1, 2, 2, None])]
)
def test_orphans_follow_sql_not_in_semantics(spark, parent, expected):
    child_df = table(spark, "ref int", [(1,), (2,), (2,), (None,)])
    parent_df = table(spark, "id int", [(key,) for key in parent])
    assert_rows(
        joins.orphans(child_df, "ref", parent_df, "id"), [(key,) for key in expected]
    )
    expected_counts = (
        4,
        1,
        len(expected),
        len(set(expected) - {None}),
        parent.count(None),
    )
    assert rows(joins.count_orphans(child_df, "ref", parent_df, "id")) == [
        expected_counts
    ]


@pytest.mark.parametrize("bad_row", [(1, "a"), (2, None)])
def test_enforce_key_rejects_duplicate_or_null_keys(spark, bad_row):
    valid_rows = [(1, "a"), (1, "A")]
    checks.enforce_key(table(spark, "id int, code string", valid_rows), ["id", "code"])
    with pytest.raises(checks.KeyViolationError, match=f"'id': {bad_row[0]}"):
        checks.enforce_key(
            table(spark, "id int, code string", [*valid_rows, bad_row]), ["id", "code"]
        )


def test_quality_summary_counts_duplicate_keys_once(spark):
    df = table(spark, "id int, n int", [(1, -1), (1, -1), (1, 0), (None, None)])
    assert rows(checks.summarize_quality(df, "id", [rules.negative("n")])) == [
        (4, 1, 1, 2)
    ]


def test_profiles_distinguish_null_sentinel_and_empty_values(spark):
    df = table(
        spark,
        "a string",
        [(value,) for value in [None, *["NULL"] * 2, *[""] * 4, "null"]],
    )
    profilers = (
        profiling.null_profile,
        profiling.sentinel_profile,
        profiling.empty_profile,
    )
    assert [profile(df, "a").first()[0] for profile in profilers] == [1, 2, 4]


def test_top_k_sorts_nulls_first(spark):
    df = table(spark, "size int", [(1,), (None,), (2,)])
    assert [row.size for row in filters.top_k(df, "size", 2).collect()] == [None, 2]
