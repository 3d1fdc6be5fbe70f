"""Tests for point-in-time URL filtering of captures. All hosts and filter lists are synthetic."""

from datetime import timedelta
from random import Random

from rollbook.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    apply_url_rules,
    build_validity_intervals,
)
from tests.llm.corpus import assert_extra_columns_preserved, add_conflicting_columns
from tests.support import assert_rows, get_executed_plan, table, utc

CAPTURES_SCHEMA = "url string, fetched_at timestamp"
FILTER_ENTRIES_SCHEMA = (
    "pattern string, category string, action string, listed_at timestamp"
)
JAN, FEB, MAR, APR = (utc(f"2024-0{month}-01") for month in range(1, 5))
TICK = timedelta(microseconds=1)

FILTER_ENTRIES = [
    ("bad.test", "spam", "block", JAN),
    ("bad.test", "spam", "block", JAN),
    ("BAD.test.", "spam", "block", FEB),
    ("bad.test", "spam", "remove", MAR),
    ("https://bad.test/", "spam", "block", APR),
    ("bad.test", "spam", "remove", APR),
    ("bad.test/help/", None, "allow", FEB),
    ("never.test", "spam", "remove", JAN),
    (None, "spam", "block", JAN),
    ("odd.test", "spam", None, JAN),
    ("odd.test", "spam", "block", None),
]


def test_builds_validity_intervals_from_entries(spark):
    expected = [
        ("bad.test", "", "spam", "block", JAN, MAR),
        ("bad.test", "", "spam", "block", APR, None),
        ("bad.test", "help", None, "allow", FEB, None),
    ]
    assert_rows(
        build_validity_intervals(table(spark, FILTER_ENTRIES_SCHEMA, FILTER_ENTRIES)),
        expected,
    )


def test_applies_most_specific_rule_valid_at_fetch_time(spark):
    cases = [
        ("http://bad.test", JAN - TICK, False, None),
        ("http://bad.test", JAN, True, "bad.test"),
        ("http://bad.test", JAN, True, "bad.test"),
        ("http://bad.test", MAR - TICK, True, "bad.test"),
        ("http://bad.test", MAR, False, None),
        (
            " HTTPS://u:p@WWW.Bad.Test.:8080/a b?q#f",
            utc("9999-01-01"),
            True,
            "bad.test",
        ),
        ("bad.test/help/faq", JAN, True, "bad.test"),
        ("//m.bad.test//help?x", FEB, False, "bad.test/help"),
        ("http://bad.test/helpful", FEB, True, "bad.test"),
        ("http://notbad.test/bad.test?@bad.test", FEB, False, None),
        ("http://bad.test@odd.test", FEB, False, None),
        (
            "http://" + "a." * 50_000 + "bad.test/" + "p/" * 50_000,
            FEB,
            True,
            "bad.test",
        ),
        *[
            ("", FEB, False, None),
            (None, FEB, False, None),
            ("bad.test", None, False, None),
        ],
    ]
    captures = table(spark, CAPTURES_SCHEMA, [case[:2] for case in cases])
    captures = add_conflicting_columns(captures, "blocked")
    result_df = apply_url_rules(
        captures, table(spark, FILTER_ENTRIES_SCHEMA, FILTER_ENTRIES)
    )
    assert_extra_columns_preserved(result_df)
    assert_rows(result_df.select("url", "fetched_at", "blocked", "rule"), cases)
    allowed_df = drop_blocked(
        captures, table(spark, FILTER_ENTRIES_SCHEMA, FILTER_ENTRIES)
    )
    assert_extra_columns_preserved(allowed_df, "blocked")
    assert_rows(
        allowed_df.select("url", "fetched_at"),
        [case[:2] for case in cases if not case[2]],
    )


def test_random_rule_histories_match_reference_implementation(spark):
    rng = Random(1)
    patterns = ["a.test", "a.test/x", "a.test/x/y", "b.a.test"]

    def generate_timestamp():
        return utc("1970-01-01") + rng.choice([-1, 1]) * TICK * int(
            2 ** rng.uniform(0, 48)
        )

    entries = [
        (
            rng.choice(patterns),
            rng.choice("pq"),
            rng.choice(ACTIONS),
            generate_timestamp(),
        )
        for _ in range(300)
    ]
    captures = [(f"{rng.choice(patterns)}/x", generate_timestamp()) for _ in range(400)]

    def build_expected_row(url, fetched_at):
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        )
        latest_actions = {
            entry[:2]: entry[2] for entry in sorted_entries if entry[3] <= fetched_at
        }
        active_rules = [
            (-patterns.index(pattern), action == "allow", category, pattern)
            for (pattern, category), action in latest_actions.items()
            if action != "remove" and pattern in url
        ]
        _, allowed, category, pattern = min(active_rules, default=(0, True, None, None))
        return url, fetched_at, not allowed, pattern, category

    result_df = apply_url_rules(
        table(spark, CAPTURES_SCHEMA, captures),
        table(spark, FILTER_ENTRIES_SCHEMA, entries),
    )
    assert_rows(
        result_df.drop("valid_from"),
        [build_expected_row(*capture) for capture in captures],
    )
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_empty_tables(spark):
    captures = table(spark, CAPTURES_SCHEMA, [("bad.test", FEB)])
    entries = table(spark, FILTER_ENTRIES_SCHEMA, FILTER_ENTRIES)
    assert_rows(
        apply_url_rules(captures, entries.limit(0)).select("blocked"), [(False,)]
    )
    assert apply_url_rules(captures.limit(0), entries).isEmpty()
