"""Tests for timeline operators, checked against plain Python reference implementations."""

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest

from rollbook.operators import timelines
from rollbook.session import SHUFFLE_PARTITIONS_SETTING, temporary_settings
from tests.support import assert_rows, rows, table, utc

START = utc("1969-12-31T20:00:00")


@pytest.mark.parametrize("slices", [1, 3, 17, 60])
def test_collapse_consecutive_rows_is_independent_of_partition_count(spark, slices):
    rng = Random(slices)
    history = sorted(
        (
            rng.choice("kkkl"),
            START + timedelta(minutes=rng.randrange(400)),
            number,
            value,
        )
        for number, value in enumerate(rng.choices(["a", "a", "a", "b", None], k=500))
    )
    run_starts = [
        next(run) for _, run in groupby(history, lambda row: (row[0], row[3]))
    ]
    expected = [
        (
            key,
            ts,
            value,
            *((next_row[1], next_row[3]) if next_row[0] == key else (None, None)),
        )
        for (key, ts, _, value), next_row in zip(run_starts, [*run_starts[1:], [None]])
    ]
    df = table(
        spark, "key string, at timestamp, number int, value string", history[::-1]
    )
    shuffle_settings = {
        SHUFFLE_PARTITIONS_SETTING: str(slices),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings):
        result_df = timelines.collapse_consecutive_rows(
            df, "key", "at", ["value"], ["number"]
        )
    assert_rows(
        result_df.selectExpr("key", "at", "value", "next.at a", "next.value v"),
        expected,
    )


def test_interval_coverage_includes_both_endpoints(spark):
    intervals = [
        (date(1970, 1, 1), date(1970, 1, 3)),
        (date(1970, 1, 3), date(9999, 12, 31)),
    ]
    last_day = (date(9999, 12, 31) - date(1970, 1, 1)).days
    df = table(
        spark,
        "key int, start date, end date",
        [(1, *interval) for interval in intervals],
    )
    coverage_df = timelines.compute_interval_coverage(df, "key", "start", "end").select(
        "day", "level", "days"
    )
    assert sorted(rows(coverage_df)) == [
        (0, 1, 2),
        (2, 2, 1),
        (3, 1, last_day - 2),
        (last_day + 1, 0, None),
    ]


def test_incremental_session_merge_matches_full_merge(spark):
    rng, gap = Random(8), timedelta(minutes=30)
    event_times = [
        START + timedelta(minutes=10 * rng.randrange(300)) for _ in range(150)
    ]
    sessions = []
    for ts in sorted(event_times):
        if sessions and ts - sessions[-1][-1] <= gap:
            sessions[-1].append(ts)
        else:
            sessions.append([ts])
    expected = [("k", session[0], session[-1], len(session)) for session in sessions]

    def make_events(timestamps):
        schema = "key string, first timestamp, last timestamp, events bigint"
        return table(spark, schema, [("k", ts, ts, 1) for ts in timestamps])

    def merge(sessions_df):
        return timelines.merge_sessions(
            sessions_df, "key", "first", "last", "events", gap
        )

    assert_rows(merge(make_events(event_times)), expected)
    assert_rows(
        merge(
            merge(make_events(event_times[:90])).unionByName(
                make_events(event_times[90:])
            )
        ),
        expected,
    )
