"""Tests for order statistics and sampling, using plain Python sorting as the reference."""

import statistics
from datetime import timedelta
from random import Random

import pytest

from rollbook.operators import ranking
from tests.support import assert_rows, rows, table, utc


@pytest.mark.parametrize("accuracy", [10, 100, ranking.SKETCH_ACCURACY])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = Random(accuracy)
    groups = {
        f"size {n}": [rng.lognormvariate(0, 3) for _ in range(n)] for n in range(1, 40)
    }
    groups["large"] = [rng.gauss(0, 1) for _ in range(30_000)]
    groups[None] = [1.0] * 500 + [9.0] * 500
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = table(spark, "key string, value double", records).repartition(5)
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(ranking.exact_median(df, "key", "value", "median", accuracy), expected)


def test_nth_event_time_counts_ties_and_skips_nulls(spark):
    rng = Random(5)
    times = [
        utc("2025-01-01") + timedelta(minutes=20 * rng.randrange(12)) for _ in range(30)
    ]
    ranks = range(1, 33)
    events = table(
        spark, "key int, at timestamp", [(n, t) for n in ranks for t in [*times, None]]
    )
    positions = table(spark, "key int, place int", [(n, n) for n in ranks])
    result = ranking.get_nth_event_time(events, "key", "at", positions, "place")
    assert_rows(result, enumerate(sorted(times), start=1))


def test_sample_depends_on_seed_but_not_input_order(spark):
    records = [("large", n) for n in range(300)] + [(None, n) for n in range(300, 304)]

    def sample_rows(input_rows, seed):
        df = table(spark, "key string, id int", input_rows)
        return rows(ranking.sample_per_group(df, "key", ["id"], 10, seed))

    assert len(sample_rows(records, 0)) == 14
    assert (
        sample_rows(records, 0)
        == sample_rows(records[::-1], 0)
        != sample_rows(records, 1)
    )
