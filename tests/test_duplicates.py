"""Tests for duplicate numbering and deduplication against a pure Python reference."""

from collections import Counter
from random import Random

import pytest

from rollbook.operators import duplicates
from rollbook.session import temporary_settings
from tests.support import assert_rows, rows, table

SCHEMA = "key string, value int"


@pytest.fixture
def records():
    rng = Random(3)
    random_rows = [
        (rng.choice(["a", "b", None]), rng.choice([*range(9), None])) for _ in range(90)
    ]
    return random_rows + [("a", 4)] * 47 + [("alone", 1)]


@pytest.mark.parametrize("cols", [["key", "value"], ["key"]])
def test_duplicate_numbering_is_correct_across_chunks_and_partitions(
    spark, monkeypatch, records, cols
):
    monkeypatch.setattr(duplicates, "COPIES_PER_CHUNK", 5)
    row_counts = Counter(records)
    key_counts = Counter()
    expected = []
    for row in sorted(records, key=lambda row: -1 if row[1] is None else row[1]):
        key_counts[row[: len(cols)]] += 1
        expected.append((*row, key_counts[row[: len(cols)]], row_counts[row]))

    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = table(spark, SCHEMA, records)
    with temporary_settings(spark, multi_partition_conf):
        assert_rows(duplicates.number_duplicates(df, cols), expected)
        assert_rows(
            duplicates.surplus_rows(df, cols), [row for row in expected if row[2] > 1]
        )
    assert rows(duplicates.count_duplicate_rows(df, cols)) == [
        (len(records) - len(key_counts),)
    ]


def test_deduplicate_keeps_same_whole_row_regardless_of_input_order(spark):
    versions = [
        ("k", None, "z"),
        ("k", 2, "a"),
        ("k", 2, "b"),
        ("k", 2, None),
        (None, None, None),
    ]
    for input_rows in (versions, versions[::-1]):
        df = table(spark, "key string, version int, text string", input_rows)
        deduplicated_df = duplicates.deduplicate(
            df, "key", ["version"], count_as="rows"
        )
        assert_rows(deduplicated_df, [("k", 2, "b", 4), (None, None, None, 1)])


def test_deduplicate_on_all_columns_drops_exact_duplicates(spark, records):
    deduplicated_df = duplicates.deduplicate(
        table(spark, SCHEMA, records), ["key", "value"]
    )
    assert_rows(deduplicated_df, set(records))


def test_deduplicate_consistent_keys_drops_keys_with_conflicting_rows(spark):
    records = [
        ("same", None),
        ("same", None),
        ("split", 1),
        ("split", None),
        ("one", 2),
    ]
    deduplicated_df = duplicates.deduplicate_consistent_keys(
        table(spark, SCHEMA, records), "key"
    )
    assert_rows(deduplicated_df, [("same", None, 2), ("one", 2, 1)])
