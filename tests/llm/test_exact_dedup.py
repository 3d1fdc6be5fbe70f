"""Tests for exact deduplication, validated against hand-written results and reference SQL."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from rollbook.llm import queries
from rollbook.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    query_tables,
    add_conflicting_columns,
)
from tests.support import assert_rows, sample_dir

LONG_TEXT = "long text " * 100_000

# Each case is (document ID, text, retained ID, group size, whether the row is retained).
CASES = [
    (2, "a\t\r\n\x0b\x0c b", 2, 4, True),
    (3, "a b", 2, 4, False),
    (3, "a b", 2, 4, False),
    (None, "a  b", 2, 4, False),
    (4, " a b", 4, 1, True),
    (5, "A b", 5, 1, True),
    (5, "a\xa0b", 5, 1, True),
    (6, None, 6, 2, True),
    (7, "", 6, 2, False),
    (8, LONG_TEXT, 8, 2, True),
    (8, LONG_TEXT, 8, 2, False),
    (9, LONG_TEXT[:-1] + "!", 9, 1, True),
    (None, "no id", None, 1, True),
]


def length_as_digest(text):
    return length(text)


@pytest.mark.parametrize("options", [{}, {"salts": 1}, {"digest": length_as_digest}])
def test_groups_only_equal_texts_despite_hash_collisions(spark, options):
    docs_df = add_conflicting_columns(
        documents(spark, [case[:2] for case in CASES]), "keep_id"
    )
    groups_df = exact_duplicates(docs_df, **options)
    assert_rows(groups_df.drop("digest"), [(case[0], *case[2:]) for case in CASES])
    deduplicated_df = drop_exact_duplicates(docs_df, **options)
    assert_extra_columns_preserved(deduplicated_df, "keep_id")
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [case[:2] for case in CASES if case[4]],
    )


def test_skewed_group_is_counted_across_all_salts(spark):
    docs_df = spark.range(9000, numPartitions=9).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot\\ntext', string(id)) AS text"
    )
    skewed_group_df = (
        exact_duplicates(docs_df, salts=4).filter("group_size > 1").drop("doc_id")
    )
    digest = sha256(b"hot text").hexdigest()
    assert_rows(
        skewed_group_df, [(1, 3000, True, digest)] + [(1, 3000, False, digest)] * 2999
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = query_tables(data_dir, queries.load_definition("exact_duplicate_groups"))
    assert_rows(queries.exact_duplicate_groups(spark, data_dir), expected)
