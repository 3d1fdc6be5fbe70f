"""Tests for incremental token counts after edits, validated by re-encoding the full text."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.segment_trees import LEAF_CHARS, CountedText
from rollbook.llm.token_counts import apply_edits, count_tokens, load_tokenizer
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows, table

EDITS_SCHEMA = "doc_id long, edit_no int, start int, length int, inserted string"

# Combinations of these fragments cover the lookahead and grouping rules of the split regex.
TEXT_FRAGMENTS = [
    "a",
    "word",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "'",
    "'s",
    "ll",
    "12",
    "!",
    "é",
    "😀",
]
TEXT_FRAGMENTS += [
    "\xa0",
    "\x1c",
    "\x85",
    "<|endoftext|>",
    "x" * (LEAF_CHARS - 3),
    " " * LEAF_CHARS,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def count(tokenizer):
    return lambda text: len(tokenizer.encode_ordinary(text or ""))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.data())
def test_token_count_is_exact_after_edits_at_leaf_boundaries(count, text, data):
    tree = CountedText.of(text, count)
    for _ in range(4):
        leaf_lengths = tree.chars[len(tree.chars) // 2 :]
        boundary = sum(leaf_lengths[: data.draw(st.integers(0, len(leaf_lengths)))])
        start = max(boundary + data.draw(st.integers(-2, 2)), 0)
        length = data.draw(st.sampled_from([0, 1, 2, 700]))
        inserted = data.draw(TEXTS)
        tree.replace(start, length, inserted, count)
        text = text[:start] + inserted + text[start + length :]
        assert (tree.text, tree.chars[1], tree.n_tokens) == (
            text,
            len(text),
            count(text),
        )


def test_edit_reencodes_only_nearby_text(count):
    rng = Random(1)
    tree = CountedText.of(prose(rng, 20_000), count)
    starts = rng.sample(range(100_000), 300)
    encoded_chars = [
        tree.replace(start, 5, "new words " * 3, count) for start in starts
    ]
    assert max(encoded_chars) < 3 * LEAF_CHARS and tree.n_tokens == count(tree.text)


def test_counts_tokens_in_edge_case_rows(spark, tokenizer, count):
    records = generate_edge_case_rows(Random(2))
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, records)), tokenizer
    )
    result_rows = assert_extra_columns_preserved(counts_df).to_pylist()
    assert len(result_rows) == len(records)
    assert all(row["n_tokens"] == count(row["text"]) for row in result_rows)


@pytest.mark.parametrize("edits_per_pass", [1, 100])
def test_edits_apply_in_order_to_all_rows_with_matching_id(
    spark, tokenizer, count, edits_per_pass
):
    records = [(1, "it is fine")] * 2 + [
        (2, None),
        (3, "same"),
        (None, "no id"),
        (4, "ab"),
    ]
    edits = [
        *[
            (1, 2, 0, 4, "That's"),
            (1, 1, 2, 3, "'s"),
            (1, 1, 2, 3, "'s"),
            (1, 3, 99, 5, "!"),
        ],
        *[(2, None, -5, None, "new"), (3, 1, None, 1, "x")],
        *[(None, 1, 0, 1, "x"), (9, 1, 0, 1, "x")],
        *[(4, 1, 1, 1, None), (4, 1, 0, 0, "😀")],
    ]
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, records)), tokenizer
    )
    edited_df = apply_edits(
        counts_df, table(spark, EDITS_SCHEMA, edits), tokenizer, edits_per_pass
    )
    assert_extra_columns_preserved(edited_df)
    expected_texts = [(1, "That's fine!")] * 2 + [
        (2, "new"),
        (3, "same"),
        (None, "no id"),
        (4, "😀b"),
    ]
    expected_rows = [(doc_id, text, count(text)) for doc_id, text in expected_texts]
    assert_rows(edited_df.select("doc_id", "text", "n_tokens"), expected_rows)
    noop_df = apply_edits(edited_df, table(spark, EDITS_SCHEMA, []), tokenizer)
    assert_rows(
        noop_df.select("n_tokens", "encoded_chars"),
        [(row[2], 0) for row in expected_rows],
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    counts_df = count_tokens(documents(spark, []), tokenizer)
    assert apply_edits(
        counts_df, table(spark, EDITS_SCHEMA, [(1, 1, 0, 0, "x")]), tokenizer
    ).isEmpty()
