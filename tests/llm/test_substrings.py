"""Tests for substring deduplication, validated against a brute-force sliding window."""

from itertools import combinations, groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.execution import text_or_empty
from rollbook.llm.rows import document_keys, named
from rollbook.llm.substrings import plan_partitioning, remove_repeats
from rollbook.llm.suffix_trees import Suffixes, SuffixTree
from rollbook.llm.words import Words
from rollbook.session import temporary_settings
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
    query_tables,
    add_conflicting_columns,
    extract_words,
)
from tests.support import assert_rows, sample_dir


def brute_force(records: list[tuple], window: int) -> dict[tuple, dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(records), key=lambda row: (row[0] is None, row[0])):
        words = extract_words(text)
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(passage)
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        ]
        results[doc_id, text] = {
            "kept_text": " ".join(
                word for word, is_removed in zip(words, removal_mask) if not is_removed
            ),
            "n_words": len(words),
            "n_removed": sum(removal_mask),
            "repeats": [{"start": span[0], "end": span[-1] + 1} for span in spans],
        }
    return results


def assert_matches_brute_force(spark, records, window, **options):
    docs_df = add_conflicting_columns(documents(spark, records))
    result_rows = assert_extra_columns_preserved(
        remove_repeats(docs_df, window, **options)
    ).to_pylist()
    expected = brute_force(records, window)
    assert len(result_rows) == len(records) and any(
        row["n_removed"] for row in result_rows
    )
    for row in result_rows:
        assert expected[row.pop("doc_id"), row.pop("text")] == row


def test_suffixes_share_nodes_up_to_common_prefix_length():
    symbols = np.random.default_rng(1).integers(0, 2, 60)
    starts = np.arange(len(symbols))
    tree = SuffixTree(pa.array(symbols), starts, len(symbols) - starts)
    for depth in range(12):
        nodes = tree.nodes_at(depth, starts)
        for a, b in combinations(starts, 2):
            prefix_length = len(
                commonprefix([symbols[a:].tolist(), symbols[b:].tolist()])
            )
            assert (nodes[a] == nodes[b] >= 0) == (prefix_length >= depth)


@pytest.mark.parametrize(
    "window, options",
    [
        (1, {}),
        (7, {}),
        (12, {"group_size": 400}),
        (12, {"group_size": 40}),
        (12, {"group_size": 400, "max_prefixes": 0}),
    ],
)
def test_two_word_vocabulary_matches_brute_force_regardless_of_partitioning(
    spark, window, options
):
    rng = Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts, -20)), window, **options)


def test_removes_repeats_of_at_least_20_words_and_preserves_edge_case_rows(spark):
    rng = Random(2)
    passage = prose(rng, 60).split()
    texts = [
        f"{prose(rng, 9)} x{n} {' '.join(passage[:n])} y{n}" for n in (60, 19, 20, 21)
    ]
    texts += ["\n\t".join(passage), " ".join(passage).upper(), "echo " * 500]
    records = [*enumerate(texts), (None, texts[0]), *generate_edge_case_rows(rng)]
    assert_matches_brute_force(spark, records, 20)


def test_passage_in_every_batch_is_preaggregated_to_fit_group_size(spark):
    rng = Random(3)
    boilerplate = prose(rng, 21)
    records = [(n, f"{prose(rng, 2)} {boilerplate} {prose(rng, 2)}") for n in range(90)]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert_matches_brute_force(spark, records, 20, group_size=16)


def test_only_skewed_prefixes_are_extended(spark):
    docs_df = documents(spark, [(0, prose(Random(4), 600)), (1, "echo " * 600)])
    plan = plan_partitioning(
        docs_df.select(text_or_empty(), *named(document_keys())), 20, 400, 100
    )
    assert plan.shortest == 1 and len(plan.crowded) == plan.anchor_words


def test_phrase_dictionary_compresses_single_leaf_packets_losslessly(spark):
    rng = Random(5)
    docs_df = documents(spark, [(n, prose(rng, 2000)) for n in range(10)])
    plan = plan_partitioning(
        docs_df.select(text_or_empty(), *named(document_keys())), 20, 400, 100
    )
    words = Words.of(
        pa.array([f"{prose(rng, 1000)} déjà \0 {'x' * 2000} {prose(rng, 30)}"])
    )
    suffixes = Suffixes.of(words, np.array([7]), np.array([0]), 20, plan.anchor_words)
    single_leaf_offsets = np.arange(len(suffixes.leaves) + 1)
    baseline, with_dictionary = (
        suffixes.packed(single_leaf_offsets, phrases) for phrases in (b"", plan.phrases)
    )
    assert sum(map(len, with_dictionary["words"])) < 0.9 * sum(
        map(len, baseline["words"])
    )
    restored = Suffixes.unpacked(**with_dictionary, window=20, phrases=plan.phrases)
    assert (
        restored.passages() == suffixes.passages()
        and (restored.leaves == suffixes.leaves).all()
    )


@pytest.mark.parametrize("texts", [[], [None], ["", "short"]])
def test_removes_nothing_from_texts_shorter_than_window(spark, texts):
    result_df = remove_repeats(documents(spark, enumerate(texts)))
    assert_rows(
        result_df.select("kept_text", "n_removed"), [(text or "", 0) for text in texts]
    )


def test_report_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.001")
    expected = query_tables(data_dir, queries.load_definition("repeated_passages"))
    assert_rows(queries.repeated_passages(spark, data_dir), expected)
