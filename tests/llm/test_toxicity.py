"""Tests for nearest-neighbor toxicity classification. The toxic words are synthetic."""

import math
from random import Random
from statistics import fmean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.arrays import SparseRows
from rollbook.llm.block_max import BlockMaxIndex
from rollbook.llm.terms import BACKGROUND_WEIGHT, TermWeights
from rollbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
    query_tables,
    add_conflicting_columns,
)
from tests.support import assert_rows, sample_dir, table

TOXIC_WORDS = ["grunk", "zorbish", "zorbling", "zorbface"]
LABELS_SCHEMA = "doc_id long, toxic int"


def sparse(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    return SparseRows.counting(rows, columns, len(dense)).unit_length(
        dense[rows, columns]
    )


def l2_normalize(dense: np.ndarray) -> np.ndarray:
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-300)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_index_returns_exact_neighbors_and_breaks_ties_by_position(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.random((750, 30)) * (rng.random((750, 30)) < 0.2)
    entries = vectors[:150]
    query_vectors = vectors[150:]
    entries, query_vectors[0] = np.vstack([entries, entries[:50]]), 0
    neighbors, cosines = BlockMaxIndex(sparse(entries), 30, block_size).nearest(
        sparse(query_vectors), 5
    )
    all_cosines = (l2_normalize(query_vectors) @ l2_normalize(entries).T).round(12)
    top_k = np.argsort(-all_cosines, axis=1, kind="stable")[:, :5]
    expected = np.take_along_axis(all_cosines, top_k, axis=1)
    assert (
        np.allclose(cosines, expected)
        and (neighbors == np.where(expected > 0, top_k, -1)).all()
    )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    entries = np.hstack([np.repeat(np.eye(20), 8, axis=0), np.full((160, 1), 0.1)])
    index = BlockMaxIndex(sparse(entries), 21, block_size=8)
    scanned_blocks = []
    cosines = index._cosines
    monkeypatch.setattr(
        index,
        "_cosines",
        lambda q, blocks: scanned_blocks.extend(blocks) or cosines(q, blocks),
    )
    index.nearest(sparse(entries[[40]]), 3)
    assert scanned_blocks == [5]


def test_vectors_weight_terms_by_corpus_idf(spark):
    docs = documents(
        spark, enumerate(["Grunk!", "zorbish grunk", "zorb", "plain", None])
    )
    weights = TermWeights.over(docs, ["grunk", "zorb-"])
    vector = weights.vectors(pa.array(["zorbish ZORBLING, grunk and zorb"]))
    idf = [1 + math.log(6 / (1 + doc_freq)) for doc_freq in (2, 1, 2)]
    expected = np.array([idf]) * [1, 2**0.5, 2**0.5 * BACKGROUND_WEIGHT]
    assert np.allclose(vector.values, l2_normalize(expected))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    texts = [prose(rng, rng.randint(40, 200)) for _ in range(240)]
    for n in range(0, 240, 6):
        texts[n] += " " + " ".join(rng.choices(TOXIC_WORDS, k=3))
    labels = [(n, int(n % 6 == 0)) for n in range(240)] + [
        (0, 1),
        (0, 0),
        (None, 1),
        (1, None),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(texts), *generate_edge_case_rows(rng, 236)])
    )
    return docs, table(spark, LABELS_SCHEMA, labels)


def test_flags_unseen_forms_of_toxic_stem_but_not_edge_case_rows(spark, labelled):
    rng, model = Random(2), fit_toxicity(*labelled)
    clean_rows = [(1, prose(rng, 90)), *generate_edge_case_rows(rng)]
    records = [(2, f"{prose(rng, 90)} ZORBHEAD, zorbhead!"), *clean_rows]
    docs = add_conflicting_columns(documents(spark, records), "score")
    scored_rows = assert_extra_columns_preserved(
        score_toxicity(docs, model)
    ).to_pylist()
    rows_by_text = {row["text"]: row for row in scored_rows}
    toxic = rows_by_text[records[0][1]]
    assert (
        toxic["predicted"] == 1 and toxic["score"] > 0.8 and toxic["terms"] == ["zorb-"]
    )
    assert all(
        n["example_id"] % 6 == 0 and n["toxic_share"] == 1 for n in toxic["evidence"]
    )
    assert rows_by_text[None]["score"] == rows_by_text[""]["score"] == 0
    filtered_df = drop_toxic(docs, model)
    assert_extra_columns_preserved(filtered_df, "score")
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_toxic_near_duplicates_do_not_mark_neutral_words_as_toxic(spark, labelled):
    rng = Random(3)
    toxic_text = f"{prose(rng, 150)} grunk zorbish"
    near_duplicates = [(n, f"{prose(rng, 3)} {toxic_text}") for n in range(1000, 1120)]
    docs = labelled[0].select("doc_id", "text").union(documents(spark, near_duplicates))
    labels = labelled[1].union(
        table(spark, LABELS_SCHEMA, [(n, 1) for n, _ in near_duplicates])
    )
    assert {term[:3] for term in fit_toxicity(docs, labels).weights.terms} == {
        "gru",
        "zor",
    }


def test_model_respects_max_examples_and_max_terms(labelled):
    model = fit_toxicity(*labelled, max_examples=100, max_terms=1)
    assert model.sizes.sum() == 100 and len(model.weights.terms) == 1


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_scoring_handles_single_class_or_empty_labels(spark, labels, predicted):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    model = fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert_rows(score_toxicity(docs, model).select("predicted"), [(predicted,)] * 2)
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = sample_dir("sf0.1")
    labels = dict(query_tables(data_dir, "SELECT doc_id, toxic FROM labels"))
    scored_rows = queries.document_toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    test_set = [
        (row, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert fmean(row.predicted for row, toxic in test_set if toxic) > 0.9
    assert fmean(toxic for row, toxic in test_set if row.predicted) > 0.95
    assert abs(fmean(row.score - toxic for row, toxic in test_set)) < 0.02
    assert (
        queries.read_training_labels(spark, data_dir)
        .filter(queries.is_held_out())
        .isEmpty()
    )
