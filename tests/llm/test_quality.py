"""Tests for the weakly supervised quality classifier. The low-quality texts are synthetic."""

from random import Random
from statistics import fmean

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.labellers import ABSTAIN, BAD, GOOD
from rollbook.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    generate_edge_case_rows,
    prose,
    query_tables,
    add_conflicting_columns,
)
from tests.support import assert_rows, sample_dir


def generate_mixed_quality_texts(rng: Random, num_docs: int) -> list[tuple[int, str]]:
    """Generate ``(doc_id, text)`` rows of prose, with low-quality text for every fifth ID.

    Low-quality text is a navigation menu, all caps, symbol-heavy or a repeated phrase.
    """

    def generate_low_quality_text(variant: int) -> str:
        words = generate_words(rng, rng.randint(40, 300))
        variants = [
            " | ".join(words),
            "!! ".join(words).upper(),
            "### ".join(words),
            "buy now " * 50,
        ]
        return variants[variant]

    texts = (
        prose(rng, rng.randint(25, 300)) if n % 5 else generate_low_quality_text(n % 4)
        for n in range(num_docs)
    )
    return list(enumerate(texts))


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55, 0.5])
    is_good = rng.random(20_000) < 0.7
    is_correct = rng.random((len(is_good), 6)) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.priors[1] == pytest.approx(0.7, abs=0.03)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean(majority_vote == is_good) + 0.05
    )


def test_drops_unseen_low_quality_texts_and_scores_edge_case_rows(spark):
    rng = Random(2)
    train_df = documents(
        spark, [*generate_mixed_quality_texts(rng, 300), *generate_edge_case_rows(rng)]
    )
    model = fit_quality(
        add_conflicting_columns(train_df), max_examples=200, dimensions=4096
    )
    assert model.accuracies()["plain_words"] > model.accuracies()["length"]

    holdout_rows = generate_mixed_quality_texts(rng, 60)
    filtered_df = drop_low_quality(
        add_conflicting_columns(documents(spark, holdout_rows), "score"), model
    )
    assert_extra_columns_preserved(filtered_df, "score")
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in holdout_rows if row[0] % 5],
    )

    edge_case_rows = generate_edge_case_rows(rng)
    scored_df = score_quality(
        add_conflicting_columns(documents(spark, edge_case_rows), "score"), model
    )
    scores = [
        (row["text"], row["score"])
        for row in assert_extra_columns_preserved(scored_df).to_pylist()
    ]
    assert (
        len(scores) == len(edge_case_rows)
        and len(set(scores)) == len(edge_case_rows) - 1
    )
    assert all(0 <= score <= 1 for _, score in scores) and {(None, 0), ("", 0)} <= set(
        scores
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["A few plain words."]])
def test_scores_corpus_with_minimal_training_data(spark, texts):
    docs_df = documents(spark, enumerate(texts))
    assert len(
        score_quality(docs_df, fit_quality(docs_df, dimensions=64)).collect()
    ) == len(texts)


def test_report_agrees_with_held_out_labels(spark):
    data_dir = sample_dir("sf0.01")
    predictions = {
        row.doc_id: row.keep
        for row in queries.document_quality(spark, data_dir).collect()
    }
    labels = query_tables(data_dir, "SELECT doc_id, quality FROM labels")
    for quality in (0, 1):
        assert (
            fmean(
                predictions[doc_id] == quality
                for doc_id, label in labels
                if label == quality
            )
            > 0.95
        )
