"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation (Dawid and Skene, 1979) uses
their agreement to estimate each labeller's confusion matrix, which gives every document a
probability of being good. These soft labels are used to train a linear classifier over hashed
features, which can also score texts on which the labellers abstain or disagree.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rollbook.llm.execution import (
    Columns,
    make_batch_udf,
    map_batches,
    stored,
    text_or_empty,
)
from rollbook.llm.labellers import ABSTAIN, BAD, GOOD, LABELLERS, Labeller, TextBatch
from rollbook.llm.rows import draw, with_struct_fields

THRESHOLD = 0.5

# The label model is fitted on distinct vote patterns, of which there are at most 3 ** 12.
MAX_LABELLERS = 12

# Labels below this probability would add training rows with negligible effect on the fit.
_MIN_WEIGHT = 1e-3


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene label model with ``priors[c]`` and ``confusion[c, labeller, vote]``.

    The classes ``c`` are bad (0) and good (1). Confusion probabilities are conditional on not
    abstaining. Abstentions are treated as uninformative and have likelihood 1.
    """

    priors: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
    ) -> "LabelModel":
        """Run EM on vote patterns weighted by ``counts``, initialised from the majority vote."""
        one_hot = np.eye(3)[votes]
        p_good = ((votes == GOOD).sum(axis=1) + 0.5) / (
            (votes != ABSTAIN).sum(axis=1) + 1
        )
        # Pseudocounts encode a prior that labellers beat chance, which prevents label switching.
        pseudocounts = np.ones((2, 1, 3))
        pseudocounts[0, 0, BAD] = pseudocounts[1, 0, GOOD] = 3
        while True:
            expected_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", expected_counts, one_hot) + pseudocounts
            )
            vote_counts[..., ABSTAIN] = vote_counts[..., BAD] + vote_counts[..., GOOD]
            class_counts = expected_counts.sum(axis=1) + 1
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts[..., [ABSTAIN]],
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        likelihoods = self.confusion[:, np.arange(votes.shape[1]), votes]
        joint_bad, joint_good = self.priors[:, None] * likelihoods.prod(axis=2)
        return joint_good / (joint_bad + joint_good)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.priors[:, None, None] * self.confusion
        correct = joint[0, :, BAD] + joint[1, :, GOOD]
        wrong = joint[0, :, GOOD] + joint[1, :, BAD]
        return correct / (correct + wrong)


@dataclass(frozen=True)
class QualityModel:
    """A linear quality classifier, with the labellers and label model used to train it."""

    labellers: Mapping[str, Labeller]
    label_model: LabelModel
    coefficients: np.ndarray
    intercept: float

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeller, keyed by name."""
        return dict(zip(self.labellers, self.label_model.accuracies().tolist()))

    def assess(self, batch: pa.Array) -> Columns:
        """Return the classifier's and the label model's probability that each text is good."""
        texts = TextBatch(batch)
        features = texts.features(len(self.coefficients))
        margins = features.sums(features.values * self.coefficients[features.columns])
        has_words = texts.words.counts > 0
        return {
            "score": has_words * (1 + np.tanh((margins + self.intercept) / 2)) / 2,
            "weak_label": has_words
            * self.label_model.posterior(texts.votes(self.labellers)),
        }


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_examples: int = 20_000,
    dimensions: int = 1 << 14,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on its soft labels.

    The classifier is trained on about ``max_examples`` documents, sampled by hashing id and text.
    Texts with no words are ignored. If a class has no examples, the classifier predicts the prior.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    texts = docs.select(
        text_or_empty().alias("text"), draw("doc_id", "text").alias("luck")
    )

    def count_vote_patterns(batch: pa.Array) -> Iterator[Columns]:
        text_batch = TextBatch(batch)
        votes = text_batch.votes(labellers)[text_batch.words.counts > 0]
        unique_votes, counts = np.unique(votes, axis=0, return_counts=True)
        yield {"votes": unique_votes.tolist(), "texts": counts}

    partial_counts = map_batches(
        texts.select("text"), count_vote_patterns, "votes array<int>, texts long"
    )
    patterns = sorted(partial_counts.groupBy("votes").sum("texts").collect())
    votes = np.array([row[0] for row in patterns], dtype=int).reshape(
        -1, len(labellers)
    )
    counts = np.array([row[1] for row in patterns], dtype=int)
    label_model = LabelModel.fit(votes, counts)

    sample = texts.filter(col("luck") * int(counts.sum()) < max_examples).select("text")
    examples = stored(
        _build_training_examples(sample, labellers, label_model, dimensions)
    )
    if examples.select("label").distinct().count() < 2:
        p_bad, p_good = label_model.priors
        return QualityModel(
            labellers, label_model, np.zeros(dimensions), float(np.log(p_good / p_bad))
        )
    # The L1 part of the penalty keeps the classifier from overfitting to rare words.
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.01, elasticNetParam=0.5, tol=1e-3
    )
    fitted = estimator.fit(examples)
    return QualityModel(
        labellers, label_model, fitted.coefficients.toArray(), fitted.intercept
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the classifier's ``score``, the label model's ``weak_label`` and a ``keep`` flag.

    Both numbers are probabilities that the text is good; ``keep`` is true when the score is at
    least ``threshold``. Scores depend only on the text, so duplicate rows score the same and ids
    may be null. Null and empty texts score 0. Output columns overwrite input columns of the same
    name, and all others are preserved. Empty input gives an empty result.
    """
    scored = with_struct_fields(docs, _predict_quality(docs, model))
    return scored.withColumn("keep", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``keep``, without adding columns."""
    return docs.filter(_predict_quality(docs, model)["score"] >= threshold)


def _predict_quality(docs: DataFrame, model: QualityModel) -> Column:
    return make_batch_udf(model.assess, "score double, weak_label double")(
        text_or_empty()
    )


def _build_training_examples(
    texts: DataFrame,
    labellers: Mapping[str, Labeller],
    label_model: LabelModel,
    dimensions: int,
) -> DataFrame:
    """Emit each text's ``features`` once per label, with the label's probability as ``weight``."""

    def build_batch_examples(batch: pa.Array) -> Iterator[Columns]:
        text_batch = TextBatch(batch)
        features = text_batch.features(dimensions)
        p_good = label_model.posterior(text_batch.votes(labellers))
        for label, weights in enumerate((1 - p_good, p_good)):
            row_indices = np.flatnonzero(
                (weights > _MIN_WEIGHT) & (text_batch.words.counts > 0)
            )
            rows = features.take(row_indices)
            sparse_vectors = {
                "type": np.zeros(len(rows), dtype=np.int8),
                "size": np.full(len(rows), dimensions),
                "indices": pa.ListArray.from_arrays(rows.offsets, rows.columns),
                "values": pa.ListArray.from_arrays(rows.offsets, rows.values),
            }
            yield {
                "label": np.full(len(rows), float(label)),
                "weight": weights[row_indices],
                "features": pa.record_batch(sparse_vectors).to_struct_array(),
            }

    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    return map_batches(texts, build_batch_examples, schema)
