"""Toxicity scoring with a k-nearest-neighbours (k-NN) classifier.

Each document's TF-IDF vector is queried against a block-max index of labelled examples. The nearest
neighbours vote on the label, weighted by inverse squared cosine distance, and Platt scaling converts
the vote to a probability. The calibration is fitted on the examples' leave-one-out votes.
The model is bounded in size and broadcast, so scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from rollbook.llm.arrays import (
    SparseRows,
    extend_hashes,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)
from rollbook.llm.block_max import BlockMaxIndex
from rollbook.llm.execution import (
    Columns,
    make_batch_udf,
    map_batches,
    stored,
    text_or_empty,
)
from rollbook.llm.rows import with_struct_fields
from rollbook.llm.terms import TermWeights, select_terms
from rollbook.llm.words import Words, as_numpy

THRESHOLD = 0.3
NEIGHBOURS = 9

# Added to every distance so that a single exact match does not get infinite weight.
_MIN_DISTANCE = 0.01

# Smooths votes away from 0 and 1, where their log-odds would be infinite.
_VOTE_SMOOTHING = 0.02

# MinHash LSH parameters for near-duplicate examples: shingle size and number of two-hash bands.
_SHINGLE_WORDS, _BANDS = 5, 8

_RESULT_FIELDS = (
    "score double, terms array<string>, "
    "evidence array<struct<example_id long, cosine double, toxic_share double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN toxicity classifier in which examples with identical vectors share one index entry.

    Each entry votes with its fraction of toxic examples. ``example_ids``, ``sizes`` and ``toxic``
    hold each entry's smallest example id, example count and toxic example count.
    """

    weights: TermWeights
    index: BlockMaxIndex
    example_ids: np.ndarray
    sizes: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (1.0, 0.0)

    def nearest(self, vectors: SparseRows, k: int) -> tuple[np.ndarray, ...]:
        """Return each vector's top ``k`` entries with their similarities, sizes and toxic counts."""
        unique_rows, inverse = np.unique(
            vectors.first_equal_rows(), return_inverse=True
        )
        entries, similarities = (
            result[inverse]
            for result in self.index.nearest(vectors.take(unique_rows), k)
        )
        return (
            entries,
            similarities,
            *(np.append(counts, 0)[entries] for counts in (self.sizes, self.toxic)),
        )

    def assess(self, texts: pa.Array) -> Columns:
        """Return each text's ``score``, matched ``terms`` and nearest neighbours (``evidence``)."""
        vectors = self.weights.vectors(texts)
        entries, similarities, sizes, toxic_counts = self.nearest(
            vectors, self.neighbours
        )
        slope, intercept = self.curve
        scores = _sigmoid(
            slope * _vote_log_odds(similarities, sizes, toxic_counts) + intercept
        )

        is_hit = entries >= 0
        evidence = [
            self.example_ids[entries[is_hit]],
            similarities[is_hit],
            toxic_counts[is_hit] / sizes[is_hit],
        ]
        is_selected = vectors.columns < len(self.weights.terms)
        terms = pa.array(self.weights.terms, pa.string()).take(
            vectors.columns[is_selected]
        )
        return {
            "score": np.where(is_hit.any(axis=1), scores, 0.0),
            "terms": pa.ListArray.from_arrays(
                counts_to_offsets(is_selected)[vectors.offsets], terms
            ),
            "evidence": pa.ListArray.from_arrays(
                counts_to_offsets(is_hit.sum(axis=1)),
                pa.StructArray.from_arrays(
                    evidence, ["example_id", "cosine", "toxic_share"]
                ),
            ),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Up to ``max_examples`` labelled ids are sampled by hash, and near-duplicates with the same label
    are removed. Together with ``max_terms`` and ``max_postings``, this bounds the model size (about
    50 MB by default). Document frequencies are computed over all of ``docs``. Label rows with a null
    id or label are ignored, an id with conflicting labels is treated as toxic, and an id with
    multiple texts uses the lexicographically greatest one.
    """
    examples = stored(
        _drop_near_duplicate_examples(
            stored(_sample_training_examples(docs, labels, max_examples))
        )
    )
    weights = TermWeights.over(docs, select_terms(examples, max_terms, max_postings))
    doc_ids, is_toxic, vectors = _collect_vectors(examples, weights)

    canonical_rows = vectors.first_equal_rows()
    entry_rows = _sort_by_top_terms(vectors, np.unique(canonical_rows))
    model = ToxicityModel(
        weights,
        BlockMaxIndex(vectors.take(entry_rows), len(weights.weights)),
        example_ids=doc_ids[entry_rows],
        sizes=np.bincount(canonical_rows)[entry_rows],
        toxic=np.bincount(canonical_rows, is_toxic)[entry_rows],
        neighbours=neighbours,
    )
    calibration_data = _leave_one_out_votes(
        examples, model, dict(zip(doc_ids.tolist(), doc_ids[canonical_rows].tolist()))
    )
    return replace(model, curve=_fit_platt_scaling(*calibration_data))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document, adding ``score``, ``predicted``, ``terms`` and ``evidence`` columns.

    ``predicted`` is 1 if ``score >= threshold``, ``terms`` lists the selected terms found in the
    text, and ``evidence`` lists the nearest examples. Scores depend only on the text, so duplicate
    rows get the same score and ids may be null. Texts with no neighbours score 0; this includes
    null or empty texts, and all texts if the model has no examples. Existing columns with the output
    names are overwritten; all other columns are preserved. Empty input produces empty output.
    """
    scored = with_struct_fields(docs, _predict_toxicity(docs, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(_predict_toxicity(docs, model)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return make_batch_udf(lambda texts: model_bc.value.assess(texts), _RESULT_FIELDS)(
        text_or_empty()
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", col("label").cast("int").alias("label"))
        .agg(F.max(text_or_empty()).alias("text"))
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash band and a label with an example that has a smaller id.

    Otherwise, many copies of one toxic text would make all of its words appear abusive.
    """

    def compute_bands(
        texts: pa.Array, doc_ids: pa.Array, labels: pa.Array
    ) -> Iterator[Columns]:
        words = Words.of(texts)
        shingle_counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 0)
        shingles = ngram_hashes(words.hashes, _SHINGLE_WORDS)[
            concat_ranges(words.offsets[:-1], shingle_counts)
        ]
        rows = np.flatnonzero(shingle_counts)
        starts = counts_to_offsets(shingle_counts)[rows]
        for multipliers in splitmix64(np.arange(2 * _BANDS)).reshape(-1, 2) | 1:
            minhashes = (
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            )
            band_hashes = extend_hashes(*minhashes).astype(np.int64)
            yield {
                "doc_id": doc_ids.take(rows),
                "label": labels.take(rows),
                "band": band_hashes,
            }

    schema = "doc_id long, label int, band long"
    bands = map_batches(
        examples.select("text", "doc_id", "label"), compute_bands, schema
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("label", "band"))
    duplicate_ids = (
        bands.withColumn("earliest", min_doc_id)
        .filter("doc_id > earliest")
        .select("doc_id")
    )
    return examples.join(broadcast(duplicate_ids.distinct()), "doc_id", "left_anti")


def _collect_vectors(
    examples: DataFrame, weights: TermWeights
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the examples' ids, labels and vectors to the driver, sorted by id."""

    def vectorize(
        texts: pa.Array, doc_ids: pa.Array, labels: pa.Array
    ) -> Iterator[Columns]:
        rows = weights.vectors(texts)
        list_arrays = (
            pa.ListArray.from_arrays(rows.offsets, x)
            for x in (rows.columns, rows.values)
        )
        yield dict(
            zip(
                ("doc_id", "label", "columns", "values"),
                (doc_ids, labels, *list_arrays),
            )
        )

    schema = "doc_id long, label int, columns array<long>, values array<double>"
    table = map_batches(
        examples.select("text", "doc_id", "label"), vectorize, schema
    ).toArrow()
    doc_ids, labels, columns, values = (
        c.combine_chunks() for c in table.sort_by("doc_id").columns
    )
    offsets = counts_to_offsets(as_numpy(columns.value_lengths()))
    vectors = SparseRows(
        offsets, as_numpy(columns.flatten()), as_numpy(values.flatten())
    )
    return as_numpy(doc_ids), as_numpy(labels), vectors


def _sort_by_top_terms(vectors: SparseRows, rows: np.ndarray) -> np.ndarray:
    """Sort rows by their highest-weighted terms to keep the block-max upper bounds tight."""

    def sort_key(row: int) -> tuple[list[int], float]:
        row_slice = slice(vectors.offsets[row], vectors.offsets[row + 1])
        order = np.argsort(-vectors.values[row_slice], kind="stable")
        return vectors.columns[row_slice][order].tolist(), vectors.values[
            row_slice
        ].max(initial=0)

    return np.array(sorted(rows, key=sort_key), dtype=np.int64)


def _vote_log_odds(
    similarities: np.ndarray, sizes: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    weights = (sizes > 0) / (1 - similarities + _MIN_DISTANCE) ** 2
    toxic_fractions = toxic_counts / np.maximum(sizes, 1)
    votes = (weights * toxic_fractions).sum(axis=1) / np.maximum(
        weights.sum(axis=1), 1e-12
    )
    return np.log((votes + _VOTE_SMOOTHING) / (1 - votes + _VOTE_SMOOTHING))


def _leave_one_out_votes(
    examples: DataFrame, model: ToxicityModel, canonical_ids: dict[int, int]
) -> list[np.ndarray]:
    """Return the examples' leave-one-out vote log-odds and labels, in a deterministic order."""
    state_bc = examples.sparkSession.sparkContext.broadcast((model, canonical_ids))

    def compute_votes(
        texts: pa.Array, doc_ids: pa.Array, labels: pa.Array
    ) -> Iterator[Columns]:
        knn, canonical_id_by_doc = state_bc.value
        k = knn.neighbours
        entries, similarities, sizes, toxic_counts = knn.nearest(
            knn.weights.vectors(texts), k + 1
        )
        query_ids = [[canonical_id_by_doc[doc_id]] for doc_id in doc_ids.to_pylist()]
        is_self_match = (entries >= 0) & (knn.example_ids[entries] == query_ids)
        sizes = sizes - is_self_match
        toxic_counts = toxic_counts - is_self_match * as_numpy(labels)[:, None]
        sizes[np.cumsum(sizes > 0, axis=1) > k] = 0
        yield {
            "vote": _vote_log_odds(similarities, sizes, toxic_counts),
            "label": labels,
        }

    votes = map_batches(
        examples.select("text", "doc_id", "label"),
        compute_votes,
        "vote double, label int",
    )
    sorted_votes = votes.toArrow().sort_by(
        [("vote", "ascending"), ("label", "ascending")]
    )
    return [column.to_numpy() for column in sorted_votes.columns]


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept using Newton's method with step halving.

    An L2 penalty regularizes towards the uncalibrated vote, which dominates with few examples.
    """
    features = np.stack([votes, np.ones(len(votes))], axis=1)
    prior = coefs = step = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ params)).sum()
        return log_loss + ((params - prior) ** 2).sum() / 2

    while np.abs(step).max() > 1e-6:
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (labels - probs) + prior - coefs)
        while loss(coefs + step) > loss(coefs):
            step = step / 2
        coefs = coefs + step
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
