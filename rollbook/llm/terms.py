"""Feature selection and TF-IDF vectorization for labelled texts.

A few abusive words have little effect on the vector of a whole page, so nearest neighbours over the
full vocabulary share a topic rather than a label. Feature selection is therefore applied first, as
in Yang and Pedersen, "A Comparative Study on Feature Selection in Text Categorization" (1997). A
term is either a whole word or a stem such as ``idiot-``, which matches all longer words with that
prefix. Each word maps to its highest-ranked term. Unmatched words map to a shared background term,
so a vector also reflects the density of the selected terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit, log, when

from rollbook.functions.numbers import total
from rollbook.llm.arrays import SparseRows
from rollbook.llm.execution import Columns, map_batches, text_or_empty
from rollbook.llm.words import Words, as_numpy

STEM_LENGTHS = range(3, 9)

# Minimum G statistic for a term. About one in 100,000 terms reaches it by chance.
MIN_SIGNIFICANCE = 18.0

# Minimum ratio of a term's rate in positive texts to its rate in negative texts. With enough
# examples, even common words show a statistically significant difference.
MIN_LIFT = 4

BACKGROUND_WEIGHT = 0.2


def _candidates(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield word indices and their candidate terms, for whole words and for each stem length."""
    yield np.arange(len(words)), words
    lengths = as_numpy(pc.utf8_length(words))
    for stem_length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths > stem_length)
        yield word_indices, pc.utf8_replace_slice(
            words.take(word_indices), stem_length, 1 << 31, "-"
        )


def count_terms(texts: pa.Array, terms: list[str]) -> SparseRows:
    """Return the sparse document-term count matrix.

    ``terms`` must be ordered by descending significance. The last column is the background term.
    """
    words = Words.of(texts).folded()
    word_to_term = np.full(len(words.vocabulary), len(terms))
    term_array = pa.array(terms, words.vocabulary.type)
    for word_indices, candidates in _candidates(words.vocabulary):
        term_ids = as_numpy(pc.index_in(candidates, term_array).fill_null(len(terms)))
        word_to_term[word_indices] = np.minimum(word_to_term[word_indices], term_ids)
    return SparseRows.counting(words.owners, word_to_term[words.ids], words.n_texts)


def select_terms(examples: DataFrame, max_terms: int, max_postings: int) -> list[str]:
    """Select the terms in ``text`` associated with ``label`` 1, by descending G statistic.

    Returns at most ``max_terms`` terms, with at most ``max_postings`` postings across all examples.
    """
    n_texts, n_positive = examples.agg(count("*"), total("label")).first()
    if not 0 < n_positive < n_texts:
        return []
    schema = "term string, texts long, positive long"
    counts = map_batches(examples.select("text", "label"), _count_candidates, schema)
    counts = counts.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("texts", "positive"))
    )
    negative_rate = (col("texts") - col("positive")) / (n_texts - n_positive)
    top_terms = (
        counts.filter(col("positive") / n_positive >= MIN_LIFT * negative_rate)
        .withColumn("strength", _g_statistic(n_texts, n_positive))
        .filter(col("strength") >= MIN_SIGNIFICANCE)
        .orderBy(desc("strength"), desc(length("term")), "term")
        .take(max_terms)
    )
    cumulative_postings = np.cumsum([row.texts for row in top_terms])
    return [
        row.term
        for row, n_postings in zip(top_terms, cumulative_postings)
        if n_postings <= max_postings
    ]


def _count_candidates(texts: pa.Array, labels: pa.Array) -> Iterator[Columns]:
    words = Words.of(texts).folded()
    word_counts = SparseRows.counting(words.owners, words.ids, words.n_texts)
    row_indices = word_counts.owners()
    for word_indices, candidates in _candidates(words.vocabulary):
        encoded = pc.dictionary_encode(candidates)
        word_to_term = np.full(len(words.vocabulary), -1)
        word_to_term[word_indices] = as_numpy(encoded.indices)
        term_ids = word_to_term[word_counts.columns]
        term_counts = SparseRows.counting(
            row_indices[term_ids >= 0], term_ids[term_ids >= 0], words.n_texts
        )
        positive_term_ids = term_counts.columns[
            as_numpy(labels)[term_counts.owners()] == 1
        ]
        yield {
            "term": encoded.dictionary,
            "texts": np.bincount(
                term_counts.columns, minlength=len(encoded.dictionary)
            ),
            "positive": np.bincount(
                positive_term_ids, minlength=len(encoded.dictionary)
            ),
        }


def _g_statistic(n_texts: int, n_positive: int) -> Column:
    """Return the G statistic (twice the log-likelihood ratio) for term-label independence."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        summands = (
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )
        return sum(summands)

    doc_freq = col("texts")
    positive_freq = col("positive")
    alt_log_likelihood = log_likelihood(positive_freq, doc_freq) + log_likelihood(
        n_positive - positive_freq, n_texts - doc_freq
    )
    return 2 * (alt_log_likelihood - log_likelihood(lit(n_positive), lit(n_texts)))


@dataclass(frozen=True)
class TermWeights:
    """The selected ``terms`` and their IDF weights, followed by the background term's weight."""

    terms: list[str]
    weights: np.ndarray

    @classmethod
    def over(cls, docs: DataFrame, terms: list[str]) -> "TermWeights":
        """Fit IDF weights from each term's document frequency in ``docs``."""

        def count_doc_freqs(texts: pa.Array) -> Iterator[Columns]:
            term_ids, counts = np.unique(
                count_terms(texts, terms).columns, return_counts=True
            )
            yield {
                "place": np.append(term_ids, -1),
                "texts": np.append(counts, len(texts)),
            }

        partial_counts = map_batches(
            docs.select(text_or_empty()), count_doc_freqs, "place int, texts long"
        )
        counts = dict(partial_counts.groupBy("place").sum("texts").collect())
        doc_freqs = np.array(
            [counts.get(term_id, 0) for term_id in range(len(terms) + 1)]
        )
        weights = 1 + np.log((1 + counts.get(-1, 0)) / (1 + doc_freqs))
        weights[-1] *= BACKGROUND_WEIGHT
        return cls(terms, weights)

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF vectors, using square-root term frequency."""
        counts = count_terms(texts, self.terms)
        return counts.unit_length(np.sqrt(counts.values) * self.weights[counts.columns])
