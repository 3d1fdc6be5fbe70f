"""Heuristic labelling functions for text quality, and feature extraction for the classifier.

Each labeller votes good or bad, or abstains. Labellers need not be highly accurate or language
specific. They overlap on purpose: their agreement is used to estimate the accuracy of each.
"""

from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import SparseRows, extend_hashes, ngram_hashes, splitmix64
from rollbook.llm.words import Words, as_numpy, strip_punctuation

BAD, ABSTAIN, GOOD = 0, 1, 2

# Ratios over fewer words than this are too noisy to measure grammar or lexical diversity.
_MIN_WORDS = 20

_SENTENCE_TERMINATORS = [".", "!", "?", "。", "！", "？", "।"]


class TextBatch:
    """A batch of texts with precomputed attributes for each word in its vocabulary."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts)
        self.is_long = self.words.counts >= _MIN_WORDS
        vocabulary = self.words.vocabulary
        stripped = strip_punctuation(vocabulary)
        self.letters = as_numpy(pc.utf8_length(stripped))
        self.symbols = as_numpy(pc.utf8_length(vocabulary)) - self.letters
        self.is_alphabetic = as_numpy(
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(stripped, 0, 1))
        )
        self.is_upper = as_numpy(pc.utf8_is_upper(stripped)) & (self.letters > 1)
        self.is_title = as_numpy(pc.utf8_is_title(stripped))
        last = pc.utf8_slice_codeunits(vocabulary, -1)
        self.ends_sentence = as_numpy(
            pc.is_in(last, pa.array(_SENTENCE_TERMINATORS, last.type))
        )

    def share(self, vocab_values: np.ndarray) -> np.ndarray:
        """Return the per-text mean of an attribute indexed by vocabulary id."""
        return self.mean(vocab_values[self.words.ids])

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text, returning 0 for texts with no words."""
        sums = np.bincount(self.words.owners, values, minlength=self.words.n_texts)
        return sums / np.maximum(self.words.counts, 1)

    @cached_property
    def is_echo(self) -> np.ndarray:
        """Whether each word starts a trigram that occurred earlier in the same text."""
        text_ids = self.words.owners
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        trigrams = extend_hashes(
            ngram_hashes(self.words.hashes, 3)[starts], splitmix64(text_ids[starts])
        )
        is_repeat = np.zeros(len(text_ids), dtype=bool)
        is_repeat[np.delete(starts, np.unique(trigrams, return_index=True)[1])] = True
        return is_repeat

    def fresh_share(self, vocab_mask: np.ndarray) -> np.ndarray:
        """Return each text's fraction of words that match the mask and start no repeat trigram."""
        return self.mean(vocab_mask[self.words.ids] & ~self.is_echo)

    def votes(self, labellers: "Mapping[str, Labeller]") -> np.ndarray:
        """Return one row of votes per text. All labellers abstain on texts with no words."""
        votes = np.stack([labeller(self) for labeller in labellers.values()], axis=1)
        return np.where(self.words.counts[:, None] > 0, votes, ABSTAIN)

    def features(self, dimensions: int) -> SparseRows:
        """Build hashed feature vectors from words, word shapes and shape bigrams.

        Counts are square-root scaled, and each vector is normalised to unit length.
        """
        attributes = [
            *(self.is_alphabetic, self.is_upper, self.is_title, self.ends_sentence),
            *(np.minimum(self.symbols, 3), np.digitize(self.letters, [1, 4, 12])),
        ]
        codes = sum(attr.astype(np.int64) << 2 * i for i, attr in enumerate(attributes))
        text_ids = self.words.owners
        shapes = splitmix64(2 * codes[self.words.ids] + self.is_echo)
        same_text = text_ids[:-1] == text_ids[1:]
        hashes = np.concatenate(
            [self.words.hashes, shapes, ngram_hashes(shapes, 2)[same_text]]
        )
        rows = np.concatenate([text_ids, text_ids, text_ids[1:][same_text]])
        columns = ((hashes >> 32) * dimensions >> 32).view(np.int64)
        counts = SparseRows.counting(rows, columns, self.words.n_texts)
        return counts.unit_length(np.sqrt(counts.values))


Labeller = Callable[[TextBatch], np.ndarray]


def vote(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Convert boolean masks to votes; ``bad`` takes precedence where both are true."""
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def plain_words(texts: TextBatch) -> np.ndarray:
    """Vote on the ratio of ordinary words in non-repeated phrases, which is high in prose."""
    ratio = texts.fresh_share(
        texts.is_alphabetic & (texts.symbols <= 1) & ~texts.is_upper
    )
    return vote(bad=ratio < 0.65, good=ratio > 0.8)


def function_words(texts: TextBatch) -> np.ndarray:
    """Vote on the ratio of short words, which prose needs but keyword lists and menus lack."""
    ratio = texts.fresh_share(
        texts.is_alphabetic & (texts.letters <= 3) & (texts.symbols <= 1)
    )
    return vote(bad=texts.is_long & (ratio < 0.1), good=ratio > 0.18)


def sentences(texts: TextBatch) -> np.ndarray:
    """Vote on whether the ratio of sentence-ending words is typical of prose."""
    ratio = texts.share(texts.ends_sentence)
    is_typical = (ratio > 0.03) & (ratio < 0.3)
    return vote(bad=texts.is_long & ((ratio < 0.015) | (ratio > 0.5)), good=is_typical)


def repetition(texts: TextBatch) -> np.ndarray:
    """Vote on the ratio of repeated trigrams, which is high in generated filler."""
    ratio = texts.mean(texts.is_echo)
    return vote(bad=ratio > 0.4, good=texts.is_long & (ratio < 0.1))


def symbols(texts: TextBatch) -> np.ndarray:
    """Vote on the ratio of symbol-heavy words, which indicate leftover markup and menus."""
    ratio = texts.share((texts.symbols > 1) | (texts.letters == 0))
    return vote(bad=ratio > 0.25, good=texts.is_long & (ratio < 0.05))


def shouting(texts: TextBatch) -> np.ndarray:
    """Vote on the ratio of uppercase words, which is high in spam."""
    ratio = texts.share(texts.is_upper)
    return vote(bad=ratio > 0.4, good=ratio < 0.1)


def word_length(texts: TextBatch) -> np.ndarray:
    """Vote on the mean word length, which is normally three to ten letters."""
    mean = texts.share(texts.letters)
    return vote(
        bad=texts.is_long & ((mean < 3) | (mean > 10)), good=(mean > 4) & (mean < 7)
    )


def length(texts: TextBatch) -> np.ndarray:
    """Vote on word count: fragments have little content, while long texts suggest effort."""
    return vote(bad=~texts.is_long, good=texts.words.counts >= 10 * _MIN_WORDS)


LABELLERS: Mapping[str, Labeller] = {
    "plain_words": plain_words,
    "function_words": function_words,
    "sentences": sentences,
    "repetition": repetition,
    "symbols": symbols,
    "shouting": shouting,
    "word_length": word_length,
    "length": length,
}
