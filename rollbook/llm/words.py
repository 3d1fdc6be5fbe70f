"""Vectorized word tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rollbook.llm.arrays import counts_to_offsets, counts_to_row_indices

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array with no nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def strip_punctuation(words: pa.Array) -> pa.Array:
    """Remove all characters except Unicode letters, marks and digits from each word."""
    non_alnum_mask = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(
        words.filter(non_alnum_mask), r"[^\pL\pM\pN]+", ""
    )
    return pc.replace_with_mask(words, non_alnum_mask, stripped)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``.
    Equal IDs mean equal words, so per-word values are computed once per vocabulary entry.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts without normalizing the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(word_lists.flatten())
        offsets = counts_to_offsets(as_numpy(pc.list_value_length(word_lists)))
        return cls(
            as_numpy(encoded.indices), encoded.dictionary, offsets
        )._without_empty_words()

    def folded(self) -> "Words":
        """Lowercase the words and strip punctuation, dropping any that become empty."""
        encoded = pc.dictionary_encode(
            strip_punctuation(pc.utf8_lower(self.vocabulary))
        )
        ids = as_numpy(encoded.indices)[self.ids]
        return Words(ids, encoded.dictionary, self.offsets)._without_empty_words()

    def _without_empty_words(self) -> "Words":
        empty_id = self.vocabulary.index("").as_py()
        return self if empty_id < 0 else self.without(self.ids == empty_id)

    def without(self, drop_mask: np.ndarray) -> "Words":
        """Return a new batch excluding the words where ``drop_mask`` is true."""
        offsets = self.offsets - np.searchsorted(
            np.flatnonzero(drop_mask), self.offsets
        )
        return Words(self.ids[~drop_mask], self.vocabulary, offsets)

    @property
    def n_texts(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Unlike IDs, hashes are stable across batches."""
        vocab_bytes = as_numpy(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def texts(self) -> pa.Array:
        """Rebuild each text by joining its words with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            self.offsets, self.vocabulary.take(self.ids)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))
