"""Approximate passage matching within a word-level edit distance, using the CGK embedding.

Chakraborty, Goldenberg and Koucký (2016) embed a string by a random walk: each step emits the
current symbol, and a random bit derived from the step and the symbol decides whether to advance.
Walks over two similar strings realign after an edit, so a small edit distance becomes a small
Hamming distance. Each locality-sensitive hashing (LSH) table uses its own walk and samples a few of
its steps. A text window is a candidate if it collides with a passage in any table, and every
candidate is then verified by computing its exact edit distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    extend_hashes,
    ngram_hashes,
    find_sorted_matches,
    find_overlapping_runs,
    counts_to_row_indices,
    concat_ranges,
    splitmix64,
)
from rollbook.llm.words import Words, as_numpy

# Longer items are indexed in pieces. At least one piece has at most its proportional share of edits.
MAX_WINDOW = 64
SAMPLED_STEPS = 3

# Symbol for out-of-vocabulary words and for padding past the end of a text.
UNKNOWN_SYMBOL = 0

_RECALL_TRIALS = 300
_TABLE_BATCH_SIZE = 16
_WINDOW_BATCH_SIZE = 2048


def edit_budget(length: np.ndarray | int, edit_share: float) -> np.ndarray:
    """Return the maximum number of edits allowed for a passage of ``length`` words."""
    return np.floor(np.multiply(length, edit_share) + 1e-9).astype(np.int64)


def compute_lsh_keys(windows: np.ndarray, table_ids: np.ndarray) -> np.ndarray:
    """Compute one LSH key per window and table by hashing the sampled steps of the table's walk."""
    n_windows, length = windows.shape
    # A walk needs two steps per symbol on average; further steps would mostly emit padding.
    steps = np.arange(2 * length)[:, None]
    multipliers = splitmix64(table_ids << 32 | steps) | 1
    sampled_steps = splitmix64(
        ~(table_ids << 32 | np.arange(SAMPLED_STEPS)[:, None])
    ) % len(steps)
    symbol_hashes = splitmix64(
        np.pad(windows, ((0, 0), (0, length)), constant_values=UNKNOWN_SYMBOL)
    ).ravel()

    positions = np.tile(np.arange(n_windows) * len(steps), (len(table_ids), 1))
    keys = np.tile(splitmix64(table_ids << 32)[:, None], (1, n_windows))
    for step, multiplier in enumerate(multipliers):
        emitted = symbol_hashes[positions]
        active_tables = np.flatnonzero((sampled_steps == step).any(axis=0))
        keys[active_tables] = extend_hashes(keys[active_tables], emitted[active_tables])
        positions += (emitted * multiplier[:, None] >> 63).view(np.int64)
    return keys.T


def estimate_num_tables(length: int, max_edits: int, recall: float) -> int:
    """Estimate the LSH tables needed to reach ``recall`` by simulating ``max_edits`` random edits."""
    rng = np.random.default_rng(length)
    passage = np.arange(1, length + 1)
    windows = [passage]
    for _ in range(_RECALL_TRIALS):
        edited = passage.tolist()
        for new_symbol, relative_position in enumerate(
            rng.random(max_edits), length + 1
        ):
            start = int(relative_position * len(edited))
            n_deleted, inserted = ((1, [new_symbol]), (0, [new_symbol]), (1, []))[
                rng.integers(3)
            ]
            edited[start : start + n_deleted] = inserted
        windows.append([*edited, *[UNKNOWN_SYMBOL] * max_edits][:length])

    found = np.zeros(_RECALL_TRIALS, dtype=bool)
    n_tables = 0
    while found.mean() < recall:
        keys = compute_lsh_keys(
            np.array(windows), np.arange(n_tables, n_tables + _TABLE_BATCH_SIZE)
        )
        found |= (keys[1:] == keys[0]).any(axis=1)
        n_tables += _TABLE_BATCH_SIZE
    return n_tables


def substring_edit_distance(passage: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Return the edit distance to the closest substring of ``text`` and that substring's end."""
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for symbol in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text != symbol))
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min()), int(costs.argmin())


class _WindowTables:
    """LSH tables for all ``pieces`` of the same length.

    An edit changes at most ``gram_size`` of a piece's word n-grams. A window with fewer than
    ``least_grams`` matching n-grams cannot be a match, so it is filtered out before embedding.
    """

    def __init__(
        self, pieces: np.ndarray, windows: np.ndarray, max_edits: int, recall: float
    ) -> None:
        self.length = windows.shape[1]
        self.gram_size = min(3, self.length // (max_edits + 1))
        self.least_grams = self.length + 1 - self.gram_size * (max_edits + 1)
        self.tables = np.arange(estimate_num_tables(self.length, max_edits, recall))
        batches = np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE))
        keys = np.vstack(
            [compute_lsh_keys(batch, self.tables) for batch in batches]
        ).ravel()
        order = np.argsort(keys)
        self.keys, self.pieces = keys[order], pieces[order // len(self.tables)].astype(
            np.int32
        )

    def window_starts(self, words: Words, ngram_positions: np.ndarray) -> np.ndarray:
        """Return the starts of windows covering at least ``least_grams`` of the sorted positions."""
        last = ngram_positions[self.least_grams - 1 :]
        first = ngram_positions[: len(last)]
        min_starts = np.maximum(
            last + self.gram_size - self.length, words.offsets[words.owners[last]]
        )
        min_starts[1:] = np.maximum(min_starts[1:], first[:-1] + 1)
        return concat_ranges(min_starts, np.maximum(first + 1 - min_starts, 0))

    def collisions(
        self, words: Words, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of colliding (window start, piece) pairs, packed as ``start << 32 | piece``."""
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[offset : offset + _WINDOW_BATCH_SIZE]
            positions = batch[:, None] + np.arange(self.length)
            in_bounds = positions < words.offsets[words.owners[batch] + 1, None]
            windows = np.where(
                in_bounds, symbols.take(positions, mode="clip"), UNKNOWN_SYMBOL
            )
            probes, entries = find_sorted_matches(
                self.keys, compute_lsh_keys(windows, self.tables).ravel()
            )
            yield np.unique(
                batch[probes // len(self.tables)] << 32 | self.pieces[entries]
            )


class PassageIndex:
    """Approximate-match index of items that ignores case, punctuation and whitespace differences."""

    def __init__(self, items: pa.Array, edit_share: float, recall: float) -> None:
        words = Words.of(items).folded()
        self.vocabulary = words.vocabulary
        self.symbols = words.ids + 1
        self.offsets = words.offsets
        self.budgets = edit_budget(words.counts, edit_share)

        n_pieces = -(-words.counts // MAX_WINDOW)
        self.piece_items = counts_to_row_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        item_lengths = words.counts[self.piece_items]
        piece_counts = n_pieces[self.piece_items]
        self.piece_starts = piece_indices * item_lengths // piece_counts
        lengths = (piece_indices + 1) * item_lengths // piece_counts - self.piece_starts
        piece_offsets = self.offsets[self.piece_items] + self.piece_starts

        self.by_length = []
        for length in np.unique(lengths):
            pieces = np.flatnonzero(lengths == length)
            windows = self.symbols[piece_offsets[pieces, None] + np.arange(length)]
            max_edits = int(edit_budget(length, edit_share))
            self.by_length.append(_WindowTables(pieces, windows, max_edits, recall))

        # Maps each n-gram size to the items' sorted n-gram hashes and, for each hash, a bitmask of
        # the lengths of the pieces in which that n-gram starts.
        self.grams: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        length_masks = np.repeat(
            np.uint64(1) << (lengths - 1).astype(np.uint64), lengths
        )
        for size in {tables.gram_size for tables in self.by_length}:
            hashes = ngram_hashes(splitmix64(self.symbols), size)
            hashes, inverse = np.unique(hashes, return_inverse=True)
            self.grams[size] = hashes, np.zeros_like(hashes)
            np.bitwise_or.at(self.grams[size][1], inverse, length_masks[: len(inverse)])

    def search(self, texts: pa.Array) -> list[dict[int, tuple[int, int]]]:
        """For each text, map items to the (edits, exclusive end word) of their first best match."""
        words = Words.of(texts).folded()
        vocab_indices = pc.index_in(
            words.vocabulary, self.vocabulary.cast(words.vocabulary.type)
        )
        symbols = (as_numpy(vocab_indices.fill_null(UNKNOWN_SYMBOL - 1)) + 1)[words.ids]
        matches: list[dict[int, tuple[int, int]]] = [{} for _ in range(words.n_texts)]
        for text_idx, item_idx, start, end in self._regions(
            words, self._candidates(words, symbols)
        ):
            passage = self.symbols[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            edits, match_end = substring_edit_distance(passage, symbols[start:end])
            if edits <= self.budgets[item_idx]:
                match = edits, int(start + match_end - words.offsets[text_idx])
                matches[text_idx][item_idx] = min(
                    match, matches[text_idx].get(item_idx, match)
                )
        return matches

    def _candidates(self, words: Words, symbols: np.ndarray) -> np.ndarray:
        symbol_hashes = splitmix64(np.arange(len(self.vocabulary) + 1))[symbols]
        n_known = np.concatenate(([0], np.cumsum(symbols != UNKNOWN_SYMBOL)))
        ngram_matches = {}
        for size, (hashes, length_masks) in self.grams.items():
            positions = np.flatnonzero(n_known[size:] - n_known[:-size] == size)
            probes, entries = find_sorted_matches(
                hashes, ngram_hashes(symbol_hashes, size)[positions]
            )
            positions = positions[probes]
            in_bounds = words.owners[positions] == words.owners[positions + size - 1]
            ngram_matches[size] = positions[in_bounds], length_masks[entries[in_bounds]]
        candidates = [np.zeros(0, dtype=np.int64)]
        for tables in self.by_length:
            positions, length_masks = ngram_matches[tables.gram_size]
            starts = tables.window_starts(
                words, positions[length_masks >> tables.length - 1 & 1 == 1]
            )
            candidates += tables.collisions(words, symbols, starts)
        return np.concatenate(candidates)

    def _regions(
        self, words: Words, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Merge overlapping candidates into (text, item, start, end) word spans to verify."""
        window_starts = candidates >> 32
        pieces = candidates & 0xFFFFFFFF
        texts = words.owners[window_starts]
        items = self.piece_items[pieces]
        expected_starts = window_starts - self.piece_starts[pieces]
        order = np.lexsort((expected_starts, items, texts))
        texts = texts[order]
        items = items[order]
        expected_starts = expected_starts[order]
        max_edits = self.budgets[items]
        lengths = self.offsets[items + 1] - self.offsets[items]
        starts = np.maximum(expected_starts - max_edits, words.offsets[texts])
        ends = np.minimum(
            expected_starts + lengths + max_edits, words.offsets[texts + 1]
        )
        first, last = find_overlapping_runs(starts, ends, texts, items)
        return zip(
            texts[first].tolist(), items[first].tolist(), starts[first], ends[last]
        )
