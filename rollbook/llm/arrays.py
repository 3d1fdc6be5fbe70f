"""NumPy helpers for ragged arrays, sorted runs and 64-bit hashes."""

from dataclasses import dataclass

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to the row index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def find_overlapping_runs(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of overlapping or adjacent intervals per key.

    Both ``starts`` and ``ends`` must be non-decreasing within each key.
    """
    is_run_start = run_start_mask(*keys)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def find_sorted_matches(
    sorted_values: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``probes`` and ``sorted_values`` for all pairs of equal values."""
    starts = np.searchsorted(sorted_values, probes)
    counts = np.searchsorted(sorted_values, probes, side="right") - starts
    return counts_to_row_indices(counts), concat_ranges(starts, counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute the SplitMix64 hash of each integer."""
    mixed = values.astype(np.uint64) + _ODD_MULTIPLIER
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def extend_hashes(prefix_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one hashed token."""
    return (prefix_hashes ^ token_hashes) * _ODD_MULTIPLIER


def ngram_hashes(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full window of ``ngram_size`` consecutive token hashes."""
    hashes = np.zeros(max(len(token_hashes) - ngram_size + 1, 0), dtype=np.uint64)
    for offset in range(ngram_size):
        hashes = extend_hashes(hashes, token_hashes[offset : offset + len(hashes)])
    return hashes


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` in ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) index pairs."""
        packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
        offsets = np.searchsorted(packed_indices, np.arange(n_rows + 1) << 32)
        return cls(offsets, packed_indices & 0xFFFFFFFF, counts)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return counts_to_row_indices(np.diff(self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Compute row sums using ``values`` in place of the stored values."""
        return np.bincount(self.owners(), values, minlength=len(self))

    def unit_length(self, values: np.ndarray) -> "SparseRows":
        """L2-normalize the given positive ``values`` per row, keeping this sparsity pattern."""
        norms = np.sqrt(self.sums(values**2))
        return SparseRows(self.offsets, self.columns, values / norms[self.owners()])

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        value_indices = concat_ranges(self.offsets[rows], counts)
        return SparseRows(
            counts_to_offsets(counts),
            self.columns[value_indices],
            self.values[value_indices],
        )

    def first_equal_rows(self) -> np.ndarray:
        """Return the index of the first identical row for each row."""
        first_index_by_key: dict[tuple[bytes, bytes], int] = {}
        row_keys = (
            (self.columns[start:end].tobytes(), self.values[start:end].tobytes())
            for start, end in zip(self.offsets, self.offsets[1:])
        )
        first_indices = (
            first_index_by_key.setdefault(key, row) for row, key in enumerate(row_keys)
        )
        return np.fromiter(first_indices, np.int64, len(self))
