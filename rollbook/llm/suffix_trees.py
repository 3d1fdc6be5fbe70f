"""Sparse word-level suffix trees for detecting duplicate windows.

Suffixes are sampled with minimizers, so not every suffix needs a leaf. The *anchor* of a window is
the start of its ``anchor_words``-gram with the smallest hash. It depends only on the window's
content, so identical windows have the same anchor offset, and adjacent windows usually share an
anchor. A leaf represents the suffix at an anchor and stores the words of all windows anchored there.

Two windows are equal if and only if their suffixes share an ancestor deep enough to cover the rest
of the window and the words before their anchors also match. Hashes are used only to select anchors;
all comparisons use the actual words.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import (
    ZstdCompressionDict,
    ZstdCompressor,
    ZstdDecompressor,
    ZstdError,
    train_dictionary,
)

from rollbook.llm.arrays import (
    ngram_hashes,
    counts_to_offsets,
    find_overlapping_runs,
    counts_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from rollbook.llm.words import Words, as_numpy

# Leaf record: document id and tiebreaker, word offset of the leaf's first window in the document,
# number of words from that offset to the anchor, and number of windows.
LEAF_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("tie", "<i8"),
        ("start", "<i4"),
        ("lead", "<i2"),
        ("windows", "<i2"),
    ]
)


class SuffixTree:
    """A compacted trie of the word sequences given by ``starts`` and ``lengths``, built top-down.

    Node 0 is the root. ``parents`` and ``depths`` describe the internal nodes, and ``holders``
    maps each suffix to its parent node. A suffix is no longer processed once its prefix is unique.
    A ``direction`` of -1 reads the words in reverse.
    """

    def __init__(
        self,
        words: pa.Array,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int = 1,
    ) -> None:
        parents, depths, sizes = np.zeros((3, len(starts) + 1), dtype=np.int64)
        self.holders = np.zeros(len(starts), dtype=np.int64)
        active, n_nodes = np.arange(len(starts)), 1
        for depth in range(lengths.max(initial=0)):
            active = active[lengths[active] > depth]
            next_words = pc.dictionary_encode(
                words.take(starts[active] + direction * depth)
            )
            edge_keys = self.holders[active] << 32 | as_numpy(next_words.indices)
            edges, edge_indices, counts = np.unique(
                edge_keys, return_inverse=True, return_counts=True
            )
            sources, is_shared = edges >> 32, counts > 1
            # If all of a node's suffixes follow the same edge, extend it instead of adding a child.
            is_new = is_shared & (counts != sizes[sources])
            targets = np.where(is_new, n_nodes + np.cumsum(is_new) - 1, sources)
            parents[targets[is_new]], sizes[targets[is_new]] = (
                sources[is_new],
                counts[is_new],
            )
            depths[targets[is_shared]] = depth + 1
            self.holders[active] = targets[edge_indices]
            active = active[is_shared[edge_indices]]
            n_nodes = n_nodes + np.count_nonzero(is_new)
        self.parents = parents[:n_nodes]
        self.depths = depths[:n_nodes]

    def nodes_at(self, min_depth: int, suffix_indices: np.ndarray) -> np.ndarray:
        """Return each suffix's shallowest ancestor at ``min_depth`` or deeper, or -1 if none."""
        nodes = np.arange(len(self.parents))
        ancestors = np.where(
            self.depths[self.parents] >= min_depth, self.parents, nodes
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return np.where(self.depths >= min_depth, ancestors, -1)[
            self.holders[suffix_indices]
        ]


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffix tree leaves and the words they reference.

    ``origins`` holds the position in ``words`` of each leaf's first window. Every word has a
    trailing space, so the bytes of a word sequence can be split back into the same words.
    """

    leaves: np.ndarray
    origins: np.ndarray
    words: pa.LargeBinaryArray
    window: int

    @classmethod
    def of(
        cls,
        words: Words,
        doc_ids: np.ndarray,
        tiebreakers: np.ndarray,
        window: int,
        anchor_words: int,
    ) -> "Suffixes":
        """Build the leaves that cover every window of the given documents."""
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        ngrams = ngram_hashes(words.hashes, anchor_words)
        anchors = _sliding_argmin(ngrams, window - anchor_words + 1)[starts]
        run_starts = np.flatnonzero(run_start_mask(anchors))
        origins = starts[run_starts]
        row_indices = words.owners[origins]
        leaves = np.empty(len(run_starts), LEAF_DTYPE)
        leaves["doc"], leaves["tie"] = doc_ids[row_indices], tiebreakers[row_indices]
        leaves["start"], leaves["lead"] = (
            origins - words.offsets[row_indices],
            anchors[run_starts] - origins,
        )
        leaves["windows"] = np.diff(run_starts, append=len(starts))
        delimited_vocab = pc.binary_replace_slice(
            words.vocabulary, 1 << 31, 1 << 31, " "
        )
        return cls(
            leaves,
            origins,
            delimited_vocab.cast(pa.large_binary()).take(words.ids),
            window,
        )

    @property
    def anchors(self) -> np.ndarray:
        """The start position of each suffix in ``words``."""
        return self.origins + self.leaves["lead"]

    @property
    def lengths(self) -> np.ndarray:
        """The number of words covered by each leaf."""
        return self.leaves["windows"].astype(np.int64) + self.window - 1

    def take(self, selection: np.ndarray) -> "Suffixes":
        """Select leaves by index array or boolean mask."""
        return replace(
            self, leaves=self.leaves[selection], origins=self.origins[selection]
        )

    def in_corpus_order(self) -> "Suffixes":
        """Sort the leaves by document and position, deduplicating those from duplicate rows."""
        ordered = self.take(
            np.lexsort([self.leaves[key] for key in ("start", "tie", "doc")])
        )
        return ordered.take(
            run_start_mask(*(ordered.leaves[key] for key in ("doc", "tie", "start")))
        )

    def single_windows(self, window_mask: np.ndarray) -> "Suffixes":
        """Return one leaf per window selected by ``window_mask``, anchored at its first word."""
        window_counts = self.leaves["windows"]
        leaf_indices = counts_to_row_indices(window_counts)[window_mask]
        offsets = concat_ranges(0, window_counts)[window_mask]
        leaves = self.leaves[leaf_indices]
        leaves["start"], leaves["lead"], leaves["windows"] = (
            leaves["start"] + offsets,
            0,
            1,
        )
        return replace(
            self, leaves=leaves, origins=self.origins[leaf_indices] + offsets
        )

    def repeated_windows(self) -> np.ndarray:
        """Return a mask over all windows, marking those that also occur in an earlier leaf."""
        anchor_offsets = self.leaves["lead"]
        window_counts = self.leaves["windows"]
        forward_tree = SuffixTree(
            self.words, self.anchors, self.lengths - anchor_offsets
        )
        candidates = np.flatnonzero(
            forward_tree.depths[forward_tree.holders] >= self.window - anchor_offsets
        )
        first_windows = counts_to_offsets(window_counts)
        anchor_offsets = anchor_offsets[candidates]
        window_counts = window_counts[candidates]
        reverse_tree = SuffixTree(
            self.words, self.anchors[candidates] - 1, anchor_offsets, direction=-1
        )

        is_duplicate = np.zeros(first_windows[-1], dtype=bool)
        for offset in range(anchor_offsets.max(initial=0) + 1):
            active = np.flatnonzero(
                (offset <= anchor_offsets) & (anchor_offsets - offset < window_counts)
            )
            forward_nodes = forward_tree.nodes_at(
                self.window - offset, candidates[active]
            )
            reverse_nodes = reverse_tree.nodes_at(offset, active)
            is_shared = (forward_nodes >= 0) & (reverse_nodes >= 0)
            _, first_indices = np.unique(
                (forward_nodes << 32 | reverse_nodes)[is_shared], return_index=True
            )
            duplicates = np.delete(active[is_shared], first_indices)
            is_duplicate[
                first_windows[candidates[duplicates]]
                + anchor_offsets[duplicates]
                - offset
            ] = True
        return is_duplicate

    def spans(self, window_mask: np.ndarray) -> dict[str, np.ndarray]:
        """Merge the selected windows into maximal word spans. Leaves must be in corpus order."""
        windows = self.single_windows(window_mask).leaves
        doc_ids = windows["doc"]
        tiebreakers = windows["tie"]
        starts = windows["start"]
        ends = starts + self.window
        first, last = find_overlapping_runs(starts, ends, doc_ids, tiebreakers)
        return {
            "doc": doc_ids[first],
            "tie": tiebreakers[first],
            "start": starts[first],
            "end": ends[last],
        }

    def passages(self) -> list[bytes]:
        """Return the text covered by each leaf."""
        _, byte_offsets, data = self.words.buffers()
        bounds = np.frombuffer(byte_offsets, np.int64)[
            [self.origins, self.origins + self.lengths]
        ]
        text = data.to_pybytes()
        return [text[start:end] for start, end in zip(*bounds.tolist())]

    def packed(self, offsets: np.ndarray, phrases: bytes) -> dict[str, list[bytes]]:
        """Compress the ``leaves`` and ``words`` between consecutive offsets for the shuffle."""
        passages = self.passages()
        leaf_compressor = ZstdCompressor(level=1)
        word_compressor = ZstdCompressor(
            dict_data=ZstdCompressionDict(phrases), write_dict_id=False
        )
        chunks = [slice(start, end) for start, end in zip(offsets, offsets[1:])]
        return {
            "leaves": [
                leaf_compressor.compress(self.leaves[chunk].tobytes())
                for chunk in chunks
            ],
            "words": [
                word_compressor.compress(b"".join(passages[chunk])) for chunk in chunks
            ],
        }

    @classmethod
    def unpacked(
        cls, leaves: list[bytes], words: list[bytes], window: int, phrases: bytes
    ) -> "Suffixes":
        """Decompress and concatenate the leaves of one or more packets."""
        leaf_bytes = b"".join(map(ZstdDecompressor().decompress, leaves))
        text = b"".join(
            map(ZstdDecompressor(ZstdCompressionDict(phrases)).decompress, words)
        )
        byte_offsets = np.append(
            0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(text)]
        word_array = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        leaf_array = np.frombuffer(leaf_bytes, LEAF_DTYPE)
        origins = counts_to_offsets(leaf_array["windows"])[:-1] + np.arange(
            len(leaf_array)
        ) * (window - 1)
        return cls(leaf_array, origins, word_array, window)


def train_compression_dictionary(passages: list[bytes], max_bytes: int) -> bytes:
    """Train a zstd dictionary of at most ``max_bytes``. Too few passages yield empty bytes."""
    try:
        return train_dictionary(
            max_bytes, passages, k=64, d=6, split_point=1.0
        ).as_bytes()
    except ZstdError:
        return b""


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)
