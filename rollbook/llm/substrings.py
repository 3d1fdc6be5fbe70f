"""Exact substring deduplication using prefix-partitioned suffix trees.

The suffix tree of the full corpus is never materialized. Following Mansour et al., "ERA: Efficient
Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011), each prefix is extended
until its frequency is low enough, and the subtrees under these prefixes are assigned to groups
that fit in a task's memory. Each group's tree then finds the duplicates under its prefixes.

Each batch of documents is first deduplicated map-side with a local tree, so a very frequent passage
is shuffled only once per batch. Partitioning affects only load balance, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, struct

from rollbook.llm.arrays import (
    extend_hashes,
    counts_to_offsets,
    find_overlapping_runs,
    counts_to_row_indices,
    concat_ranges,
    splitmix64,
)
from rollbook.llm.execution import (
    Columns,
    make_batch_udf,
    map_batches,
    map_groups,
    stored,
    text_or_empty,
)
from rollbook.llm.rows import document_keys, named, with_struct_fields, join_results
from rollbook.llm.suffix_trees import Suffixes, train_compression_dictionary
from rollbook.llm.words import Words, as_numpy
from rollbook.session import get_shuffle_partitions

WINDOW_WORDS = 20

# Target number of leaves per group. Each leaf stores about 1.3 windows of text.
GROUP_SIZE = 50_000

# Maximum number of hot prefixes to broadcast, at eight bytes each.
MAX_PREFIXES = 1 << 20

# Larger batches produce fewer packets, which compress better.
_SHUFFLE_BATCH_BYTES = 4 << 20

# With many groups, packets are too small to compress well individually, so they share a compression
# dictionary. It is trained on a bounded sample of passages and never affects the result.
_PHRASE_BYTES = 1 << 19
_PHRASE_SAMPLES = 20_000
_SAMPLE_BYTES = 512

_SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("tie", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_PACKET_FIELDS = "group int, size int, leaves binary, words binary, spans binary"
_RESULT_FIELDS = "kept_text string, n_words long, n_removed long, repeats array<struct<start int, end int>>"


@dataclass(frozen=True)
class SuffixPartitioning:
    """Partitions suffixes by their shortest non-hot prefix of at least ``shortest`` words.

    ``crowded`` holds the sorted hashes of the hot prefixes. If every prefix up to ``anchor_words``
    words is hot, each of the suffix's windows is partitioned by its full content instead.
    ``phrases`` is the dictionary used to compress suffixes for the shuffle.
    """

    window: int
    anchor_words: int
    shortest: int
    crowded: np.ndarray
    n_groups: int
    phrases: bytes

    def groups_of(self, words: Words, suffixes: Suffixes) -> np.ndarray:
        """Return each suffix's group id, or -1 if all of its prefixes are hot."""
        group_ids = np.full(len(suffixes.leaves), -1)
        for length, prefix_hashes in enumerate(
            _iter_prefix_hashes(words, suffixes, self.anchor_words), 1
        ):
            if length >= self.shortest:
                unassigned = np.flatnonzero(group_ids < 0)
                assignable = unassigned[~self._is_crowded(prefix_hashes[unassigned])]
                group_ids[assignable] = self.group_of(prefix_hashes[assignable])
        return group_ids

    def group_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a group id."""
        return (splitmix64(hashes) % self.n_groups).astype(np.int64)

    def _is_crowded(self, hashes: np.ndarray) -> np.ndarray:
        return self.crowded.searchsorted(hashes) < self.crowded.searchsorted(
            hashes, "right"
        )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_size: int = GROUP_SIZE,
    max_prefixes: int = MAX_PREFIXES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Adds ``kept_text`` (the remaining
    words, joined by single spaces), ``n_words``, ``n_removed`` and ``repeats`` (the maximal spans of
    removed words, as zero-based, end-exclusive ranges). Existing columns with these names are
    overwritten; all other columns are preserved.

    Null text is treated as empty, and nothing is removed from texts shorter than a window. Null ids
    sort last. Rows with the same id and text count as one document and get the same result; distinct
    texts that share an id are ordered by hash. Empty input produces empty output.
    """
    if not 1 <= window < 1 << 15:
        raise ValueError("a window has 1 to 32767 words")
    texts = docs.select(text_or_empty().alias("text"), *named(document_keys()))
    plan_bc = docs.sparkSession.sparkContext.broadcast(
        plan_partitioning(texts, window, group_size, max_prefixes)
    )
    packets = map_batches(
        texts,
        lambda *columns: _build_packets(plan_bc.value, *columns),
        _PACKET_FIELDS,
        _SHUFFLE_BATCH_BYTES,
    )
    # Groups are similar in size, so round-robin assignment balances better than hash partitioning.
    spans = map_groups(
        packets.repartitionById(get_shuffle_partitions(docs.sparkSession), "group"),
        "group",
        lambda batches: _find_group_repeats(batches, plan_bc.value, group_size),
        "doc long, tie long, start int, end int",
    )
    spans_by_doc = spans.groupBy(*document_keys()).agg(
        collect_set(struct("start", "end")).alias("repeats")
    )
    docs_with_spans = join_results(docs, document_keys(), stored(spans_by_doc))
    return with_struct_fields(
        docs_with_spans,
        make_batch_udf(_remove_spans, _RESULT_FIELDS)(text_or_empty(), "repeats"),
    )


def plan_partitioning(
    texts: DataFrame, window: int, group_size: int, max_prefixes: int
) -> SuffixPartitioning:
    """Build a partitioning plan, marking prefixes that exceed an eighth of a group as hot.

    As with range partition bounds, sizes are estimated by sampling: all texts are scanned, and one
    in ``stride`` suffixes is counted. If there are more than ``max_prefixes`` hot prefixes, the
    minimum prefix length is raised, which treats all shorter prefixes as hot.
    """
    anchor_words = max(window * 3 // 10, 1)
    stride = max(group_size // 256, 1)

    def sample_prefixes(
        text_batch: pa.Array, doc_ids: pa.Array, tiebreakers: pa.Array
    ) -> Iterator[Columns]:
        words = Words.of(text_batch)
        suffixes = Suffixes.of(
            words, as_numpy(doc_ids), as_numpy(tiebreakers), window, anchor_words
        )
        position_hashes = splitmix64(
            suffixes.leaves["doc"] ^ suffixes.leaves["tie"] ^ suffixes.origins << 32
        )
        sampled_suffixes = suffixes.take(position_hashes % stride == 0)
        samples = [passage[:_SAMPLE_BYTES] for passage in sampled_suffixes.passages()]
        for length, prefix_hashes in enumerate(
            _iter_prefix_hashes(words, sampled_suffixes, anchor_words), 1
        ):
            yield {
                "length": np.full(len(prefix_hashes), length),
                "prefix": prefix_hashes.astype(np.int64),
                "sample": samples if length == anchor_words else pa.nulls(len(samples)),
            }

    prefixes = stored(
        map_batches(texts, sample_prefixes, "length int, prefix long, sample binary")
    )
    prefix_sizes = stored(
        prefixes.groupBy("length", "prefix").agg((count("*") * stride).alias("size"))
    )
    is_hot = col("size") * 8 > group_size
    length_stats = (
        prefix_sizes.groupBy("length").agg(count_if(is_hot), F.sum("size")).collect()
    )
    min_length = 1
    while (
        sum(n_hot for length, n_hot, _ in length_stats if length >= min_length)
        > max_prefixes
    ):
        min_length += 1
    hot_prefixes = (
        prefix_sizes.filter(is_hot & (col("length") >= min_length))
        .select("prefix")
        .toArrow()
    )
    n_suffixes = max((size for _, _, size in length_stats), default=0)
    n_groups = max(
        -(-n_suffixes // group_size), get_shuffle_partitions(texts.sparkSession)
    )
    hot_hashes = np.sort(hot_prefixes["prefix"].to_numpy().astype(np.uint64))
    compression_dict = _train_dictionary_from_samples(
        prefixes.select("sample").dropna(), n_suffixes // stride
    )
    return SuffixPartitioning(
        window, anchor_words, min_length, hot_hashes, n_groups, compression_dict
    )


def _train_dictionary_from_samples(samples: DataFrame, n_samples: int) -> bytes:
    """Train a compression dictionary on a bounded subset of ``samples``.

    Downsampling runs on the executors, so the data collected does not grow with the task count.
    """
    downsampled = samples.sample(
        fraction=_PHRASE_SAMPLES / max(n_samples, _PHRASE_SAMPLES), seed=0
    )
    return train_compression_dictionary(
        [bytes(row.sample) for row in downsampled.take(_PHRASE_SAMPLES)], _PHRASE_BYTES
    )


def _iter_prefix_hashes(
    words: Words, suffixes: Suffixes, max_length: int
) -> Iterator[np.ndarray]:
    """Yield the suffixes' prefix hashes for each length from 1 to ``max_length`` words."""
    anchors = suffixes.anchors
    prefix_hashes = np.zeros(len(anchors), dtype=np.uint64)
    for offset in range(max_length):
        prefix_hashes = extend_hashes(prefix_hashes, words.hashes[anchors + offset])
        yield prefix_hashes


def _build_packets(
    plan: SuffixPartitioning, texts: pa.Array, doc_ids: pa.Array, tiebreakers: pa.Array
) -> Iterator[Columns]:
    """Deduplicate a batch locally and yield its shuffle packets.

    The first packet holds the duplicate spans found within the batch. The rest hold, per group, the
    leaves that contain a window's first occurrence in the batch.
    """
    words = Words.of(texts)
    suffixes = Suffixes.of(
        words, as_numpy(doc_ids), as_numpy(tiebreakers), plan.window, plan.anchor_words
    ).in_corpus_order()
    is_duplicate = suffixes.repeated_windows()
    span_bytes = np.rec.fromarrays(
        list(suffixes.spans(is_duplicate).values()), dtype=_SPAN_DTYPE
    ).tobytes()
    span_group_id = plan.group_of(as_numpy(doc_ids[:1]) ^ as_numpy(tiebreakers[:1]))
    yield {
        "group": span_group_id,
        "size": [0],
        "leaves": [None],
        "words": [None],
        "spans": [span_bytes],
    }

    group_ids = plan.groups_of(words, suffixes)
    leaf_mask = (group_ids >= 0) & _has_selected_window(suffixes, ~is_duplicate)
    yield _pack_by_group(suffixes.take(leaf_mask), group_ids[leaf_mask], plan.phrases)
    hot_windows = suffixes.single_windows(
        np.repeat(group_ids < 0, suffixes.leaves["windows"]) & ~is_duplicate
    )
    *_, window_hashes = _iter_prefix_hashes(words, hot_windows, plan.window)
    yield _pack_by_group(hot_windows, plan.group_of(window_hashes), plan.phrases)


def _has_selected_window(suffixes: Suffixes, window_mask: np.ndarray) -> np.ndarray:
    leaf_indices = counts_to_row_indices(suffixes.leaves["windows"])
    return np.bincount(leaf_indices[window_mask], minlength=len(suffixes.leaves)) > 0


def _pack_by_group(
    suffixes: Suffixes, group_ids: np.ndarray, phrases: bytes
) -> Columns:
    unique_ids, sizes = np.unique(group_ids, return_counts=True)
    packed = suffixes.take(np.argsort(group_ids, kind="stable")).packed(
        counts_to_offsets(sizes), phrases
    )
    return {
        "group": unique_ids,
        "size": sizes,
        **packed,
        "spans": pa.nulls(len(unique_ids)),
    }


def _find_group_repeats(
    batches: Iterator[pa.RecordBatch], plan: SuffixPartitioning, group_size: int
) -> Iterator[Columns]:
    """Yield a group's duplicate spans, passing through any that were found map-side.

    Identical windows cannot be split across groups by any prefix. If this skew makes a group too
    large, its tree is built early and the buffer is compacted to the leaves that contain a first
    occurrence.
    """
    unpack = partial(Suffixes.unpacked, window=plan.window, phrases=plan.phrases)
    buffer = {"leaves": [], "words": []}
    n_buffered = 0
    limit = 2 * group_size
    for packet in (packet for batch in batches for packet in batch.to_pylist()):
        if not packet["size"]:
            spans = np.frombuffer(packet["spans"], _SPAN_DTYPE)
            yield {name: spans[name].copy() for name in _SPAN_DTYPE.names}
            continue
        if n_buffered > limit:
            suffixes = unpack(**buffer).in_corpus_order()
            is_duplicate = suffixes.repeated_windows()
            yield suffixes.spans(is_duplicate)
            compacted = suffixes.take(_has_selected_window(suffixes, ~is_duplicate))
            n_buffered = len(compacted.leaves)
            buffer = compacted.packed(np.array([0, n_buffered]), plan.phrases)
            limit = max(limit, 2 * n_buffered)
        for name, chunks in buffer.items():
            chunks.append(packet[name])
        n_buffered += packet["size"]
    if n_buffered:
        suffixes = unpack(**buffer).in_corpus_order()
        yield suffixes.spans(suffixes.repeated_windows())


def _remove_spans(texts: pa.Array, pieces: pa.Array) -> Columns:
    """Merge the spans found by different trees in each text and remove the words they cover."""
    words = Words.of(texts)
    row_indices = counts_to_row_indices(
        as_numpy(pc.list_value_length(pieces).fill_null(0))
    )
    starts, ends = (
        as_numpy(bound) + words.offsets[row_indices]
        for bound in pieces.flatten().flatten()
    )
    order = np.argsort(starts)
    row_indices, starts, ends = (
        row_indices[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    first, last = find_overlapping_runs(starts, ends, row_indices)
    row_indices, starts, ends = row_indices[first], starts[first], ends[last]

    is_removed = np.zeros(len(words.ids), dtype=bool)
    is_removed[concat_ranges(starts, ends - starts)] = True
    remaining_words = words.without(is_removed)
    bounds = [starts - words.offsets[row_indices], ends - words.offsets[row_indices]]
    merged_spans = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_indices, minlength=words.n_texts)),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    return {
        "kept_text": remaining_words.texts(),
        "n_words": words.counts,
        "n_removed": words.counts - remaining_words.counts,
        "repeats": merged_spans,
    }
