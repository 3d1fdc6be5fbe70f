"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Two fingerprints
within Hamming distance d must agree in at least one of any d + 1 disjoint blocks of bits. Each
fingerprint is therefore assigned to d + 1 buckets, and oversized buckets are split recursively on
the remaining bits. Within each bucket, a Gray-order index finds all matching fingerprints and
emits one edge per fingerprint, rather than one per pair, for the connected components step. No
match is missed.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rollbook.llm.arrays import counts_to_offsets, counts_to_row_indices, concat_ranges
from rollbook.llm.execution import (
    Columns,
    make_batch_udf,
    map_groups,
    stored,
    text_or_empty,
)
from rollbook.llm.gray_index import GrayIndex
from rollbook.llm.rows import document_keys, named, select_one_row_per_key
from rollbook.llm.words import Words, as_numpy
from rollbook.operators.frames import union_all
from rollbook.operators.joins import join_lookup
from rollbook.operators.linking import connected_components
from rollbook.session import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Above this size, searching a bucket costs more than splitting it.
BUCKET_SIZE = 1 << 14

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    ASCII letters are lowercased, shingles are hashed with XXH64, and repeated shingles count each
    time. A text shorter than a shingle forms one shingle; a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
        word_ids = words.ids[
            concat_ranges(concat_ranges(words.offsets[:-1], counts), lengths)
        ]
        shingles = Words(word_ids, words.vocabulary, counts_to_offsets(lengths)).texts()
        hashes = map(
            xxh64_intdigest,
            as_numpy(shingles.cast(pa.large_binary())),
            repeat(HASH_SEED),
        )
        return {
            "bits": _majority_bits(np.fromiter(hashes, "<u8", len(shingles)), counts)
        }

    return make_batch_udf(compute_fingerprints, "bits long")(text)["bits"]


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = counts_to_row_indices(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256)
        .reshape(-1, 256)
        .astype(float)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate
    rows are preserved, and sharing an id does not connect rows. Other columns are ignored, and
    empty input gives an empty result. ``bucket_size`` bounds task memory and does not affect the
    result.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(members, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep one full row per :func:`near_duplicates` component, choosing the smallest id."""
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    min_keys = members.groupBy("root").agg(
        F.min(struct(*document_keys())).alias("first")
    )
    return select_one_row_per_key(docs, document_keys(), min_keys.select("first.*"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each document's id, composite key, ``fingerprint`` and component ``root``."""
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = stored(docs.select("doc_id", *named(document_keys()), simhash))
    roots = find_component_roots(fingerprints, max_distance, bucket_size)
    joined = join_lookup(fingerprints, roots, "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_component_roots(
    df: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest one in its component."""
    if not 0 <= max_distance < 64 or bucket_size < 1 << max_distance:
        raise ValueError(
            "the distance must be 0 to 63, and a bucket hold 2 ** distance entries"
        )
    entries = _bucket_fingerprints(
        df.select("fingerprint").distinct(), max_distance + 1, bucket_size
    )
    n_indexes = max(
        entries.count() // bucket_size, get_shuffle_partitions(df.sparkSession)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = pa.Table.from_batches(batches)
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        index = GrayIndex(table["bucket"].to_numpy(), fingerprints)
        roots = index.components(max_distance)
        edges = np.stack([index.fingerprints, roots])[:, index.fingerprints != roots]
        yield dict(zip(("node", "other"), edges.astype(np.int64)))

    sharded = entries.withColumn("index", pmod("bucket", lit(n_indexes)))
    roots = connected_components(
        map_groups(sharded, "index", find_edges, "node long, other long")
    )
    return roots.withColumnRenamed("node", "fingerprint")


def _bucket_fingerprints(
    fingerprints: DataFrame, n_blocks: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to size-limited buckets so every matching pair shares a ``bucket``."""
    masks = np.array(
        [sum(1 << bit for bit in range(n, 64, n_blocks)) for n in range(n_blocks)], "u8"
    )
    initial_masks = array(
        *(lit(mask).cast("long") for mask in masks.view("i8").tolist())
    )
    pending = stored(fingerprints).withColumn("masks", initial_masks)
    completed = []
    while True:
        entries = pending.select(
            "fingerprint", explode("masks").alias("mask")
        ).withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        sizes = entries.groupBy("mask", "bits").count()
        oversized = stored(sizes.filter(col("count") > bucket_size))
        if oversized.isEmpty():
            bucket = xxhash64("mask", "bits").alias("bucket")
            return union_all([*completed, entries]).select("fingerprint", bucket)
        completed.append(join_lookup(entries, oversized, ["mask", "bits"], "left_anti"))
        split_buckets = oversized.withColumn(
            "masks", _refine_mask(col("mask"), n_blocks)
        )
        pending = join_lookup(entries, split_buckets, ["mask", "bits"])
        pending = stored(pending.select("fingerprint", "masks"))


def _refine_mask(mask: Column, n_blocks: int) -> Column:
    """Split the unset bits evenly into ``n_blocks`` blocks and return ``mask`` ORed with each."""
    single_bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    unset_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(unset_bits, lambda _, i: i % n_blocks == block)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_blocks - 1)), extend_mask)
