"""Tests for SimHash fingerprints and connected components, validated by all-pairs comparison."""

from random import Random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rollbook.llm import gray_index, queries
from rollbook.llm.simhash import (
    drop_near_duplicates,
    find_component_roots,
    near_duplicates,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
    query_tables,
    add_conflicting_columns,
    extract_words,
)
from tests.support import assert_rows, sample_dir, table


def simhash(text: str | None) -> int:
    words = extract_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints, max_distance: int = 3) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for a in groups:
        for b in groups:
            if (a ^ b).bit_count() <= max_distance and groups[a] is not groups[b]:
                groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def expected_rows(records: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in records]
    groups = components(fp for _, fp in doc_fingerprints)
    docs_with_id = [pair for pair in doc_fingerprints if pair[0] is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def generate_clustered_fingerprints(rng: Random, count: int) -> list[int]:
    """Generate clusters of fingerprints by flipping one to five bits of an earlier fingerprint."""
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(1).integers(0, 2**64, 100, dtype=np.uint64)
    assert (gray_index.gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_index_finds_all_pairs_within_hamming_distance(monkeypatch, distance):
    monkeypatch.setattr(gray_index, "FRONTIER_SIZE", 200)
    fingerprints = generate_clustered_fingerprints(Random(distance), 500)
    index = gray_index.GrayIndex(
        np.zeros(len(fingerprints)), np.array(fingerprints, dtype=np.uint64)
    )
    roots = dict(zip(index.fingerprints.tolist(), index.components(distance).tolist()))
    actual = {
        fp: {other for other in fingerprints if roots[other] == roots[fp]}
        for fp in fingerprints
    }
    assert actual == components(fingerprints, distance)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(Random(7), 250)
    fingerprints_df = table(
        spark, "fingerprint long", [(signed(fp),) for fp in fingerprints * 2]
    )
    roots = {
        signed(fp): min(map(signed, group))
        for fp, group in components(fingerprints).items()
    }
    expected = [(fp, root) for fp, root in roots.items() if fp != root]
    assert_rows(find_component_roots(fingerprints_df, bucket_size=8), expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    rng = Random(5)
    base_text = prose(rng, 2000)
    texts = [
        base_text,
        base_text.upper(),
        base_text + " one more",
        "Two Words",
        "two\nwords",
        "É",
        "é",
    ]
    records = [*enumerate(texts, -3), (None, base_text), *generate_edge_case_rows(rng)]
    docs_df = add_conflicting_columns(documents(spark, records))
    expected = expected_rows(records)
    assert_rows(
        near_duplicates(docs_df), [(row[0], signed(row[1]), row[2]) for row in expected]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_extra_columns_preserved(deduplicated_df)
    canonical_records = {
        record for record, row in zip(records, expected) if row[0] == row[2]
    }
    assert_rows(deduplicated_df.select("doc_id", "text"), canonical_records)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_all_pairs_comparison(spark):
    data_dir = sample_dir("sf0.001")
    expected = expected_rows(
        query_tables(data_dir, "SELECT doc_id, text FROM documents")
    )
    result_df = queries.near_duplicate_groups(spark, data_dir)
    assert_rows(
        result_df, [(doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected]
    )
