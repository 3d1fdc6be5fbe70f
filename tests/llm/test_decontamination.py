"""Tests for benchmark decontamination, validated against brute-force substring edit distance."""

import re
from random import Random

import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.cgk import PassageIndex
from rollbook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    generate_edge_case_rows,
    prose,
    query_tables,
    add_conflicting_columns,
)
from tests.support import assert_rows, sample_dir, table

ITEMS_SCHEMA = "item_id long, text string"


def substring_edit_distance(item: str, text: str) -> int:
    item, text = (re.sub(r"[^\w\s]", "", part.lower()).split() for part in (item, text))
    costs = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (item_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(rng: Random, item: str, num_edits: int) -> str:
    """Corrupt the item with random word insertions, deletions and substitutions."""
    words = item.split()
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = generate_words(rng, num_inserted)
    return " ".join(words)


@pytest.mark.parametrize("lengths", [(5, 14), (15, 64), (65, 150)])
def test_search_has_exact_distances_and_high_recall_at_max_edit_distance(lengths):
    rng = Random(lengths[0])
    items = [prose(rng, rng.randint(*lengths)) for _ in range(12)]
    injected_items = [rng.randrange(len(items)) for _ in range(200)]
    texts = [
        " ".join(
            [
                prose(rng, rng.choice([0, 25])),
                apply_random_edits(
                    rng, items[item], len(items[item].split()) // (5 if n < 150 else 2)
                ),
                prose(rng, rng.choice([0, 25])),
            ]
        )
        for n, item in enumerate(injected_items)
    ]
    results = PassageIndex(pa.array(items), 0.2, 0.99).search(pa.array(texts))
    actual = {
        (n, item): match[0]
        for n, row in enumerate(results)
        for item, match in row.items()
    }
    pairs = {*actual, *enumerate(injected_items)}
    distances = {
        (n, item): substring_edit_distance(items[item], texts[n]) for n, item in pairs
    }
    expected = {
        pair: d
        for pair, d in distances.items()
        if d <= len(items[pair[1]].split()) // 5
    }
    assert actual.items() <= expected.items()
    assert len(expected) >= 150 and len(actual) >= 0.97 * len(expected)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 150}])
def test_detects_items_at_any_position_and_preserves_edge_case_rows(spark, options):
    rng = Random(4)
    first_item = prose(rng, 30)
    second_item = prose(rng, 20)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "Xyzzy"),
    ]
    halves = first_item.split()[:15], first_item.split()[15:]
    clean_records = [
        (10, " ".join(halves[0])),
        (11, " ".join(halves[1])),
        *generate_edge_case_rows(rng),
    ]
    contaminated_docs = {
        1: (f"{prose(rng, 20_000)} {first_item}", [(1, 0, 20_030)]),
        2: (first_item.upper().replace(" ", " ,\n"), [(1, 0, 30)]),
        3: (
            f"{second_item} {first_item.split(maxsplit=2)[2]}",
            [(None, 0, 20), (1, 2, 48)],
        ),
        4: ("say xyzzy twice: xyzzy", [(6, 0, 2)]),
    }
    records = [
        *clean_records,
        *((doc_id, text) for doc_id, (text, _) in contaminated_docs.items()),
    ]
    docs_df = add_conflicting_columns(documents(spark, records), "matches")
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    result_rows = assert_extra_columns_preserved(
        find_contamination(docs_df, benchmark_df, **options)
    ).to_pylist()
    assert len(result_rows) == len(records)
    matches = {
        row["doc_id"]: (
            row["text"],
            [tuple(match.values()) for match in row["matches"]],
        )
        for row in result_rows
        if row["contaminated"]
    }
    assert matches == contaminated_docs
    decontaminated_df = drop_contaminated(docs_df, benchmark_df, **options)
    assert_extra_columns_preserved(decontaminated_df, "matches")
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_records)


def test_matches_do_not_span_document_boundaries():
    words = generate_words(Random(5), 30)
    index = PassageIndex(pa.array([" ".join(words)]), 0.2, 0.99)
    assert (
        index.search(pa.array([" ".join(words[:15]), "", " ".join(words[15:])]))
        == [{}] * 3
    )
    assert index.search(pa.array([""])) == [{}]


@pytest.mark.parametrize("items", [[], [(1, "...")]])
def test_benchmark_without_words_matches_nothing(spark, items):
    result_df = find_contamination(
        documents(spark, [(1, "a ... word")]), table(spark, ITEMS_SCHEMA, items)
    )
    assert_rows(result_df.select("contaminated"), [(False,)])


def test_report_flags_documents_containing_benchmark_items(spark):
    data_dir = sample_dir("sf0.01")
    reference_sql = """
        SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) FROM documents d
    """
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_rows(
        result_df.select("doc_id", "contaminated"),
        query_tables(data_dir, reference_sql),
    )
