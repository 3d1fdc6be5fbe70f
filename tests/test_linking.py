"""Test edge generation and connected components against a brute-force Python reference."""

import hashlib
from itertools import combinations
from random import Random

import pytest

from rollbook.operators import linking
from tests.support import assert_rows, rows, table


def find_component_roots(edges) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def get_linked_text_pairs(spark, texts, **kwargs) -> list[tuple[str, str]]:
    text_by_digest = {hashlib.sha256(text.encode()).digest(): text for text in texts}
    df = table(spark, "text string", [(text,) for text in texts])
    edges = rows(linking.build_single_edit_edges(df, "text", **kwargs))
    return [(text_by_digest[src], text_by_digest[dst]) for src, dst in edges]


@pytest.mark.parametrize("block", [1, 3, linking.EDIT_BLOCK_SIZE])
def test_single_edit_edges_are_valid_and_match_brute_force_components(spark, block):
    rng = Random(block)
    texts = {"".join(rng.choices("ab😀é", k=rng.randrange(4, 8))) for _ in range(300)}
    edges = get_linked_text_pairs(spark, texts, block=block)
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert find_component_roots(edges) == find_component_roots(
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    )


def test_detects_edit_at_end_of_long_string(spark):
    prefix = "".join(Random(1).choices("abcdefgh ", k=20_000))
    edges = get_linked_text_pairs(spark, [prefix + "x", prefix + "y", prefix + "zzz"])
    assert {frozenset(edge) for edge in edges} == {
        frozenset([prefix + "x", prefix + "y"])
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((499, leaf) for leaf in range(100, 400)),
        *((rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)),
        (700, 700),
    ]
    actual_df = linking.connected_components(table(spark, "node int, other int", edges))
    assert_rows(
        actual_df,
        [
            (node, root)
            for node, root in find_component_roots(edges).items()
            if node != root
        ],
    )


def test_shared_key_yields_one_edge_per_additional_node(spark):
    df = table(spark, "id int, key string", enumerate(["hot"] * 50 + [None, None]))
    assert_rows(
        linking.build_shared_key_edges(df, "id", "key"), [(n, 0) for n in range(1, 50)]
    )
