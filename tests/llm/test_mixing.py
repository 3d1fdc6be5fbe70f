"""Tests that source mixing meets its targets with exponential tilting and integer copy counts."""

import math
from collections import Counter
from random import Random

import pytest

from rollbook.llm import queries
from rollbook.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from tests.llm.corpus import assert_extra_columns_preserved, add_conflicting_columns
from tests.support import assert_rows, get_executed_plan, sample_dir, table

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows: list[dict]) -> dict[str, list[dict]]:
    return {
        name: [r for r in rows if r["source"] == name]
        for name in {r["source"] for r in rows}
    }


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "～", "😀", None]
    docs_df = table(spark, "source string", zip(sources[::-1] * 2))
    assert_rows(
        assign_cyclic_weights(docs_df, [5, 2, 1]), zip(sources, [5.0, 2.0, 1.0] * 3)
    )


def test_redistributes_excess_from_capped_sources_and_counts_edge_case_rows(spark):
    records = [
        (n, "w " * 10, source)
        for n in range(10)
        for source in ("a", "b", "c", "unlisted")
    ]
    records += [(None, "w\t" * 30, None)] * 2
    records += [(1, "w\n" * 40, None), (2, None, None), (3, " ", "d")]
    weights = [
        ("a", 10.0),
        ("b", 2.0),
        ("b", 1.5),
        ("c", 1.0),
        ("d", 9.0),
        (None, 1.0),
        ("x", 5.0),
    ]
    docs_df = add_conflicting_columns(table(spark, DOCS_SCHEMA, records), "size")
    weights = table(spark, WEIGHTS_SCHEMA, weights)
    plan_rows = assert_extra_columns_preserved(plan_mix(docs_df, weights)).to_pylist()
    targets = {
        row["source"]: (row["source_size"], round(row["target"], 6))
        for row in plan_rows
    }
    capped, redistributed = (100, 200), (100, 175)
    zero_targets = {"d": (0, 0), "unlisted": (100, 0)}
    assert targets == {
        "a": capped,
        "b": capped,
        "c": redistributed,
        None: redistributed,
        **zero_targets,
    }
    assert len(plan_rows) == len(records) and all(
        row["copies"] == 0 for row in plan_rows if not row["size"]
    )

    mixed_rows = assert_extra_columns_preserved(
        mix_sources(docs_df, weights), "size"
    ).to_pylist()
    expected = [
        (row["doc_id"], row["text"], row["source"], copy_index + 1)
        for row in plan_rows
        for copy_index in range(row["copies"])
    ]
    assert Counter(tuple(row.values()) for row in mixed_rows) == Counter(expected)


def test_tilted_rates_round_close_to_target_regardless_of_partitioning(spark):
    rng = Random(1)
    sources = rng.choices(["hot", "up", "down", "little"], [3, 2, 2, 2], k=1200)
    records = [
        (n, "w " * int(rng.lognormvariate(4, 1) + 1), s) for n, s in enumerate(sources)
    ]
    records += [(-1, "w " * 30_000, "lonely"), (-2, "w", "lonely")]
    weights = [
        ("hot", 7.0),
        ("up", 4.0),
        ("down", 1.5),
        ("little", 0.1),
        ("lonely", 5.9),
    ]
    docs_df = table(spark, DOCS_SCHEMA, records)
    weights = table(spark, WEIGHTS_SCHEMA, weights)
    plan_df = plan_mix(docs_df.repartition(5), weights, volume=1.2).drop("text")
    assert "Python" not in get_executed_plan(plan_df)
    for rows in group_by_source(plan_df.toArrow().to_pylist()).values():
        target = rows[0]["target"]
        max_size = max(row["size"] for row in rows)
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        smallest_doc = min(rows, key=lambda row: row["size"])
        tilt = math.log(smallest_doc["rate"]) / smallest_doc["size"]
        for row in rows:
            assert row["rate"] == pytest.approx(
                math.exp(min(tilt * row["size"], math.log(2)))
            )
            assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
        assert (
            abs(sum(row["copies"] * row["size"] for row in rows) - target)
            <= max_size / 2
        )
    assert_rows(
        plan_mix(docs_df.coalesce(1), weights, volume=1.2).drop("text"), plan_df
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, DOCS_SCHEMA, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).isEmpty()


def test_report_upsamples_corpus_by_50_percent(spark):
    rows = queries.source_mix(spark, sample_dir("sf0.01")).toArrow().to_pylist()
    groups = group_by_source(rows).values()
    assert sum(g[0]["target"] for g in groups) == pytest.approx(
        1.5 * sum(r["size"] for r in rows)
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    for group in groups:
        assert sum(row["taken"] for row in group) == pytest.approx(
            group[0]["target"], rel=0.02
        )
