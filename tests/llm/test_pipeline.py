"""Tests that each corpus pipeline stage removes only the expected rows. Texts are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from rollbook.llm.execution import stored
from rollbook.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_edge_case_rows,
    prose,
    add_conflicting_columns,
    extract_words,
)
from tests.support import table

TOXIC_DOC_IDS = list(range(0, 150, 5))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = prose(rng, 30)
    long_text = prose(rng, 5000)
    texts = [
        (n, prose(rng, 80) + " grunk zorb" * (n in TOXIC_DOC_IDS)) for n in range(150)
    ]
    texts += [
        (200, texts[1][1].replace(" ", "\n")),
        (201, long_text),
        (202, long_text + " more"),
    ]
    texts += [
        (203, f"{prose(rng, 50)} {benchmark_item}"),
        *generate_edge_case_rows(rng),
    ]
    rows_by_table = {
        "documents": [
            (*row, None, rng.choice(["a", "b", None]), None) for row in texts
        ],
        "labels": [(n, None, int(n in TOXIC_DOC_IDS)) for n in range(150)],
        "benchmark": [(1, benchmark_item)],
    }
    for name, rows in rows_by_table.items():
        table(spark, SCHEMAS[name], rows).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    docs_df = add_conflicting_columns(read_table(spark, data_dir, "documents"))
    # 9000 is the duplicate row; 9003 (empty) and 9004 (whitespace only) duplicate the null text.
    expected_removals = [TOXIC_DOC_IDS, [200, 9000, 9003], [202, 9004], [203]]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(filter_stages, expected_removals, strict=True):
        filtered_df = stored(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        before, after = (
            Counter(map(tuple, df.collect())) for df in (docs_df, filtered_df)
        )
        assert (
            sorted(row[0] for row in (before - after).elements()) == removed_ids
            and after <= before
        )
        docs_df = filtered_df
    mixed_table = assert_extra_columns_preserved(mix_stage(spark, docs_df, data_dir))
    text_columns = (
        arrow_table["text"].to_pylist()
        for arrow_table in (docs_df.toArrow(), mixed_table)
    )
    word_counts = [
        sum(len(extract_words(text)) for text in column) for column in text_columns
    ]
    assert (
        set(mixed_table["copy"].to_pylist()) == {1, 2}
        and word_counts[0] < word_counts[1] <= 2 * word_counts[0]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        table(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns[:2] == ["doc_id", "text"]
