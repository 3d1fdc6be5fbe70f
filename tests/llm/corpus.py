"""Synthetic documents and helpers for testing the corpus operators."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.llm.tables import SCHEMAS
from rollbook.llm.words import WORD
from tests.support import table

_SYLLABLES = "ka lo mi ren tu sa vo ni pel dra ko su".split()
_SHORT_WORDS = "a of to in it is an on".split()

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "doc",
        "tie",
        "row",
        "digest",
        "content",
        "salt",
        "bits",
        "root",
        "count",
        "words",
        "label",
    ),
    *(
        "host",
        "path",
        "turn",
        "before",
        "place",
        "capture",
        "_work_",
        "_work_doc",
        "_lookup_doc",
    ),
    *("with.dot", "with space"),
]


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def generate_words(rng: Random, num_words: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_SHORT_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(num_words)]


def prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    return " ".join(
        word + "." * (rng.random() < 0.1) for word in generate_words(rng, num_words)
    )


def generate_edge_case_rows(rng: Random, first_id: int = 9000) -> list[tuple]:
    """Generate null, empty and very long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_row = (first_id, prose(rng, 40))
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "Ü\xa0ñ 😀 \x00 \x1c", "x" * 300_000]
    texts.append(prose(rng, 30_000))
    same_id_rows = [(first_id + 1, prose(rng, 30)) for _ in range(2)]
    return [
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, prose(rng, 30)),
        *enumerate(texts, first_id + 2),
    ]


def documents(spark: SparkSession, records, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, repartitioned to run as multiple tasks."""
    return table(spark, "doc_id long, text string", records).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the conflicting columns and ``extra_columns``, each with its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_columns]}
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, *extra_columns: str
) -> pa.Table:
    """Assert the columns from :func:`add_conflicting_columns` are unchanged and return the rest."""
    arrow_table = result_df.toArrow()
    column_names = [*CONFLICTING_COLUMN_NAMES, *extra_columns]
    assert all(set(arrow_table[name].to_pylist()) == {name} for name in column_names)
    return arrow_table.drop_columns(column_names)


def query_tables(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).fetchall()
