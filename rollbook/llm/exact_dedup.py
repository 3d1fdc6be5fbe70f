"""Exact deduplication, using a three-stage salted aggregation to avoid skew from large groups.

1. Each task pre-aggregates its own copies of a text into one row.
2. These rows are aggregated by digest and salt. The salt varies by partition, so a hot key is
   spread across many reducers.
3. The per-salt results, at most ``salts`` per text, are merged.

The text is part of the grouping key at every stage, so digest collisions never merge distinct
texts. Texts are compared after collapsing each run of ASCII whitespace to a single space.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    regexp_replace,
    sha2,
    spark_partition_id,
)

from rollbook.llm.execution import stored, text_or_empty
from rollbook.llm.rows import id_nulls_last, named, select_one_row_per_key
from rollbook.llm.words import WHITE_SPACE
from rollbook.operators.duplicates import duplicate_keys, number_duplicates
from rollbook.operators.joins import join_lookup

SALTS = 256

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


def exact_duplicates(
    docs: DataFrame, salts: int = SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Each duplicate group keeps the row with the smallest ``doc_id``, with nulls ordered last. Null
    text is treated as empty. Identical rows are all counted and returned, and exactly one row per
    group is marked ``kept``. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    groups, join_keys = _build_duplicate_groups(docs, salts, digest)
    numbered_df = number_duplicates(
        docs.select("doc_id", *named(join_keys)), ["doc_id", *join_keys]
    )
    is_kept = equal_null("doc_id", "keep_id") & (col("row_num") == 1)
    return join_lookup(numbered_df, groups, list(join_keys)).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` marks as kept, with all columns unchanged."""
    groups, join_keys = _build_duplicate_groups(docs, salts, digest)
    canonical_keys_df = groups.select(id_nulls_last("keep_id").alias("doc"), *join_keys)
    return select_one_row_per_key(
        docs, {"doc": id_nulls_last(), **join_keys}, canonical_keys_df
    )


def _build_duplicate_groups(
    docs: DataFrame, salts: int, digest: Digest
) -> tuple[DataFrame, dict[str, Column]]:
    """Return one row per distinct text, and the join keys that map documents to those rows.

    The digest is the only join key unless there is a collision, in which case the text is added.
    """
    content = regexp_replace(text_or_empty(), WHITE_SPACE, " ")
    salted_df = docs.select("doc_id", content.alias("content")).withColumns(
        {"digest": digest(col("content")), "salt": spark_partition_id() % salts}
    )
    # Spark's partial aggregation before the shuffle provides the per-task stage.
    salted_groups = salted_df.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = salted_groups.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    digest_groups = stored(groups.drop("content"))
    if duplicate_keys(digest_groups, "digest").count() == 0:
        return digest_groups, {"digest": digest(content)}
    return groups, {"digest": digest(content), "content": content}
