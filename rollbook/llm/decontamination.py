"""Benchmark decontamination: find documents with an exact or approximate copy of a benchmark item.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and matched against all
documents. Documents are never shuffled, so duplicates and common passages cause no skew.
See :mod:`rollbook.llm.cgk` for the search algorithm.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    size,
    sort_array,
)

from rollbook.functions.numbers import total
from rollbook.llm.cgk import PassageIndex
from rollbook.llm.execution import Columns, make_batch_udf, stored, text_or_empty
from rollbook.operators.ranking import with_preceding_sum

EDIT_SHARE = 0.2
RECALL = 0.99

# Bytes of benchmark text per index. The index itself can be up to ten times as large.
BLOCK_BYTES = 8 << 20

_MATCHES_SCHEMA = "array<struct<item_id long, edits int, end_word int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of the benchmark items in each document.

    An item matches if inserting, deleting or substituting at most ``edit_share`` of its words
    produces a contiguous span of the document. Case, punctuation and whitespace are ignored. Each
    match has the ``item_id``, the exact number of ``edits``, and its end offset ``end_word``.
    There are no false positives, exact copies are always found, and items at the maximum edit
    distance are found with a probability of about ``recall``.

    Null or empty documents and items never match. Duplicate items count once, duplicate documents
    get the same result, and ids may be null. Existing output columns are overwritten and all others
    are preserved. An empty benchmark matches nothing, and empty input returns an empty DataFrame.
    """
    result_df = docs.withColumn("matches", array().cast(_MATCHES_SCHEMA))
    for block_idx, matches in enumerate(
        _iter_block_matches(benchmark, edit_share, recall, block_bytes)
    ):
        result_df = stored(result_df) if block_idx else result_df
        result_df = result_df.withColumn(
            "matches", sort_array(concat("matches", matches))
        )
    return result_df.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    for block_idx, matches in enumerate(
        _iter_block_matches(benchmark, edit_share, recall, block_bytes)
    ):
        docs = (stored(docs) if block_idx else docs).filter(size(matches) == 0)
    return docs


def _iter_block_matches(
    benchmark: DataFrame, edit_share: float, recall: float, block_bytes: int
) -> Iterator[Column]:
    """Yield a matches column for each benchmark block. A task should use one block at a time."""
    if not (0 <= edit_share <= 0.5 and 0 < recall < 1):
        raise ValueError(
            "the share of edits must be 0 to 0.5, and the recall between 0 and 1"
        )
    items = benchmark.select("item_id", text_or_empty().alias("text")).filter(
        "text != ''"
    )
    items = items.distinct().withColumn("bytes", octet_length("text"))
    [total_bytes] = items.agg(total("bytes")).first()
    if total_bytes > block_bytes:
        items = stored(
            with_preceding_sum(items, [], ["item_id", "text"], "bytes", "before")
        )
    else:
        items = items.withColumn("before", lit(0))
    for start in range(0, total_bytes, block_bytes):
        block = items.filter(col("before").between(start, start + block_bytes - 1))
        yield _search(block.select("item_id", "text"), edit_share, recall)


def _search(block: DataFrame, edit_share: float, recall: float) -> Column:
    ids, items = (column.combine_chunks() for column in block.toArrow().columns)
    broadcast_index = block.sparkSession.sparkContext.broadcast(
        (ids.to_pylist(), PassageIndex(items, edit_share, recall))
    )

    def find_matches(texts: pa.Array) -> Columns:
        item_ids, index = broadcast_index.value
        return {
            "matches": [
                [
                    (item_ids[item_idx], *match)
                    for item_idx, match in doc_matches.items()
                ]
                for doc_matches in index.search(texts)
            ]
        }

    return make_batch_udf(find_matches, f"matches {_MATCHES_SCHEMA}")(text_or_empty())[
        "matches"
    ]
