"""Exact token counts, updated incrementally as documents are edited.

:func:`count_tokens` tokenizes each text once and stores a segment tree of its counts alongside it.
:func:`apply_edits` updates the texts and re-tokenizes only the leaves around each edit, so redacting
a few words per document costs a small fraction of a full recount.
"""

import base64
import os
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, zeroifnull
from tiktoken import Encoding

from rollbook.llm.execution import Columns, make_batch_udf, stored, text_or_empty
from rollbook.llm.rows import unused_column_name, with_struct_fields, join_results
from rollbook.llm.segment_trees import SPLIT_PATTERN, CountedText, TokenCounter
from rollbook.operators.ranking import with_preceding_sum

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Maximum number of edits per document to collect into a single row.
EDITS_PER_PASS = 100_000

_TREE_FIELDS = "n_tokens long, char_sums array<int>, token_sums array<int>"
_EDIT_COLUMNS = ["edit_no", "start", "length", "inserted"]


def load_tokenizer(path: str | None = None) -> Encoding:
    """Load a BPE tokenizer from a rank file, by default from the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and broadcast later, so executors do not need access to it.
    """
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Encoding(
        rank_file.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens(docs: DataFrame, tokenizer: Encoding) -> DataFrame:
    """Add ``n_tokens`` and the segment tree (``char_sums``, ``token_sums``) without a shuffle.

    Null and empty texts have zero tokens, and special tokens are encoded as ordinary text. Duplicate
    rows get the same result. Existing columns with the output names are overwritten; all other
    columns are preserved. Empty input produces empty output.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def build_trees(texts: pa.Array) -> Columns:
        counter = _make_token_counter(tokenizer_bc)
        return _trees_to_columns(
            [CountedText.of(text, counter) for text in texts.to_pylist()]
        )

    return with_struct_fields(
        docs, make_batch_udf(build_trees, _TREE_FIELDS)(text_or_empty())
    )


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    tokenizer: Encoding,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens`, updating its texts and segment trees.

    An edit replaces ``length`` code points at the zero-based offset ``start`` with ``inserted``.
    Edits for a ``doc_id`` are applied in ``edit_no`` order, each to the result of the previous one;
    ties are broken by the remaining fields, and nulls sort first. Ranges are clamped to the text.
    A null ``length`` is treated as 0 and a null ``inserted`` as empty. Edits with a null ``start``
    or no matching document are ignored, and duplicate edits are applied once. Every row with a
    matching id is edited, and null text becomes an empty string.

    Adds ``encoded_chars``, the number of characters re-tokenized. Other columns are preserved, and
    the result can be persisted and edited again. Documents with more than ``edits_per_pass`` edits
    require multiple passes.
    """
    tokenizer_bc = counted_docs.sparkSession.sparkContext.broadcast(tokenizer)

    def edit_batch(*columns: pa.Array) -> Columns:
        counter = _make_token_counter(tokenizer_bc)
        trees = []
        encoded_chars = []
        for text, char_sums, token_sums, n_encoded, doc_edits in zip(
            *(c.to_pylist() for c in columns)
        ):
            trees.append(tree := CountedText(text, char_sums, token_sums))
            for edit in doc_edits or ():
                n_encoded += tree.replace(
                    edit["start"], edit["length"], edit["inserted"], counter
                )
            encoded_chars.append(n_encoded)
        return {
            "text": [t.text for t in trees],
            **_trees_to_columns(trees),
            "encoded_chars": encoded_chars,
        }

    edit_udf = make_batch_udf(
        edit_batch, f"text string, {_TREE_FIELDS}, encoded_chars long"
    )
    docs = counted_docs.withColumn("encoded_chars", lit(0))
    edits_col = unused_column_name(counted_docs)
    for pass_index, pass_edits in enumerate(_split_into_passes(edits, edits_per_pass)):
        sorted_edits = sort_array(collect_list(struct(*_EDIT_COLUMNS))).alias(edits_col)
        docs = stored(docs) if pass_index else docs
        docs = join_results(
            docs,
            {"doc_id": col("doc_id")},
            pass_edits.groupBy("doc_id").agg(sorted_edits),
        )
        result = edit_udf(
            text_or_empty(), "char_sums", "token_sums", "encoded_chars", edits_col
        )
        docs = with_struct_fields(docs, result).drop(edits_col)
    return docs


def _split_into_passes(edits: DataFrame, edits_per_pass: int) -> list[DataFrame]:
    """Split valid, distinct edits into ordered passes of up to ``edits_per_pass`` per document."""
    valid_edits = edits.select("doc_id", *_EDIT_COLUMNS).dropna(
        subset=["doc_id", "start"]
    )
    valid_edits = stored(valid_edits.fillna({"length": 0, "inserted": ""}).distinct())
    [max_edits] = (
        valid_edits.groupBy("doc_id").count().agg(zeroifnull(F.max("count"))).first()
    )
    if max_edits <= edits_per_pass:
        return [valid_edits]
    with_ones = valid_edits.withColumn("one", lit(1))
    numbered_edits = stored(
        with_preceding_sum(with_ones, "doc_id", _EDIT_COLUMNS, "one", "place")
    )
    return [
        numbered_edits.filter(col("place").between(offset, offset + edits_per_pass - 1))
        for offset in range(0, max_edits, edits_per_pass)
    ]


def _make_token_counter(tokenizer_bc: Broadcast) -> TokenCounter:
    encode = tokenizer_bc.value.encode_ordinary
    return lambda text: len(encode(text))


def _trees_to_columns(trees: list[CountedText]) -> Columns:
    return {
        "n_tokens": [tree.n_tokens for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }
