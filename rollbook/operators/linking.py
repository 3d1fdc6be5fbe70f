"""Record linkage and connected components without all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    overlay,
    sequence,
    sha2,
    substr,
    unhex,
    when,
)

from rollbook.operators.frames import ColumnNames, as_list, record
from rollbook.operators.joins import join_lookup
from rollbook.sources.folders import materialize

# Long strings are compared block by block, with the rest of the string reduced to a hash.
EDIT_BLOCK_SIZE = 256


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: ColumnNames
) -> DataFrame:
    """Link each ``node`` to the minimum node (``other``) with its key: n - 1 edges for n nodes."""
    min_nodes_df = df.groupBy(*as_list(keys)).agg(
        F.min(node_col).alias("other"), count("*").alias("nodes")
    )
    edges_df = join_lookup(df, min_nodes_df.filter(F.col("nodes") > 1), keys)
    return edges_df.filter(F.col(node_col) != F.col("other")).select(
        F.col(node_col).alias("node"), "other"
    )


def hash_text(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of a string."""
    return unhex(sha2(text, 256))


def build_single_edit_edges(
    df: DataFrame, col: str, block: int = EDIT_BLOCK_SIZE
) -> DataFrame:
    """Build edges between strings at Levenshtein distance 1, measured in code points.

    ``node`` and ``other`` are :func:`hash_text` values. Each string is expanded into itself and
    its single-deletion variants. Two strings differ by a substitution if deleting the same position
    makes them equal, and by an insertion if a variant of one equals the other. Matching strings are
    linked to one representative, which yields the same connected components as linking all pairs.
    """

    def substring(
        text: Column | str, start: Column | int, length: Column | int | None = None
    ) -> Column:
        return substr(text, lit(start + 1), None if length is None else lit(length))

    def hash_context(length: int) -> Column:
        return hash_text(
            concat(substring(col, 0, offset), substring(col, offset + length))
        )

    offset, delete_pos = F.col("offset"), F.col("cut")
    offsets = explode(sequence(lit(0), F.length(col), lit(block))).alias("offset")
    offsets_df = df.select(col, hash_text(col).alias("node")).select("*", offsets)
    blocks_df = offsets_df.select(
        "node",
        "offset",
        hash_context(block).alias("around_whole"),
        hash_context(block + 1).alias("around_cut"),
        substring(col, offset, block + 1).alias("piece"),
    )
    delete_positions = explode(sequence(lit(0), least(F.length("piece"), lit(block))))
    original = concat("around_whole", substring("piece", 0, block).cast("binary"))
    with_deletion = concat(
        "around_cut", overlay("piece", lit(""), delete_pos, 1).cast("binary")
    )
    variant = hash_text(when(delete_pos == 0, original).otherwise(with_deletion)).alias(
        "variant"
    )
    variants_df = blocks_df.withColumn("cut", delete_positions).select(
        "node", "offset", "cut", variant
    )

    # Window size is bounded: at most one string per deletion position and code point shares a variant.
    variant_window = Window.partitionBy("variant", "offset")
    deletion_window = Window.partitionBy("variant", "offset", "cut")
    representative = coalesce(
        F.min(when(delete_pos == 0, F.col("node"))).over(variant_window),
        F.min("node").over(deletion_window),
    )
    return variants_df.select("node", representative.alias("other")).filter(
        F.col("node") != F.col("other")
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A chain of n nodes needs about log n iterations and the edge count
    never grows. Each iteration is materialized, so losing an executor only recomputes that one.
    """
    edges_df = materialize(
        links_df.filter(F.col("node") != F.col("other"))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("root"),
        )
        .distinct()
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_lookup(edges_df, min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(edges_df, _get_min_neighbours(edges_df), "node")
    source = when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = array(
        record(end=F.col("node"), points=1), record(end=F.col("root"), points=0)
    )
    by_endpoint = edges_df.select(inline(endpoints)).groupBy("end")
    has_extra_edges = (F.max("points") == 1) & (count("*") > 1)
    return (
        by_endpoint.agg(has_extra_edges.alias("unsettled")).filter("unsettled").count()
        == 0
    )
