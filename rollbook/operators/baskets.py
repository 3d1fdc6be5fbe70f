"""Market basket operators for counting item co-occurrences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from rollbook.operators.joins import join_lookup
from rollbook.sources.folders import materialize


def collect_items_by_owner(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Collect each owner's distinct items into a sorted ``items`` array.

    Items are deduplicated before the shuffle, so a set is bounded by the catalogue size regardless
    of how many rows its owner has.
    """
    return df.groupBy(owner_col).agg(sort_array(collect_set(item_col)).alias("items"))


def count_distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Count ``owners`` per distinct set of ``items`` and materialize the result for reuse."""
    return materialize(baskets.groupBy("items").agg(count("*").alias("owners")))


def count_owners_per_item(baskets: DataFrame) -> DataFrame:
    """Count ``owners`` per ``item`` in the output of :func:`count_distinct_baskets`."""
    items = baskets.select(explode("items").alias("item"), "owners")
    return items.groupBy("item").agg(F.sum("owners").alias("owners"))


def count_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Count the ``shared`` owners of each item pair, where ``item_a`` sorts before ``item_b``.

    ``owners_a`` and ``owners_b`` hold each item's total owner count. No self-join is needed: each
    task pre-aggregates its baskets by item pair, and only the partial counts are shuffled.
    """
    subsequent_items = F.slice("items", col("place") + 2, size("items"))
    pair_counts = (
        baskets.select("*", posexplode("items").alias("place", "item_a"))
        .select("item_a", explode(subsequent_items).alias("item_b"), "owners")
        .groupBy("item_a", "item_b")
        .agg(F.sum("owners").alias("shared"))
    )
    item_counts = count_owners_per_item(baskets)
    for side in "ab":
        pair_counts = join_lookup(
            pair_counts,
            item_counts.toDF(f"item_{side}", f"owners_{side}"),
            f"item_{side}",
        )
    return pair_counts
