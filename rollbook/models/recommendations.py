"""Opportunity recommendations using item-based collaborative filtering.

A candidate's score for a learner is the highest share of applicants it has in common with any
opportunity the learner applied to. The fallback score is its popularity across all learners.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from rollbook.functions.numbers import safe_divide, total
from rollbook.jobs.loads import get_current_master
from rollbook.operators.baskets import (
    collect_items_by_owner,
    count_co_occurrences,
    count_owners_per_item,
    count_distinct_baskets,
)
from rollbook.operators.frames import record
from rollbook.operators.joins import can_broadcast, join_lookup
from rollbook.operators.sieves import Sieve
from rollbook.sources.folders import materialize
from rollbook.sources.warehouse import Warehouse

TRAIN_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)

RECOMMENDATIONS_TABLE = "recommendations"
QUALITY = "recommendation_quality"

# Added to the applicant count in the denominator to discount scores with low support.
SHRINKAGE = 20

# Approximate number of candidates that one task can group and rank in memory.
CANDIDATES_PER_TASK = 500_000


def rank_candidates(baskets: DataFrame) -> DataFrame:
    """Return the ``score`` and ``rank`` of each ``opportunity_code`` per ``source`` opportunity.

    Rows with a null source rank the whole catalogue by popularity across all learners.
    """

    def score_pair(source_side: str, target_side: str) -> Column:
        score = safe_divide("shared", col(f"owners_{source_side}") + SHRINKAGE)
        return record(
            source=col(f"item_{source_side}"),
            item=col(f"item_{target_side}"),
            score=score,
        )

    related = count_co_occurrences(baskets).select(
        inline(array(score_pair("a", "b"), score_pair("b", "a")))
    )
    smoothed_total = baskets.agg(F.sum("owners") + SHRINKAGE).scalar()
    popular = count_owners_per_item(baskets).select(
        "item", safe_divide("owners", smoothed_total).alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("source").orderBy(desc("score"), "item")
    )
    ranked = related.unionByName(popular, allowMissingColumns=True).withColumn(
        "rank", rank
    )
    return ranked.withColumnRenamed("item", "opportunity_code")


def recommend(users: DataFrame, candidates: DataFrame, top_k: int) -> DataFrame:
    """Return each user's ``top_k`` opportunities, excluding those already in their ``items``.

    Only the first ``top_k + size(items)`` candidates per source are read. The result is still exact
    over the whole catalogue, since any lower candidate is outranked by ``top_k`` eligible ones.

    Users are repartitioned before candidate generation, so each task ranks the candidates it
    generated. Rank 0 represents the source itself and flags it as already applied to.
    """
    depth = size("items") + top_k
    num_candidates = users.agg(
        total((size("items").cast("bigint") + 1) * (depth + 1))
    ).first()[0]
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    sources = explode(array_append("items", lit(None).cast("string"))).alias("source")
    lookup_keys = (
        users.repartition(
            max(parallelism, num_candidates // CANDIDATES_PER_TASK + 1), "user_id"
        )
        .select("user_id", depth.alias("depth"), "items")
        .select("user_id", "depth", sources)
        .select("user_id", "source", explode(sequence(lit(0), "depth")).alias("rank"))
    )
    if can_broadcast(candidates):
        candidates = broadcast(candidates)
    source = col("source")
    already_applied = col("rank") == 0
    rank_window = Window.partitionBy("user_id").orderBy(
        desc("score"), "opportunity_code"
    )
    return (
        join_lookup(
            lookup_keys, candidates, ["source", "rank"], "left", match_nulls=True
        )
        .withColumn(
            "opportunity_code",
            coalesce("opportunity_code", when(already_applied, source)),
        )
        .filter(isnotnull("opportunity_code"))
        .groupBy("user_id", "opportunity_code")
        .agg(F.max("score").alias("score"), bool_or(already_applied).alias("taken"))
        .filter(~col("taken"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .select("user_id", "place", "opportunity_code", "score")
    )


def count_hits(
    test_df: DataFrame,
    users: DataFrame,
    recommendations: DataFrame,
    candidates: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return one row with the test pair count and the hits for the model and popularity baseline.

    Only pairs whose user and opportunity both appear in the training data are counted.
    """
    join_keys = ["user_id", "opportunity_code"]
    popular = candidates.filter(isnull("source"))
    eval_df = test_df.transform(
        join_lookup, popular, "opportunity_code", "left_semi"
    ).join(users, "user_id", "left_semi")
    baseline = recommend(users.join(test_df, "user_id", "left_semi"), popular, top_k)
    key_filter = Sieve.of(test_df, join_keys)
    for name, predictions in {"model": recommendations, "baseline": baseline}.items():
        possible_hits = key_filter.suspects(predictions).select(
            *join_keys, col("place").alias(name)
        )
        eval_df = eval_df.join(possible_hits, join_keys, "left")
    return eval_df.agg(
        count("*").alias("later_pairs"),
        count("model").alias("model_hits"),
        count("baseline").alias("baseline_hits"),
    )


def opportunity_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_cutoff: datetime = TRAIN_CUTOFF,
    top_k: int = 10,
) -> DataFrame:
    """Publish ``top_k`` new opportunities per learner, with hit counts on held-out applications."""
    interactions = materialize(
        get_current_master(spark, data_dir, warehouse_dir)
        .groupBy("user_id", "opportunity_code")
        .agg((F.min("apply_date") < lit(train_cutoff)).alias("is_history"))
    )
    train_df = interactions.filter("is_history")
    test_df = interactions.filter("NOT is_history")
    users = materialize(collect_items_by_owner(train_df, "user_id", "opportunity_code"))
    candidates = materialize(rank_candidates(count_distinct_baskets(users)))
    with Warehouse(spark, warehouse_dir).release() as txn:
        recommendations = txn.replace(
            RECOMMENDATIONS_TABLE, recommend(users, candidates, top_k)
        )
        txn.replace(
            QUALITY, count_hits(test_df, users, recommendations, candidates, top_k)
        )
    return recommendations
