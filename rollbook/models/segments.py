"""K-means segmentation of learners by the opportunity categories they apply to."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from rollbook.jobs.loads import get_current_master
from rollbook.operators.joins import join_lookup
from rollbook.sources.folders import materialize
from rollbook.sources.warehouse import Warehouse

CATEGORIES = ("Internship", "Event", "Competition", "Career", "Course", "Masterclass")
SHARE_COLUMNS = tuple(f"{category.lower()}_share" for category in CATEGORIES)

SEGMENT_PROFILES_TABLE = "segment_profiles"


def compute_category_shares(master: DataFrame) -> DataFrame:
    """Return each user's number of ``applications`` and the share in each category."""
    shares = (
        (count_if(col("category") == category) / count("*")).alias(name)
        for category, name in zip(CATEGORIES, SHARE_COLUMNS)
    )
    return master.groupBy("user_id").agg(count("*").alias("applications"), *shares)


def cluster_profiles(users: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Return each distinct profile with its number of ``learners`` and its k-means ``segment``.

    Most learners share a profile with many others, so k-means iterates over few weighted rows.
    """
    profiles = materialize(
        users.groupBy(*SHARE_COLUMNS).agg(count("*").alias("learners"))
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="learners",
        predictionCol="segment",
        maxIter=100,
        tol=1e-6,
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def learner_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    num_segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Assign each learner to a segment and publish each segment's centroid and size."""
    users = materialize(
        compute_category_shares(get_current_master(spark, data_dir, warehouse_dir))
    )
    profiles = cluster_profiles(users, num_segments, seed)
    segment_size = F.sum("learners")
    centroids = profiles.groupBy("segment").agg(
        segment_size.alias("learners"),
        *(
            (F.sum(col("learners") * col(name)) / segment_size).alias(f"mean_{name}")
            for name in SHARE_COLUMNS
        ),
    )
    with Warehouse(spark, warehouse_dir).release() as txn:
        centroids = txn.replace(SEGMENT_PROFILES_TABLE, centroids)
    squared_distance = sum(
        (col(name) - col(f"mean_{name}")) ** 2 for name in SHARE_COLUMNS
    )
    assignments = join_lookup(profiles, centroids.drop("learners"), "segment").select(
        *SHARE_COLUMNS, "segment", squared_distance.alias("squared_distance")
    )
    return join_lookup(users, assignments, SHARE_COLUMNS).drop(*SHARE_COLUMNS)
