"""Dropout risk model: logistic regression on profile, opportunity and schedule features."""

import logging
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_diff,
    floor,
    isnotnull,
    lit,
    when,
)

from rollbook.functions.dates import age_in_years, utc_day
from rollbook.functions.numbers import safe_divide
from rollbook.jobs.loads import get_current_master
from rollbook.operators.frames import create_literal_df
from rollbook.operators.joins import join_lookup
from rollbook.operators.ranking import with_preceding_sum
from rollbook.plans.journeys import get_finished_applications
from rollbook.schemas import MASTER_KEY
from rollbook.sources.folders import materialize
from rollbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAIN_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Metadata keys for the current model's path and convergence status, then the metrics table name.
MODEL_TABLE = "dropout_model"
FIT_TABLE = "dropout_model_fit"
QUALITY = "dropout_model_quality"

CATEGORICAL_FEATURES = (
    "category",
    "opportunity_code",
    "degree",
    "country",
    "institution",
)
BINNED_FEATURES = ("lead_band", "length_band", "age_band")

# Feature hashing keeps the model size fixed regardless of cardinality and handles unseen values.
NUM_HASHED_FEATURES = 2**16
# L2 regularization strength; a feature value needs a few dozen rows to overcome the shrinkage.
L2_PENALTY = 10.0
MAX_ITERATIONS = 500


def _bucketize(value: Column, width: int, low: int, high: int) -> Column:
    clamped = when(value < low, low).when(value > high, high).otherwise(value)
    return floor(clamped / width).cast("string")


def build_examples(master: DataFrame) -> DataFrame:
    """Return finished applications that have an ``apply_date``, with the features known at that time."""
    apply_day = utc_day("apply_date")
    bins = (
        _bucketize(date_diff("start_date", apply_day), 14, -14, 168),
        _bucketize(date_diff("end_date", "start_date"), 28, -28, 168),
        _bucketize(age_in_years(col("birth_date"), apply_day), 4, 12, 48),
    )
    finished = get_finished_applications(master).filter(isnotnull("apply_date"))
    return finished.withColumns(dict(zip(BINNED_FEATURES, bins))).select(
        *dict.fromkeys(
            [
                *MASTER_KEY,
                "apply_date",
                "dropped",
                *CATEGORICAL_FEATURES,
                *BINNED_FEATURES,
            ]
        )
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *BINNED_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)


def fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the output of :func:`build_examples`.

    One row with null features is added per class, so empty or single-class input can still be fit.
    """
    prior_df = create_literal_df(
        train_df.sparkSession, [{"label": 0}, {"label": 1}], "label int"
    )
    labeled_df = train_df.select(
        *CATEGORICAL_FEATURES,
        *BINNED_FEATURES,
        col("dropped").cast("int").alias("label"),
    )
    reg_param = L2_PENALTY / (train_df.count() + 2)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-5
    )
    return estimator.fit(
        _hash_features(labeled_df.unionByName(prior_df, allowMissingColumns=True))
    )


def with_risk(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``risk``, the predicted dropout probability, to the output of :func:`build_examples`."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(_hash_features(df)).select(*df.columns, risk)


def with_baseline(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add a ``baseline`` score: the category's dropout rate, or the overall rate if it is unseen."""
    dropout_rate = avg(col("dropped").cast("int"))
    category_rates = train_df.groupBy("category").agg(dropout_rate.alias("baseline"))
    joined = join_lookup(df, category_rates, "category", "left", match_nulls=True)
    overall_rate = train_df.agg(dropout_rate).scalar()
    return joined.withColumn("baseline", coalesce("baseline", overall_rate, lit(0.5)))


def compute_roc_auc(predictions: DataFrame, score_cols: list[str]) -> DataFrame:
    """Compute the exact ROC AUC per ``scorer``, with dropout as the positive class."""
    counts_by_score = (
        predictions.unpivot("dropped", score_cols, "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if("dropped").alias("dropouts"),
            count_if(~col("dropped")).alias("others"),
        )
    )
    ranked = with_preceding_sum(
        counts_by_score, "scorer", ["score"], "others", "others_below"
    )
    concordant_pairs = col("dropouts") * (col("others_below") + col("others") / 2)
    auc = safe_divide(
        safe_divide(F.sum(concordant_pairs), F.sum("dropouts")), F.sum("others")
    )
    return ranked.groupBy("scorer").agg(auc.alias("area_under_roc"))


def dropout_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_cutoff: datetime = TRAIN_CUTOFF,
) -> DataFrame:
    """Train on finished applications submitted before ``train_cutoff`` and score the later ones."""
    examples = materialize(
        build_examples(get_current_master(spark, data_dir, warehouse_dir))
    )
    is_train = col("apply_date") < lit(train_cutoff)
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    warehouse = Warehouse(spark, warehouse_dir)
    model_path = f"{warehouse.root}/{MODEL_TABLE}/{uuid4().hex}"
    model = fit(train_df)
    model.save(model_path)
    iterations = model.summary.totalIterations
    if iterations >= MAX_ITERATIONS:
        log.warning(
            "the dropout model has not converged after %d iterations", iterations
        )
    predictions = with_risk(test_df, LogisticRegressionModel.load(model_path))
    metrics = compute_roc_auc(
        with_baseline(predictions, train_df), ["risk", "baseline"]
    )
    with warehouse.release() as txn:
        txn.replace(QUALITY, metrics)
        txn.marks[MODEL_TABLE] = model_path
        txn.marks[FIT_TABLE] = {
            "iterations": iterations,
            "converged": iterations < MAX_ITERATIONS,
        }
    return predictions.select(*MASTER_KEY, "dropped", "risk")
