"""Log-log regression model that predicts campaign results from spend.

    log(result) = elasticity * log(spend) + result type intercept + ad account effect

Each term is a grouped aggregate, so the model is stored as two tables and scales to any number of
accounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    exp,
    lit,
    log,
    lower,
    regr_sxx,
    regr_sxy,
    sqrt,
    struct,
    trim,
    zeroifnull,
)

from rollbook.operators.joins import join_lookup
from rollbook.plans.cleaning import clean_campaigns
from rollbook.sources.folders import materialize
from rollbook.sources.raw import read_table
from rollbook.sources.warehouse import Transaction, Snapshot, Warehouse

TRAIN_CUTOFF = date(2025, 1, 1)

TYPES_TABLE = "campaign_model_types"
ACCOUNTS_TABLE = "campaign_model_accounts"
METRICS_TABLE = "campaign_model_quality"

CAMPAIGN_COLUMNS = (
    "ad_account_name",
    "campaign_name",
    "result_type",
    "reporting_starts",
    "amount_spent_aed",
    "result",
)

# Pseudo-count of zero-residual campaigns that shrinks each account effect toward zero.
ACCOUNT_SHRINKAGE = 2


def build_examples(campaigns: DataFrame) -> DataFrame:
    """Build examples from distinct cleaned campaigns with a type, date, and positive spend and results."""
    valid_df = campaigns.dropna(subset=["result_type", "reporting_starts"]).filter(
        (F.col("result") > 0) & (F.col("amount_spent_aed") > 0)
    )
    return valid_df.distinct().select(
        *CAMPAIGN_COLUMNS,
        lower(trim("result_type")).alias("kind"),
        log("amount_spent_aed").alias("log_spend"),
        log("result").alias("log_result"),
    )


def _with_type_estimate(df: DataFrame, type_stats: DataFrame) -> DataFrame:
    """Add ``estimate``, the predicted log result before the account effect.

    Unseen result types fall back to the global means.
    """

    def weighted_mean(col: str) -> Column:
        return zeroifnull(F.sum(F.col(col) * F.col("campaigns")) / F.sum("campaigns"))

    # Adding 1 to the numerator and denominator shrinks the elasticity toward 1 (results
    # proportional to spend) when data is sparse.
    elasticity = (zeroifnull(F.sum("covariation")) + 1) / (
        zeroifnull(F.sum("variation")) + 1
    )
    pooled = type_stats.agg(
        struct(
            elasticity.alias("elasticity"),
            *(weighted_mean(col).alias(col) for col in ("mean_spend", "mean_result")),
        )
    ).scalar()
    mean_spend, mean_result = (
        coalesce(col, f"pooled.{col}") for col in ("mean_spend", "mean_result")
    )
    estimate = mean_result + F.col("pooled.elasticity") * (
        F.col("log_spend") - mean_spend
    )
    joined = join_lookup(df, type_stats, "kind", "left").withColumn("pooled", pooled)
    return joined.select(*df.columns, estimate.alias("estimate"))


def fit(txn: Transaction, train_df: DataFrame) -> None:
    """Fit the model on the output of :func:`build_examples` and write the model tables."""
    type_stats = train_df.groupBy("kind").agg(
        count("*").alias("campaigns"),
        avg("log_spend").alias("mean_spend"),
        avg("log_result").alias("mean_result"),
        regr_sxx("log_result", "log_spend").alias("variation"),
        regr_sxy("log_result", "log_spend").alias("covariation"),
    )
    estimates = _with_type_estimate(train_df, txn.replace(TYPES_TABLE, type_stats))
    effect = F.sum(F.col("log_result") - F.col("estimate")) / (
        count("*") + ACCOUNT_SHRINKAGE
    )
    txn.replace(
        ACCOUNTS_TABLE, estimates.groupBy("ad_account_name").agg(effect.alias("effect"))
    )


def with_prediction(df: DataFrame, model: Snapshot) -> DataFrame:
    """Add ``predicted_result`` using the stored model."""
    estimates = _with_type_estimate(df, model.read(TYPES_TABLE))
    joined = join_lookup(
        estimates, model.read(ACCOUNTS_TABLE), "ad_account_name", "left"
    )
    prediction = exp(F.col("estimate") + zeroifnull("effect"))
    return joined.select(*df.columns, prediction.alias("predicted_result"))


def compute_rmsle(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the root mean squared log error of the model and the baseline.

    The baseline predicts the geometric mean of the training results for each result type.
    """

    def rmsle(log_prediction: Column) -> Column:
        return sqrt(avg((log_prediction - F.col("log_result")) ** 2))

    type_means = train_df.groupBy("result_type").agg(
        avg("log_result").alias("type_mean")
    )
    baseline = coalesce("type_mean", train_df.agg(avg("log_result")).scalar())
    eval_df = join_lookup(predictions, type_means, "result_type", "left").withColumn(
        "baseline", baseline
    )
    return eval_df.agg(
        count("*").alias("campaigns"),
        rmsle(log("predicted_result")).alias("model_error"),
        rmsle(F.col("baseline")).alias("baseline_error"),
    )


def campaign_results_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_cutoff: date = TRAIN_CUTOFF,
) -> DataFrame:
    """Train on campaigns before ``train_cutoff`` and predict results for the rest."""
    examples = materialize(
        build_examples(clean_campaigns(read_table(spark, data_dir, "campaigns")))
    )
    is_train = F.col("reporting_starts") < lit(train_cutoff)
    with Warehouse(spark, warehouse_dir).release() as txn:
        fit(txn, examples.filter(is_train))
        predictions = with_prediction(examples.filter(~is_train), txn)
        txn.replace(
            METRICS_TABLE, compute_rmsle(predictions, examples.filter(is_train))
        )
    return predictions.select(*CAMPAIGN_COLUMNS, "predicted_result")
