"""Ad campaign metrics and checks. Campaigns do not join to any other table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, floor, isnotnull, struct, when

from rollbook.functions.logic import any_of, is_true
from rollbook.functions.numbers import safe_divide, total
from rollbook.operators.joins import join_lookup
from rollbook.operators.ranking import exact_median
from rollbook.schemas import CAMPAIGN_LABELS

# The result type that is priced per thousand results; all others are priced per result.
CPM_RESULT_TYPE = "Reach"


def _pricing_unit() -> Column:
    return when(F.col("result_type") == CPM_RESULT_TYPE, 1000).otherwise(1)


def _has_cost_mismatch(tolerance_pct: int) -> Column:
    """Flag reported costs that are off by over ``tolerance_pct``, compared in integer micros."""
    reported_micros, spend_micros = (
        (F.col(col) * 1_000_000).cast("decimal(18,0)")
        for col in ("cost_per_result", "amount_spent_aed")
    )
    error = F.abs(
        reported_micros * F.col("result").cast("decimal(19,0)")
        - spend_micros * _pricing_unit()
    )
    return is_true(error > floor(spend_micros * _pricing_unit() * tolerance_pct / 100))


def unit_cost(spend_col: str, results_col: str) -> Column:
    """Compute spend per result in the pricing unit of the row's ``result_type``."""
    return safe_divide(spend_col, results_col) * _pricing_unit()


def campaign_totals() -> list[Column]:
    """Return the ``campaign_rows``, ``spend`` and ``results`` aggregates for cleaned campaigns."""
    return [
        count("*").alias("campaign_rows"),
        F.sum("amount_spent_aed").alias("spend"),
        F.sum("result").alias("results"),
    ]


def summarize_campaigns(campaigns: DataFrame) -> DataFrame:
    """Aggregate spend, results, clicks and cost per result by ad account and result type."""
    return (
        campaigns.groupBy("ad_account_name", "result_type")
        .agg(*campaign_totals(), F.sum("outbound").alias("outbound_clicks"))
        .withColumn("cost_per_result", unit_cost("spend", "results"))
    )


def find_cost_outliers(
    campaigns: DataFrame, factor: float = 3, tolerance_pct: int = 1
) -> DataFrame:
    """Find campaigns whose unit cost is misreported or over ``factor`` times their type's median."""
    paid_campaigns = campaigns.filter(
        (F.col("amount_spent_aed") > 0) & (F.col("result") > 0)
    ).select(
        "ad_account_name",
        "campaign_name",
        "result_type",
        "cost_per_result",
        unit_cost("amount_spent_aed", "result").alias("unit_cost"),
        _has_cost_mismatch(tolerance_pct).alias("misstated"),
    )
    medians = exact_median(paid_campaigns, "result_type", "unit_cost", "median_cost")
    cost = F.col("unit_cost")
    return (
        join_lookup(paid_campaigns, medians, "result_type", match_nulls=True)
        .withColumn("expensive", cost > F.col("median_cost") * factor)
        .filter(F.col("expensive") | F.col("misstated"))
        .select(*paid_campaigns.columns[:-1], "median_cost", "expensive", "misstated")
    )


def reconcile_footers(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each file's parsed records by type and reconcile footer totals with row totals."""
    record_type = (
        when(F.col("malformed"), "malformed")
        .when(any_of(isnotnull(label) for label in CAMPAIGN_LABELS), "campaign")
        .when(isnotnull("result") | isnotnull("amount_spent_aed"), "footer")
        .otherwise("blank")
    )
    record_types = ("campaign", "footer", "blank", "malformed")
    is_campaign = F.col("kind") == "campaign"
    is_footer = F.col("kind") == "footer"
    totals_match = struct("row_results", "row_spend") == struct(
        "footer_results", "footer_spend"
    )
    return (
        records.select(
            "file_name", record_type.alias("kind"), "result", "amount_spent_aed"
        )
        .unionByName(files.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *(
                count_if(F.col("kind") == name).alias(f"{name}_rows")
                for name in record_types
            ),
            total("result", is_campaign).alias("row_results"),
            F.sum(when(is_footer, F.col("result"))).alias("footer_results"),
            total("amount_spent_aed", is_campaign).alias("row_spend"),
            F.sum(when(is_footer, F.col("amount_spent_aed"))).alias("footer_spend"),
        )
        .withColumn("agrees", when(F.col("footer_rows") > 0, totals_match))
    )
