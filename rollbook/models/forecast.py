"""Forecast daily applications per country from its recent level and day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_diff, lit, pmod, posexplode

from rollbook.functions.dates import utc_day
from rollbook.functions.numbers import total
from rollbook.jobs.loads import get_current_master
from rollbook.operators.frames import record

FORECAST_START_DATE = date(2025, 6, 3)

LEVEL_WEEKS = 4
PATTERN_WEEKS = 26

# Application count at which a country's seasonality and the global seasonality have equal weight.
PATTERN_SHRINKAGE = 500


def forecast_applications(
    master: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return ``forecast`` and ``actual`` per country and day, fit only on data before ``start_date``."""
    daily_counts = master.groupBy(
        "country", date_diff(utc_day("apply_date"), lit(start_date)).alias("offset")
    ).count()
    offset = col("offset")
    in_lookback = offset.between(-7 * PATTERN_WEEKS, -1)
    weekday_totals = (
        total("count", in_lookback & (pmod(offset, 7) == day)) for day in range(7)
    )
    seasonality = record(
        all=total("count", in_lookback), by_weekday=array(*weekday_totals)
    )
    actuals = array(*(total("count", offset == day) for day in range(horizon_days)))
    country_stats = daily_counts.groupBy("country").agg(
        F.min(offset).alias("first_offset"),
        (total("count", offset.between(-7 * LEVEL_WEEKS, -1)) / LEVEL_WEEKS).alias(
            "per_week"
        ),
        seasonality.alias("own"),
        actuals.alias("actuals"),
    )
    weekday = offset % 7
    overall_share = (col("overall.by_weekday")[weekday] + 1) / (col("overall.all") + 7)
    smoothed_share = (
        col("own.by_weekday")[weekday] + overall_share * PATTERN_SHRINKAGE
    ) / (col("own.all") + PATTERN_SHRINKAGE)
    return (
        country_stats.filter(col("first_offset") < 0)
        .withColumn("overall", daily_counts.agg(seasonality).scalar())
        .select("*", posexplode("actuals").alias("offset", "actual"))
        .select(
            "country",
            date_add(lit(start_date), offset).alias("forecast_day"),
            "actual",
            (col("per_week") * smoothed_share).alias("forecast"),
        )
    )


def application_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start_date: date = FORECAST_START_DATE,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily applications for every country, over four weeks by default."""
    return forecast_applications(
        get_current_master(spark, data_dir, warehouse_dir), start_date, horizon_days
    )
