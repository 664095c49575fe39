"""Pacing series: smoothed daily streams and a 31-day forecast per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.operators.smoothing import calendar_fill, holt_smoothing
from kpiflow.plans.reports import feed_daily_streams
from kpiflow.sources.tables import Tables


def month_end_projection_smoothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend-smoothed daily streams per feed with a next-day projection."""
    daily = calendar_fill(feed_daily_streams(Tables(spark, source_dir)), "feed", "day_dt", "streams")
    return holt_smoothing(daily, "feed", "day_dt", "streams", alpha=0.3, beta=0.1)


# Days after which a day of history weighs half as much.
HALF_LIFE_DAYS = 28


def streams_forecast(daily: DataFrame, horizon: int = 31) -> DataFrame:
    """Forecast each feed's daily streams for ``horizon`` days after its last day.

    Model: a straight-line trend times a weekday factor, fitted by least
    squares to the weekday-adjusted values of every day, recent days weighing
    more. All fitting is done with grouped aggregates.
    """
    filled = calendar_fill(daily, "feed", "day_dt", "streams")
    last = filled.groupBy("feed").agg(F.max("day_dt").alias("_last"))
    days = (filled.join(last, "feed")
            .withColumn("_t", F.datediff("day_dt", "_last").cast("double"))
            .withColumn("_w", F.pow(F.lit(2.0), F.col("_t") / HALF_LIFE_DAYS))
            .withColumn("_dow", F.dayofweek("day_dt")))
    overall = Window.partitionBy("feed")
    weekday = (days.groupBy("feed", "_dow")
               .agg((F.sum(F.col("streams") * F.col("_w")) / F.sum("_w")).alias("_dow_mean"))
               .withColumn("_all_mean", F.avg("_dow_mean").over(overall))
               .withColumn("weekday_factor",
                           F.when(F.col("_all_mean") > 0, F.col("_dow_mean") / F.col("_all_mean"))
                           .otherwise(F.lit(1.0)))
               .select("feed", "_dow", "weekday_factor"))
    adj = days.join(weekday, ["feed", "_dow"]) \
        .withColumn("_y", F.when(F.col("weekday_factor") > 0,
                                 F.col("streams") / F.col("weekday_factor")).otherwise(F.lit(0.0)))
    w, t, y = F.col("_w"), F.col("_t"), F.col("_y")
    sums = adj.groupBy("feed").agg(
        F.sum(w).alias("w"), F.sum(w * t).alias("wt"), F.sum(w * y).alias("wy"),
        F.sum(w * t * t).alias("wtt"), F.sum(w * t * y).alias("wty"), F.first("_last").alias("_last"))
    spread = F.col("w") * F.col("wtt") - F.col("wt") * F.col("wt")
    slope = F.when(spread > 0, (F.col("w") * F.col("wty") - F.col("wt") * F.col("wy")) / spread)
    fit = (sums.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
           .withColumn("intercept", (F.col("wy") - F.col("slope") * F.col("wt")) / F.col("w")))
    future = fit.select("feed", "slope", "intercept", "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    future = future.withColumn("day_dt", F.date_add("_last", F.col("_h"))) \
        .withColumn("_dow", F.dayofweek("day_dt"))
    out = future.join(weekday, ["feed", "_dow"], "left") \
        .withColumn("weekday_factor", F.coalesce("weekday_factor", F.lit(1.0)))
    trend = F.col("intercept") + F.col("slope") * F.col("_h")
    return out.select("feed", "day_dt", F.col("_h").alias("horizon_day"),
                      F.greatest(trend * F.col("weekday_factor"), F.lit(0.0)).alias("forecast_streams"),
                      trend.alias("trend_level"), "weekday_factor")


def daily_streams_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """31-day forecast of each feed's daily streams with weekly rhythm and growth."""
    return streams_forecast(feed_daily_streams(Tables(spark, source_dir)))
