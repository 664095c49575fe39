"""Daily KPI queries over a source folder of reporting tables.

Each public function takes ``(spark, source_dir)`` and returns a DataFrame;
``source_dir`` holds ``video_hits``, ``video_catalog`` and ``filter_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.operators.rules import REQUIRED_RULES
from kpiflow.plans.pipeline import (FEED_SCOPES, WAREHOUSE_SCOPE, daily_kpi,
                                    daily_kpi_per_feed, rule_rows)
from kpiflow.sources.tables import Tables


def daily_video_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily video KPIs of the site feed under the main worksheet.

    Unwanted traffic is dropped, the catalog is left-joined, 20 sheet rules
    are derived in four stages and four measures are summed by day and the
    16 rule keys.
    """
    return daily_kpi(Tables(spark, source_dir), WAREHOUSE_SCOPE)


# Rules that measure seconds or counts; every other rule is a text dimension.
NUMERIC_RULES = ("watch_sec", "watch_ad_sec", "total_sec", "media_start_cnt")


def rule_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level view of the 20 rule columns for every joined site hit.

    Measures are bigint and dimensions string, whatever literal types a
    rule's text happens to produce.
    """
    rows = rule_rows(Tables(spark, source_dir), WAREHOUSE_SCOPE)
    typed = [F.col(n).cast("bigint" if n in NUMERIC_RULES else "string").alias(n)
             for n in REQUIRED_RULES]
    return rows.select("hit_id", "received_ts", "day_dt", "updated_ts", *typed)


def daily_kpi_by_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily KPI job per collection feed, each with its own worksheet."""
    return daily_kpi_per_feed(Tables(spark, source_dir), FEED_SCOPES)


def qualified_view_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of starts meeting the qualified-view rule, per day and episode type."""
    rows = rule_rows(Tables(spark, source_dir), WAREHOUSE_SCOPE)
    start = F.col("media_start_cnt")
    agg = (rows.withColumn("episode_type", F.col("episode_type").cast("string"))
           .groupBy("day_dt", "episode_type")
           .agg(F.coalesce(F.sum(start), F.lit(0)).cast("bigint").alias("starts"),
                F.coalesce(F.sum(F.when(F.col("qualified") == "Y", start)), F.lit(0))
                .cast("bigint").alias("qualified_starts")))
    rate = F.when(F.col("starts") != 0, F.col("qualified_starts") / F.col("starts"))
    return agg.withColumn("rate", rate.cast("double"))
