"""KPI keys and measures shared by the daily and monthly tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 16 rule columns that key the KPI tables, in table order.
RULE_KEYS: tuple[str, ...] = (
    "region", "distribution", "device", "platform", "tv_provider", "partner",
    "series_group", "episode_type", "video_form", "paywall", "subscriber",
    "discard", "daypart", "qualified", "season", "entertainment",
)
DAILY_KEYS: tuple[str, ...] = ("day_dt",) + RULE_KEYS
MEASURES: tuple[str, ...] = ("streams", "watch_min", "total_min", "available_min")


def minutes(seconds_sum: Column) -> Column:
    """Seconds total to minutes; integer sums are exact, so divide once at the end."""
    return (seconds_sum / F.lit(60.0)).cast("double")


def kpi_sums() -> list[Column]:
    """Four measures over rule-derived rows; all-NULL sums stay NULL."""
    start = F.col("media_start_cnt")
    return [
        F.sum(start).cast("bigint").alias("streams"),
        minutes(F.sum("watch_sec")).alias("watch_min"),
        minutes(F.sum("total_sec")).alias("total_min"),
        minutes(F.sum(F.when(start > 0, F.col("length_sec")).otherwise(F.lit(0))))
        .alias("available_min"),
    ]


def string_keys(df: DataFrame, keys) -> DataFrame:
    """Cast rule key columns to string so result schemas never drift with rule text."""
    return df.withColumns({k: F.col(k).cast("string") for k in keys})


def rollup_sums(df: DataFrame, keys, measures=MEASURES) -> DataFrame:
    """Re-aggregate additive KPI rows to coarser keys (NULLs skipped, all-NULL NULL)."""
    aggs = [F.sum(m).cast(df.schema[m].dataType).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs)
