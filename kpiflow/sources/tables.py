"""Declared schemas and readers for the reporting tables.

Every reader states its schema instead of inferring it, so a drifted file
fails loudly at read time and the parquet scan can prune columns and push
filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIDEO_HITS = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("day_dt", T.DateType()),
    T.StructField("hit_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("brand_nm", T.StringType()),
    T.StructField("report_suite", T.StringType()),
    T.StructField("user_status_cd", T.StringType()),
    T.StructField("played_title", T.StringType()),
    T.StructField("video_guid", T.StringType()),
    T.StructField("partner_cd", T.StringType()),
    T.StructField("registration_id", T.LongType()),
    T.StructField("behind_paywall_ind", T.IntegerType()),
    T.StructField("device_os_nm", T.StringType()),
    T.StructField("device_type_nm", T.StringType()),
    T.StructField("mobile_device_nm", T.StringType()),
    T.StructField("media_start_cnt", T.LongType()),
    T.StructField("video_init_cnt", T.LongType()),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("ad_duration_sec", T.LongType()),
])

VIDEO_CATALOG = T.StructType([
    T.StructField("video_guid", T.StringType()),
    T.StructField("video_title", T.StringType()),
    T.StructField("series_nm", T.StringType()),
    T.StructField("primary_category_nm", T.StringType()),
    T.StructField("category_level1_nm", T.StringType()),
    T.StructField("content_owner_nm", T.StringType()),
    T.StructField("length_sec", T.LongType()),
    T.StructField("air_ts_utc", T.TimestampType()),
    T.StructField("updated_ts", T.TimestampType()),
])

FILTER_RULES = T.StructType([
    T.StructField("worksheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("filter_name", T.StringType()),
    T.StructField("filter_value", T.StringType()),
    T.StructField("note", T.StringType()),
])

NETWORK_ARCHIVE = T.StructType([
    T.StructField("effective_date", T.StringType()),
    T.StructField("partner_key", T.StringType()),
    T.StructField("network_nm", T.StringType()),
    T.StructField("partner_type", T.StringType()),
    T.StructField("territory_cd", T.StringType()),
    T.StructField("rev_share_pct", T.DoubleType()),
])

PACING_GOALS = T.StructType([
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("month_label", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("brand_nm", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("goal_text", T.StringType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "video_hits": VIDEO_HITS,
    "video_catalog": VIDEO_CATALOG,
    "filter_rules": FILTER_RULES,
    "network_archive": NETWORK_ARCHIVE,
    "pacing_goals": PACING_GOALS,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of one table under a source folder (``<dir>/<name>.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one reporting table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Tables:
    """The reporting tables of one source folder, read on demand."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def hits(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "video_hits")

    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "video_catalog")

    def rules(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "filter_rules")

    def archive(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "network_archive")

    def goals(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "pacing_goals")


def read_rule_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule sheet exported as CSV (header row, quoted multi-line cells).

    Rule expressions often hold commas, quotes and line breaks, so cells are
    parsed with quotes doubled inside quoted fields; an empty quoted cell
    stays an empty string (an empty name is a blank sheet row, not NULL).
    """
    from kpiflow.sources.sinks import CSV_READ_OPTIONS
    return spark.read.schema(FILTER_RULES).options(**CSV_READ_OPTIONS).csv(path)
