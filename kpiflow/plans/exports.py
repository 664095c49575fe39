"""CSV reports and month-by-month tables written for dashboards and archives.

Each export writes a CSV folder with a header row (see
:data:`kpiflow.sources.sinks.CSV_OPTIONS`) and returns the rows read back
with the declared schema, proving the files round-trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions.dates import month_end_date, month_id, month_start_date, previous_month_id
from kpiflow.plans.loads import DAILY_KPI_SCHEMA, full_episode_rows
from kpiflow.plans.network import monthly_partner_table, prior_month_partner_report
from kpiflow.plans.pipeline import FEED_SCOPES, WAREHOUSE_SCOPE, daily_kpi, rule_rows
from kpiflow.plans.reports import _pct_change, year_over_year
from kpiflow.sources.sinks import (overwrite_partitions, read_csv_report, read_partitioned,
                                   write_csv_report)
from kpiflow.sources.tables import Tables
from kpiflow.session import new_work_dir

DEFAULT_RUN_DATE = "2025-01-01"


def _export(spark: SparkSession, df: DataFrame, schema: T.StructType, out_dir: str | None,
            label: str) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, label)
    write_csv_report(df.select(*schema.fieldNames()), out_dir)
    return read_csv_report(spark, out_dir, schema)


def export_daily_kpi_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """The daily KPI table as a CSV folder, read back with its schema."""
    kpi = daily_kpi(Tables(spark, source_dir), WAREHOUSE_SCOPE)
    return _export(spark, kpi, DAILY_KPI_SCHEMA, out_dir, "daily_kpi_csv")


LATE_NIGHT_SCHEMA = T.StructType([
    T.StructField("month_id", T.IntegerType()), T.StructField("series_group", T.StringType()),
    T.StructField("streams", T.LongType()), T.StructField("watch_min", T.DoubleType()),
    T.StructField("qualified_streams", T.LongType()), T.StructField("viewers", T.LongType()),
])


def late_night_report(tables: Tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Late-night consumption per series for the month before ``run_date``."""
    mid = previous_month_id(run_date)
    hits = tables.hits().where((F.col("day_dt") >= F.lit(month_start_date(mid)))
                               & (F.col("day_dt") <= F.lit(month_end_date(mid))))
    rows = rule_rows(tables, FEED_SCOPES, hits=hits)
    kept = rows.where((F.col("daypart") == "late night") & (F.col("discard") == "N"))
    start = F.col("media_start_cnt")
    return (kept.groupBy(F.col("series_group").cast("string").alias("series_group"))
            .agg(F.sum(start).cast("bigint").alias("streams"),
                 (F.sum("watch_sec") / F.lit(60.0)).cast("double").alias("watch_min"),
                 F.sum(F.when(F.col("qualified") == "Y", start).otherwise(F.lit(0)))
                 .cast("bigint").alias("qualified_streams"),
                 F.countDistinct("registration_id").alias("viewers"))
            .withColumn("month_id", F.lit(mid).cast("int")))


def late_night_monthly_export(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Prior month's late-night consumption per series, as CSV."""
    rep = late_night_report(Tables(spark, source_dir), run_date)
    return _export(spark, rep, LATE_NIGHT_SCHEMA, out_dir, "late_night_csv")


YOY_FULL_EPISODE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("series_group", T.StringType()),
    T.StructField("month_id", T.IntegerType()), T.StructField("streams", T.LongType()),
    T.StructField("watch_min", T.DoubleType()), T.StructField("prior_streams", T.LongType()),
    T.StructField("prior_watch_min", T.DoubleType()),
    T.StructField("streams_yoy_pct", T.DoubleType()),
])


def yoy_full_episode(daily_full_episode: DataFrame) -> DataFrame:
    """Monthly full-episode consumption per feed and series beside the prior year's."""
    monthly = (daily_full_episode.groupBy("feed", "series_group",
                                          month_id("day_dt").alias("month_id"))
               .agg(F.sum("streams").cast("bigint").alias("streams"),
                    F.sum("watch_min").cast("double").alias("watch_min")))
    yoy = year_over_year(monthly, ["feed", "series_group"],
                         {"streams": "prior_streams", "watch_min": "prior_watch_min"})
    return yoy.withColumn("streams_yoy_pct", _pct_change("streams", "prior_streams"))


def yoy_full_episode_export(spark: SparkSession, source_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Year-over-year monthly full-episode consumption, as CSV."""
    t = Tables(spark, source_dir)
    daily = full_episode_rows(rule_rows(t, FEED_SCOPES))
    return _export(spark, yoy_full_episode(daily), YOY_FULL_EPISODE_SCHEMA, out_dir,
                   "yoy_full_episode_csv")


PRIOR_MONTH_SCHEMA = T.StructType([
    T.StructField("month_id", T.IntegerType()), T.StructField("partner", T.StringType()),
    T.StructField("network_nm", T.StringType()), T.StructField("partner_type", T.StringType()),
    T.StructField("streams", T.LongType()), T.StructField("watch_min", T.DoubleType()),
    T.StructField("total_min", T.DoubleType()),
])


def prior_month_by_partner(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Prior month's totals per partner, named by the start-of-month snapshot, as CSV."""
    rep = prior_month_partner_report(Tables(spark, source_dir), run_date)
    return _export(spark, rep, PRIOR_MONTH_SCHEMA, out_dir, "prior_month_partner_csv")


MONTHLY_PARTNER_SCHEMA = T.StructType([
    T.StructField("month_id", T.IntegerType()), T.StructField("partner", T.StringType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("network_nm", T.StringType()),
    T.StructField("partner_type", T.StringType()), T.StructField("streams", T.LongType()),
    T.StructField("watch_min", T.DoubleType()),
])


def backfill_monthly_partner(tables: Tables, target: str, start_month: int | None = None,
                             end_month: int | None = None) -> DataFrame:
    """Build the monthly partner table over a range of months in one job.

    One partitioned write creates the table with the first month and adds
    the rest; rerunning a range replaces those month partitions whole.
    """
    if start_month is None or end_month is None:
        b = tables.hits().agg(F.min("day_dt").alias("lo"), F.max("day_dt").alias("hi")).collect()[0]
        start_month = start_month or (b["lo"].year * 100 + b["lo"].month)
        end_month = end_month or (b["hi"].year * 100 + b["hi"].month)
    table = monthly_partner_table(tables, start_month, end_month)
    overwrite_partitions(table.select(*MONTHLY_PARTNER_SCHEMA.fieldNames()), target, ["month_id"])
    return read_partitioned(tables.spark, target, MONTHLY_PARTNER_SCHEMA)


def monthly_partner_backfill(spark: SparkSession, source_dir: str, target: str | None = None
                             ) -> DataFrame:
    """Monthly partner table over every month of the hits, built in one run."""
    target = target or new_work_dir(spark, "monthly_partner")
    return backfill_monthly_partner(Tables(spark, source_dir), target)
