"""Monthly goals typed into a sheet: parsing, pacing and the goal report."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions.dates import as_date, month_id
from kpiflow.functions.text import month_label_id, typed_count
from kpiflow.plans.network import quarantine_archive
from kpiflow.plans.pipeline import FEED_SCOPES, rule_rows
from kpiflow.session import new_work_dir
from kpiflow.sources.sinks import read_csv_report, write_csv_report
from kpiflow.sources.tables import Tables

DEFAULT_AS_OF = "2024-12-20"
GOAL_KEYS = ("month_id", "feed", "brand_nm", "metric")


def parse_goals(goals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winning goals, quarantined rows).

    A row parses when its trimmed month label is ``yyyy-m``/``yyyy-mm`` and its
    goal, commas removed, is digits. Among parsed rows with the same month,
    feed, brand and metric the highest sheet row wins.
    """
    parsed = goals.withColumns({"month_id": month_label_id("month_label"),
                                "goal": typed_count("goal_text")})
    ok = F.col("month_id").isNotNull() & F.col("goal").isNotNull()
    bad = parsed.where(~ok).select("sheet_row", "month_label", "feed", "brand_nm", "metric",
                                   "goal_text",
                                   F.when(F.col("month_id").isNull(), F.lit("bad_month"))
                                   .otherwise(F.lit("bad_goal")).alias("reason"))
    win = (parsed.where(ok).groupBy(*GOAL_KEYS)
           .agg(F.max(F.struct("sheet_row", "goal")).alias("_w")))
    good = win.select(*GOAL_KEYS, F.col("_w.goal").alias("goal"),
                      F.col("_w.sheet_row").alias("sheet_row"))
    return good, bad


def quarantine_goals(goals: DataFrame, folder: str) -> None:
    """Write the goal rows that don't parse, whole and with the reason, to a quarantine table."""
    _, bad = parse_goals(goals)
    goals.join(bad.select("sheet_row", "reason"), "sheet_row").write.mode("overwrite").parquet(folder)


def parse_goal_sheet(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """One numeric goal per month, feed, brand and metric; rows that don't parse go to ``quarantine``."""
    sheet = Tables(spark, source_dir).goals()
    quarantine_goals(sheet, quarantine or new_work_dir(spark, "rejected_goals"))
    good, _ = parse_goals(sheet)
    return good


def monthly_actuals(rows: DataFrame) -> DataFrame:
    """Monthly streams and minutes per feed and brand, one row per metric."""
    monthly = (rows.groupBy(month_id("day_dt").alias("month_id"), "feed", "brand_nm")
               .agg(F.sum("media_start_cnt").cast("double").alias("streams"),
                    (F.sum("watch_sec") / F.lit(60.0)).cast("double").alias("watch_min")))
    return monthly.select("month_id", "feed", "brand_nm",
                          F.explode(F.array(
                              F.struct(F.lit("streams").alias("metric"),
                                       F.col("streams").alias("actual")),
                              F.struct(F.lit("watch_min").alias("metric"),
                                       F.col("watch_min").alias("actual")))).alias("_m")) \
        .select("month_id", "feed", "brand_nm", "_m.metric", "_m.actual")


def goal_report(tables: Tables) -> DataFrame:
    """Each winning goal beside the month's actual and percent of goal."""
    goals, _ = parse_goals(tables.goals())
    actuals = monthly_actuals(rule_rows(tables, FEED_SCOPES))
    cond = [goals[k].eqNullSafe(actuals[k]) for k in GOAL_KEYS]
    j = goals.join(actuals, cond, "left").select(*[goals[k] for k in GOAL_KEYS], goals["goal"],
                                                 actuals["actual"])
    pct = F.when(F.col("actual").isNotNull() & (F.col("goal") != 0),
                 F.col("actual") / F.col("goal") * 100)
    return j.withColumn("pct_of_goal", pct.cast("double"))


GOAL_REPORT_SCHEMA = T.StructType([
    T.StructField("month_id", T.IntegerType()), T.StructField("feed", T.StringType()),
    T.StructField("brand_nm", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("goal", T.LongType()), T.StructField("actual", T.DoubleType()),
    T.StructField("pct_of_goal", T.DoubleType()),
])


def monthly_goal_sheet_export(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              quarantine: str | None = None) -> DataFrame:
    """Goal-versus-actual pacing report written as a CSV folder and read back.

    Goals that don't parse have no row in the report; they go to ``quarantine``.
    """
    out_dir = out_dir or new_work_dir(spark, "goal_report_csv")
    tables = Tables(spark, source_dir)
    quarantine_goals(tables.goals(), quarantine or new_work_dir(spark, "rejected_goals"))
    write_csv_report(goal_report(tables), out_dir)
    return read_csv_report(spark, out_dir, GOAL_REPORT_SCHEMA)


def pacing(tables: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date actuals through ``as_of`` against the month's goals,
    with a straight-line projection to month end."""
    a = as_date(as_of)
    first = a.replace(day=1)
    mid = a.year * 100 + a.month
    days_in = calendar.monthrange(a.year, a.month)[1]
    goals, _ = parse_goals(tables.goals())
    goals = goals.where(F.col("month_id") == mid)
    hits = tables.hits().where((F.col("day_dt") >= F.lit(first)) & (F.col("day_dt") <= F.lit(a)))
    actuals = monthly_actuals(rule_rows(tables, FEED_SCOPES, hits=hits))
    cond = [goals[k].eqNullSafe(actuals[k]) for k in GOAL_KEYS]
    j = goals.join(actuals, cond, "left").select(
        goals["feed"], goals["brand_nm"], goals["metric"], goals["goal"],
        F.coalesce(actuals["actual"], F.lit(0.0)).alias("actual"))
    projected = F.col("actual") / F.lit(a.day) * F.lit(days_in)
    return j.select("feed", "brand_nm", "metric", "goal", "actual",
                    F.lit(a.day).cast("int").alias("days_elapsed"),
                    F.lit(days_in).cast("int").alias("days_in_month"),
                    projected.cast("double").alias("projected"),
                    F.when(F.col("goal") != 0, projected / F.col("goal") * 100).cast("double")
                    .alias("pct_of_goal"))


def mtd_pacing_vs_goal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-date pacing against goals as of the default date."""
    return pacing(Tables(spark, source_dir), DEFAULT_AS_OF)


def rejected_sheet_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed goal and network archive entries that don't parse, for the keepers of the sheets.

    The rejected rows are written whole to a quarantine table per sheet; the result lists their
    entries as typed, with the part that fails and the number of rows behind each.
    """
    tables, work = Tables(spark, source_dir), out_dir or new_work_dir(spark, "rejected_sheet_rows")
    quarantine_goals(tables.goals(), f"{work}/pacing_goals")
    quarantine_archive(tables.archive(), f"{work}/network_archive")
    bad_month = F.col("reason") == "bad_month"
    goals = spark.read.parquet(f"{work}/pacing_goals").select(
        F.lit("pacing_goals").alias("source"), "sheet_row",
        F.when(bad_month, F.col("month_label")).otherwise(F.col("goal_text")).alias("entry"),
        F.when(bad_month, "month").otherwise("goal").alias("reason"), F.lit(1).cast("bigint").alias("source_rows"))
    archive = (spark.read.parquet(f"{work}/network_archive").groupBy("effective_date")
               .agg(F.count(F.lit(1)).alias("source_rows"))
               .select(F.lit("network_archive").alias("source"), F.lit(None).cast("int").alias("sheet_row"),
                       F.col("effective_date").alias("entry"), F.lit("date").alias("reason"), "source_rows"))
    return goals.unionByName(archive)
