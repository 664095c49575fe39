"""Nightly controller: the daily jobs in order, monthly jobs on the first.

Each job is a plain function; the controller runs them in a fixed order
against targets under one work folder and returns a status row per job.
A failure is recorded and the remaining jobs still run.
"""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kpiflow.functions.dates import as_date
from kpiflow.plans import exports, goals, loads, reports
from kpiflow.sources.tables import Tables

STATUS_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("job", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("detail", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
])


def run_nightly(spark: SparkSession, source_dir: str, work_dir: str, run_date) -> DataFrame:
    """Run the nightly job list for ``run_date`` and report each job's outcome."""
    r = as_date(run_date)
    t = Tables(spark, source_dir)
    jobs = [
        ("daily_video_kpi", lambda: loads.load_daily_kpi(
            t, os.path.join(work_dir, "daily_video_kpi"), r).status),
        ("daily_kpi_by_feed", lambda: loads.load_daily_kpi_by_feed(
            t, os.path.join(work_dir, "daily_kpi_by_feed"), r).status),
        ("full_episode_daily", lambda: loads.load_full_episode(
            t, os.path.join(work_dir, "full_episode_daily"), r).status),
        # Monthly tables add a month only once it has finished.
        ("monthly_brand_kpi", lambda: loads.load_monthly_brand_kpi(
            t, os.path.join(work_dir, "monthly_brand_kpi"), r).status),
        ("mtd_by_title", lambda: reports.update_mtd_by_title(
            t, os.path.join(work_dir, "mtd_by_title")).count()),
        ("yoy_full_episode_export", lambda: exports.yoy_full_episode_export(
            spark, source_dir, os.path.join(work_dir, "yoy_full_episode_csv")).count()),
    ]
    if r.day == 1:
        jobs += [
            ("late_night_monthly_export", lambda: exports.late_night_monthly_export(
                spark, source_dir, os.path.join(work_dir, "late_night_csv"), r).count()),
            ("prior_month_by_partner", lambda: exports.prior_month_by_partner(
                spark, source_dir, os.path.join(work_dir, "prior_month_partner_csv"), r).count()),
            ("monthly_goal_sheet_export", lambda: goals.monthly_goal_sheet_export(
                spark, source_dir, os.path.join(work_dir, "goal_report_csv")).count()),
        ]
    out = []
    for step, (name, job) in enumerate(jobs, 1):
        start = time.monotonic()
        try:
            detail, status = str(job()), "ok"
        except Exception as exc:  # a failed job is reported, the rest still run
            detail, status = f"{type(exc).__name__}: {exc}", "failed"
        out.append((step, name, status, detail, round(time.monotonic() - start, 3)))
    return spark.createDataFrame(out, STATUS_SCHEMA)


def nightly_controller(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nightly run for 2025-01-01 (a first of month) into a fresh work folder."""
    from kpiflow.session import new_work_dir
    return run_nightly(spark, source_dir, new_work_dir(spark, "nightly"), _dt.date(2025, 1, 1))
