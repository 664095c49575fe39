"""Laws of the incremental loads, reloads and exports."""

import datetime as dt
import os
import tempfile

import pytest
from table_compare import data_root, spark_rows
from pyspark.sql import functions as F

from kpiflow.operators.rules import RuleError
from kpiflow.plans import daily, loads
from kpiflow.plans.exports import export_daily_kpi_csv
from kpiflow.plans.pipeline import WAREHOUSE_SCOPE, daily_kpi
from kpiflow.sources.sinks import (overwrite_partitions, read_csv_report, write_csv_report)
from kpiflow.sources.tables import Tables


def _dir(label):
    return tempfile.mkdtemp(prefix=f"kpiflow-{label}-")


class CutHits(Tables):
    """Tables whose hits stop at a given day, as the source looked earlier."""

    def __init__(self, spark, source_dir, last_day):
        super().__init__(spark, source_dir)
        self.last_day = last_day

    def hits(self):
        return super().hits().where(F.col("day_dt") <= F.lit(self.last_day))


@pytest.fixture(scope="module")
def small(spark):
    return f"{data_root()}/sf0.001"


def test_two_loads_equal_one_load_and_rerun_changes_nothing(spark, small):
    full = spark_rows(daily.daily_video_kpi(spark, small))
    target = os.path.join(_dir("load"), "t")
    first = loads.load_daily_kpi(CutHits(spark, small, dt.date(2024, 6, 30)), target,
                                 run_date="2024-07-01")
    assert first.status == {"": "empty"}
    mark = first.table.agg(F.max("day_dt")).first()[0]
    assert mark <= dt.date(2024, 6, 30)
    second = loads.load_daily_kpi(Tables(spark, small), target, run_date="2025-01-01")
    assert second.status == {"": "behind"}
    assert second.first_day == {"": mark + dt.timedelta(days=1)}
    assert spark_rows(second.table) == full
    third = loads.load_daily_kpi(Tables(spark, small), target, run_date="2025-01-01")
    assert third.status == {"": "current"} and third.runs == []
    assert spark_rows(third.table) == full


def test_status_values():
    r = dt.date(2024, 1, 20)
    assert loads.load_status(dt.date(2024, 1, 19), r) == "current"
    assert loads.load_status(dt.date(2024, 1, 18), r) == "due"
    assert loads.load_status(dt.date(2024, 1, 15), r) == "behind"
    assert loads.load_status(dt.date(2024, 1, 20), r) == "due"
    assert loads.load_status(None, r) == "empty"


def test_stopped_load_resumes_without_partial_or_doubled_days(spark, small):
    full = spark_rows(daily.daily_video_kpi(spark, small))
    target = os.path.join(_dir("stop"), "t")
    loads.load_daily_kpi(CutHits(spark, small, dt.date(2024, 3, 31)), target, "2024-04-01")
    # A later run that committed only some days before it stopped: its start
    # is logged, a few of its days are written, the rest are missing.
    t = Tables(spark, small)
    loads.write_log(spark, target, "stopped-run", "start", {"": dt.date(2024, 4, 1)})
    partial = daily_kpi(t, WAREHOUSE_SCOPE).where(F.col("day_dt").isin(
        F.lit(dt.date(2024, 5, 2)), F.lit(dt.date(2024, 6, 9))))
    overwrite_partitions(partial.select(*loads.DAILY_KPI_SCHEMA.fieldNames()), target, ["day_dt"])
    resumed = loads.load_daily_kpi(t, target, "2025-01-01")
    assert resumed.first_day == {"": dt.date(2024, 4, 1)}
    assert spark_rows(resumed.table) == full


@pytest.mark.parametrize("load", [loads.load_daily_kpi, loads.load_daily_kpi_by_feed,
                                  loads.load_monthly_brand_kpi])
def test_stopped_first_load_is_completed_once(spark, small, load):
    t = Tables(spark, small)
    full = load(t, os.path.join(_dir("whole"), "t"), "2025-01-01").table
    target = os.path.join(_dir("stopped"), "t")
    # A first run that wrote only December before it stopped.
    slices = ["site", "ott"] if load is loads.load_daily_kpi_by_feed else [""]
    loads.write_log(spark, target, "stopped-run", "start", dict.fromkeys(slices))
    monthly = "month_id" in full.columns
    late = F.col("month_id") == 202412 if monthly else F.col("day_dt") >= F.lit(dt.date(2024, 12, 1))
    parts = ["month_id"] if monthly else (["feed"] if len(slices) > 1 else []) + ["day_dt"]
    overwrite_partitions(full.where(late), target, parts)
    assert spark_rows(load(t, target, "2025-01-01").table) == spark_rows(full)
    files = sorted(f for _, _, names in os.walk(target) for f in names)
    again = load(t, target, "2025-01-01")
    assert spark_rows(again.table) == spark_rows(full)
    # A feed without hits on the last day stays behind; it looks at later days only.
    assert all(day is None or day > again.mark[s] for s, day in again.first_day.items())
    if set(again.status.values()) == {"current"}:
        assert sorted(f for _, _, names in os.walk(target) for f in names) == files


def test_missing_rule_fails_before_any_write(spark, small, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    t = Tables(spark, small)
    for name in ("video_hits", "video_catalog"):
        os.symlink(f"{small}/{name}.parquet", src / f"{name}.parquet")
    t.rules().where(F.col("filter_name") != "season").write.parquet(str(src / "filter_rules.parquet"))
    target = str(tmp_path / "target")
    with pytest.raises(RuleError, match="season"):
        loads.load_daily_kpi(Tables(spark, str(src)), target, "2025-01-01")
    assert not os.path.exists(target)


def test_per_feed_load_keeps_feeds_independent(spark, small):
    target = os.path.join(_dir("feed"), "t")
    got = loads.load_daily_kpi_by_feed(Tables(spark, small), target, "2025-01-01")
    assert set(got.status.values()) == {"empty"}
    assert spark_rows(got.table) == spark_rows(daily.daily_kpi_by_feed(spark, small))
    again = loads.load_daily_kpi_by_feed(Tables(spark, small), target, "2025-01-01")
    assert set(again.status.values()) <= {"current", "behind"}
    assert spark_rows(again.table) == spark_rows(got.table)


def test_reload_range_replaces_days_and_empties_vanished_ones(spark, small):
    t = Tables(spark, small)
    target = os.path.join(_dir("reload"), "t")
    kpi = daily_kpi(t, WAREHOUSE_SCOPE).select(*loads.DAILY_KPI_SCHEMA.fieldNames())
    # A made-up stale day inside the range that the source no longer supports.
    ghost = kpi.where(F.col("day_dt") == F.lit(dt.date(2024, 12, 10))).limit(1) \
        .withColumn("day_dt", F.lit(dt.date(2030, 1, 1)))
    overwrite_partitions(kpi.where(F.col("day_dt") < F.lit(dt.date(2024, 12, 10)))
                         .unionByName(ghost), target, ["day_dt"])
    once = spark_rows(loads.reload_day_range(t, target, "2024-12-10", "2030-01-01"))
    assert once == spark_rows(kpi)
    twice = spark_rows(loads.reload_day_range(t, target, "2024-12-10", "2030-01-01"))
    assert twice == once


def test_csv_report_round_trips_awkward_text(spark):
    # Made-up values chosen to need quoting: commas, quotes, line breaks.
    rows = [(1, 'a,b', 'say "hi"', dt.date(2024, 2, 29), 1.5),
            (2, None, "", dt.date(2024, 1, 1), None),
            (3, "line\nbreak", "ünïcödé", None, -0.25),
            (4, " lead", "trail ", None, None), (5, " ", "\t", None, None)]
    schema = "id int, a string, b string, d date, x double"
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(_dir("csv"), "report")
    write_csv_report(df, out)
    back = read_csv_report(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    with open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "id,a,b,d,x"


def test_daily_kpi_csv_export_equals_the_table(spark, small):
    assert spark_rows(export_daily_kpi_csv(spark, small)) == \
        spark_rows(daily.daily_video_kpi(spark, small))


def test_mtd_table_refresh_replaces_loaded_months(spark, small):
    from kpiflow.plans import reports
    t = Tables(spark, small)
    target = os.path.join(_dir("mtd"), "t")
    reports.load_mtd_by_title(t, target, "2023-01-01")
    again = reports.load_mtd_by_title(t, target, "2024-12-15")
    assert spark_rows(again.drop("month_id")) == spark_rows(reports.mtd_by_title_daily(spark, small))


def test_quarantine_split_is_complete(spark, small):
    from kpiflow.plans.hits import run_hit_quality_check
    base = _dir("quarantine")
    h = Tables(spark, small).hits()
    run_hit_quality_check(h, f"{base}/bad", f"{base}/good")
    bad = spark.read.parquet(f"{base}/bad")
    good = spark.read.parquet(f"{base}/good")
    from kpiflow.plans.hits import quality_reasons
    n = h.withColumn("_n", F.size(quality_reasons())).groupBy().agg(
        F.count(F.when(F.col("_n") == 0, 1)).alias("clean"), F.sum("_n").alias("reasons")).first()
    assert good.count() == n["clean"] and bad.count() == n["reasons"]
    assert good.where(F.col("duration_sec") < 0).count() == 0
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {
        "negative_duration", "duration_over_day", "missing_starts", "missing_video", "late_arrival"}


def test_days_that_fail_the_totals_check_are_not_published(spark, small):
    from kpiflow.plans.pipeline import rule_rows
    from kpiflow.plans.reports import publish_checked_days
    target = os.path.join(_dir("publish"), "t")
    hits = Tables(spark, small).hits().where("day_dt >= DATE'2024-12-01'")
    rows = rule_rows(Tables(spark, small), WAREHOUSE_SCOPE, hits=hits)
    kpi = daily_kpi(Tables(spark, small), WAREHOUSE_SCOPE, hits=hits)
    assert publish_checked_days(kpi, rows, target).where("NOT ok").isEmpty()
    bad_day = F.col("day_dt") == F.lit(dt.date(2024, 12, 20))
    # Made-up faults: one day counts a stream too many per row, another doubles all.
    wrong = kpi.withColumn("streams", F.when(bad_day, F.coalesce("streams", F.lit(0)) + 1).otherwise(F.col("streams"))) \
        .withColumn("watch_min", F.when(F.col("day_dt") == F.lit(dt.date(2024, 12, 21)), F.col("watch_min") * 2 + 1).otherwise(F.col("watch_min")))
    failed = publish_checked_days(wrong, rows, target).where("NOT ok")
    assert {r["day_dt"] for r in failed.collect()} == {dt.date(2024, 12, 20), dt.date(2024, 12, 21)}
    got = spark.read.schema(loads.DAILY_KPI_SCHEMA).parquet(target).select(*loads.DAILY_KPI_SCHEMA.fieldNames())
    assert spark_rows(got) == spark_rows(kpi)


def test_sheet_rows_that_do_not_parse_go_to_quarantine(spark):
    from kpiflow.plans import goals, network
    from kpiflow.sources.tables import NETWORK_ARCHIVE, PACING_GOALS
    folder = _dir("sheets")
    typed = [(1, "2024-01", "site", "b", "streams", "1,000", None), (2, "2024-13", "site", "b", "streams", "TBD", "x"),
             (3, " 2024-2 ", "site", "b", "streams", "TBD", None), (4, "2024-1", "site", "b", "streams", "900", "revised")]
    dated = [("2024-01-01", "p", "n", "t", "c", None), ("2024/02/01", "p", "n", "t", "c", None), ("2024/02/01", "p", "n", "t", "c", None),
             (" 2024-03-01", "p", "n", "t", "c", None), ("2024-02-30", "p", "n", "t", "c", 0.5)]
    spark.createDataFrame(typed, PACING_GOALS).write.parquet(f"{folder}/pacing_goals.parquet")
    spark.createDataFrame(dated, NETWORK_ARCHIVE).write.parquet(f"{folder}/network_archive.parquet")
    want = {("pacing_goals", 2, "2024-13", "month", 1), ("pacing_goals", 3, "TBD", "goal", 1),
            ("network_archive", None, "2024/02/01", "date", 2), ("network_archive", None, "2024-02-30", "date", 1)}
    assert {tuple(r) for r in goals.rejected_sheet_rows(spark, folder).collect()} == want
    assert [r["goal"] for r in goals.parse_goal_sheet(spark, folder, f"{folder}/bad_goals").collect()] == [900]
    assert {tuple(r) for r in spark.read.parquet(f"{folder}/bad_goals").select(*PACING_GOALS.names).collect()} == set(typed[1:3])
    assert network.parse_network_archive(spark, folder, f"{folder}/bad_dates").where("valid").count() == 2
    assert sorted(map(str, spark.read.parquet(f"{folder}/bad_dates").collect())) == sorted(
        map(str, spark.createDataFrame([dated[1], dated[2], dated[4]], NETWORK_ARCHIVE).collect()))


def test_feed_day_totals_equal_kpi_table_totals(spark, small):
    from kpiflow.plans.reports import feed_daily_streams
    kpi = daily.daily_kpi_by_feed(spark, small).groupBy("feed", "day_dt").agg(
        F.coalesce(F.sum("streams"), F.lit(0)).cast("bigint").alias("streams"))
    assert spark_rows(feed_daily_streams(Tables(spark, small))) == spark_rows(kpi)


def test_controller_exports_the_month_before_its_run_date(spark, small):
    from kpiflow.plans.controller import run_nightly
    work = _dir("nightly")
    done = run_nightly(spark, small, work, "2024-03-01").collect()
    assert [r["detail"] for r in done if r["status"] != "ok"] == []
    assert {"mtd_by_title", "yoy_full_episode_export"} <= {r["job"] for r in done}
    for report in ("late_night_csv", "prior_month_partner_csv"):
        months = spark.read.option("header", True).csv(f"{work}/{report}").select("month_id").distinct()
        assert [r[0] for r in months.collect()] == ["202402"]
