"""Physical plans: filters reach the scan, columns are pruned, the catalog is
broadcast after its size check, and the KPI rollup stays JVM-side."""

import contextlib
import io

from table_compare import data_root
from pyspark.sql import functions as F

from kpiflow.plans import daily, network
from kpiflow.plans.pipeline import FEED_SCOPES, daily_kpi_from_rows, rule_rows
from kpiflow.sources.tables import Tables


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_daily_kpi_plan(spark):
    src = f"{data_root()}/sf0.01"
    plan = _plan(daily.daily_video_kpi(spark, src))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,site)]" in plan
    assert "played_title" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_day_bounds_reach_the_scan(spark):
    src = f"{data_root()}/sf0.01"
    t = Tables(spark, src)
    hits = t.hits().where(F.col("day_dt") > F.lit("2024-06-30").cast("date"))
    plan = _plan(daily_kpi_from_rows(rule_rows(t, FEED_SCOPES, hits=hits), ("feed",)))
    assert "GreaterThan(day_dt,2024-06-30)" in plan
    assert "EqualTo(feed,site)" in plan and "EqualTo(feed,ott)" in plan


def test_catalog_shuffle_path_when_over_the_bound(spark):
    src = f"{data_root()}/sf0.01"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = daily.daily_video_kpi(spark, src)
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert df.count() == daily.daily_video_kpi(spark, src).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_partner_reports_read_the_hits_once(spark):
    src = f"{data_root()}/sf0.01"
    for named in (network.prior_month_partner_report(Tables(spark, src)), network.daily_partner_network_kpi(spark, src)):
        assert "video_hits" not in _plan(named)  # the sums are worked out before names are looked up
        assert named.count()
