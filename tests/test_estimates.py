"""Approximate queries stay within their stated error against exact answers."""

from table_compare import data_root
from pyspark.sql import functions as F

from kpiflow.functions.dates import month_id
from kpiflow.plans import hits, reports
from kpiflow.plans.pipeline import FEED_SCOPES, WAREHOUSE_SCOPE, rule_rows
from kpiflow.sources.tables import Tables


def _within(est_df, exact_df, keys):
    j = est_df.join(exact_df, keys, "full")
    err = F.abs(F.col("viewers_est") - F.col("exact"))
    rows = j.select(
        (err <= F.greatest(F.lit(1.0), 0.05 * F.col("exact"))).alias("tight"),
        (err <= F.greatest(F.lit(2.0), 0.10 * F.col("exact"))).alias("loose")).collect()
    assert all(r["loose"] for r in rows)
    assert sum(r["tight"] for r in rows) >= 0.99 * len(rows)


def test_daily_viewer_estimates(spark):
    src = f"{data_root()}/sf0.01"
    exact = Tables(spark, src).hits().groupBy("feed", "day_dt").agg(
        F.countDistinct("registration_id").alias("exact"))
    _within(hits.approx_daily_unique_viewers(spark, src), exact, ["feed", "day_dt"])


def test_monthly_series_viewer_estimates(spark):
    src = f"{data_root()}/sf0.01"
    rows = rule_rows(Tables(spark, src), FEED_SCOPES)
    exact = rows.groupBy(month_id("day_dt").alias("month_id"), "series_group").agg(
        F.countDistinct("registration_id").alias("exact"))
    est = reports.approx_monthly_viewers_by_series(spark, src)
    j = est.join(exact, [est.month_id == exact.month_id,
                         est.series_group.eqNullSafe(exact.series_group)])
    err = F.abs(F.col("viewers_est") - F.col("exact"))
    bad = j.where(err > F.greatest(F.lit(2.0), 0.10 * F.col("exact"))).count()
    assert bad == 0 and j.count() == est.count() == exact.count()


def test_watch_time_percentiles_rank_within_one_percent(spark):
    src = f"{data_root()}/sf0.01"
    rows = rule_rows(Tables(spark, src), WAREHOUSE_SCOPE).where(F.col("watch_sec").isNotNull()) \
        .select(month_id("day_dt").alias("month_id"), "video_form", "watch_sec")
    values = {}
    for r in rows.collect():
        values.setdefault((r["month_id"], r["video_form"]), []).append(r["watch_sec"])
    for r in reports.approx_watch_time_percentiles(spark, src).collect():
        xs = sorted(values[(r["month_id"], r["video_form"])])
        n = len(xs)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            # Integer ranks can miss q * n by half a rank in small groups.
            tol = max(0.01 * n, 0.5) + 1e-9
            assert min(abs(k - q * n) for k in range(lo, hi + 1)) <= tol


def test_heavy_hitters_are_complete_and_exact(spark):
    src = f"{data_root()}/sf0.01"
    got = {(r["month_id"], r["video_guid"]): r["est_starts"]
           for r in hits.approx_top_videos(spark, src).collect()}
    h = Tables(spark, src).hits().where(F.col("video_guid").isNotNull())
    per = h.groupBy(month_id("day_dt").alias("m"), "video_guid").agg(
        F.sum(F.coalesce("media_start_cnt", F.lit(0))).alias("s"))
    tot = {r["m"]: r["t"] for r in per.groupBy("m").agg(F.sum("s").alias("t")).collect()}
    for r in per.collect():
        key = (r["m"], r["video_guid"])
        if r["s"] >= 0.01 * tot[r["m"]]:
            assert got[key] == r["s"]
        if r["s"] < 0.009 * tot[r["m"]]:
            assert key not in got


def test_forecast_of_held_out_days_beats_repeating_the_last_week(spark):
    import datetime as dt

    from kpiflow.plans.forecast import streams_forecast
    daily = reports.feed_daily_streams(Tables(spark, f"{data_root()}/sf0.1"))
    cut = dt.date(2024, 11, 30)
    known = {(r["feed"], r["day_dt"]): r["streams"] for r in daily.collect()}
    ours = repeated = 0.0
    for r in streams_forecast(daily.where(F.col("day_dt") <= F.lit(cut))).collect():
        actual = known[r["feed"], r["day_dt"]]
        week_before = cut - dt.timedelta(days=(cut - r["day_dt"]).days % 7)
        ours += abs(actual - r["forecast_streams"])
        repeated += abs(actual - known[r["feed"], week_before])
    assert ours < repeated
