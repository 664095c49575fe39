"""Viewer and video reports on small invented rows: laws, window edges and plain versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from table_compare import data_root

from kpiflow.operators.exclusions import drop_unwanted_traffic
from kpiflow.plans import audience, reports, videos
from kpiflow.sources.tables import VIDEO_HITS, Tables


@pytest.fixture(scope="module")
def small(spark):
    return f"{data_root()}/sf0.001"


def test_titles_fit_as_in_all_pairs(spark):
    played = ["Harbor  Lights", " harbor  lights\t", "ÉCOLE…", "école d…", "a…", "…", "", " … ", "b", None, "harbor lights", "x…y", "école…… "]
    catalog = [("k1", "Harbor  Lights"), ("k1", "HARBOR  LIGHTS "), ("k2", "École du soir"), ("k3", "École"), ("k4", "a"), ("k5", "A…"),
               ("k6", None), (None, "b"), ("k7", ""), ("k8", "École…x"), ("k8", "École…y")]
    titles = spark.createDataFrame([(t,) for t in played], "t string").select(videos.comparable_title("t").alias("title"))
    records = spark.createDataFrame(catalog, "video_guid string, video_title string")
    got = {r["title"]: (r["candidates"], r["recovered_guid"]) for r in videos.match_titles(titles, records).collect()}
    want = {}
    for title in {t.strip().lower() for t in played if t is not None}:
        known = [(k, t.strip().lower()) for k, t in catalog if k and t is not None]
        fits = {k for k, t in known if (t.startswith(title[:-1]) if title.endswith("…") else t == title)}
        if fits:
            want[title] = (len(fits), min(fits) if len(fits) == 1 else None)
    assert got == want


def test_no_cut_titles_and_no_catalog(spark):
    titles = spark.createDataFrame([("a",)], "title string")
    records = spark.createDataFrame([("k", "A")], "video_guid string, video_title string")
    assert [tuple(r) for r in videos.match_titles(titles, records).collect()] == [("a", 1, "k")]
    assert videos.match_titles(titles, records.where("false")).isEmpty()


def test_catch_up_windows_hold_their_edges(spark):
    air = dt.date(2024, 3, 1)
    rows = [("v", air, air + dt.timedelta(days=d), "full episode", "N", 1 << i, 60) for i, d in enumerate((-1, 0, 3, 4, 7, 8, 30, 31))]
    rows += [("v", None, air, "full episode", "N", 1, 60), ("v", air, air, "clip", "N", 1, 60), ("v", air, air, "full episode", "Y", 1, 60),
             ("late", air, air + dt.timedelta(days=20), "full episode", "N", None, None)]
    frame = spark.createDataFrame(rows, "video_guid string, air_date_et date, day_dt date, video_form string, discard string, "
                                        "media_start_cnt long, watch_sec long")
    got = {(r[0], r[2]): tuple(r)[3:] for r in videos.catch_up_viewing(frame, air, air + dt.timedelta(days=29)).collect()}
    assert got == {("v", 0): (2, 1.0, True), ("v", 3): (6, 2.0, True), ("v", 7): (30, 4.0, True), ("v", 30): (126, 6.0, False),
                   ("late", 30): (None, None, False)}


def test_retention_laws(spark, small):
    rows = audience.viewer_retention_monthly(spark, small).collect()
    assert all(r["retention"] == 1 for r in rows if r["months_since"] == 0)
    kept = drop_unwanted_traffic(Tables(spark, small).hits())
    months = kept.groupBy(F.date_format("day_dt", "yyyyMM").cast("int").alias("m")).agg(F.countDistinct("registration_id").alias("n"))
    counted = {}
    for r in rows:
        counted[r["month_id"]] = counted.get(r["month_id"], 0) + r["viewers"]
    assert counted == {r["m"]: r["n"] for r in months.collect() if r["n"]}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_true_share(spark, folder):
    hits = Tables(spark, f"{data_root()}/{folder}").hits()
    back = {r[0] for r in hits.where("day_dt >= DATE'2024-12-01' AND day_dt < DATE'2025-01-01'").select("registration_id").distinct().collect()}
    chances = [(r["p_return"], float(r["registration_id"] in back)) for r in audience.return_chances(hits, "2024-12-01").collect()]
    share = sum(y for _, y in chances) / len(chances)
    assert sum((p - y) ** 2 for p, y in chances) / len(chances) < 0.95 * share * (1 - share)


def test_forecast_knows_nothing_of_later_hits(spark, small):
    hits = Tables(spark, small).hits()
    known = hits.where("day_dt < DATE'2024-12-01' AND received_ts < TIMESTAMP'2024-12-01 00:00:00+00:00'")
    late = known.withColumn("received_ts", F.expr("TIMESTAMP'2024-12-01 00:00:00+00:00'"))
    want = {tuple(r) for r in audience.return_chances(known, "2024-12-01").collect()}
    assert len(want) == known.select("registration_id").where("registration_id is not null").distinct().count()
    assert {tuple(r) for r in audience.return_chances(hits.unionByName(late), "2024-12-01").collect()} == want


def test_forecast_without_history(spark, small):
    hits = Tables(spark, small).hits()
    first = audience.return_chances(hits.where("day_dt >= DATE'2024-11-01'"), "2024-12-01")
    assert {r["p_return"] for r in first.collect()} == {0.5}
    assert audience.return_chances(spark.createDataFrame([], VIDEO_HITS), "2024-12-01").isEmpty()


def test_changes_of_every_dimension_add_up(spark, small):
    rows = reports.kpi_change_drivers(spark, small).groupBy("feed", "day_dt", "dimension").agg(F.sum("change").alias("change")).collect()
    sums = {}
    for r in rows:
        sums.setdefault((r["feed"], r["day_dt"]), []).append(r["change"])
    flagged = reports.kpi_anomaly_flags(spark, small).where("flagged").select("feed", "day_dt").collect()
    assert set(sums) == {tuple(r) for r in flagged} and flagged
    assert all(len(s) == 16 and max(s) - min(s) < 1e-6 for s in sums.values())


def test_year_over_year_needs_no_second_read(spark, small):
    for query in (reports.yoy_monthly_kpi, reports.kpi_anomaly_flags):
        plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join") == 2  # the catalog, once per feed
