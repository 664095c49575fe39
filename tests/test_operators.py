import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kpiflow.operators.asof import latest_on_or_before
from kpiflow.operators.dedup import first_by_time
from kpiflow.operators.joins import left_join_dimension
from kpiflow.operators.measures import kpi_sums
from kpiflow.operators.rules import (REQUIRED_RULES, RuleError, check_worksheet, fetch_worksheets,
                                     require_usable, resolve_rule_sheet)
from kpiflow.operators.sessions import sessionize
from kpiflow.operators.smoothing import holt_smoothing
from kpiflow.plans.reports import anomaly_flags, top_k_per_group

SHEET = "worksheet string, row_no int, filter_name string, filter_value string, note string"


def test_first_live_rule_wins_and_names_are_exact(spark):
    rows = [("w", 3, "region", "'late'", None), ("w", 2, "region", "'early'", None),
            ("w", 1, "region ", "'spaced'", None), ("w", 4, "", "", None),
            ("v", 9, "region", "'other sheet'", None)]
    live = resolve_rule_sheet(spark.createDataFrame(rows, SHEET)).collect()
    got = {(r["worksheet"], r["filter_name"]): (r["row_no"], r["filter_value"]) for r in live}
    assert got == {("w", "region"): (2, "'early'"), ("w", "region "): (1, "'spaced'"),
                   ("v", "region"): (9, "'other sheet'")}


def _base_schema(spark):
    return spark.createDataFrame([], "duration_sec bigint, ad_duration_sec bigint, "
                                     "media_start_cnt bigint, video_init_cnt bigint, "
                                     "device_type_nm string, length_sec bigint").schema


def test_rule_check_reports_missing_invalid_and_stage_scope(spark):
    exprs = {n: "'x'" for n in REQUIRED_RULES}
    exprs.update({"watch_sec": "duration_sec", "watch_ad_sec": "ad_duration_sec",
                  "total_sec": "watch_sec + watch_ad_sec",       # earlier stage: ok
                  "qualified": "partner",                        # same stage: invalid
                  "region": "duration_sec / 0 +",                # does not parse
                  "platform": "no_such_column"})                 # unknown column
    del exprs["season"]
    rows = [("w", i, n, e, None) for i, (n, e) in enumerate(exprs.items())]
    sheets = fetch_worksheets(spark.createDataFrame(rows, SHEET), ["w"])
    status = {n: s for n, _, s, _ in check_worksheet(spark, sheets["w"], _base_schema(spark))}
    assert status["total_sec"] == "ok" and status["watch_sec"] == "ok"
    assert status["qualified"] == "invalid"
    assert status["region"] == "invalid" and status["platform"] == "invalid"
    assert status["season"] == "missing"
    with pytest.raises(RuleError, match="season is missing"):
        require_usable(spark, "w", sheets["w"], _base_schema(spark))


def test_measures_follow_null_rules(spark):
    rows = [("A", 2, 120, 150, 600), ("A", 0, 60, 60, 600), ("A", 1, None, None, None),
            ("B", 1, None, None, None), (None, None, 30, 30, 600)]
    df = spark.createDataFrame(rows, "k string, media_start_cnt long, watch_sec long, "
                                     "total_sec long, length_sec long")
    got = {r["k"]: tuple(r)[1:] for r in df.groupBy("k").agg(*kpi_sums()).collect()}
    assert got["A"] == (3, 3.0, 3.5, 10.0)
    assert got["B"] == (1, None, None, None)
    assert got[None] == (None, 0.5, 0.5, 0.0)


def test_left_join_keeps_unmatched_and_multiplies_duplicates(spark):
    fact = spark.createDataFrame([(1, "a"), (2, None), (3, "z"), (4, "b")], "id int, k string")
    dim = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "dk string, v int")
    got = sorted((r["id"], r["v"]) for r in
                 left_join_dimension(fact, dim, "k", "dk").collect())
    assert got == [(1, 1), (1, 2), (2, None), (3, None), (4, 4)]


def test_as_of_lookup_is_inclusive_and_null_before_first(spark):
    probes = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2024, 2, 1),),
                                    (dt.date(2023, 12, 31),), (dt.date(2024, 2, 1),)], "d date")
    snaps = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),),
                                   (dt.date(2024, 1, 1),)], "s date")
    got = {r["d"]: r["snapshot_date"] for r in
           latest_on_or_before(probes, "d", snaps, "s").collect()}
    assert got == {dt.date(2024, 1, 31): dt.date(2024, 1, 1),
                   dt.date(2024, 2, 1): dt.date(2024, 2, 1), dt.date(2023, 12, 31): None}


def test_dedup_keeps_first_arrival_and_is_idempotent(spark):
    rows = [(1, 5, "late"), (1, 2, "first"), (2, 3, "only"), (1, 9, "later")]
    df = spark.createDataFrame(rows, "hit_id int, received int, v string")
    once = first_by_time(df, "hit_id", "received")
    twice = first_by_time(once, "hit_id", "received")
    assert sorted(map(tuple, once.collect())) == [(1, 2, "first"), (2, 3, "only")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_sessions_match_brute_force_across_midnight(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 9, 22, 0)
    events = []
    for u in range(1, 6):
        t = base
        for _ in range(40):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90]))
            events.append((u, t, rng.choice([None, 0, 1, 2]), rng.choice([None, 10, 300])))
    df = spark.createDataFrame(events, "u long, ts timestamp, s long, w long")
    got = sessionize(df, "u", "ts", {"starts": "s", "watch": "w"}, 30)
    got_rows = sorted((r["u"], r["session_start"], r["session_end"], r["hits"], r["starts"],
                       r["watch"]) for r in got.collect())
    want = []
    for u, start, end, hits, s, w in _sessions_brute_force(events):
        want.append((u, start, end, hits, s, w))
    assert got_rows == sorted(want)


def _sessions_brute_force(events):
    gap = dt.timedelta(minutes=30)
    rows = []
    for u in sorted({e[0] for e in events}):
        evs = sorted(e for e in events if e[0] == u)
        groups, cur = [], [evs[0]]
        for prev, e in zip(evs, evs[1:]):
            if e[1] - prev[1] > gap:
                groups.append(cur)
                cur = []
            cur.append(e)
        groups.append(cur)
        for g in groups:
            s = [e[2] for e in g if e[2] is not None]
            w = [e[3] for e in g if e[3] is not None]
            rows.append((u, g[0][1], g[-1][1], len(g), sum(s) if s else None,
                         sum(w) if w else None))
    return rows


def test_top_k_breaks_ties_by_name(spark):
    rows = [(1, f"t{i:02d}", 10 if i < 12 else i) for i in range(20)] + [(2, "only", 0)]
    df = spark.createDataFrame(rows, "g int, title string, streams long")
    got = top_k_per_group(df, "g", [F.desc("streams"), F.asc("title")], 10, buckets=4,
                          spread_col="title")
    got = sorted((r["g"], r["rank"], r["title"]) for r in got.collect())
    assert [t for g, _, t in got if g == 1] == [f"t{i:02d}" for i in (19, 18, 17, 16, 15, 14, 13,
                                                                       12, 0, 1)]
    assert [t for g, _, t in got if g == 2] == ["only"]


def test_holt_smoothing_matches_recursion(spark):
    xs = [5, 7, 0, 9, 12, 3]
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(xs))]
    df = spark.createDataFrame([("site", d, x) for d, x in zip(days, xs)],
                               "feed string, day_dt date, streams long")
    got = sorted((r["day_dt"], r["level"], r["trend"]) for r in
                 holt_smoothing(df, "feed", "day_dt", "streams").collect())
    level, trend = [float(xs[0])], [0.0]
    for x in xs[1:]:
        lv = 0.3 * x + 0.7 * (level[-1] + trend[-1])
        trend.append(0.1 * (lv - level[-1]) + 0.9 * trend[-1])
        level.append(lv)
    for (_, lv, tr), el, et in zip(got, level, trend):
        assert lv == pytest.approx(el) and tr == pytest.approx(et)


def test_anomaly_flags_use_median_and_mad_of_same_weekday(spark):
    start = dt.date(2024, 1, 1)
    vals = {start + dt.timedelta(days=7 * i): v for i, v in enumerate([10, 12, 11, 13, 50, 12])}
    df = spark.createDataFrame([("site", d, v) for d, v in vals.items()],
                               "feed string, day_dt date, streams long")
    got = {r["day_dt"]: r for r in anomaly_flags(df).collect()}
    d4 = start + dt.timedelta(days=28)     # history 10, 12, 11, 13 -> median 11.5, MAD 1.0
    assert got[d4]["baseline"] == 11.5 and got[d4]["mad"] == 1.0 and got[d4]["flagged"]
    d5 = start + dt.timedelta(days=35)     # history 10, 12, 11, 13, 50 -> median 12, MAD 1
    assert got[d5]["baseline"] == 12.0 and got[d5]["mad"] == 1.0 and not got[d5]["flagged"]
    assert got[start]["baseline"] is None and not got[start]["flagged"]


def test_catalog_changes_stitch_across_month_slices(spark):
    from kpiflow.plans.hits import catalog_changes
    from kpiflow.sources.tables import VIDEO_CATALOG
    ts = [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 20), dt.datetime(2024, 3, 2),
          dt.datetime(2024, 7, 9)]
    # Made-up catalog versions of one key across three months, plus a single-record key.
    rows = [("v1", "A", "s", None, None, None, 100, None, ts[0]),
            ("v1", "A", "s", None, None, None, 120, None, ts[1]),
            ("v1", "B", "s", None, None, None, 120, None, ts[2]),
            ("v1", "B", None, None, None, None, 120, None, ts[3]),
            ("v2", "C", "s", None, None, None, 5, None, ts[0]),
            (None, "D", "s", None, None, None, 5, None, ts[0])]
    got = sorted((r["prev_updated_ts"], r["updated_ts"], r["changed_columns"]) for r in
                 catalog_changes(spark.createDataFrame(rows, VIDEO_CATALOG)).collect())
    assert got == [(ts[0], ts[1], "length_sec"), (ts[1], ts[2], "video_title"),
                   (ts[2], ts[3], "series_nm")]
