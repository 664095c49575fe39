import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpiflow.functions.dates import local_date, local_hour, month_id_minus, utc_midnight
from kpiflow.functions.text import iso_date_or_null, month_label_id, typed_count
from kpiflow.operators.exclusions import DEFAULT_EXCLUSIONS
from kpiflow.plans.calendar import month_windows_between


def test_new_york_date_follows_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = [("2024-01-01 04:59:59", "2023-12-31"), ("2024-01-01 05:00:00", "2024-01-01"),
                ("2024-07-01 03:59:59", "2024-06-30"), ("2024-07-01 04:00:00", "2024-07-01")]
        epochs = [(int(dt.datetime.fromisoformat(u).replace(tzinfo=dt.timezone.utc).timestamp()), d)
                  for u, d in rows]
        df = spark.createDataFrame(epochs, "u long, d string") \
            .withColumn("ts", F.timestamp_seconds("u"))
        out = df.select("d", local_date("ts").cast("string").alias("got"),
                        local_hour("ts").alias("h")).collect()
        assert [r["got"] for r in out] == [r["d"] for r in out]
        assert [r["h"] for r in out] == [23, 0, 23, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_midnight_is_session_independent(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        v = spark.range(1).select(F.unix_seconds(utc_midnight(F.lit(dt.date(2024, 3, 10)), 2))
                                  .alias("s")).first()["s"]
        assert v == int(dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_id_minus_examples(spark):
    cases = [(202403, 1, 202402), (202403, 3, 202312), (202403, 4, 202311), (202403, 15, 202212),
             (202412, 0, 202412), (202412, -1, 202501)]
    df = spark.createDataFrame(cases, "m int, n int, want int")
    got = df.select("want", month_id_minus("m", F.col("n")).alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got)


@settings(max_examples=25, deadline=None)
@given(st.integers(190001, 209912).filter(lambda m: 1 <= m % 100 <= 12),
       st.integers(-40, 40), st.integers(-40, 40))
def test_month_id_subtraction_composes(spark, m, a, b):
    r = spark.range(1).select(month_id_minus(month_id_minus(F.lit(m), a), b).alias("x"),
                              month_id_minus(F.lit(m), a + b).alias("y")).first()
    assert r["x"] == r["y"]


@settings(max_examples=15, deadline=None)
@given(st.dates(dt.date(2020, 1, 1), dt.date(2026, 12, 31)), st.integers(0, 500))
def test_month_windows_tile_the_range(spark, start, length):
    end = start + dt.timedelta(days=length)
    w = sorted((r["window_start"], r["window_end"], r["month_id"])
               for r in month_windows_between(spark, start, end).collect())
    assert w[0][0] == start and w[-1][1] == end
    for (s1, e1, _), (s2, _, _) in zip(w, w[1:]):
        assert s2 == e1 + dt.timedelta(days=1)
    assert all(m == s.year * 100 + s.month and s <= e for s, e, m in w)


def test_month_windows_empty_when_start_after_end(spark):
    assert month_windows_between(spark, "2024-03-20", "2024-03-01").count() == 0


def test_exclusions_keep_nulls_and_honour_like_wildcards(spark):
    rows = [  # (partner, suite, brand, kept)
        (None, None, None, True), ("-", "us_main", "main_site", False),
        ("portalone|syn", None, None, False), ("PORTALONE|syn", None, None, True),
        (None, "intl_suite_ca", None, False), (None, "intl_suite_CA", None, True),
        (None, None, "citynews_site_us", False), (None, None, "allsports_site_eu", False),
        (None, None, "citynewsXsiteYz", False), (None, None, "CITYNEWS_site_us", True),
        (None, None, "my_citynews_site_us", True), (None, None, "citynews_site", True),
    ]
    df = spark.createDataFrame(rows, "partner_cd string, report_suite string, brand_nm string, "
                                     "kept boolean")
    got = df.select("kept", DEFAULT_EXCLUSIONS.keep().alias("got")).collect()
    assert [r["got"] for r in got] == [r["kept"] for r in got]


def test_sheet_text_parsers(spark):
    rows = [(" 2024-07-22", "2024-7", "1,234,567"), ("2023/06/11", "2024-13", "TBD"),
            ("2023-02-30", " 2025-02 ", ""), ("2024-02-29", "24-02", " 12 ")]
    df = spark.createDataFrame(rows, "d string, m string, g string")
    got = df.select(iso_date_or_null("d").cast("string").alias("d"), month_label_id("m").alias("m"),
                    typed_count("g").alias("g")).collect()
    assert [tuple(r) for r in got] == [("2024-07-22", 202407, 1234567), (None, None, None),
                                       (None, 202502, None), ("2024-02-29", None, 12)]


def test_next_month_window(spark):
    from kpiflow.plans.calendar import next_month_window
    cases = [("2024-01-01", "2024-12-31", "2024-02-01", "2024-02-29"),
             ("2023-12-15", "2024-01-10", "2024-01-01", "2024-01-10"),
             ("2024-03-01", "2024-03-20", None, None)]
    df = spark.createDataFrame(cases, "c string, l string, s string, e string") \
        .withColumns({"c": F.col("c").cast("date"), "l": F.col("l").cast("date")})
    start, end = next_month_window("c", "l")
    got = df.select(start.cast("string").alias("s"), end.cast("string").alias("e"), "s", "e") \
        .collect()
    assert [(r[0], r[1]) for r in got] == [(r[2], r[3]) for r in got]


def test_snapshot_in_force_is_inclusive(spark):
    from kpiflow.plans.network import snapshot_in_force
    arch = spark.createDataFrame(
        [(" 2024-01-01", "p", "N", "owned", "US", None), ("2024-02-01", "p", "M", "owned", "US", None),
         ("2024/01/15", "p", "X", "owned", "US", None)],
        "effective_date string, partner_key string, network_nm string, partner_type string, "
        "territory_cd string, rev_share_pct double")
    pick = {d: snapshot_in_force(arch, d).first()[0] for d in ("2024-01-31", "2024-02-01",
                                                               "2023-12-31")}
    assert pick == {"2024-01-31": dt.date(2024, 1, 1), "2024-02-01": dt.date(2024, 2, 1),
                    "2023-12-31": None}


def test_rule_sheet_csv_round_trip(spark, tmp_path):
    from kpiflow.sources.sinks import write_csv_report
    from kpiflow.sources.tables import FILTER_RULES, read_rule_sheet_csv
    rows = [("w", 1, "region", 'CASE WHEN a = \'x, y\' THEN "q"\nELSE \'z\' END', None),
            ("w", 2, "", "", "blank row")]
    df = spark.createDataFrame(rows, FILTER_RULES)
    write_csv_report(df, str(tmp_path / "sheet"))
    assert sorted(map(tuple, read_rule_sheet_csv(spark, str(tmp_path / "sheet")).collect()),
                  key=lambda r: r[1]) == rows
