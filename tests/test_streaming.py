"""Streaming jobs give the batch results, also when the stream is cut into
several files, arrives out of order and the job is stopped and restarted."""

import datetime as dt
import os
import tempfile

import pytest
from table_compare import data_root, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.plans import daily, hits, network, reports
from kpiflow.sources.tables import Tables
from kpiflow.streaming import jobs
from kpiflow.streaming.sums import SumStore


@pytest.fixture(scope="module")
def split_stream(spark):
    """The sf0.001 hits cut by arrival into four files, exposed to the stream in steps."""
    src = f"{data_root()}/sf0.001"
    folder = tempfile.mkdtemp(prefix="kpiflow-stream-")
    h = Tables(spark, src).hits()
    ordered = h.withColumn("_q", F.ntile(4).over(Window.orderBy("received_ts", "hit_id")))
    paths = []
    for q in range(1, 5):
        path = os.path.join(folder, f"part{q}")
        ordered.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(path)
        paths.append(path)
    return src, folder, paths


def _stage(folder, paths, upto):
    """Expose the first ``upto`` files to the stream folder as links."""
    live = os.path.join(folder, "live")
    os.makedirs(live, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                link = os.path.join(live, f"{i}-{f}")
                if not os.path.exists(link):
                    os.symlink(os.path.join(p, f), link)
    return live


def test_daily_kpi_upsert_survives_restart(spark, split_stream):
    src, folder, paths = split_stream
    work = tempfile.mkdtemp(prefix="kpiflow-upsert-")
    t = Tables(spark, src)
    jobs.run_daily_kpi_upsert(t, _stage(folder, paths, 2), work, max_files=1)
    got = jobs.run_daily_kpi_upsert(t, _stage(folder, paths, 4), work, max_files=1)
    assert spark_rows(got) == spark_rows(daily.daily_video_kpi(spark, src))


def test_sessions_and_dedup_survive_restart(spark, split_stream):
    src, folder, paths = split_stream
    work = tempfile.mkdtemp(prefix="kpiflow-sess-")
    jobs.run_viewing_sessions_stream(spark, _stage(folder, paths, 1), work, max_files=1,
                                     buckets=4)
    got = jobs.run_viewing_sessions_stream(spark, _stage(folder, paths, 4), work, max_files=1,
                                           buckets=4)
    assert spark_rows(got) == spark_rows(hits.viewing_sessions(spark, src))
    work2 = tempfile.mkdtemp(prefix="kpiflow-dedup-")
    jobs.run_dedup_stream(spark, _stage(folder, paths, 3), work2, max_files=1)
    first = jobs.run_dedup_stream(spark, _stage(folder, paths, 4), work2, max_files=1)
    batch = hits.dedup_hits(spark, src).select(*jobs.DEDUP_COLUMNS)
    assert first.count() == first.select("hit_id").distinct().count()
    assert spark_rows(first.select("hit_id", "received_ts")) == \
        spark_rows(batch.select("hit_id", "received_ts"))


def test_mtd_and_hourly_streams_equal_batch(spark, split_stream):
    src, folder, paths = split_stream
    live = _stage(folder, paths, 4)
    work = tempfile.mkdtemp(prefix="kpiflow-mtd-")
    got = jobs.run_mtd_by_title_stream(Tables(spark, src), live, work, max_files=2)
    assert spark_rows(got) == spark_rows(reports.mtd_by_title_daily(spark, src))
    hourly = jobs.run_hourly_starts(spark, live, tempfile.mkdtemp(prefix="kpiflow-hour-"),
                                    max_files=2)
    h = Tables(spark, src).hits()
    want = h.groupBy("feed", F.window("hit_ts", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("hits"), F.sum("media_start_cnt").alias("starts"),
        F.countDistinct("registration_id").alias("viewers"))
    assert spark_rows(hourly) == spark_rows(want)


def test_closed_sessions_are_emitted_once(spark, split_stream):
    src, folder, paths = split_stream
    work = tempfile.mkdtemp(prefix="kpiflow-closed-")
    live = _stage(folder, paths, 4)
    got = jobs.run_viewing_sessions_stream(spark, live, work, max_files=1, buckets=4,
                                           lateness_days=3)
    closed = spark.read.parquet(os.path.join(work, "closed_sessions"))
    keys = closed.select("registration_id", "session_start")
    assert keys.count() == keys.distinct().count() > 0
    final = {(r[0], r[1]): tuple(r) for r in got.collect()}
    for r in closed.select(*got.columns).collect():
        assert final[(r[0], r[1])] == tuple(r)


def test_redelivery_after_ten_days_is_dropped_and_folders_stream_by_uri(spark, split_stream):
    src, _, _ = split_stream
    folder = os.path.join(tempfile.mkdtemp(prefix="kpiflow-late-"), "video_hits.parquet")
    one = Tables(spark, src).hits().limit(1)
    again = one.withColumn("received_ts", F.col("received_ts") + F.expr("INTERVAL 10 DAYS"))
    for part in (one, again):
        part.coalesce(1).write.mode("append").parquet(folder)
    got = jobs.run_dedup_stream(spark, f"file://{folder}", tempfile.mkdtemp(prefix="kpiflow-once-"), max_files=1)
    assert got.count() == 1


def test_partner_networks_survive_restart_and_batches_in_any_order(spark, split_stream):
    src, folder, paths = split_stream
    want = spark_rows(network.daily_partner_network_kpi(spark, src))
    work = tempfile.mkdtemp(prefix="kpiflow-partners-")
    t = Tables(spark, src)
    live = _stage(os.path.join(folder, "backwards"), paths[::-1], 2)
    jobs.run_partner_network_stream(t, live, work, max_files=1)
    got = jobs.run_partner_network_stream(t, _stage(os.path.join(folder, "backwards"), paths[::-1], 4), work, max_files=1)
    assert spark_rows(got) == want


def test_sums_by_day_and_batch(spark):
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    store = SumStore(os.path.join(tempfile.mkdtemp(prefix="kpiflow-sums-"), "sums"), "day_dt",
                     (T.StructField("k", T.StringType()),), (T.StructField("n", T.LongType()),), most_partials=3)
    assert store.totals(spark, [day]) is None
    want = {}
    for batch in range(12):
        rows = [(day, None, 1), (day, "a", None), (day if batch % 2 else other, "b", batch)]
        for d, k, n in rows:
            want[d, k] = (want.get((d, k)) or 0) + n if n is not None else want.get((d, k))
        frame = spark.createDataFrame(rows, "day_dt date, k string, n long")
        changed = {d for d, _, _ in rows}
        for _ in range(1 + (batch in (3, 4, 7))):  # a batch that is run again after a stop counts once
            assert set(store.add(frame, batch)) == changed
        got = {(r["day_dt"], r["k"]): r["n"] for r in store.totals(spark, [day, other, dt.date(2020, 1, 1)]).collect()}
        assert got == want
    assert store.totals(spark, [other]).count() == 1
    current = store._current(store._read(spark, [day]))
    assert current.select("batch_id").distinct().count() <= 3
