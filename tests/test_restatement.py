"""Restating stored reports after late hits: definitions, untouched days, repeated and stopped runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from table_compare import data_root, spark_rows

from kpiflow.plans import loads, reports, restatement
from kpiflow.plans.loads import FEED_KPI_SCHEMA, FULL_EPISODE_SCHEMA
from kpiflow.sources.tables import Tables

SINCE = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)


class Recent(Tables):
    """Tables with the last weeks of hits, so that loads write few day folders."""

    def hits(self):
        return super().hits().where("day_dt >= DATE'2024-11-25'")


class Arrived(Recent):
    """Tables whose hits stop at an arrival time, as the source looked earlier."""

    def __init__(self, spark, source_dir, before):
        super().__init__(spark, source_dir)
        self.before = before

    def hits(self):
        return super().hits().where(F.col("received_ts") < F.lit(self.before))


def _stored(spark, folders):
    return {"daily_kpi": spark.read.schema(FEED_KPI_SCHEMA).parquet(folders["daily_kpi"]).select(*FEED_KPI_SCHEMA.names),
            "full_episode": spark.read.schema(FULL_EPISODE_SCHEMA).parquet(folders["full_episode"]).select(*FULL_EPISODE_SCHEMA.names),
            "mtd_title": spark.read.schema(reports.MTD_SCHEMA).parquet(folders["mtd_title"]).select(*reports.MTD_SCHEMA.names)}


def _rows(spark, folders):
    return {name: spark_rows(table) for name, table in _stored(spark, folders).items()}


def _load(spark, tables):
    """The three tables, loaded by their own jobs from what has arrived."""
    work = tempfile.mkdtemp(prefix="kpiflow-restated-")
    folders = {name: os.path.join(work, name) for name in ("daily_kpi", "full_episode", "mtd_title")}
    loads.load_daily_kpi_by_feed(tables, folders["daily_kpi"])
    loads.load_full_episode(tables, folders["full_episode"])
    reports.update_mtd_by_title(tables, folders["mtd_title"])
    return folders, os.path.join(work, "state")


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def source(spark):
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="module")
def complete(spark, source):
    folders, _ = _load(spark, Recent(spark, source))
    return _rows(spark, folders)


def test_late_days_are_replaced_and_others_left_alone(spark, source, complete):
    folders, state = _load(spark, Arrived(spark, source, SINCE))
    before = {name: table.groupBy(*key, "day_dt").agg(F.sum(streams)).collect() for (name, table), key, streams in
              zip(_stored(spark, folders).items(), (["feed"], ["feed"], ["scope"]), ("streams", "streams", "day_streams"))}
    old = _files(folders["daily_kpi"])
    report = restatement.restate_late_days(Recent(spark, source), folders, state, SINCE).collect()
    assert _rows(spark, folders) == complete

    hits = Recent(spark, source).hits().where(F.col("received_ts") >= F.lit(SINCE))
    days = {(r["feed"], r["day_dt"]) for r in hits.select("feed", "day_dt").distinct().collect()}
    want = {(t, *d) for t in ("daily_kpi", "full_episode", "mtd_title") for d in days} | {("mtd_title", "all", d) for _, d in days}
    assert {(r["table_nm"], r["feed"], r["day_dt"]) for r in report} == want and len(report) == len(want)
    sums = {(name, r[0], r[1]): r[2] for name, rows in before.items() for r in rows}
    assert all(r["streams_before"] == sums.get((r["table_nm"], r["feed"], r["day_dt"])) for r in report)

    kept = {path: at for path, at in _files(folders["daily_kpi"]).items() if path in old}
    assert kept == {p: at for p, at in old.items()
                    if not any(f"feed={f}/day_dt={d}" in p for f, d in days)}

    again = restatement.restate_late_days(Recent(spark, source), folders, state)
    assert again.where("NOT streams_before <=> streams_after").isEmpty()
    assert _rows(spark, folders) == complete


@pytest.mark.parametrize("stop_at", ["full_episode", "mtd_title", "log"])
def test_stopped_run_is_finished_by_the_next(spark, source, complete, monkeypatch, stop_at):
    folders, state = _load(spark, Arrived(spark, source, SINCE))
    replace = restatement._replace_from_stage

    def stopping(where, kind, folder, days):
        if kind.name == stop_at:
            raise RuntimeError("stopped")
        replace(where, kind, folder, days)

    def silent(self, run_id, event, upto):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(*((restatement._State, "log", silent) if stop_at == "log" else (restatement, "_replace_from_stage", stopping)))
        with pytest.raises(RuntimeError):
            restatement.restate_late_days(Recent(spark, source), folders, state, SINCE)
    report = restatement.restate_late_days(Recent(spark, source), folders, state, SINCE)
    assert _rows(spark, folders) == complete
    assert report.count() == report.select("table_nm", "feed", "day_dt").distinct().count() > 30


def test_day_without_rows_is_emptied(spark, source):
    """A day whose hits all count as unwanted by now loses its rows."""
    folders, state = _load(spark, Recent(spark, source))
    day = Recent(spark, source).hits().where("feed = 'ott'").agg(F.max("day_dt")).first()[0]

    class Unwanted(Recent):
        def hits(self):
            return super().hits().withColumn("partner_cd", F.when((F.col("feed") == "ott") & (F.col("day_dt") == F.lit(day)), "-")
                                             .otherwise(F.col("partner_cd")))

    restatement.restate_late_days(Unwanted(spark, source), folders, state, dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc))
    for name, table in _stored(spark, folders).items():
        assert table.where((F.col("scope" if name == "mtd_title" else "feed") == "ott") & (F.col("day_dt") == F.lit(day))).isEmpty()


def test_title_table_recovers_from_a_stopped_first_run(spark, source, complete):
    folders, _ = _load(spark, Arrived(spark, source, dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)))
    target = os.path.join(tempfile.mkdtemp(prefix="kpiflow-stopped-"), "titles")
    december = Recent(spark, source)
    reports.load_mtd_by_title(december, target, "2024-12-01")  # all that a stopped first run had written
    loads.write_log(spark, target, "stopped", "start", {"": None})
    reports.update_mtd_by_title(december, target)
    assert spark_rows(_stored(spark, {**folders, "mtd_title": target})["mtd_title"]) == complete["mtd_title"]
