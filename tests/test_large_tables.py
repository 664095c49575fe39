"""Plans that keep memory and shuffles small on large tables, over a few made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiflow.operators import joins
from kpiflow.operators.dedup import first_by_time
from kpiflow.plans import hits as hit_plans
from kpiflow.sources.sinks import overwrite_partitions
from kpiflow.sources.tables import VIDEO_CATALOG, VIDEO_HITS

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def _rows(schema, *rows):
    return [tuple(row.get(name) for name in schema.fieldNames()) for row in rows]


def _hit(hit_id, **other):
    return {"hit_id": hit_id, "day_dt": NOON.date(), "hit_ts": NOON, "received_ts": NOON, "feed": "site",
            "media_start_cnt": 1} | other


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    later = NOON + dt.timedelta(microseconds=1)
    hits = [_hit(1, video_guid="a"), _hit(1, video_guid="a"), _hit(1, video_guid="a", received_ts=later),
            _hit(2, video_guid="x", brand_nm="b"), _hit(2, video_guid="x", report_suite="b"), _hit(3)]
    catalog = [{"video_guid": "a", "video_title": "A", "updated_ts": NOON}, {"video_title": "none", "updated_ts": NOON}]
    spark.createDataFrame(_rows(VIDEO_HITS, *hits), VIDEO_HITS).write.parquet(f"{folder}/video_hits.parquet")
    spark.createDataFrame(_rows(VIDEO_CATALOG, *catalog), VIDEO_CATALOG).write.parquet(f"{folder}/video_catalog.parquet")
    return folder


def test_large_catalog_is_hashed_and_hits_are_not_sorted(spark, source, monkeypatch):
    small = hit_plans.enrich_hits_with_catalog(spark, source)
    monkeypatch.setattr(joins, "LARGE_CATALOG", 1)
    large = hit_plans.enrich_hits_with_catalog(spark, source)
    assert "ShuffledHashJoin" in _plan(large) and "Sort " not in _plan(large)
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))


def test_unknown_videos_are_summed_before_the_catalog_is_asked(spark, source):
    found = hit_plans.unmatched_videos(spark, source)
    assert [(r["video_guid"], r["hits"], r["starts"]) for r in found.collect()] == [("x", 2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("sum(media_start_cnt")


def test_redeliveries_are_counted_without_shuffling_whole_hits(spark, source):
    report = hit_plans.duplicate_hit_report(spark, source)
    assert [tuple(r)[2:] for r in report.collect()] == [(6, 3, 3, 1)]
    assert not [line for line in _plan(report).splitlines() if "Exchange" in line and "played_title" in line]


def test_first_rows_are_chosen_after_the_shuffle_only(spark):
    rows = spark.range(20).select((F.col("id") % 5).alias("key"), "id", F.lit("x").alias("other"))
    first = first_by_time(rows, "key", "id")
    plan = _plan(first)
    assert plan.index("partial_min") < plan.index("Exchange")
    assert sorted(map(tuple, first.collect())) == [(i, i, "x") for i in range(5)]


def test_writing_one_partition_needs_no_shuffle(spark, tmp_path):
    rows = spark.range(0, 30, 1, 3).withColumn("batch", F.lit(7))
    overwrite_partitions(rows, str(tmp_path / "t"), ["batch"], rebalance=False)
    assert len(list((tmp_path / "t" / "batch=7").glob("*.parquet"))) == 3
    assert spark.read.parquet(str(tmp_path / "t")).count() == 30
