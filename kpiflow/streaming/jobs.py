"""Structured Streaming versions of the KPI jobs.

Each job reads the hit stream, keeps its progress in a checkpoint folder
and updates partitioned parquet tables from ``foreachBatch``. Nothing is
dropped for lateness: sums are stored by day and batch (see
:mod:`kpiflow.streaming.sums`), and a late hit updates the day it belongs to.
Every ``run_*`` function processes what is available and returns the
output table; the ``(spark, source_dir)`` functions run one job over a
folder's ``video_hits`` into a fresh work folder.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions.dates import utc_midnight
from kpiflow.operators.dedup import first_by_time
from kpiflow.operators.measures import DAILY_KEYS, RULE_KEYS, minutes, string_keys
from kpiflow.operators.sessions import stitch_fragments
from kpiflow.plans.loads import DAILY_KPI_SCHEMA
from kpiflow.plans.network import name_daily_partners
from kpiflow.plans.pipeline import (FEED_SCOPES, TITLE_SCOPES, WAREHOUSE_SCOPE, load_rule_sheets,
                                    rule_rows)
from kpiflow.plans.reports import MTD_SCHEMA, mtd_table_rows
from kpiflow.session import checkpoint_root, new_work_dir
from kpiflow.sources.sinks import overwrite_partitions, read_partitioned, read_table_or_none
from kpiflow.sources.tables import VIDEO_HITS, Tables, table_path
from kpiflow.streaming.source import hit_stream, run_to_completion, stream_folder_of, utc_day
from kpiflow.streaming.sums import SumStore

VIDEO_FIELDS = {f.name: f for f in VIDEO_HITS.fields}


def _stream(spark: SparkSession, hits_path: str, max_files: int | None = None) -> DataFrame:
    folder, pattern = stream_folder_of(spark, hits_path)
    return hit_stream(spark, folder, pattern, max_files)


def _keep_sums(spark: SparkSession, hits_path: str, checkpoint: str, store: SumStore, partials, publish,
               max_files: int | None) -> None:
    """Add every batch's partial sums to the store and publish the days that it changes.

    ``partials`` makes the store's rows from a batch of hits; ``publish`` replaces the target's
    partitions of some days. Both give the same result if a batch is replayed.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        days = store.add(partials(batch), batch_id)
        if days:
            publish(days)

    checkpoint_root(spark)
    run_to_completion(_stream(spark, hits_path, max_files), step, checkpoint, "append")


def _fields(schema: T.StructType, *names: str) -> tuple[T.StructField, ...]:
    return tuple(schema[n] for n in names)


def _sum_fields(longs: tuple[str, ...], doubles: tuple[str, ...] = ()) -> tuple[T.StructField, ...]:
    return tuple(T.StructField(n, T.LongType()) for n in longs) + tuple(T.StructField(n, T.DoubleType()) for n in doubles)


# ---------------------------------------------------------------- daily KPI upsert

def run_daily_kpi_upsert(tables: Tables, hits_path: str, work_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Keep the daily KPI table current from the hit stream.

    Every batch adds its sums by day and the 16 keys to the store, and the
    days it has hits for are replaced in the table.
    """
    spark = tables.spark
    target = os.path.join(work_dir, "daily_kpi")
    store = SumStore(os.path.join(work_dir, "daily_kpi_sums"), "day_dt", _fields(DAILY_KPI_SCHEMA, *RULE_KEYS),
                     _sum_fields(("streams",), ("watch_sec", "total_sec", "available_sec")))
    sheets = load_rule_sheets(tables, WAREHOUSE_SCOPE)

    def partials(batch: DataFrame) -> DataFrame:
        rows = string_keys(rule_rows(tables, WAREHOUSE_SCOPE, hits=batch, sheets=sheets), RULE_KEYS)
        start = F.col("media_start_cnt")
        return rows.select(*DAILY_KEYS, start.alias("streams"), "watch_sec", "total_sec",
                           F.when(start > 0, F.col("length_sec")).otherwise(F.lit(0)).alias("available_sec"))

    def publish(days: list[_dt.date]) -> None:
        sums = store.totals(spark, days)
        overwrite_partitions(sums.select(*DAILY_KEYS, "streams", *(
            minutes(F.col(f"{m}_sec")).alias(f"{m}_min") for m in ("watch", "total", "available"))), target, ["day_dt"])

    _keep_sums(spark, hits_path, os.path.join(work_dir, "_checkpoint_daily_kpi"), store, partials, publish, max_files)
    return read_partitioned(spark, target, DAILY_KPI_SCHEMA)


def stream_daily_kpi_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPI table built by the streaming upsert job over all hits."""
    return run_daily_kpi_upsert(Tables(spark, source_dir), table_path(source_dir, "video_hits"),
                                new_work_dir(spark, "stream_daily_kpi"))


# ---------------------------------------------------------------- partners by network snapshot

PARTNER_SCHEMA = T.StructType([
    T.StructField("day_dt", T.DateType()), T.StructField("partner", T.StringType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("network_nm", T.StringType()),
    T.StructField("partner_type", T.StringType()), T.StructField("streams", T.LongType()),
    T.StructField("watch_min", T.DoubleType()),
])


def run_partner_network_stream(tables: Tables, hits_path: str, work_dir: str,
                               max_files: int | None = None) -> DataFrame:
    """Daily streams per partner, named by the network snapshot of the day, kept current from the stream.

    Names are looked up when a day is written, so a day keeps the names of the
    archive as it was at the day's latest hit.
    """
    spark = tables.spark
    target = os.path.join(work_dir, "partner_network")
    store = SumStore(os.path.join(work_dir, "partner_sums"), "day_dt", _fields(PARTNER_SCHEMA, "partner"),
                     _sum_fields(("streams",), ("watch_sec",)))
    sheets = load_rule_sheets(tables, FEED_SCOPES)

    def partials(batch: DataFrame) -> DataFrame:
        rows = rule_rows(tables, FEED_SCOPES, hits=batch, sheets=sheets)
        return rows.select("day_dt", F.col("partner").cast("string").alias("partner"),
                           F.col("media_start_cnt").alias("streams"), "watch_sec")

    def publish(days: list[_dt.date]) -> None:
        sums = store.totals(spark, days).withColumn("watch_min", minutes(F.col("watch_sec"))).drop("watch_sec")
        overwrite_partitions(name_daily_partners(sums, tables.archive()), target, ["day_dt"])

    _keep_sums(spark, hits_path, os.path.join(work_dir, "_checkpoint_partners"), store, partials, publish, max_files)
    return read_partitioned(spark, target, PARTNER_SCHEMA)


def stream_partner_network_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily partner streams with network names, maintained by the streaming job over all hits."""
    return run_partner_network_stream(Tables(spark, source_dir), table_path(source_dir, "video_hits"),
                                      new_work_dir(spark, "stream_partners"))


# ---------------------------------------------------------------- first-arrival dedup

DEDUP_COLUMNS = ("hit_id", "day_dt", "hit_ts", "received_ts", "feed", "video_guid",
                 "registration_id", "media_start_cnt", "duration_sec")


def _seen_store_schema(columns) -> T.StructType:
    fields = [VIDEO_FIELDS[c] for c in columns]
    return T.StructType(fields + [T.StructField("arrival_day", T.DateType()),
                                  T.StructField("batch_id", T.LongType())])


def _first_arrivals(batch: DataFrame, store: str, batch_id: int, columns) -> DataFrame:
    """Rows of the batch whose hit id has not passed before, one per hit id.

    The lookup reads the hit ids of all earlier batches, however long ago they
    arrived; a replayed batch ignores its own earlier output.
    """
    spark = batch.sparkSession
    first = first_by_time(batch.select(*columns), "hit_id", "received_ts") \
        .withColumn("arrival_day", utc_day("received_ts"))
    schema = _seen_store_schema(columns)
    existing = read_table_or_none(spark, store, schema)
    if existing is not None:
        seen = existing.where(F.col("batch_id") < F.lit(batch_id)).select("hit_id")
        first = first.join(seen, "hit_id", "left_anti")
    return first.withColumn("batch_id", F.lit(batch_id).cast("long"))


def run_dedup_stream(spark: SparkSession, hits_path: str, work_dir: str,
                     max_files: int | None = None) -> DataFrame:
    """Pass each hit id once, at its first arrival; later redeliveries are dropped."""
    out = os.path.join(work_dir, "first_arrivals")

    def step(batch: DataFrame, batch_id: int) -> None:
        passed = _first_arrivals(batch, out, batch_id, DEDUP_COLUMNS)
        overwrite_partitions(passed, out, ["arrival_day", "batch_id"])

    run_to_completion(_stream(spark, hits_path, max_files), step,
                      os.path.join(work_dir, "_checkpoint_dedup"), "append")
    return read_partitioned(spark, out, _seen_store_schema(DEDUP_COLUMNS)).select(*DEDUP_COLUMNS)


def stream_dedup_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """First arrivals of every hit id from the hit stream."""
    return run_dedup_stream(spark, table_path(source_dir, "video_hits"),
                            new_work_dir(spark, "stream_dedup"))


# ---------------------------------------------------------------- late-hit quarantine

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("hit_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("day_dt", T.DateType()), T.StructField("hit_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()), T.StructField("delay_hours", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])


def run_late_hit_split(spark: SparkSession, hits_path: str, work_dir: str,
                       max_hours: float = 24.0, max_files: int | None = None) -> DataFrame:
    """Send hits that arrive more than ``max_hours`` after they happened to a
    quarantine table; the others pass on unchanged to the normal output."""
    quarantine = os.path.join(work_dir, "late_hits")
    passed = os.path.join(work_dir, "on_time_hits")
    delay_us = F.unix_micros("received_ts") - F.unix_micros("hit_ts")
    late = delay_us > F.lit(int(max_hours * 3_600_000_000))

    def step(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice: keeping or shuffling all its hits would cost more than its files.
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(
            tagged.where(late).select("hit_id", "feed", "day_dt", "hit_ts", "received_ts",
                                      (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours"),
                                      "batch_id"), quarantine, ["batch_id"])
        overwrite_partitions(tagged.where(~late | late.isNull()), passed, ["batch_id"], rebalance=False)

    run_to_completion(_stream(spark, hits_path, max_files), step,
                      os.path.join(work_dir, "_checkpoint_late"), "append")
    return read_partitioned(spark, quarantine, QUARANTINE_SCHEMA).drop("batch_id")


def stream_late_hits_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late hits of the stream, as collected in the quarantine table."""
    return run_late_hit_split(spark, table_path(source_dir, "video_hits"),
                              new_work_dir(spark, "stream_late"))


# ---------------------------------------------------------------- month-to-date titles

def run_mtd_by_title_stream(tables: Tables, hits_path: str, work_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Month-to-date title totals for the three scopes, kept current from the stream.

    A hit changes its own day and the month-to-date values of later days, so
    each month with new hits is written again from its stored day sums.
    """
    spark = tables.spark
    target = os.path.join(work_dir, "mtd_by_title")
    store = SumStore(os.path.join(work_dir, "title_sums"), "day_dt", _fields(MTD_SCHEMA, "scope", "title"),
                     _sum_fields(("streams",), ("watch_sec",)))
    sheets = load_rule_sheets(tables, TITLE_SCOPES)

    def partials(batch: DataFrame) -> DataFrame:
        rows = rule_rows(tables, TITLE_SCOPES, hits=batch, sheets=sheets)
        kept = rows.where(F.coalesce(F.col("discard") != F.lit("Y"), F.lit(True)))
        return kept.select("scope", F.col("video_title").alias("title"), "day_dt",
                           F.col("media_start_cnt").alias("streams"), "watch_sec")

    def publish(days: list[_dt.date]) -> None:
        months = {d.replace(day=1) for d in days}
        whole = [first + _dt.timedelta(days=i) for first in months for i in range(31)
                 if (first + _dt.timedelta(days=i)).month == first.month]
        daily = store.totals(spark, whole).select("scope", "title", "day_dt", F.col("streams").alias("day_streams"),
                                                  minutes(F.col("watch_sec")).alias("day_watch_min"))
        overwrite_partitions(mtd_table_rows(daily), target, ["month_id"])

    _keep_sums(spark, hits_path, os.path.join(work_dir, "_checkpoint_mtd"), store, partials, publish, max_files)
    return read_partitioned(spark, target, MTD_SCHEMA).drop("month_id")


def stream_mtd_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-date title table maintained by the streaming job."""
    return run_mtd_by_title_stream(Tables(spark, source_dir), table_path(source_dir, "video_hits"),
                                   new_work_dir(spark, "stream_mtd"))


# ---------------------------------------------------------------- freshness monitor

FRESHNESS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("latest_day", T.DateType()),
    T.StructField("latest_received", T.TimestampType()), T.StructField("hits", T.LongType()),
    T.StructField("late_hits", T.LongType()), T.StructField("late_share", T.DoubleType()),
])


def run_freshness_monitor(spark: SparkSession, hits_path: str, work_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Running freshness state per feed (one small row per feed)."""
    target = os.path.join(work_dir, "freshness")
    late = F.col("received_ts") >= utc_midnight("day_dt", 2)
    agg = (_stream(spark, hits_path, max_files).groupBy("feed")
           .agg(F.max("day_dt").alias("latest_day"), F.max("received_ts").alias("latest_received"),
                F.count(F.lit(1)).alias("hits"), F.count(F.when(late, 1)).alias("late_hits")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (per-feed) state each batch.
        batch.select(*FRESHNESS_SCHEMA.fieldNames()[:-1],
                     (F.col("late_hits") / F.col("hits")).cast("double").alias("late_share")) \
            .coalesce(1).write.mode("overwrite").parquet(target)

    run_to_completion(agg, publish, os.path.join(work_dir, "_checkpoint_freshness"), "complete")
    return spark.read.schema(FRESHNESS_SCHEMA).parquet(target)


def stream_freshness_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness per feed after the whole hit stream."""
    return run_freshness_monitor(spark, table_path(source_dir, "video_hits"),
                                 new_work_dir(spark, "stream_freshness"))


# ---------------------------------------------------------------- hourly windows

HOURLY_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("hits", T.LongType()), T.StructField("starts", T.LongType()),
    T.StructField("viewers", T.LongType()), T.StructField("window_day", T.DateType()),
])


def run_hourly_starts(spark: SparkSession, hits_path: str, work_dir: str,
                      max_files: int | None = None) -> DataFrame:
    """Hourly event-time windows per feed: hits, starts and exact distinct viewers.

    The stored sums are kept per viewer and hour, which makes exact distinct
    counts additive; the hours of a changed day are counted again from them.
    """
    target = os.path.join(work_dir, "hourly_starts")
    store = SumStore(os.path.join(work_dir, "viewer_hours"), "window_day",
                     _fields(HOURLY_SCHEMA, "feed", "window_start") + _fields(VIDEO_HITS, "registration_id"),
                     _sum_fields(("hits", "starts")))

    def partials(batch: DataFrame) -> DataFrame:
        return batch.select("feed", F.window("hit_ts", "1 hour").start.alias("window_start"), "registration_id",
                            F.lit(1).alias("hits"), F.col("media_start_cnt").alias("starts"), utc_day("hit_ts").alias("window_day"))

    def publish(days: list[_dt.date]) -> None:
        hourly = (store.totals(spark, days).groupBy("feed", "window_start", "window_day")
                  .agg(F.sum("hits").alias("hits"), F.sum("starts").alias("starts"), F.count("registration_id").alias("viewers")))
        overwrite_partitions(hourly.select(*HOURLY_SCHEMA.fieldNames()), target, ["window_day"])

    _keep_sums(spark, hits_path, os.path.join(work_dir, "_checkpoint_hourly"), store, partials, publish, max_files)
    return read_partitioned(spark, target, HOURLY_SCHEMA).drop("window_day")


def stream_hourly_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly starts, hits and viewers per feed from the hit stream."""
    return run_hourly_starts(spark, table_path(source_dir, "video_hits"),
                             new_work_dir(spark, "stream_hourly"))


# ---------------------------------------------------------------- viewing sessions

SESSION_COLUMNS = ("hit_id", "received_ts", "registration_id", "hit_ts", "media_start_cnt",
                   "duration_sec")
SESSIONS_SCHEMA = T.StructType([
    T.StructField("registration_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("hits", T.LongType()),
    T.StructField("starts", T.LongType()), T.StructField("watch_sec", T.LongType()),
    T.StructField("last_batch", T.LongType()), T.StructField("bucket", T.IntegerType()),
])


EMITTED_SCHEMA = T.StructType([
    T.StructField("registration_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("hits", T.LongType()),
    T.StructField("starts", T.LongType()), T.StructField("watch_sec", T.LongType()),
    T.StructField("horizon", T.TimestampType()), T.StructField("batch_id", T.LongType()),
])
# Hits can arrive up to about eleven days after they happen.
DEFAULT_ALLOWED_LATENESS_DAYS = 12


def _emit_closed(spark: SparkSession, sessions: str, emitted: str, seen: str, batch_id: int,
                 gap_minutes: int, lateness_days: int) -> None:
    """Append sessions that no hit can extend any more.

    The horizon is the latest hit time seen minus the allowed lateness and
    the gap; sessions ending between the previous horizon and this one are
    emitted once, in a partition of this batch (a replay rewrites it).
    """
    latest = read_partitioned(spark, seen, _seen_store_schema(SESSION_COLUMNS)) \
        .agg(F.max("hit_ts")).collect()[0][0]
    if latest is None:
        return
    horizon = latest - _dt.timedelta(days=lateness_days, minutes=gap_minutes)
    before = read_table_or_none(spark, emitted, EMITTED_SCHEMA)
    prev = None
    if before is not None:
        prev = before.where(F.col("batch_id") < batch_id).agg(F.max("horizon")).collect()[0][0]
    if prev is not None and horizon <= prev:
        return
    closed = read_partitioned(spark, sessions, SESSIONS_SCHEMA) \
        .where(F.col("session_end") < F.lit(horizon))
    if prev is not None:
        closed = closed.where(F.col("session_end") >= F.lit(prev))
    out = closed.select(*EMITTED_SCHEMA.fieldNames()[:-2], F.lit(horizon).alias("horizon"),
                        F.lit(batch_id).cast("long").alias("batch_id"))
    overwrite_partitions(out, emitted, ["batch_id"])


def run_viewing_sessions_stream(spark: SparkSession, hits_path: str, work_dir: str,
                                gap_minutes: int = 30, buckets: int = 64,
                                lateness_days: int = DEFAULT_ALLOWED_LATENESS_DAYS,
                                max_files: int | None = None) -> DataFrame:
    """Sessions of registered viewers kept exact under any arrival order.

    New first-arrival hits become one-hit fragments and are stitched with
    the stored sessions of the same viewers by the gap rule, so a late hit
    can extend a session or join two. Sessions live in viewer-hash buckets;
    a bucket records the last batch applied to it, which makes a replayed
    batch a no-op for buckets it already reached. Sessions that no hit
    within the allowed lateness can extend are also emitted, once, to a
    ``closed_sessions`` table. Returns the full sessions table.
    """
    seen = os.path.join(work_dir, "registered_hits")
    target = os.path.join(work_dir, "sessions")
    emitted = os.path.join(work_dir, "closed_sessions")
    bucket_of = F.pmod(F.xxhash64("registration_id"), F.lit(buckets)).cast("int")

    def step(batch: DataFrame, batch_id: int) -> None:
        reg = batch.where(F.col("registration_id").isNotNull())
        fresh = _first_arrivals(reg, seen, batch_id, SESSION_COLUMNS).checkpoint()
        overwrite_partitions(fresh, seen, ["arrival_day", "batch_id"])
        new = fresh.withColumn("bucket", bucket_of)
        existing = read_table_or_none(spark, target, SESSIONS_SCHEMA)
        if existing is not None:
            done = existing.where(F.col("last_batch") >= batch_id).select("bucket").distinct()
            new = new.join(done, "bucket", "left_anti")
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if not touched:
            _emit_closed(spark, target, emitted, seen, batch_id, gap_minutes, lateness_days)
            return
        frags = new.select("registration_id", F.col("hit_ts").alias("_start"),
                           F.col("hit_ts").alias("_end"), F.lit(1).cast("bigint").alias("hits"),
                           F.col("media_start_cnt").alias("starts"),
                           F.col("duration_sec").alias("watch_sec"))
        rest = None
        if existing is not None:
            in_buckets = existing.where(F.col("bucket").isin(*touched))
            viewers = new.select("registration_id").distinct()
            old = in_buckets.join(viewers, "registration_id", "left_semi")
            rest = in_buckets.join(viewers, "registration_id", "left_anti")
            frags = frags.unionByName(old.select(
                "registration_id", F.col("session_start").alias("_start"),
                F.col("session_end").alias("_end"), "hits", "starts", "watch_sec"))
        sessions = stitch_fragments(frags, "registration_id", gap_minutes)
        merged = sessions.withColumn("bucket", bucket_of)
        if rest is not None:
            merged = rest.drop("last_batch").unionByName(merged)
        merged = merged.withColumn("last_batch", F.lit(batch_id).cast("long"))
        overwrite_partitions(merged.select(*SESSIONS_SCHEMA.fieldNames()).checkpoint(), target,
                             ["bucket"])
        _emit_closed(spark, target, emitted, seen, batch_id, gap_minutes, lateness_days)

    run_to_completion(_stream(spark, hits_path, max_files), step,
                      os.path.join(work_dir, "_checkpoint_sessions"), "append")
    return read_partitioned(spark, target, SESSIONS_SCHEMA).drop("last_batch", "bucket")


def stream_viewing_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing sessions maintained by the streaming job over all hits."""
    return run_viewing_sessions_stream(spark, table_path(source_dir, "video_hits"),
                                       new_work_dir(spark, "stream_sessions"))

