"""Hit-level reports: traffic filters, catalog matching, redeliveries,
lateness, freshness and data-quality checks over the raw playback hits.

Each public function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions.dates import (MICROS_PER_DAY, as_date, local_date, local_hour, month_id,
                                     utc_midnight)
from kpiflow.operators.dedup import first_by_time
from kpiflow.operators.exclusions import DEFAULT_EXCLUSIONS, drop_unwanted_traffic
from kpiflow.operators.joins import CATALOG_KEY, attach_catalog, left_join_dimension
from kpiflow.operators.sessions import sessionize
from kpiflow.sources.tables import Tables

DEFAULT_RUN_DATE = "2025-01-01"


def _null_sum(c) -> F.Column:
    return F.sum(c).cast("bigint")


def traffic_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wanted traffic only: every feed, excluded partners, suite and brands dropped."""
    hits = Tables(spark, source_dir).hits()
    return drop_unwanted_traffic(hits).select("hit_id", "received_ts", "feed", "day_dt")


def exclusion_reasons_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and starts removed per exclusion rule (first that applies), per feed and day."""
    hits = Tables(spark, source_dir).hits()
    return (hits.withColumn("reason", DEFAULT_EXCLUSIONS.reason())
            .groupBy("feed", "day_dt", "reason")
            .agg(F.count(F.lit(1)).alias("hits"), _null_sum("media_start_cnt").alias("starts")))


def enrich_hits_with_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hit with its catalog attributes; unmatched hits keep NULLs."""
    t = Tables(spark, source_dir)
    joined = attach_catalog(t.hits(), t.catalog(), keep_match_flag=True)
    return joined.select("hit_id", "received_ts", "video_guid", "matched", "video_title",
                         "series_nm", "length_sec", "updated_ts")


def dedup_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per hit id: its first arrival, all columns as stored."""
    return first_by_time(Tables(spark, source_dir).hits(), "hit_id", "received_ts")


def catalog_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per video key (latest ``updated_ts``); NULL keys dropped."""
    cat = Tables(spark, source_dir).catalog().where(F.col("video_guid").isNotNull())
    return first_by_time(cat, "video_guid", "updated_ts", latest=True)


def _hits_per_video(hits: DataFrame) -> DataFrame:
    """Hit rows, starts and day span per video key (partial aggregation absorbs hot keys)."""
    return (hits.where(F.col("video_guid").isNotNull())
            .groupBy("video_guid")
            .agg(F.count(F.lit(1)).alias("hits"), _null_sum("media_start_cnt").alias("starts"),
                 F.min("day_dt").alias("first_day"), F.max("day_dt").alias("last_day")))


def catalog_duplicate_guids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog keys with two or more records and the joined rows they multiply."""
    t = Tables(spark, source_dir)
    dups = (t.catalog().where(F.col("video_guid").isNotNull())
            .groupBy("video_guid")
            .agg(F.count(F.lit(1)).alias("catalog_rows"),
                 F.countDistinct("length_sec").alias("distinct_lengths"))
            .where(F.col("catalog_rows") >= 2))
    per_video = _hits_per_video(t.hits()).select("video_guid", "hits")
    out = dups.join(per_video, "video_guid", "left") \
        .withColumn("hits", F.coalesce("hits", F.lit(0)).cast("bigint"))
    return out.select("video_guid", "catalog_rows", "distinct_lengths", "hits",
                      (F.col("hits") * (F.col("catalog_rows") - 1)).cast("bigint")
                      .alias("extra_rows"))


def unmatched_videos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Video keys seen in hits that no catalog record carries, with traffic and day span."""
    t = Tables(spark, source_dir)
    keys = (t.catalog().where(F.col("video_guid").isNotNull())
            .select("video_guid", F.lit(True).alias("known")).distinct())
    # An anti join would move below the sums and sort all hits of a hot key in one task.
    return _hits_per_video(t.hits()).join(keys, "video_guid", "left").where(F.col("known").isNull()) \
        .select("video_guid", "hits", "starts", "first_day", "last_day")


def catalog_coverage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of hits whose video key finds a catalog record, per feed."""
    t = Tables(spark, source_dir)
    keys = (t.catalog().where(F.col("video_guid").isNotNull())
            .select(F.col("video_guid").alias(CATALOG_KEY)).distinct())
    joined = left_join_dimension(t.hits().select("feed", "day_dt", "video_guid"), keys,
                                 "video_guid", CATALOG_KEY)
    return (joined.groupBy("feed", "day_dt")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(CATALOG_KEY).alias("matched_hits"))
            .withColumn("coverage", (F.col("matched_hits") / F.col("hits")).cast("double")))


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a whole row, NULLs and microseconds included: equal only for exact copies."""
    exact = [F.unix_micros(n).alias(n) if kind == "timestamp" else F.col(n) for n, kind in df.dtypes]
    return F.unhex(F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256))


def duplicate_hit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redelivered hits per feed and day: extra rows per hit id and exact copies.

    Rows are compared by digest, so that whole hits needn't be shuffled.
    """
    hits = Tables(spark, source_dir).hits()
    whole = (hits.select("feed", "day_dt", "hit_id", row_digest(hits).alias("digest"))
             .groupBy("feed", "day_dt", "hit_id", "digest").agg(F.count(F.lit(1)).alias("copies")))
    per_id = (whole.groupBy("feed", "day_dt", "hit_id")
              .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    out = (per_id.groupBy("feed", "day_dt")
           .agg(F.sum("rows").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("hit_ids"),
                F.sum("distinct_rows").cast("bigint").alias("distinct_rows")))
    return out.select("feed", "day_dt", "rows", "hit_ids",
                      (F.col("rows") - F.col("hit_ids")).alias("extra_rows"),
                      (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"))


def hourly_starts_et(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and starts by New York hour of day, per feed and month."""
    hits = Tables(spark, source_dir).hits()
    return (hits.groupBy("feed", month_id("day_dt").alias("month_id"),
                         local_hour("hit_ts").alias("hour_et"))
            .agg(F.count(F.lit(1)).alias("hits"), _null_sum("media_start_cnt").alias("starts")))


def _is_late(hits_day="day_dt", received="received_ts") -> F.Column:
    """Arrived at or after 00:00 UTC two days after the reporting day."""
    return F.col(received) >= utc_midnight(hits_day, 2)


def late_arrival_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and day, how much arrives after the day's normal load."""
    hits = Tables(spark, source_dir).hits()
    late = _is_late()
    delay = F.floor((F.unix_micros("received_ts") - F.unix_micros(utc_midnight("day_dt", 1)))
                    / F.lit(MICROS_PER_DAY)).cast("int")
    out = (hits.groupBy("feed", "day_dt")
           .agg(F.count(F.lit(1)).alias("hits"),
                F.count(F.when(late, 1)).alias("late_hits"),
                _null_sum("media_start_cnt").alias("starts"),
                F.coalesce(F.sum(F.when(late, F.col("media_start_cnt"))), F.lit(0))
                .cast("bigint").alias("late_starts"),
                F.max(F.when(late, delay)).alias("max_delay_days")))
    return out.select("feed", "day_dt", "hits", "late_hits", "starts", "late_starts",
                      (F.col("late_hits") / F.col("hits")).cast("double").alias("late_share"),
                      "max_delay_days")


def latest_day_by_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-water marks per feed: latest and first day, latest arrival, day count."""
    hits = Tables(spark, source_dir).hits()
    return hits.groupBy("feed").agg(F.max("day_dt").alias("latest_day"),
                                    F.min("day_dt").alias("first_day"),
                                    F.max("received_ts").alias("latest_received"),
                                    F.countDistinct("day_dt").alias("days"))


def freshness_status(days_behind: F.Column) -> F.Column:
    """'current' (0 days behind), 'due' (1), 'behind' (more), 'ahead' (negative)."""
    return (F.when(days_behind == 0, F.lit("current"))
            .when(days_behind == 1, F.lit("due"))
            .when(days_behind > 1, F.lit("behind"))
            .otherwise(F.lit("ahead")))


def freshness_audit_at(hits: DataFrame, run_date) -> DataFrame:
    """Per feed: high-water day among hits received before ``run_date`` 00:00 UTC,
    days behind ``run_date - 1``, status and next day to load."""
    r = as_date(run_date)
    cutoff = F.timestamp_seconds(F.lit((r - _dt.date(1970, 1, 1)).days * 86_400))
    hw = hits.where(F.col("received_ts") < cutoff).groupBy("feed") \
        .agg(F.max("day_dt").alias("high_water"))
    behind = F.datediff(F.lit(r - _dt.timedelta(days=1)), F.col("high_water"))
    return hw.select("feed", "high_water",
                     F.date_add("high_water", 1).alias("next_start"),
                     behind.cast("int").alias("days_behind"),
                     freshness_status(behind).alias("status"))


def freshness_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness of each feed for the default run date."""
    return freshness_audit_at(Tables(spark, source_dir).hits(), DEFAULT_RUN_DATE)


def quality_reasons() -> F.Column:
    """Array of failed checks for one hit row (empty when the row is clean)."""
    guid = F.lower(F.trim(F.col("video_guid")))
    checks = [
        ("negative_duration", F.col("duration_sec") < 0),
        ("duration_over_day", F.col("duration_sec") > 86_400),
        ("missing_starts", F.col("media_start_cnt").isNull()),
        ("missing_video", F.col("video_guid").isNull() | (guid == F.lit("unknown"))),
        ("late_arrival", _is_late()),
    ]
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def split_hit_quality(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine rows with one reason each, clean rows unchanged)."""
    tagged = hits.withColumn("_reasons", quality_reasons())
    bad = tagged.where(F.size("_reasons") > 0) \
        .select(*hits.columns, F.explode("_reasons").alias("reason"))
    good = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    return bad, good


def run_hit_quality_check(hits: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write failing rows with their reason to a quarantine table and pass the
    other rows on unchanged to ``clean_path``; both partitioned by day."""
    from kpiflow.sources.sinks import overwrite_partitions
    bad, good = split_hit_quality(hits)
    overwrite_partitions(bad, quarantine_path, ["day_dt"])
    overwrite_partitions(good, clean_path, ["day_dt"])


def hit_quality_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of raw hits that fail a check, one row per failed check with its reason.

    The check writes a quarantine table and a table of the clean rows under a
    fresh work folder and returns the quarantine as written.
    """
    from kpiflow.session import new_work_dir
    from kpiflow.sources.sinks import read_partitioned
    from kpiflow.sources.tables import VIDEO_HITS
    from pyspark.sql import types as T
    work = new_work_dir(spark, "hit_quality")
    run_hit_quality_check(Tables(spark, source_dir).hits(), f"{work}/quarantine", f"{work}/clean")
    schema = T.StructType(list(VIDEO_HITS.fields) + [T.StructField("reason", T.StringType())])
    return read_partitioned(spark, f"{work}/quarantine", schema) \
        .select("hit_id", "received_ts", "reason")


def title_class() -> F.Column:
    """'missing', 'same', 'case_or_space' or 'different' for player vs catalog title."""
    def norm(c):
        return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))
    return (F.when(F.col("played_title").isNull() | F.col("video_title").isNull(), F.lit("missing"))
            .when(F.col("played_title") == F.col("video_title"), F.lit("same"))
            .when(norm("played_title") == norm("video_title"), F.lit("case_or_space"))
            .otherwise(F.lit("different")))


def title_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched joined rows per video key and title-drift class."""
    t = Tables(spark, source_dir)
    joined = attach_catalog(t.hits().select("video_guid", "played_title"), t.catalog(),
                            keep_match_flag=True)
    return (joined.where("matched").withColumn("class", title_class())
            .groupBy("video_guid", "class").agg(F.count(F.lit(1)).alias("joined_rows")))


def local_air_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalog row's air instant with its New York calendar date."""
    cat = Tables(spark, source_dir).catalog()
    return cat.select("video_guid", "updated_ts", "air_ts_utc",
                      local_date("air_ts_utc").alias("air_date_et"))


def approx_daily_unique_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct registered viewers per feed and day (HyperLogLog++, 1% error)."""
    hits = Tables(spark, source_dir).hits()
    return hits.groupBy("feed", "day_dt").agg(
        F.approx_count_distinct("registration_id", 0.01).cast("double").alias("viewers_est"))


def approx_top_videos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Videos taking at least 1% of a month's starts.

    Starts per (month, video) are exact sums with map-side combine, so even a
    video with a large share of traffic costs one partial row per task.
    """
    hits = Tables(spark, source_dir).hits().where(F.col("video_guid").isNotNull())
    per = (hits.groupBy(month_id("day_dt").alias("month_id"), "video_guid")
           .agg(F.sum(F.coalesce("media_start_cnt", F.lit(0))).cast("bigint").alias("est_starts")))
    totals = per.groupBy("month_id").agg(F.sum("est_starts").alias("_total"))
    out = per.join(totals, "month_id").where(F.col("est_starts") >= F.col("_total") * 0.01)
    return out.select("month_id", "video_guid", "est_starts",
                      F.when(F.col("_total") > 0, F.col("est_starts") / F.col("_total"))
                      .cast("double").alias("share_est"))


def session_hits(hits: DataFrame) -> DataFrame:
    """Registered-viewer hits, one row per hit id at its first arrival."""
    reg = hits.where(F.col("registration_id").isNotNull()).select(
        "hit_id", "received_ts", "registration_id", "hit_ts", "media_start_cnt", "duration_sec")
    return first_by_time(reg, "hit_id", "received_ts")


def viewing_sessions_of(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    sess = sessionize(session_hits(hits), "registration_id", "hit_ts",
                      {"starts": "media_start_cnt", "watch_sec": "duration_sec"}, gap_minutes)
    return sess.select("registration_id", "session_start", "session_end", "hits", "starts",
                       "watch_sec")


def viewing_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing sessions of registered viewers with a 30-minute inactivity gap."""
    return viewing_sessions_of(Tables(spark, source_dir).hits())


CHANGE_COLUMNS = ("video_title", "series_nm", "primary_category_nm", "category_level1_nm",
                  "content_owner_nm", "length_sec", "air_ts_utc")


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Each catalog record beside the previous record of the same video key.

    Records are ordered by ``updated_ts`` (ties by the other columns). The
    previous record is found within (key, month of update) slices first; the
    first record of a slice takes the last record of the key's previous
    slice, found on a per-slice summary whose size is bounded by months, so
    a key with very many records never lands in one task.
    """
    from pyspark.sql import Window
    cols = ["updated_ts", *CHANGE_COLUMNS]
    c = (catalog.where(F.col("video_guid").isNotNull())
         .withColumn("_slice", F.year("updated_ts") * 100 + F.month("updated_ts"))
         .withColumn("_rec", F.struct(*cols)))
    in_slice = Window.partitionBy("video_guid", "_slice").orderBy("_rec")
    c = c.withColumn("_prev", F.lag("_rec").over(in_slice))
    last = c.groupBy("video_guid", "_slice").agg(F.max("_rec").alias("_last"))
    by_key = Window.partitionBy("video_guid").orderBy("_slice")
    carry = last.withColumn("_carry", F.lag("_last").over(by_key)).drop("_last")
    c = c.join(carry, ["video_guid", "_slice"]) \
        .withColumn("_prev", F.coalesce("_prev", "_carry"))
    changed = F.filter(F.array(*[F.when(~F.col(f"_rec.{n}").eqNullSafe(F.col(f"_prev.{n}")),
                                        F.lit(n)) for n in CHANGE_COLUMNS]),
                       lambda x: x.isNotNull())
    return c.where(F.col("_prev").isNotNull()).select(
        "video_guid", F.col("_prev.updated_ts").alias("prev_updated_ts"), "updated_ts",
        F.array_join(changed, ",").alias("changed_columns"),
        F.col("_prev.video_title").alias("prev_video_title"), "video_title",
        F.col("_prev.length_sec").alias("prev_length_sec"), "length_sec")


def catalog_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed between consecutive catalog records of each video key."""
    return catalog_changes(Tables(spark, source_dir).catalog())
