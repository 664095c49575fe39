"""Reports built on the rule-derived rows: mixes, viewers, month-to-date,
year-over-year, shares, rankings, reconciliation, anomalies and pacing.

Each public function with ``(spark, source_dir)`` is a registered query.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions.dates import as_date, month_id
from kpiflow.operators.measures import RULE_KEYS, rollup_sums
from kpiflow.plans.loads import DAILY_KPI_SCHEMA, close_runs, unfinished_runs, write_log
from kpiflow.plans.pipeline import (FEED_SCOPES, TITLE_SCOPES, WAREHOUSE_SCOPE, RuleScope,
                                    daily_kpi, daily_kpi_from_rows, daily_kpi_per_feed,
                                    rule_rows)
from kpiflow.session import checkpoint_root, new_work_dir
from kpiflow.sources.sinks import overwrite_partitions, read_partitioned, read_table_or_none
from kpiflow.sources.tables import Tables


def _sum_or_zero(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _minutes(c) -> F.Column:
    return (F.sum(c) / F.lit(60.0)).cast("double")


def _streams(c="media_start_cnt") -> F.Column:
    return F.sum(c).cast("bigint")


def _qualified_streams() -> F.Column:
    start = F.col("media_start_cnt")
    return F.sum(F.when(F.col("qualified") == "Y", start).otherwise(F.lit(0))).cast("bigint")


def device_platform_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily streams by platform and device group with each one's share of the day.

    Summing the rule rows by (day, platform, device) equals summing the
    daily KPI table's groups, without first building the 17-key table.
    """
    rows = rule_rows(Tables(spark, source_dir), WAREHOUSE_SCOPE)
    mix = (rows.withColumns({"platform": F.col("platform").cast("string"),
                             "device": F.col("device").cast("string")})
           .groupBy("day_dt", "platform", "device")
           .agg(_sum_or_zero("media_start_cnt").alias("streams")))
    day_total = F.sum("streams").over(Window.partitionBy("day_dt"))
    return mix.withColumn("share", F.when(day_total != 0, F.col("streams") / day_total)
                          .cast("double"))


def daily_unique_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct registered viewers per feed, day and platform, with anonymous rows."""
    rows = rule_rows(Tables(spark, source_dir), FEED_SCOPES)
    return (rows.withColumn("platform", F.col("platform").cast("string"))
            .groupBy("feed", "day_dt", "platform")
            .agg(F.countDistinct("registration_id").alias("viewers"),
                 F.count(F.when(F.col("registration_id").isNull(), 1)).alias("anonymous_rows")))


def subscriber_paywall_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly streams, minutes and viewers by subscriber status and paywall, per feed."""
    rows = rule_rows(Tables(spark, source_dir), FEED_SCOPES)
    return (rows.withColumns({"month_id": month_id("day_dt"),
                              "subscriber": F.col("subscriber").cast("string"),
                              "paywall": F.col("paywall").cast("string")})
            .groupBy("feed", "month_id", "subscriber", "paywall")
            .agg(_streams().alias("streams"), _minutes("watch_sec").alias("watch_min"),
                 F.countDistinct("registration_id").alias("viewers")))


def title_day_rows(tables: Tables, scopes: tuple[RuleScope, ...] = TITLE_SCOPES) -> DataFrame:
    """Streams and minutes per scope, catalog title and day (discarded rows left out)."""
    return title_day_rows_from(rule_rows(tables, scopes))


def month_to_date(daily: DataFrame, keys, day_col: str, measures: dict[str, str]) -> DataFrame:
    """Running sums from the first day of the month through each day.

    A window partition is one key and one month, at most 31 rows.
    """
    w = (Window.partitionBy(*keys, month_id(day_col)).orderBy(day_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumns({out: F.sum(src).over(w) for out, src in measures.items()})


def mtd_by_title_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and month-to-date streams and minutes per title, per feed and for all feeds."""
    daily = title_day_rows(Tables(spark, source_dir), TITLE_SCOPES)
    out = month_to_date(daily, ["scope", "title"], "day_dt",
                        {"mtd_streams": "day_streams", "mtd_watch_min": "day_watch_min"})
    return out.select("scope", "title", "day_dt", "day_streams", "day_watch_min",
                      F.col("mtd_streams").cast("bigint").alias("mtd_streams"),
                      F.col("mtd_watch_min").cast("double").alias("mtd_watch_min"))


def top_k_per_group(df: DataFrame, group: str, order, k: int, buckets: int = 64,
                    spread_col: str | None = None) -> DataFrame:
    """Top ``k`` rows per group with ``row_number`` as ``rank``.

    Candidates are first cut to ``k`` per (group, hash bucket of
    ``spread_col``), so a group with millions of members is ranked across
    many tasks and the final pass sees at most ``k * buckets`` rows per group.
    """
    if spread_col is not None:
        bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
        pre = Window.partitionBy(group, bucket).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(pre)).where(F.col("_pre") <= k).drop("_pre")
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_titles_mtd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most-streamed titles of each month across all feeds."""
    all_scope = tuple(s for s in TITLE_SCOPES if s.name == "all")
    daily = title_day_rows(Tables(spark, source_dir), all_scope).where(F.col("title").isNotNull())
    monthly = (daily.groupBy(month_id("day_dt").alias("month_id"), "title")
               .agg(_sum_or_zero("day_streams").alias("streams"),
                    F.sum("day_watch_min").cast("double").alias("watch_min")))
    top = top_k_per_group(monthly, "month_id", [F.desc("streams"), F.asc("title")], 10,
                          spread_col="title")
    return top.select("month_id", F.col("rank").cast("int").alias("rank"), "title", "streams",
                      "watch_min")


def partner_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each syndication partner's monthly streams and share of syndicated streams."""
    rows = rule_rows(Tables(spark, source_dir), FEED_SCOPES)
    syn = rows.where(F.col("distribution") == "syndicated")
    per = (syn.groupBy(month_id("day_dt").alias("month_id"),
                       F.col("partner").cast("string").alias("partner"))
           .agg(_sum_or_zero("media_start_cnt").alias("streams")))
    total = F.sum("streams").over(Window.partitionBy("month_id"))
    return per.withColumn("share", F.when(total != 0, F.col("streams") / total).cast("double"))


def year_over_year(monthly: DataFrame, keys, measures: dict[str, str]) -> DataFrame:
    """Each month beside the same keys twelve months earlier (NULL keys are a group).

    ``measures`` maps a measure to the name of its prior-year column. A range
    window over the month's number finds the earlier month, if it has a row.
    """
    number = F.floor(F.col("month_id") / 100) * 12 + F.col("month_id") % 100
    year_ago = Window.partitionBy(*keys).orderBy(number).rangeBetween(-12, -12)
    return monthly.withColumns({p: F.first(m).over(year_ago) for m, p in measures.items()})


def _pct_change(cur: str, prior: str) -> F.Column:
    c, p = F.col(cur), F.col(prior)
    return F.when(p.isNotNull() & c.isNotNull() & (p != 0), (c - p) / p * 100).cast("double")


def yoy_monthly_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly streams and minutes per feed and platform beside the prior year's."""
    rows = rule_rows(Tables(spark, source_dir), FEED_SCOPES)
    monthly = (rows.groupBy("feed", F.col("platform").cast("string").alias("platform"),
                            month_id("day_dt").alias("month_id"))
               .agg(_streams().alias("streams"), _minutes("watch_sec").alias("watch_min")))
    yoy = year_over_year(monthly, ["feed", "platform"],
                         {"streams": "prior_streams", "watch_min": "prior_watch_min"})
    return yoy.select("feed", "platform", "month_id", "streams", "watch_min", "prior_streams",
                      "prior_watch_min",
                      _pct_change("streams", "prior_streams").alias("streams_yoy_pct"),
                      _pct_change("watch_min", "prior_watch_min").alias("watch_yoy_pct"))


def monthly_kpi_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily KPI table rolled up to months with the same 16 keys."""
    kpi = daily_kpi(Tables(spark, source_dir), WAREHOUSE_SCOPE)
    monthly = kpi.withColumn("month_id", month_id("day_dt"))
    return rollup_sums(monthly, ["month_id", *RULE_KEYS])


def totals_check(kpi: DataFrame, rows: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per day: KPI-table totals beside totals straight from the row view, and ok."""
    k = kpi.groupBy("day_dt").agg(F.sum("streams").cast("bigint").alias("kpi_streams"),
                                  F.sum("watch_min").cast("double").alias("kpi_watch_min"))
    r = rows.groupBy("day_dt").agg(_streams().alias("row_streams"),
                                   _minutes("watch_sec").alias("row_watch_min"))
    j = r.join(k, "day_dt", "left")
    a, b = F.col("kpi_watch_min"), F.col("row_watch_min")
    minutes_ok = (a.isNull() & b.isNull()) | \
        (F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    ok = F.col("kpi_streams").eqNullSafe(F.col("row_streams")) & F.coalesce(minutes_ok, F.lit(False))
    return j.select("day_dt", "kpi_streams", "row_streams", "kpi_watch_min", "row_watch_min",
                    ok.alias("ok"))


def publish_checked_days(kpi: DataFrame, rows: DataFrame, target: str) -> DataFrame:
    """Write the days of a daily KPI table whose totals reconcile with its rule rows.

    A day that fails the check is not written, so what was published for it before stays. Returns
    the check of every day.
    """
    checkpoint_root(kpi.sparkSession)
    check = totals_check(kpi, rows).checkpoint()
    good = check.where("ok").select("day_dt")
    overwrite_partitions(kpi.join(good, "day_dt", "left_semi").select(*DAILY_KPI_SCHEMA.fieldNames()), target, ["day_dt"])
    return check


def daily_kpi_totals_check(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Reconcile each day's KPI totals with the row-level rule view and publish the days that agree."""
    rows = rule_rows(Tables(spark, source_dir), WAREHOUSE_SCOPE)
    return publish_checked_days(daily_kpi_from_rows(rows), rows, target or new_work_dir(spark, "published_kpi"))


def rule_change_rows(tables: Tables, worksheet_a: str, worksheet_b: str) -> DataFrame:
    """Per day, the headline totals of the site job under two worksheets."""
    scopes = (RuleScope("a", ("site",), worksheet_a), RuleScope("b", ("site",), worksheet_b))
    rows = rule_rows(tables, scopes)
    per = rows.groupBy("day_dt").pivot("scope", ["a", "b"]).agg(
        _streams().alias("streams"), _minutes("watch_sec").alias("watch_min"))
    return per.select("day_dt", F.col("a_streams").alias("streams_a"),
                      F.col("b_streams").alias("streams_b"),
                      F.col("a_watch_min").alias("watch_min_a"),
                      F.col("b_watch_min").alias("watch_min_b"),
                      (F.col("b_watch_min") - F.col("a_watch_min")).alias("watch_min_diff"))


def rule_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily effect of moving the site job from 'warehouse_main' to 'site_feed' rules."""
    return rule_change_rows(Tables(spark, source_dir), "warehouse_main", "site_feed")


def feed_daily_streams(tables: Tables) -> DataFrame:
    """Total streams per feed and day of the per-feed KPI table (NULL as 0).

    Summed straight from the rule rows: the total of a day's KPI groups is
    the total of its rows, so the 17-key table need not be built.
    """
    rows = rule_rows(tables, FEED_SCOPES)
    return rows.groupBy("feed", "day_dt").agg(_sum_or_zero("media_start_cnt").alias("streams"))


def _median(arr: F.Column) -> F.Column:
    s = F.sort_array(arr)
    n = F.size(s)
    mid = F.floor(n / 2).cast("int")
    odd = F.element_at(s, mid + 1).cast("double")
    even = (F.element_at(s, F.greatest(mid, F.lit(1))).cast("double") + odd) / 2
    return F.when(n % 2 == 1, odd).otherwise(even)


def _with_history(daily: DataFrame, weeks: int) -> DataFrame:
    """Add ``history``: day and streams of the same weekday in the previous weeks, where there are any.

    A window partition is one weekday of a feed, and a range over the day's
    number picks at most ``weeks`` earlier values.
    """
    number = F.unix_date("day_dt")
    earlier = Window.partitionBy("feed", number % 7).orderBy(number).rangeBetween(-7 * weeks, -7)
    return daily.withColumn("history", F.collect_list(F.struct("day_dt", "streams")).over(earlier))


def _flagged_days(daily: DataFrame, weeks: int = 8, min_history: int = 4, threshold: float = 3.0) -> DataFrame:
    past = F.transform("history", lambda h: h["streams"].cast("double"))
    enough = F.size("history") >= min_history
    with_base = _with_history(daily, weeks).withColumn("baseline", F.when(enough, _median(past)))
    dev = F.transform(past, lambda x: F.abs(x - F.col("baseline")))
    out = with_base.withColumn("mad", F.when(enough, _median(dev)))
    flagged = F.coalesce(F.abs(F.col("streams") - F.col("baseline")) > F.lit(threshold) * F.col("mad"),
                         F.lit(False))
    return out.withColumn("flagged", flagged)


def anomaly_flags(daily: DataFrame, weeks: int = 8, min_history: int = 4,
                  threshold: float = 3.0) -> DataFrame:
    """Flag days far from the median of the same weekday over the previous weeks."""
    return _flagged_days(daily, weeks, min_history, threshold).select(
        "feed", "day_dt", "streams", "baseline", "mad", "flagged")


def kpi_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose streams stray from the same weekday's recent level, per feed."""
    return anomaly_flags(feed_daily_streams(Tables(spark, source_dir)))


def change_drivers(kpi: DataFrame) -> DataFrame:
    """What every segment added to or took from the usual streams of each flagged day.

    ``kpi`` is the per-feed daily KPI table. One pass sums it by each of the
    16 rule keys; the flags come from the same sums. ``expected`` is the mean
    over all history days of the flagged day, where a day without the segment
    counts as 0, so each dimension's changes add up to the same total.
    """
    segments = F.explode(F.array(*(F.struct(F.lit(k).alias("dimension"), F.col(k).alias("value")) for k in RULE_KEYS)))
    totals = (kpi.select("feed", "day_dt", "streams", segments.alias("s"))
              .groupBy("feed", "day_dt", "s.dimension", "s.value").agg(_sum_or_zero("streams").alias("streams")).checkpoint())
    daily = totals.where(F.col("dimension") == RULE_KEYS[0]).groupBy("feed", "day_dt").agg(F.sum("streams").alias("streams"))
    flagged = _flagged_days(daily).where("flagged").select("feed", F.col("day_dt").alias("flagged_dt"), "history")
    own = F.array(F.struct(F.col("flagged_dt").alias("day_dt"), F.lit(None).cast("int").alias("days")))
    past = F.transform("history", lambda h: F.struct(h["day_dt"].alias("day_dt"), F.size("history").alias("days")))
    sources = flagged.select("feed", "flagged_dt", F.inline(F.concat(own, past)))
    today = F.col("days").isNull()
    changes = (totals.join(sources, ["feed", "day_dt"]).groupBy("feed", "flagged_dt", "dimension", "value")
               .agg(F.sum(F.when(today, F.col("streams")).otherwise(0)).alias("streams"),
                    F.sum(F.when(today, 0).otherwise(F.col("streams"))).alias("past"), F.max("days").alias("days")))
    expected = F.coalesce(F.col("past") / F.col("days"), F.lit(0.0))
    return changes.select("feed", F.col("flagged_dt").alias("day_dt"), "dimension", "value", "streams",
                          expected.alias("expected"), (F.col("streams") - expected).alias("change"))


def kpi_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each segment of the 16 rule keys moved the streams of every flagged day."""
    checkpoint_root(spark)
    return change_drivers(daily_kpi_per_feed(Tables(spark, source_dir)))


def approx_monthly_viewers_by_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct registered viewers per month and series, both feeds."""
    rows = rule_rows(Tables(spark, source_dir), FEED_SCOPES)
    return (rows.groupBy(month_id("day_dt").alias("month_id"),
                         F.col("series_group").cast("string").alias("series_group"))
            .agg(F.approx_count_distinct("registration_id", 0.01).cast("double")
                 .alias("viewers_est")))


QUANTILES = (0.5, 0.9, 0.99)


def group_percentiles(rows: DataFrame, keys, value: str, quantiles=QUANTILES) -> DataFrame:
    """Row count and nearest-rank percentiles of ``value`` per group.

    Rows are first counted per distinct value, so the running count behind the
    ranks covers a group's distinct values, not its rows.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = (counts.withColumn("rows", F.sum("_n").over(group))
              .withColumn("_upto", F.sum("_n").over(group.orderBy(value))))
    picks = []
    for q in quantiles:
        rank = F.greatest(F.lit(1), F.least(F.col("rows"), F.floor(F.col("rows") * q + 0.5)))
        picks.append(F.min(F.when(F.col("_upto") >= rank, F.col(value))).alias(f"p{round(q * 100)}"))
    return ranked.groupBy(*keys, "rows").agg(*picks)


def approx_watch_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, p90 and p99 of capped watch seconds per month and video form."""
    rows = rule_rows(Tables(spark, source_dir), WAREHOUSE_SCOPE).where(F.col("watch_sec").isNotNull())
    keyed = rows.select(month_id("day_dt").alias("month_id"),
                        F.col("video_form").cast("string").alias("video_form"),
                        F.col("watch_sec").cast("bigint").alias("watch_sec"))
    out = group_percentiles(keyed, ["month_id", "video_form"], "watch_sec")
    return out.select("month_id", "video_form", "rows", "p50", "p90", "p99")


MTD_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("day_dt", T.DateType()), T.StructField("day_streams", T.LongType()),
    T.StructField("day_watch_min", T.DoubleType()), T.StructField("mtd_streams", T.LongType()),
    T.StructField("mtd_watch_min", T.DoubleType()), T.StructField("month_id", T.IntegerType()),
])


def mtd_table_rows(daily: DataFrame) -> DataFrame:
    """Rows of the stored title table from the day totals of whole months."""
    out = month_to_date(daily, ["scope", "title"], "day_dt",
                        {"mtd_streams": "day_streams", "mtd_watch_min": "day_watch_min"})
    return out.withColumn("month_id", month_id("day_dt")).select(
        *(F.col(f.name).cast(f.dataType) for f in MTD_SCHEMA))


def load_mtd_by_title(tables: Tables, target: str, from_day) -> DataFrame:
    """Refresh the month-to-date title table for every day from ``from_day`` on (all if None).

    Month-to-date values depend on the whole month, so each month that holds
    a loaded day is recomputed from its first day and its partition replaced
    whole; earlier months stay as they were.
    """
    hits = tables.hits()
    if from_day is not None:
        hits = hits.where(F.col("day_dt") >= F.lit(as_date(from_day).replace(day=1)))
    daily = title_day_rows_from(rule_rows(tables, TITLE_SCOPES, hits=hits))
    overwrite_partitions(mtd_table_rows(daily), target, ["month_id"])
    return read_partitioned(tables.spark, target, MTD_SCHEMA)


def update_mtd_by_title(tables: Tables, target: str) -> DataFrame:
    """Bring the month-to-date title table up to date from its latest month on.

    A run log in the target tells when an earlier run stopped halfway; its
    months are then loaded again, however many of them it had written.
    """
    spark = tables.spark
    existing = read_table_or_none(spark, target, MTD_SCHEMA)
    first = existing.agg(F.max("day_dt")).first()[0] if existing is not None else None
    pending, stopped = unfinished_runs(spark, target)
    if "" in pending:
        first = None if None in (first, pending[""]) else min(first, pending[""])
    run_id = uuid.uuid4().hex
    write_log(spark, target, run_id, "start", {"": first})
    table = load_mtd_by_title(tables, target, first)
    close_runs(spark, target, [*stopped, run_id], {"": first})
    return table


def mtd_by_title_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Month-to-date title table after an update (from empty when no target is given)."""
    target = target or new_work_dir(spark, "mtd_by_title")
    return update_mtd_by_title(Tables(spark, source_dir), target).drop("month_id")


def title_day_rows_from(rows: DataFrame) -> DataFrame:
    """Day totals per scope and title from rule-derived rows (discarded rows left out)."""
    kept = rows.where(F.coalesce(F.col("discard") != F.lit("Y"), F.lit(True)))
    return (kept.withColumn("title", F.col("video_title"))
            .groupBy("scope", "title", "day_dt")
            .agg(_streams().alias("day_streams"), _minutes("watch_sec").alias("day_watch_min")))
