"""Partner/network snapshot archive: parsing, change log and as-of naming.

The archive is a set of dated snapshots of the partner list, dates typed as
text. Reports name a partner by the snapshot in force on a day or at the
start of a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions.dates import (month_end_date, month_first_day, month_id, month_start_date,
                                     previous_month_id)
from kpiflow.functions.text import iso_date_or_null
from kpiflow.operators.asof import latest_on_or_before
from kpiflow.plans.pipeline import FEED_SCOPES, rule_rows
from kpiflow.session import checkpoint_root, new_work_dir
from kpiflow.sources.tables import Tables

DEFAULT_RUN_DATE = "2025-01-01"
PAYLOAD = ("partner_key", "network_nm", "partner_type", "territory_cd", "rev_share_pct")


def parse_archive(archive: DataFrame) -> DataFrame:
    """Distinct archive rows with the parsed snapshot date and a validity flag."""
    eff = iso_date_or_null("effective_date")
    return (archive.distinct()
            .select("effective_date", eff.alias("eff_date"), eff.isNotNull().alias("valid"),
                    *PAYLOAD))


def quarantine_archive(archive: DataFrame, folder: str) -> None:
    """Write the archive rows without a real ``yyyy-mm-dd`` date, whole, to a quarantine table."""
    archive.where(iso_date_or_null("effective_date").isNull()).write.mode("overwrite").parquet(folder)


def parse_network_archive(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Archive rows with parsed dates.

    Rows whose date does not parse have valid = false and also go to ``quarantine``.
    """
    archive = Tables(spark, source_dir).archive()
    quarantine_archive(archive, quarantine or new_work_dir(spark, "rejected_snapshots"))
    return parse_archive(archive)


def snapshot_rows(archive: DataFrame) -> DataFrame:
    """Valid snapshot rows, one per distinct (date, payload)."""
    return (parse_archive(archive).where("valid")
            .select(F.col("eff_date").alias("snapshot_date"), *PAYLOAD).distinct())


def network_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partners added, dropped or changed between consecutive valid snapshots."""
    rows = snapshot_rows(Tables(spark, source_dir).archive())
    dates = rows.select("snapshot_date").distinct()
    # Each snapshot date paired with the one before it; a bounded table of
    # dates, ordered once.
    prev = dates.withColumn("prev_date", F.lag("snapshot_date").over(
        Window.orderBy("snapshot_date"))).where(F.col("prev_date").isNotNull())
    per = (rows.groupBy("snapshot_date", "partner_key")
           .agg(F.sort_array(F.collect_set(F.struct("network_nm", "partner_type", "territory_cd",
                                                    "rev_share_pct"))).alias("payload"),
                F.min("network_nm").alias("name")))
    cur = prev.join(per, "snapshot_date")
    before = per.select(F.col("snapshot_date").alias("prev_date"), "partner_key",
                        F.col("payload").alias("prev_payload"), F.col("name").alias("prev_name"))
    # Partners present on the new date, with what they had on the previous one.
    on_new = cur.join(before, ["prev_date", "partner_key"], "left")
    # Partners only on the previous date.
    gone = prev.join(before, "prev_date").join(
        per.select("snapshot_date", "partner_key"), ["snapshot_date", "partner_key"], "left_anti")
    changed = on_new.select(
        "snapshot_date", "partner_key",
        F.when(F.col("prev_payload").isNull(), F.lit("added"))
        .when(F.col("payload") != F.col("prev_payload"), F.lit("changed")).alias("change"),
        "prev_date", F.col("prev_name").alias("prev_network_nm"),
        F.col("name").alias("new_network_nm")).where(F.col("change").isNotNull())
    dropped = gone.select("snapshot_date", "partner_key", F.lit("dropped").alias("change"),
                          "prev_date", F.col("prev_name").alias("prev_network_nm"),
                          F.lit(None).cast("string").alias("new_network_nm"))
    return changed.unionByName(dropped)


def snapshot_dates(archive: DataFrame) -> DataFrame:
    return parse_archive(archive).where("valid").select(F.col("eff_date").alias("snapshot_date"))


def snapshot_in_force(archive: DataFrame, on_date) -> DataFrame:
    """One row: the latest valid snapshot date on or before ``on_date`` (inclusive),
    NULL when no snapshot is that early."""
    from kpiflow.functions.dates import as_date
    return snapshot_dates(archive).where(F.col("snapshot_date") <= F.lit(as_date(on_date))) \
        .agg(F.max("snapshot_date").alias("snapshot_date"))


def snapshot_as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid snapshot date on or before each reporting day of the hits."""
    t = Tables(spark, source_dir)
    return latest_on_or_before(t.hits().select("day_dt"), "day_dt",
                               snapshot_dates(t.archive()), "snapshot_date")


def month_snapshots(months: DataFrame, archive: DataFrame) -> DataFrame:
    """month_id -> snapshot in force on the month's first day (NULL when none)."""
    firsts = months.select("month_id", month_first_day("month_id").alias("_first"))
    lookup = latest_on_or_before(firsts, "_first", snapshot_dates(archive), "snapshot_date")
    return firsts.join(lookup, "_first").drop("_first")


def network_as_of_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reporting month with the network list of its start-of-month snapshot."""
    t = Tables(spark, source_dir)
    months = t.hits().select(month_id("day_dt").alias("month_id")).distinct()
    snaps = month_snapshots(months, t.archive())
    rows = snapshot_rows(t.archive())
    return snaps.join(rows, "snapshot_date", "left").select("month_id", "snapshot_date", *PAYLOAD)


def _name_partners(measures: DataFrame, on_date: str, archive: DataFrame) -> DataFrame:
    """Attach (network_nm, partner_type) of the snapshot in ``on_date`` by partner key."""
    names = (snapshot_rows(archive)
             .select(F.col("snapshot_date").alias(on_date), F.col("partner_key").alias("partner"),
                     "network_nm", "partner_type").distinct())
    return measures.join(names, [on_date, "partner"], "left")


def _partner_sums(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("media_start_cnt").cast("bigint").alias("streams"),
        (F.sum("watch_sec") / F.lit(60.0)).cast("double").alias("watch_min"),
        (F.sum("total_sec") / F.lit(60.0)).cast("double").alias("total_min"))


def _kept(sums: DataFrame) -> DataFrame:
    """Partner sums worked out once: both the snapshot lookup and the naming read them."""
    checkpoint_root(sums.sparkSession)
    return sums.checkpoint()


def name_daily_partners(daily: DataFrame, archive: DataFrame) -> DataFrame:
    """Daily partner sums with each partner's name and type in the snapshot of that day."""
    snaps = latest_on_or_before(daily.select("day_dt"), "day_dt", snapshot_dates(archive), "snapshot_date")
    out = _name_partners(daily.join(snaps, "day_dt", "left"), "snapshot_date", archive)
    return out.select("day_dt", "partner", "snapshot_date", "network_nm", "partner_type",
                      "streams", "watch_min")


def daily_partner_network_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily streams per partner, named by the snapshot in force on that day."""
    t = Tables(spark, source_dir)
    rows = rule_rows(t, FEED_SCOPES).withColumn("partner", F.col("partner").cast("string"))
    return name_daily_partners(_kept(_partner_sums(rows, ["day_dt", "partner"])), t.archive())


def monthly_partner_table(tables: Tables, start_month: int | None = None,
                          end_month: int | None = None) -> DataFrame:
    """Per month and partner: streams and minutes named by the start-of-month snapshot.

    The hits of all months are summed in one job; the snapshot lookup runs once per
    month over the distinct month ids.
    """
    rows = (rule_rows(tables, FEED_SCOPES)
            .withColumn("month_id", month_id("day_dt"))
            .withColumn("partner", F.col("partner").cast("string")))
    # Bounds go on day_dt itself so the parquet scan can skip row groups.
    if start_month is not None:
        rows = rows.where(F.col("day_dt") >= F.lit(month_start_date(start_month)))
    if end_month is not None:
        rows = rows.where(F.col("day_dt") <= F.lit(month_end_date(end_month)))
    monthly = _kept(_partner_sums(rows, ["month_id", "partner"]))
    snaps = month_snapshots(monthly.select("month_id").distinct(), tables.archive())
    named = _name_partners(monthly.join(snaps, "month_id", "left"), "snapshot_date",
                           tables.archive())
    return named.select("month_id", "partner", "snapshot_date", "network_nm", "partner_type",
                        "streams", "watch_min", "total_min")


def prior_month_partner_report(tables: Tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Partner totals for the calendar month before ``run_date``."""
    mid = previous_month_id(run_date)
    out = monthly_partner_table(tables, mid, mid)
    return out.select("month_id", "partner", "network_nm", "partner_type", "streams",
                      "watch_min", "total_min")
