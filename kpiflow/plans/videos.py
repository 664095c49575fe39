"""Reports on single videos: lost catalog keys and the audience after the air date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.operators.measures import minutes
from kpiflow.plans.pipeline import FEED_SCOPES, rule_rows
from kpiflow.sources.tables import Tables

#: The character that players put where they cut a title short.
CUT_MARK = "…"
OUTER_SPACE = r"(?U)^\s+|\s+$"


def comparable_title(title) -> F.Column:
    """A title without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(title, OUTER_SPACE, ""))


def match_titles(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per comparable title, how many catalog keys fit it, and the key if it is only one.

    A title that was cut short fits every catalog title that begins with the rest of it. Catalog
    titles are cut to each length that occurs among such titles, which turns the search into a join
    on equal text; the lengths, at most as many as the longest title has characters, are the only
    thing that passes through the driver.
    """
    wanted = titles.where("title is not null").distinct().withColumn("is_cut", F.col("title").endswith(CUT_MARK)).withColumn(
        "part", F.when(F.col("is_cut"), F.expr("substring(title, 1, char_length(title) - 1)")).otherwise(F.col("title")))
    known = catalog.where("video_guid is not null and video_title is not null").select(
        "video_guid", comparable_title("video_title").alias("part")).distinct()
    lengths = [r[0] for r in wanted.where("is_cut").select(F.char_length("part")).distinct().collect()]
    fitting = F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda n: n <= F.char_length("part"))
    beginnings = known.withColumn("length", F.explode(fitting)).select(
        "video_guid", F.expr("substring(part, 1, length)").alias("part"), F.lit(True).alias("is_cut")).distinct()
    return (wanted.join(known.withColumn("is_cut", F.lit(False)).unionByName(beginnings), ["part", "is_cut"])
            .groupBy("title").agg(F.count("*").alias("candidates"), F.min("video_guid").alias("guid"))
            .select("title", "candidates", F.when(F.col("candidates") == 1, F.col("guid")).alias("recovered_guid")))


def recover_lost_video_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog key, by reported title, of every hit whose own key is missing or unknown."""
    tables = Tables(spark, source_dir)
    catalog = tables.catalog()
    lost = (tables.hits().select("hit_id", "received_ts", "played_title", "video_guid")
            .join(catalog.select("video_guid").distinct(), "video_guid", "left_anti")
            .withColumn("title", comparable_title("played_title")))
    return lost.join(match_titles(lost.select("title"), catalog), "title", "left").select(
        "hit_id", "received_ts", "played_title", "video_guid", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "recovered_guid")


#: Days after the air date up to which viewing counts.
CATCH_UP_DAYS = (0, 3, 7, 30)


def catch_up_viewing(rows: DataFrame, first_day, last_day) -> DataFrame:
    """Streams and minutes of each full episode from its air date on, by length of the window.

    The windows are sums over the same rows under narrower conditions, so one
    aggregation gives them all. ``complete`` tells whether the data, which run
    from ``first_day`` to ``last_day``, cover the whole window.
    """
    since = F.datediff("day_dt", "air_date_et")
    episodes = (rows.where((F.col("video_form") == "full episode") & (F.col("discard") == "N") & since.between(0, max(CATCH_UP_DAYS)))
                .groupBy("video_guid", "air_date_et")
                .agg(*(F.struct(F.lit(days).alias("window_days"), F.count_if(since <= days).alias("rows"),
                                F.sum(F.when(since <= days, F.col("media_start_cnt"))).cast("bigint").alias("streams"),
                                minutes(F.sum(F.when(since <= days, F.col("watch_sec")))).alias("watch_min")).alias(f"w{days}")
                       for days in CATCH_UP_DAYS)))
    windows = episodes.select("video_guid", "air_date_et", F.inline(F.array(*(f"w{days}" for days in CATCH_UP_DAYS))))
    complete = (F.col("air_date_et") >= F.lit(first_day)) & (F.date_add("air_date_et", F.col("window_days")) <= F.lit(last_day))
    return windows.where("rows > 0").select("video_guid", "air_date_et", "window_days", "streams", "watch_min",
                                            complete.alias("complete"))


def episode_catch_up_viewing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewing of each full episode on its air date and within 3, 7 and 30 days after."""
    tables = Tables(spark, source_dir)
    span = tables.hits().agg(F.min("day_dt").alias("first"), F.max("day_dt").alias("last")).first()
    return catch_up_viewing(rule_rows(tables, FEED_SCOPES), span["first"], span["last"])
