"""Reports on registered viewers over months: who stays, and who is likely to come back."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiflow.functions.dates import as_date, utc_midnight
from kpiflow.operators.exclusions import drop_unwanted_traffic
from kpiflow.sources.tables import Tables


def month_number(day) -> F.Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(day) * 12 + F.month(day) - 1


def _id_of(number: F.Column) -> F.Column:
    """yyyymm id of a month number."""
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")


def monthly_retention(hits: DataFrame) -> DataFrame:
    """Viewers of each first month that are still seen in each later month.

    A viewer is reduced to the set of their months, at most one entry per
    calendar month, which names the cohort and all months to count in.
    """
    months = (hits.where("registration_id is not null")
              .groupBy("registration_id").agg(F.collect_set(month_number("day_dt")).alias("months"))
              .select(F.array_min("months").alias("first"), F.explode("months").alias("month")))
    counts = months.groupBy("first", "month").agg(F.count("*").alias("viewers"))
    cohort = F.max(F.when(F.col("month") == F.col("first"), F.col("viewers"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_viewers", cohort).select(
        _id_of(F.col("first")).alias("cohort_month"), _id_of(F.col("month")).alias("month_id"),
        (F.col("month") - F.col("first")).cast("int").alias("months_since"), "viewers", "cohort_viewers",
        (F.col("viewers") / F.col("cohort_viewers")).alias("retention"))


def viewer_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the registered viewers first seen in a month that watch in each later month."""
    return monthly_retention(drop_unwanted_traffic(Tables(spark, source_dir).hits()))


#: Months that the forecast learns from, months that it looks back on, and how many viewers a
#: rate must rest on to count as much as the rate of viewers in general.
TRAINING_MONTHS, LOOK_BACK, PRIOR_VIEWERS = 6, 12, 20


def _viewer_histories(hits: DataFrame, run_date: _dt.date) -> DataFrame:
    """Each viewer as known at the start of the run month and of the months that the forecast learns from.

    One row per viewer and such month: in how many of the months before it they watched, how long
    ago they last did, and whether they came back in it. Only hits that had arrived by the start of
    a month describe the viewer there.
    """
    last = run_date.year * 12 + run_date.month - 1
    known = hits.where(F.col("registration_id").isNotNull() & (F.col("day_dt") < F.lit(run_date))
                       & (F.col("received_ts") < utc_midnight(F.lit(run_date))))
    seen = (known.groupBy("registration_id", month_number("day_dt").alias("month"))
            .agg(F.min("received_ts").alias("since")))
    start = F.make_date(F.floor(F.col("target") / 12).cast("int"), (F.col("target") % 12 + 1).cast("int"), F.lit(1))
    before = (F.col("month") < F.col("target")) & (F.col("since") < utc_midnight(start))
    recent = before & (F.col("month") >= F.col("target") - LOOK_BACK)
    return (seen.withColumn("target", F.explode(F.sequence(F.greatest("month", F.lit(last - TRAINING_MONTHS)), F.lit(last))))
            .groupBy("registration_id", "target")
            .agg(F.count_if(recent).alias("active"), F.max(F.when(before, F.col("month"))).alias("latest"),
                 F.max((F.col("month") == F.col("target")).cast("int")).alias("returned"))
            .where("latest is not null")
            .select("registration_id", (F.col("target") == last).alias("now"), "active",
                    F.least(F.col("target") - F.col("latest"), F.lit(LOOK_BACK)).alias("away"), "returned"))


def return_chances(hits: DataFrame, run_date) -> DataFrame:
    """Chance of every known viewer to watch in the month that begins with ``run_date``.

    Viewers are alike if they were active in as many of the last months and have been away for as
    long. Their chance is the share of such viewers that came back in earlier months, drawn towards
    the share of all viewers of the same activity, and that towards the share of all, the fewer
    viewers there are. Without earlier months to learn from everyone's chance is even.
    """
    run = as_date(run_date)
    histories = _viewer_histories(hits, run)
    groups = (histories.where("not now").groupBy("active", "away")
              .agg(F.count("*").alias("n"), F.sum("returned").alias("returned")))
    totals = groups.agg(F.sum("n").alias("n"), F.sum("returned").alias("returned")).first()
    overall = F.lit(totals["returned"] / totals["n"] if totals["n"] else 0.5)

    def share(returned, n, prior) -> F.Column:
        return (returned + PRIOR_VIEWERS * prior) / (n + PRIOR_VIEWERS)

    alike = Window.partitionBy("active")
    rates = groups.select("active", "away", share(
        F.col("returned"), F.col("n"), share(F.sum("returned").over(alike), F.sum("n").over(alike), overall)).alias("rate"))
    return (histories.where("now").join(rates, ["active", "away"], "left")
            .select("registration_id", F.coalesce("rate", overall).alias("p_return")))


def viewer_return_forecast(spark: SparkSession, source_dir: str, run_date="2024-12-01") -> DataFrame:
    """Chance of each registered viewer to come back in the run month, from hits known by its start."""
    return return_chances(Tables(spark, source_dir).hits(), run_date)
