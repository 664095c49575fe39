"""Month-id arithmetic and month windows used by the month-by-month loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions.dates import (as_date, month_id, month_id_minus, month_id_month,
                                     month_id_year)
from kpiflow.sources.tables import Tables

# Offsets reported for every month id: this month, the previous one, a
# quarter back, four months back, a year back, fifteen months back and the
# next month.
MONTH_OFFSETS = (0, 1, 3, 4, 12, 15, -1)


def month_offsets(month_ids: DataFrame, offsets=MONTH_OFFSETS) -> DataFrame:
    """Year, month and the id ``n`` months earlier for every month id and offset."""
    n = F.explode(F.array(*[F.lit(k) for k in offsets])).alias("n")
    grid = month_ids.select("month_id", n)
    return grid.select("month_id", "n", month_id_year("month_id").alias("year"),
                       month_id_month("month_id").alias("month"),
                       month_id_minus("month_id", F.col("n")).alias("minus_n"))


def month_id_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-id arithmetic for every reporting month of the hits."""
    hits = Tables(spark, source_dir).hits()
    ids = hits.select(month_id("day_dt").alias("month_id")).distinct()
    return month_offsets(ids)


def windows_of(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """Calendar-month windows clipped to each [start, end] row; none when start > end."""
    b = bounds.where(F.col(start_col) <= F.col(end_col))
    months = F.explode(F.sequence(F.trunc(F.col(start_col), "month"), F.col(end_col),
                                  F.expr("INTERVAL 1 MONTH"))).alias("_m")
    m = b.select(start_col, end_col, months)
    return m.select(month_id("_m").alias("month_id"),
                    F.greatest(F.col("_m"), F.col(start_col)).alias("window_start"),
                    F.least(F.last_day("_m"), F.col(end_col)).alias("window_end"))


def month_windows_between(spark: SparkSession, start, end) -> DataFrame:
    """Month windows covering the literal range [start, end]."""
    bounds = spark.range(1).select(F.lit(as_date(start)).alias("start"),
                                   F.lit(as_date(end)).alias("end"))
    return windows_of(bounds)


def month_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month windows over the span of reporting days in the hits."""
    hits = Tables(spark, source_dir).hits()
    bounds = hits.agg(F.min("day_dt").alias("start"), F.max("day_dt").alias("end"))
    return windows_of(bounds)


def next_month_window(current, last) -> tuple[F.Column, F.Column]:
    """(start, end) of the month after ``current``, clipped to ``last``.

    Both are NULL when that month starts after ``last``: the range is done.
    """
    cur = F.col(current) if isinstance(current, str) else current
    lst = F.col(last) if isinstance(last, str) else last
    start = F.date_add(F.last_day(cur), 1)
    end = F.least(F.last_day(start), lst)
    done = start > lst
    return F.when(~done, start), F.when(~done, end)
