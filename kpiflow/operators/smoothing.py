"""Linear (double exponential) smoothing of daily series, one series per key.

The recursion is sequential in time, so each series runs in one pandas
call via ``applyInPandas``. A series is one value per calendar day of one
key, so its length is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def holt_smoothing(series: DataFrame, key: str, day: str, value: str,
                   alpha: float = 0.3, beta: float = 0.1) -> DataFrame:
    """Level, trend and next-day projection for each key's gap-free daily series."""
    out_schema = T.StructType([
        series.schema[key], T.StructField(day, T.DateType()), T.StructField(value, T.LongType()),
        T.StructField("level", T.DoubleType()), T.StructField("trend", T.DoubleType()),
        T.StructField("projection", T.DoubleType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # Self-contained so the function ships to Python workers by value.
        pdf = pdf.sort_values(day)
        xs = pdf[value].to_numpy(dtype="float64")
        level = np.zeros(len(xs))
        trend = np.zeros(len(xs))
        for i, x in enumerate(xs):
            if i == 0:
                level[i] = x
                continue
            level[i] = alpha * x + (1 - alpha) * (level[i - 1] + trend[i - 1])
            trend[i] = beta * (level[i] - level[i - 1]) + (1 - beta) * trend[i - 1]
        return pd.DataFrame({key: pdf[key].to_numpy(), day: pdf[day].to_numpy(),
                             value: pdf[value].to_numpy(dtype="int64"), "level": level,
                             "trend": trend, "projection": level + trend})

    return series.select(key, day, F.col(value).cast("long").alias(value)) \
        .groupBy(key).applyInPandas(run, out_schema)


def calendar_fill(daily: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Every calendar day from each key's first to last day, 0 where missing."""
    span = daily.groupBy(key).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = span.select(key, F.explode(F.sequence("_lo", "_hi")).alias(day))
    return days.join(daily, [key, day], "left") \
        .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long"))
