"""Keep one row per key: the earliest (or latest) version by a time column.

Implemented as a grouped minimum (maximum) over a struct that leads with the
time column, so ties break deterministically on the remaining columns. Rows go
to their key's partition as they are read: most keys have one row, so sorting
and combining them before the shuffle would save nothing and spill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_time(df: DataFrame, key: str, time_col: str, latest: bool = False) -> DataFrame:
    """One row per ``key``: the row with the earliest ``time_col`` (latest when asked)."""
    others = [c for c in df.columns if c not in (key, time_col)]
    pick = F.max if latest else F.min
    packed = pick(F.struct(F.col(time_col), *[F.col(c) for c in others])).alias("_row")
    out = df.repartition(key).groupBy(key).agg(packed)
    return out.select(key, *[F.col(f"_row.{c}").alias(c) for c in [time_col] + others]) \
              .select(*df.columns)
