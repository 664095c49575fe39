"""As-of lookups: for each probe date, the latest snapshot date on or before it.

The lookup has no business key: it dates a whole archive. Both inputs are
reduced to distinct dates first, whose count is bounded by the calendar (a
few hundred per year), so the ordered pass below touches a tiny table no
matter how many fact rows later join back on the probe date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(probes: DataFrame, probe_col: str, snapshots: DataFrame,
                        snap_col: str, out_col: str = "snapshot_date") -> DataFrame:
    """One row per distinct probe date with the latest snapshot date <= it (NULL if none)."""
    p = probes.select(F.col(probe_col).alias("_d")).where(F.col("_d").isNotNull()).distinct() \
        .select("_d", F.lit(None).cast("date").alias("_s"), F.lit(1).alias("_probe"))
    s = snapshots.select(F.col(snap_col).alias("_d")).where(F.col("_d").isNotNull()).distinct() \
        .select("_d", F.col("_d").alias("_s"), F.lit(0).alias("_probe"))
    # Snapshots sort before probes of the same date, which makes the lookup inclusive.
    w = (Window.orderBy("_d", "_probe")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = p.unionByName(s).withColumn(out_col, F.last("_s", ignorenulls=True).over(w))
    return marked.where(F.col("_probe") == 1).select(F.col("_d").alias(probe_col), out_col)
