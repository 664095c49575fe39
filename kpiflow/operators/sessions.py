"""Sessionisation of viewer activity by an inactivity gap.

Hits are first cut into sessions within (viewer, UTC day) slices, so one very
active viewer spreads over many tasks. The much smaller set of session
fragments is then stitched across day boundaries with the same gap rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.dates import MICROS_PER_DAY


def _cut(df: DataFrame, part_cols, start_col: str, end_col: str, gap_micros: int) -> DataFrame:
    """Number runs of intervals (ordered by start) whose gap to the furthest
    end seen so far is at most ``gap_micros``."""
    before = Window.partitionBy(*part_cols).orderBy(start_col, end_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(F.unix_micros(F.col(end_col))).over(before)
    gap = F.unix_micros(F.col(start_col)) - prev_end
    is_new = F.when(prev_end.isNull() | (gap > F.lit(gap_micros)), 1).otherwise(0)
    run = Window.partitionBy(*part_cols).orderBy(start_col, end_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_new", is_new).withColumn("_sid", F.sum("_new").over(run))


def sessionize(events: DataFrame, user: str, ts: str, measures: dict[str, str],
               gap_minutes: int = 30) -> DataFrame:
    """Sessions of ``user``: maximal runs whose consecutive events are at most
    ``gap_minutes`` apart. ``measures`` maps output name to a summed column.

    Returns user, session_start, session_end, hits and the summed measures
    (NULL when every term is NULL).
    """
    gap = gap_minutes * 60 * 1_000_000
    ev = events.select(F.col(user), F.col(ts).alias("_ts"),
                       *[F.col(src).alias(name) for name, src in measures.items()])
    ev = ev.withColumn("_bucket", F.floor(F.unix_micros("_ts") / F.lit(MICROS_PER_DAY)))
    ev = ev.withColumn("_end", F.col("_ts"))
    cut = _cut(ev, [user, "_bucket"], "_ts", "_end", gap)
    frags = (cut.groupBy(user, "_bucket", "_sid")
             .agg(F.min("_ts").alias("_start"), F.max("_ts").alias("_end"),
                  F.count(F.lit(1)).alias("hits"),
                  *[F.sum(name).alias(name) for name in measures]))
    return stitch_fragments(frags, user, gap_minutes, tuple(measures))


def stitch_fragments(frags: DataFrame, user: str, gap_minutes: int = 30,
                     measures: tuple[str, ...] = ("starts", "watch_sec")) -> DataFrame:
    """Merge session fragments (``_start``, ``_end``, ``hits`` and summed
    measures) of each user whose gaps are at most ``gap_minutes``.

    Fragments may overlap or nest; sums skip NULLs and stay NULL when every
    fragment's sum is NULL.
    """
    gap = gap_minutes * 60 * 1_000_000
    stitched = _cut(frags, [user], "_start", "_end", gap)
    return (stitched.groupBy(user, "_sid")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("hits").cast("bigint").alias("hits"),
                 *[F.sum(name).cast("bigint").alias(name) for name in measures])
            .drop("_sid"))
