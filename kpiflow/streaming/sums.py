"""Running sums of a stream, kept in files by day and micro-batch.

Each micro-batch adds its own partial sums to the store: a parquet table with
one folder per day and batch. A total is the sum of a day's partials, so no
streaming state is held, a late hit costs one small file in its day, and days
that get no hits are never read again. A replayed batch replaces its own
folders and counts once.

Once a day has many partials, the next batch for it stores the sum of all of
them instead of its own part only, marked as a total; readers start from the
latest one. The number of files read for a day so stays bounded however long
its hits keep arriving. Files behind a total are no longer read.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.sources.sinks import overwrite_partitions
from kpiflow.streaming.source import path_exists

#: Partials of one day after which a batch stores the day's total.
MOST_PARTIALS = 32


@dataclass(frozen=True)
class SumStore:
    """A store in ``folder`` with sums ``sums`` by the day column and the other keys."""

    folder: str
    day: str
    keys: tuple[T.StructField, ...]
    sums: tuple[T.StructField, ...]
    most_partials: int = MOST_PARTIALS

    @property
    def schema(self) -> T.StructType:
        return T.StructType([*self.keys, *self.sums, T.StructField(self.day, T.DateType()),
                             T.StructField("batch_id", T.LongType()), T.StructField("is_total", T.BooleanType())])

    def add(self, rows: DataFrame, batch_id: int) -> list[_dt.date]:
        """Add the partial sums of a batch and return the days that it changes.

        ``rows`` has the day, the keys and one value per sum; rows of equal keys are added up, NULL
        keys are groups and NULL values are skipped. The days of a batch reach the driver, one
        value per calendar day.
        """
        spark = rows.sparkSession
        partial = self._summed(rows).withColumns({"batch_id": F.lit(batch_id).cast("long"), "is_total": F.lit(False)}).checkpoint()
        days = [r[0] for r in partial.select(self.day).distinct().collect()]
        earlier = self._read(spark, days)
        if earlier is not None:
            earlier = earlier.where(F.col("batch_id") < batch_id)
            counts = self._current(earlier).groupBy(self.day).agg(F.countDistinct("batch_id").alias("n"))
            full = [r[0] for r in counts.where(F.col("n") >= self.most_partials).collect()]
            if full:
                due = F.col(self.day).isin(*full)
                total = self._summed(self._current(earlier.where(due)).select(*rows.columns)
                                     .unionByName(partial.where(due).select(*rows.columns)))
                partial = partial.where(~due).unionByName(
                    total.withColumns({"batch_id": F.lit(batch_id).cast("long"), "is_total": F.lit(True)}))
        overwrite_partitions(partial.select(*self.schema.names), self.folder, [self.day, "batch_id", "is_total"])
        return days

    def totals(self, spark: SparkSession, days: list[_dt.date]) -> DataFrame | None:
        """Sums by day and keys of the given days; None if the store has none of them."""
        stored = self._read(spark, days)
        return None if stored is None else self._summed(self._current(stored))

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.day, *(k.name for k in self.keys)).agg(
            *(F.sum(s.name).cast(s.dataType).alias(s.name) for s in self.sums))

    def _read(self, spark: SparkSession, days: list[_dt.date]) -> DataFrame | None:
        """All that is stored for some days; only their folders are listed."""
        folders = [f"{self.folder}/{self.day}={day.isoformat()}" for day in days]
        folders = [f for f in folders if path_exists(spark, f)]
        if not folders:
            return None
        return spark.read.schema(self.schema).option("basePath", self.folder).parquet(*folders)

    def _current(self, stored: DataFrame) -> DataFrame:
        """Without the partials that a later total of their day covers."""
        totals = stored.where("is_total").groupBy(self.day).agg(F.max("batch_id").alias("first")).collect()
        behind = F.lit(False)
        for first in {r["first"] for r in totals}:
            covered = [r[self.day] for r in totals if r["first"] == first]
            behind = behind | (F.col(self.day).isin(*covered) & (F.col("batch_id") < first))
        return stored.where(~behind)
