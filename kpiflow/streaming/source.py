"""The playback-hit stream and how its jobs run.

Hits arrive as parquet files in a folder; the stream reads them with the
declared schema in arrival (file) order. Sinks are partitioned parquet
tables updated from ``foreachBatch``: each micro-batch replaces whole
partitions, so replaying a batch after a restart gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions.dates import MICROS_PER_DAY
from kpiflow.sources.tables import VIDEO_HITS


def hit_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of hits from the parquet files in ``folder``.

    ``file_pattern`` restricts the files read (e.g. ``video_hits*.parquet``);
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(VIDEO_HITS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether a path, or ``folder`` a folder, exists in whatever file system Spark reads it from."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(where) and (not folder or store.getFileStatus(where).isDirectory())


def stream_folder_of(spark: SparkSession, hits_path: str) -> tuple[str, str]:
    """(folder, file pattern) that streams exactly the file or folder ``hits_path``."""
    if hits_path.endswith(".parquet") and not path_exists(spark, hits_path, folder=True):
        return os.path.dirname(hits_path), os.path.basename(hits_path)
    return hits_path, "*.parquet"


def utc_day(ts) -> F.Column:
    """Calendar day (UTC) of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def run_to_completion(df: DataFrame, batch_fn, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now through ``batch_fn`` and stop.

    Progress (source offsets and aggregation state) lives in ``checkpoint``;
    starting again with the same folder resumes where the last run ended.
    """
    q = (df.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
