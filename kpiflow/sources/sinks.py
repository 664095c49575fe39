"""Writers: partitioned tables, CSV report folders, and read-back helpers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of the report folders: one header row, ISO dates, NULL as an
# empty unquoted field (an empty string is written as ""), fields with commas,
# quotes or line breaks quoted and inner quotes doubled.
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, an unquoted empty field becomes NULL and a quoted "" the empty
# string: the reader maps unquoted empties to ``nullValue`` and quoted ones to
# ``emptyValue``, so ``nullValue`` gets a marker that cannot occur in text.
WRITE_MIN_PARTITION_SIZE = "16k"

CSV_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST",
                        nullValue="\u0000", emptyValue="")


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a report as a CSV folder with a header row; returns ``path``.

    Reports are already aggregated; ``single_file`` coalesces to one part
    file for dashboard tools that want one file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report folder back with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_table_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The parquet table at ``path`` read with ``schema``, or None when it is absent."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None
    # Partition columns come last from the reader; restore the declared order.
    return df.select(*schema.fieldNames())


def overwrite_partitions(df: DataFrame, path: str, partition_cols, rebalance: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they were.

    The rebalance hint lets adaptive execution group rows by partition value
    into evenly sized tasks, so each partition gets few files and a large
    one is still split across tasks. Without ``rebalance`` every task writes
    the rows it has, which saves a shuffle where all belong to one partition.
    """
    conf = df.sparkSession.conf
    # Streaming micro-batches run with adaptive execution off, which would
    # ignore the hint and let every task write every partition folder. A
    # small output spread over many folders would otherwise be coalesced
    # into one task that writes every folder in turn; large outputs are far
    # above this size and are unaffected.
    overrides = {"spark.sql.adaptive.enabled": "true",
                 "spark.sql.adaptive.coalescePartitions.minPartitionSize": WRITE_MIN_PARTITION_SIZE}
    before = {k: conf.get(k, None) for k in overrides}
    for k, v in overrides.items():
        conf.set(k, v)
    try:
        dealt = df.hint("rebalance", *partition_cols) if rebalance else df
        (dealt.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(path))
    finally:
        for k, v in before.items():
            if v is None:
                conf.unset(k)
            else:
                conf.set(k, v)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned parquet table with its columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
