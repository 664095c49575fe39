"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.session import checkpoint_root


CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Frames made and run within have their shuffle files deleted as soon as their job is done.

    Otherwise Spark keeps them until the driver collects garbage, which may be after the disks are full.
    """
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write the frame to the session's shared checkpoint folder and read it from there."""
    checkpoint_root(frame.sparkSession)
    with freed_shuffles(frame.sparkSession):
        return frame.select("*").checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like cut_lineage, but as a table whose size Spark knows when it plans joins with it."""
    folder = f"{checkpoint_root(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    with freed_shuffles(frame.sparkSession):
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


#: Bits that tell which ids may be wanted.
ID_BITS = 1 << 24


def likely_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows whose long column id is in `wanted`, and few others, without a shuffle of the rows.

    A broadcast bit array of fixed size tells which ids, modulo its length, are wanted; with very
    many ids it drops fewer of the others.
    """
    word = F.shiftright(F.pmod("id", F.lit(ID_BITS)), 6).alias("word")
    bits = wanted.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(id, 64) as int))")).alias("bits"))
    return (rows.withColumn("word", word).join(F.broadcast(bits), "word")
            .where(F.getbit("bits", F.pmod("id", F.lit(64)).cast("int")) == 1).drop("word", "bits"))


def join_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Inner join of wide rows with a table of wanted ids, which shuffles few of the other rows."""
    return likely_wanted(rows, wanted).join(wanted, "id")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    `links` has two long columns; direction, repeats, self-links and nulls don't matter. Returns
    (id, component_id) for ids that have a link to another id.

    Each round maps every node to its neighbour of least priority (a hash that changes
    by round, so that chains shrink as fast as stars) and keeps the links between the
    nodes that are left, a constant share fewer each time. Counts and minima are
    pre-aggregated, so a node with very many links is no bottleneck.

    Each round's tables are written and read again. A checkpoint would keep what Spark knows of their
    partitioning, which multiplies with every join and after some rounds takes minutes to plan.
    """
    a, b = links.columns
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where("a <> b").distinct())
    if edges.isEmpty():
        return _no_labels(links.sparkSession)
    labels, turn = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = (both.groupBy("a")
                .agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("p"), "b")).alias("near"))
                .select("a", F.when(F.struct(F.xxhash64("a", F.lit(turn)).alias("p"),
                                             F.col("a").alias("b")) < F.col("near"), F.col("a"))
                        .otherwise(F.col("near.b")).alias("to")))
        step = stored(step)
        edges = stored(
            edges.join(step, "a").select(F.col("to").alias("x"), "b")
            .join(step.withColumnRenamed("a", "b"), "b")
            .select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
            .where("a <> b").distinct())
        if labels is None:
            labels = step.select(F.col("a").alias("id"), F.col("to").alias("root"))
        else:
            labels = (labels.join(step.withColumnRenamed("a", "root"), "root", "left")
                      .select("id", F.coalesce("to", "root").alias("root")))
        turn += 1
        if turn % 4 == 0:  # a plan of all rounds would fill the driver
            labels = stored(labels)
    labels = stored(labels)
    least = labels.groupBy("root").agg(F.min("id").alias("component_id"))
    return labels.join(least, "root").select("id", "component_id")


def _no_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField("id", T.LongType()),
                                                   T.StructField("component_id", T.LongType())]))


def least_linked(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a matrix of links can reach through it."""
    none = np.iinfo("i8").max
    least_a, least_b = ids_a, ids_b
    while True:
        a = np.minimum(least_a, np.where(linked, least_b, none).min(axis=1))
        b = np.minimum(least_b, np.where(linked, a[:, None], none).min(axis=0))
        if (a == least_a).all() and (b == least_b).all():
            return a, b
        least_a, least_b = a, b
