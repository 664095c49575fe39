"""Cluster vectors around centroids, with distances looked up in dictionaries of subvectors.

Vectors are rounded to a grid and cut into pairs of dimensions. A shard of vectors stores each
distinct pair once per block, and codes in place of the vectors; no information is lost. A round
computes the distance of every distinct pair to all centroids once, and a vector's distance is the
sum of the entries that its codes name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.components import cut_lineage
from kpiflow.llm.vectors import is_finite

#: Grid components are kept within this distance of 0, so that distances and their sums stay exact.
FARTHEST = 1 << 20
#: Vectors of one shard at most; their codes fit 16 bits.
SHARD_ROWS = 1 << 14
#: Summed distances stop here.
LARGEST = (1 << 63) - 1

SHARDS = "ids array<bigint>, codes binary, pairs binary, sizes binary"
TOTALS = "cluster int, members bigint, inertia string, sums array<bigint>"


def to_grid(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, as integers."""
    return np.clip(np.floor(values.astype("f8") * scale), -FARTHEST, FARTHEST).astype("i8")


def encode(batch: pa.RecordBatch, width: int, scale: int) -> pa.RecordBatch:
    """One shard: the ids of its vectors, the distinct pairs of each block, and the vectors' codes."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    grid = to_grid(values.reshape(len(batch), width), scale)
    if width % 2:
        grid = np.pad(grid, ((0, 0), (0, 1)))
    keys = grid[:, ::2] * (4 * FARTHEST) + grid[:, 1::2]
    codes, pairs = np.empty(keys.shape, "u2"), []
    for block in range(keys.shape[1]):
        _, first, codes[:, block] = np.unique(keys[:, block], return_index=True, return_inverse=True)
        pairs.append(grid[first, 2 * block: 2 * block + 2])
    return pa.RecordBatch.from_arrays(
        [pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([codes.tobytes()], pa.binary()),
         pa.array([np.concatenate(pairs).astype("i4").tobytes()], pa.binary()),
         pa.array([np.array(list(map(len, pairs)), "i4").tobytes()], pa.binary())], ["ids", "codes", "pairs", "sizes"])


class Shard:
    """A stored shard, opened for one pass."""

    def __init__(self, row: dict, width: int) -> None:
        self.ids, self.width = row["ids"], width
        self.pairs = np.frombuffer(row["pairs"], "i4").reshape(-1, 2).astype("i8")
        self.sizes = np.frombuffer(row["sizes"], "i4")
        codes = np.frombuffer(row["codes"], "u2").reshape(-1, len(self.sizes))
        self.codes = codes + (np.cumsum(self.sizes) - self.sizes)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's nearest centroid, the smaller number if tied, and its squared distance."""
        padded = np.pad(centroids, ((0, 0), (0, self.width % 2))).reshape(len(centroids), -1, 2)
        block = np.repeat(np.arange(len(self.sizes)), self.sizes)
        distances = ((self.pairs[:, None, :] - padded[:, block].transpose(1, 0, 2)) ** 2).sum(axis=2)
        total = np.zeros((len(self.codes), len(centroids)), "i8")
        for codes in self.codes.T:
            total += distances[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def vectors(self) -> np.ndarray:
        """The grid vectors that the codes stand for."""
        return self.pairs[self.codes].reshape(len(self.codes), -1)[:, : self.width]


def in_shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Shard]:
    for batch in batches:
        for row in range(len(batch)):
            yield Shard(batch.slice(row, 1).to_pylist()[0], width)


def cluster_totals(shards: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Of every cluster that has vectors: their number, summed distance and summed components."""
    count, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums, inertia = np.zeros(count, "i8"), np.zeros((count, width), "i8"), [0] * count
        for shard in in_shards(batches, width):
            cluster, distance = shard.nearest(centroids)
            vectors = shard.vectors()
            for c in np.unique(cluster).tolist():
                own = cluster == c
                members[c] += own.sum()
                sums[c] += vectors[own].sum(axis=0)
                inertia[c] += int(distance[own].sum())
        rows = [{"cluster": c, "members": int(members[c]), "inertia": str(inertia[c]), "sums": sums[c].tolist()}
                for c in np.flatnonzero(members).tolist()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("cluster", pa.int32()), ("members", pa.int64()), ("inertia", pa.string()), ("sums", pa.list_(pa.int64()))]))

    parts = shards.mapInArrow(add_up, TOTALS)
    rows = parts.groupBy("cluster").agg(
        F.sum("members").alias("members"), F.sum(F.col("inertia").cast("decimal(38,0)")).alias("inertia"),
        F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")).collect()
    return {r["cluster"]: (r["members"], int(r["inertia"]), r["sums"]) for r in rows}


def cluster_vectors(vectors: DataFrame, width: int, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: str = "1",
                    id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every vector of `width` finite components to the nearest of up to `clusters` centroids.

    Components x become floor(scale * x), at most about a million away from 0. The centroids start
    as the vectors whose ids have the smallest SHA-256 of "seed:id"; equal ids are told apart by
    their vectors. Each of `rounds` rounds replaces the centroids by the floored means of their
    vectors; a centroid without vectors stays.

    Returns two tables: (id, cluster, distance), with the squared distance, and (cluster, members,
    inertia, centroid), with the summed distance and the centroid's grid components. Vectors that
    are null, of another width, or hold null or non-finite components have no row. Repeated rows
    and rows without an id count as often as they occur. Other columns are ignored. Without usable
    vectors both tables are empty.
    """
    usable = (vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
              .where((F.size("vector") == width) & is_finite(F.col("vector"))))
    picked = usable.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(),
                            "vector").limit(clusters).collect()
    centroids = to_grid(np.array([r["vector"] for r in picked], "f8").reshape(-1, width), scale)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SHARD_ROWS):
                yield encode(batch.slice(at, SHARD_ROWS), width, scale)

    shards = cut_lineage(usable.mapInArrow(shard, SHARDS))
    totals = {}
    for turn in range(rounds + 1 if len(centroids) else 0):
        totals = cluster_totals(shards, centroids)
        if turn < rounds:
            for cluster, (members, _, sums) in totals.items():
                centroids[cluster] = [total // members for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in in_shards(batches, width):
            cluster, distance = one.nearest(centroids)
            yield pa.RecordBatch.from_arrays([pa.array(one.ids, pa.int64()), pa.array(cluster.astype("i4")), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    assigned = shards.mapInArrow(assign, "id bigint, cluster int, distance bigint")
    rows = []
    for cluster, centroid in enumerate(centroids.tolist()):
        members, inertia, _ = totals.get(cluster, (0, 0, None))
        rows.append((cluster, members, min(inertia, LARGEST), centroid))
    described = vectors.sparkSession.createDataFrame(rows, "cluster int, members bigint, inertia bigint, centroid array<bigint>")
    return assigned.withColumnRenamed("id", id_column), described


def embedding_clusters(spark, source_dir: str) -> DataFrame:
    """The embeddings table in 16 clusters, each row with its distance and the state of its cluster."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), width=64)
    inertia = sum(row["inertia"] for row in centroids.select("inertia").collect())
    described = centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(min(inertia, LARGEST)).cast("bigint").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
