"""Exact top-k search by inner product with a k-d tree per shard of the vectors.

Vectors are dealt to shards of bounded size. A shard's tree splits its vectors at the median
of their widest dimension and keeps a tight bounding box per node. A query visits the nodes
best first, by the highest inner product that a box allows, and stops when that falls below
the k-th best score found so far. The shards' best rows are then merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from kpiflow.llm.vectors import is_finite, matrix, unpack

#: Vectors of a shard, of a tree's leaf, and queries that travel together.
SHARD_ROWS, LEAF_ROWS, QUERY_ROWS = 16_384, 256, 4_096
#: About so many queries search a shard in one task; further ones search a copy of it.
TASK_QUERIES = 65_536


def scaled_integers(rows: np.ndarray) -> np.ndarray:
    """floor(256 * x), kept as doubles, in which sums of products below 2**53 are exact."""
    return np.floor(256.0 * rows)


class KdTree:
    """Median splits on the widest dimension, with a bounding box for every node."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        order, self.low, self.high, self.first_id, self.children, self.span = np.arange(len(ids)), [], [], [], [], []

        def build(begin: int, end: int) -> int:
            part = order[begin:end]
            box = rows[part]
            low, high, node = box.min(axis=0), box.max(axis=0), len(self.span)
            self.low.append(low)
            self.high.append(high)
            self.first_id.append(int(ids[part].min()))
            self.span.append((begin, end))
            self.children.append(())
            if end - begin > LEAF_ROWS:
                widest = int(np.argmax(high - low)) if rows.shape[1] else 0
                key = (ids[part], box[:, widest]) if rows.shape[1] else (ids[part],)
                order[begin:end] = part[np.lexsort(key)]
                middle = (begin + end) // 2
                self.children[node] = (build(begin, middle), build(middle, end))
            return node

        build(0, len(ids))
        self.ids, self.rows = ids[order], rows[order]
        self.low, self.high = np.stack(self.low), np.stack(self.high)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id and the ids and scores of its k best vectors, ties to smaller ids."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for own, query, bound in zip(query_ids, queries, bounds):
            best_ids, best = np.empty(0, "i8"), np.empty(0)
            ahead = [(-bound[0], self.first_id[0], 0)]
            while ahead:
                below, first_id, node = heapq.heappop(ahead)
                if len(best) == k and (-below, -first_id) < (best[-1], -best_ids[-1]):
                    if -below < best[-1]:
                        break
                    continue
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(ahead, (-bound[child], self.first_id[child], child))
                    continue
                begin, end = self.span[node]
                scores, ids = self.rows[begin:end] @ query, self.ids[begin:end]
                good = (scores >= best[-1] if len(best) == k else np.full(len(ids), True)) & (ids != own)
                ids, scores = np.concatenate([best_ids, ids[good]]), np.concatenate([best, scores[good]])
                order = np.lexsort((ids, -scores))[:k]
                best_ids, best = ids[order], scores[order]
            yield own, best_ids, best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The k vectors of highest integer inner product for every query row of the table.

    Components count as floor(256 * x). `is_query` picks the query rows; candidates are all
    rows but the query's own. Returns query_id, rank (from 1), the candidate's id as vec_id, and
    score; ties go to the smaller id, and a query has fewer rows only if there are fewer
    candidates. Vectors that are null or hold null or non-finite components take no part,
    shorter vectors count as padded with zeros, and an empty table gives an empty result.
    Ids must be unique; other columns are ignored.
    """
    usable = vectors.where(is_finite(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    size = usable.agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"), F.max(F.size("v")).alias("width")).first()
    shards, width = -(-size["n"] // SHARD_ROWS) or 1, size["width"] or 0
    turns = -(-size["asked"] // TASK_QUERIES) or 1

    def copies(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def pack(rows_in_block: int):
        def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = None
            for batch in batches:
                held = batch if held is None else pd.concat([held, batch])
                while len(held) >= rows_in_block:
                    yield one(held.iloc[:rows_in_block])
                    held = held.iloc[rows_in_block:]
            if held is not None and len(held):
                yield one(held)

        def one(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"ids": [rows["id"].to_numpy("i8").tobytes()],
                                 "rows": [scaled_integers(matrix(rows["v"], width)).tobytes()]})
        return packed

    kind = "ids binary, rows binary"
    stored = (usable.select("id", "v").repartition(shards, "id").mapInPandas(pack(SHARD_ROWS), kind)
              .select((F.spark_partition_id() % shards).alias("shard"), copies(turns).alias("turn"), "ids", "rows"))
    asked = (usable.where("asks").select("id", "v").repartition(max(turns, -(-shards // 4)), "id")
             .mapInPandas(pack(QUERY_ROWS), kind)
             .select(copies(shards).alias("shard"), (F.spark_partition_id() % turns).alias("turn"), "ids", "rows"))

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        for block in vectors.itertuples():
            tree = KdTree(np.frombuffer(block.ids, "i8"), unpack(block.rows, width))
            for asking in queries.itertuples():
                found += tree.search(np.frombuffer(asking.ids, "i8"), unpack(asking.rows, width), k)
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")
        return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                             "vec_id": np.concatenate([i for _, i, _ in found]),
                             "score": np.concatenate([s for _, _, s in found]).astype("i8")})

    # Grouping shuffles both sides. A join would broadcast the queries, whose copies Spark's size estimate leaves out.
    found = (stored.groupBy("shard", "turn").cogroup(asked.groupBy("shard", "turn"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
