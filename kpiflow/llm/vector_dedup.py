"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least t lie within eps = sqrt(2 - 2t) of each other. The
vectors are projected on their leading principal dimensions, sorted by the grid cells of
width eps that they fall into there, and cut into blocks of consecutive vectors. Only
blocks whose bounding boxes come within eps of each other are joined, and such a join
splits both sequences in halves and skips the halves that are provably too far apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.components import connected_components, cut_lineage, least_linked
from kpiflow.llm.vectors import is_finite, matrix, unpack

#: Principal dimensions that the order and the bounding boxes use.
LEADING = 8
#: Vectors in a block, and in the intervals that are compared outright.
BLOCK_ROWS, LEAF_ROWS = 512, 128

BLOCKS = ("block long, label string, width int, first_cell int, last_cell int, low array<double>, "
          "high array<double>, ids binary, copies binary, near binary, vectors binary")


def near_duplicate_vectors(vectors: DataFrame, threshold: float, id_column: str = "vec_id",
                           vector_column: str = "embedding",
                           label_column: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least `threshold` (between 0 and 1).

    Returns one row per input row: the id (long), n_links (other vectors linked directly),
    component_id (smallest id reachable by links, itself included) and kept (true for the
    vector whose id that is). Rows with a null label, and vectors that are null, empty, all
    zero, or hold null or non-finite components, link with nothing; so do vectors of
    different length. Equal vectors are compared once and counted as often as they occur.
    Other columns are ignored; an empty table gives an empty result. Ids must be unique.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"),
                          F.col(label_column).cast("string").alias("label"))
    usable = rows.where(F.col("label").isNotNull() & is_finite(F.col("v"))
                        & F.exists("v", lambda x: x != 0))
    classes = cut_lineage(usable.groupBy("label", "v").agg(F.min("id").alias("first"),
                                                           F.count("*").alias("copies")))
    found = cut_lineage(_linked(_blocks(classes, threshold), threshold))
    near = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "to"))
    per_class = (classes.join(near, classes["first"] == near["id"], "left").drop("id")
                 .join(components, F.col("first") == components["id"], "left")
                 .select("label", "v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
                         F.coalesce("component_id", "first").alias("component")))
    joined = usable.join(per_class, ["label", "v"]).select("id", "n", "component")
    return (joined.unionByName(_unusable(rows))
            .select(F.col("id").alias(id_column), F.col("n").alias("n_links"),
                    F.col("component").alias("component_id"),
                    (F.col("id") == F.col("component")).alias("kept")))


def _unusable(rows: DataFrame) -> DataFrame:
    """Rows that can't link, each its own component."""
    fits = F.col("label").isNotNull() & is_finite(F.col("v")) & F.exists("v", lambda x: x != 0)
    return rows.where(~F.coalesce(fits, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n"), F.col("id").alias("component"))


def principal_dimensions(classes: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the leading eigenvectors of the unit vectors' second moments."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, group in batch.groupby(batch["v"].map(len)):
                unit = _unit(matrix(group["v"], width))
                sums[width] = sums.get(width, 0) + unit.T @ unit
        for width, total in sums.items():
            yield pd.DataFrame({"width": width, "place": np.arange(total.size), "x": total.ravel()})

    summed = (classes.select("v").mapInPandas(moments, "width int, place int, x double")
              .groupBy("width", "place").agg(F.sum("x").alias("x")).toPandas())
    bases = {}
    for width, group in summed.groupby("width"):
        moment = np.zeros(width * width)
        moment[group["place"]] = group["x"]
        _, axes = np.linalg.eigh(moment.reshape(width, width))
        bases[int(width)] = axes[:, ::-1][:, :LEADING]
    return bases


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _reach(threshold: float) -> float:
    """The distance within which linked unit vectors lie, with room for rounding."""
    return math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6


def _blocks(classes: DataFrame, threshold: float) -> DataFrame:
    """Blocks of vectors that follow each other in grid order, with their bounding boxes."""
    bases, eps = principal_dimensions(classes), _reach(threshold)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, group in batch.groupby(batch["v"].map(len)):
                unit = _unit(matrix(group["v"], width))
                near = unit @ bases[width]
                cells = np.floor(near / eps).astype(int)
                yield pd.DataFrame({"label": group["label"], "width": width, "cells": list(cells),
                                    "first": group["first"], "copies": group["copies"],
                                    "near": list(near), "unit": list(unit)})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        made = TaskContext.get().partitionId() << 32
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            groups = [g for _, g in held.groupby(["label", "width"], sort=False)]
            held = None
            for k, group in enumerate(groups):
                for at in range(0, len(group), BLOCK_ROWS):
                    part = group.iloc[at: at + BLOCK_ROWS]
                    if k == len(groups) - 1 and len(part) < BLOCK_ROWS:
                        held = part
                        continue
                    yield _block(made, part)
                    made += 1
        if held is not None:
            yield _block(made, held)

    placed = classes.mapInPandas(place, "label string, width int, cells array<int>, first long, "
                                        "copies long, near array<double>, unit array<double>")
    order = ["label", "width", "cells", "first"]
    return cut_lineage(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInPandas(pack, BLOCKS))


def _block(name: int, rows: pd.DataFrame) -> pd.DataFrame:
    near = np.stack(rows["near"])
    cells = [c[0] for c in rows["cells"]]
    return pd.DataFrame({
        "block": [name], "label": [rows["label"].iloc[0]], "width": [rows["width"].iloc[0]],
        "first_cell": [min(cells)], "last_cell": [max(cells)],
        "low": [near.min(axis=0)], "high": [near.max(axis=0)],
        "ids": [rows["first"].to_numpy("i8").tobytes()], "copies": [rows["copies"].to_numpy("i8").tobytes()],
        "near": [near.tobytes()], "vectors": [np.stack(rows["unit"]).tobytes()]})


def _linked(blocks: DataFrame, threshold: float) -> DataFrame:
    """(id, links, to): copies linked with id in one pair of intervals, and an id in its component."""
    eps = _reach(threshold)
    boxes = blocks.select("block", "label", "width", "first_cell", "last_cell", "low", "high")
    one = boxes.withColumn("cell", F.explode(F.sequence("first_cell", "last_cell")))
    two = (boxes.select(*(F.col(c).alias(f"{c}_2") for c in boxes.columns))
           .withColumn("cell", F.explode(F.sequence(F.col("first_cell_2") - 1, F.col("last_cell_2") + 1))))
    gaps = F.zip_with(F.zip_with("low", "high_2", lambda a, b: a - b),
                      F.zip_with("low_2", "high", lambda a, b: a - b),
                      lambda a, b: F.greatest(a, b, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)
    pairs = (one.join(two, (one["cell"] == two["cell"]) & (F.col("label") == F.col("label_2"))
                      & (F.col("width") == F.col("width_2")) & (F.col("block") <= F.col("block_2")))
             .where(distance <= eps * eps).select("block", "block_2").distinct())
    payload = ["ids", "copies", "near", "vectors"]
    full = (pairs.join(blocks.select("block", "width", *payload), "block")
            .join(blocks.select(F.col("block").alias("block_2"),
                                *(F.col(c).alias(f"{c}_2") for c in payload)), "block_2"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                a = _Interval(pair.ids, pair.copies, pair.near, pair.vectors, pair.width)
                b = a if pair.block == pair.block_2 else _Interval(
                    pair.ids_2, pair.copies_2, pair.near_2, pair.vectors_2, pair.width)
                yield from join_intervals(a, b, threshold, eps)

    return full.mapInPandas(join, "id long, links long, to long")


class _Interval:
    """Consecutive vectors of a block."""

    def __init__(self, ids: bytes, copies: bytes, near: bytes, vectors: bytes, width: int) -> None:
        self.ids, self.copies = np.frombuffer(ids, "i8"), np.frombuffer(copies, "i8")
        self.vectors, self.near = unpack(vectors, width), unpack(near, min(width, LEADING))

    def halves(self) -> list[_Interval]:
        middle, out = len(self.ids) // 2, []
        for part in (slice(middle), slice(middle, None)):
            half = object.__new__(_Interval)
            half.ids, half.copies = self.ids[part], self.copies[part]
            half.vectors, half.near = self.vectors[part], self.near[part]
            out.append(half)
        return out


def join_intervals(a: _Interval, b: _Interval, threshold: float, eps: float) -> Iterator[pd.DataFrame]:
    """Join two intervals by halves, skipping those whose boxes lie more than eps apart."""
    gap = np.maximum(a.near.min(axis=0) - b.near.max(axis=0), b.near.min(axis=0) - a.near.max(axis=0))
    if (np.maximum(gap, 0) ** 2).sum() > eps * eps:
        return
    if max(len(a.ids), len(b.ids)) > LEAF_ROWS:
        if a is b:
            one, two = a.halves()
            for x, y in ((one, one), (one, two), (two, two)):
                yield from join_intervals(x, y, threshold, eps)
            return
        for x in a.halves() if len(a.ids) > LEAF_ROWS else [a]:
            for y in b.halves() if len(b.ids) > LEAF_ROWS else [b]:
                yield from join_intervals(x, y, threshold, eps)
        return
    linked = a.vectors @ b.vectors.T >= threshold
    if a is b:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return
    to_a, to_b = least_linked(linked, a.ids, b.ids)
    yield _links(a.ids, linked @ b.copies, to_a, linked.any(axis=1))
    if a is not b:
        yield _links(b.ids, a.copies @ linked, to_b, linked.any(axis=0))


def _links(ids: np.ndarray, links: np.ndarray, to: np.ndarray, has: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"id": ids[has], "links": links[has], "to": to[has]})


def embedding_duplicates(spark, source_dir: str) -> DataFrame:
    """Near-duplicate classes of the embeddings table, within labels at a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), 0.93)
