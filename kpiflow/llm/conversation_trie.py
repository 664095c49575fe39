"""The trie of conversations that begin alike: what their common beginnings save.

A node of the trie is a sequence of turns with which at least one conversation begins. Turns stand
as ids in positional columns, and one ROLLUP over these columns adds up all beginnings together. A
conversation that is longer than the columns goes on in a further row of columns, which is keyed by
the node that the row before it reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.llm.components import cut_lineage

#: Turns in one row of positional columns.
COLUMNS = 8
SLOTS = [f"t{i}" for i in range(COLUMNS)]
#: Ids of conversations that are joined to one text before they are hashed, as a power of two.
PART_BITS = 10

ROLLUP = f"""
SELECT node, {", ".join(SLOTS)}, grouping_id() AS rolled, count(*) AS n_convs, {{measures}}
FROM {{blocks}} GROUP BY node, ROLLUP({", ".join(SLOTS)})"""


def _step(position: Column, turn: Column, lane: str) -> Column:
    """What a turn at a position adds to one of the two hashes of a path."""
    parts = [position.cast("bigint"), turn["a"], turn["b"]]
    return F.xxhash64(*(parts if lane == "a" else reversed(parts)))


def _xor(columns: list[Column]) -> Column:
    return reduce(lambda x, y: x.bitwiseXOR(y), columns)


def _reached(lane: str) -> Column:
    """The hash of the path that ends with the last filled column."""
    first = F.col("node.depth") + 1
    return _xor([F.col(f"node.{lane}")] + [F.when(F.col(t).isNull(), 0).otherwise(_step(first + i, F.col(t), lane))
                                           for i, t in enumerate(SLOTS)])


def _blocks(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, node, t0, t1, ...): turn ids by position, and the node before them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    chars = F.char_length(text).cast("bigint")
    ids = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, chars, role).alias("b"),
                                    chars.alias("chars")).alias("id"))
    so_far = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id")
    placed = ids.withColumn("position", F.row_number().over(so_far))
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = {lane: _step(F.col("position"), F.col("id"), lane) for lane in "ab"}
    before = F.struct((F.col("position") - 1).alias("depth"),
                      *(F.bit_xor(own[lane]).over(running).bitwiseXOR(own[lane]).alias(lane) for lane in "ab"),
                      (F.sum("id.chars").over(running) - F.col("id.chars")).alias("chars"))
    slot = (F.col("position") - 1) % COLUMNS
    return (placed.select("conv_id", "id", "position", before.alias("before"))
            .groupBy("conv_id", F.floor((F.col("position") - 1) / COLUMNS).alias("block"))
            .agg(F.min("before").alias("node"), *(F.max(F.when(slot == i, F.col("id"))).alias(t) for i, t in enumerate(SLOTS)))
            .drop("block"))


def _nodes(blocks: DataFrame, measures: str) -> DataFrame:
    """Every node with its measures: depth, path hashes (its own and its parent's) and the characters before its turn."""
    rolled = blocks.sparkSession.sql(ROLLUP.replace("{measures}", measures), blocks=blocks)
    filled = F.lit(COLUMNS) - F.bit_count("rolled")
    last = F.coalesce(*(F.col(t) for t in reversed(SLOTS)))
    depth = F.col("node.depth") + F.col("filled")
    chars = sum((F.coalesce(F.col(t)["chars"], F.lit(0)) for t in SLOTS), F.col("node.chars"))
    real = F.when(F.col("filled") == 0, F.col("node.depth") == 0).otherwise(
        F.element_at(F.array(*(F.col(t).isNotNull() for t in SLOTS)), F.greatest(F.col("filled"), F.lit(1))))
    return (rolled.withColumn("filled", filled.cast("int")).where(real)
            .withColumns({"depth": depth.cast("bigint"), "a": _reached("a"), "b": _reached("b"), "last": last})
            .select("depth", "a", "b", *(F.when(F.col("depth") > 0, F.col(lane).bitwiseXOR(_step(F.col("depth"), F.col("last"), lane)))
                                         .alias(f"parent_{lane}") for lane in "ab"),
                    (chars - F.coalesce("last.chars", F.lit(0))).alias("chars_before"),
                    *(c for c in rolled.columns if c not in ("node", "rolled", *SLOTS))))


def _hashes_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node.

    Ids are joined to texts of bounded length first; a node's texts then pass through one hash in order.
    """
    texts = (ends.groupBy("a", "b", F.shiftright("conv_id", PART_BITS).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    return (texts.repartition("a", "b").sortWithinPartitions("a", "b", "part")
            .mapInArrow(digest, "a bigint, b bigint, ends_sha256 string"))


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations.

    `turns` has conv_id, turn (a number; nulls first), role and text; other columns are ignored, null
    roles and texts count as empty, and rows without conv_id are left out. Turns of the same number,
    repeated rows among them, all count, ordered by a hash of their content. `conversations` may name,
    in its column conv_id, conversations that are to be counted even if they have no turns.

    Returns, all long but the last: conv_id (the smallest of the conversations that begin with the
    node's turns) and depth (their number), which name the node; parent_conv_id (with depth - 1, the
    parent; null for the root, which is at depth 0); n_convs (conversations that begin so); n_children;
    n_leaves (childless nodes at or below this one); saved_tokens (characters of turns at or below
    this node that would be stored once instead of once for every conversation); ends_sha256 (SHA-256
    of the ascending, comma-joined ids of the conversations that end here). Without conversations
    there are no nodes.

    Each conversation owns the nodes whose smallest conversation it is: the end of its path. What it
    shares with smaller ones is the text before that, so sums over a node's conversations give the
    sums over the nodes below it.
    """
    blocks = _blocks(turns)
    if conversations is not None:
        root = F.struct(F.lit(0).alias("depth"), *(F.lit(0).cast("bigint").alias(c) for c in ("a", "b", "chars")))
        blocks = blocks.unionByName(
            conversations.select("conv_id").where("conv_id is not null").distinct()
            .join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select("conv_id", root.alias("node")),
            allowMissingColumns=True)
    blocks = cut_lineage(blocks)

    nodes = cut_lineage(_nodes(blocks, "min(conv_id) AS conv_id"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    linked = cut_lineage(nodes.join(parents, ["parent_a", "parent_b"], "left").join(children, ["a", "b"], "left")
                         .select("conv_id", "depth", "parent_conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"), "chars_before"))
    owners = linked.groupBy("conv_id").agg(
        F.min("chars_before").alias("shared"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))

    reached = [F.col("node.depth"), _reached("a").alias("a"), _reached("b").alias("b"),
               sum((F.coalesce(F.col(t)["chars"], F.lit(0)) for t in SLOTS), F.col("node.chars")).alias("chars")]
    ends = blocks.groupBy("conv_id").agg(F.max(F.struct(*reached)).alias("end"))
    shares = ends.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "end.chars").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = _nodes(blocks.join(shares, "conv_id"), """sum(shared) AS shared, sum(leaf) AS n_leaves,
        min(struct(conv_id, shared)) AS first""")
    hashes = _hashes_of_ends(ends.select("conv_id", "end.a", "end.b"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("chars_before")
    return (sums.select("a", "b", F.col("first.conv_id").alias("conv_id"), "depth", "n_convs", "n_leaves", saved.alias("saved_tokens"))
            .join(linked.drop("chars_before"), ["conv_id", "depth"]).join(hashes, ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
