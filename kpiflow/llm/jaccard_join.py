"""Similar documents by the Jaccard similarity of their word shingles, with a token-group matrix.

Similar documents are put into groups, each group keeps the union of its members' shingles,
and a document is compared with the members of a group only if it has enough of that union:
an overlap below the threshold's share of the document's own shingles rules all of them out.

The join is exact. With all shingles in one fixed order, two linked documents share k of the
first n - ceil(threshold * n) + k shingles of each, for every k that their overlap reaches. Shingles that repeat often go last in that
order, so that common passages bring few documents together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.components import connected_components, cut_lineage, join_wanted, least_linked, likely_wanted, stored
from kpiflow.llm.words import in_parts, shingle_sets, split_words

#: Counters of the sketch of repeated shingles; it settles only the order, so it needn't grow.
SKETCH_CELLS = 1 << 20
#: Documents in a group.
GROUP_ROWS = 256
#: First shingles that two documents must share to be compared, or as many as their overlap must have.
LEAST_MET = 4

SIGNED = "i8"


def similar_documents(documents: DataFrame, percent: int, words_in_shingle: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents when 100 * intersection >= percent * union of their shingle sets.

    Words are the runs of anything but ASCII white space, with A-Z in lower case. Returns per
    row: the id (long), n_shingles (distinct shingles) and component_id (smallest id reachable by
    links, itself included). A text of fewer words than a shingle has its whole sequence as its
    one shingle; null texts and texts without words have none and link with nothing. Ids must
    be unique; other columns are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    common = _repeated(texts, words_in_shingle)
    sets = cut_lineage(texts.mapInArrow(
        _first_shingles(common, percent, words_in_shingle),
        "id long, n long, set_a long, set_b long, first array<long>"))
    same = ["set_a", "set_b"]
    classes = cut_lineage(sets.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.min("n").alias("n")))
    firsts = likely_wanted(sets.select("id", "first"), classes.select("id"))
    links = _links(texts, classes, firsts, percent, words_in_shingle)
    components = connected_components(links)
    per_class = (classes.select(*same, F.col("id").alias("least"))
                 .join(components, F.col("least") == F.col("id"), "left")
                 .select(*same, F.coalesce("component_id", "least").alias("component_id")))
    return (sets.select("id", "n", *same).join(per_class, same, "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(split_words(batch.column("text"), lower=True), size)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SKETCH_CELLS - 1)).astype(np.int64)


def _repeated(texts: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of a sketch cell were met in more than one text of a batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(SKETCH_CELLS, dtype=np.int64)
        for batch in in_parts(batches, 16 << 20):
            values = np.sort(_sets(batch, size)[0])
            again = np.flatnonzero(values[1:] == values[:-1])
            cells += np.bincount(_cells(values[again]), minlength=SKETCH_CELLS)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "n"])

    counted = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found, cells = counted.toArrow(), np.zeros(SKETCH_CELLS, dtype=np.int64)
    cells[found["cell"].to_numpy()] = found["n"].to_numpy()
    return cells


def _first_shingles(common: np.ndarray, percent: int, size: int):
    """For each text the size and a digest of its set, and its first shingles, common ones last."""
    shared = common.astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            values, bounds = _sets(batch, size)
            counts = np.diff(bounds)
            ranks, digests, first = shared[_cells(values)], [], []
            for begin, end in zip(bounds[:-1], bounds[1:]):
                own, n = values[begin:end], end - begin
                digests.append(hashlib.blake2b(own, digest_size=16).digest())
                overlap = -(-percent * n // 100)
                prefix = n - overlap + min(LEAST_MET, overlap)
                first.append(own[np.argsort(ranks[begin:end], kind="stable")[:prefix]])
            digest = np.frombuffer(b"".join(digests), dtype=SIGNED).reshape(-1, 2)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in first])]).astype("i4")
            flat = np.concatenate(first).view(SIGNED) if first else np.empty(0, SIGNED)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts.astype(SIGNED)), pa.array(digest[:, 0]),
                 pa.array(digest[:, 1]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["id", "n", "set_a", "set_b", "first"])

    return run


def _links(texts: DataFrame, classes: DataFrame, firsts: DataFrame, percent: int, size: int) -> DataFrame:
    """(id, to): enough links between different sets to connect each component."""
    firsts = firsts.select("id", F.explode("first").alias("shingle"))
    heads = firsts.groupBy("shingle").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last").drop("last")
    shared = cut_lineage(firsts.join(heads, "shingle"))
    members = shared.groupBy("id").agg(F.min("head").alias("head")).join(classes.select("id", "n"), "id")
    places = _places(members)
    token_groups = (shared.select("id", "shingle").join(places, "id").groupBy("shingle", "group")
                    .agg(F.min("n").alias("least"), F.max("n").alias("most")))
    other = token_groups.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("group", "least", "most")))
    pairs = stored(token_groups.join(other, "shingle")
                   .where((F.col("group") < F.col("group_2")) & (F.col("most") * 100 >= F.col("least_2") * percent)
                          & (F.col("most_2") * 100 >= F.col("least") * percent))
                   .groupBy("group", "group_2").agg(F.collect_set("shingle").alias("met_by"), F.least(
                       F.lit(LEAST_MET), F.ceil(F.least(F.min("least"), F.min("least_2")) * percent / 100)).alias("needed"))
                   .where(F.size("met_by") >= F.col("needed")))
    met = pairs.select("group").union(pairs.select("group_2")).distinct().withColumn("met", F.lit(True))
    sizes = places.groupBy("group").agg(F.count("*").alias("members"))
    wanted = places.join(sizes, "group").join(met, "group", "left").where("met or members > 1").select("id", "group")
    asked = pairs.select("group", F.col("group_2").alias("other"), "met_by", "needed").union(
        pairs.select("group_2", F.col("group").alias("other"), "met_by", "needed"))
    opened = (asked.unionByName(join_wanted(texts, wanted), allowMissingColumns=True)
              .repartition("group").sortWithinPartitions("group", F.col("id").asc_nulls_first())
              .mapInArrow(_open_groups(percent, size), "group long, other long, ids array<long>, bounds binary, "
                          "shingles binary, links array<struct<id: long, to: long>>")
              .select(F.least("group", "other").alias("a"), F.greatest("group", "other").alias("b"), "*"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = None
        for batch in batches:
            for r in batch.itertuples():
                if r.links is not None:
                    yield pd.DataFrame([tuple(link.values()) for link in r.links], columns=["id", "to"])
                elif one is None or (one.a, one.b) != (r.a, r.b):
                    one = r
                else:
                    yield compare_groups(_Group(one.ids, one.bounds, one.shingles), _Group(r.ids, r.bounds, r.shingles), percent)
                    one = None

    return cut_lineage(opened.repartition("a", "b").sortWithinPartitions("a", "b")
                       .mapInPandas(compare, "id long, to long").distinct())


def _places(members: DataFrame) -> DataFrame:
    """(id, n, group): groups of at most GROUP_ROWS documents of one head and alike size."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        group, last, held = (TaskContext.get().partitionId() << 32) - 1, None, 0
        for batch in batches:
            groups = []
            for head in batch.column("head").to_pylist():
                if head != last or held == GROUP_ROWS:
                    group, last, held = group + 1, head, 0
                held += 1
                groups.append(group)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), pa.array(groups, pa.int64())],
                                             ["id", "n", "group"])

    order = ["head", "n", "id"]
    return cut_lineage(members.repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInArrow(number, "id long, n long, group long"))


def _open_groups(percent: int, size: int):
    """The links within each group, and for every group that it met the members that can link there.

    Linked documents share some of their first shingles. So only members with enough of the shingles
    through which the two groups met can have links between them, and only their sets travel.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, asked, ids, sets = None, [], [], []

        def opened() -> Iterator[pa.RecordBatch]:
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype("i4").tobytes()
            group = _Group(ids, bounds, np.concatenate(sets).tobytes())
            yield _group_row(last, links=compare_groups(group, None, percent).to_dict("records"))
            for other, met_by, needed in asked:
                yield _group_row(last, other, *group.members_with(np.array(met_by, "i8").view("u8"), needed))

        for batch in in_parts(batches):
            values, bounds = _sets(batch, size)
            rows = zip(*(batch.column(c).to_pylist() for c in ("id", "group", "other", "met_by", "needed")))
            for row, (i, own, other, met_by, needed) in enumerate(rows):
                if own != last:
                    if ids:
                        yield from opened()
                    last, asked, ids, sets = own, [], [], []
                if other is not None:
                    asked.append((other, met_by, needed))
                else:
                    ids.append(i)
                    sets.append(values[bounds[row]: bounds[row + 1]])
        if ids:
            yield from opened()

    return build


def _group_row(group: int, other: int | None = None, ids: np.ndarray | None = None, bounds: bytes | None = None,
               shingles: bytes | None = None, links: list[dict] | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([group], pa.int64()), pa.array([other], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
         pa.array([bounds], pa.binary()), pa.array([shingles], pa.binary()),
         pa.array([links], pa.list_(pa.struct([("id", pa.int64()), ("to", pa.int64())])))],
        ["group", "other", "ids", "bounds", "shingles", "links"])


class _Group:
    """Members' ids and sets, and the union of the sets."""

    def __init__(self, ids: np.ndarray, bounds: bytes, shingles: bytes) -> None:
        self.ids, self.shingles = np.asarray(ids, dtype="i8"), np.frombuffer(shingles, "u8")
        self.sizes = np.diff(np.frombuffer(bounds, "i4")).astype("i8")
        self.owner = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.union, counts = np.unique(self.shingles, return_counts=True)
        self.repeated = self.union[counts > 1]

    def members_with(self, wanted: np.ndarray, least: int) -> tuple[np.ndarray, bytes, bytes]:
        """Ids, bounds and shingles of the members that have at least so many of the wanted shingles."""
        found = self.owner[np.isin(self.shingles, wanted)]
        chosen = np.flatnonzero(np.bincount(found, minlength=len(self.ids)) >= least)
        bounds = np.concatenate([[0], np.cumsum(self.sizes[chosen])]).astype("i4").tobytes()
        return self.ids[chosen], bounds, self.shingles[np.isin(self.owner, chosen)].tobytes()


def compare_groups(a: _Group, b: _Group | None, percent: int) -> pd.DataFrame:
    """Links between two groups, or within one (b is None): each linked id with the least it reaches."""
    within = b is None
    b = a if within else b
    common = a.repeated if within else np.intersect1d(a.union, b.union, assume_unique=True)
    rows_a, rows_b = _overlaps(a, common, percent), _overlaps(b, common, percent)
    none = pd.DataFrame({"id": np.empty(0, "i8"), "to": np.empty(0, "i8")})
    if not len(rows_a[0]) or not len(rows_b[0]) or within and len(a.ids) < 2:
        return none
    (open_a, has_a), (open_b, has_b) = rows_a, rows_b
    both = (has_a @ has_b.T).astype("i8")
    union = a.sizes[open_a][:, None] + b.sizes[open_b][None, :] - both
    linked = 100 * both >= percent * union
    if within:
        np.fill_diagonal(linked, False)
    to_a, to_b = least_linked(linked, a.ids[open_a], b.ids[open_b])
    ids, to = np.concatenate([a.ids[open_a], b.ids[open_b]]), np.concatenate([to_a, to_b])
    return pd.DataFrame({"id": ids, "to": to})[ids != to]


def _overlaps(group: _Group, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Members with enough of the other group's union to link there, and which of it they have."""
    place = np.searchsorted(common, group.shingles)
    place[place == len(common)] = 0
    found = common[place] == group.shingles if len(common) else np.zeros(len(place), bool)
    overlap = np.bincount(group.owner[found], minlength=len(group.ids))
    qualifies = 100 * overlap >= percent * group.sizes
    members = np.flatnonzero(qualifies)
    has = np.zeros((len(group.ids), len(common)), dtype=np.float32)
    has[group.owner[found], place[found]] = 1
    return members, has[members]


def shingle_duplicates(spark, source_dir: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles have a similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), 85, 4)
