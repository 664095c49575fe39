"""Encode texts as SentencePiece ids by N-best segmentation, and decode them.

The pieces that match a text form a lattice, in which a segmentation is a path. A forward pass
(Viterbi) finds the best score up to each place. These scores are exact estimates for an A* search
from the end backwards, which meets the segmentations in order of score.

No piece has a space after another character, so a text falls into units, each of spaces and
what follows them, and each distinct unit is segmented once and remembered. Long units, as in
languages without spaces, are cut again wherever no piece can cross. The best segmentations of a
whole text differ in few units: those whose second best is closest.

A segmentation scores the sum of its pieces' log probabilities. Models built by merging pairs
give each piece its rank instead, and the probability is estimated from that (see RANK_OFFSET).
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.llm.subwords import ranges
from kpiflow.llm.words import cut_batch, hash_spans, in_parts, utf8

#: Bytes of units (filled up to the same length) that one pass over the lattice takes.
PASS_BYTES = 400_000
#: Ids of units that a task remembers before it starts anew; this bounds its memory, not its results.
KNOWN_IDS = 2_000_000
#: Bytes of text that are encoded at once.
PART_BYTES = 2 << 20
#: Units of more bytes are cut where no piece crosses.
LONG_UNIT = 24
#: Pieces thin out with their rank as words do: the weight of a piece is 1 / (its rank + this offset).
RANK_OFFSET = 300
#: Ids that are decoded at once.
PART_IDS = 1 << 20
NEVER = -np.inf

ENCODED = ("ids array<int>, score double, alternatives array<struct<score: double, "
           "changes: array<struct<unit: int, ids: array<int>>>>>")


class Pieces:
    """The pieces of a model file with their scores, and segmentation of units into them."""

    def __init__(self, model: bytes) -> None:
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = read.vocab_size()
        self.texts: list[bytes] = [b""] * size
        self.byte_ids, self.by_text = np.zeros(256, "i4"), {}
        for i in range(size):
            piece = read.id_to_piece(i)
            if read.is_byte(i):
                value = int(piece[3:5], 16)
                self.texts[i], self.byte_ids[value] = bytes([value]), i
            elif not (read.is_control(i) or read.is_unknown(i) or read.is_unused(i)):
                self.texts[i] = piece.replace("▁", " ").encode()
                self.by_text[self.texts[i]] = i
        if any(b" " in text.lstrip(b" ") for text in self.by_text):
            raise ValueError("a piece has a space after another character")
        self.scores = np.array([read.get_score(i) for i in range(size)])
        ranks = -self.scores[list(self.by_text.values())]
        if (ranks == ranks.round()).all():
            weights = 1 / (np.clip(-self.scores, 0, size) + RANK_OFFSET)
            self.scores = np.log(weights / weights.sum())
        self.unknown = float(self.scores.min()) - 10
        begun = {text[:k]: -1 for text in self.by_text for k in range(1, len(text))} | self.by_text
        data, sizes = np.frombuffer(b"".join(begun), np.uint8), np.array(list(map(len, begun)))
        keys = hash_spans(data, np.cumsum(sizes) - sizes, np.cumsum(sizes))
        order = np.argsort(keys)
        self.longest = int(sizes.max())
        self.keys, self.ids = keys[order], np.array(list(begun.values()))[order]  # -1: only the start of pieces

    def _begun(self, data: np.ndarray, rows: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose `size` bytes from `begin` on start a piece, and the piece's id if they are all of it, else -1."""
        keys = hash_spans(data, begin, begin + size)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return rows[found], self.ids[at[found]]

    def free_places(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The places from each `begin` up to its `end` that neither a piece nor a character crosses."""
        places, stops = ranges(begin, end - begin), np.repeat(end, end - begin)
        free = (data[places] & 0xC0) != 0x80
        reach, rows = places.copy(), np.flatnonzero(free)
        for size in range(1, self.longest + 1):
            rows = rows[places[rows] + size <= stops[rows]]
            rows, ids = self._begun(data, rows, places[rows], size)
            whole = rows[ids >= 0]
            reach[whole] = places[whole] + size
        free[1:] &= np.maximum.accumulate(reach)[:-1] <= places[1:]
        return places[free]

    def best(self, data: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For units of one length: ids (in order), their counts, scores, and what the second best lacks."""
        n = len(begin)
        data, begin = data[begin[:, None] + np.arange(length)].ravel(), np.arange(n) * length
        follows = np.append(data, np.uint8(0))
        inside = np.stack([(follows[begin + i] & 0xC0) == 0x80 for i in range(length)] + [np.zeros(n, bool)])
        forward = np.full((length + 1, n), NEVER)
        forward[0] = 0
        taken, token = np.zeros((length + 1, n), "i4"), np.zeros((length + 1, n), "i4")
        edges = []
        for i in range(length):
            single, known = np.zeros(n, bool), len(edges)
            starts = ~inside[i]
            rows = np.flatnonzero(starts)
            for size in range(1, min(length - i, self.longest) + 1):
                rows, ids = self._begun(data, rows, begin[rows] + i, size)
                if not len(rows):
                    break
                whole, ids = rows[ids >= 0], ids[ids >= 0]
                if size <= 4:
                    single[whole] |= inside[i + 1: i + size, whole].all(axis=0)
                edges.append((i, size, whole, ids, self.scores[ids]))
            missing = starts & ~single
            for size in range(1, min(4, length - i) + 1):
                rows = np.flatnonzero(missing & ~inside[i + size])
                missing[rows] = False
                if len(rows):
                    edges.append((i, size, rows, np.full(len(rows), -1), np.full(len(rows), self.unknown)))
            for _, size, rows, ids, scores in edges[known:]:
                total = forward[i, rows] + scores
                better = total > forward[i + size, rows]
                forward[i + size, rows[better]] = total[better]
                taken[i + size, rows[better]], token[i + size, rows[better]] = size, ids[better]
        on_path, place, parts = np.zeros((length + 1, n), "i4"), np.full(n, length), []
        while (place > 0).any():
            rows = np.flatnonzero(place > 0)
            size, ids = taken[place[rows], rows], token[place[rows], rows]
            on_path[place[rows], rows] = size
            parts.append((rows, place[rows], size, ids))
            place[rows] -= size
        backward, second = np.full((length + 1, n), NEVER), np.full(n, NEVER)
        backward[length] = 0
        for i, size, rows, _, scores in reversed(edges):
            backward[i, rows] = np.maximum(backward[i, rows], scores + backward[i + size, rows])
        for i, size, rows, _, scores in edges:
            other = on_path[i + size, rows] != size
            rows = rows[other]
            second[rows] = np.maximum(second[rows], forward[i, rows] + scores[other] + backward[i + size, rows])
        rows, ends, size, ids = (np.concatenate(x) for x in zip(*parts))
        spelt = ids < 0
        times = np.where(spelt, size, 1)
        offset = ranges(np.zeros(len(times), "i8"), times)
        rows, from_byte = np.repeat(rows, times), np.repeat(ends - size, times) + offset
        ids = np.where(np.repeat(spelt, times), self.byte_ids[follows[begin[rows] + from_byte]], np.repeat(ids, times))
        order = np.lexsort((from_byte, rows))
        return ids[order], np.bincount(rows, minlength=n), forward[length], forward[length] - second

    def n_best(self, unit: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a unit, best first, by A* from its end."""
        length = len(unit)
        into: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(length + 1)]
        bounds = [i for i in range(length + 1) if i == length or unit[i] & 0xC0 != 0x80]
        for k, i in enumerate(bounds[:-1]):
            for j in bounds[k + 1:]:
                if j - i > self.longest:
                    break
                piece = self.by_text.get(unit[i:j])
                if piece is not None:
                    into[j].append((i, float(self.scores[piece]), [piece]))
                elif j == bounds[k + 1]:
                    into[j].append((i, self.unknown, self.byte_ids[list(unit[i:j])].tolist()))
        forward = [0.0] + [NEVER] * length
        for j in bounds[1:]:
            forward[j] = max(forward[i] + s for i, s, _ in into[j])
        found, ahead, turn = [], [(-forward[length], length, 0, 0.0, None)], 0
        while ahead and len(found) < n:
            _, place, _, behind, path = heapq.heappop(ahead)
            if place == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, ids))
                continue
            for i, score, ids in into[place]:
                turn += 1
                total = round(forward[i] + score + behind, 6)  # of equal ones, that nearest to the start goes first
                heapq.heappush(ahead, (-total, i, turn, score + behind, (ids, path)))
        return sorted(found, key=lambda way: -way[0])


class Segmented:
    """The best segmentations of the distinct units met so far, sorted by the units' hashes."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.empty(0, "u8"), np.empty(0, "i4")
        self.starts, self.counts = np.empty(0, "i8"), np.empty(0, "i8")
        self.scores, self.lacks = np.empty(0), np.empty(0)

    def places(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each unit in the arrays, after new ones were segmented and added."""
        if len(self.ids) > KNOWN_IDS:
            self.forget()
        hashes, first, which = np.unique(hash_spans(data, begin, end), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        new = new[np.argsort((end - begin)[first[new]], kind="stable")]
        lengths, found, at = (end - begin)[first[new]], [], 0
        while at < len(new):
            length = int(lengths[at])
            last = min(int(np.searchsorted(lengths, length, "right")), at + max(1, PASS_BYTES // length))
            found.append(self.pieces.best(data, begin[first[new[at:last]]], length))
            at = last
        if found:
            ids, counts, scores, lacks = (np.concatenate(x) for x in zip(*found))
            every = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(every)
            self.hashes = every[order]
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self.scores = np.concatenate([self.scores, scores])[order]
            self.lacks = np.concatenate([self.lacks, lacks])[order]
            self.ids = np.concatenate([self.ids, ids.astype("i4")])
        return np.searchsorted(self.hashes, hashes)[which]


def _units(texts: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts with a space before each; where their units begin and end, and the texts' bounds in these."""
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    spaced = np.insert(data, offsets[:-1], 0x20)
    starts = offsets[:-1] + np.arange(len(sizes))
    space = spaced == 0x20
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[starts] = True
    begin = np.flatnonzero(first)
    end = np.append(begin[1:], len(spaced))
    long = end - begin > LONG_UNIT
    if long.any():
        first[pieces.free_places(spaced, begin[long], end[long])] = True
        begin = np.flatnonzero(first)
        end = np.append(begin[1:], len(spaced))
    return spaced, begin, end, np.searchsorted(begin, np.append(starts, len(spaced)))


def encode_batch(known: Segmented, texts: pa.Array, n: int) -> list[pa.Array]:
    """Best ids, their score and the n - 1 next best segmentations of every text."""
    data, begin, end, bounds = _units(texts, known.pieces)
    unit = known.places(data, begin, end)
    counts, score, lack = known.counts[unit], known.scores[unit], known.lacks[unit]
    flat = known.ids[ranges(known.starts[unit], counts)]
    totals = np.add.reduceat(score, bounds[:-1]) if len(texts) else np.empty(0)
    offsets = np.concatenate([[0], np.cumsum(counts)])[bounds]
    searched, others = {}, []
    for text, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        near = np.arange(a, b) if b - a < n else a + np.argpartition(lack[a:b], n - 2)[: n - 1] if n > 1 else []
        ways = [(0.0, [])]
        for k in sorted(near):
            if unit[k] not in searched:
                searched[unit[k]] = known.pieces.n_best(data[begin[k]: end[k]].tobytes(), n)
            best = searched[unit[k]]
            ways = heapq.nsmallest(n, ((loss + best[0][0] - s, changes + [{"unit": int(k - a), "ids": i}] * (j > 0))
                                       for loss, changes in ways for j, (s, i) in enumerate(best)), key=lambda w: w[0])
        others.append([{"score": totals[text] - loss, "changes": changes} for loss, changes in ways[1:]])
    changes = pa.list_(pa.struct([("unit", pa.int32()), ("ids", pa.list_(pa.int32()))]))
    return [pa.ListArray.from_arrays(pa.array(offsets.astype("i4")), pa.array(flat)), pa.array(totals),
            pa.array(others, pa.list_(pa.struct([("score", pa.float64()), ("changes", changes)])))]


def decode_batch(pieces: Pieces, ids: pa.ListArray) -> list[str]:
    """The texts that rows of ids spell, without the space that encoding put first."""
    flat, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
    return [b"".join([pieces.texts[i] for i in flat[a:b].tolist()])[1:].decode()
            for a, b in zip(offsets[:-1], offsets[1:])]


def encode_texts(documents: DataFrame, model: str, n: int = 3, text_column: str = "text") -> DataFrame:
    """Replace the text by the ids of its best segmentation, and add the next best ones.

    `model` is the path of a SentencePiece model file whose pieces keep white space as it is. New
    columns: ids, score, and alternatives, the n - 1 next best segmentations, each with its score
    and the units (counted from 0) whose ids it changes. Characters without a piece are spelt in
    bytes, so that decoding gives every text back. Null texts are encoded as empty ones, whose ids
    spell only the space that comes first. Columns that have the names of new ones are replaced.
    """
    with open(model, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    added = T._parse_datatype_string(ENCODED)
    kept = documents.drop(*added.names)
    fields = [f for f in kept.schema.fields if f.name != text_column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Segmented(Pieces(shared.value))
        for batch in in_parts(batches, PART_BYTES, text_column):
            rows = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*rows, *encode_batch(known, batch.column(text_column), n)],
                                             [*(f.name for f in fields), *added.names])

    return kept.mapInArrow(encode, T.StructType([*fields, *added.fields]))


def decode_texts(encoded: DataFrame, model: str, text_column: str = "text") -> DataFrame:
    """Add the text that each row's ids spell; null ids give a null text."""
    with open(model, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in (part for whole in batches for part in cut_batch(whole, whole.column("ids").offsets.to_numpy(), PART_IDS)):
            ids = batch.column("ids")
            known = ids.drop_null()
            texts = iter(decode_batch(pieces, pa.ListArray.from_arrays(known.offsets, known.values)))
            own = [next(texts) if valid else None for valid in ids.is_valid().to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.string())], [*batch.schema.names, text_column])

    kept = encoded.drop(text_column)
    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField(text_column, T.StringType())]))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark, source_dir: str) -> DataFrame:
    """Piece ids of every document, with the digest of the text that they decode to."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_texts(encode_texts(documents, default_model()), default_model())
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "score", "alternatives",
                          F.sha2("text", 256).alias("decoded_sha256"))
