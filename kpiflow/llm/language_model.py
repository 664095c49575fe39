"""Score texts with a small causal self-attention model over subword ids, trained in numpy.

The model mixes three predictions of the next subword: corpus counts of how words go on, corpus
frequencies, and a copy from the context, weighted by attention to the places where the current
subword came up before. Attention also sets the mixture. Texts are scored in overlapping
windows; each subword is scored once, with at least half a window before it.

Counts cover every training document. The attention weights are trained in all partitions at
once, on all windows of every training document, and averaged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.components import stored
from kpiflow.llm.subwords import Subwords, distinct_words, ranges
from kpiflow.llm.words import in_parts, mix, split_words

#: Subwords with their own place in the model; the rest share the last one's learned vectors, but are
#: told apart where the model looks for them in the context.
COMMON = 2_048
#: Subwords in a window, those scored in it, and the size of their vectors.
WINDOW, SCORED, DEPTH = 32, 16, 16
#: Words and word beginnings that workers hold: those with at least this share of all tokens. The
#: counts of others travel with the texts that have them.
LEAST_SHARE = 1 / 4_000_000
#: The plain prediction weighs as much as this power of a word beginning's count: the more often
#: it came up, the more ways to go on are known, but new ones keep turning up.
NOVELTY = 0.6
#: Bytes of texts that a task cuts into windows at once, and those whose words it counts at once.
PART_BYTES, COUNTED_BYTES = 3 << 20, 1 << 20
#: Subwords whose chances are worked out at once.
PIECE = 1 << 17
#: Counts of one kind that a task gathers before it adds up those of equal keys.
GATHERED = 600_000
#: Windows that are scored in one step.
STEP = 2_048

#: Places of a window that are not after each of its scored ones.
EARLIER = np.arange(WINDOW) <= np.arange(WINDOW - SCORED, WINDOW)[:, None]

END = np.uint64(0)
WORD, BEGINNING, PAIR = 0, 1, 2


def _beginnings(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each subword and all before it in its word."""
    place = np.arange(len(ids)) - np.repeat(starts[:-1], np.diff(starts))
    hashes = mix(ids.astype("u8") + np.uint64(1))
    for k in range(1, int(place.max(initial=0)) + 1):
        at = np.flatnonzero(place == k)
        hashes[at] = mix(hashes[at] + mix(hashes[at - 1]))
    return hashes


class _Stream:
    """A batch's texts as one stream of subwords; each text is followed by an end mark."""

    def __init__(self, texts: pa.Array, subwords: Subwords) -> None:
        self.words = split_words(texts, lower=True)
        self.hashes, self.which, strings = distinct_words(self.words)
        self.ids, self.starts = subwords.encode(strings)
        self.hashed = _beginnings(self.ids, self.starts)
        sizes = np.diff(self.starts)
        counts = np.diff(self.words.bounds)
        each = np.insert(sizes[self.which], self.words.bounds[1:], 1)
        first = np.insert(self.starts[self.which], self.words.bounds[1:], len(self.ids))
        self.source = ranges(first, each).astype("i4")  # place in ids; the end mark's is len(ids)
        self.ids = np.append(self.ids, subwords.size)
        self.ends = np.cumsum(np.add.reduceat(each, np.cumsum(counts + 1) - counts - 1)) if len(counts) else counts
        self.word_of = np.append(np.repeat(np.arange(len(sizes)), sizes), -1)


def _counts(training: DataFrame, vocabulary) -> DataFrame:
    """(kind, key, n): how often words, word beginnings and pairs of subwords come up."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(values) for values in zip(*parts))
        order = np.argsort(keys)
        keys = keys[order]
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(fresh)
        return keys[first], np.add.reduceat(n[order], first)

    def rows(kind: int, parts: list) -> pa.RecordBatch:
        keys, n = merge(parts)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind, "i4")), pa.array(keys.view("i8")),
                                           pa.array(n)], ["kind", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, held = Subwords(vocabulary.value), {WORD: [], BEGINNING: [], PAIR: []}
        for batch in in_parts(batches, COUNTED_BYTES):
            stream = _Stream(batch.column("text"), subwords)
            times = np.bincount(stream.which, minlength=len(stream.hashes)).astype("i8")
            held[WORD].append((np.append(stream.hashes, END), np.append(times, len(batch))))
            held[BEGINNING].append((stream.hashed, times[stream.word_of[:-1]]))
            ids = stream.ids[stream.source]
            before = np.append(subwords.size, ids[:-1])
            pairs, n = np.unique((before << 20 | ids).astype("u8"), return_counts=True)
            held[PAIR].append((pairs, n))
            for kind, parts in held.items():
                if sum(len(k) for k, _ in parts) > GATHERED:
                    held[kind] = [merge(parts)]
                    if len(held[kind][0][0]) > GATHERED // 2:
                        yield rows(kind, held[kind])
                        held[kind] = []
        for kind, parts in held.items():
            if parts:
                yield rows(kind, parts)

    return stored(training.select("text").mapInArrow(count, "kind int, key long, n long")
                  .groupBy("kind", "key").agg(F.sum("n").alias("n")))


@dataclass
class Tables:
    """What every worker holds of the corpus counts; its size has a bound."""

    rank: np.ndarray  # place in the model of each subword id
    share: np.ndarray  # frequency of each place
    within: np.ndarray  # a subword's share of its place
    follows: np.ndarray  # probability of a place after another
    new_word: np.ndarray  # probability that a new word or the end comes next
    words: tuple[np.ndarray, np.ndarray]
    beginnings: tuple[np.ndarray, np.ndarray]


def _tables(counts: DataFrame, tokens: int, subwords: Subwords) -> Tables:
    least = tokens * LEAST_SHARE
    ids, size = F.col("key").bitwiseAND((1 << 20) - 1), subwords.size + 1
    pairs = counts.where(F.col("kind") == PAIR)
    single = pairs.groupBy(ids.alias("id")).agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(size)
    n[single["id"]] = single["n"]
    order = np.argsort(-n, kind="stable")
    rank = np.full(size, COMMON - 1)
    rank[order[: COMMON - 1]] = np.arange(COMMON - 1)
    smooth = n + 0.5
    total = np.bincount(rank, smooth, COMMON)
    share = total / total.sum()
    spaced = np.bincount(rank, np.append(subwords.spaced, True) * smooth, COMMON) / total
    common = counts.sparkSession.createDataFrame(pd.DataFrame({"id": np.arange(size), "rank": rank}))
    placed = (pairs.select(F.shiftright("key", 20).alias("a"), ids.alias("id"), "n")
              .join(F.broadcast(common), "id").select("a", F.col("rank").alias("to"), "n")
              .join(F.broadcast(common.withColumnRenamed("id", "a")), "a")
              .groupBy("rank", "to").agg(F.sum("n").alias("n")).toPandas())
    follows = np.zeros((COMMON, COMMON))
    follows[placed["rank"], placed["to"]] = placed["n"]
    kinds = (follows > 0).sum(axis=1, keepdims=True) + 1
    follows = (follows + kinds * share) / (follows.sum(axis=1, keepdims=True) + kinds)

    def held(kind: int) -> tuple[np.ndarray, np.ndarray]:
        common = (F.col("n") >= least) | (F.col("key") == int(END))
        table = counts.where((F.col("kind") == kind) & common).select("key", "n").toArrow()
        keys = table["key"].to_numpy().view("u8")
        at = np.argsort(keys)
        return keys[at], table["n"].to_numpy()[at]

    return Tables(rank.astype("i4"), share.astype("f4"), (smooth / total[rank]).astype("f4"),
                  follows.astype("f4"), (follows @ spaced).astype("f4"), held(WORD), held(BEGINNING))


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Counts of the keys; 0 for those that the table doesn't hold."""
    known, counts = table
    if not len(known):
        return np.zeros(len(keys), "i8")
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], 0)


def _missing(stream: _Stream, words: np.ndarray, begun: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and word beginnings of each text whose count is 0: (text, kind, place in `words` or `begun`).

    A text's own are always in the same order, whatever other texts are in its batch.
    """
    words, begun = np.flatnonzero(words == 0), np.flatnonzero(begun == 0)
    of = np.concatenate([words, stream.word_of[begun]])
    order = np.argsort(of, kind="stable")
    places = np.concatenate([words, begun])[order]
    kinds = np.repeat(np.array([WORD, BEGINNING], "i4"), [len(words), len(begun)])[order]
    sizes = np.bincount(of, minlength=len(stream.hashes))
    at = np.flatnonzero(sizes[stream.which])
    text = np.searchsorted(stream.words.bounds, at, "right") - 1
    text, word = np.divmod(np.unique(text * len(sizes) + stream.which[at]), max(1, len(sizes)))
    source = ranges((np.cumsum(sizes) - sizes)[word], sizes[word])
    return np.repeat(text, sizes[word]), kinds[source], places[source]


def _all_counts(stream: _Stream, tables: Tables, rare: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the stream's distinct words and word beginnings: held ones, and those that came with the texts."""
    words, begun = _look_up(tables.words, stream.hashes), _look_up(tables.beginnings, stream.hashed)
    values = rare.flatten().to_numpy(zero_copy_only=False)
    if len(values):
        _, kinds, places = _missing(stream, words, begun)
        for counts, kind in ((words, WORD), (begun, BEGINNING)):
            counts[places[kinds == kind]] = values[kinds == kind]
    return words, begun


def _with_rare_counts(rows: DataFrame, counts: DataFrame, least: float, tables, vocabulary) -> DataFrame:
    """Add to each text the counts of its words and word beginnings that workers don't hold.

    Only the numbers travel with a text, in the order of `_missing`. They are written before the
    texts are shuffled, so that the shuffle files of one are gone when those of the other come.
    """
    if least <= 1:
        return rows.withColumn("rare", F.lit(None).cast("array<int>"))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(vocabulary.value)
        for batch in in_parts(batches, COUNTED_BYTES):
            stream = _Stream(batch.column("text"), subwords)
            text, kinds, places = _missing(stream, _look_up(tables.value.words, stream.hashes),
                                           _look_up(tables.value.beginnings, stream.hashed))
            keys = np.empty(len(places), "u8")
            for kind, hashes in ((WORD, stream.hashes), (BEGINNING, stream.hashed)):
                keys[kinds == kind] = hashes[places[kinds == kind]]
            place = np.arange(len(text)) - np.searchsorted(text, text)
            own, of = (batch.column(name).take(pa.array(text)) for name in ("own", "of"))
            yield pa.RecordBatch.from_arrays([own, of, pa.array(place.astype("i4")), pa.array(kinds),
                                              pa.array(keys.view("i8"))], ["own", "of", "place", "kind", "key"])

    rare = counts.where((F.col("kind") != PAIR) & (F.col("n") < least))
    placed = F.shiftleft(F.col("place").cast("long"), 32) + F.coalesce("n", F.lit(0))
    # Rows of one id are told apart by their texts; equal ones ask for the same counts.
    rows = rows.withColumns({"own": F.coalesce("id", F.lit(0)), "of": F.xxhash64("text")})
    found = (rows.select("own", "of", "text").mapInArrow(wanted, "own long, of long, place int, kind int, key long")
             .join(rare, ["kind", "key"], "left").groupBy("own", "of").agg(F.collect_list(placed).alias("rare"))
             .withColumn("rare", F.transform(F.sort_array(F.array_distinct("rare")),
                                             lambda n: n.bitwiseAND((1 << 32) - 1).cast("int"))))
    return stored(rows.join(stored(found), ["own", "of"], "left").drop("own", "of"))


class AttentionModel:
    """The weights, and the model's passes over windows."""

    SHAPES = {"vectors": (COMMON, DEPTH), "query": (DEPTH, DEPTH), "key": (DEPTH, DEPTH),
              "distance": (WINDOW,), "gate": (COMMON, 3), "value": (COMMON, 3)}

    def __init__(self, flat: np.ndarray | None = None) -> None:
        self.weights, at = {}, 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            self.weights[name] = (np.zeros(size) if flat is None else flat[at: at + size]).reshape(shape).astype("f4")
            at += size
        if flat is None:
            vectors = np.random.default_rng(5).standard_normal((COMMON, DEPTH))
            self.weights["vectors"][:] = 2.4 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            self.weights["query"][:] = self.weights["key"][:] = np.eye(DEPTH)
            self.weights["gate"][:] = [2.0, -3.0, -1.0]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def forward(self, tokens: np.ndarray, ids: np.ndarray, allowed: np.ndarray, target: np.ndarray, counted: np.ndarray,
                frequency: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probabilities of the targets that follow the last SCORED places of each window.

        tokens: WINDOW + 1 places for each window, the first only as the one before the second; ids:
        the last WINDOW of their subwords; allowed: which of these a scored one may attend to; target:
        subwords; counted and frequency: what corpus counts and plain frequencies give the targets.
        """
        w = self.weights
        here, now = tokens[:, 1:], tokens[:, -SCORED:]
        queries = (w["vectors"] @ w["query"])[now]
        keys = (w["vectors"] @ w["key"])[tokens[:, :-1]]
        attention = queries @ keys.transpose(0, 2, 1)
        attention += (self._distances() - 4.0).astype("f4")
        np.exp(np.minimum(attention, 30.0, out=attention), out=attention)
        attention *= allowed
        none = 1 / (1 + attention.sum(axis=2))
        attention *= none[:, :, None]
        same = ids[:, None, :] == target[:, :, None]
        copied = (attention * same).sum(axis=2) + none * frequency
        gate = np.exp(w["gate"][now] + attention @ w["value"][here])
        gate /= gate.sum(axis=2, keepdims=True)
        each = np.stack([counted, frequency, copied], axis=2)
        return (gate * each).sum(axis=2), (here, now, queries, keys, attention, none, same, gate, each)

    def _distances(self) -> np.ndarray:
        back = np.arange(WINDOW - SCORED, WINDOW)[:, None] - np.arange(WINDOW)
        return np.where(back >= 0, self.weights["distance"][np.maximum(back, 0)], 0)

    def gradients(self, tokens: np.ndarray, ids: np.ndarray, allowed: np.ndarray, target: np.ndarray, counted: np.ndarray,
                  frequency: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; `counts` is 0 for places outside the texts."""
        w = self.weights
        p, (here, now, queries, keys, attention, none, same, gate, each) = self.forward(
            tokens, ids, allowed, target, counted, frequency)
        scale = counts / max(1, counts.sum())
        to_gate = (gate - gate * each / p[:, :, None]) * scale[:, :, None]
        to_copied = -gate[:, :, 2] / p * scale
        to_attention = to_copied[:, :, None] * same + to_gate @ w["value"][here].transpose(0, 2, 1)
        mean = (attention * to_attention).sum(axis=2) + none * to_copied * frequency
        to_logits = attention * (to_attention - mean[:, :, None])
        to_queries, to_keys = to_logits @ keys, to_logits.transpose(0, 2, 1) @ queries
        back = np.maximum(np.arange(WINDOW - SCORED, WINDOW)[:, None] - np.arange(WINDOW), 0)
        by_now, by_before = _sums(now, to_queries), _sums(tokens[:, :-1], to_keys)
        return {"vectors": by_now @ w["query"].T + by_before @ w["key"].T, "query": w["vectors"].T @ by_now,
                "key": w["vectors"].T @ by_before,
                "distance": np.bincount(back.ravel(), to_logits.sum(axis=0).ravel(), WINDOW),
                "gate": _sums(now, to_gate), "value": _sums(here, attention.transpose(0, 2, 1) @ to_gate)}


def _sums(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Rows of values summed by the place in the model that they belong to."""
    width = values.shape[-1]
    at = places.ravel()[:, None] * width + np.arange(width)
    return np.bincount(at.ravel(), values.ravel(), COMMON * width).reshape(COMMON, width)


class _Windows:
    """A stream cut into windows, with what the corpus counts say about each subword."""

    def __init__(self, stream: _Stream, tables: Tables, batch: pa.RecordBatch) -> None:
        self.target = ids = stream.ids.astype("i4")[stream.source]
        self.n = len(ids)
        places = tables.rank[ids]
        before = np.append(tables.rank[-1], places[:-1])
        self.words, begun = _all_counts(stream, tables, batch.column("rare"))
        words, counts = np.append(self.words, 0), np.append(begun, 0)
        self.counted, self.frequency = np.empty(self.n, "f4"), np.empty(self.n, "f4")
        for at in range(0, self.n, PIECE):
            here = slice(at, at + PIECE)
            source, target, within = stream.source[here], places[here], tables.within[ids[here]]
            last = np.append(stream.source[at - 1] if at else len(stream.ids) - 1, source[:-1])
            follows = tables.follows[before[here], target] * within
            inside = (source == last + 1) & (stream.word_of[source] == stream.word_of[last])
            seen, whole = counts[last], words[stream.word_of[last]]
            total = np.maximum(seen, whole)
            plain = (total + 1.0) ** NOVELTY
            known = np.where(inside, counts[source], follows * whole / tables.new_word[before[here]])
            self.counted[here] = (known + plain * follows) / (total + plain)
            self.frequency[here] = tables.share[target] * within
        steps = -(-self.n // SCORED)
        pad = steps * SCORED - self.n
        self.before = np.concatenate([np.full(WINDOW + 1 - SCORED, tables.rank[-1], "i4"), before, np.zeros(pad, "i4")])
        self.ids = np.concatenate([np.full(WINDOW + 2 - SCORED, len(tables.rank) - 1, "i4"), ids[:-1], np.zeros(pad, "i4")])
        begins = np.concatenate([[0], stream.ends[:-1]]) if len(stream.ends) else np.empty(0, "i8")
        self.begin = np.repeat(begins.astype("i4"), np.diff(np.append(begins, self.n)))
        self.steps = steps

    def part(self, first: int, last: int) -> tuple:
        """The model's inputs for some windows, and 1 or 0 for places within the stream."""
        def cut(values: np.ndarray, fill: float) -> np.ndarray:
            own = values[first * SCORED: last * SCORED]
            return np.concatenate([own, np.full((last - first) * SCORED - len(own), fill, own.dtype)]).reshape(-1, SCORED)
        view, ids = (np.lib.stride_tricks.sliding_window_view(x, WINDOW + 1)[first * SCORED: last * SCORED: SCORED]
                     for x in (self.before, self.ids))
        place = np.arange(first * SCORED, last * SCORED).reshape(-1, SCORED)
        first_key = np.arange(first, last)[:, None] * SCORED - (WINDOW - SCORED)
        begin = np.clip(cut(self.begin, self.n) - first_key, -1, WINDOW).astype("i1")
        allowed = (np.arange(WINDOW, dtype="i1") > begin[:, :, None]) & EARLIER
        shared = view == COMMON - 1
        allowed &= ~(shared[:, -SCORED:, None] & shared[:, None, :-1]) | (ids[:, -SCORED:, None] == ids[:, None, :-1])
        inside = (place < self.n).astype("f4")
        return view, ids[:, 1:], allowed, cut(self.target, 0), cut(self.counted, 1), cut(self.frequency, 1), inside


def _train(training: DataFrame, tables, vocabulary, model: AttentionModel) -> AttentionModel:
    """One round: each partition trains on all windows of its documents; the weights are averaged."""
    initial = model.flat()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, own, seen = Subwords(vocabulary.value), AttentionModel(initial), 0
        squares = {k: np.zeros_like(v) for k, v in own.weights.items()}
        for batch in in_parts(batches, PART_BYTES):
            windows = _Windows(_Stream(batch.column("text"), subwords), tables.value, batch)
            for at in range(0, windows.steps, 256):
                parts = windows.part(at, min(at + 256, windows.steps))
                for name, g in own.gradients(*parts).items():
                    squares[name] += g * g
                    own.weights[name] -= (0.02 * g / (np.sqrt(squares[name]) + 1e-8)).astype("f4")
            seen += windows.n
        if seen:
            flat = own.flat().astype("f8")
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen),
                                              pa.array(np.full(len(flat), float(seen)))], ["place", "x", "n"])

    mean = (training.mapInArrow(run, "place long, x double, n double").groupBy("place")
            .agg((F.sum("x") / F.sum("n")).alias("x")).toPandas())
    if mean.empty:
        return model
    flat = np.zeros(len(initial))
    flat[mean["place"]] = mean["x"]
    return AttentionModel(flat)


def score_texts(documents: DataFrame, held_out: Column, vocabulary: str, rounds: int = 2,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text, by the model and by smoothed word frequencies.

    Words are the runs of anything but ASCII white space, A-Z in lower case; each text ends with
    one end token, so that a null or empty text has one. Learns from the rows where `held_out`
    isn't true. `vocabulary` is the path of a tiktoken rank file.

    Returns per row: the id (long), held_out, n_tokens, n_known (tokens met in training),
    train_tokens, base_score (word frequencies, one added to each count) and score. Ids must be
    unique; other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    training = rows.where("not held_out").select("id", "text")
    counts = _counts(training, ranks)
    size = counts.where(F.col("kind") == WORD).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tables = spark.sparkContext.broadcast(_tables(counts, size["n"], Subwords(ranks.value)))
    rows = _with_rare_counts(rows, counts, size["n"] * LEAST_SHARE, tables, ranks)
    training = rows.where("not held_out").select("text", "rare")
    model = AttentionModel()
    for _ in range(rounds):
        model = _train(training, tables, ranks, model)
    scored = rows.mapInArrow(_score(tables, ranks, model, size["n"] + size["v"] + 1),
                             "id long, held_out boolean, n long, known long, base double, score double")
    return scored.select(F.col("id").alias(id_column), "held_out", F.col("n").alias("n_tokens"),
                         F.col("known").alias("n_known"), F.lit(size["n"]).cast("long").alias("train_tokens"),
                         F.col("base").alias("base_score"), "score")


def _score(tables, vocabulary, model: AttentionModel, total: int):
    """Score texts that have their rare counts with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(vocabulary.value)
        for batch in in_parts(batches, PART_BYTES):
            stream = _Stream(batch.column("text"), subwords)
            windows = _Windows(stream, tables.value, batch)
            logs = np.empty(windows.steps * SCORED)
            for at in range(0, windows.steps, STEP):
                last = min(at + STEP, windows.steps)
                p, _ = model.forward(*windows.part(at, last)[:6])
                logs[at * SCORED: last * SCORED] = np.log10(p).ravel()
            logs = logs[: windows.n]
            begins = np.concatenate([[0], stream.ends[:-1]])
            bounds = stream.words.bounds
            per_word, n = windows.words[stream.which], np.diff(bounds)
            end = _look_up(tables.value.words, np.array([END]))[0]
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (np.log10(per_word + 1), per_word > 0)]
            base, known = (np.diff(s[bounds]) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(n + 1), pa.array(known + (end > 0)),
                 pa.array(base + np.log10(end + 1) - (n + 1) * np.log10(total)),
                 pa.array(np.add.reduceat(logs, begins))],
                ["id", "held_out", "n", "known", "base", "score"])
    return run


def text_likelihoods(spark, source_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents, held_out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
