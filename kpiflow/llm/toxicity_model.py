"""A convolutional network over words that finds toxic texts.

Words share a table of learned vectors by their hash. Filters of several widths slide over the
vectors of neighbouring words; each filter's highest response in the whole text goes into one
probability. A short insult so counts as much in a long text as in a short one. The probability
comes from the text alone; the decision compares it with a threshold fitted to the text's language.

All labelled texts are learnt from. They are dealt to shares, each of which trains the network
further in a task of its own; after every round the shares' changes are averaged. How many shares
there are depends on the labelled texts alone, never on how Spark deals out its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.llm.components import cut_lineage, freed_shuffles, likely_wanted
from kpiflow.llm.quality_model import held_out_fold
from kpiflow.llm.words import LOWER, in_parts, split_words, utf8

#: Word vectors, their size, and the filters of each width in words.
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 16, 16, (1, 2, 3), 16
#: Empty places after each text, which keep filters within it.
GAP = max(WIDTHS) - 1
#: Places that the filters see in one pass.
PART = 1 << 16
#: Labelled texts of a share, rounds of training, and the least steps of a share in a round.
SHARE_ROWS, ROUNDS, LEAST_STEPS = 8_000, 5, 120
#: Numbers that are added up together when shares are combined.
SLICE = 1 << 14
#: Steps of the scores at which thresholds are tried.
SCORE_STEPS = 10_000

#: Bytes as words see them: lower case, ASCII punctuation as white space.
FOLDED = LOWER.copy()
FOLDED[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector numbers of all words, and the bounds of each text's words among them."""
    data, offsets = utf8(texts)
    folded = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)),
                                              pa.py_buffer(FOLDED[data]))
    words = split_words(folded, lower=False)
    return (words.hashes >> np.uint64(48)).astype("i4"), words.bounds


def spaced(buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each followed by a gap, and where each begins."""
    sizes = np.diff(bounds)
    starts = np.cumsum(sizes + GAP) - sizes - GAP
    places = np.full(len(buckets) + GAP * (len(sizes) + 1), BUCKETS, "i4")
    places[np.arange(len(buckets)) + np.repeat(GAP * np.arange(len(sizes)), sizes)] = buckets
    return places, starts


class WordNetwork:
    """The network's weights and its passes, forward and back."""

    def __init__(self, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.words = (rng.standard_normal((BUCKETS + 1, SIZE)) * 0.1).astype("f4")
        self.words[BUCKETS] = 0
        self.filters = [(rng.standard_normal((w, SIZE, FILTERS)) * (w * SIZE) ** -0.5).astype("f4") for w in WIDTHS]
        self.shift = np.zeros(len(WIDTHS) * FILTERS, "f4")
        self.out = (rng.standard_normal(len(self.shift)) * 0.1).astype("f4")
        self.bias = np.zeros(1, "f4")
        self.past = [np.full(w.shape[:1] if w is self.words else w.shape, 1e-6, "f4") for w in self.weights]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.words, *self.filters, self.shift, self.out, self.bias]

    @property
    def state(self) -> np.ndarray:
        """All that training changes, in one row of numbers."""
        return np.concatenate([w.ravel() for w in [*self.weights, *self.past]])

    def change(self, by: np.ndarray) -> None:
        """Add to every number of the state."""
        at = 0
        for weight in [*self.weights, *self.past]:
            weight += by[at: at + weight.size].reshape(weight.shape)
            at += weight.size

    def responses(self, places: np.ndarray) -> np.ndarray:
        """Every filter at every place that has a full window after it; none within gaps."""
        vectors = self.words[places]
        count = len(places) - GAP
        found = np.concatenate([sum(vectors[k: k + count] @ one[k] for k in range(len(one))) for one in self.filters], axis=1)
        found[places[:count] == BUCKETS] = -np.inf
        return found

    def peaks(self, places: np.ndarray, starts: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Each filter's highest response in every text, part by part; `at` receives their places."""
        highest = np.full((len(starts), len(self.shift)), -np.inf, "f4")
        for begin in range(0, len(places) - GAP, PART):
            end = min(begin + PART, len(places) - GAP)
            first, last = np.searchsorted(starts, [begin, end - 1], "right")
            cuts = np.append(begin, starts[first:last]) - begin
            found = self.responses(places[begin: end + GAP])
            part = np.maximum.reduceat(found, cuts, axis=0)
            own = slice(first - 1, last)
            if at is not None:
                inside = np.array([found[a:b].argmax(axis=0) + a for a, b in zip(cuts, np.append(cuts[1:], len(found)))])
                at[own] = np.where(part > highest[own], inside + begin, at[own])
            highest[own] = np.maximum(highest[own], part)
        return highest

    def log_odds(self, peaks: np.ndarray) -> np.ndarray:
        return np.maximum(peaks + self.shift, 0) @ self.out + self.bias

    def score(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for texts given by their words."""
        if len(bounds) < 2:
            return np.empty(0)
        return 1 / (1 + np.exp(-self.log_odds(self.peaks(*spaced(buckets, bounds))).astype("f8")))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, rates: tuple[float, float], least_steps: int = LEAST_STEPS,
            batch: int = 64, seed: int = 11) -> WordNetwork:
        """See every text once, or more often for the least steps, by stochastic gradients scaled by those before.

        The rate falls from the first to the second of `rates`. Words whose vector is zero aren't learnt.
        """
        rng = np.random.default_rng(seed)
        learnt = self.words.any(axis=1)
        count = max(len(texts), least_steps * batch)
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-count // len(texts)))])[:count]
        for at in range(0, len(order), batch):
            rows = order[at: at + batch]
            bounds = np.cumsum([0, *(len(texts[i]) for i in rows)])
            places, starts = spaced(np.concatenate([texts[i] for i in rows]), bounds)
            step = rates[0] + (rates[1] - rates[0]) * at / len(order)
            (which, first), *gradients = self.gradients(places, starts, labels[rows])
            which, first = which[learnt[which]], first[learnt[which]]
            self.past[0][which] += (first ** 2).mean(axis=1)
            self.words[which] -= step * first / np.sqrt(self.past[0][which])[:, None]
            for weight, seen, gradient in zip(self.weights[1:], self.past[1:], gradients):
                seen += gradient ** 2
                weight -= step * gradient / np.sqrt(seen)
        return self

    def gradients(self, places: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list:
        """Gradients of the mean log loss: of the word vectors in use, the filters and the last layer."""
        at = np.repeat(starts[:, None], len(self.shift), axis=1)
        peaks = self.peaks(places, starts, at)
        features = np.maximum(peaks + self.shift, 0)
        error = (1 / (1 + np.exp(-self.log_odds(peaks))) - labels).astype("f4") / len(labels)
        back = np.where(features > 0, error[:, None] * self.out, 0)
        filters, used, changes = [], [], []
        for i, one in enumerate(self.filters):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            seen = places[at[:, own, None] + np.arange(len(one))]
            filters.append(np.einsum("bfkd,bf->kdf", self.words[seen], back[:, own]))
            used.append(seen.ravel())
            changes.append(np.einsum("kdf,bf->bfkd", one, back[:, own]).reshape(-1, SIZE))
        which, row = np.unique(np.concatenate(used), return_inverse=True)
        words = np.zeros((len(which), SIZE), "f4")
        np.add.at(words, row, np.concatenate(changes))
        return [(which, words), *filters, back.sum(axis=0), features.T @ error, error.sum(keepdims=True)]


@dataclass
class ToxicityModel:
    """The network and the thresholds of decisions."""

    network: WordNetwork
    threshold: float = 0.5
    by_language: dict[str, float] = field(default_factory=dict)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each whole text is toxic; null texts count as empty."""
        return self.network.score(*word_buckets(texts))


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the best balance of precision and recall (F1), halfway to the next lower score."""
    order = np.argsort(-scores, kind="stable")
    hits, taken = np.cumsum((weights * labels)[order]), np.cumsum(weights[order])
    last = np.append(np.diff(scores[order]) != 0, True)
    quality = np.where(last, 2 * hits / (taken + (weights * labels).sum()), -1)
    best = int(quality.argmax())
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def _labelled_words(documents: DataFrame, known: DataFrame, language: str | None, shares: int) -> DataFrame:
    """Word numbers, language and label of all labelled documents, a share in each partition; a quarter is spare."""
    lang = F.col(language).cast("string") if language else F.lit(None).cast("string")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text", lang.alias("lang"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            buckets, bounds = word_buckets(batch.column("text"))
            buckets = buckets.astype("u2")
            packed = pa.array([buckets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed, batch.column("lang")], ["id", "words", "lang"])

    def with_labels(texts: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
        return texts.merge(labels[["id", "label"]], on="id")

    share = F.pmod(F.xxhash64(F.lit("share"), "id"), F.lit(shares)).cast("int").alias("share")
    coded = likely_wanted(texts, known).select("id", "text", "lang").mapInArrow(words, "id long, words binary, lang string")
    dealt = [rows.where("id is not null").select("*", share).repartitionById(shares, "share").groupBy("share")
             for rows in (coded, known)]
    return (dealt[0].cogroup(dealt[1]).applyInPandas(with_labels, "id long, words binary, lang string, share int, label double")
            .drop("share").withColumn("spare", F.pmod(F.xxhash64(F.lit("spare"), "id"), F.lit(4)) == 0)
            .sortWithinPartitions(F.xxhash64("id"), "id", "words"))


def shortened(numbers: np.ndarray) -> np.ndarray:
    """The upper half of each four-byte number: its sign, its exponent and eight binary digits."""
    return ((numbers.view("u4") + np.uint32(1 << 15)) >> np.uint32(16)).astype("u2")


def lengthened(halves: np.ndarray) -> np.ndarray:
    """Four-byte numbers from their upper halves."""
    return (halves.astype("u4") << np.uint32(16)).view("f4")


def _combined(rows: DataFrame, work: Callable[[list[np.ndarray], np.ndarray], np.ndarray], mean: bool) -> np.ndarray:
    """Add up the numbers that `work` makes of each share's texts and labels; for a mean, of the shares that have one but 0.

    For a mean, numbers travel shortened: rounding evens out, and every share sends the whole network each round.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += [np.frombuffer(w, "u2") for w in batch.column("words").to_pylist()]
            labels += batch.column("label").to_pylist()
        if texts:
            made = work(texts, np.array(labels)).astype("f4")
            made = shortened(made) if mean else made
            parts = [made[at: at + SLICE].tobytes() for at in range(0, len(made), SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                             ["slice", "part"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        made = np.stack([lengthened(np.frombuffer(p, "u2")) if mean else np.frombuffer(p, "f4") for p in sorted(parts["part"])])
        made = made.astype("f8")
        total = made.sum(axis=0) / (np.maximum((made != 0).sum(axis=0), 1) if mean else 1)
        return pd.DataFrame({"slice": parts["slice"].iloc[:1], "part": [total.astype("f4").tobytes()]})

    kind = "slice int, part binary"
    with freed_shuffles(rows.sparkSession):
        found = rows.select("words", "label").mapInArrow(make, kind).groupBy("slice").applyInPandas(add, kind).collect()
    return np.concatenate([np.frombuffer(r["part"], "f4") for r in sorted(found)]) if found else np.zeros(1, "f4")


def _fit_thresholds(model: ToxicityModel, spare: DataFrame, least_toxic: int) -> None:
    """Thresholds from the scores of all spare texts, counted by language and step of the score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(w, "u2") for w in batch.column("words").to_pylist()]
            if own:
                scores = model.network.score(np.concatenate(own), np.cumsum([0, *map(len, own)]))
                yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array((scores * SCORE_STEPS).astype("i4")),
                                                  batch.column("label")], ["lang", "step", "label"])

    found = (spare.select("words", "lang", "label").mapInArrow(score, "lang string, step int, label double")
             .groupBy("lang", "step").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
             .orderBy("lang", "step").toPandas())

    def best(rows: pd.DataFrame) -> float:
        rows = rows.groupby("step", as_index=False)[["toxic", "n"]].sum()
        return best_threshold(rows["step"].to_numpy() / SCORE_STEPS, (rows["toxic"] / rows["n"]).to_numpy(), rows["n"].to_numpy())

    if found["toxic"].sum():
        model.threshold = best(found)
        model.by_language = {name: best(own) for name, own in found.groupby("lang") if own["toxic"].sum() >= least_toxic}


def train_toxicity_model(documents: DataFrame, labels: DataFrame, least_toxic: int = 20, language: str | None = "lang",
                         rate: float = 0.08, least_texts: int = 6) -> ToxicityModel:
    """Train on all labelled documents, whole.

    `labels` has doc_id and toxic (1 or 0; null counts as unlabelled). A quarter of the documents,
    by a hash of their ids, fits the thresholds instead of the network: one for all languages, and
    one for each language with `least_toxic` toxic documents among them. Words found in fewer than
    `least_texts` texts keep a vector of zeros, so none is learnt by heart. Without labelled
    documents of both kinds the model stays untrained, at even odds.
    """
    known = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("id"),
                                                     F.col("toxic").cast("double").alias("label"))
    rows = cut_lineage(_labelled_words(documents, known, language, -(-known.count() // SHARE_ROWS) or 1))
    model = ToxicityModel(WordNetwork())
    network = model.network
    learnt = rows.where("not spare")
    share = learnt.agg(F.avg("label")).first()[0] or 0
    if not 0 < share < 1:
        return model
    seen = _combined(learnt, lambda texts, _: np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=BUCKETS + 1),
                     mean=False)
    network.words[seen < least_texts] = 0
    network.bias[:] = np.log(share / (1 - share))
    for turn in range(ROUNDS):
        rates = rate * (1 - turn / ROUNDS), rate * (1 - (turn + 1) / ROUNDS)

        def train(texts: list[np.ndarray], found: np.ndarray) -> np.ndarray:
            before = network.state
            return network.fit(texts, found, rates, seed=turn).state - before

        network.change(_combined(learnt, train, mean=True))
    _fit_thresholds(model, rows.where("spare"), least_toxic)
    return model


def find_toxic_texts(documents: DataFrame, model: ToxicityModel, language: str | None = "lang", score: str = "toxicity",
                     decision: str = "is_toxic") -> DataFrame:
    """Add each whole text's probability of being toxic, and whether it reaches its language's threshold.

    All columns of the input stay; one named like a new column is replaced. Null and empty texts
    are scored as texts without words. The language decides on the threshold only; rows whose
    language is null or unknown take the common one. An empty table gives an empty result.
    """
    fields = documents.drop(score, decision)
    limits = {name: model.by_language[name] for name in sorted(model.by_language)}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            scores = model.score(batch.column("text"))
            spoken = batch.column(language).to_pylist() if language else [None] * len(batch)
            least = np.array([limits.get(name, model.threshold) for name in spoken], "f8")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(scores >= least)],
                                             [*batch.schema.names, score, decision])

    return fields.mapInArrow(add, T.StructType([*fields.schema.fields, T.StructField(score, T.DoubleType()),
                                                T.StructField(decision, T.BooleanType())]))


def toxicity_scores(spark, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that hasn't seen the labels of a quarter of them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = held_out_fold(F.col("doc_id"), 4, 2)
    model = train_toxicity_model(documents, labels.where(~held_out))
    return find_toxic_texts(documents, model, score="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "is_toxic")
