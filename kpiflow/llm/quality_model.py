"""A byte-level convolutional network that tells good documents from poor ones.

Learned filters slide over the bytes of a text. Each filter's highest response within a chunk
is kept; chunks overlap by half and cover the whole text. A small layer turns the responses
of a chunk into features, whose mean and maximum over all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.llm.words import utf8

#: Bytes that a filter sees, bytes between its places, filters, features of a chunk.
WIDTH, STRIDE, FILTERS, FEATURES = 8, 2, 16, 16
#: Half a chunk.
BLOCK = 256
#: Padded bytes of the texts that are scored together, and of one pass of the filters.
TOGETHER, PART = 4 << 20, 1 << 16


class ByteNetwork:
    """The network's weights and its passes, forward and back."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"filters": (WIDTH, 256, FILTERS), "mix": (FILTERS, FEATURES), "shift": (FEATURES,),
                  "mean": (FEATURES,), "most": (FEATURES,), "bias": (1,)}
        scales = {"filters": WIDTH ** -0.5, "mix": FILTERS ** -0.5, "mean": 0.1, "most": 0.1}
        self.weights = {k: (rng.standard_normal(s) * scales.get(k, 0)).astype("f4") for k, s in shapes.items()}

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Every filter at every place of padded bytes, by block."""
        table, padded = self.weights["filters"], np.append(data, np.zeros(WIDTH, np.uint8))
        total = table[0][padded[: len(data): STRIDE]]
        part = np.empty_like(total)
        for k in range(1, WIDTH):
            np.take(table[k], padded[k: k + len(data): STRIDE], axis=0, out=part, mode="clip")
            total += part
        return total.reshape(-1, BLOCK // STRIDE, FILTERS)

    def head(self, peaks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log-odds of the texts whose blocks begin at `starts`, from each block's peaks."""
        w = self.weights
        following = np.append(np.arange(1, len(peaks)), len(peaks) - 1)
        last = np.append(starts[1:], len(peaks)) - 1
        following[last] = last
        later = peaks[following] > peaks
        chunks = np.where(later, peaks[following], peaks)
        before = chunks @ w["mix"] + w["shift"]
        features = np.maximum(before, 0)
        sizes = np.diff(np.append(starts, len(peaks)))
        mean = np.add.reduceat(features, starts) / sizes[:, None]
        most = np.maximum.reduceat(features, starts)
        odds = mean @ w["mean"] + most @ w["most"] + w["bias"]
        return odds, (following, later, chunks, features, sizes, mean, most)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of the label 1 for every whole text."""
        data, offsets = utf8(texts)
        blocks = (np.diff(offsets) + WIDTH) // BLOCK + 1
        odds, begin = np.empty(len(blocks)), 0
        ends = np.cumsum(blocks)
        while begin < len(blocks):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + TOGETHER // BLOCK, "right")))
            padded, starts = pad(data, offsets[begin: end + 1], blocks[begin:end])
            peaks = [self.responses(padded[at: at + PART]).max(axis=1) for at in range(0, len(padded), PART)]
            odds[begin:end] = self.head(np.concatenate(peaks), starts)[0]
            begin = end
        return 1 / (1 + np.exp(-odds))

    def gradients(self, data: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over padded texts."""
        w, responses = self.weights, self.responses(data)
        places = responses.argmax(axis=1)
        peaks = np.take_along_axis(responses, places[:, None], axis=1)[:, 0]
        odds, (following, later, chunks, features, sizes, mean, most) = self.head(peaks, starts)
        error = ((1 / (1 + np.exp(-odds)) - labels) / len(labels)).astype("f4")
        owner = np.repeat(np.arange(len(starts)), sizes)
        to_features = (error / sizes)[owner, None] * w["mean"]
        to_features += np.where(features == most[owner], error[owner, None] * w["most"], 0)
        to_features[features <= 0] = 0
        to_chunks = to_features @ w["mix"].T
        to_peaks = np.where(later, 0, to_chunks)
        np.add.at(to_peaks, following, np.where(later, to_chunks, 0))
        at = np.arange(len(peaks))[:, None] * BLOCK + places * STRIDE
        padded = np.append(data, np.zeros(WIDTH, np.uint8))
        filters = np.stack([np.bincount((padded[at + k].astype("i8") * FILTERS + np.arange(FILTERS)).ravel(),
                                        to_peaks.ravel(), 256 * FILTERS).reshape(256, FILTERS) for k in range(WIDTH)])
        return {"filters": filters, "mix": chunks.T @ to_features, "shift": to_features.sum(axis=0),
                "mean": mean.T @ error, "most": most.T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int, batch: int = 64, rate: float = 0.01,
            seed: int = 7) -> ByteNetwork:
        """Train by Adam with a falling step size."""
        rng, turn = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.weights["bias"][:] = np.log(share / (1 - share))
        while turn < steps:
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch)[: steps - turn]:
                rows = order[at: at + batch]
                data, offsets = utf8(texts.take(pa.array(rows)))
                padded, starts = pad(data, offsets, (np.diff(offsets) + WIDTH) // BLOCK + 1)
                turn += 1
                for k, g in self.gradients(padded, starts, labels[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    step = first[k] / (1 - 0.9 ** turn) / (np.sqrt(second[k] / (1 - 0.999 ** turn)) + 1e-8)
                    self.weights[k] -= (rate * (1 - turn / (steps + 1)) * step).astype("f4")
        return self


def pad(data: np.ndarray, offsets: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each filled up to its blocks with zeros, and their first blocks."""
    starts = np.cumsum(blocks) - blocks
    padded = np.zeros(int(blocks.sum()) * BLOCK, dtype=np.uint8)
    for start, begin, end in zip((starts * BLOCK).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        padded[start: start + end - begin] = data[begin:end]
    return padded, starts


def held_out_fold(identifier: Column, folds: int, fold: int = 0) -> Column:
    """Whether a row belongs to the fold that training leaves out, by a checksum of its id."""
    return F.crc32(identifier.cast("string")) % folds == fold


def train_quality_network(documents: DataFrame, labels: DataFrame, sample_rows: int = 8_000,
                          steps: int = 600) -> ByteNetwork:
    """Train on at most `sample_rows` labelled documents, picked by a hash of their ids.

    `labels` has doc_id and quality (1 good, 0 poor; null counts as unlabelled). Without labelled
    documents the network stays untrained, at even odds.
    """
    picked = (labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "good").toArrow()
    rows = rows.sort_by("doc_id")
    network = ByteNetwork()
    if len(rows):
        network.fit(rows["text"].combine_chunks(), rows["good"].to_numpy(), steps)
    return network


def score_quality(documents: DataFrame, network: ByteNetwork, name: str = "quality_score") -> DataFrame:
    """Add each whole text's probability of being good; null texts score as empty ones."""
    fields = documents.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(network.score(batch.column("text")))],
                                             [*batch.schema.names, name])

    return fields.mapInArrow(score, T.StructType([*fields.schema.fields, T.StructField(name, T.DoubleType())]))


def quality_scores(spark, source_dir: str) -> DataFrame:
    """Quality of every document, by a network that hasn't seen the labels of a fifth of them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = held_out_fold(F.col("doc_id"), 5)
    network = train_quality_network(documents, labels.where(~held_out))
    return score_quality(documents, network, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
