"""Subword ids of words, from a public byte-pair vocabulary in tiktoken's file format."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

from kpiflow.llm.words import Words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Subwords:
    """Encodes words, each with a space before it."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.spaced = np.zeros(self.size, dtype=bool)
        self.spaced[[n for piece, n in ranks.items() if piece[:1] == b" "]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's ids begin in it."""
        ids = np.array(self.encoding.encode_ordinary("".join(f" {w}" for w in words)), dtype="i8")
        starts = np.flatnonzero(self.spaced[ids]) if len(ids) else np.empty(0, "i8")
        if len(starts) != len(words):  # white space of other alphabets can join words
            each = [self.encoding.encode_ordinary(f" {w}") for w in words]
            ids = np.array([i for e in each for i in e], dtype="i8")
            starts = np.cumsum([0, *map(len, each)])[:-1]
        return ids, np.append(starts, len(ids))


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The distinct hashes, each word's place among them, and their texts."""
    hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    spans = zip(words.begin[first].tolist(), words.end[first].tolist())
    return hashes, which, [data[a:b].decode("utf-8", "replace") for a, b in spans]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size says, one range after another."""
    stops = np.cumsum(sizes)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + sizes, sizes)
