"""Words of whole Arrow text columns as 64-bit hashes, found with a few numpy passes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FIRST = np.uint64(0xBF58476D1CE4E5B9)
SECOND = np.uint64(0x94D049BB133111EB)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bits kept of an 8-byte load that has 0 to 8 bytes of a word.
KEPT_BITS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= FIRST
    x ^= x >> np.uint64(27)
    x *= SECOND
    x ^= x >> np.uint64(31)
    return x


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each `begin` up to its `end`, read eight at a time."""
    lengths = end - begin
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    loads = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * MULTIPLIER
    rows, at, left = slice(None), begin, lengths
    while len(at):
        part = loads[at]
        part &= KEPT_BITS[np.minimum(left, 8)]
        hashes[rows] = mix(hashes[rows] ^ part)
        longer = np.flatnonzero(left > 8)
        rows = longer if isinstance(rows, slice) else rows[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return hashes


@dataclass
class Words:
    """Words of a batch of texts, in order.

    `hashes`, `begin` and `end` (byte positions in `data`) have one entry per word; the
    words of text i are those from `bounds[i]` up to `bounds[i + 1]`.
    """

    data: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; nulls count as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def cut_batch(batch: pa.RecordBatch, offsets: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose rows, by their offsets, take at most so much, or one row that alone takes more."""
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def in_parts(batches: Iterable[pa.RecordBatch], most: int = 6 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most so many bytes of text, or one row that alone has more."""
    for batch in batches:
        yield from cut_batch(batch, utf8(batch.column(column))[1], most)


def split_words(texts: pa.Array, lower: bool) -> Words:
    """Words `[^\\x20\\x09-\\x0D]+` of every text; `lower` maps A-Z to a-z first."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = np.empty(len(data) + 1, dtype=bool)
    np.logical_not(SPACE[data], out=inside[:-1])
    inside[-1] = False
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    starts[cuts] = inside[cuts]
    begin = np.flatnonzero(starts)
    stops = ~inside
    stops[1:] &= inside[:-1]
    stops[0] = False
    stops[cuts[1:]] |= inside[cuts[1:] - 1]
    end = np.flatnonzero(stops)
    hashes = hash_spans(data, begin, end)
    return Words(data, hashes, begin, end, np.searchsorted(begin, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` consecutive words; entry i covers words i to i + size - 1."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += words[k: k + n] * (mix(np.array([k + 1], dtype=np.uint64) * MULTIPLIER)[0] | np.uint64(1))
    return mix(total)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of `size` words of every text, sorted by hash, and the texts' bounds in them.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    counts = np.diff(words.bounds)
    values = np.zeros(len(words.hashes), dtype=np.uint64)
    every = shingle_hashes(words.hashes, size)
    values[: len(every)] = every
    kept = np.ones(len(values), dtype=bool)
    for back in range(1, size):
        at = words.bounds[1:] - back
        kept[at[at >= 0]] = False
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        begin, end = words.bounds[text: text + 2]
        values[begin] = shingle_hashes(words.hashes[begin:end], end - begin)[0] ^ np.uint64(end - begin)
        kept[begin] = True
    values = values[kept]
    bounds = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    for begin, end in zip(bounds[:-1], bounds[1:]):
        values[begin:end].sort()
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
