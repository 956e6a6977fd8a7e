"""Vectorised word hashing for text columns that arrive as Arrow batches.

Words are hashed with a polynomial over 64-bit wrap-around integers, so the hash of any byte
range comes from two prefix sums; whole blocks of documents are hashed at once without a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; one longer document forms a block of its own.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of a block of documents: hash, position and document of each."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # first byte of each word within the block
    first: np.ndarray  # index of each document's first word, one entry more than documents


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that any of their bits can serve as a random order."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices holding about `limit` bytes of text each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def block_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its documents; null counts as empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]] if len(offsets) else data, offsets - offsets[:1]


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), wrapped to 64 bits; kept for the next block."""
    kept = _powers.get(base)
    if kept is None or len(kept) < count:
        kept = np.full(count, base, dtype=np.uint64)
        kept[:1] = 1
        kept = _powers[base] = np.multiply.accumulate(kept)
    return kept[:count]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums over the values before each place, from which `hashes_between` gets its hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each range [start, end)."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range [start, end); equal bytes give equal hashes wherever they stand."""
    return hashes_between(prefix_sums(data), starts, ends)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    count = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    full[: len(values)] = values
    rows = full.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def word_edges(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last; `gaps` marks the bytes between words."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1] if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:] if len(data) else inside
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hash_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, with A-Z lower-cased, of every document of a block."""
    data, offsets = block_bytes(texts)
    data = _LOWER[data]
    starts, ends = word_edges(data, offsets)
    return Words(range_hashes(data, starts, ends), starts, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of `size` words and the index of each document's first run.

    A document with fewer words has its whole word sequence as its one run; one without words
    has none.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    length = np.repeat(np.minimum(counts, size), runs).astype(np.uint64)
    out = length
    for k in range(size):
        word = h[np.minimum(at + k, max(len(h) - 1, 0))] if len(h) else h
        out = np.where(k < length, (out ^ word) * np.uint64(_BASE) + np.uint64(k), out)
    return mix(out), begin
