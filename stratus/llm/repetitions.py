"""Stretches of a text that repeat the same words over and over.

A stretch of period p says the same thing at places p words apart. For every scale of periods,
[8, 16), [16, 32) and so on, a few places of a text are selected by the hashes of the words that
follow them. The choice depends only on the words around a place, so places that say the same are
selected alike, and equal ones at a distance within the scale propose it as a period. Inside a
stretch of much smaller period all places look alike and are passed over; such stretches are known
from smaller scales, the smallest periods being compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.words import block_bytes, hashes_between, prefix_sums, range_hashes, sliding_least, text_blocks, word_edges

#: Periods below this are compared word by word.
FIRST_SCALE = 8

RUNS = "array<struct<start:long,length:long,period:long>>"
_NEVER = np.iinfo(np.uint64).max


def _close_runs(words: np.ndarray, document: np.ndarray, period: int) -> np.ndarray:
    """Stretches of three or more repeats of a given period, as rows of start, end and period."""
    same = np.zeros(len(words) + 2, dtype=np.int8)
    if len(words) > period:
        same[1 : len(words) - period + 1] = (words[period:] == words[:-period]) & (document[period:] == document[:-period])
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= 2 * period]
    return np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)])


def _selected(sums: np.ndarray, ends: np.ndarray, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose following words have the least hash around, and these hashes.

    `ends` has the end of the document of each place.
    """
    context, around = scale // 2, scale // 4
    count = len(ends)
    places = np.flatnonzero(np.arange(count) + context <= ends)
    hashes = np.full(count + 2 * around, _NEVER)
    hashes[around + places] = hashes_between(sums, places, places + context)
    flat = runs[(3 * runs[:, 2] <= context) & (runs[:, 1] - runs[:, 0] >= context)]
    inside = np.zeros(count + 1, dtype=np.int64)
    np.add.at(inside, flat[:, 0], 1)
    np.add.at(inside, flat[:, 1] - context + 1, -1)
    hashes[around : around + count][np.cumsum(inside[:-1]) > 0] = _NEVER
    own = hashes[around : around + count]
    places = np.flatnonzero((own == sliding_least(hashes, 2 * around + 1)) & (own != _NEVER))
    return places, own[places]


def _reach(sums: np.ndarray, at: np.ndarray, period: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from `at` on, forwards or backwards, equal those `period` words later."""
    reach = np.zeros(len(at), dtype=np.int64)
    length = 1 << int(room.max(initial=0)).bit_length()
    while length := length >> 1:
        fits = np.flatnonzero(reach + length <= room)
        begin = at[fits] + reach[fits] if step > 0 else at[fits] - reach[fits] - length
        later = begin + period[fits]
        same = hashes_between(sums, begin, begin + length) == hashes_between(sums, later, later + length)
        reach[fits[same]] += length
    return reach


def _far_runs(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """Stretches of three or more repeats with a period of `scale` up to twice that."""
    places, hashes = _selected(sums, ends, runs, scale)
    order = np.argsort(hashes, kind="stable")
    places, hashes = places[order], hashes[order]
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    # Words that follow two places a third of their number apart would have that small a period,
    # so only few equal places lie within reach of one.
    for k in range(1, len(places)):
        far = places[k:] - places[:-k]
        close = (hashes[k:] == hashes[:-k]) & (far < 2 * scale)
        if not close.any():
            break
        chosen = np.flatnonzero(close & (far >= scale) & (ends[places[k:]] == ends[places[:-k]]))
        pairs.append(np.column_stack([places[chosen], far[chosen]]))
    at, period = np.concatenate(pairs).T
    right = _reach(sums, at, period, ends[at] - at - period, 1)
    left = _reach(sums, at, period, at - starts[at], -1)
    found = np.column_stack([at - left, at + period + right, period])
    return np.unique(found[left + right >= 2 * period], axis=0)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All stretches of three or more repeats, as rows of start, end and smallest period.

    `words` has a hash for each word of a block of documents, `first` each document's first word.
    Stretches are as long as their period allows and are sorted by start, then period.
    """
    sizes = np.diff(first)
    document = np.repeat(np.arange(len(sizes)), sizes)
    runs = np.concatenate([_close_runs(words, document, p) for p in range(1, FIRST_SCALE)])
    scale = FIRST_SCALE
    kept = np.arange(len(words))
    while len(kept := kept[sizes[document[kept]] >= 3 * scale]):
        # Documents too short for this scale are left out of the words that are looked at.
        size = np.where(sizes >= 3 * scale, sizes, 0)
        begin = np.r_[0, np.cumsum(size)]
        shift = (first[:-1] - begin[:-1])[document[kept]]
        known = runs[sizes[document[runs[:, 0]]] >= 3 * scale]
        moved = known - (first[:-1] - begin[:-1])[document[known[:, 0]]][:, None] * [1, 1, 0]
        starts, ends = (np.repeat(x, size) for x in (begin[:-1], begin[1:]))
        found = _far_runs(prefix_sums(words[kept]), starts, ends, moved, scale)
        runs = np.concatenate([runs, found + shift[found[:, 0]][:, None] * [1, 1, 0]])
        scale *= 2
    # A stretch also has the multiples of its period; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.r_[np.ones(min(len(runs), 1), bool), (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_stretches(documents: DataFrame, least: int = 24) -> DataFrame:
    """Find stretches of `least` words or more that say the same three times or more on end.

    Words lie between ASCII white space, and their case counts. Returns `doc_id`; `runs`, the
    `start` (number of the first word, from 0), `length` and smallest `period` in words of each
    stretch, by start, then period; and `collapsed`, the words joined by single spaces without
    those that any stretch repeats. A null or empty text has neither runs nor words. Rows that
    repeat stay, and other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, offsets = block_bytes(block.column("text"))
            starts, ends = word_edges(data, offsets)
            first = np.searchsorted(starts, offsets)
            runs = find_runs(range_hashes(data, starts, ends), first)
            runs = runs[runs[:, 1] - runs[:, 0] >= least]
            owner = np.searchsorted(first, runs[:, 0], side="right") - 1
            cuts = np.searchsorted(owner, np.arange(len(block) + 1))
            fields = [pa.array(x) for x in (runs[:, 0] - first[owner], runs[:, 1] - runs[:, 0], runs[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            said = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(said, runs[:, 0] + runs[:, 2], 1)
            np.add.at(said, runs[:, 1], -1)
            kept = np.cumsum(said) == 0
            content = data.tobytes()
            collapsed = []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                words = content[a:b].split()
                if cuts[i + 1] > cuts[i]:
                    words = [w for w, stays in zip(words, kept[first[i] : first[i + 1]].tolist(), strict=True) if stays]
                collapsed.append(b" ".join(words))
            yield pa.record_batch([block.column("doc_id"), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs {RUNS}, collapsed string")


def repetition_report(stretches: DataFrame) -> DataFrame:
    """Per document the number of stretches, the one with most repeats, and digests of the results.

    Of stretches with equally many repeats, the first counts.
    """
    more = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    most = F.reduce("runs", F.lit(None).cast(RUNS[6:-1]), more)
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return stretches.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
