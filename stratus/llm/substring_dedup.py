"""Removal of long byte strings that occur more than once in a corpus.

A Burrows-Wheeler transform of the whole corpus fits in no task, so its suffixes are dealt out
first. Every string of the minimum length names one of its own substrings as its anchor, the one
with the smallest hash; equal strings name equal anchors. Only anchors that occur twice go on, and
their occurrences with their surroundings meet in one group. There suffixes are sorted from the
anchor on, and all intervals of equal strings grow backwards together, one byte of the transform's
column at a time, until strings reach the minimum length. Intervals of one suffix are dropped on
the way. An anchor with very many occurrences is split over groups, whose classes of equal strings
are merged by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.storage import stored
from stratus.llm.words import block_bytes, range_hashes, sliding_least, text_blocks

#: Bits of a sort key that hold a position, so that the first of equal hashes is chosen.
_POSITION = np.uint64(28)
#: Occurrences sorted together in one group, and beyond which one anchor is split.
GROUP_ROWS = 4096
HOT_ROWS = 1024


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring string starts that share an anchor.

    For each run: the document's index in the block, its first and last start and the anchor's
    place, all counted in the block, and the anchor's hash.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return {"doc": none, "first": none, "last": none, "at": none, "hash": none.astype(np.uint64)}
    places = np.arange(len(data) - anchor + 1)
    hashes = range_hashes(data, places, places + anchor)
    keys = (hashes >> _POSITION << _POSITION) | (places.astype(np.uint64) & np.uint64((1 << 28) - 1))
    least = sliding_least(keys, length - anchor + 1)
    starts = np.arange(len(least))
    at = starts + ((least.astype(np.int64) - starts) & ((1 << 28) - 1))
    doc = np.searchsorted(offsets, starts, side="right") - 1
    whole = starts + length <= offsets[doc + 1]
    starts, at, doc = starts[whole], at[whole], doc[whole]
    new = np.r_[np.ones(min(len(at), 1), bool), (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])]
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(at)][: len(begin)] - 1
    return {"doc": doc[begin], "first": starts[begin], "last": starts[end], "at": at[begin], "hash": hashes[at[begin]]}


def repeated_starts(
    texts: list[bytes], leads: np.ndarray, length: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings around the anchors of a group occur more than once in it.

    `leads` says how many bytes of each text stand before its anchor. The results have a row for
    each text and a column for each number of bytes that a string takes in before the anchor:
    whether the text holds that string, whether the string is repeated, and whether this is its
    first occurrence in the group.
    """
    steps = length - anchor + 1
    right = b"".join(t[a:].ljust(length, b"\0") for t, a in zip(texts, leads, strict=True))
    right = np.frombuffer(right, dtype=np.uint8).reshape(len(texts), length)
    left = b"".join(t[:a][::-1].ljust(steps, b"\0") for t, a in zip(texts, leads, strict=True))
    left = np.frombuffer(left, dtype=np.uint8).reshape(len(texts), steps)
    least = length - (np.array([len(t) for t in texts]) - leads)

    order = np.argsort(np.ascontiguousarray(right).view(f"S{length}").ravel(), kind="stable")
    differ = right[order[1:]] != right[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))

    def classes(size: int) -> np.ndarray:
        return np.r_[0, np.cumsum(common < size)][rank]

    rows, interval = order, classes(anchor)[order]
    columns = np.arange(steps)
    own = (columns >= least[:, None]) & (columns <= leads[:, None])
    repeated, first = np.zeros_like(own), np.zeros_like(own)
    for step in range(steps):
        live = least[rows] <= step
        some, tail = rows[live], classes(length - step)
        same = (interval[live][1:] == interval[live][:-1]) & (tail[some[1:]] == tail[some[:-1]])
        follows, leads_on = np.r_[False, same][: len(some)], np.r_[same, False][: len(some)]
        repeated[some, step] = follows | leads_on
        first[some, step] = leads_on & ~follows
        longer = leads[rows] > step
        rows, interval = rows[longer], interval[longer]
        before = left[rows, step]
        moved = np.argsort(before, kind="stable")
        rows, interval, before = rows[moved], interval[moved], before[moved]
        if len(rows) < 2:
            break
        new = np.r_[True, (interval[1:] != interval[:-1]) | (before[1:] != before[:-1])]
        alone = new & np.r_[new[1:], True]
        interval = np.cumsum(new)[~alone]
        rows = rows[~alone]
    return own, repeated, first


def _spans(table: pa.Table, length: int, anchor: int, buckets: int) -> pa.Table:
    """Covered byte ranges of a group; of a split anchor also the hashes that other groups need."""
    texts = table["around"].to_pylist()
    leads = table["lead"].to_numpy()
    starts = [np.array(x) for x in table["starts"].to_pylist()]
    docs = table["doc_id"].to_numpy()
    own, repeated, first = repeated_starts(texts, leads, length, anchor)
    repeated[several := np.array([len(s) > 1 for s in starts])] |= own[several]
    row, step = np.nonzero(np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1))
    row, low, high = row[::2], step[::2], step[1::2] - 1
    times = np.array([len(starts[r]) for r in row], dtype=np.int64)
    base = np.concatenate([starts[r] for r in row]) if len(row) else np.zeros(0, np.int64)
    begin = base + np.repeat(leads[row] - high, times)
    end = base + np.repeat(leads[row] - low + length, times)
    spans = {"doc_id": np.repeat(docs[row], times), "begin": begin, "end": end}
    joined = np.flatnonzero(np.r_[np.ones(min(len(begin), 1), bool), (spans["doc_id"][1:] != spans["doc_id"][:-1]) | (begin[1:] > end[:-1]) | (begin[1:] < begin[:-1])])
    out = {"doc_id": spans["doc_id"][joined], "begin": begin[joined], "end": np.maximum.reduceat(end, joined) if len(joined) else end}
    columns = [pa.array(x, pa.int64()) for x in out.values()]
    columns += [pa.nulls(len(joined), pa.int64()), pa.nulls(len(joined), pa.binary())]
    if not table["part"][0].as_py():
        return pa.table(columns, names=["doc_id", "begin", "end", "bucket", "open"])
    data, offsets = block_bytes(pa.array(texts, pa.binary()))
    row, step = np.nonzero((own & ~repeated) | first)
    at = offsets[row] + leads[row] - step
    hashes = range_hashes(data, at, at + length)
    place = np.array([s[0] for s in starts])[row] + leads[row] - step
    packed = np.stack([hashes.view(np.int64), docs[row], place], axis=1)
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    filled, cuts = np.unique(bucket[order], return_index=True)
    parts = [packed[p].tobytes() for p in np.split(order, cuts[1:])] if len(filled) else []
    nothing = pa.nulls(len(filled), pa.int64())
    more = [nothing, nothing, nothing, pa.array(filled, pa.int64()), pa.array(parts, pa.binary())]
    return pa.table([pa.chunked_array([a, b]) for a, b in zip(columns, more, strict=True)], names=["doc_id", "begin", "end", "bucket", "open"])


def _merge_open(table: pa.Table, length: int) -> pa.Table:
    """Ranges of strings that were alone in their own group but occur in another one too."""
    rows = np.frombuffer(b"".join(table["open"].to_pylist()), dtype=np.int64).reshape(-1, 3)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    same = rows[1:, 0] == rows[:-1, 0]
    rows = rows[np.r_[False, same] | np.r_[same, False]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1]))]
    joined = np.flatnonzero(np.r_[np.ones(min(len(rows), 1), bool), (rows[1:, 1] != rows[:-1, 1]) | (rows[1:, 2] > rows[:-1, 2] + length)])
    last = np.r_[joined[1:], len(rows)][: len(joined)] - 1
    return pa.table({"doc_id": rows[joined, 1], "begin": rows[joined, 2], "end": rows[last, 2] + length})


def without_repeats(documents: DataFrame, length: int = 400, anchor: int = 128) -> DataFrame:
    """Documents without the bytes of any `length`-byte string that starts anywhere else too.

    Texts are taken as UTF-8 bytes, a null one as empty. Strings never cross documents; they may
    overlap, and both occurrences may lie in one document. All are judged on the text as given.
    Returns `doc_id`, `n_bytes` before removal, `kept`, the remaining bytes joined up, and
    `spans`, the maximal removed ranges. `doc_id` must be unique; rows without one lose nothing, and
    their strings count as no occurrence. Other columns are ignored.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            runs = anchor_runs(*block_bytes(block.column("text")), length, anchor)
            pairs, times = np.unique(np.stack([runs["doc"], runs["hash"].view(np.int64)], axis=1), axis=0, return_counts=True)
            ids = block.column("doc_id").take(pa.array(pairs[:, 0]))
            yield pa.record_batch([ids, pa.array(pairs[:, 1]), pa.array(times)], names=["doc_id", "anchor", "n"])

    named = documents.mapInArrow(name, "doc_id long, anchor long, n long")
    repeated = named.groupBy("anchor").agg(F.count("*").alias("holders"), F.sum("n").alias("n")).filter("n > 1")
    shared = named.select("anchor", "doc_id").join(repeated.select("anchor", "holders"), "anchor")
    shared = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "holders")).alias("anchors"))
    held = stored(documents.join(shared, "doc_id", "left"), "anchored-texts")
    total = held.agg(F.sum(F.size("anchors"))).first()[0] or 0
    groups = 1 + max(total, 0) // GROUP_ROWS

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, offsets = block_bytes(block.column("text"))
            runs = anchor_runs(data, offsets, length, anchor)
            known = {a["anchor"]: a["holders"] for row in block.column("anchors").to_pylist() for a in row}
            places: dict[tuple, list[int]] = {}
            content = data.tobytes()
            for doc, first, last, at, code in zip(*(runs[k].tolist() for k in ("doc", "first", "last", "at")), runs["hash"].view(np.int64).tolist(), strict=True):
                if code in known:
                    key = (doc, code, at - first, content[first : last + length])
                    places.setdefault(key, []).append(first - int(offsets[doc]))
            doc, code, lead, around = zip(*places, strict=True) if places else ((),) * 4
            yield pa.record_batch(
                [
                    block.column("doc_id").take(pa.array(doc, pa.int64())),
                    pa.array(code, pa.int64()),
                    pa.array([known[c] for c in code], pa.int64()),
                    pa.array(lead, pa.int64()),
                    pa.array(around, pa.binary()),
                    pa.array(list(places.values()), pa.list_(pa.int64())),
                ],
                names=["doc_id", "anchor", "holders", "lead", "around", "starts"],
            )

    around = held.filter("anchors is not null").mapInArrow(
        surround, "doc_id long, anchor long, holders long, lead long, around binary, starts array<long>"
    )
    splits = F.ceil(F.col("holders") / HOT_ROWS)
    part = F.when(splits > 1, 1 + F.pmod(F.xxhash64("doc_id"), splits)).otherwise(0)
    dealt = around.select(F.pmod("anchor", F.lit(groups)).alias("group"), part.alias("part"), "doc_id", "lead", "around", "starts")
    found = stored(
        dealt.groupBy("group", "part").applyInArrow(
            lambda table: _spans(table, length, anchor, groups), "doc_id long, begin long, end long, bucket long, open binary"
        ),
        "repeated-spans",
    )
    merged = found.filter("bucket is not null").select("bucket", "open").groupBy("bucket").applyInArrow(
        lambda table: _merge_open(table, length), "doc_id long, begin long, end long"
    )
    spans = found.filter("bucket is null").select("doc_id", "begin", "end").unionByName(merged)
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            kept, removed = [], []
            for text, found in zip(block.column("text").to_pylist(), block.column("spans").to_pylist(), strict=True):
                runs: list[dict] = []
                for span in found or ():
                    if runs and span["begin"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                edges = [0, *(x for r in runs for x in (r["begin"], r["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(runs)
            yield pa.record_batch(
                [
                    block.column("doc_id"),
                    byte_lengths(block.column("text")),
                    pa.array(kept, pa.binary()),
                    pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "n_bytes", "kept", "spans"],
            )

    return held.drop("anchors").join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, kept binary, spans array<struct<begin:long,end:long>>"
    )


def byte_lengths(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(block_bytes(texts)[1]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes with strings of 400 bytes that the corpus repeats."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        # A cut inside a character leaves bytes that are no text; they show as replacement marks.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
