"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces go in from long to short, each to the open sequence that fits it best under all
three.

Documents are packed where they lie: a task encodes its share of the table and fills sequences with
documents that stand close together, so texts are never shuffled and a table laid out in blocks of
mixed sources gives sequences in the same mixture.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.encoding import ENCODED_BYTES, default_tokenizer, encode_documents, encoder
from stratus.llm.storage import stored
from stratus.llm.words import text_blocks

#: Ids and pieces packed together, at least; each such group leaves at most a few sequences
#: part-full, so a task also gets this many bytes of text.
GROUP_IDS, GROUP_PIECES = 1 << 22, 8192

SEQUENCES = "sequence_id long, pieces array<struct<doc_id:long,piece:int,start:long,length:long,offset:long>>, tokens binary"


def best_fit(
    lengths: np.ndarray,
    capacities: tuple[float, float, float],
    weights: tuple[float, float, float],
    rule: str,
    names: list[Hashable] | None = None,
) -> np.ndarray:
    """The bin of each piece; pieces are placed from long to short.

    `rule` "norm" takes the open bin with the smallest weighted norm of what would be left, and
    "dot" the one whose residual has the largest weighted dot product with the piece. Pieces with
    the same name never share a bin; those named None may.
    """
    limit = np.array(capacities, dtype=float)
    weight = np.array(weights, dtype=float)
    left = np.empty((3, len(lengths)))
    bins = np.empty(len(lengths), dtype=np.int64)
    used = 0
    holding: dict[Hashable, list[int]] = defaultdict(list)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / limit
        rest = left[:, :used] - need[:, None]
        if rule == "norm":
            score = -(weight @ (rest * rest))
        else:
            score = (weight * need) @ left[:, :used]
        score[(rest < -1e-12).any(axis=0)] = -np.inf
        name = names[i] if names else None
        if name in holding:
            score[holding[name]] = -np.inf
        best = int(score.argmax()) if used else 0
        if not used or score[best] == -np.inf:
            best, used = used, used + 1
            left[:, best] = 1
        left[:, best] -= need
        bins[i] = best
        if name is not None:
            holding[name].append(best)
    return bins


def cut_pieces(block: pa.RecordBatch, tokenizer: str, capacity: int, end_id: int) -> tuple[pa.Table, np.ndarray]:
    """The pieces of at most `capacity` ids of a block's documents, and all their ids in order."""
    ids, first = encode_documents(block.column("text"), tokenizer, end_id)
    counts = -(-np.diff(first) // capacity)
    piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = piece * capacity
    length = np.minimum(capacity, np.repeat(np.diff(first), counts) - start)
    doc_id = block.column("doc_id").cast(pa.int64()).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
    columns = {"doc_id": doc_id, "piece": pa.array(piece, pa.int32()), "start": pa.array(start), "length": pa.array(length)}
    return pa.table(columns), ids


def pack_texts(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
    end_id: int = 1,
) -> DataFrame:
    """Encode whole texts, `end_id` after each, and pack them into sequences; no capacity is exceeded.

    Texts over `capacity` ids are cut into pieces of that length. A sequence holds the ids of its
    `pieces` one after another in `tokens`, as little-endian 32-bit integers, each piece from its
    `offset`. Left unset, the document and attention capacities are those a full sequence can
    reach, so tokens alone bind and the fewest sequences result. A piece that alone exceeds a
    capacity gets a sequence of its own.

    A null or empty text holds `end_id` alone. A document that occurs several times is never twice
    in one sequence, as training would then see its text next to itself; rows without a `doc_id`
    count as different documents. Other columns are ignored.
    """
    capacities = (capacity, max_documents or capacity, max_attention or capacity**2)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        waiting: list[tuple[pa.Table, np.ndarray]] = []
        for block in text_blocks(batches, "text", ENCODED_BYTES):
            waiting.append(cut_pieces(block, tokenizer, capacity, end_id))
            if sum(len(ids) for _, ids in waiting) >= GROUP_IDS or sum(len(t) for t, _ in waiting) >= GROUP_PIECES:
                yield (packed := together(waiting, next_id))
                next_id += len(packed)
                waiting = []
        encoder(tokenizer).forget()
        if waiting:
            yield together(waiting, next_id)

    def together(waiting: list[tuple[pa.Table, np.ndarray]], next_id: int) -> pa.RecordBatch:
        rows, ids = pa.concat_tables(t for t, _ in waiting), np.concatenate([x for _, x in waiting])
        lengths = rows["length"].to_numpy()
        begin = np.r_[0, np.cumsum(lengths)]
        names = [None if doc is None else (doc, piece) for doc, piece in zip(rows["doc_id"].to_pylist(), rows["piece"].to_pylist(), strict=True)]
        bins = best_fit(lengths, capacities, weights, rule, names)
        order = np.argsort(bins, kind="stable")
        rows = rows.take(pa.array(order)).combine_chunks()
        first = np.r_[0, np.cumsum(np.bincount(bins))]  # of each sequence's pieces
        ends = np.r_[0, np.cumsum(lengths[order])]
        offset = ends[:-1] - np.repeat(ends[first[:-1]], np.diff(first))
        fields = [*(c.combine_chunks() for c in rows.columns), pa.array(offset)]
        pieces = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(fields, [*rows.column_names, "offset"]))
        tokens = [b"".join(ids[begin[i] : begin[i + 1]].tobytes() for i in order[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        sequence_id = pa.array(next_id + np.arange(len(tokens)))
        return pa.record_batch([sequence_id, pieces, pa.array(tokens, pa.binary())], names=["sequence_id", "pieces", "tokens"])

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    near = documents.select("doc_id", "text").coalesce(1 + size // (2 * GROUP_IDS))
    return near.mapInArrow(fill, SEQUENCES)


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """Where each piece lies, and the crc32 of its ids there."""
    inside = lambda p: F.substring("tokens", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))
    checked = F.transform("pieces", lambda p: F.struct(*(p[c].alias(c) for c in ("doc_id", "piece", "start", "length")), F.crc32(inside(p)).alias("ids_crc32"), p["offset"].alias("offset")))
    return sequences.select("sequence_id", F.inline(checked))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack a whole corpus into stored sequences of 4096 tokens and list what they hold."""
    sequences = pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
    return piece_checksums(stored(sequences, "sequences", compression="zstd"))
