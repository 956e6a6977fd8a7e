"""Token counts that follow edits without encoding whole documents again.

A document is kept as leaves of about a thousand characters that end after white space, with a
binary tree of sums over them, one for characters and one for tokens. An edit descends the
character sums to the leaves it touches. Those leaves, with the one that holds the character after
the edit, are encoded again, and only the sums above them change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.encoding import encoder
from stratus.llm.words import text_blocks

LEAF_CHARACTERS = 1000
TREES = "doc_id long, leaves array<string>, characters array<long>, tokens array<long>"
_LEAF_END = re.compile(r"[ \t-\r](?![ \t-\r])")


class SumTree:
    """Sums over a list of numbers; the root is node 1 and leaf i is node `size + i`."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes
        self.size = len(nodes) // 2

    @classmethod
    def over(cls, values: list[int]) -> SumTree:
        size = 1 << max(len(values) - 1, 0).bit_length()
        nodes = [0] * size + values + [0] * (size - len(values))
        for i in range(size - 1, 0, -1):
            nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
        return cls(nodes)

    def change(self, leaf: int, value: int) -> None:
        node = self.size + leaf
        more = value - self.nodes[node]
        while node:
            self.nodes[node] += more
            node //= 2

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position and the position inside it."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.nodes[node]:
                position -= self.nodes[node]
                node += 1
        return node - self.size, position


def cut_leaves(text: str) -> list[str]:
    """Pieces of a text that end after white space, so that no word lies in two of them."""
    leaves, start = [], 0
    while start < len(text):
        end = _LEAF_END.search(text, start + LEAF_CHARACTERS)
        leaves.append(text[start : end.end() if end else len(text)])
        start += len(leaves[-1])
    return leaves or [""]


def _count(leaves: list[str], tokenizer: str) -> list[int]:
    return np.diff(encoder(tokenizer).encode(pa.array(leaves, pa.string()))[1]).tolist()


def build_trees(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The tree of every document. A null text counts as empty; other columns are ignored."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            leaves = [cut_leaves(t or "") for t in block.column("text").to_pylist()]
            counts = iter(_count([leaf for doc in leaves for leaf in doc], tokenizer))
            characters = [SumTree.over([len(leaf) for leaf in doc]).nodes for doc in leaves]
            tokens = [SumTree.over([next(counts) for _ in doc]).nodes for doc in leaves]
            yield _rows(block.column("doc_id").cast(pa.int64()), leaves, characters, tokens)

    return documents.select("doc_id", "text").mapInArrow(build, TREES)


def _rows(ids: pa.Array, leaves: list, characters: list, tokens: list, **more: list[int]) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    columns = [ids, pa.array(leaves, pa.list_(pa.string())), pa.array(characters, longs), pa.array(tokens, longs)]
    names = ["doc_id", "leaves", "characters", "tokens", *more]
    return pa.record_batch([*columns, *(pa.array(x, pa.int64()) for x in more.values())], names=names)


def edit_leaves(leaves: list[str], characters: SumTree, at: int, removed: int, inserted: str) -> int:
    """Apply one edit to the leaves and their character sums; returns the leaf to encode again."""
    at = min(max(at, 0), characters.nodes[1])
    end = min(at + max(removed, 0), characters.nodes[1])
    first, inside = characters.find(at)
    last, rest = characters.find(end)
    first, inside = (first, inside) if first < len(leaves) else (len(leaves) - 1, len(leaves[-1]))
    last, rest = (last, rest) if last < len(leaves) else (len(leaves) - 1, len(leaves[-1]))
    text = leaves[first][:inside] + inserted + leaves[last][rest:]
    for leaf in range(first, last + 1):
        leaves[leaf] = text if leaf == first else ""
        characters.change(leaf, len(leaves[leaf]))
    return first


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Trees after edits, with `n_tokens` after and `n_before`, and the characters encoded again.

    `edits` holds `doc_id`, `step`, `at`, `removed` and `inserted`: at character `at`, `removed`
    characters give way to the text `inserted`. The edits of a document follow each other by
    `step`, each on the text that the one before has left; places beyond the end mean the end, and
    nulls count as 0 or empty. Documents without edits stay as they are; edits of unknown
    documents have no effect.
    """
    columns = [F.coalesce("step", F.lit(0)).cast("long").alias("step"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("at", "removed")), F.coalesce("inserted", F.lit("")).alias("inserted")]
    listed = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("edits"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield edit_block(batch.slice(start, 500))

    def edit_block(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = block.to_pylist()
        again: list[tuple[int, int]] = []
        for i, row in enumerate(rows):
            tree = SumTree(row["characters"])
            changed = {edit_leaves(row["leaves"], tree, e["at"], e["removed"], e["inserted"]) for e in row["edits"] or ()}
            emptied = {k for k, leaf in enumerate(row["leaves"]) if not leaf} if changed else set()
            again += [(i, leaf) for leaf in sorted(changed | emptied)]
            row["n_before"], row["n_encoded"] = row["tokens"][1], sum(len(row["leaves"][k]) for k in changed)
        counts = _count([rows[i]["leaves"][leaf] for i, leaf in again], tokenizer)
        for (i, leaf), count in zip(again, counts, strict=True):
            SumTree(rows[i]["tokens"]).change(leaf, count)
        lists = {c: [r[c] for r in rows] for c in ("leaves", "characters", "tokens")}
        more = {"n_tokens": [r["tokens"][1] for r in rows], "n_before": [r["n_before"] for r in rows], "n_encoded": [r["n_encoded"] for r in rows]}
        return _rows(block.column("doc_id"), *lists.values(), **more)

    return trees.join(listed, "doc_id", "left").mapInArrow(edit, f"{TREES}, n_tokens long, n_before long, n_encoded long")
