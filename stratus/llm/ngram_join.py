"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

All n-grams share one global order, that of their hashes, which is cut into vertical fragments.
Two sets similar enough can differ in so few n-grams that at least one fragment is the same in
both, so documents meet where they share a whole fragment. Those that meet form a family; inside
it the overlaps are counted fragment by fragment and summed per pair. No pair of a family leaves
its task: only the links that hold the family together do.

N-grams and n-gram sets are identified by 64-bit hashes, of which 48 bits tell the n-grams of one
family apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import components
from stratus.llm.storage import stored
from stratus.llm.words import hash_words, mix, shingles, text_blocks

#: Documents of one family that a task compares with as many others.
FAMILY_BLOCK = 128
#: N-grams whose fragments are matched in one task.
NGRAMS_PER_BUCKET = 3_000_000
MEMBERS = "ngram_set long, families array<struct<hub:long,blocks:long>>, ngrams binary"
#: N-grams of a family whose overlaps are counted at once.
COUNTED_NGRAMS = 4096


def ngram_sets(batch: pa.RecordBatch, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct n-gram hashes of every document, and a 64-bit id of each set."""
    hashes, first = shingles(hash_words(batch.column("text")), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    ids = b"".join(blake2b(s.tobytes(), digest_size=8).digest() for s in sets)
    return sets, np.frombuffer(ids, dtype=np.int64)


def size_levels(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each level, and into how many fragments a level cuts the order.

    Sets of sizes up to m that are similar enough differ in at most 2m(1-t)/(1+t) n-grams; with
    more fragments than that, some are without a difference. An eighth more than needed makes up
    for fragments that are empty.
    """
    sizes = [-(-percent // (100 - percent))]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 3 // 2 + 1)
    differ = [2 * (size - 1) * (100 - percent) // (100 + percent) for size in sizes[1:]]
    return np.array(sizes), np.array([d + d // 8 + 1 for d in differ])


def fragment_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each set meets similar ones, and the index of the set of each key.

    A key stands for the content of one fragment at one level. Fragments empty in both sets say
    nothing. So where a similar set could differ in every fragment that is filled, keys for each
    empty fragment with the n-grams at the front of the order are added; any similar set has one
    of these n-grams at its front too.
    """
    levels, fragments = size_levels(percent)
    counts = np.array([len(s) for s in sets])
    keys, owners = [], []
    own = np.searchsorted(levels, counts, side="right") - 1
    largest = np.searchsorted(levels, counts * 100 // percent, side="right") - 1
    for level, chosen in ((own, own >= 0), (largest, (largest > own) & (counts > 0))):
        which = np.flatnonzero(chosen)
        if not len(which):
            continue
        grams = np.concatenate([sets[i] for i in which])
        owner = np.repeat(which, counts[which])
        cuts = fragments[level[owner]].astype(np.uint64)
        fragment = ((grams >> np.uint64(32)) * cuts) >> np.uint64(32)
        begin = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1])])
        place = mix((level[owner[begin]].astype(np.uint64) << np.uint64(40)) + fragment[begin])
        keys.append(mix(np.add.reduceat(mix(grams), begin) ^ place))
        owners.append(owner[begin])
        filled = np.bincount(owner[begin], minlength=len(sets))
        partner = np.minimum(levels[level + 1] - 1, counts * 100 // percent)
        differ = (counts + partner) * (100 - percent) // (100 + percent)
        for i in which[filled[which] <= differ[which]]:
            front = sets[i][: counts[i] - -(-percent * counts[i] // 100) + 1]
            used = fragment[begin[owner[begin] == i]]
            empty = np.setdiff1d(np.arange(fragments[level[i]], dtype=np.uint64), used)
            place = mix((np.uint64(level[i]) << np.uint64(40)) + empty + np.uint64(1 << 63))
            keys.append(mix(front[:, None] ^ place[None, :]).ravel())
            owners.append(np.full(len(front) * len(empty), i))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def packed_keys(sets: list[np.ndarray], ids: np.ndarray, percent: int, buckets: int) -> pa.RecordBatch:
    """The keys of sets and the sets they belong to, in one row for each bucket of keys."""
    keys, owners = fragment_keys(sets, percent)
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    filled, begin = np.unique(bucket[order], return_index=True)
    parts = np.split(order, begin[1:]) if len(filled) else []
    columns = [[x[p].tobytes() for p in parts] for x in (keys, ids[owners])]
    return pa.record_batch([pa.array(filled, pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], names=["bucket", "keys", "sets"])


def packed_ngrams(sets: list[np.ndarray]) -> pa.Array:
    """The upper 48 bits of all n-grams of each set."""
    return pa.array([s.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for s in sets], pa.binary())


def _meetings(table: pa.Table) -> pa.Table:
    """Every set that shares a key, with the smallest set under that key as its hub."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint64)
    sets = np.frombuffer(b"".join(table["sets"].to_pylist()), dtype=np.int64)
    order = np.argsort(keys)
    keys, sets = keys[order], sets[order]
    same = keys[1:] == keys[:-1]
    shared = np.r_[False, same] | np.r_[same, False]
    keys, sets = keys[shared], sets[shared]
    begin = np.flatnonzero(np.r_[np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]])
    hubs = np.minimum.reduceat(sets, begin) if len(begin) else sets
    hubs = np.repeat(hubs, np.diff(np.r_[begin, len(keys)]))
    met = np.unique(np.stack([hubs, sets], axis=1)[hubs != sets], axis=0)
    return pa.table({"hub": pa.array(met[:, 0], pa.int64()), "ngram_set": pa.array(met[:, 1], pa.int64())})


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the similar sets of a family: each set with the smallest it reaches."""
    table = table.sort_by("ngram_set")
    ids = table["ngram_set"].to_numpy()
    sets = [np.pad(np.frombuffer(x, dtype=np.uint8).reshape(-1, 6), ((0, 0), (2, 0))).view(np.uint64).ravel() for x in table["ngrams"].to_pylist()]
    counts = np.array([len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), counts)
    common = np.bincount(column, minlength=len(grams)) > 1
    column = (np.cumsum(common) - 1)[column[keep := common[column]]]
    owner = owner[keep]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(common.sum()), COUNTED_NGRAMS):
        inside = (column >= start) & (column < start + COUNTED_NGRAMS)
        holds = np.zeros((len(sets), COUNTED_NGRAMS), dtype=np.float32)
        holds[owner[inside], column[inside] - start] = 1
        overlap += holds @ holds.T
    overlap = overlap.astype(np.int64)
    linked = 100 * overlap >= percent * (counts[:, None] + counts[None, :] - overlap)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        reached = np.where(linked, root[None, :], len(sets)).min(axis=1)
        if (reached == root).all():
            break
        root = reached
    far = root != np.arange(len(sets))
    return pa.table({"a": pa.array(ids[far], pa.int64()), "b": pa.array(ids[root[far]], pa.int64())})


def _largest_families(families: DataFrame) -> DataFrame:
    """Families without those that lie whole inside another one, which compares their pairs too.

    Each family is held against the largest one that its hub belongs to. That one's hub is
    smaller, so of families that hold the same sets one stays.
    """
    sizes = families.groupBy("hub").agg(F.count("*").alias("n"))
    sized = families.join(sizes, "hub").filter("hub <> ngram_set")
    around = sized.groupBy(F.col("ngram_set").alias("hub")).agg(F.max_by("hub", F.struct("n", "hub")).alias("outer"))
    inside = families.join(around, "hub").select(F.col("hub").alias("inner"), F.col("outer").alias("hub"), "ngram_set")
    found = inside.join(families, ["hub", "ngram_set"]).groupBy(F.col("inner").alias("hub")).agg(F.count("*").alias("n"))
    return families.join(found.join(sizes, ["hub", "n"]).select("hub"), "hub", "left_anti")


def meeting_families(packed: DataFrame) -> DataFrame:
    """The `families` each `ngram_set` belongs to, and into how many blocks each is cut."""
    met = packed.groupBy("bucket").applyInArrow(_meetings, "hub long, ngram_set long").distinct()
    met = stored(met, "families")
    met = stored(_largest_families(met.unionByName(met.select("hub", F.col("hub").alias("ngram_set")).distinct())), "large-families")
    blocks = met.groupBy("hub").agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("blocks"))
    return met.join(blocks, "hub").groupBy("ngram_set").agg(F.collect_list(F.struct("hub", "blocks")).alias("families"))


def family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets, `a` and `b`, that hold their groups together."""
    members = members.select("ngram_set", "ngrams", F.inline("families"))
    own = F.pmod(F.xxhash64("ngram_set"), F.col("blocks"))
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "ngram_set", "ngrams")
    return members.groupBy("hub", "i", "j").applyInArrow(lambda table: _links(table, percent), "a long, b long")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every document: `doc_id`, `n_shingles`, `component_id`.

    Words lie between ASCII white space and have A-Z lower-cased. A document's set holds its
    distinct runs of `size` words; one with fewer words has its whole sequence as its only run.
    Documents link when the Jaccard similarity of their sets is `percent` or more; `component_id`
    is the smallest `doc_id` reachable over links. Documents without words or text link with
    nothing. Whole texts count, rows that repeat stay, and other columns are ignored. A row without
    a `doc_id` belongs to the group of a document with the same set, or else to none.
    """
    documents = documents.select("doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            sets, ids = ngram_sets(block, size)
            counts = pa.array([len(s) for s in sets], pa.int64())
            yield pa.record_batch([block.column("doc_id").cast(pa.int64()), counts, pa.array(ids)], names=["doc_id", "n_shingles", "ngram_set"])

    described = stored(documents.mapInArrow(describe, "doc_id long, n_shingles long, ngram_set long"), "ngram-sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total // NGRAMS_PER_BUCKET

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            sets, ids = ngram_sets(block, size)
            yield packed_keys(sets, ids, percent, buckets)

    # Keys are cut once for each distinct set, so copies of a text never fill a group.
    known = described.filter("n_shingles > 0 and doc_id is not null")
    shown = stored(known.groupBy("ngram_set").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "distinct-sets")
    copies = known.join(shown.filter("n > 1").select("ngram_set", F.col("doc_id").alias("first")), "ngram_set").filter("doc_id <> first")
    packed = documents.filter("doc_id is not null").join(copies.select("doc_id"), "doc_id", "left_anti").mapInArrow(cut, "bucket long, keys binary, sets binary")
    families = meeting_families(packed)
    members = documents.join(shown.drop("n").join(families, "ngram_set"), "doc_id")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            sets, _ = ngram_sets(block, size)
            yield pa.record_batch([block.column("ngram_set"), block.column("families"), packed_ngrams(sets)], names=["ngram_set", "families", "ngrams"])

    members = members.select("text", "ngram_set", "families").mapInArrow(gather, MEMBERS)
    roots = components(family_links(members, percent)).withColumnRenamed("node", "ngram_set")
    grouped = described.join(roots, "ngram_set", "left").withColumn("root", F.coalesce("root", "ngram_set"))
    grouped = stored(grouped.select("doc_id", "n_shingles", "root"), "grouped-documents")
    least = grouped.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents sharing 90 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)
