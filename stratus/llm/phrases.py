"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Phrases grow by one word at a time. A phrase is a pair of two shorter ones that overlap in all but
one word each, so it can only be frequent where both of them are. At every length the frequent
phrases are ranked anew by frequency, and neighbouring ranks are counted as cells of a square that
is cut into tiles: a tile with many pairs by direct addressing, sparse ones by sorted coordinates.

Only the first ranks are sent to the tasks, whatever the size of the corpus. Rarer phrases keep
their 64-bit hash as their name, and a sieve of fixed size tells most infrequent ones apart; what
slips through is counted in full and dropped for its count. Words are told apart by these hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.storage import stored
from stratus.llm.words import block_bytes, mix, range_hashes, text_blocks, word_edges

#: Phrases of one length that have a rank, and ranks along the side of a tile.
RANKS, TILE = 1 << 17, 1 << 10
#: Pairs counted together in a task, and the fewest that make a tile dense.
PAIRS_AT_ONCE, DENSE_PAIRS = 1 << 22, 1 << 17
#: Bits of the sieve, in pages that are filled by different tasks.
SIEVE_BITS, SIEVE_PAGES = 1 << 27, 256

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True
_NAMED = np.uint64(1 << 63)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of the phrases made of two overlapping ones; names are negative, ranks are not."""
    return (mix(mix(left.view(np.uint64)) + right.view(np.uint64)) | _NAMED).view(np.int64)


@dataclass
class Spoken:
    """The words of a block: name (of the word in its language), document, piece and bytes."""

    names: np.ndarray
    document: np.ndarray
    piece: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def spoken_words(block: pa.RecordBatch) -> Spoken:
    data, offsets = block_bytes(pc.ascii_lower(block.column("text")))
    starts, ends = word_edges(data, offsets, _GAPS)
    document = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts) + document
    languages, cuts = block_bytes(block.column("lang"))
    spoken_in = range_hashes(languages, cuts[:-1], cuts[1:])[document]
    return Spoken(joined(spoken_in, range_hashes(data, starts, ends)), document, piece, data, starts, ends)


def word_counts(documents: DataFrame) -> DataFrame:
    """Occurrences `a` of every `phrase` of one word in its `lang`, with its `name`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = spoken_words(block)
            names, first, n = np.unique(words.names, return_index=True, return_counts=True)
            content = words.data.tobytes()
            texts = [content[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
            columns = [block.column("lang").take(pa.array(words.document[first])), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(names), pa.array(n)]
            yield pa.record_batch(columns, names=["lang", "phrase", "name", "a"])

    counted = documents.mapInArrow(count, "lang string, phrase string, name long, a long")
    return counted.groupBy("lang", "phrase", "name").agg(F.sum("a").alias("a"))


@dataclass
class Known:
    """The frequent phrases of one length: names by rank, and a sieve for those without a rank."""

    ranked: np.ndarray
    sieve: np.ndarray | None

    def __post_init__(self) -> None:
        self.order = np.argsort(self.ranked)
        self.sorted = self.ranked[self.order]

    def identify(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank or else the name of each phrase, and whether it may be frequent."""
        at = np.minimum(np.searchsorted(self.sorted, names), len(self.sorted) - 1)
        found = self.sorted[at] == names
        ids = np.where(found, self.order[at], names)
        if self.sieve is not None:
            slot = names & (SIEVE_BITS - 1)
            found |= (self.sieve[slot >> 3] >> (slot & 7)) & 1 > 0
        return ids, found


def known_phrases(phrases: DataFrame, ranks: int) -> Known:
    ranked = np.array([r[0] for r in phrases.orderBy(F.desc("a"), "name").limit(ranks).select("name").collect()], dtype=np.int64)
    if len(ranked) < ranks:
        return Known(ranked, None)
    size = SIEVE_BITS // SIEVE_PAGES

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(size, dtype=np.uint8)
        bits[table["slot"].to_numpy() % size] = 1
        return pa.table({"page": table["page"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    slot = F.col("name").bitwiseAND(F.lit(SIEVE_BITS - 1))
    slots = phrases.select(F.floor(slot / size).alias("page"), slot.alias("slot")).distinct()
    sieve = np.zeros((SIEVE_PAGES, size // 8), dtype=np.uint8)
    for page, bits in slots.groupBy("page").applyInArrow(fill, "page long, bits binary").collect():
        sieve[page] = np.frombuffer(bits, dtype=np.uint8)
    return Known(ranked, sieve.ravel())


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks or names, and how often each occurs."""
    ranked = (left >= 0) & (right >= 0)
    a, b = left[~ranked], right[~ranked]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.flatnonzero(np.r_[np.ones(min(len(a), 1), bool), (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    found = [(a[new], b[new], np.diff(np.r_[new, len(a)]))]
    a, b = left[ranked], right[ranked]
    tile = a // TILE * (1 + b.max(initial=0) // TILE) + b // TILE
    size = np.bincount(tile)
    dense = size >= DENSE_PAIRS
    for t in np.flatnonzero(dense):
        some = tile == t
        cells = np.bincount(a[some] % TILE * TILE + b[some] % TILE)
        filled = np.flatnonzero(cells)
        corner = a[some.argmax()] // TILE * TILE, b[some.argmax()] // TILE * TILE
        found.append((corner[0] + filled // TILE, corner[1] + filled % TILE, cells[filled]))
    sparse = ~dense[tile]
    pairs, n = np.unique(a[sparse] << 32 | b[sparse], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def pair_counts(documents: DataFrame, known: Known, size: int) -> DataFrame:
    """Occurrences `n` of phrases of `size` words by their `left` and `right` part, task by task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for block in text_blocks(batches, "text"):
            words = spoken_words(block)
            names = words.names
            for _ in range(size - 2):
                names = joined(names[:-1], names[1:])
            ids, frequent = known.identify(names)
            whole = words.piece[size - 1 :] == words.piece[: max(len(words.piece) - size + 1, 0)]
            at = np.flatnonzero(whole & frequent[:-1] & frequent[1:])
            waiting.append(np.stack([ids[at], ids[at + 1]]))
            if sum(w.shape[1] for w in waiting) >= PAIRS_AT_ONCE:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x) for x in count_tiles(*np.concatenate(waiting, axis=1))], names=["left", "right", "n"])

    return documents.mapInArrow(count, "left long, right long, n long")


def longer_phrases(documents: DataFrame, phrases: DataFrame, known: Known, size: int, least: int) -> DataFrame:
    """The frequent phrases of `size` words, made of the `phrases` that are one word shorter."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [x.to_numpy() for x in batch.columns[:2]]
            parts = [np.where(x >= 0, known.ranked[np.maximum(x, 0)], x) for x in parts]
            yield pa.record_batch([pa.array(x) for x in (*parts, joined(*parts))] + batch.columns[2:], names=["left", "right", "name", "a"])

    summed = pair_counts(documents, known, size).groupBy("left", "right").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    pairs = stored(summed.mapInArrow(name, "left long, right long, name long, a long"), "phrase-pairs")
    part = lambda side, *columns: phrases.select(F.col("name").alias(side), *columns)
    first = part("left", "lang", F.col("phrase").alias("begin"), F.array_append("firsts", F.col("a")).alias("firsts"))
    last = part("right", F.substring_index("phrase", " ", -1).alias("end"), F.array_append("lasts", F.col("a")).alias("lasts"))
    phrase = F.concat_ws(" ", "begin", "end").alias("phrase")
    return pairs.join(first, "left").join(last, "right").select("name", "lang", phrase, "a", "firsts", "lasts", "left", "right")


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, ranks: int = RANKS) -> DataFrame:
    """Phrases of 2 to `longest` words that occur `least` times or more in their language.

    Texts have A-Z lower-cased and are cut into pieces at `.,;:!?` and line ends, those into words
    at spaces and tabs. A null text is empty, a null `lang` counts as `und`. Rows that repeat count
    as often as they occur; other columns are ignored.

    Returns `lang`, `phrase`, `a` (its occurrences), `l` and `r` (those of its two parts where it
    is cut worst), `n` (words of the language) and `score`, floor(1000 a n / (l r)), at that cut.
    Phrases that only ever occur inside a longer one are left out.
    """
    documents = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(word_counts(documents), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    none = F.array().cast("array<long>")
    phrases = words.filter(F.col("a") >= least).select("name", "lang", "phrase", "a", none.alias("firsts"), none.alias("lasts"))
    found = []
    for size in range(2, longest + 1):
        known = known_phrases(phrases, ranks)
        if not len(known.ranked):
            break
        phrases = stored(longer_phrases(documents, phrases, known, size, least), "phrases")
        found.append(phrases)
    if not found:
        return totals.filter("false").selectExpr("lang", "'' phrase", "n a", "n l", "n r", "n", "n score")
    kept = []
    for shorter, longer in zip(found, [*found[1:], None], strict=True):
        if longer is not None:
            inside = longer.select(F.inline(F.array(*(F.struct(F.col(side).alias("name"), "a") for side in ("left", "right")))))
            inside = inside.groupBy("name").agg(F.max("a").alias("a"))
            shorter = shorter.join(inside, ["name", "a"], "left_anti")
        kept.append(shorter)
    candidates = kept[0]
    for more in kept[1:]:
        candidates = candidates.unionByName(more)
    cut = F.expr(
        "array_min(transform(firsts, (l, k) -> struct("
        "1000 * cast(a as decimal(19)) * cast(n as decimal(19)) div (cast(l as decimal(19)) * cast(lasts[size(lasts) - 1 - k] as decimal(19))) as score,"
        "k, l, lasts[size(lasts) - 1 - k] as r)))"
    )
    scored = candidates.join(totals, "lang").withColumn("cut", cut)
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(spark: SparkSession, folder: str, count: int = 2000) -> DataFrame:
    """The strongest collocations of each language of a corpus."""
    found = collocations(spark.read.parquet(f"{folder}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= count)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
