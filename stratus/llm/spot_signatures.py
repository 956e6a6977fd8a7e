"""Document fingerprints made of spot signatures.

Very common words mark the spots of a text. The content words that follow each of them form a
short chain, and the set of these chains is the fingerprint. Fingerprints are compared by the
Jaccard similarity of their sets; sets whose sizes differ too much are told apart unread.

To find similar ones in a whole corpus, fingerprints are partitioned by the size of their sets. Only
those in the same or a neighbouring partition that agree in a whole range of signatures meet, so a
signature that very many texts share brings none of them together by itself.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.components import components
from stratus.llm.ngram_join import MEMBERS, NGRAMS_PER_BUCKET, family_links, meeting_families, packed_keys, packed_ngrams
from stratus.llm.storage import stored
from stratus.llm.words import BLOCK_BYTES, block_bytes, hash_words, mix, range_hashes, text_blocks

#: Very common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with "
    "als auf das dem den der die ein eine ist mit nicht sich und von zu "
    "au aux ce dans des du en est et la le les pour qui sur un une "
    "como con del el las los no para por que se su y"
).split()


def signature_sets(texts: pa.Array, common_words: list[str], chain: int) -> list[np.ndarray]:
    """Sorted distinct 32-bit hashes of the chains of every text.

    A text without any chain, an empty one too, has the hash of its bytes as its only member.
    """
    words = hash_words(texts)
    spots = np.isin(words.hashes, hash_words(pa.array(common_words)).hashes)
    content = np.flatnonzero(~spots)
    at = np.flatnonzero(spots)
    begin = np.searchsorted(content, at)
    doc = np.searchsorted(words.first, at, side="right") - 1
    whole = begin + chain <= np.searchsorted(content, words.first[doc + 1])
    at, begin, doc = at[whole], begin[whole], doc[whole]
    codes = words.hashes[at]
    for k in range(chain):
        codes = mix(codes + words.hashes[content[begin + k]])
    codes = (codes >> np.uint64(32)).astype(np.uint32)
    data, offsets = block_bytes(texts)
    own = (range_hashes(data, offsets[:-1], offsets[1:]) >> np.uint64(32)).astype(np.uint32)
    cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
    return [np.unique(codes[a:b]) if b > a else own[i : i + 1] for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]


def add_fingerprints(
    documents: DataFrame, columns: Mapping[str, str], common_words: list[str] = COMMON_WORDS, chain: int = 2
) -> DataFrame:
    """Add the fingerprint of each text column named in `columns` under the name given there.

    A fingerprint is the base64 form of the sorted signature hashes. Equal texts have equal
    fingerprints; null counts as empty. All columns of `documents` stay, except that one with the
    name of a fingerprint is replaced by it.
    """
    kept = [f for f in documents.schema.fields if f.name not in columns.values()]
    schema = T.StructType([*kept, *(T.StructField(name, T.StringType()) for name in columns.values())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, next(iter(columns)), BLOCK_BYTES // len(columns)):
            out = {f.name: block.column(f.name) for f in kept}
            for text, name in columns.items():
                sets = signature_sets(block.column(text), common_words, chain)
                out[name] = pa.array([b64encode(s.tobytes()).decode() for s in sets], pa.string())
            yield pa.record_batch(list(out.values()), names=list(out))

    return documents.mapInArrow(mark, schema)


def likeness(first: str, second: str, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprint columns, or 0 where it must be below `least`."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_jaccard(x, y, least) for x, y in zip(a, b, strict=True)], dtype=float)

    return compare(first, second)


def _jaccard(first: str, second: str, least: float) -> float:
    if first == second:
        return 1.0
    if min(len(first), len(second)) < least * max(len(first), len(second)) - 4:
        return 0.0
    a, b = (np.frombuffer(b64decode(x), dtype=np.uint32) for x in (first, second))
    both = len(a) + len(b) - len(np.union1d(a, b))
    return both / (len(a) + len(b) - both)


def similar_fingerprints(marked: DataFrame, column: str = "fingerprint", percent: int = 80) -> DataFrame:
    """Group documents whose fingerprints are alike: `doc_id`, `group_id`.

    Two link when the Jaccard similarity of their signature sets is `percent` or more; `group_id` is
    the smallest `doc_id` reachable over links. Equal fingerprints are compared once, however many
    documents share them. Rows that repeat stay; a null fingerprint links with nothing.
    """
    rows = stored(marked.select("doc_id", F.xxhash64(column).alias("ngram_set"), F.col(column).alias("signs")), "fingerprints")
    distinct = stored(rows.filter("signs is not null").dropDuplicates(["ngram_set"]).select("ngram_set", "signs"), "distinct-fingerprints")
    total = distinct.agg(F.sum(F.length("signs"))).first()[0] or 0
    buckets = 1 + total * 3 // 16 // NGRAMS_PER_BUCKET

    def sets(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(b64decode(x), dtype=np.uint32).astype(np.uint64) << np.uint64(32) for x in batch.column("signs").to_pylist()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield packed_keys(sets(batch), batch.column("ngram_set").to_numpy(), percent, buckets)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("ngram_set"), batch.column("families"), packed_ngrams(sets(batch))], names=["ngram_set", "families", "ngrams"])

    families = meeting_families(distinct.mapInArrow(cut, "bucket long, keys binary, sets binary"))
    members = distinct.join(families, "ngram_set").mapInArrow(gather, MEMBERS)
    roots = components(family_links(members, percent)).withColumnRenamed("node", "ngram_set")
    grouped = rows.join(roots, "ngram_set", "left").select("doc_id", "signs", F.coalesce("root", "ngram_set").alias("root"))
    least = grouped.filter("signs is not null").groupBy("root").agg(F.min("doc_id").alias("group_id"))
    group = F.when(F.col("signs").isNotNull(), F.col("group_id")).otherwise(F.col("doc_id"))
    return grouped.join(least, "root", "left").select("doc_id", group.alias("group_id"))
