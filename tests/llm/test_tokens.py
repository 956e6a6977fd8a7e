"""Token files, packing and counts after edits, held against the tokenizer itself."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.encoding import WordEncoder, default_tokenizer
from stratus.llm.packing import best_fit, pack_texts, piece_checksums
from stratus.llm.token_counts import apply_edits, build_trees
from stratus.llm.token_files import read_token_files, token_checksums, token_starts, write_token_files

TEXTS = [
    None, "", "  \n", "Hello, world. It's fine... isn't it?", "A <|startoftext|> mark, and <|ENDOFTEXT|>.",
    "x.y,z 12,5 É́, naïve. Next", "tail ", "word " * 3000, "same, same.", "same, same.",
]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i * 7, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")


def test_token_files(spark, tmp_path, ids):
    path = f"{tmp_path}/tokens"
    write_token_files(documents(spark), path, default_tokenizer())
    files = read_token_files(spark, path)
    assert {r.doc_id: r.tokens for r in files.collect()} == {i * 7: [*ids(t), 1] for i, t in enumerate(TEXTS)}
    before = 0
    for row in token_starts(token_checksums(files)).orderBy("doc_id").collect():
        want = np.array([*ids(TEXTS[row.doc_id // 7]), 1], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(want), zlib.crc32(want.tobytes()))
        before += len(want)
    plan = files.filter("doc_id = 7").select("n_tokens")._jdf.queryExecution().toString()
    assert "tokens:array" not in plan.split("ReadSchema")[-1] and "EqualTo(doc_id,7)" in plan


def test_packing_keeps_every_capacity(spark, ids):
    packed = pack_texts(documents(spark), default_tokenizer(), 512, max_documents=3).select("sequence_id", F.inline("pieces"))
    packed = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("k"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n <= 512 and r.k <= 3 and r.end == r.n for r in packed)
    assert sum(r.n for r in packed) == sum(len(ids(t)) + 1 for t in TEXTS)


def test_sequences_hold_the_ids_of_their_pieces(spark, ids):
    sequences = pack_texts(documents(spark), default_tokenizer(), 512)
    texts = {i * 7: [*ids(t), 1] for i, t in enumerate(TEXTS)}
    sums = {(r.doc_id, r.piece): (r.sequence_id, r.offset, r.ids_crc32) for r in piece_checksums(sequences).collect()}
    rows = sequences.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for row in rows:
        tokens = np.frombuffer(row.tokens, dtype="<u4")
        assert tokens.tolist() == [x for p in row.pieces for x in texts[p.doc_id][p.start : p.start + p.length]]
        for p in row.pieces:
            want = zlib.crc32(tokens[p.offset : p.offset + p.length].tobytes())
            assert sums.pop((p.doc_id, p.piece)) == (row.sequence_id, p.offset, want)
    assert not sums


def test_packing_needs_few_sequences(spark, ids):
    rng = random.Random(6)
    texts = [" ".join(["word"] * rng.randrange(1, 700)) for _ in range(800)]
    packed = pack_texts(documents(spark, texts).repartition(20), default_tokenizer(), 1024)
    assert packed.count() <= 1.01 * sum(len(ids(t)) + 1 for t in texts) / 1024 + 1


def test_no_sequence_holds_a_document_twice(spark):
    once = documents(spark)
    sequences = pack_texts(once.union(once).union(once), default_tokenizer(), 512)
    held = sequences.select("sequence_id", F.inline("pieces")).groupBy("sequence_id", "doc_id", "piece").count()
    pieces = pack_texts(once, default_tokenizer(), 512).select(F.inline("pieces")).count()
    assert held.agg(F.max("count"), F.sum("count")).first() == (1, 3 * pieces)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit(rule):
    lengths = np.array([6, 5, 5, 4, 3, 3, 2, 2])
    bins = best_fit(lengths, (10, 10, 100), (1, 0.01, 0.01), rule)
    assert np.bincount(bins, lengths).max() <= 10 and bins.max() == 2
    assert best_fit(np.array([6, 4]), (10, 10, 40), (1, 1, 1), rule).tolist() == [0, 1]


def test_counts_after_edits(spark, ids):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["ab", "cde,", " ", "\n", " I'm ", "."], k=n)) for n in (0, 1, 50, 3000, 9000)]
    edits = [(i * 7, k, rng.randrange(len(t) + 5), rng.choice([0, 1, 30, 2500]), rng.choice(["", "x", " new words "])) for i, t in enumerate(texts) for k in range(6)]
    table = spark.createDataFrame([*edits, (999, 0, 0, 0, "no such document")], "doc_id long, step int, at int, removed int, inserted string")
    got = apply_edits(build_trees(documents(spark, texts), default_tokenizer()), table, default_tokenizer())
    for doc, _, at, removed, inserted in edits:
        t = texts[doc // 7]
        texts[doc // 7] = t[:at] + inserted + t[at + removed :]
    rows = got.collect()
    assert len(rows) == len(texts)
    assert all("".join(r.leaves) == texts[r.doc_id // 7] and r.n_tokens == len(ids(texts[r.doc_id // 7])) for r in rows)


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/none", default_tokenizer())
    assert token_starts(read_token_files(spark, f"{tmp_path}/none")).count() == 0
    assert pack_texts(documents(spark, []), default_tokenizer(), 8).count() == 0


def test_words_encode_as_in_their_text():
    # Made-up texts with marks, joined punctuation, combining letters and several scripts.
    texts = ["don't stop", "I'LL!!", "a<|endoftext|>b", "İstanbul J̌ é! ﬁ", "..a..b$$$", "한국어 中文。x", "", "क्या है?", "'s!'s a-b/c 12.5,"]
    ids, first = WordEncoder(default_tokenizer()).encode(pa.array([*texts, None]))
    whole = Tokenizer.from_file(default_tokenizer())
    for text, a, b in zip([*texts, ""], first[:-1], first[1:], strict=True):
        assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids
