"""Exact, near and substring deduplication against brute force on small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from stratus.llm import substring_dedup
from stratus.llm.exact_dedup import exact_groups
from stratus.llm.ngram_join import near_duplicates

SCHEMA = "doc_id long, text string, salt string, digest int"


def documents(spark, texts, schema=SCHEMA):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], schema)


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    found = [None, "", " \n", "One", "ONE", "É", "é", "two words", "Two  words"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([9, 30, 60, 200]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            found.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=120))
    found += [passage + f" {i}" * i for i in range(6)] + ["ab " * 300, passage]
    return found


def test_exact_groups(spark, texts):
    got = {r.doc_id: r for r in exact_groups(documents(spark, texts)).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(ascii_lower(t), []).append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (3, 90), (1, 60)])
def test_near_duplicates(spark, texts, size, percent):
    sets = []
    for t in texts:
        w = ascii_lower(t).split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), size, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("hot_rows", [2, 1024])
def test_without_repeats(spark, texts, monkeypatch, hot_rows):
    monkeypatch.setattr(substring_dedup, "HOT_ROWS", hot_rows)
    length = 60
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    got = {r.doc_id: r for r in substring_dedup.without_repeats(documents(spark, texts), length, 20).collect()}
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            if seen[b[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert got[i].n_bytes == len(b) and len(got[i].spans) == len([x for x in bytes(gone).split(b"\0") if x])


def test_empty_tables(spark):
    none = documents(spark, [])
    for found in (exact_groups(none), near_duplicates(none), substring_dedup.without_repeats(none)):
        assert found.count() == 0
