"""Repeated stretches against a comparison of every period."""

import hashlib
import random

import numpy as np
import pytest

from stratus.llm.repetitions import find_runs, repeated_stretches, repetition_report


def brute_force(words):
    """(start, length, period) of all stretches of three or more repeats."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i - start >= 2 * p:
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_texts(rng, count):
    """Made-up texts: few or many different words, and stretches of all kinds of periods."""
    texts = []
    for _ in range(count):
        alphabet = [f"w{i}" for i in range(rng.choice([1, 2, 3, 50]))]
        words = rng.choices(alphabet, k=rng.randrange(40))
        while len(words) < rng.choice([10, 100, 600]):
            unit = rng.choices(alphabet, k=rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 60]))
            if rng.random() < 0.5:  # mostly one word, or itself repetitive
                unit = unit[:1] * len(unit) + unit[1:2] if rng.random() < 0.5 else unit[: len(unit) // 4 + 1] * 4 + unit[:1]
            words += (unit * 6)[: rng.randrange(len(unit), 5 * len(unit) + 1)] + rng.choices(alphabet, k=rng.randrange(12))
        texts.append(words)
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_all_runs(seed):
    texts = made_texts(random.Random(seed), 150)
    codes = np.array([int(w[1:]) * 0x9E3779B97F4A7C15 % 2**64 for t in texts for w in t], dtype=np.uint64)
    first = np.r_[0, np.cumsum([len(t) for t in texts])]
    runs = find_runs(codes, first)
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    for i, words in enumerate(texts):
        got = [(int(a - first[i]), int(b - a), int(p)) for a, b, p in runs[owner == i]]
        assert got == brute_force(words)


def test_report(spark):
    rng = random.Random(9)
    texts = [None, "", " \n ", "same " * 24, "same " * 23, "A a " * 12 + "É", *(rng.choice([" ", "\n\t"]).join(t) for t in made_texts(rng, 60))]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 2)], "doc_id long, text string, runs int")
    found = repeated_stretches(table)
    rows = {r.doc_id: r for r in repetition_report(found).collect()}
    assert found.count() == len(texts) + 1
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [r for r in brute_force(words) if r[1] >= 24]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        row = rows[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{p}\n" for a, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()
    assert repeated_stretches(table.limit(0)).count() == 0
