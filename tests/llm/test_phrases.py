"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from stratus.llm import phrases
from stratus.llm.phrases import collocations


def brute_force(rows, least, longest):
    """Score of every phrase that stays, by language."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    frequent = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    inside = {(lang, p[i:j], n) for (lang, p), n in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
    found = set()
    for (lang, p), a in frequent.items():
        if (lang, p, a) not in inside:
            n = total[lang]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k in range(1, len(p)) for x, y in [(counts[lang, p[:k]], counts[lang, p[k:]])])
            found.add((lang, " ".join(p), a, left, right, n, score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["the", "The", "old", "É", "x|", "in", "of", "a", "a", "new", *(f"w{i}" for i in range(40))]
    weights = [30 // (i + 1) + 1 for i in range(len(words))]
    texts = [None, "", " .,\n", "a a a a a a a a a"]
    for _ in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for w in rng.choices(words, weights, k=rng.randrange(60)))
        texts.append(text + rng.choice(["", " once upon a time in w1", " such as these two"]))
    return [(t, rng.choice(["en", "en", "de", None, "und"])) for t in texts] + [("the end of it all", "en")] * 20


@pytest.mark.parametrize(("ranks", "dense"), [(1 << 17, 1 << 17), (1 << 17, 1), (10, 5)])
def test_every_phrase(spark, monkeypatch, rows, ranks, dense):
    monkeypatch.setattr(phrases, "DENSE_PAIRS", dense)
    monkeypatch.setattr(phrases, "TILE", 4 if dense == 1 else 1024)
    table = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, a int, phrase string").repartition(3)
    got = [tuple(r) for r in collocations(table, least=8, ranks=ranks).collect()]
    want = brute_force(rows, 8, 5)
    assert len(got) == len(want) > 30 and set(got) == want


def test_products_beyond_64_bits(spark):
    scored = spark.sql("select 1000 * cast(4000000000001L as decimal(19)) * cast(9000000000000000000L as decimal(19)) div (cast(5000000000007L as decimal(19)) * cast(4000000000003L as decimal(19))) as x")
    assert scored.first().x == 1000 * 4000000000001 * 9000000000000000000 // (5000000000007 * 4000000000003)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).columns == ["lang", "phrase", "a", "l", "r", "n", "score"]
