"""Quality, fingerprints, source mixing and revisits on made-up rows."""

import random
from base64 import b64decode
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.cotraining import quality_scores
from stratus.llm.encoding import default_tokenizer
from stratus.llm.mixing import count_tokens, mix_sources, temperature
from stratus.llm.revisits import canonical_url, resolve_revisits
from stratus.llm.spot_signatures import add_fingerprints, likeness, similar_fingerprints


def test_classifier_on_held_out_labels(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        good = i % 4 > 0
        text = " ".join(words) if good else " ".join([words[0].upper() + "!!"] * 60)
        rows.append((i, None if i == 599 else text, f"s{i % 5}", None, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    labels = table.filter("doc_id % 3 > 0").select("doc_id", "quality")
    scores = {r.doc_id: r.quality for r in quality_scores(table.drop("quality"), labels).collect()}
    held_out = [(scores[r[0]] >= 0.5) == bool(r[4]) for r in rows if r[0] % 3 == 0]
    assert len(scores) == 600 and sum(held_out) > 0.95 * len(held_out)
    alone = quality_scores(table.drop("quality"), labels.filter("quality = 1"))
    assert alone.filter("quality = 1").count() == 600


def test_poor_words_in_ordinary_prose(spark):
    # Made-up texts alike in all but their words: each poor one has five of fifty telling words.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    common, telling = [word() for _ in range(4000)], [word() for _ in range(50)]
    rows = []
    for i in range(1500):
        words = rng.sample(common, 40) + rng.sample(telling if i % 2 else common, 5)
        rng.shuffle(words)
        rows.append((i, " ".join(words), "s", "en", int(i % 2 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    scores = {r.doc_id: r.words_odds for r in quality_scores(table.drop("quality"), table.filter("doc_id % 5 > 0").select("doc_id", "quality")).collect()}
    right = [(scores[r[0]] >= 0.5) == bool(r[4]) for r in rows if r[0] % 5 == 0]
    assert sum(right) > 0.9 * len(right)


def test_fingerprints(spark):
    texts = [("the red fox and the old dog ran to a big house", "the red fox and the old dog ran to a big barn"), ("", None), ("same", "same"), ("one", "other")]
    rows = add_fingerprints(spark.createDataFrame(texts, "a string, b string"), {"a": "fa", "b": "fb"})
    near = [r[0] for r in rows.select(likeness("fa", "fb")).collect()]
    assert near == [pytest.approx(3 / 7), 1.0, 1.0, 0.0]


def test_similar_fingerprints(spark):
    # Made-up texts: families of near copies, all of them with one signature in common.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("bcdfghklm", k=6))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([8, 40, 150]))]
        for _ in range(6):
            copy = [word() if rng.random() < rng.choice([0, 0.03, 0.1]) else w for w in base]
            rows.append((len(rows), "the shared phrase " + " ".join(f"{a} the {b}" for a, b in zip(copy[::2], copy[1::2]))))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "")]
    marked = add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), {"text": "fingerprint"})
    signs = {r.doc_id: set(np.frombuffer(b64decode(r.fingerprint), np.uint32)) for r in marked.collect()}
    for percent in (80, 60):
        root = {i: i for i in signs}
        while True:
            near = {i: min(root[j] for j in signs if 100 * len(signs[i] & signs[j]) >= percent * len(signs[i] | signs[j])) for i in signs}
            if near == root:
                break
            root = near
        got = {r.doc_id: r.group_id for r in similar_fingerprints(marked, percent=percent).collect()}
        assert got == root and 25 < len(set(root.values())) < 150


def sources(spark):
    rows = [(i, "big" if i % 10 else None, i % 7) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, source string, n long")


def test_mix_limits_repetition_and_keeps_all(spark):
    mixed = mix_sources(sources(spark), F.col("n"), max_repeats=2.0, block_tokens=1000)
    uses = mixed.groupBy("document.doc_id", "document.source").count()
    assert uses.count() == 3000
    least = {r.source: (r.low, r.high) for r in uses.groupBy("source").agg(F.min("count").alias("low"), F.max("count").alias("high")).collect()}
    assert least["big"] == (1, 1) and least[None] == (1, 2)
    small = F.sum(F.when(F.col("document.source").isNull(), F.col("document.n")).otherwise(0)) / F.sum("document.n")
    shares = [r[1] for r in mixed.groupBy("block").agg(small).collect()]
    assert max(shares) - min(shares) < 0.05 and sum(shares) / len(shares) == pytest.approx(0.18, abs=0.02)


def test_mix_weighs_sources_by_tokens(spark):
    # Both made-up sources have as many words, but those of one are long and hold many tokens.
    rows = [(i, "long" if i % 2 else "short", ("qzxvkjwq" * 5 if i % 2 else "the") + " of") for i in range(200)]
    counted = count_tokens(spark.createDataFrame([*rows, (200, "short", None)], "doc_id long, source string, text string"), default_tokenizer())
    tokens = {r.source: r.n for r in counted.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    ids = Tokenizer.from_file(default_tokenizer()).encode
    assert tokens == {s: 100 * len(ids(rows[k][2], add_special_tokens=False).ids) for k, s in enumerate(("short", "long"))}
    uses = {r.source: r["count"] for r in mix_sources(counted, F.col("n_tokens")).groupBy("document.source").count().collect()}
    assert uses["long"] == 100 and uses["short"] == pytest.approx(201, abs=2)


def test_mix_to_entropy_and_budget(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 100)], "source string, n long")
    exponent = temperature(totals, None, 0.6)
    share = 900**exponent / (900**exponent + 100**exponent)
    from math import log

    assert -share * log(share) - (1 - share) * log(1 - share) == pytest.approx(0.6, abs=1e-3)
    assert temperature(totals, None, 5.0) == 0
    half = mix_sources(sources(spark), F.col("n"), budget=4500).agg(F.sum("document.n")).first()[0]
    assert half == pytest.approx(4500, abs=20)
    assert mix_sources(sources(spark).limit(0), F.col("n")).count() == 0


def test_canonical_url(spark):
    urls = ["HTTP://Example.org:80/A?utm_source=x#top", "https://example.org/A/", "example.org/A?b=1&utm_x=2", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url("url")).collect()]
    assert got == ["example.org/A", "example.org/A", "example.org/A?b=1", ""]


def test_revisits_match_the_latest_earlier_response(spark):
    rng = random.Random(2)
    rows = []
    for i in range(800):
        url = "http://hot.example/" if i % 3 else f"http://site.example/{i % 50}"
        status = rng.choice([200, 304, 304, 500])
        headers = {"etag": rng.choice(["a", "W/a", "b"]), "content-length": str(i), "date": str(i)} if i % 11 else None
        rows.append((i, url, datetime.fromtimestamp(1_700_000_000 + rng.randrange(200), timezone.utc), status, headers))
    table = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    got = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert len(got) == sum(r[3] == 304 for r in rows)
    for i, url, at, status, headers in rows:
        if status == 304:
            full = max(((r[2], r[0], r[4]) for r in rows if r[1] == url and r[3] == 200 and r[2] <= at), default=None, key=lambda x: x[:2])
            tags = [(h or {}).get("etag", "").removeprefix("W/") for h in (headers, full[2] if full else None)]
            outcome = "missing" if not full else "changed" if all(tags) and tags[0] != tags[1] else "resolved"
            assert (got[i].original_id, got[i].outcome) == (full and full[1], outcome)
            if outcome == "resolved" and headers and full[2]:
                assert got[i].headers["date"] == str(i) and got[i].headers["content-length"] == full[2]["content-length"]
