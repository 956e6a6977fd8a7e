"""A quality classifier trained by co-training on two views of a document.

One view sees the words of the text, the other how the page is made: its source, language, length,
layout and kinds of characters. Both are naive Bayes models and start from the labelled documents.
In every round, what one view is sure about among all unlabelled documents becomes training data
for the other. Calibrations fitted on labelled documents that neither view has trained on turn
scores into probabilities, and at the end combine both views.

A model only needs to know how often each feature occurs in good and in poor documents, so every
round reads the features of the corpus once and sends back no more than a number for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.storage import stored
from stratus.llm.words import block_bytes, hash_words, text_blocks

#: Hashed features for words, and steps into which every other measure is cut.
WORD_SLOTS, STEPS = 1 << 14, 16
#: Measures of the words and of the page. Their features follow those of the words.
WORD_MEASURES, PAGE_MEASURES = 5, 12
_GROUPS = np.repeat([0, 1, 2], [WORD_SLOTS, WORD_MEASURES * STEPS, PAGE_MEASURES * STEPS])
#: Which of the three groups of features each view consists of.
VIEWS = {"words": [0, 1], "page": [2]}

#: Kinds of bytes: other, capital, small, digit, space, line end, full stop or comma, non-ASCII.
_KINDS = np.zeros(256, dtype=np.int64)
for _kind, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t", b"\r\n", b".,", range(128, 256)), 1):
    _KINDS[list(_bytes)] = _kind


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A share from 0 to 1 as one of the steps."""
    return np.minimum(STEPS * part / np.maximum(whole, 1), STEPS - 1).astype(np.int64)


def _size(n: np.ndarray) -> np.ndarray:
    return np.minimum(np.log1p(n), STEPS - 1).astype(np.int64)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and hash slot of each distinct word, and measures of the words of each document.

    The measures are variety, repetition, capitals, odd characters and number.
    """
    data, _ = block_bytes(texts)
    words = hash_words(texts)
    count = np.diff(words.first)
    doc = np.repeat(np.arange(len(texts)), count)
    each = lambda marks: np.bincount(doc, marks, len(texts))
    order = np.lexsort((words.hashes, doc))
    new = np.r_[True, (words.hashes[order][1:] != words.hashes[order][:-1]) | (doc[1:] != doc[:-1])][: len(doc)]
    again = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])][: len(doc)]
    kinds = _KINDS[data[words.starts]] if len(doc) else doc
    second = _KINDS[data[np.minimum(words.starts + 1, max(len(data) - 1, 0))]] if len(doc) else doc
    measures = [_share(each(marks), count) for marks in (new, again, (kinds == 1) & (second == 1), kinds == 0)]
    slots = np.unique(doc * WORD_SLOTS + (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64))
    return *np.divmod(slots, WORD_SLOTS), np.column_stack([*measures, _size(count)])


def page_features(texts: pa.Array, source: pa.Array, lang: pa.Array) -> np.ndarray:
    """Measures of the page: kinds of characters, size, layout, and its source and language."""
    data, offsets = block_bytes(texts)
    size = np.diff(offsets)
    doc = np.repeat(np.arange(len(texts)), size)
    kinds = np.bincount(doc * 8 + _KINDS[data], minlength=len(texts) * 8).reshape(len(texts), 8)
    columns = [_share(np.sqrt(kinds), np.sqrt(size)[:, None]), _size(size), _size(size / np.maximum(kinds[:, 5], 1))]
    for names in (source, lang):
        bytes_, cuts = block_bytes(names.cast(pa.string()))
        codes = [int(bytes_[a:b].astype(int) @ (np.arange(b - a) + 1)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns.append(np.array(codes, dtype=np.int64) % STEPS)
    return np.column_stack(columns)


def document_features(documents: DataFrame) -> DataFrame:
    """`doc_id` and the `features` present in every whole text, its source and language."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            doc, slots, words = word_features(block.column("text"))
            measures = np.column_stack([words, page_features(*(block.column(c) for c in ("text", "source", "lang")))])
            measures += WORD_SLOTS + STEPS * np.arange(measures.shape[1])
            size = np.bincount(doc, minlength=len(block)) + measures.shape[1]
            first = np.r_[0, np.cumsum(size)]
            last = (first[1:, None] - np.arange(measures.shape[1], 0, -1)).ravel()
            features = np.empty(first[-1], dtype=np.int32)
            rest = np.ones(len(features), dtype=bool)
            rest[last] = False
            features[last], features[rest] = measures.ravel(), slots
            yield pa.record_batch([block.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(features))], names=["doc_id", "features"])

    return documents.select("doc_id", "text", "source", "lang").mapInArrow(describe, "doc_id long, features array<int>")


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression, the constant first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(slope, x.T @ (y - p) - 1e-2 * w)
    return w


@dataclass
class Model:
    """Weight of every feature for good quality, and calibrations of the views and of both."""

    weights: np.ndarray
    calibrations: dict[str, np.ndarray]

    def parts(self, features: pa.ListArray) -> np.ndarray:
        """Mean weight of the words of each document, and sums for the other groups of features."""
        slots = features.flatten().to_numpy()
        doc = np.repeat(np.arange(len(features)), np.diff(features.offsets.to_numpy()))
        cells = doc * 3 + _GROUPS[slots]
        sums = np.bincount(cells, self.weights[slots], 3 * len(features)).reshape(-1, 3)
        sums[:, 0] /= np.maximum(np.bincount(cells, minlength=3 * len(features)).reshape(-1, 3)[:, 0], 1)
        return sums

    def odds(self, parts: np.ndarray, view: str) -> np.ndarray:
        """Probability of good quality as one view, or `both`, sees it."""
        w = self.calibrations[view]
        return 1 / (1 + np.exp(-np.clip(w[0] + parts[:, VIEWS.get(view, [0, 1, 2])] @ w[1:], -30, 30)))


def class_counts(rows: DataFrame, model: Model | None, sure: float) -> np.ndarray:
    """In how many poor and good documents each feature occurs, for the view it belongs to.

    Documents without a label count as what the other view is sure they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(_GROUPS)), dtype=np.int64)
        for batch in batches:
            features = batch.column("features")
            label = batch.column("label").cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            taught = {view: label for view in VIEWS}
            if model:
                parts = model.parts(features)
                for view, other in zip(VIEWS, reversed(VIEWS), strict=True):
                    odds = model.odds(parts, other)
                    guess = np.where(odds >= sure, 1.0, np.where(odds <= 1 - sure, 0.0, np.nan))
                    taught[view] = np.where(np.isnan(label), guess, label)
            slots = features.flatten().to_numpy()
            doc = np.repeat(np.arange(len(batch)), np.diff(features.offsets.to_numpy()))
            of_page = _GROUPS[slots] == 2
            said = np.where(of_page, taught["page"][doc], taught["words"][doc])
            for kind in (0, 1):
                counts[kind] += np.bincount(slots[said == kind], minlength=len(_GROUPS))
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([pa.array(seen), *(pa.array(c[seen]) for c in counts)], names=["feature", "poor", "good"])

    summed = rows.select("features", "label").mapInArrow(count, "feature long, poor long, good long")
    summed = summed.groupBy("feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toPandas()
    counts = np.zeros((2, len(_GROUPS)))
    counts[:, summed["feature"]] = summed[["poor", "good"]].to_numpy().T
    return counts


def fit(rows: DataFrame, held_out: pa.Table, model: Model | None, sure: float) -> Model:
    counts = class_counts(rows, model, sure) + 0.5
    totals = np.stack([np.bincount(_GROUPS, c) for c in counts])[:, _GROUPS]
    poor, good = np.log(counts / totals)
    fitted = Model(good - poor, {})
    parts, label = fitted.parts(held_out["features"].combine_chunks()), held_out["label"].to_numpy()
    fitted.calibrations = {view: fit_logistic(parts[:, groups], label) for view, groups in {**VIEWS, "both": [0, 1, 2]}.items()}
    return fitted


def quality_scores(documents: DataFrame, labels: DataFrame, rounds: int = 2, sure: float = 0.95, calibrate_rows: int = 10_000) -> DataFrame:
    """The probability of good quality of every document: `doc_id`, `quality`, and each view's.

    `labels` holds `doc_id` and `quality`, 1 for good and 0 for poor; of several labels the highest
    counts. A quarter of the labelled documents, about `calibrate_rows` at most, serves to
    calibrate. All others, and all unlabelled documents that a view is sure about, take part in
    training. Missing values count as empty, and rows that repeat or lack a `doc_id` are scored
    too. Unless both classes are labelled, nothing can be learnt and every document gets the
    probability 1.
    """
    labels = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    # Labels grow with the corpus, so they are never sent to every executor.
    rows = stored(document_features(documents).join(labels.hint("merge"), "doc_id", "left"), "document-features")
    order = F.xxhash64("doc_id")
    chosen = (F.pmod(order, F.lit(4)) == 0) & F.col("label").isNotNull()
    kinds = {r[0]: r for r in rows.filter("label is not null").groupBy(chosen).agg(F.count("*"), F.count_distinct("label")).collect()}
    if len(kinds) < 2 or min(k[2] for k in kinds.values()) < 2:
        return rows.select("doc_id", *(F.lit(1.0).alias(c) for c in ("quality", "words_odds", "page_odds")))

    some = F.pmod(F.shiftright(order, 2), F.lit(1 << 20)) < F.lit(int((1 << 20) * min(1.0, calibrate_rows / kinds[True][1])))
    held_out = rows.filter(chosen & some).select("features", "label").toArrow()
    training = rows.filter(~chosen)
    model = None
    for _ in range(1 + rounds):
        model = fit(training, held_out, model, sure)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = model.parts(batch.column("features"))
            odds = [pa.array(model.odds(parts, view)) for view in ("both", "words", "page")]
            yield pa.record_batch([batch.column("doc_id"), *odds], names=["doc_id", "quality", "words_odds", "page_odds"])

    return rows.select("doc_id", "features").mapInArrow(score, "doc_id long, quality double, words_odds double, page_odds double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of a whole corpus, learnt from its labelled documents."""
    return quality_scores(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
