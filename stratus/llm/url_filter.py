"""Allowing or blocking web pages by the words in their addresses.

A list of rules decides the addresses it covers. For all others a multinomial naive Bayes model is
learnt from the covered ones. It sees the words of host and path, also those written together, as
in `cheapflights`: names are split where the product of the words' frequencies is largest, with
word frequencies taken from the text of the pages.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.storage import stored

#: Rules of address prefixes and what they decide; a host also covers its subdomains.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Longest word that names are split into, in characters.
LONGEST_WORD = 20
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host after the first `://`, with A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def text_words(pages: DataFrame) -> DataFrame:
    """How often each word of letters, `word`, stands in the text of the pages: `n`."""
    text = F.regexp_replace(F.lower("html"), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def names_in(address: Column) -> Column:
    """The runs of letters of an address."""
    return F.regexp_extract_all(F.lower(address), F.lit(r"\p{L}+"), F.lit(0))


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Split a name into words where the product of their probabilities is largest.

    A word that no text has costs more the longer it is, so names without known words stay whole.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        whole = (best[0][0] + math.log(total) + end * math.log(10), 0) if end == len(name) else (math.inf, 0)
        for begin in range(max(0, end - LONGEST_WORD), end):
            word = name[begin:end]
            cost = math.log(total / counts[word]) if word in counts else math.log(total) + len(word) * math.log(10)
            whole = min(whole, (best[begin][0] + cost, begin))
        best.append(whole)
    words, end = [], len(name)
    while end:
        begin = best[end][1]
        words.append(name[begin:end])
        end = begin
    return words[::-1]


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Add the `words` that each distinct `name` is made of.

    Only words that occur in a name meet it, so no list of all words is sent anywhere.
    """
    total = words.agg(F.sum("n")).first()[0] or 1
    begins = F.sequence(F.lit(1), F.length("name"))
    parts = lambda begin: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - begin + 1)), lambda size: F.substring("name", begin, size)
    )
    inside = names.select("name", F.explode(F.array_distinct(F.flatten(F.transform(begins, parts)))).alias("word"))
    known = inside.join(words, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([best_split(x, dict(c or {}), total) for x, c in zip(name, counts, strict=True)])

    return names.join(known, "name", "left").select("name", split("name", "counts").alias("words"))


def matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `rule` and its `decision`, from the longest rule that fits `host` and `path`, or null.

    `rules` has a unique `rule`, a host and the beginning of a path, and its `decision`.
    """
    parts = rules.select(F.substring_index("rule", "/", 1).alias("suffix"), F.expr("substr(rule, instr(rule, '/'))").alias("begin"), "rule", "decision")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    covered = urls.select("host").distinct().select("host", F.explode(suffixes).alias("suffix")).join(parts, "suffix")
    fitting = F.struct(F.length("rule").alias("size"), "rule", "begin", "decision")
    covered = covered.groupBy("host").agg(F.sort_array(F.collect_list(fitting), asc=False).alias("rules"))
    first = F.get(F.filter("rules", lambda r: F.startswith("path", r["begin"])), F.lit(0))
    return urls.join(covered, "host", "left").withColumn("first", first).select(*urls.columns, "first.rule", "first.decision")


def word_weights(counted: DataFrame) -> DataFrame:
    """How much each `word` speaks for blocking: `weight`, the log of its odds in blocked addresses.

    `counted` has how often a word stands in `blocked` and in `allowed` addresses. Every word
    counts once more than seen.
    """
    totals = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("blocked", "allowed")), F.count("*")).first()
    share = lambda c, n: (F.col(c) + 1) / F.lit(float(n + totals[2]))
    return counted.select("word", F.log(share("blocked", totals[0]) / share("allowed", totals[1])).alias("weight"))


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Decide for every page by its address: `page_id`, `host`, `path`, `rule` and `verdict`.

    `pages` has `page_id`, `url` and `html`. `verdict` is `allow` or `block`: that of the longest
    fitting rule, else the model's, which also gives its `score`, the log of the odds for blocking.
    A null address, or one without `://`, has an empty host and path. An address without letters
    is allowed, and so is everything that no rule covers unless rules both allow and block some
    address. Rows that repeat stay; other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = stored(matching_rule(urls.groupBy("host", "path").agg(F.count("*").alias("n")), rules), "ruled-urls")
    listed = ruled.withColumn("name", F.explode(names_in(F.concat_ws("/", "host", "path"))))
    side = lambda decision: F.sum(F.when(F.col("decision") == decision, F.col("n")).otherwise(0))
    seen = stored(listed.groupBy("name").agg(side("block").alias("blocked"), side("allow").alias("allowed")), "names")
    names = stored(split_names(seen.select("name"), stored(text_words(pages), "text-words")), "split-names")
    spelled = names.select("name", F.explode("words").alias("word"))
    counted = seen.join(spelled, "name").groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    weights = word_weights(stored(counted.filter("blocked + allowed > 0"), "word-classes"))
    named = spelled.join(weights, "word").groupBy("name").agg(F.sum("weight").alias("weight"))

    cases = ruled.agg(side("block"), side("allow")).first()
    prior = math.log(cases[0] / cases[1]) if cases[0] and cases[1] else -math.inf
    scored = listed.filter("rule is null").join(named, "name", "left").groupBy("host", "path").agg(
        (F.coalesce(F.sum("weight"), F.lit(0.0)) + F.lit(prior)).alias("score")
    )
    decided = stored(ruled.join(scored, ["host", "path"], "left"), "decided-urls")
    verdict = F.coalesce("decision", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return urls.join(decided, ["host", "path"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of a crawl."""
    rules = spark.createDataFrame(list(RULES.items()), "rule string, decision string")
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
