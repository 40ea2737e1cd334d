"""Allowing and blocking web addresses by rules and by their words.

Names in hosts are run together, so they are first cut into words: of all ways
to cut a name, the most probable one by how often each word occurs in text. A
naive Bayes model then weighs the words of host and path. It learns from the
addresses themselves: those that name a blocked topic against all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankspark.llm.frames import broadcast_if_small, materialise

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that name topics to keep out.
BLOCKED_TOPICS = ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pharmacy", "pills", "poker", "porn",
                  "sex", "slots", "spam", "viagra", "warez", "xxx")
LONGEST_WORD = 20


def address_parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), CAPITALS, SMALL), F.regexp_extract(text, pattern, 2)


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host and path) that fits columns host and path, as a struct; else null.

    A rule such as ("block", "example.com/en/") fits its host and all subdomains
    if the path starts with the rule's.
    """
    out = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def best_split(name: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The most probable words of a name by Viterbi search; other characters than a-z only separate.

    ``known``: occurrences of the word at (start, length). An unseen word is the
    less likely the longer it is.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        if not "a" <= name[end - 1] <= "z":
            best.append((best[-1][0], end - 1))
            continue
        choices = []
        for start in range(end - 1, max(-1, end - 1 - LONGEST_WORD), -1):
            if not "a" <= name[start] <= "z":
                break
            n = known.get((start, end - start), 0)
            chance = log(n / total) if n else log(10 / total) - (end - start) * log(10)
            choices.append((best[start][0] + chance, start))
        best.append(max(choices))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        if "a" <= name[end - 1] <= "z":
            words.append(name[start:end])
        end = start
    return words[::-1]


def split_hosts(hosts: DataFrame, texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(host, words) of every distinct host, cut by the word counts of all ``texts``.

    Only words that occur in a host are looked up for it, so the vocabulary
    stays distributed.
    """
    words = (texts.select(F.explode(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), "[^a-z]+")).alias("word"))
             .where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))
    words = materialise(words, "url-vocabulary")
    total = words.agg(F.sum("n")).first()[0] or 1
    spans = F.expr(f"flatten(transform(sequence(1, length(host)), i -> transform(sequence(1, {LONGEST_WORD}), "
                   "n -> struct(i - 1 as start, n as length, substring(host, i, n) as word))))")
    distinct = hosts.select("host").where("host <> ''").distinct()
    known = (distinct.select("host", F.explode(spans).alias("s")).select("host", "s.*")
             .where("length(word) = length").join(words, "word")
             .groupBy("host").agg(F.collect_list(F.struct("start", "length", "n")).alias("known")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_split(h.as_py(), {(s["start"], s["length"]): s["n"] for s in k.as_py() or ()}, total)
                     for h, k in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["host", "words"])

    return distinct.join(known, "host", "left").mapInArrow(split, "host string, words array<string>")


def judge_urls(pages: DataFrame, texts: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url", text_col: str = "text", topics: tuple[str, ...] = BLOCKED_TOPICS) -> DataFrame:
    """(page_id, host, path, rule, verdict, words, block_score) of every row.

    The longest fitting rule decides. Without one the verdict is ``block`` if
    the words of host and path are likelier in addresses that name one of
    ``topics`` than in others, that is if ``block_score`` is above 0. ``texts``
    supplies the word counts for cutting up hosts. Addresses without a host have
    only their share of blocked addresses to go by; numbers in paths count as
    one word. Repeated rows are judged alike.
    """
    host, path = address_parts(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    addresses = materialise(rows.groupBy("host", "path").agg(F.count("*").alias("n")), "url-addresses")
    split = broadcast_if_small(materialise(split_hosts(addresses, texts, text_col), "url-hosts"))
    path_words = F.array_remove(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", " 0 "), "[^a-z0-9]+"), "")
    known = materialise(
        addresses.join(split, "host", "left")
        .withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
        .withColumn("blocked", F.arrays_overlap("words", F.array(*map(F.lit, topics))))
        .withColumn("features", F.concat(F.transform("words", lambda w: F.concat(F.lit("host:"), w)),
                                         F.transform(path_words, lambda w: F.concat(F.lit("path:"), w)))), "url-words")

    blocked = F.when(F.col("blocked"), F.col("n")).otherwise(0)
    features = known.select("host", "path", "n", "blocked", F.explode("features").alias("feature"))
    counts = materialise(features.groupBy("feature").agg(F.sum(blocked).alias("bad"), F.sum("n").alias("seen")), "url-features")
    bad, seen, size = counts.agg(F.sum("bad"), F.sum("seen"), F.count("*")).first()
    bad_urls, urls = known.agg(F.sum(blocked), F.sum("n")).first()
    bad, seen, bad_urls, urls = (x or 0 for x in (bad, seen, bad_urls, urls))
    prior = log((bad_urls + 1) / (urls - bad_urls + 1))
    weights = counts.select("feature", (F.log((F.col("bad") + 1) / (bad + size)) - F.log(
        (F.col("seen") - F.col("bad") + 1) / (seen - bad + size))).alias("weight"))
    scores = (features.join(broadcast_if_small(weights, size), "feature").groupBy("host", "path")
              .agg(F.sum("weight").alias("weight")))
    judged = known.select("host", "path", "words").join(scores, ["host", "path"], "left").select(
        "host", "path", "words", (F.lit(prior) + F.coalesce("weight", F.lit(0.0))).alias("block_score"))
    return (rows.join(judged, ["host", "path"]).withColumn("match", matching_rule(rules))
            .select("page_id", "host", "path", "match.rule",
                    F.coalesce("match.verdict", F.when(F.col("block_score") > 0, "block").otherwise("allow")).alias("verdict"),
                    "words", "block_score"))
