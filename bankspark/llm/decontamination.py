"""Finding benchmark items that leaked into documents.

A document is read in windows as long as a benchmark item. Only windows in which
enough shingles belong to items can be similar. Of these, a window that ends with
a foreign shingle shares no more than the one before it, and one that starts with
a foreign shingle no more than the one after it if that takes in a shingle of an
item; the rest are fingerprinted. Their SimHash is looked up among the items of the same length by
blocks of bits: with one block more than the radius has bits, fingerprints within
the radius agree on at least one block. The exact similarity of the shingles,
weighted by how often each occurs, then decides.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankspark.llm.frames import broadcast_if_small, materialise

#: Bits of one counter in a sum of several.
LANES = 32


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits; an empty array for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer words."""
    last = F.size(words) - size + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last),
                                         lambda i: F.xxhash64(*(F.get(words, i + (k - 1)) for k in range(size))))).otherwise(
        F.array().cast("array<bigint>"))


def _simhash(hashes: str) -> Column:
    """The bits set in over half of the hashes. Two counters share each 64-bit sum."""
    ones, parts = sum(1 << LANES * k for k in range(64 // LANES)), []
    for bit in range(LANES):
        total = F.expr(f"aggregate({hashes}, 0L, (a, h) -> a + (shiftrightunsigned(h, {bit}) & {ones}L))")
        for lane in range(64 // LANES):
            count = F.shiftrightunsigned(total, LANES * lane).bitwiseAND(F.lit((1 << LANES) - 1))
            place = 1 << bit + LANES * lane
            parts.append(F.when(count * 2 > F.size(hashes), F.lit(place - (place >> 63 << 64))).otherwise(F.lit(0)))
    out = parts[0]
    for part in parts[1:]:
        out = out.bitwiseOR(part)
    return out


def _blocks(fingerprint: str, radius: int) -> Column:
    """One key for each of ``radius + 1`` blocks of bits."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def _windows(hits: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, start, size) of the windows worth a look, given the places ``at`` of items' shingles in documents."""
    at, size, n = F.col("at"), F.col("size"), F.col("n")
    last = F.greatest(F.lit(0), n - size)

    def event(start: Column, change: int = 0, **marks: int) -> Column:
        return F.struct(start.alias("start"), F.lit(change).alias("change"),
                        *(F.lit(marks.get(m, 0)).alias(m) for m in ("first", "final", "next", "edge")))

    # Each shingle enters the windows that start up to ``size`` before it and leaves them after its own place.
    events = F.array(event(at - size + 1, 1, final=1), event(at + 1, -1), event(at, first=1), event(at - size, next=1),
                     event(F.lit(0), edge=1), event(last, edge=1))
    starts = hits.select("row", "doc_id", "n", "size", F.explode(events).alias("e")).groupBy(
        "row", "doc_id", "n", "size", "e.start").agg(
        F.sum("e.change").alias("change"), *(F.max(f"e.{m}").alias(m) for m in ("first", "final", "next", "edge")))
    held = F.sum("change").over(Window.partitionBy("row", "doc_id", "n", "size").orderBy("start"))
    needed = similarity / (1 + similarity) * (size + F.least(size, n)) - 1e-6
    return (starts.withColumn("held", held).where((F.col("held") >= needed) & F.col("start").between(0, last))
            .where("edge = 1 or final = 1 and (first = 1 or next = 0)").select("doc_id", "start", "size").distinct())


def _similarity(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The weighted Jaccard similarity of the shingles ``held`` and ``own`` of each pair."""
    side = lambda shingles, held: F.transform(shingles, lambda h: F.struct(
        h.alias("shingle"), F.lit(held).alias("held"), F.lit(1 - held).alias("own")))
    counts = pairs.select(*keys, F.explode(F.concat(side("held", 1), side("own", 0))).alias("s")).groupBy(
        *keys, "s.shingle").agg(F.sum("s.held").alias("held"), F.sum("s.own").alias("own"))
    return counts.groupBy(*keys).agg(
        (F.sum(F.least("held", "own")) / F.sum(F.greatest("held", "own"))).alias("similarity"), F.sum("held").alias("n"))


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
               item_id: str = "item_id", item_text: str = "text", shingle_words: int = 5,
               similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, n_words) of each item found in a document, at its best window.

    ``similarity``: least weighted Jaccard similarity of window and item.
    ``radius``: most differing fingerprint bits; at a similarity of 0.8 about one
    in ten expected bits differ by chance beyond 20 in under 0.1% of cases.
    Case and punctuation do not count. Items with fewer than ``shingle_words``
    words match nothing, since such phrases occur everywhere. Null texts are
    empty, rows without an id are not reported, repeated rows are reported once,
    and a document shorter than an item is compared whole.
    """
    known = materialise(
        items.select(F.col(item_id).alias("item_id"), _words(item_text).alias("words"))
        .where((F.size("words") >= shingle_words) & F.col("item_id").isNotNull())
        .select("item_id", _shingles(F.col("words"), shingle_words).alias("own")).distinct()
        .withColumn("size", F.size("own")).withColumn("item_print", _simhash("own")), "leak-items")
    sought = materialise(known.select("size", F.explode("own").alias("shingle")).distinct(), "leak-shingles")

    texts = docs.select(F.col(doc_id).alias("doc_id"), _words(doc_text).alias("words")).where("doc_id is not null")
    hits = (texts.withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", F.greatest(F.size("words") - shingle_words + 1, F.lit(0)).alias("n"),
                    F.posexplode(_shingles(F.col("words"), shingle_words)).alias("at", "shingle"))
            .join(broadcast_if_small(sought), "shingle"))
    windows = materialise(_windows(hits, similarity), "leak-windows")

    places = windows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("places"))
    found = (texts.join(broadcast_if_small(places), "doc_id").select("doc_id", "words", F.explode("places").alias("w"))
             .select("doc_id", "w.start", "w.size", F.slice("words", F.col("w.start") + 1, F.col("w.size") + shingle_words - 1)
                     .alias("part"))
             .select("doc_id", "start", "size", _shingles(F.col("part"), shingle_words).alias("held")))
    prints = found.withColumn("print", _simhash("held"))
    lookup = known.select("item_id", "size", "own", "item_print",
                          F.explode(_blocks("item_print", radius)).alias("key"))
    near = (prints.withColumn("key", F.explode(_blocks("print", radius)))
            .join(broadcast_if_small(lookup), ["size", "key"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
            .dropDuplicates(["doc_id", "start", "size", "item_id"]))
    best = _similarity(near, ["doc_id", "item_id", "start", "size"]).where(F.col("similarity") >= similarity).groupBy(
        "doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n")).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"),
                       (F.col("best.n") + shingle_words - 1).cast("int").alias("n_words"))
