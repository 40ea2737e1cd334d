"""Near-duplicate documents by SimHash.

Each document has a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in few bits also differ in few of their eight bytes, so they share
at least ``8 - max_bits`` bytes at the same positions. An inverted index lists
fingerprints by the bytes at each choice of that many positions; pairs that
meet there have reached the guaranteed count of shared positional bytes, and
the exact bit distance then decides.

Equal fingerprints count once, so groups of copies cost nothing. Lists longer
than ``long_list`` would give too many pairs; their members are linked through
the values that lie half the distance from each: two fingerprints are within
``max_bits`` exactly if they share such a value, and each value has few
fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankspark.llm.components import connected_components
from bankspark.llm.frames import materialise

BYTES = 8


def simhash(words: list[bytes], shingle_words: int, seed: int) -> int:
    """The bits that are set in over half of the shingles' XXH64 hashes; 0 without words."""
    if not words:
        return 0
    n = shingle_words if len(words) >= shingle_words else len(words)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(words) - n + 1)
    counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                 seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of every row, over its whole text.

    Only A-Z are lower-cased, and words are what ASCII white space separates. A
    text shorter than a shingle is one shingle; a null or blank one gives 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash((t.as_py() or "").encode().lower().split(), shingle_words, seed)
                      for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        scan, "doc_id long, fingerprint long")


def _position_keys(fingerprint: F.Column, shared: int) -> F.Column:
    """One key for each choice of ``shared`` byte positions: the choice and the bytes there."""
    keys = []
    for k, chosen in enumerate(combinations(range(BYTES), shared)):
        mask = sum(0xFF << 8 * p for p in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(k), fingerprint.bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def _half_way(fingerprint: str, bits: int) -> F.Column:
    """All values within ``bits`` (1 or 2) bits of a fingerprint, itself included."""
    one = f"{fingerprint} ^ shiftleft(1L, i)"
    near = (f"array({one})" if bits == 1 else
            f"transform(sequence(0, i), j -> if(i = j, {one}, {one} ^ shiftleft(1L, j)))")
    return F.expr(f"concat(array({fingerprint}), flatten(transform(sequence(0, 63), i -> {near})))")


def fingerprint_links(prints: DataFrame, max_bits: int = 4, long_list: int = 200) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct, non-null values in ``fingerprint``. Members of short
    lists are linked pair by pair; those of long lists through shared half-way
    values, which leaves out pairs but splits no group.
    """
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 2 or 4")
    shared = BYTES - max_bits
    index = prints.select("fingerprint", F.explode(_position_keys(F.col("fingerprint"), shared)).alias("key"))
    sizes = index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # Spark takes the exploded index for as small as the fingerprints and would broadcast it.
    lists = materialise(index.join(sizes.hint("merge"), "key"), "simhash-lists")

    short = lists.where(F.col("n") <= long_list).select("key", "fingerprint")
    same_bytes = sum(
        (F.shiftright(F.col("a").bitwiseXOR(F.col("b")), 8 * p).bitwiseAND(F.lit(0xFF)) == 0).cast("int")
        for p in range(BYTES))
    pairs = (
        short.withColumnRenamed("fingerprint", "a")
        .join(short.withColumnRenamed("fingerprint", "b").hint("merge"), "key")
        .where((F.col("a") < F.col("b")) & (same_bytes >= shared)
               & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b"))

    crowded = lists.where(F.col("n") > long_list).select("fingerprint").distinct()
    # Within 2 bits of a value lie at most 2,081 fingerprints, so these groups are small whatever the data.
    around = (crowded.select("fingerprint", F.explode(_half_way("fingerprint", max_bits // 2)).alias("value"))
              .groupBy("value").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    spokes = (around.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
              .where(F.col("a") < F.col("b")))
    return pairs.union(spokes).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, over any number of steps. Blank and null texts share
    fingerprint 0 and so one group. Repeated rows are returned as often as they
    occur; a null id never names a group. Other columns of ``docs`` are not read.
    """
    prints = materialise(fingerprints(docs, id_col, text_col, shingle_words, seed), "simhash-prints")
    known = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-known")
    roots = connected_components(fingerprint_links(known, max_bits))
    linked = known.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint")
    groups = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(groups, "component").select("fingerprint", "component_id")
    # Written first, so that the join below can split a fingerprint that many documents share.
    names = materialise(known.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "simhash-names")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
