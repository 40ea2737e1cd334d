"""Merkle manifests equal a plain tree built in memory, and show what was changed."""

import hashlib

from pyspark.sql import functions as F

from bankspark.llm.manifest import build_manifest, fold_path, merkle_paths, path_digest, record_digest

SCHEMA = "doc_id long, lang string, text string, tree string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root, and each leaf's siblings level by level."""
    nodes, places, siblings = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place // fanout * fanout
            siblings[i] += nodes[first:place] + nodes[place + 1:first + fanout]
            places[i] = place // fanout
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], siblings


def test_uneven_trees_over_many_blocks_equal_the_plain_tree(spark):
    sizes = {"a": 1, "b": 3, "c": 4, "d": 5, "e": 17, "f": 70, "g": 129}
    leaves = {tree: [digest(tree, str(i)) for i in range(n)] for tree, n in sizes.items()}
    rows = [(tree, i, leaf) for tree, own in leaves.items() for i, leaf in enumerate(own)]
    df = spark.createDataFrame(rows, "tree string, i int, leaf string").repartition(5)
    paths, tops = merkle_paths(df.select("tree", F.col("i").alias("sort"), "leaf", F.struct("i").alias("record")),
                               fanout=4, block_levels=1)
    want = {tree: plain_tree(own, 4) for tree, own in leaves.items()}
    assert {r["tree"]: r["top"] for r in tops.collect()} == {tree: root for tree, (root, _) in want.items()}
    found = paths.select("tree", "record.i", "top", path_digest(F.col("path")).alias("proof"),
                         fold_path(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(found) == len(rows)
    for r in found:
        root, siblings = want[r["tree"]]
        assert (r["top"], r["folded"], r["proof"]) == (root, root, digest(*siblings[r["i"]]))


def test_groups_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, "x", "t", "l"), (2, "en", None, "t", "l"), (3, "en", "", "t", "l"), (3, "en", "", "t", "l"),
            (None, "", "y" * 100_000, "t", "l")]
    df = spark.createDataFrame(rows, SCHEMA)
    leaf = record_digest(F.col("doc_id"), F.col("text"))
    found = build_manifest(df.withColumnRenamed("leaf", "place"), leaf, "lang", ["doc_id"]).collect()
    one, empty, two, three = digest("1:1", "1:x"), digest("-", "100000:", "y" * 100_000), digest("1:2", "-"), digest("1:3", "0:")
    root = digest(one, empty, digest(two, three, three))
    assert {r["root"] for r in found} == {root}
    assert sorted((r["doc_id"] or 0, r["tree"], r["subroot"]) for r in found) == [
        (0, "t", empty), (1, "t", one), *[(i, "t", digest(two, three, three)) for i in (2, 3, 3)]]


def test_a_changed_record_no_longer_leads_to_the_root(spark):
    df = spark.range(100).selectExpr("id doc_id", "'en' lang", "concat('Text ', id) text")
    manifest = build_manifest(df, record_digest(F.col("text")), "lang", ["doc_id"])
    folded = manifest.select("doc_id", "root", fold_path(record_digest(
        F.when(F.col("doc_id") == 42, F.lower("text")).otherwise(F.col("text"))), F.col("path")).alias("folded"))
    assert [r["doc_id"] for r in folded.where("folded <> root").collect()] == [42]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA).drop("leaf")
    assert build_manifest(df, record_digest(F.col("text")), "lang", ["doc_id"]).count() == 0
