"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows hash to leaves, and every ``fanout`` neighbouring nodes hash to their parent.
The leaves of a tree are cut into aligned blocks, whose subtrees are built where
the blocks lie. From there the blocks exchange roots like a butterfly: in each
round, groups of ``fanout`` blocks that stand at the same place of neighbouring
subtrees swap the roots of these, and each block hashes their parent itself. So
every block collects the upper part of its proofs on the way up, and nothing has
to be sent down again.

Everything runs as DataFrame expressions. Texts are read once, by the leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankspark.llm.frames import broadcast_if_small, materialise

#: Bits of ``monotonically_increasing_id`` that number the rows of one partition.
ROW_BITS = 33
PATH = "array<struct<left:string,right:string>>"
#: A row with a path weighs as much as this many narrow rows in a broadcast.
PATH_WEIGHT = 50


def record_digest(*values: Column) -> Column:
    """SHA-256 of values in order: ``-`` for a null, else its length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _paths_if_few(df: DataFrame) -> DataFrame:
    """Mark rows with paths for broadcast if they are few enough."""
    return broadcast_if_small(df, rows=df.count() * PATH_WEIGHT)


def _step(run: Column, place: Column) -> Column:
    """What a node's run holds to its left and to its right. ``place`` counts from 0."""
    return F.struct(F.array_join(F.slice(run, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(run, place + 2, F.size(run)), "").alias("right"))


def _number(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree, from 0, and the tree's ``size``.

    Leaves are sorted in ranges over all tasks; a range then needs only the
    number of leaves before it. Rows that tie are told apart by where they came from.
    """
    keys = ["tree", "sort", "_row"]
    ranged = materialise(
        leaves.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys)
        .sortWithinPartitions(*keys).drop("_row", "sort").withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_at", ROW_BITS)), "manifest-leaves")
    ranges = ranged.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialise(ranges.select(
        "tree", "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size")), "manifest-ranges")
    return ranged.join(broadcast_if_small(starts), ["tree", "_range"]).select(
        "tree", "size", (F.col("_at") + F.col("_shift")).alias("place"), "leaf", "record")


def _with_runs(blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Add the runs of siblings at each level of a block, ``runs0`` and up, and the block's root ``node``."""
    now = blocks.withColumn("nodes0", F.transform("members", lambda m: m["leaf"]))
    for level in range(levels):
        starts = F.sequence(F.lit(0), F.ceil(F.size(f"nodes{level}") / fanout).cast("int") - 1)
        now = now.withColumn(f"runs{level}", F.transform(
            starts, lambda i: F.slice(F.col(f"nodes{level}"), i * fanout + 1, F.lit(fanout))))
        parents = F.transform(f"runs{level}", lambda run: F.sha2(F.array_join(run, ""), 256))
        now = now.withColumn(f"nodes{level + 1}", F.when(F.col("size") > fanout ** level, parents)
                             .otherwise(F.col(f"nodes{level}"))).drop(f"nodes{level}")
    return now.withColumn("node", F.element_at(f"nodes{levels}", 1)).drop(f"nodes{levels}")


def _swap_roots(blocks: DataFrame, fanout: int, stride: int) -> DataFrame:
    """One round: blocks learn the roots of their neighbouring subtrees of ``stride`` blocks, and hash the parent.

    The last subtree may have fewer blocks than its neighbours. Its blocks take
    turns in standing in for the missing ones, so that every group hears of it.
    """
    low, digit = F.col("block") % stride, F.floor(F.col("block") / stride) % fanout
    present = F.least(F.lit(stride), F.col("blocks") - F.col("block") + low)
    heard_by = F.when(digit == 0, F.array(low)).otherwise(F.sequence(low, F.lit(stride - 1).cast("long"), present))
    said = blocks.select("*", digit.alias("digit"), F.floor(F.col("block") / (stride * fanout)).alias("group"),
                         F.explode(heard_by).alias("low"))
    groups = said.groupBy("tree", "blocks", "group", "low").agg(
        F.array_sort(F.collect_list(F.struct("digit", "node", "block", "path"))).alias("members"))
    run = F.transform("members", lambda m: m["node"])
    heard = groups.select("tree", "blocks", "low", run.alias("run"), F.explode("members").alias("m")) \
        .where(F.col("m.block") % stride == F.col("low"))
    step = _step(F.col("run"), F.col("m.digit").cast("int"))
    return heard.select(
        "tree", "blocks", "m.block", F.sha2(F.array_join("run", ""), 256).alias("node"),
        F.concat("m.path", F.array(step)).alias("path"))


def _climb(blocks: DataFrame, fanout: int) -> DataFrame:
    """(tree, block, top, upper): every block's tree root and its path from there."""
    now = blocks.withColumn("path", F.array().cast(PATH))
    stride, most = 1, blocks.agg(F.max("blocks")).first()[0] or 0
    while stride < most:
        # Trees that have come down to one node rest.
        done = now.where(F.col("blocks") <= stride)
        now = materialise(_swap_roots(now.where(F.col("blocks") > stride), fanout, stride).unionByName(done),
                          "manifest-round")
        stride *= fanout
    return now.select("tree", "block", F.col("node").alias("top"), F.col("path").alias("upper"))


def merkle_paths(leaves: DataFrame, fanout: int = 8, block_levels: int = 3) -> tuple[DataFrame, DataFrame]:
    """The path of every leaf, as (tree, record, leaf, top, path), and (tree, top), the root of every tree.

    ``leaves`` has a string ``tree``, which is never null, a digest ``leaf``, a
    ``record`` that is carried along, and ``sort``, by which the leaves of a tree
    are ordered. While a tree has several nodes, every ``fanout`` neighbours hash to
    their parent, the last few or one as well. A tree of one leaf is that leaf,
    with an empty path. ``path`` lists the siblings to the left and right at each level.
    """
    size = fanout ** block_levels
    blocks = materialise(
        _number(leaves).withColumn("block", F.floor(F.col("place") / size)).groupBy("tree", "size", "block")
        .agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "record"))).alias("members"))
        .withColumn("blocks", F.ceil(F.col("size") / size)), "manifest-blocks")
    roots = materialise(_with_runs(blocks, fanout, block_levels).select("tree", "blocks", "block", "node"),
                        "manifest-roots")
    climbed = materialise(_climb(roots, fanout), "manifest-upper")
    known = _with_runs(blocks, fanout, block_levels).join(_paths_if_few(climbed), ["tree", "block"])

    def lower(m: Column) -> Column:
        steps = []
        for level in range(block_levels):
            run = F.floor(m["place"] % size / fanout ** (level + 1)).cast("int")
            place = (F.floor(m["place"] % size / fanout ** level) % fanout).cast("int")
            steps.append(F.when(F.col("size") > fanout ** level, F.array(
                _step(F.element_at(f"runs{level}", run + 1), place))).otherwise(F.array().cast(PATH)))
        return F.concat(*steps)

    leaf = F.explode(F.transform("members", lambda m: F.struct(m["leaf"].alias("leaf"), m["record"].alias("record"),
                                                               lower(m).alias("lower"))))
    paths = known.select("tree", "top", "upper", leaf.alias("m")).select(
        "tree", "m.record", "m.leaf", "top", F.concat("m.lower", "upper").alias("path"))
    return paths, climbed.where("block = 0").select("tree", "top")


def build_manifest(records: DataFrame, leaf: Column, group: str, order: list[str], fanout: int = 8) -> DataFrame:
    """``records`` with ``leaf``, ``subroot``, ``root`` and ``path``.

    Each value of ``group`` has a tree of its own, whose root is ``subroot``;
    the subroots, in the byte order of the groups with null first, form the tree
    under ``root``. Within a group, leaves follow ``order``, nulls first. As long
    as a record is unchanged, ``fold_path`` of its leaf and path gives ``root``.
    Repeated records are leaves of their own. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = materialise(records.select(tree.alias("tree"), F.struct(*order).alias("sort"), leaf.alias("leaf"),
                                        F.struct(*records.columns).alias("record")), "manifest-records")
    paths, tops = merkle_paths(leaves, fanout)
    subroots = tops.select(F.lit("").alias("tree"), F.struct("tree").alias("sort"), F.col("top").alias("leaf"),
                           F.struct("tree").alias("record"))
    last = merkle_paths(subroots, fanout)[0].select(
        "record.tree", F.col("leaf").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("last"))
    return paths.join(_paths_if_few(materialise(last, "manifest-root")), "tree").select(
        "record.*", "leaf", "subroot", "root", F.concat("path", "last").alias("path"))
