"""Exact nearest vectors by inner product, with columnar branch and bound.

Vectors are dealt into blocks of bounded size, and every block of queries meets
every block of candidates in a task of its own. There the candidates lie column
by column, heaviest dimensions first. Scores grow by a few dimensions at a time;
the length of what remains of a vector bounds how far its score can still move,
and candidates that can no longer reach the best k are dropped before the next
dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankspark.llm.frames import materialise

RESULT = "query_id long, vec_id long, score double"


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  dims: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the k best vectors of each query; ties go to smaller ids."""
    order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
    columns, queries = np.ascontiguousarray(vectors.T[order]), queries[:, order]
    edges = [*range(0, len(order), dims), len(order)]
    # What is left of each vector after each group of dimensions, a little too long to cover rounding.
    rest = [np.sqrt(np.square(columns[e:]).sum(axis=0)) * (1 + 1e-9) for e in edges[1:]]
    query_rest = [np.sqrt(np.square(queries[:, e:]).sum(axis=1)) * (1 + 1e-9) for e in edges[1:]]
    found = []
    for first in range(0, len(queries), 256):
        start = queries[first:first + 256, :edges[1]] @ columns[:edges[1]]
        for i, scores in enumerate(start, first):
            alive = np.flatnonzero(ids != query_ids[i])
            scores = scores[alive]
            for step in range(len(rest)):
                if step:
                    a, b = edges[step], edges[step + 1]
                    scores = scores + queries[i, a:b] @ columns[a:b, alive]
                if len(alive) > k:
                    slack = query_rest[step][i] * rest[step][alive]
                    floor = np.partition(scores - slack, -k)[-k]
                    keep = scores + slack >= floor
                    alive, scores = alive[keep], scores[keep]
            top = np.lexsort((ids[alive], -scores))[:k]
            found.append((np.full(len(top), query_ids[i]), ids[alive[top]], scores[top]))
    if not found:
        return np.array([], np.int64), np.array([], np.int64), np.array([])
    return tuple(np.concatenate(part) for part in zip(*found))


def _own_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest inner products of each query with all other rows.

    ``is_query`` picks the queries among the rows of ``vectors``. Ranks start at
    1 and ties go to the smaller id; with fewer than k other rows all are
    returned. Vectors that are null or empty, hold a null or non-finite
    component or have no id take no part, repeated rows count once, and vectors
    of different lengths are not compared. Scores are exact while they are whole
    numbers below 2**53.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    rows = materialise(vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), x.alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .distinct(), "vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // block_rows) or 1, -(-asking // block_rows) or 1
    asked = rows.where("asks").select("id", "x", F.size("x").alias("d"), _own_block(query_blocks).alias("q"),
                                      _every_block(blocks).alias("c"))
    held = rows.select("id", "x", F.size("x").alias("d"), _own_block(blocks).alias("c"),
                       _every_block(query_blocks).alias("q"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        def matrix(t: pa.Table) -> np.ndarray:
            return t["x"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) if len(t) else np.zeros((0, 1))

        parts = best_in_block(matrix(queries), queries["id"].to_numpy(), matrix(candidates),
                              candidates["id"].to_numpy(), k) if len(queries) and len(candidates) else ([], [], [])
        return pa.table({"query_id": pa.array(parts[0], pa.int64()), "vec_id": pa.array(parts[1], pa.int64()),
                         "score": pa.array(parts[2], pa.float64())})

    near = asked.groupBy("d", "q", "c").cogroup(held.groupBy("d", "q", "c")).applyInArrow(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
