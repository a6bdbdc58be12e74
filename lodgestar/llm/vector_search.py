"""Exact nearest vectors by inner product, with MaxScore pruning.

Components are the terms, and the column of a component over all vectors of a
shard is its posting list. A component's largest possible share in the score of a
query is known per shard. Once k good scores are known, the components whose
shares together cannot reach the k-th one are non-essential: the essential lists
are traversed for all vectors, the others are probed only for vectors that can
still compete. Shards are searched independently and merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEEDS = 8
PROBES = 8


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Components as floor(scale * x); vectors with null or non-finite ones are left out.

    Rows that share a vec_id count as one vector, the smallest of them.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min(parts).alias("vector")))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((width, len(column)), dtype=np.int64)
    for i, vector in enumerate(column):
        out[:len(vector), i] = vector
    return out


def best_in_shard(ids: np.ndarray, lists: np.ndarray, query_id: int, query: np.ndarray,
                  seeds: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The query's k best vectors of a shard and their scores, ties to the smaller id.

    ``lists`` holds one row per component, ``bounds`` the least and largest value
    of each and ``seeds`` vectors that stand out in it.
    """
    shares = np.maximum(query * bounds[0], query * bounds[1])
    order = np.argsort(-shares, kind="stable")
    tried = np.unique(seeds[order[:4]])
    tried = tried[ids[tried] != query_id]
    scores = np.sort(query @ lists[:, tried])
    floor = scores[-k] if len(scores) >= k else -np.inf
    # What the components from a place in the order on can still add.
    rest = np.concatenate([np.cumsum(shares[order][::-1])[::-1], [0]])
    essential = max(1, int((rest >= floor).sum()) if np.isfinite(floor) else len(order))
    lead = order[:essential]
    partial = query[lead] @ lists[lead]
    alive = np.flatnonzero((partial + rest[len(lead)] >= floor) & (ids != query_id))
    partial = partial[alive]
    for at in range(len(lead), len(order), PROBES):
        probed = order[at:at + PROBES]
        partial = partial + query[probed] @ lists[np.ix_(probed, alive)]
        competing = partial + rest[min(at + PROBES, len(order))] >= floor
        alive, partial = alive[competing], partial[competing]
    best = np.lexsort((ids[alive], -partial))[:k]
    return alive[best], partial[best]


def search_shard(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one shard for each query of one block."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        width = max(1, *map(len, queries["vector"]), *map(len, vectors["vector"]))
        lists, asked = _matrix(vectors["vector"], width), _matrix(queries["vector"], width).T
        # Products in floating point are exact up to 2^53 and much faster.
        if float(np.abs(lists).max()) * float(np.abs(asked).max()) * width < 2**53:
            lists, asked = lists.astype(np.float64), asked.astype(np.float64)
        ids = vectors["vec_id"].to_numpy()
        ranked = np.argsort(lists, axis=1)
        seeds = np.concatenate([ranked[:, :SEEDS], ranked[:, -SEEDS:]], axis=1)
        bounds = lists.min(axis=1), lists.max(axis=1)
        for query_id, query in zip(queries["vec_id"], asked):
            rows, scores = best_in_shard(ids, lists, query_id, query, seeds, bounds, k)
            found["query_id"] += [query_id] * len(rows)
            found["vec_id"] += ids[rows].tolist()
            found["score"] += scores.astype(np.int64).tolist()
    return pd.DataFrame(found).astype("int64")


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, shard_rows: int = 16_384,
                    block_rows: int = 16_384) -> DataFrame:
    """Each query's k highest inner products: query_id, rank, vec_id, score.

    Both tables hold vec_id and vector (whole numbers, see ``whole_vectors``); a
    query never finds its own id. Missing components of shorter vectors count as
    zero. Every block of queries meets every shard of vectors in a task of its own,
    whose size the two row counts set. Each side is copied once per part of the other,
    so the rows shuffled grow with the product of both tables; parts of equal size copy
    the fewest rows for the memory of a task.
    """
    shards = vectors.count() // shard_rows + 1
    blocks = queries.count() // block_rows + 1
    dealt = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
                           F.expr(f"explode(sequence(0L, {blocks - 1}L))").alias("block"))
    asked = queries.select("vec_id", "vector", F.expr(f"explode(sequence(0L, {shards - 1}L))").alias("shard"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    found = (asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
             .applyInPandas(lambda q, v: search_shard(q, v, k), "query_id bigint, vec_id bigint, score bigint"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
