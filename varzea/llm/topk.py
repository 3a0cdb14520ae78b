"""Exact search for the vectors with the largest inner products, in blocks.

Vectors are dealt into shards and, within a shard, into blocks of similar
vectors. The largest and smallest value of each component in a block bound any
score a query can reach there. Each query visits the blocks from the highest
bound down and stops when a bound falls below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
SHARD_QUERIES = 2048
BLOCK_VECTORS = 256


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL and have only finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """The ``k`` best matches of each query among all other rows of (vec_id, embedding).

    Components count as floor(scale * x), and the score is the inner product.
    Returns (query_id, rank, vec_id, score); equal scores go to the smaller
    vec_id. A query has fewer matches if there are fewer vectors. Vectors that
    are NULL, empty or not finite take no part, and vectors of different length
    are not compared.
    """
    whole = vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0)).select(
        "vec_id",
        F.size("embedding").alias("length"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards, groups = math.ceil(rows / SHARD_VECTORS) or 1, math.ceil(queries / SHARD_QUERIES) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = whole.where(is_query).withColumn("asked", own(groups)).withColumn("shard", every(shards))
    stored = whole.withColumn("shard", own(shards)).withColumn("asked", every(groups))
    keys = ["length", "shard", "asked"]

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search_shard(
            queries["vec_id"].to_numpy(), np.stack(queries["vector"]), candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]), k
        )

    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` matches of each query in one shard."""
    # Vectors with the same strongest component lie together, which tightens the bounds.
    strongest = np.abs(vectors).argmax(axis=1)
    order = np.lexsort((ids, vectors[np.arange(len(vectors)), strongest] > 0, strongest))
    ids, vectors = ids[order], vectors[order]
    starts = range(0, len(ids), BLOCK_VECTORS)
    high = np.stack([vectors[s : s + BLOCK_VECTORS].max(axis=0) for s in starts])
    low = np.stack([vectors[s : s + BLOCK_VECTORS].min(axis=0) for s in starts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")

    nothing = -np.inf
    scores = np.full((len(queries), k), nothing)
    matches = np.full((len(queries), k), np.iinfo(np.int64).max)
    for visit in visits.T:
        open_ = bounds[np.arange(len(queries)), visit] >= scores[:, -1]
        for block in np.unique(visit[open_]):
            at = np.flatnonzero(open_ & (visit == block))
            here = slice(block * BLOCK_VECTORS, (block + 1) * BLOCK_VECTORS)
            new = queries[at] @ vectors[here].T
            new[query_ids[at][:, None] == ids[here][None]] = nothing
            both = np.hstack([scores[at], new])
            names = np.hstack([matches[at], np.broadcast_to(ids[here], new.shape)])
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[at], matches[at] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    row, column = np.nonzero(scores > nothing)
    return pd.DataFrame(
        {"query_id": query_ids[row], "vec_id": matches[row, column], "score": scores[row, column].astype(np.int64)}
    )
