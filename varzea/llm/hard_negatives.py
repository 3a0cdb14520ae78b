"""Mining hard negatives: vectors of another label that score nearly as high as a true match.

Every vector is turned by a fixed random rotation and kept as one sign bit for
each component, with its length and its alignment, the cosine between the
vector and its signs. Counting bits estimates the product of a query with the
signs, and by the Cauchy-Schwarz inequality the part of the vector that the signs
miss cannot change the score beyond an interval. Only vectors whose interval
reaches the range asked for are scored, exactly and in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varzea.llm.storage import stored
from varzea.llm.topk import usable

SHARD_VECTORS = 8192
SHARD_QUERIES = 2048
# Bits to which a rotated query's components are rounded for counting.
QUERY_BITS = 6
# Pairs of a query and a vector that a task looks at together.
PAIRS = 2_000_000

CODED = "vec_id long, label int, vector array<double>, code binary, norm double, alignment double"


@lru_cache(maxsize=8)
def rotation(length: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=-1)
    fill = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, fill)).view(np.uint64)


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits, length and alignment of each row."""
    turned = vectors @ rotation(vectors.shape[1])
    norms = np.linalg.norm(turned, axis=1)
    aligned = np.abs(turned).sum(axis=1) / (math.sqrt(vectors.shape[1]) * np.where(norms > 0, norms, 1))
    return _packed(turned > 0), norms, np.minimum(aligned, 1)


def score_intervals(
    queries: np.ndarray, codes: np.ndarray, norms: np.ndarray, alignments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest inner product that each query can have with each coded vector."""
    length = queries.shape[1]
    turned = queries @ rotation(length)
    sizes = np.linalg.norm(turned, axis=1, keepdims=True)
    turned = turned / np.where(sizes > 0, sizes, 1)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-12)
    levels = np.rint((turned - low) / step).astype(np.int64)
    error = np.linalg.norm(turned - (low + step * levels), axis=1, keepdims=True)
    # The sum of levels where the sign is positive, bit by bit.
    positive = np.zeros((len(queries), len(codes)))
    for bit in range(QUERY_BITS):
        plane = _packed(levels >> bit & 1)
        for word in range(codes.shape[1]):
            positive += np.bitwise_count(plane[:, word, None] & codes[None, :, word]) * float(1 << bit)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    signs = (low * (2 * ones - length) + step * (2 * positive - levels.sum(axis=1, keepdims=True))) / math.sqrt(length)
    # What the signs miss is orthogonal to them, and so meets only that part of the query.
    beside = np.sqrt(1 - np.clip(np.abs(signs) - error, 0, 1) ** 2)
    width = alignments * error + np.sqrt(1 - alignments**2) * beside + 1e-9
    scale = sizes * norms
    return scale * (alignments * signs - width), scale * (alignments * signs + width)


def encode_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, embedding) with components floor(scale * x), sign code, norm and alignment.

    Rows with a NULL vec_id or label, or whose vector is NULL, empty or not
    finite, are left out. Of rows that repeat a vec_id, the one with the
    smallest label and vector counts.
    """
    whole = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") > 0))
        .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("vec_id", "row.*")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths = batch["vector"].to_pandas(), batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                codes, norms, alignments = sign_codes(np.stack(rows[own]))
                coded = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norms), pa.array(alignments)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(own)).columns, *coded], ["vec_id", "label", "vector", "code", "norm", "alignment"]
                )

    return whole.mapInArrow(encode, CODED)


def best_in_range(queries: DataFrame, coded: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best matches of each query among vectors of its own label, or of all others.

    ``queries`` holds (query_id, positive_id, own_label, query, low, high); only
    scores from ``low`` to ``high`` count. Returns (query_id, positive_id,
    rank, vec_id, score), equal scores going to the smaller vec_id.
    """
    n_vectors, n_queries = coded.count(), queries.count()
    shards, groups = math.ceil(n_vectors / SHARD_VECTORS) or 1, math.ceil(n_queries / SHARD_QUERIES) or 1
    own = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("asked", own("query_id", groups)).withColumn("shard", every(shards)).withColumn("length", F.size("query"))
    kept = coded.withColumn("shard", own("vec_id", shards)).withColumn("asked", every(groups)).withColumn("length", F.size("vector"))
    keys = ["length", "shard", "asked"]

    def search(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        size = max(1, PAIRS // max(1, len(rows)))
        found = [search_shard(asks[i : i + size], rows, k, same_label) for i in range(0, len(asks) if len(rows) else 0, size)]
        return pd.concat([pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "positive_id", "vec_id", "score")}), *found])

    best = Window.partitionBy("query_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = asked.groupBy(*keys).cogroup(kept.groupBy(*keys)).applyInPandas(search, "query_id long, positive_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search_shard(asks: pd.DataFrame, rows: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The best ``k`` matches of each query in one shard."""
    queries, vectors = np.stack(asks["query"]), np.stack(rows["vector"])
    ids = rows["vec_id"].to_numpy()
    codes = np.frombuffer(b"".join(rows["code"]), np.uint64).reshape(len(rows), -1)
    least, most = score_intervals(queries, codes, rows["norm"].to_numpy(), rows["alignment"].to_numpy())
    low, high = (asks[c].to_numpy(float)[:, None] for c in ("low", "high"))
    open_ = (asks["own_label"].to_numpy()[:, None] == rows["label"].to_numpy()) == same_label
    open_ &= (asks["query_id"].to_numpy()[:, None] != ids) & (most >= low) & (least <= high)
    if len(rows) > k:  # k vectors that surely lie in the range leave out all that cannot reach them
        sure = np.where(open_ & (least >= low) & (most <= high), least, -np.inf)
        open_ &= most >= np.partition(sure, -k, axis=1)[:, -k, None]
    query, row = np.nonzero(open_)
    slices = [slice(i, i + 65_536) for i in range(0, len(query), 65_536)]
    scores = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", queries[query[s]], vectors[row[s]]) for s in slices)])
    within = (scores >= low[query, 0]) & (scores <= high[query, 0])
    query, row, scores = query[within], row[within], scores[within]
    order = np.lexsort((ids[row], -scores, query))
    query, row, scores = query[order], row[order], scores[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pd.DataFrame(
        {
            "query_id": asks["query_id"].to_numpy()[query[first]],
            "positive_id": asks["positive_id"].to_numpy()[query[first]],
            "vec_id": ids[row[first]],
            "score": scores[first].astype(np.int64),
        }
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for each anchor of (vec_id, label, embedding) and each of its best matches.

    An anchor's positives are the other vectors of its label with the largest
    inner products, over components floor(scale * x). The negatives of a
    positive are the best vectors of other labels that score no higher than it
    and at least ``least_share`` percent of it. Returns (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score). Vectors of
    different length are not compared; :func:`encode_vectors` says which rows count.
    """
    coded = stored(encode_vectors(vectors, scale), "coded-vectors")
    anchors = coded.where(is_anchor).select(F.col("vec_id").alias("query_id"), F.col("label").alias("own_label"), F.col("vector").alias("query"))
    anything = {"positive_id": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    matches = best_in_range(anchors.withColumns(anything), coded, positives, same_label=True)
    pairs = stored(matches.select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("high")), "best-matches")
    asks = anchors.join(pairs, "query_id").withColumn("low", F.col("high") * least_share / 100)
    found = best_in_range(asks.where("high >= low"), coded, negatives, same_label=False)
    return found.join(pairs, ["query_id", "positive_id"]).select(
        F.col("query_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
