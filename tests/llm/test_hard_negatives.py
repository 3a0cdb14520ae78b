"""Hard negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from varzea.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, anchors, scale=256):
    whole = {i: (label, np.floor(scale * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v in rows}
    found = set()
    for anchor in anchors:
        own, query = whole[anchor]
        scores = sorted((-int(query @ v), i, label) for i, (label, v) in whole.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2] == own][:5]:
            within = [(-s, i) for s, i, label in scores if label != own and -80 * positive <= -100 * s <= -100 * positive]
            found |= {(anchor, positive_id, rank, i, -positive, s) for rank, (s, i) in enumerate(within[:5], 1)}
    return found


@pytest.mark.parametrize("length", [3, 64, 70])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 150)  # several shards and groups of queries
    monkeypatch.setattr(hard_negatives, "SHARD_QUERIES", 20)
    rng = np.random.default_rng(length)
    centres = rng.standard_normal((4, length))
    # Few different values, so that there are many ties.
    rows = [(i, i % 3, (np.round(4 * (centres[i % 4] + rng.standard_normal(length) / 2)) / 16).tolist()) for i in range(400)]
    rows += [(1000 + i, 0, rows[0][2]) for i in range(30)] + [(1100, 1, [0.0] * length)]
    odd = [(2000, None, rows[0][2]), (2001, 1, None), (2002, 1, []), (2003, 1, [float("nan")] * length), (2004, 1, [None] * length), (None, 1, rows[0][2])]
    table = spark.createDataFrame([*rows, *odd, rows[5]], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows, [i for i, *_ in rows if i % 10 == 0])
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    vectors, queries = rng.integers(-90, 90, (300, 64)).astype(float), rng.integers(-90, 90, (40, 64)).astype(float)
    queries[0] = vectors[0] = 0
    least, most = hard_negatives.score_intervals(queries, *hard_negatives.sign_codes(vectors))
    scores = queries @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()
    # Most pairs surely miss the highest scores.
    assert (most[1:] < 0.7 * np.linalg.norm(queries[1:], axis=1)[:, None] * np.linalg.norm(vectors, axis=1)).mean() > 0.3


def test_small_tables(spark):
    mine = lambda rows: hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()
    assert mine([]) == [] and mine([(1, 1, [1.0])]) == []
    assert mine([(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [0.9]), (4, 2, [0.1]), (5, 2, [2.0])])[0].negative_id == 3
