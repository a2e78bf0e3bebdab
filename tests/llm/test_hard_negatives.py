"""Hard negatives against a comparison of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import hard_negatives as H


def by_all_pairs(rows, every, positives=5, negatives=3):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = set()
    for a in rows:
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), j, label) for j, (label, v) in rows.items() if j != a)
        same = [(j, -s) for s, j, label in scores if label == rows[a][0]][:positives]
        for p, ps in same:
            found = [(j, -s) for s, j, label in scores if label != rows[a][0] and 50 * ps <= -100 * s <= 95 * ps][:negatives]
            out |= {(a, p, k, j, ps, s) for k, (j, s) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_matches_all_pairs(spark, small, monkeypatch):
    if small:  # several rounds of anchors, many tasks and buckets
        monkeypatch.setattr(H, "ANCHOR_BYTES", 1500)
        monkeypatch.setattr(H, "TASK_ROWS", 90)
        monkeypatch.setattr(H, "BUCKET_ROWS", 25)
    rng = random.Random(8)
    middles = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(500):
        size = rng.choice([0.2, 1, 1, 3])
        v = [size * (m + rng.gauss(0, 0.4)) for m in middles[rng.randrange(6)]] if i % 9 else rows[-1][2] if rows else [0.0] * 8
        rows.append((i, rng.randrange(3), [float(x) for x in v]))
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, rank int")
    found = H.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 100 and {tuple(r) for r in found} == by_all_pairs(rows, 10) and len(found) == len(set(found))


def test_odd_vectors_take_no_part(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.1]), (2, 2, [0.7, 0.0]), (2, 2, [0.7, 0.0])]
    odd = [(3, None, [0.8, 0.0]), (4, 2, None), (5, 2, [0.8, None]), (6, 2, [math.nan, 0.8]), (7, 2, [math.inf, 0.0]), (None, 2, [0.8, 0.0]), (8, 2, [])]
    df = spark.createDataFrame(good + odd, "vec_id long, label int, embedding array<float>")
    assert [tuple(r) for r in H.hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 256 * 179)]
    assert H.hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
