"""Split, preprocessing and model training."""

import math
import os
import threading

import pytest
from pyspark.sql import functions as F
from riskloom.operators import preprocessing as P
from riskloom.plans import features


def preprocessing(spark, numeric, categorical):
    """A fitted preprocessing of given statistics; ``categorical`` has (feature, mode, sorted categories)."""
    rows = [(name, v, i) for name, _, values in categorical for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "feature_name string, value string, place int")
    return P.Preprocessing(numeric, [P.Categorical(n, mode, len(v), sum(map(len, v))) for n, mode, v in categorical], table)


def test_unseen_category_gives_zero_block(spark):
    fitted = preprocessing(spark, [("x", 0.0, 1.0, 2.0)], [("c", "a", ["a", "b"])])
    df = spark.createDataFrame([(None, "b"), (3.0, "z"), (float("nan"), None)], "x double, c string").coalesce(1)
    rows = [r.features for r in P.with_dense_vector(df, fitted).collect()]
    assert rows == [[-0.5, 0.0, 1.0], [1.0, 0.0, 0.0], [-0.5, 1.0, 0.0]]


@pytest.mark.parametrize("broadcast", [P.BROADCAST_BYTES, 0])
def test_many_categories_are_numbered_in_order(spark, monkeypatch, broadcast):
    monkeypatch.setattr(P, "BROADCAST_BYTES", broadcast)
    df = spark.range(20_000).select("id", F.concat(F.lit("é"), F.col("id") % 7_000).alias("c"), F.lit(None).cast("string").alias("n"))
    fitted = P.fit(df, P.FeatureSpec([], ["c", "n"]))
    values = sorted(f"é{i}" for i in range(7_000))
    assert [c[:3] for c in fitted.categorical] == [("c", min(f"é{i}" for i in range(6_000)), 7_000), ("n", None, 0)]
    assert {r.value: r.place for r in fitted.categories.collect()} == {v: i for i, v in enumerate(values)}
    placed = P.with_places(df, fitted, ["at", "none"]).collect()
    assert len(placed) == 20_000 and all(values[r.at] == r.c and r.none == 0 for r in placed)
