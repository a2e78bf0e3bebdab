"""Readers and writers: the raw export, logs, the enriched round trip and source selection."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.plans import features
from riskloom.schemas import ENRICHED_SCHEMA, SCORED_EVENT_SCHEMA
from riskloom.sources.card_export import MissingColumnsError, read_card_export
from riskloom.sources.event_logs import append_to_log, distinct_rows, scan_log
from tests.oracle import assert_match, spark_pdf


def test_missing_columns_are_listed_sorted(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "card_transactions.parquet")).drop("V3", "Class", "V10")
    path = str(tmp_path / "partial")
    raw.write.parquet(path)
    with pytest.raises(MissingColumnsError) as err:
        read_card_export(spark, path)
    assert err.value.missing == ["Class", "V10", "V3"]


def test_csv_export_is_read_by_header(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "card_transactions.parquet"))
    path = str(tmp_path / "csv")
    cols = list(reversed(raw.columns))
    raw.select(*cols).write.option("header", True).csv(path)
    back = read_card_export(spark, path, fmt="csv")
    assert back.columns[:2] == ["row_idx", "Time"]
    joined = back.alias("b").join(raw.alias("r"), "row_idx")
    assert joined.count() == raw.count()
    assert joined.where(~F.col("b.Amount").eqNullSafe(F.col("r.Amount")) & ~F.isnan("r.Amount")).count() == 0


def test_missing_log_reads_empty(spark, tmp_path):
    df = scan_log(spark, str(tmp_path / "nothing"), SCORED_EVENT_SCHEMA)
    assert df.count() == 0 and df.schema == SCORED_EVENT_SCHEMA


def test_append_keeps_rows_and_stamps(spark, tmp_path):
    import datetime as dt

    folder = str(tmp_path / "log")
    t0 = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([("a", t0), ("b", None)], "id string, stored_at timestamp")
    out = append_to_log(first, folder)
    stamped = {r["id"]: r["stored_at"] for r in out.collect()}
    assert stamped["a"] == t0 and stamped["b"] is not None and stamped["b"] > t0
    append_to_log(spark.createDataFrame([("a", t0)], "id string, stored_at timestamp"), folder)
    stored = spark.read.parquet(folder)
    assert stored.count() == 3
    assert {r["id"]: r["stored_at"] for r in stored.where("id = 'b'").collect()} == {"b": stamped["b"]}


def test_distinct_rows_with_maps(spark):
    df = spark.createDataFrame([({"a": 1.0, "b": 2.0},), ({"b": 2.0, "a": 1.0},), ({"a": 1.0},)], "m map<string,double>")
    assert distinct_rows(df).count() == 2


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_enriched_roundtrip_is_lossless(spark, sf0001, tmp_path, fmt):
    folder = str(tmp_path / f"enriched_{fmt}")
    original = spark_pdf(features.enriched_frame(spark, sf0001))
    features.enriched_roundtrip(spark, sf0001, folder=folder, fmt=fmt)
    back = features.enriched_roundtrip(spark, sf0001, folder=folder, fmt=fmt)
    assert back.schema == ENRICHED_SCHEMA
    assert_match(spark_pdf(back), original, ["row_idx"], rel=0.0, abs_tol=0.0)


def test_load_or_enrich_prefers_processed(spark, sf0001, tmp_path):
    processed = str(tmp_path / "processed")
    raw = os.path.join(sf0001, "card_transactions.parquet")
    fresh = features.load_or_enrich(spark, sf0001, sources=[processed, raw])
    assert "amount_to_avg_ratio" in fresh.columns and fresh.count() == 120
    fresh.limit(5).write.parquet(processed)
    assert features.load_or_enrich(spark, sf0001, sources=[processed, raw]).count() == 5
    with pytest.raises(FileNotFoundError):
        features.load_or_enrich(spark, sf0001, sources=[str(tmp_path / "none")])


def test_enrichment_plan_stays_in_the_jvm(spark, sf001):
    plan = features.enriched_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
