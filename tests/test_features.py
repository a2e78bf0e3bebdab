import pytest
from pyspark.sql import functions as F

from riskloom.plans import features as P
from riskloom.plans import features_sql as S
from tests.oracle import assert_match, duck, spark_pdf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_derive_row_fields_matches_sql(spark, data_dir):
    assert_match(spark_pdf(P.derive_row_fields(spark, data_dir)), duck(data_dir, S.DERIVE_ROW_FIELDS_SQL), ["row_idx"])


def test_account_history_matches_sql(spark, data_dir):
    assert_match(
        spark_pdf(P.account_history_features(spark, data_dir)),
        duck(data_dir, S.ACCOUNT_HISTORY_FEATURES_SQL),
        ["row_idx"],
    )


def test_history_independent_of_slice_width(spark, data_dir):
    a = spark_pdf(P.account_history_features(spark, data_dir, slice_seconds=3600.0))
    b = spark_pdf(P.account_history_features(spark, data_dir, slice_seconds=1e9))
    assert_match(a, b, ["row_idx"], rel=1e-12, abs_tol=1e-12)


def test_amount_profile_matches_sql(spark, data_dir):
    assert_match(spark_pdf(P.amount_profile(spark, data_dir)), duck(data_dir, S.AMOUNT_PROFILE_SQL))


def test_enrich_matches_sql(spark, data_dir):
    out = P.enrich_transactions(spark, data_dir)
    assert len(out.columns) == 51
    assert_match(spark_pdf(out), duck(data_dir, S.ENRICHED_TRANSACTIONS_SQL), ["row_idx"])


def test_riskiest_matches_sql(spark, data_dir):
    assert_match(spark_pdf(P.riskiest_transactions(spark, data_dir)), duck(data_dir, S.RISKIEST_TRANSACTIONS_SQL), ["rank"])


def test_first_events_matches_sql(spark, data_dir):
    assert_match(spark_pdf(P.first_events(spark, data_dir)), duck(data_dir, S.FIRST_EVENTS_SQL), ["seq"])


def test_ingest_keeps_rows(spark, data_dir):
    assert_match(spark_pdf(P.ingest_card_transactions(spark, data_dir)), duck(data_dir, S.INGEST_CARD_TRANSACTIONS_SQL), ["row_idx"])


def test_approx_profile_rank_error(spark, data_dir):
    row = P.approx_amount_profile(spark, data_dir).first()
    values = duck(data_dir, "SELECT Amount FROM card_transactions WHERE isfinite(Amount) OR isinf(Amount) ORDER BY Amount")["Amount"].tolist()
    n = len(values)
    assert row["row_count"] == n
    import bisect
    import math

    for q, v in [(0.01, row["p01"]), (0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])]:
        lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
        target = max(0, math.ceil(q * n) - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_amounts_below_a_cent_are_not_rounded(spark, sf0001):
    from pyspark.sql import functions as F

    from riskloom.operators import enrichment as E
    from riskloom.sources.card_export import read_card_export
    from riskloom.sources.tables import table_path

    raw = read_card_export(spark, table_path(sf0001, "card_transactions")).withColumn("Amount", F.lit(0.004))
    row = E.enrich(raw).agg(F.min("amount_to_avg_ratio").alias("lo"), F.max("amount_to_avg_ratio").alias("hi")).first()
    assert abs(row.lo - 1) < 1e-6 and abs(row.hi - 1) < 1e-6
