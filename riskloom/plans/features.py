"""Feature jobs over the raw card-transaction export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import session
from riskloom.operators import enrichment as E
from riskloom.schemas import ENRICHED_SCHEMA, RAW_TRANSACTION_SCHEMA
from riskloom.sources.card_export import read_card_export
from riskloom.sources.tables import table_path

CARD_TABLE = "card_transactions"


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export of ``data_dir`` with its fixed types, checked for required columns."""
    session.prepare(spark)
    return read_card_export(spark, table_path(data_dir, CARD_TABLE))


def ingest_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export as stored: fixed types, nulls and NaN kept, repeated content kept."""
    raw = raw_transactions(spark, data_dir)
    return raw.select(*[f.name for f in RAW_TRANSACTION_SCHEMA.fields])


def derive_row_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp, id, account bucket, categories, age, hour and night flag of each row."""
    derived = E.derive_row_fields(E.fill_missing(raw_transactions(spark, data_dir)))
    return derived.select(
        "row_idx",
        "transaction_timestamp",
        "transaction_id",
        "account_id",
        "merchant_category",
        "transaction_type",
        "region",
        "account_age_days",
        "hour_of_day",
        "weekend_flag",
    )


def account_history_features(
    spark: SparkSession, data_dir: str, slice_seconds: float = 3600.0
) -> DataFrame:
    """Earlier counts, rolling mean spend, gap and velocity of every transaction."""
    derived = E.derive_row_fields(E.fill_missing(raw_transactions(spark, data_dir)))
    profile = E.amount_profile(derived)
    history = E.account_history(derived, profile.amount_median, slice_seconds)
    return history.select(
        "row_idx",
        "account_id",
        "previous_txn_count",
        "avg_spend_rolling",
        "merchant_txn_count",
        "time_delta_seconds",
        "txn_velocity_score",
    )


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: row count, exact median, mean, population std (at least 1), fraud share."""
    derived = E.derive_row_fields(E.fill_missing(raw_transactions(spark, data_dir)))
    p = E.amount_profile(derived)
    return spark.createDataFrame(
        [(p.row_count, p.amount_median, p.amount_mean, p.amount_std, p.fraud_rate)],
        "row_count bigint, amount_median double, amount_mean double, amount_std double, fraud_rate double",
    )


def approx_amount_profile(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate amount quantiles; rank error at most ``1/accuracy`` of the row count.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    result is one small aggregate whatever the input size.
    """
    raw = raw_transactions(spark, data_dir)
    valid = raw.where(F.col("Amount").isNotNull() & ~F.isnan("Amount"))
    q = F.percentile_approx("Amount", [0.01, 0.5, 0.95, 0.99], accuracy)
    return valid.agg(F.count(F.lit(1)).alias("row_count"), q.alias("q")).select(
        "row_count",
        F.col("q")[0].alias("p01"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
        F.col("q")[3].alias("p99"),
    )


def processed_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the enrichment job keeps the processed (enriched) table for ``data_dir``."""
    return os.path.join(session.workspace(spark, data_dir), "processed", "enriched_transactions")


def enriched_frame(spark: SparkSession, data_dir: str, slice_seconds: float = 3600.0) -> DataFrame:
    """Lazy enrichment of ``data_dir``'s raw export (statistics are computed eagerly)."""
    return E.enrich(raw_transactions(spark, data_dir), slice_seconds=slice_seconds)


def enrich_transactions(spark: SparkSession, data_dir: str, slice_seconds: float = 3600.0) -> DataFrame:
    """Enrich the raw export, write it to the processed folder and return the written table."""
    out = processed_folder(spark, data_dir)
    enriched_frame(spark, data_dir, slice_seconds).write.mode("overwrite").parquet(out)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(out)


def riskiest_transactions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k riskiest transactions by aggregate risk score (ties by transaction_id)."""
    return E.top_risky(enriched_frame(spark, data_dir), k)


def write_enriched(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Replace ``folder`` with the enriched table (Parquet, or headed CSV with microsecond times)."""
    writer = df.select(*[f.name for f in ENRICHED_SCHEMA.fields]).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        ).csv(folder)
    else:
        writer.format(fmt).save(folder)


def read_enriched(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read an enriched table back with the fixed enriched schema."""
    if fmt == "csv":
        return (
            spark.read.schema(ENRICHED_SCHEMA)
            .option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(folder)
        )
    return spark.read.schema(ENRICHED_SCHEMA).format(fmt).load(folder)


def enriched_roundtrip(
    spark: SparkSession, data_dir: str, folder: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the enriched table to ``folder`` (replacing it) and read it back."""
    folder = folder or os.path.join(session.workspace(spark, data_dir), "exports", "enriched_" + fmt)
    write_enriched(enriched_frame(spark, data_dir), folder, fmt)
    return read_enriched(spark, folder, fmt)


def load_or_enrich(
    spark: SparkSession,
    data_dir: str,
    sources: list[str] | None = None,
) -> DataFrame:
    """Load the training source: the processed folder if it exists, else the raw export, enriched.

    ``sources`` lists candidate Parquet folders in order; by default the
    processed folder of ``data_dir`` and then its raw export. A source without
    ``amount_to_avg_ratio`` counts as raw and is enriched.
    """
    session.prepare(spark)
    if sources is None:
        sources = [processed_folder(spark, data_dir), table_path(data_dir, CARD_TABLE)]
    for path in sources:
        if session.path_exists(spark, path):
            df = spark.read.parquet(path)
            if "amount_to_avg_ratio" in df.columns:
                return df.select(*[F.col(f.name).cast(f.dataType) for f in ENRICHED_SCHEMA.fields])
            return E.enrich(read_card_export(spark, path))
    raise FileNotFoundError(f"none of the training sources exists: {sources}")


def first_events(spark: SparkSession, data_dir: str, n: int = 120) -> DataFrame:
    """The first n enriched transactions in event-time order, numbered seq = 1..n."""
    return E.first_in_time_order(enriched_frame(spark, data_dir), n).select(
        "seq", "row_idx", "transaction_id", "transaction_timestamp", "account_id", "Amount"
    )
