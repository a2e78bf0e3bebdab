"""Enrichment: raw labelled transactions to the 50-column feature table.

The plan is one scan, row-local projections, a per-account history step and
a final projection that uses a handful of whole-table statistics.

Per-account history is a running scan ordered by (time, row_idx). A plain
window partitioned by account would put a hot account in one task, so the
scan is split in two levels: each account's rows are cut into time slices,
slice totals (counts, amount in integer cents, last time, per-merchant
counts) are prefix-summed over the slices of the account, and a window
partitioned by (account, slice) adds the within-slice part. The slice table
is small and joins back on (account, slice), the same keys the window
shuffles on, so the big side is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expressions import clip, round_half_even
from riskloom.operators.quantiles import exact_medians
from riskloom.schemas import DERIVED_FIELDS, RAW_TRANSACTION_SCHEMA, REQUIRED_RAW_COLUMNS

# Lookup lists for the derived categories, in lookup order.
MERCHANT_CATEGORIES = [
    "grocery",
    "electronics",
    "travel",
    "fashion",
    "fuel",
    "gaming",
    "health",
    "restaurants",
]
TRANSACTION_TYPES = ["chip", "online", "tap", "cash_withdrawal"]
REGIONS = ["north_america", "europe", "asia", "latam", "middle_east", "africa"]

# Hours flagged by weekend_flag (night hours, despite the name).
NIGHT_HOURS = [0, 1, 2, 3, 4, 5, 22, 23]

# 2024-01-01 00:00:00 UTC, the origin of the export's Time column.
TIME_ORIGIN_EPOCH_SECONDS = 1704067200
ACCOUNT_BUCKETS = 2000
MAX_VELOCITY = 120.0
ZERO_GAP_SECONDS = 30.0
MAX_AMOUNT_RATIO = 50.0


def fill_missing(df: DataFrame) -> DataFrame:
    """Every null and NaN among Time, V1-V28, Amount and Class becomes 0."""
    present = [c for c in REQUIRED_RAW_COLUMNS if c in df.columns]
    return df.na.fill(0, subset=present)


def _pick(values: list[str], source: Column) -> Column:
    index = F.pmod(F.floor(F.abs(source * F.lit(10000.0) + F.col("row_idx"))), F.lit(len(values)))
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _account_bucket() -> Column:
    def scaled(c: str) -> Column:
        return F.rint(F.col(c) * F.lit(1_000_000.0)).cast("long").cast("string")

    key = F.concat_ws("|", scaled("V1"), scaled("V2"), F.col("row_idx").cast("string"))
    bucket = F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(ACCOUNT_BUCKETS))
    return F.concat(F.lit("acct_"), F.lpad(bucket.cast("string"), 4, "0"))


def derive_row_fields(filled: DataFrame) -> DataFrame:
    """Add the fields that depend only on the row itself (input already filled)."""
    hour = F.pmod(F.floor(F.col("Time") / F.lit(3600.0)), F.lit(24)).cast("int")
    age = F.least(F.greatest(F.rint(F.abs(F.col("V6")) * F.lit(365.0)), F.lit(30.0)), F.lit(3650.0))
    return filled.withColumns(
        {
            "transaction_timestamp": F.timestamp_seconds(F.lit(TIME_ORIGIN_EPOCH_SECONDS) + F.col("Time")),
            "transaction_id": F.format_string("txn_%07d", F.col("row_idx")),
            "account_id": _account_bucket(),
            "merchant_category": _pick(MERCHANT_CATEGORIES, F.col("V3")),
            "transaction_type": _pick(TRANSACTION_TYPES, F.col("V5")),
            "region": _pick(REGIONS, F.col("V7")),
            "account_age_days": age.cast("int"),
            "hour_of_day": hour,
        }
    ).withColumn("weekend_flag", F.col("hour_of_day").isin(NIGHT_HOURS))


#: Amounts are summed as whole multiples of one over this, in decimals: exact in any order, also below a cent.
AMOUNT_SCALE = 1_000_000_000


@dataclass(frozen=True)
class AmountProfile:
    """Whole-table statistics the enrichment uses."""

    row_count: int
    amount_median: float | None
    amount_mean: float | None
    amount_std: float
    fraud_rate: float | None
    region_rates: dict[str, float]


def amount_profile(derived: DataFrame, amount_scale: int = AMOUNT_SCALE) -> AmountProfile:
    """Exact median, mean, population std (at least 1), fraud share and region fraud rates.

    One grouped pass gives the per-region and whole-table moments; the mean is
    summed in integer units of ``1/amount_scale`` so it is exact. The median
    comes from the exact order-statistics passes.
    """
    cents = F.rint(F.col("Amount") * F.lit(float(amount_scale))).cast("decimal(28,0)")
    rows = (
        derived.rollup("region")
        .agg(
            F.grouping_id().alias("g"),
            F.count(F.lit(1)).alias("n"),
            F.sum(cents).alias("cents"),
            F.stddev_pop("Amount").alias("std"),
            F.avg("Class").alias("rate"),
            F.min("Amount").alias("lo"),
            F.max("Amount").alias("hi"),
        )
        .collect()
    )
    total = next(r for r in rows if r["g"] == 1)
    region_rates = {r["region"]: r["rate"] for r in rows if r["g"] == 0 and None not in (r["region"], r["rate"])}
    n = int(total["n"])
    if n == 0:
        return AmountProfile(0, None, None, 1.0, None, region_rates)
    mean = float(total["cents"]) / (float(amount_scale) * n)
    std = max(float(total["std"]), 1.0)
    median = exact_medians(derived, ["Amount"], {"Amount": (n, total["lo"], total["hi"])})["Amount"]
    return AmountProfile(n, median, mean, std, total["rate"], region_rates)


def account_history(
    derived: DataFrame,
    median_amount: float,
    slice_seconds: float = 3600.0,
    amount_scale: int = AMOUNT_SCALE,
) -> DataFrame:
    """Add previous_txn_count, avg_spend_rolling, merchant_txn_count, time_delta_seconds
    and txn_velocity_score, ordered per account by (Time, row_idx).

    Rows with equal time are ordered by row_idx and are never peers. Amount
    sums are exact (integer units of ``1/amount_scale``).
    """
    prior_rows = Window.unboundedPreceding
    base = derived.withColumns(
        {
            "_slice": F.floor(F.col("Time") / F.lit(float(slice_seconds))),
            "_cents": F.rint(F.col("Amount") * F.lit(float(amount_scale))).cast("decimal(28,0)"),
        }
    )
    per_merchant = base.groupBy("account_id", "_slice", "merchant_category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_cents").alias("_c"),
        F.max("Time").alias("_last"),
    )
    merchant_prior = Window.partitionBy("account_id", "merchant_category").orderBy("_slice").rowsBetween(prior_rows, -1)
    per_merchant = per_merchant.withColumn("_m_before", F.coalesce(F.sum("_n").over(merchant_prior), F.lit(0)))
    per_slice = per_merchant.groupBy("account_id", "_slice").agg(
        F.sum("_n").alias("_n"),
        F.sum("_c").alias("_c"),
        F.max("_last").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("merchant_category", "_m_before"))).alias("_m_before"),
    )
    slice_order = Window.partitionBy("account_id").orderBy("_slice")
    slice_prior = slice_order.rowsBetween(prior_rows, -1)
    per_slice = per_slice.select(
        "account_id",
        "_slice",
        "_m_before",
        F.coalesce(F.sum("_n").over(slice_prior), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_c").over(slice_prior), F.lit(0)).alias("_c_before"),
        F.lag("_last").over(slice_order).alias("_prev_slice_time"),
    )

    within = Window.partitionBy("account_id", "_slice").orderBy("Time", "row_idx")
    within_merchant = Window.partitionBy("account_id", "_slice", "merchant_category").orderBy("Time", "row_idx")
    joined = base.join(per_slice, ["account_id", "_slice"], "left")
    previous = F.col("_n_before") + F.row_number().over(within) - F.lit(1)
    cents_before = F.col("_c_before") + F.coalesce(
        F.sum("_cents").over(within.rowsBetween(prior_rows, -1)), F.lit(0)
    )
    prev_time = F.coalesce(F.lag("Time").over(within), F.col("_prev_slice_time"))
    merchant_before = F.coalesce(F.element_at(F.col("_m_before"), F.col("merchant_category")), F.lit(0))
    out = joined.withColumns(
        {
            "previous_txn_count": previous.cast("long"),
            "_cents_before": cents_before,
            "merchant_txn_count": (merchant_before + F.row_number().over(within_merchant) - F.lit(1)).cast("long"),
            "time_delta_seconds": F.coalesce(F.greatest(F.col("Time") - prev_time, F.lit(0.0)), F.lit(0.0)),
        }
    )
    gap = F.col("time_delta_seconds")
    return out.withColumns(
        {
            "avg_spend_rolling": F.when(F.col("previous_txn_count") == 0, F.lit(median_amount).cast("double")).otherwise(
                F.col("_cents_before").cast("double")
                / (F.lit(float(amount_scale)) * F.col("previous_txn_count").cast("double"))
            ),
            "txn_velocity_score": F.least(
                F.lit(3600.0) / F.when(gap == 0, F.lit(ZERO_GAP_SECONDS)).otherwise(gap), F.lit(MAX_VELOCITY)
            ),
        }
    ).drop("_slice", "_cents", "_m_before", "_n_before", "_c_before", "_prev_slice_time", "_cents_before")


def add_scores(history: DataFrame, profile: AmountProfile) -> DataFrame:
    """Region risk, amount z-score, amount-to-average ratio, aggregate risk score and label."""
    if profile.region_rates:
        rates = F.create_map(*[x for k, v in sorted(profile.region_rates.items()) for x in (F.lit(k), F.lit(float(v)))])
        region_rate = F.coalesce(F.element_at(rates, F.col("region")), F.lit(profile.fraud_rate))
    else:
        region_rate = F.lit(profile.fraud_rate)
    mean = F.lit(profile.amount_mean).cast("double")
    safe_avg = F.when(F.col("avg_spend_rolling") == 0, mean).otherwise(F.col("avg_spend_rolling"))
    scored = history.withColumns(
        {
            "region_risk_score": round_half_even(region_rate.cast("double"), 4),
            "amount_zscore": round_half_even((F.col("Amount") - mean) / F.lit(profile.amount_std), 4),
            "amount_to_avg_ratio": clip(F.try_divide(F.col("Amount"), safe_avg), 0.0, MAX_AMOUNT_RATIO),
        }
    )
    return scored.withColumns(
        {
            "risk_aggregation_score": F.lit(0.45) * F.col("amount_to_avg_ratio")
            + F.lit(0.35) * F.col("txn_velocity_score") / F.lit(10.0)
            + F.lit(0.20) * F.col("region_risk_score") * F.lit(10.0),
            "is_fraud": F.col("Class").cast("int"),
        }
    )


ENRICHED_ORDER = [f.name for f in RAW_TRANSACTION_SCHEMA.fields] + [name for name, _ in DERIVED_FIELDS]


def enrich(
    raw: DataFrame,
    slice_seconds: float = 3600.0,
    amount_scale: int = AMOUNT_SCALE,
    profile: AmountProfile | None = None,
) -> DataFrame:
    """The full enrichment: one output row per input row, in the enriched column order.

    ``profile`` may be passed in (for example computed from training rows
    only); by default it covers every input row, as the platform always did.
    """
    derived = derive_row_fields(fill_missing(raw))
    if profile is None:
        profile = amount_profile(derived, amount_scale)
    history = account_history(derived, profile.amount_median, slice_seconds, amount_scale)
    extra = [c for c in raw.columns if c not in ENRICHED_ORDER]
    return add_scores(history, profile).select(*ENRICHED_ORDER, *extra)


def top_risky(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k rows with the highest risk_aggregation_score, ties by transaction_id; rank 1..k."""
    if k < 0:
        raise ValueError("k must be non-negative")
    order = [F.col("risk_aggregation_score").desc(), F.col("transaction_id").asc()]
    top = enriched.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "Amount",
        "risk_aggregation_score",
        "is_fraud",
    )


def first_in_time_order(enriched: DataFrame, n: int = 120) -> DataFrame:
    """The first n rows by (transaction_timestamp, row_idx), with seq = 1..n.

    ``orderBy().limit()`` plans as a distributed top-n, so only n rows per
    partition move.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    order = [F.col("transaction_timestamp").asc(), F.col("row_idx").asc()]
    top = enriched.orderBy(*order).limit(n)
    return top.withColumn("seq", F.row_number().over(Window.orderBy(*order)).cast("int"))
