"""Global positions in an ordered table without a one-partition window.

``row_number()`` over a window with no partition key moves every row into a
single task. Instead rows are cut into ordered buckets (for example hours of
a timestamp), numbered within their bucket by a window partitioned on the
bucket, and shifted by the number of rows in all earlier buckets. The bucket
counts form a small table (one row per bucket) whose running sum is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def time_bucket(ts: Column | str, seconds: float = 3600.0) -> Column:
    """Bucket number of an instant: whole multiples of ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(float(seconds) * _MICROS_PER_SECOND))


def with_ordinal(
    df: DataFrame,
    bucket: Column,
    order: list[Column],
    name: str = "ordinal",
    partition_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the order (bucket, *order).

    ``bucket`` must not decrease along ``order`` (a null bucket sorts first),
    so the position is the row's rank in ``order`` itself. With
    ``partition_cols`` the positions restart in every partition group.
    """
    parts = partition_cols or []
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    prior = (
        Window.partitionBy(*parts)
        .orderBy(F.col("_bucket").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *[F.col(p).alias(f"_o_{p}") for p in parts],
        F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_bucket_rows").over(prior), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    numbered = tagged.withColumn("_rank", F.row_number().over(within))
    cond = numbered["_bucket"].eqNullSafe(offsets["_o_bucket"])
    for p in parts:
        cond = cond & numbered[p].eqNullSafe(offsets[f"_o_{p}"])
    return (
        numbered.join(offsets, cond, "left")
        .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_offset", "_o_bucket", *[f"_o_{p}" for p in parts])
    )


def with_totals_before(
    df: DataFrame, bucket: Column, order: Column, totals: dict[str, str], partition_cols: list[str]
) -> DataFrame:
    """Add sums over all rows ahead of each row in ``order``: ``totals`` maps a new name to the column summed.

    As in ``with_ordinal``, sums within a bucket are shifted by those of all earlier
    buckets, which are one row each; ``bucket`` must not decrease along ``order``.
    """
    tagged = df.withColumn("_bucket", bucket)
    keys = [*partition_cols, "_bucket"]
    ahead = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(*keys).agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()])
        .select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                *[F.coalesce(F.sum(f"_sum_{n}").over(ahead), F.lit(0)).alias(f"_offset_{n}") for n in totals])
    )
    summed = tagged.withColumns({n: F.coalesce(F.sum(c).over(within), F.lit(0)) for n, c in totals.items()})
    same = F.lit(True)
    for k in keys:
        same = same & summed[k].eqNullSafe(offsets[f"_o_{k}"])
    return summed.join(offsets, same).withColumns(
        {n: F.col(n) + F.col(f"_offset_{n}") for n in totals}
    ).drop("_bucket", *[f"_o_{k}" for k in keys], *[f"_offset_{n}" for n in totals])
