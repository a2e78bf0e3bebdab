"""Scalar column expressions.

Everything here is a composition of Spark built-ins, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability cut-offs of the three risk levels.
HIGH_RISK_CUTOFF = 0.8
MEDIUM_RISK_CUTOFF = 0.45


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the binary value.

    ``rint(x * 10^d) / 10^d`` matches NumPy and DuckDB's ``round_even``;
    Spark's ``round`` rounds ties up and ``bround`` works on the decimal
    expansion, and both disagree with them on some inputs.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lower: float | None, upper: float | None) -> Column:
    """Clip to ``[lower, upper]``, keeping nulls null (``least``/``greatest`` skip nulls)."""
    x = _col(c)
    out = x
    if lower is not None:
        out = F.greatest(out, F.lit(float(lower)))
    if upper is not None:
        out = F.least(out, F.lit(float(upper)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def risk_level(p: Column | str) -> Column:
    """HIGH at p >= 0.8, MEDIUM at p >= 0.45, else LOW, from the unrounded p."""
    x = _col(p)
    return (
        F.when(x >= F.lit(HIGH_RISK_CUTOFF), F.lit("HIGH"))
        .when(x >= F.lit(MEDIUM_RISK_CUTOFF), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int")
    )
