"""Exact order statistics without gathering a column in one place.

``percentile``/``median`` in Spark are exact but merge every partition's
value counts in one task. Here each pass groups the values that can still
hold a wanted rank into at most ``buckets`` value ranges, collects only that
histogram (a few thousand rows), and narrows every range to the bucket that
holds its rank. A pass is a full parallel scan with map-side partial
aggregation; a handful of passes pins each rank to one value exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_HISTOGRAM_ROWS = 16384


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def dlit(x: float) -> str:
    """A double as an exact SQL literal (shortest round-trip decimal, D suffix)."""
    return f"{float(x)!r}D"


@dataclass
class _Probe:
    key: str
    rank: int  # zero-based rank among the key's values
    lo: float
    hi: float
    below: int  # values of the key strictly before the range [lo, hi]
    value: float | None = None


def column_summaries(df: DataFrame, columns: list[str]) -> dict[str, tuple[int, float, float]]:
    """Count, min and max of the non-null, non-NaN values of each column."""
    exprs = []
    for i, c in enumerate(columns):
        x = f"CAST({quote(c)} AS DOUBLE)"
        v = f"CASE WHEN NOT isnan({x}) THEN {x} END"
        exprs += [f"count({v}) AS n_{i}", f"min({v}) AS lo_{i}", f"max({v}) AS hi_{i}"]
    row = df.selectExpr(*exprs).first()
    return {c: (int(row[f"n_{i}"]), row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(columns)}


def exact_order_statistics(
    df: DataFrame,
    wanted: dict[str, list[int]],
    summaries: dict[str, tuple[int, float, float]] | None = None,
    buckets: int = 512,
) -> dict[tuple[str, int], float]:
    """Exact values at zero-based ranks of the non-null, non-NaN values.

    ``wanted`` maps a column name to the ranks wanted in ascending order.
    Returns ``{(column, rank): value}``.
    """
    columns = list(wanted)
    if summaries is None:
        summaries = column_summaries(df, columns)
    probes: list[_Probe] = []
    for c in columns:
        n, lo, hi = summaries[c]
        for r in wanted[c]:
            if not 0 <= r < n:
                raise ValueError(f"rank {r} out of range for {c} with {n} values")
            probes.append(_Probe(c, r, lo, hi, 0, lo if lo == hi else None))
    while True:
        open_probes = [p for p in probes if p.value is None]
        if not open_probes:
            break
        ranges = sorted({(p.key, p.lo, p.hi) for p in open_probes})
        # Few open ranges share MAX_HISTOGRAM_ROWS buckets (finer histograms,
        # fewer passes); many open ranges get ``buckets`` each.
        width = max(buckets, MAX_HISTOGRAM_ROWS // len(ranges))
        # Each row tests only its own columns' open ranges (usually one or two).
        # The expression is written as SQL text: one JVM call however many ranges.
        entries = []
        for i, (k, lo, hi) in enumerate(ranges):
            v = f"CAST({quote(k)} AS DOUBLE)"
            entries.append(
                f"CASE WHEN {v} IS NOT NULL AND NOT isnan({v}) AND {v} >= {dlit(lo)} AND {v} <= {dlit(hi)} "
                f"THEN named_struct('r', {i}, 'b', least(floor(({v} - {dlit(lo)}) / {dlit(hi - lo)} * {dlit(width)}), {width - 1}), 'v', {v}) END"
            )
        hist = (
            df.selectExpr(f"explode(array_compact(array({', '.join(entries)}))) AS t")
            .groupBy(F.col("t.r").alias("r"), F.col("t.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("t.v").alias("lo"), F.max("t.v").alias("hi"))
            .collect()
        )
        by_range: dict[int, list] = {}
        for row in hist:
            by_range.setdefault(row["r"], []).append(row)
        for i, (k, lo, hi) in enumerate(ranges):
            rows = sorted(by_range.get(i, []), key=lambda r: r["b"])
            for p in open_probes:
                if (p.key, p.lo, p.hi) != (k, lo, hi):
                    continue
                seen = p.below
                for row in rows:
                    if p.rank < seen + row["n"]:
                        p.below, p.lo, p.hi = seen, row["lo"], row["hi"]
                        if row["lo"] == row["hi"]:
                            p.value = row["lo"]
                        break
                    seen += row["n"]
    return {(p.key, p.rank): p.value for p in probes}


def exact_medians(
    df: DataFrame,
    columns: list[str],
    summaries: dict[str, tuple[int, float, float]] | None = None,
) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count)."""
    if summaries is None:
        summaries = column_summaries(df, columns)
    wanted = {}
    for c in columns:
        n = summaries[c][0]
        if n > 0:
            wanted[c] = sorted({(n - 1) // 2, n // 2})
    values = exact_order_statistics(df, wanted, summaries) if wanted else {}
    out: dict[str, float | None] = {}
    for c in columns:
        n = summaries[c][0]
        if n == 0:
            out[c] = None
        else:
            a, b = values[(c, (n - 1) // 2)], values[(c, n // 2)]
            out[c] = a if a == b else (a + b) / 2.0
    return out
