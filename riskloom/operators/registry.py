"""The model registry: an append-only table of promotions.

Each row made a model active from ``registered_at``. The active model at any
time is the row with the greatest ``registered_at`` at or before it, ties
going to the greatest ``active_model_path`` (paths are unique, versions are
not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


class NoActiveModelError(RuntimeError):
    """The registry has no promotion yet."""


def _promotion_order() -> list:
    return [F.col("registered_at").asc(), F.col("active_model_path").asc()]


def latest_promotion(registry: DataFrame) -> DataFrame:
    """The active registry row (zero rows for an empty registry) as a one-row DataFrame.

    ``max_by`` is a mergeable aggregate, so this is one partial aggregation
    whatever the size of the table.
    """
    cols = registry.columns
    best = F.max_by(F.struct(*cols), F.struct("registered_at", "active_model_path")).alias("r")
    return (
        registry.where(F.col("registered_at").isNotNull())
        .agg(best, F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select("r.*")
    )


def require_active(registry: DataFrame):
    """The active registry row as a Row; an error when the registry is empty."""
    row = latest_promotion(registry).first()
    if row is None:
        raise NoActiveModelError("no model has been registered yet")
    return row


def active_intervals(registry: DataFrame) -> DataFrame:
    """One row per promotion with the span it was active: [start, end).

    ``end`` is the next promotion's time (null for the current one). Of two
    promotions at the same instant the smaller path gets an empty span. The
    registry holds one row per promotion, so this ordered window is small.
    """
    order = Window.orderBy(*_promotion_order())
    return registry.where(F.col("registered_at").isNotNull()).select(
        "*",
        F.col("registered_at").alias("start"),
        F.lead("registered_at").over(order).alias("end"),
    )


def _utc_day_number(c):
    return F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("long")


def lookup_active(
    events: DataFrame,
    time_col: str,
    intervals: DataFrame,
    columns: dict[str, str],
    strict: bool = False,
) -> DataFrame:
    """Attach the promotion active at ``time_col`` to every event (left join).

    ``columns`` maps registry columns to the names they get on the events.
    With ``strict`` the promotion must be strictly before the event time.
    Each event matches at most one interval. Intervals are spread over the UTC
    days they cover, so the join is an equi-join on the day plus a range check.
    """
    t = F.col(time_col)
    picked = intervals.select("start", "end", *[F.col(c).alias(out) for c, out in columns.items()])
    if strict:
        cond = (t > F.col("start")) & (F.col("end").isNull() | (t <= F.col("end")))
    else:
        cond = (t >= F.col("start")) & (F.col("end").isNull() | (t < F.col("end")))
    last_event = events.agg(F.max(time_col)).first()[0]
    open_end = F.lit(last_event).cast("timestamp") if last_event is not None else F.col("start")
    spread = picked.withColumn(
        "_day", F.explode(F.sequence(_utc_day_number(F.col("start")), _utc_day_number(F.coalesce(F.col("end"), open_end))))
    )
    ev = events.withColumn("_day", _utc_day_number(t))
    joined = ev.join(spread, (ev["_day"] == spread["_day"]) & cond, "left")
    return joined.drop(ev["_day"]).drop(spread["_day"]).drop("start", "end")
