"""Running totals of processed events, high-risk events and drift alerts.

Both logs are read as streams; each row becomes a row of increments and one
checkpointed aggregate keeps the totals, so a restart continues from them. Totals are
kept for each epoch between two resets of the counters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTALS_SCHEMA = "epoch bigint, processed_events bigint, high_risk_events bigint, drift_alerts bigint"


def increments(scored: DataFrame, alerts: DataFrame, resets: list[dt.datetime]) -> DataFrame:
    """Each log row as an increment of its epoch, the number of resets up to its stored_at."""
    epoch = F.lit(0).cast("long")
    for moment in resets:
        epoch = epoch + F.coalesce(F.col("stored_at") > F.lit(moment), F.lit(False)).cast("long")
    epoch = epoch.alias("epoch")
    scored_inc = scored.select(
        epoch,
        F.lit(1).cast("long").alias("e"),
        F.when(F.col("risk_level") == "HIGH", F.lit(1)).otherwise(F.lit(0)).cast("long").alias("h"),
        F.lit(0).cast("long").alias("a"),
    )
    alert_inc = alerts.select(
        epoch, F.lit(0).cast("long").alias("e"), F.lit(0).cast("long").alias("h"), F.lit(1).cast("long").alias("a")
    )
    return scored_inc.unionByName(alert_inc)


def totals(inc: DataFrame) -> DataFrame:
    return inc.groupBy("epoch").agg(
        F.sum("e").alias("processed_events"),
        F.sum("h").alias("high_risk_events"),
        F.sum("a").alias("drift_alerts"),
    )
