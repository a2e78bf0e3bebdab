"""Append-only logs: scored events, drift alerts, retrain results, training runs.

A log is a folder of Parquet files. Appends add files, one subfolder per batch,
and never rewrite existing ones; a record keeps its ``stored_at`` when it has one and is
stamped with the append time otherwise.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import session
from riskloom.sources.tables import conform


RESET_SCHEMA = "reason string, reset_at timestamp"


def scan_log(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a log with its fixed schema; a log that does not exist yet reads as empty."""
    if not session.path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return conform(spark.read.parquet(folder), schema)


def record_reset(spark: SparkSession, folder: str, reason: str) -> None:
    """Start all counters anew that respect the resets in ``folder``."""
    row = spark.range(1).select(F.lit(reason).alias("reason"), F.current_timestamp().alias("reset_at"))
    row.write.mode("append").parquet(folder)


def resets(spark: SparkSession, folder: str | None) -> list[dt.datetime]:
    """The moments of all resets in order; none without a folder."""
    if folder is None:
        return []
    return sorted(r.reset_at for r in scan_log(spark, folder, T.StructType.fromDDL(RESET_SCHEMA)).collect())


def since_reset(records: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """Records stored after the last reset; those without stored_at only where there was none."""
    return records.where(F.col("stored_at") > F.lit(moments[-1])) if moments else records


def stamp_stored_at(records: DataFrame) -> DataFrame:
    """Keep each record's stored_at, or set it to the current time when null or absent."""
    now = F.current_timestamp()
    if "stored_at" in records.columns:
        return records.withColumn("stored_at", F.coalesce(F.col("stored_at"), now))
    return records.withColumn("stored_at", now)


def append_to_log(records: DataFrame, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Append ``records`` to the log at ``folder`` and return exactly the appended rows.

    Each batch is written once, to a subfolder of its own, and read back from
    there, so the rows returned carry the stamp that the log has.
    """
    stamped = stamp_stored_at(records)
    if schema is not None:
        stamped = conform(stamped, schema)
    path = os.path.join(folder, f"batch=b{uuid.uuid4().hex}")
    stamped.write.parquet(path)
    return records.sparkSession.read.schema(stamped.schema).parquet(path)


def _map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct that also works when some columns are maps.

    Maps are compared as their key-sorted entry lists.
    """
    maps = _map_columns(df)
    if not maps:
        return df.distinct()
    as_entries = df.withColumns({m: F.array_sort(F.map_entries(m)) for m in maps})
    return as_entries.distinct().withColumns({m: F.map_from_entries(m) for m in maps})
