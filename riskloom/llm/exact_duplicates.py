"""Exact duplicates: rows whose texts are equal but for the case of A-Z."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import BROADCAST_HASHES, lower_ascii, stored, texts


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents are grouped by a 128-bit hash of the normalised text. Only texts
    whose hash repeats are compared byte by byte, in an aggregation keyed by hash
    and text: each task first combines its own copies, so a group of any size
    sends one row per task. Documents with a repeated hash but different bytes
    fall into different groups.

    ``keep`` says which id of a group stays, "smallest" or "largest". Null texts
    equal empty ones. Rows that repeat an id with the same text share its fate. A
    row without an id stays only where no row of its group has an id.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    normal = texts(docs, id_col, text_col).select("doc_id", lower_ascii(F.col("text")).alias("text"))
    hashed = normal.select(
        "doc_id", F.unhex(F.md5("text")).alias("hash"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    repeated = stored(hashed.groupBy("hash").count().where("count > 1").select("hash"))
    small = repeated.count() <= BROADCAST_HASHES
    groups = (
        normal.withColumn("hash", F.unhex(F.md5("text")))
        .join(F.broadcast(repeated) if small else repeated, "hash", "left_semi")
        .groupBy("hash", "text")
        .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(
            F.col("hash").alias("of_hash"), F.unhex(F.sha2("text", 256)).alias("of_digest"), "keep_id", "group_size"
        )
    )
    same = (hashed["hash"] == groups["of_hash"]) & (hashed["digest"] == groups["of_digest"])
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return hashed.join(groups, same, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
