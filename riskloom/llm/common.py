"""What the text operators share: their input columns, stored results and shared files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import checkpoint_root

#: Bytes of text that one step of a Python task holds at once.
CHUNK_BYTES = 8 << 20
#: Up to so many repeated text hashes (16 bytes each) are sent to every executor.
BROADCAST_HASHES = 1_000_000


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **more: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row; a null text counts as empty.

    Other columns are left out, so their names never clash with results.
    ``more`` maps further output names to columns of ``docs``.
    """
    return docs.select(
        docs[id_col].alias("doc_id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
        *[docs[c].alias(name) for name, c in more.items()],
    )


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """What tells rows apart by id and text. It is never null and sorts by id, rows without one last."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return F.struct(docs[id_col].isNull().alias("no_id"), docs[id_col].alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost. The files stay in the checkpoint folder, as checkpoints do.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of one small file, such as a tokenizer's, from any file system."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        mean = batch.column(batch.schema.get_field_index(column)).nbytes / batch.num_rows
        rows = max(1, int(size / max(mean, 1.0)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
