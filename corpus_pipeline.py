"""From raw documents to packed training sequences, in stages that are each written and read again.

Every stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import row_key, stored
from riskloom.llm.exact_duplicates import exact_duplicates
from riskloom.llm.packing import packed_sequences
from riskloom.llm.quality import quality_filter
from riskloom.llm.queries import tokenizer_file
from riskloom.llm.secrets import mask_secrets
from riskloom.llm.simhash import near_duplicates
from riskloom.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_filter(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal documents, that with the smallest id.

    Rows delivered more than once, with the same id and text, count once.
    """
    keyed = docs.withColumn("_key", row_key(docs))
    dropped = exact_duplicates(keyed, keep="smallest", id_col="_key").where("not kept").select(F.col("doc_id").alias("_key"))
    return keyed.dropDuplicates(["_key"]).join(dropped, "_key", "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates, that with the smallest id."""
    keyed = docs.withColumn("_key", row_key(docs))
    near = near_duplicates(keyed, words_per_shingle=3, max_distance=2, id_col="_key")
    dropped = near.where("doc_id <> component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(dropped, "_key", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask live secrets in the texts."""
    return mask_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"), 2048)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is stored before the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
