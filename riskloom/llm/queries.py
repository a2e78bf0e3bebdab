"""The text operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.exact_duplicates import exact_duplicates
from riskloom.llm.languages import fit_languages, text_languages
from riskloom.llm.main_text import main_texts
from riskloom.llm.packing import packed_sequences
from riskloom.llm.quality import quality_report
from riskloom.llm.repeats import repeated_passages
from riskloom.llm.secrets import secret_spans
from riskloom.llm.sentence_pieces import sentence_pieces
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.token_counts import token_counts
from riskloom.llm.toxicity import fit_toxicity, toxicity_scores
from riskloom.sources.tables import read_table

#: A text counts as toxic from this score on.
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents; the one with the largest id stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality_report(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token counts of every document, to budget a training run."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def held_out() -> F.Column:
    """A third of the documents, by their id, that toxicity models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, by a model of the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets lie in every document, as kind:start:end, and which are live."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.kind <> 'mixed')"
    return secret_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *[f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint) as n_{k}" for k in ("assign", "access", "hex")],
        f"sha2({listed.format(base)}, 256) as base_sha256",
        f"{listed.format('spans')} as spans",
        "cast(size(filter(spans, s -> s.live)) as bigint) as n_live",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints of three-word shingles link within two bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_per_shingle=3, max_distance=2)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, data_dir, "pages"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where all documents go in sequences of 2048 tokens, with a digest of each piece's ids."""
    packed = packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to, as digests."""
    return sentence_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes that start earlier in the corpus."""
    return repeated_passages(read_table(spark, data_dir, "documents")).drop("removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = text_languages(docs, fit_languages(docs.where(~F.coalesce(unseen, F.lit(False)))))
    return found.select("doc_id", unseen.alias("held_out"), F.col("lang").alias("lang_pred"), "score")
