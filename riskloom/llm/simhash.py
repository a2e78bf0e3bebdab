"""Near duplicates by SimHash: fingerprints of word shingles that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored, texts
from riskloom.llm.components import connected_components

BITS = 64
#: A block's fingerprints are compared in pairs up to so many, and by their neighbours beyond.
PAIRED_BLOCK = 64


def fingerprint(text: str, words_per_shingle: int, seed: int = 42) -> int:
    """A bit is 1 when it is set in over half of the shingles' XXH64 hashes; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    total = np.zeros(BITS, np.int64)
    count = len(words) - size + 1
    for start in range(0, count, 1 << 16):
        shingles = zip(*(words[start + k : min(start + (1 << 16), count) + k] for k in range(size)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles), "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints.view(np.int64), pa.int64())], ["doc_id", "print"]
        )


def block_masks(max_distance: int) -> list[int]:
    """Masks of the bits that form a block key.

    The bits are cut into ``max_distance + 2`` parts. Fingerprints within that
    distance agree in two parts at least, so each pair of parts is a key.
    """
    edges = [BITS * i // (max_distance + 2) for i in range(max_distance + 3)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in ``print`` within ``max_distance`` bits.

    Fingerprints that share a block are paired and their distance is checked. A
    block with many fingerprints isn't paired: there each one goes to all values
    within half the distance. Two that meet at a value are close enough, and any
    two within an even distance meet, so all are linked to the smallest there.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for i, m in enumerate(block_masks(max_distance))])
    blocks = prints.select("print", F.explode(keys).alias("key")).select("key.part", "key.bits", "print")
    sizes = blocks.groupBy("part", "bits").count().where("count > 1")
    blocks = stored(blocks.join(sizes, ["part", "bits"]))

    small = blocks.where(F.col("count") <= PAIRED_BLOCK)
    a, b = small.alias("a"), small.alias("b")
    pairs = a.join(b, ["part", "bits"]).where("a.print < b.print").where(
        F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_distance
    ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))

    flips = [sum(1 << i for i in c) for n in range(max_distance // 2 + 1) for c in combinations(range(BITS), n)]
    near = blocks.where(F.col("count") > PAIRED_BLOCK).select("print").distinct().select(
        "print", F.explode(F.array(*[F.lit(_signed(f)) for f in flips])).alias("flip")
    ).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    first = near.groupBy("value").agg(F.min("print").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = near.join(first, "value").where("a < print").select("a", F.col("print").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over links, the row's own
    included. Copies share a fingerprint and never become pairs. Texts without
    words, null ones included, have fingerprint zero and link like any other.
    """
    prints = stored(
        texts(docs, id_col, text_col).mapInArrow(
            lambda batches: _fingerprints(batches, words_per_shingle),
            f"doc_id {docs.schema[id_col].dataType.simpleString()}, print long",
        )
    )
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(close_links(classes.select("print"), max_distance))
    named = classes.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest, "component").select("print", "component_id")
    return prints.join(ids, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
