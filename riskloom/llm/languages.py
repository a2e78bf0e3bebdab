"""Languages of texts: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import chunks, texts

#: Hash values of n-grams, and the longest n-gram.
GRAM_BITS = 16
LONGEST = 3
#: A model learns from about so many texts of each language at most, chosen by a hash of their id and text.
TEXTS_PER_LANGUAGE = 20_000
#: Every n-gram counts as seen so often in each language beforehand.
PRIOR = 0.5
#: Characters hashed at once; longer texts are taken in steps.
STEP = 1 << 20
#: Bytes of text scored at once; each takes about sixty times that in memory.
BATCH_BYTES = 1 << 20
#: For texts without a letter.
UNDETERMINED = "und"

FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    """Each code point that is a letter as itself, any other as a blank."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def grams(text: str) -> np.ndarray:
    """Hashes of all runs of one to ``LONGEST`` characters of a text in lower case; what parts words is one blank."""
    found, blank = [], np.array([32], np.uint32)
    for start in range(0, len(text), STEP):
        codes = _letters()[np.frombuffer(text[start : start + STEP].lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate((blank, codes, blank))
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        if len(codes) < 3:
            continue
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(LONGEST):
            mixed = (mixed[: len(codes) - n] ^ codes[n:]) * FACTORS[n % len(FACTORS)]
            mixed ^= mixed >> np.uint32(15)
            found.append((mixed * FACTORS[0]) >> np.uint32(32 - GRAM_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in this task's texts of each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            own = counts.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
            own += np.bincount(grams(text.as_py()), minlength=len(own))
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], ["lang", "gram", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each n-gram and a column for each language; ``shares`` are the languages' log shares of texts."""

    languages: tuple[str, ...]
    weights: np.ndarray
    shares: np.ndarray

    def probabilities(self, many: list[np.ndarray]) -> np.ndarray:
        """A row for each text, given by its n-grams (one at least): how likely it is in each language."""
        starts = np.cumsum([0, *map(len, many[:-1])])
        sums = self.shares + np.add.reduceat(self.weights[np.concatenate(many)], starts, axis=0, dtype=np.float64)
        likely = np.exp(sums - sums.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn the languages that ``lang_col`` names. Rows without a language or text are left out.

    The driver gets one count for each language and n-gram hash, however many texts there are.
    """
    known = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull())
    sizes = known.groupBy(known[lang_col].cast("string").alias("lang")).agg(F.count(F.lit(1)).alias("n"))
    sizes = sorted((r.lang, r.n) for r in sizes.collect())
    if not sizes:
        return LanguageModel((), np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros(0))
    share = docs.sparkSession.createDataFrame([(lang, texts_per_language / n) for lang, n in sizes], "lang string, share double")
    chosen = texts(known, id_col, text_col, lang=lang_col).withColumn("lang", F.col("lang").cast("string")).join(F.broadcast(share), "lang")
    chosen = chosen.where("pmod(xxhash64(doc_id, text), 1000000) < 1000000 * share").select("text", "lang")
    counted = chosen.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(lang for lang, _ in sizes)
    counts = np.full((1 << GRAM_BITS, len(languages)), PRIOR)
    column = counted.column("lang").to_pandas().map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    counts[counted.column("gram").to_numpy(), column] += counted.column("n").to_numpy()
    total = np.array([n for _, n in sizes], np.float64)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(total / total.sum()))


def text_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang, the likeliest language of its whole text, and score, its probability.

    Null texts, texts without a letter, and all texts under a model of no language
    are ``UNDETERMINED`` with score 0. Of equally likely languages the first by name counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(batches, size=BATCH_BYTES):
            langs, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            found = [(i, own) for i, text in enumerate(batch.column("text")) if model.languages and len(own := grams(text.as_py()))]
            if found:
                likely = model.probabilities([own for _, own in found])
                scores[[i for i, _ in found]] = likely.max(axis=1)
                for (i, _), best in zip(found, likely.argmax(axis=1)):
                    langs[i] = model.languages[best]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs), pa.array(scores)], ["doc_id", "lang", "score"])

    return texts(docs, id_col, text_col).mapInArrow(guess, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang string, score double")
