"""Toxic passages: runs of words that are typical of texts labelled toxic."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import texts

PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
WORD = re.compile(r"[^\W\d_]+")
#: Weight of the prior: a word starts as if seen in so many texts with the usual toxic share.
PRIOR_TEXTS = 1.0
#: Standard deviations taken off a word's log-odds, so that rare words count little.
CAUTION = 2.0
#: Taken off every word's score, at most this far below zero: a passage ends where typical words do.
DRIFT = 1.0
#: Most labelled texts that a model is fitted on.
SAMPLE_TEXTS = 30_000


def words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def passages(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), in one pass.

    Each is a run whose sum no longer or shorter run around it exceeds. Candidates
    keep the sums before and after them; a new one joins those it improves.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sums before and after, nearest with a smaller sum before
    total = 0.0
    for i, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        start, end, left, right = i, i + 1, before, total
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
        found.append((start, end, left, right, j))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def toxic_passages(text: str, weight: Callable[[str, float], float]) -> list[dict]:
    """The maximal passages of a text with their places in it."""
    own = [weight(w, -DRIFT) for w in words(text)]
    if not own or max(own) <= 0:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    return [{"start": spans[a][0], "end": spans[b - 1][1], "score": score} for a, b, score in passages(own)]


def top_passage(text: str, weights: dict[str, float]) -> float:
    """The score of the best passage, 0 where no word scores above zero."""
    own = [weights.get(w, -DRIFT) for w in words(text)]
    return max((p[2] for p in passages(own)), default=0.0) if any(w > 0 for w in own) else 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, and how high the best passages of clean and toxic texts reach.

    The best of many passages follows an extreme-value law with an exponential
    tail: above ``level``, which a share ``beyond`` of clean texts exceeds, the
    share falls by e every ``scale``. ``toxic_tops`` are toxic texts' best passages.
    """

    weights: dict[str, float]
    level: float
    beyond: float
    scale: float
    toxic_share: float
    toxic_tops: tuple[float, ...]

    def probability(self, top: float) -> float:
        """How likely a text with this best passage is toxic: rises with ``top``, from 0 to 1."""
        if top <= 0:
            return 0.0
        clean_above = self.beyond * math.exp(-max(0.0, top - self.level) / self.scale)
        toxic_below = (np.searchsorted(self.toxic_tops, top, "right") + 0.5) / (len(self.toxic_tops) + 1)
        toxic, clean = self.toxic_share * toxic_below, (1 - self.toxic_share) * clean_above
        return float(toxic / (toxic + clean))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs, and in how many toxic ones."""
    counted, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label")):
            own = set(words(text.as_py()))
            counted.update(own)
            if label.as_py():
                toxic.update(own)
    both = [list(counted), list(counted.values()), [toxic[w] for w in counted]]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(both, (pa.string(), pa.int64(), pa.int64()))], ["word", "n", "toxic"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on up to ``SAMPLE_TEXTS`` labelled texts, chosen by a hash of their id.

    Two thirds teach the word scores: log-odds under a Dirichlet prior, lowered by
    their uncertainty; the bound on texts bounds the words. The rest, unseen by them, set how scores are read. Null
    labels and labels without a text are left out. Without both labels nothing scores.
    """
    chosen = (
        labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label"))
        .where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_TEXTS)
    )
    rows = texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
    held = F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(3)) == 2
    learning = rows.where(~held)
    seen = {r.label != 0: r["count"] for r in learning.groupBy((F.col("label") != 0).alias("label")).count().collect()}
    share = (seen.get(True, 0) + 0.5) / (sum(seen.values()) + 1)
    prior = f"{PRIOR_TEXTS} * {share}", f"{PRIOR_TEXTS} * {1 - share}"
    scored = (
        learning.select("text", "label").mapInArrow(_count_words, "word string, n long, toxic long")
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .selectExpr("word", f"cast(toxic + {prior[0]} as double) as a", f"cast(n - toxic + {prior[1]} as double) as b")
        .selectExpr("word", f"ln(a / b) - {math.log(share / (1 - share))} - {CAUTION} * sqrt(1 / a + 1 / b) as score")
        .where("score > 0")
    )
    weights = {r.word: r.score - DRIFT for r in scored.collect()} if len(seen) == 2 else {}

    def tops(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [top_passage(t.as_py(), weights) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(best, pa.float64())], ["label", "top"])

    found = rows.where(held).select("text", "label").mapInArrow(tops, "label int, top double").collect()
    clean = np.sort([r.top for r in found if not r.label])
    level = float(np.quantile(clean, 0.95)) if len(clean) else 0.0
    over = clean[clean > level] - level
    return ToxicityModel(
        weights, level, (len(over) + 0.5) / (len(clean) + 1), float((over.sum() + 0.25) / (len(over) + 1)), share,
        tuple(sorted(r.top for r in found if r.label)),
    )


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, and all ``passages``.

    A passage has its ``start`` and ``end`` in the text, in code points, and its own
    ``score``; the best one decides the document's. Texts without a toxic word,
    empty and null ones included, score 0 and have none. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        get = model.weights.get
        for batch in batches:
            tops, listed = [], []
            for text in batch.column("text"):
                found = toxic_passages(text.as_py(), get)
                tops.append(max((p["score"] for p in found), default=0.0))
                listed.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([model.probability(t) for t in tops], pa.float64()), pa.array(listed, PASSAGES)],
                ["doc_id", "score", "passages"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return texts(docs, id_col, text_col).mapInArrow(
        score, f"doc_id {kind}, score double, passages array<struct<start:bigint,end:bigint,score:double>>"
    )
