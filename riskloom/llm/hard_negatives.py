"""Hard negatives: for an anchor vector and one like it, close vectors that bear another label."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored

#: A component x counts as floor(SCALE * x), so that scores are whole numbers.
SCALE = 256
#: Bytes of anchor vectors that are sent to every task at once; more anchors are taken in several rounds.
ANCHOR_BYTES = 16 << 20
#: Rows that are compared with the anchors of a round at once, and those in one bucket.
TASK_ROWS = 4096
BUCKET_ROWS = 4096
#: Vectors of one bucket are at least this share of its longest.
LENGTH_SHARE = 0.9
#: Coordinates of an anchor whose feasible ranges are looked up.
FOCUS = 3


class Bucket:
    """Vectors of similar length, with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths[0]
        self.directions = (vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
        self.order = np.argsort(self.directions, axis=1)
        self.lists = np.take_along_axis(self.directions, self.order, axis=1)

    def candidates(self, direction: np.ndarray, length: float, focus: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows that may score ``least`` or more with an anchor; all that do are among them.

        Their angle to the anchor is at most ``widest``. So in each coordinate the
        angle of a row's direction to the axis is within ``widest`` of the anchor's.
        """
        if least <= 0:
            return slice(None)
        reach = length * self.longest
        if least > reach * (1 + 1e-9):
            return np.zeros(0, np.int64)
        widest = np.arccos(min(1.0, least / reach)) + 1e-6
        axis = np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(np.pi, axis + widest)) - 1e-9
        high = np.cos(np.maximum(0, axis - widest)) + 1e-9
        spans = [np.searchsorted(self.lists[f], (a, b)) for f, a, b in zip(focus, low, high)]
        first = min(range(len(spans)), key=lambda k: spans[k][1] - spans[k][0])
        start, end = spans[first]
        if 2 * (end - start) > len(self.ids):  # reading the bucket in order is quicker than picking most of it
            return slice(None)
        rows = self.order[focus[first], start:end]
        for k, f in enumerate(focus):
            if k != first:
                own = self.directions[f, rows]
                rows = rows[(low[k] <= own) & (own <= high[k])]
        return rows


def length_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets from the longest vectors to the shortest."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1, dtype=np.float64))
    order = np.argsort(-lengths, kind="stable")
    ids, labels, vectors, lengths = ids[order], labels[order], vectors[order], lengths[order]
    out, start = [], 0
    while start < len(ids):
        end = min(start + BUCKET_ROWS, int(np.searchsorted(-lengths, -LENGTH_SHARE * lengths[start], "right")))
        out.append(Bucket(ids[start:end], labels[start:end], vectors[start:end], lengths[start:end]))
        start = end
    return out


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List rows as a matrix; short ones end in zeros. Doubles multiply fast and exactly while scores stay below 2^53."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    exact = np.float64 if len(values) == 0 or np.abs(values.astype(np.float64)).max() ** 2 * width < 2**53 else np.int64
    out = np.zeros((len(sizes), width), exact)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _best(ids: np.ndarray, scores: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``many`` highest scores, equal ones by smaller id."""
    if len(ids) > 4 * many:
        near = scores >= np.partition(scores, len(scores) - many)[len(scores) - many]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:many]
    return ids[order], scores[order]


class Anchors:
    """A round's anchors, ready to be compared with buckets."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        self.vectors, self.width = _matrix(table.column("vector"), width), width

    def compare(self, rows: Iterable[pa.RecordBatch], search) -> Iterator[tuple]:
        """What ``search`` finds for each anchor among a task's rows, some thousands of them at a time."""
        held, size = [], 0
        for batch in rows:
            held.append(batch)
            size += batch.num_rows
            if size >= TASK_ROWS:
                yield from self._search(pa.Table.from_batches(held), search)
                held, size = [], 0
        if size:
            yield from self._search(pa.Table.from_batches(held), search)

    def _search(self, table: pa.Table, search) -> Iterator[tuple]:
        buckets = length_buckets(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("vector"), self.width))
        lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1, dtype=np.float64))
        directions = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]

        def scored(i: int, bucket: Bucket, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            near = bucket.candidates(directions[i], lengths[i], focus[i], least)
            return bucket.ids[near], bucket.labels[near], (bucket.vectors[near] @ self.vectors[i]).astype(np.int64)

        for i in range(len(self.ids)):
            yield from search(i, buckets, scored)


def _batches(found: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of ids and scores, put together in batches."""
    held = []
    for row in found:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held)], names)


def quantised(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """vec_id, label and vector (whole numbers) of the rows that take part, one for each id, dealt out in equal parts."""
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return (
        vectors.select(
            vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].cast("long").alias("label"), vectors[vector_col].alias("vector")
        )
        .where(f"vec_id is not null and label is not null and vector is not null and {finite}")
        .withColumn("vector", F.expr(f"transform(vector, x -> floor({SCALE} * cast(x as double)))"))
        .repartition(1 + vectors.count() // TASK_ROWS, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    )


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the inner product with the anchor; higher ones come first, equal ones
    by smaller id. An anchor is a row whose ``vec_id`` fulfils ``anchors``, its positives are the
    ``positives`` best rows of its label. For each, the ``negatives`` best rows of other
    labels count whose score is within ``band``, in percent of the positive's.

    Rows with a null id, label, vector or component, or one that isn't finite, take
    no part. Of several rows with one id the least label and vector counts. Short
    vectors are filled up with zeros. Anchors without positives, and positives
    without negatives, give no row.

    Anchors are sent to all rows, a bounded number each round. Every task keeps its
    rows in buckets by length and looks up which can reach the score that an anchor
    still asks for, before it computes any.
    """
    spark = vectors.sparkSession
    own = stored(quantised(vectors, id_col, label_col, vector_col))
    width = own.agg(F.max(F.size("vector"))).first()[0] or 0
    asked = own.where(anchors)
    rounds = 1 + asked.count() * 8 * width // ANCHOR_BYTES
    found = [
        _round(spark, own, asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == k), width, positives, negatives, band)
        for k in range(rounds)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _round(
    spark, rows: DataFrame, asked: DataFrame, width: int, positives: int, negatives: int, band: tuple[int, int]
) -> DataFrame:
    """Hard negatives of anchors that fit into memory."""
    anchors = Anchors(asked.select("vec_id", "label", "vector").toArrow(), width)
    shared = spark.sparkContext.broadcast(anchors)

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value

        def search(i, buckets, scored):
            ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for bucket in buckets:
                near, labels, new = scored(i, bucket, scores[-1] if len(scores) == positives else 0)
                same = (labels == own.labels[i]) & (near != own.ids[i])
                ids, scores = _best(np.append(ids, near[same]), np.append(scores, new[same]), positives)
            yield from ((own.ids[i], j, s) for j, s in zip(ids, scores))

        return _batches(own.compare(batches, search), ["anchor_id", "positive_id", "positive_score"])

    by_anchor = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = (
        rows.mapInArrow(alike, "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(by_anchor)).where(F.col("place") <= positives).drop("place").toArrow()
    )
    of_anchor: dict[int, list[tuple[int, int]]] = {}
    for anchor, positive, score in zip(*(c.to_pylist() for c in best.columns)):
        of_anchor.setdefault(anchor, []).append((positive, score))
    wanted = spark.sparkContext.broadcast(of_anchor)

    def unlike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, low, high = shared.value, *band

        def search(i, buckets, scored):
            # No score lies within the band of a negative one.
            best = {p: (np.zeros(0, np.int64),) * 2 for p in wanted.value.get(own.ids[i], ()) if p[1] >= 0}
            for bucket in buckets if best else ():
                least = min(max(low * p[1] / 100, s[-1] if len(s) == negatives else 0) for p, (_, s) in best.items())
                near, labels, new = scored(i, bucket, least)
                other = (labels != own.labels[i]) & (new >= least)
                near, new = near[other], new[other]
                for p, (ids, scores) in best.items():
                    within = (low * p[1] <= 100 * new) & (100 * new <= high * p[1])
                    best[p] = _best(np.append(ids, near[within]), np.append(scores, new[within]), negatives)
            yield from ((own.ids[i], *p, j, s) for p, found in best.items() for j, s in zip(*found))

        return _batches(own.compare(batches, search), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    by_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        rows.mapInArrow(unlike, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(by_positive)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
