"""Repeated passages: bytes covered by a string of fixed length that also starts earlier."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import BROADCAST_HASHES, chunks, stored, texts

#: Length of the strings that count as repeated.
WINDOW = 100
#: Bytes at a window's anchor that name it; windows of equal content have the same anchor and name.
ANCHOR = 48
#: Places in a window where its anchor can lie.
PLACES = WINDOW - ANCHOR + 1
#: Bits of the filter that holds the names seen twice or more (32 MB).
FILTER_BITS = 28
#: Bytes of passages that one task orders at once.
TASK_BYTES = 16 << 20
#: Distinct passages of one name that a task compares; those of a more frequent name are dealt out to several.
NAME_PASSAGES = 20_000
#: Passages whose bytes are laid out in columns at once.
GRID_ROWS = 4096
#: Bytes of text that are cut into passages at once, with about forty times that in working memory.
STEP_BYTES = 4 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)


class Passages:
    """Texts cut into passages: runs of windows with the same anchor.

    A window's anchor is the place among its first ``PLACES`` whose next eight
    bytes have the smallest hash, the leftmost on ties. It depends on the window
    alone, so equal windows lie in passages of the same name at the same distance
    from the anchor. ``start`` and ``stop`` bound the passages' windows, ``lead``
    is the distance from start to anchor; places count in the joined texts.
    """

    def __init__(self, many: list[bytes]):
        self.joined = b"".join(many)
        lengths = np.array([len(t) for t in many], np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(lengths)))
        count = len(self.joined) - WINDOW + 1
        if count < 1:
            self.start = self.stop = self.lead = self.name = self.text = np.zeros(0, np.int64)
            return
        words = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))
        least = (words * MIX) & ~LOW
        least |= np.arange(len(words), dtype=np.uint64)
        width = 1
        while 2 * width <= PLACES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:count], least[PLACES - width :][:count])
        anchor = (least & LOW).astype(np.int64)
        inside = np.zeros(count + 1, np.int8)
        long = lengths >= WINDOW
        np.add.at(inside, self.offsets[:-1][long], 1)
        np.add.at(inside, (self.offsets[1:] - WINDOW + 1)[long], -1)
        inside = np.cumsum(inside[:count], dtype=np.int8).astype(bool)
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
        self.start = np.flatnonzero(new)
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | new[1:]
        self.stop = np.flatnonzero(ends) + 1
        at = anchor[self.start]
        self.lead = at - self.start
        name = np.zeros(len(at), np.uint64)
        for k in range(0, ANCHOR, 8):
            name = (name ^ words[at + k]) * MIX
            name ^= name >> np.uint64(31)
        self.name = name.view(np.int64)
        self.text = np.searchsorted(self.offsets, self.start, "right") - 1


def _names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passage names with a sign for those that one step has seen more than once."""
    for batch in chunks(batches, size=STEP_BYTES):
        names, counts = np.unique(Passages(batch.column("text").to_pylist()).name, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(np.minimum(counts, 2), pa.int32())], ["name", "n"])


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A bit for the leading ``FILTER_BITS`` bits of each ``key``."""
    slot = f"shiftrightunsigned(key, {64 - FILTER_BITS})"
    filled = keys.selectExpr(f"cast(shiftright({slot}, 6) as int) as word", f"shiftleft(1L, cast({slot} & 63 as int)) as bit")
    filled = filled.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[filled.column("word").to_numpy()] = filled.column("bits").to_numpy()
    return out


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[slot >> 6] >> (slot & 63)) & 1 == 1


def earlier_windows(passages: list[bytes], lead: np.ndarray) -> np.ndarray:
    """Which windows of each passage also lie in a passage listed before it.

    Rows are passages, columns the distance of a window's start to the anchor,
    from ``1 - PLACES`` to 0. With their anchors in one column, the passages are
    read column by column from the right. Each round puts one symbol before every
    passage's suffix: a stable sort by symbol gives the new order of suffixes (a
    column of their Burrows-Wheeler transform), and the prefix that neighbours
    share grows by one from the least between their old places. Neighbours that
    share ``WINDOW`` symbols start the same window.
    """
    n, columns = len(passages), PLACES - 1 + WINDOW
    size = np.fromiter(map(len, passages), np.int64, n)
    shift = PLACES - 1 - lead
    by_column = np.zeros((columns, n), np.uint8)
    for low in range(0, n, GRID_ROWS):
        block = b"".join([bytes(s) + p + bytes(columns - s - len(p)) for s, p in zip(shift[low : low + GRID_ROWS].tolist(), passages[low : low + GRID_ROWS])])
        by_column[:, low : low + GRID_ROWS] = np.frombuffer(block, np.uint8).reshape(-1, columns).T
    earlier = np.zeros((PLACES, n), bool)
    order, shared = np.arange(n), np.zeros(n, np.uint8)
    for column in range(columns - 1, -1, -1):
        symbols = by_column[column][order]
        moved = np.argsort(symbols, kind="stable")
        # Least shared prefix between the old places of new neighbours, from minima over powers of two.
        levels = [shared]
        gap = np.diff(moved)
        same = np.flatnonzero((symbols[moved[1:]] == symbols[moved[:-1]]))
        level = np.frexp(gap[same].astype(np.float64))[1] - 1
        for k in range(int(level.max(initial=0))):
            levels.append(np.minimum(levels[-1][: -(1 << k)], levels[-1][1 << k :]))
        low, high = moved[same] + 1, moved[same + 1] + 1
        shared = np.zeros(n, np.uint8)
        for k, least in enumerate(levels):
            own = np.flatnonzero(level == k)
            both = np.minimum(least[low[own]], least[high[own] - (1 << k)])
            shared[same[own] + 1] = np.minimum(both, WINDOW - 1) + 1
        order = order[moved]
        if column < PLACES:
            valid = (shift <= column) & (column + WINDOW <= shift + size)
            starts = np.flatnonzero(shared < WINDOW)
            ranked = np.where(valid[order], order, n)
            first = np.repeat(np.minimum.reduceat(ranked, starts), np.diff(np.append(starts, n)))
            earlier[column, order] = valid[order] & (order != first)
    return earlier.T


def _covered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of first passages that windows from earlier passages cover.

    Where other tasks hold passages of the same name (``dealt``), the windows that
    nothing covers here come out too, each with a hash of its content as ``key``.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("digest", "ascending"), ("anchor", "ascending")])
    del held
    passages = rows.column("bytes").to_pylist()
    ids, digests = (rows.column(c).combine_chunks() for c in ("doc_id", "digest"))
    lead, leftmost = rows.column("lead").to_numpy(), rows.column("anchor").to_numpy() - (PLACES - 1)
    hit = earlier_windows(passages, lead)

    def ranges(row: np.ndarray, begin: np.ndarray, end: np.ndarray, keys: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row)), digests.take(pa.array(row)), pa.array(leftmost[row] + begin), pa.array(leftmost[row] + end), keys],
            ["doc_id", "digest", "begin", "end", "key"],
        )

    edge = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    yield ranges(row, begin, end - 1 + WINDOW, pa.nulls(len(row), pa.binary()))

    dealt = np.flatnonzero(rows.column("dealt").to_numpy())
    first = PLACES - 1 - lead
    last = first + np.fromiter(map(len, passages), np.int64, len(passages)) - WINDOW
    for some in np.array_split(dealt, 1 + len(dealt) // 4096):
        column = np.arange(PLACES)
        left = ~hit[some] & (first[some, None] <= column) & (column <= last[some, None])
        row, begin = np.nonzero(left)
        row = some[row]
        keys = [xxhash.xxh3_128_digest(passages[i][k : k + WINDOW]) for i, k in zip(row.tolist(), (begin - first[row]).tolist())]
        yield ranges(row, begin, begin + WINDOW, pa.array(keys, pa.binary()))


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the ranges from each text, or all of a copy, and describe what stays."""
    for batch in batches:
        out = []
        for text, copy, ranges in zip(batch.column("text"), batch.column("copy"), batch.column("ranges")):
            text, kept, merged, at = text.as_py(), hashlib.sha256(), [], 0
            found = [(0, len(text))] if copy.as_py() and len(text) >= WINDOW else []
            for begin, end in sorted(found + [(r["begin"], min(r["end"], len(text))) for r in ranges.as_py() or ()]):
                if merged and begin <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"begin": begin, "end": end})
            for r in merged:
                kept.update(text[at : r["begin"]])
                at = r["end"]
            kept.update(text[at:])
            out.append((len(text), sum(r["end"] - r["begin"] for r in merged), len(merged), kept.hexdigest(), merged))
        n_bytes, removed, spans, digest, merged = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_bytes, removed, spans)), pa.array(digest, pa.string()),
             pa.array(merged, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"],
        )


def _mark_copies(own: DataFrame) -> DataFrame:
    """Add ``copy``, whether a document with a smaller id has the same text, and ``digest``, which tells texts of one id apart."""
    own = own.withColumn("hash", F.unhex(F.md5("text")))
    groups = stored(
        own.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    small = groups.count() <= BROADCAST_HASHES
    marked = own.join(F.broadcast(groups) if small else groups, "hash", "left")
    return marked.select("doc_id", F.xxhash64("hash").alias("digest"), "text", F.expr("first_id is not null and not doc_id <=> first_id").alias("copy"))


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name_passages: int = NAME_PASSAGES
) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed.

    ``removed`` lists the byte ranges, in UTF-8, that some string of ``WINDOW``
    bytes covers which also starts earlier: in a document with a smaller id, or
    further ahead in the same one. Null and empty texts keep their nothing; texts
    shorter than a window stay whole. Rows with the same id and text count as one
    document; different texts under one id are documents of their own, in an order
    that hangs on their hashes.

    Copies of a whole text are told by their hash. Of the other texts, passages
    whose name no other has can't repeat and go no further. Of equal passages all
    but the first are covered; the first is compared with others of its name. A name
    with over ``name_passages`` distinct passages is dealt out to several tasks,
    whose remaining windows then meet by their hashes.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    own = _mark_copies(texts(docs, id_col, text_col).withColumn("text", F.encode("text", "UTF-8")))
    fresh = own.where("not copy").select("doc_id", "digest", "text", F.xxhash64("doc_id", "digest").alias("seed"))
    names = fresh.select("text").mapInArrow(_names, "name long, n int").groupBy("name").agg(F.sum("n").alias("n"))
    repeated = spark.sparkContext.broadcast(_filter_of(names.where("n > 1").select(F.col("name").alias("key"))))

    def scan(wanted, with_bytes: bool):
        """Passages with a repeated name, with their bytes where a first one is ``wanted``."""

        def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, size=STEP_BYTES):
                cut = Passages(batch.column("text").to_pylist())
                hit = np.flatnonzero(_in_filter(repeated.value, cut.name))
                start, stop = cut.start[hit].tolist(), (cut.stop[hit] + WINDOW - 1).tolist()
                content = [cut.joined[a:b] for a, b in zip(start, stop)]
                prints = np.fromiter(map(xxhash.xxh3_64_intdigest, content), np.uint64, len(content)).view(np.int64)
                if with_bytes:
                    own = np.flatnonzero(_in_filter(wanted.value, prints ^ batch.column("seed").to_numpy()[cut.text[hit]]))
                    hit, prints, content = hit[own], prints[own], [content[i] for i in own.tolist()]
                text = cut.text[hit]
                begin = cut.start[hit] - cut.offsets[text]
                last = pa.array(content, pa.binary()) if with_bytes else pa.array(cut.stop[hit] - cut.start[hit] + WINDOW - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cut.name[hit]), pa.array(prints), *(batch.column(c).take(pa.array(text)) for c in ("doc_id", "digest")),
                     pa.array(begin), pa.array(cut.lead[hit]), last],
                    ["name", "print", "doc_id", "digest", "begin", "lead", "bytes" if with_bytes else "size"],
                )

        return passages

    columns = f"name long, print long, doc_id {kind}, digest long, begin long, lead long"
    found = stored(fresh.mapInArrow(scan(None, False), f"{columns}, size long").drop("lead"))
    firsts = stored(
        found.groupBy("name", "print").agg(F.min(F.struct("doc_id", "digest", "begin")).alias("first"), F.count(F.lit(1)).alias("n"))
    )
    varied = firsts.groupBy("name").count().where("count > 1")
    wanted = spark.sparkContext.broadcast(
        _filter_of(firsts.join(varied, "name", "left_semi").select(F.expr("print ^ xxhash64(first.doc_id, first.digest)").alias("key")))
    )
    compared = stored(
        fresh.mapInArrow(scan(wanted, True), f"{columns}, bytes binary")
        .selectExpr("name", "doc_id", "digest", "begin + lead as anchor", "lead", "bytes")
    )
    tasks = 1 + (compared.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // TASK_BYTES
    frequent = stored(varied.where(F.col("count") > name_passages).selectExpr("name", f"ceil(count / {name_passages}) as parts"))
    dealt = compared.join(frequent, "name", "left").selectExpr(
        "*", "parts is not null as dealt", "coalesce(pmod(xxhash64(doc_id, digest, anchor), parts), 0) as part"
    )
    judged = stored(
        dealt.repartition(tasks, "name", "part").select("doc_id", "digest", "anchor", "lead", "bytes", F.col("dealt").cast("int"))
        .mapInArrow(_covered, f"doc_id {kind}, digest long, begin long, end long, key binary")
    )
    at_first = "(doc_id <=> first.doc_id and digest = first.digest and begin = first.begin)"
    # Each task sends a window's content once at most, so no key has more rows than there are tasks.
    meeting = judged.where("key is not null")
    earliest = meeting.groupBy("key").agg(F.min(F.struct("doc_id", "digest", "begin")).alias("first"), F.count(F.lit(1)).alias("n"))
    apart = meeting.join(earliest.where("n > 1"), "key").where(f"not {at_first}")
    partly = judged.where("key is null").union(apart.select(*judged.columns)).drop("key")
    whole = found.join(firsts.where("n > 1"), ["name", "print"]).where(
        f"not {at_first}"
    ).selectExpr("doc_id", "digest", "begin", "begin + size as end")
    ranges = partly.union(whole).groupBy(F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest")).agg(
        F.collect_list(F.struct("begin", "end")).alias("ranges")
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest"))
    return own.join(ranges, same, "left").select(
        "doc_id", "text", "copy", "ranges"
    ).mapInArrow(
        _without,
        f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "removed array<struct<begin:bigint,end:bigint>>",
    )
