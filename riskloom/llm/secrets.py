"""Secrets in texts: passwords, tokens and keys, told from examples by who else has them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import row_key, stored, texts

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Long mixed strings that only their owners' use can tell from examples.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")
#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "mixed")
#: A value that so many owners have is a copied example.
EXAMPLE_OWNERS = 10

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every candidate, by start and kind, in code points."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    known = [(start, end) for _, start, end, _ in found]
    for m in MIXED.finditer(text):
        kinds = sum(any(f(c) for c in m[0]) for f in (str.isdigit, str.isupper, str.islower))
        if kinds == 3 and not any(a < m.end() and m.start() < b for a, b in known):
            found.append(("mixed", *m.span(), m[0]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_spans(t.as_py()) for t in batch.column("text")]
        hashed = [
            [dict(zip(SPAN.names, (k, a, b, hashlib.sha256(v.encode()).hexdigest()[:32]))) for k, a, b, v in own]
            for own in spans
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("owner"), pa.array(hashed, pa.list_(SPAN))], ["doc_id", "owner", "found"]
        )


def secret_spans(docs: DataFrame, owner_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of kind, start, end and live.

    Assigned values, access keys and hexadecimal strings always count. Other mixed
    strings count only where they are live. Whether a value is live follows from
    the whole corpus: one that ``EXAMPLE_OWNERS`` or more distinct owners have is
    a copied example, any other belongs to its owners. A null owner counts as one
    owner. Null and empty texts have no spans; repeated rows are scanned alike.
    """
    kinds = {c: docs.schema[c].dataType.simpleString() for c in (id_col, owner_col)}
    scanned = stored(
        texts(docs, id_col, text_col, owner=owner_col)
        .mapInArrow(
            _scan,
            f"doc_id {kinds[id_col]}, owner {kinds[owner_col]}, "
            "found array<struct<kind:string,start:bigint,end:bigint,value:string>>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    single = scanned.where("size(found) > 0").select("row", "owner", F.explode("found").alias("span"))
    examples = (
        single.select("span.value", "owner").distinct().groupBy("value").count()
        .where(F.col("count") >= EXAMPLE_OWNERS).select("value", F.lit(False).alias("live"))
    )
    judged = (
        single.select("row", "span.*").join(examples, "value", "left")
        .withColumn("live", F.coalesce("live", F.lit(True)))
        .where("kind <> 'mixed' or live")
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end", "live"))).alias("spans")
    )
    listed = "transform(spans, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end, 'live', s.live))"
    return scanned.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce(F.expr(listed), F.expr(f"cast(array() as {_SPANS})")).alias("spans")
    )


_SPANS = "array<struct<kind:string,start:bigint,end:bigint,live:boolean>>"


def mask_secrets(docs: DataFrame, mask: str = "[secret]", owner_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with live secrets replaced by ``mask``; copied examples stay.

    Columns and their order stay; a count of characters in ``n_chars`` follows.
    Every row gives one row, also where ids repeat or are missing.
    """
    keyed = docs.withColumn("_key", row_key(docs, id_col, text_col))
    live = secret_spans(keyed, owner_col, "_key", text_col).selectExpr(
        "doc_id as _masked_key", "filter(spans, s -> s.live) as _masked_spans"
    ).where("size(_masked_spans) > 0").dropDuplicates(["_masked_key"])
    # Pieces of text between the spans; spans may overlap, so each starts after the furthest end so far.
    cut = f"""aggregate(_masked_spans, named_struct('text', '', 'at', 0L),
        (a, s) -> if(s.end <= a.at, a, named_struct(
            'text', concat(a.text, if(s.start < a.at, '', concat(
                substring(_text, cast(a.at + 1 as int), cast(s.start - a.at as int)), _mask))),
            'at', s.end)),
        a -> concat(a.text, substring(_text, cast(a.at + 1 as int))))"""
    joined = keyed.join(live, F.col("_key") == F.col("_masked_key"), "left").withColumns(
        {"_text": F.col(text_col), "_mask": F.lit(mask)}
    ).withColumn("_new", F.when(F.col("_masked_key").isNull(), F.col("_text")).otherwise(F.expr(cut)))
    new = {text_col: F.col("_new"), "n_chars": F.when(F.col("_masked_key").isNull(), F.col("n_chars")).otherwise(
        F.length("_new")).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])
