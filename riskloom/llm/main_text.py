"""Main text of web pages: their article, without what the pages of a host repeat."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import BROADCAST_HASHES, chunks, stored

#: Tokens of a run that marks boilerplate, and distinct pages that must share it.
RUN_TOKENS = 8
RUN_PAGES = 3
#: Pages and bytes of text of a host that one task compares; larger hosts are dealt out to several, whose counts are added up.
HOST_PAGES = 1_000
HOST_BYTES = 16 << 20
#: Up to so many host names are sent to every executor, so that only pages of these hosts are shuffled.
BROADCAST_HOSTS = 100_000

TAG = re.compile(r"<(?:(/?)([a-zA-Z][a-zA-Z0-9]*)|(!--)|[!?/])")
TAG_END = re.compile(r"[>\"']")
#: Elements whose content is no text of the page.
HIDDEN = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
    for name in "script style noscript template textarea svg iframe select title".split()
}
#: Elements that are always closed by a tag and are tracked; further ones only separate or format text.
CONTAINERS = set(
    "html body div section article main nav header footer aside form dialog ul ol dl table figure figcaption blockquote pre address details"
    " h1 h2 h3 h4 h5 h6".split()
)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time u var wbr".split())
#: Elements of what surrounds an article.
AROUND = {"nav", "aside", "dialog", "footer"}
#: Elements whose class says how a page looks, not what they hold.
WHOLE = {"html", "body", "main", "article"}
#: Words in class, id and role: of comments and other pages' teasers, of all that surrounds an article, and of mere layout.
OTHERS_WORD = re.compile(r"comments?|respond|related|promo[a-z]*|sponsor[a-z]*|ads?|advert[a-z]*")
AROUND_WORD = re.compile(
    OTHERS_WORD.pattern + r"|banner|nav[a-z]*|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notices?|newsletter|subscribe|popup"
    r"|modal|share|social|contentinfo"
)
LAYOUT_WORDS = set(
    "main top left right bottom site page global primary secondary mobile sticky fixed box bar block area section wrap wrapper"
    " container inner outer widget list link links item items post posts article articles pages button buttons form text slot unit".split()
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@lru_cache(maxsize=10_000)
def marked(attributes: str) -> str:
    """What an element's names say of it: "others", "around", "doubtful" or nothing.

    A name counts when it has a word for surroundings and else only words of
    layout, as in "right-sidebar". With further words, as in "related-work", it is
    doubtful, and what the host repeats decides.
    """
    found = set()
    for name in " ".join(filter(None, (g for m in NAMES.findall(attributes) for g in m))).lower().split():
        words = [w for w in re.split(r"[-_]+", name) if w and not w.isdigit()]
        known = [w for w in words if AROUND_WORD.fullmatch(w)]
        if known and all(w in LAYOUT_WORDS or w in known for w in words):
            found.add("others" if any(OTHERS_WORD.fullmatch(w) for w in known) else "around")
        elif known:
            found.add("doubtful")
    return next((m for m in ("others", "around", "doubtful") if m in found), "")


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """(start, end, closing, name, attributes) of all markup, in one pass; comments and hidden elements have no name.

    A ">" in quotes doesn't end a tag, unless the quote is never closed. Markup that
    never ends takes the rest of the page, as in browsers.
    """
    at = 0
    while m := TAG.search(page, at):
        name = (m[2] or "").lower()
        if m[3]:
            end = page.find("-->", m.end()) + 3
            at = end if end > 2 else len(page)
        elif not name:
            at = page.find(">", m.end()) + 1 or len(page)
        else:
            at = m.end()
            while edge := TAG_END.search(page, at):
                at = edge.end()
                if edge[0] == ">":
                    break
                at = page.find(edge[0], at) + 1 or at
            else:
                at = len(page)
        attributes = page[m.end() : at - 1] if name else ""
        if name in HIDDEN and not m[1]:
            closing = HIDDEN[name].search(page, at)
            name, at = "", closing.end() if closing else len(page)
        yield m.start(), at, bool(m[1]), name, attributes


def page_blocks(page: str) -> list[tuple[str, str]]:
    """Text blocks in page order, each as "article", "doubtful" (in an article), "around" or "open" (neither is marked).

    Forms and elements named like a sidebar or menu may wrap a whole page, so an
    article inside them counts. One among comments or related pages counts only
    where the page has no other. Without any article, forms that hold most of the
    text count as the page itself.
    """
    out: list[tuple[str, str]] = []
    held: list[str] = []
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()
    leaf = ""  # what the names of a paragraph, list item or cell say of its text
    hidden = ""  # a marked element within a line, whose text goes until it is closed

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            zone = stack[-1][1] if stack else "open"
            if leaf:
                zone = ("doubtful" if zone == "article" else zone) if leaf == "doubtful" else "around"
            out.append((zone, text))

    at = 0
    for start, end, closing, name, attributes in tags(page):
        if not hidden:
            held.append(page[at:start])
        at = end
        if not name:
            continue
        if name in INLINE:
            if closing:
                hidden = "" if name == hidden else hidden
            elif not hidden and attributes and marked(attributes) in ("others", "around"):
                hidden = name
            continue
        flush()
        leaf = hidden = ""
        if name not in CONTAINERS:
            leaf = marked(attributes) if attributes and not closing else ""
            continue
        if closing:
            if opened[name]:
                while (last := stack.pop()[0]) != name:
                    opened[last] -= 1
                opened[name] -= 1
            continue
        zone = stack[-1][1] if stack else "open"
        names = marked(attributes) if attributes and name not in WHOLE else ""
        if name in AROUND or zone == "aside":
            zone = "aside"
        elif name in ("article", "main"):
            zone = "other article" if zone in ("others", "other article") else "article"
        elif names == "others":
            zone = "others"
        elif names == "around" or name == "header" and zone not in ("article", "doubtful", "other article"):
            zone = "others" if zone == "others" else "around"
        elif name == "form":
            zone = "form" if zone in ("open", "article", "doubtful", "form") else zone
        elif names == "doubtful" and zone == "article":
            zone = "doubtful"
        stack.append((name, zone))
        opened[name] += 1
    if not hidden:
        held.append(page[at:])
    flush()
    zones = {zone for zone, _ in out}
    size = {z: sum(len(t) for zone, t in out if zone == z) for z in ("form", "open")}
    means = {
        "aside": "around", "others": "around",
        "other article": "around" if "article" in zones else "article",
        "form": "open" if not zones & {"article", "other article"} and size["form"] > size["open"] else "around",
    }
    return [(means.get(zone, zone), text) for zone, text in out]


def page_runs(pages: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``RUN_TOKENS`` tokens: which one starts at each token, where each is first, and on how many pages.

    The pages' tokens are joined and their suffixes sorted by the first
    ``RUN_TOKENS`` tokens, doubling the sorted length each round; suffixes of equal
    rank share a run. Every page ends in a token of its own, which no shared run
    crosses. Where these lie comes last.
    """
    lengths = np.array([len(p) for p in pages], np.int64)
    page = np.repeat(np.arange(len(pages)), lengths + 1)
    ends = np.cumsum(lengths + 1) - 1
    joined = np.zeros(len(page), np.int64)
    joined[np.setdiff1d(np.arange(len(page)), ends, assume_unique=True)] = np.concatenate([np.array(p, np.int64) for p in pages])
    joined[ends] = joined.max(initial=0) + 1 + np.arange(len(pages))
    rank, width = np.unique(joined, return_inverse=True)[1], 1
    while width < RUN_TOKENS:
        after = np.append(rank[width:], np.full(min(width, len(rank)), -1)) + 1
        rank = np.unique(rank * (len(rank) + 1) + after[: len(rank)], return_inverse=True)[1]
        width *= 2
    order = np.lexsort((page, rank))  # the suffix array, with pages in order inside a run
    new_run = np.concatenate(([True], np.diff(rank[order]) != 0))
    new_page = new_run | np.concatenate(([True], np.diff(page[order]) != 0))
    starts = np.flatnonzero(new_run)
    return rank, order[starts], np.add.reduceat(new_page.astype(np.int64), starts), ends


def _host_runs(pages: pa.Table) -> tuple[list[list[tuple[str, str]]], np.ndarray, np.ndarray, np.ndarray, list[bytes | None]]:
    """Words of each page with their zones, what ``page_runs`` finds but for places, and a hash of each run within a page."""
    numbers: dict[str, int] = {}
    words = [[(b["zone"], w) for b in own for w in b["text"].split()] for own in pages.column("blocks").to_pylist()]
    rank, first, counts, ends = page_runs([[numbers.setdefault(w, len(numbers)) for _, w in own] for own in words])
    flat = [w for own in words for w in (*(w for _, w in own), "")]
    inside = ends[np.searchsorted(ends, first)] - first >= RUN_TOKENS
    hashes = [
        hashlib.blake2b(" ".join(flat[i : i + RUN_TOKENS]).encode("utf-8", "surrogatepass"), digest_size=16).digest() if whole else None
        for i, whole in zip(first.tolist(), inside.tolist())
    ]
    return words, rank, counts, ends, hashes


def _count_runs(pages: pa.Table) -> pa.Table:
    """Distinct pages of each run in this part of a host; a host in one part leaves out what too few share."""
    _, _, counts, _, hashes = _host_runs(pages)
    least = RUN_PAGES if pages.column("groups")[0].as_py() == 1 else 1
    found = [(h, n) for h, n in zip(hashes, counts.tolist()) if h is not None and n >= least]
    own = [pa.array([pages.column(c)[0].as_py()] * len(found), t) for c, t in (("host", pa.string()), ("part", pa.int64()))]
    return pa.table([*own, pa.array([h for h, _ in found], pa.binary()), pa.array([n for _, n in found], pa.int64())], ["host", "part", "run", "pages"])


def _article_words(blocks: list[tuple[str, str]]) -> list[str]:
    return [w for zone, text in blocks if zone == "article" for w in text.split(" ")]


def _decided(blocks: list[tuple[str, str]]) -> bool:
    """Whether marks alone tell a page's article from what surrounds it."""
    zones = {zone for zone, _ in blocks}
    return "article" in zones and "doubtful" not in zones


def _articles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The host's different articles, each once a task, and whether it has pages whose marks don't decide."""
    seen = set()
    for batch in chunks(batches, "html"):
        found = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            blocks = page_blocks(page.as_py())
            article = " ".join(_article_words(blocks))
            asking = bool(blocks) and not _decided(blocks)
            key = hashlib.blake2b(f"{host} {asking} {article}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
            if key not in seen:
                seen.add(key)
                found.append((host, article, asking))
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.bool_()))], ["host", "article", "asking"]
        )


def _common_runs(part: pa.Table) -> pa.Table:
    """The runs that over half of the different articles in this part of a host share; a row without a run has their number."""
    articles = pc.unique(part.column("article").filter(pc.not_equal(part.column("article"), "")))
    runs: list[str | None] = [None]
    if len(articles):
        split = pc.split_pattern(articles, " ")
        words, offsets = split.values, split.offsets.to_numpy()
        _, first, counts, ends = page_runs(np.split(words.dictionary_encode().indices.to_numpy(), offsets[1:-1]))
        least = RUN_PAGES if part.column("groups")[0].as_py() == 1 else 1
        for i in first[(2 * counts > len(articles)) & (counts >= least)].tolist():
            page = int(np.searchsorted(ends, i))
            if ends[page] - i >= RUN_TOKENS:
                runs.append(" ".join(words.slice(i - page, RUN_TOKENS).to_pylist()))
    own = [pa.array([v] * len(runs), t) for v, t in (
        (part.column("host")[0].as_py(), pa.string()), (len(articles), pa.int64()), (pc.any(part.column("asking")).as_py(), pa.bool_())
    )]
    return pa.table([*own, pa.array(runs, pa.string())], ["host", "articles", "asking", "run"])


def _runs_of_articles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which of the host's ``runs`` each article has, by their places in that list."""
    for batch in chunks(batches, "html"):
        digests, places = [], []
        for page, runs in zip(batch.column("html"), batch.column("runs").to_pylist()):
            words = _article_words(page_blocks(page.as_py()))
            known = {run: i for i, run in enumerate(runs)}
            places.append(sorted({known[" ".join(words[i : i + RUN_TOKENS])] for i in run_starts(words, known)}))
            digests.append(hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(digests, pa.binary()), pa.array(places, pa.list_(pa.int32()))], ["host", "article", "places"]
        )


def run_starts(words: list[str], runs: Container[str]) -> list[int]:
    """Where one of ``runs`` starts in ``words``."""
    firsts = {run.partition(" ")[0] for run in runs}
    return [i for i, w in enumerate(words[: 1 - RUN_TOKENS]) if w in firsts and " ".join(words[i : i + RUN_TOKENS]) in runs]


def without_common(blocks: list[tuple[str, str]], runs: set[str]) -> list[tuple[str, str]]:
    """``blocks`` without those of the article that ``runs`` cover whole.

    If that is more than half of the article, it is a copy of other articles, not
    their frame, and stays.
    """
    words = _article_words(blocks)
    covered = np.zeros(len(words), bool)
    for i in run_starts(words, runs):
        covered[i : i + RUN_TOKENS] = True
    kept, at, gone = [], 0, 0
    for zone, text in blocks:
        size = text.count(" ") + 1 if zone == "article" else 0
        if size and covered[at : at + size].all():
            gone += size
        else:
            kept.append((zone, text))
        at += size
    return kept if 2 * gone <= len(words) else blocks


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of pages that their marks decide, and all blocks that are compared across the host, without the ``runs`` common to its articles."""
    kind = pa.list_(pa.struct([("zone", pa.string()), ("text", pa.string())]))
    for batch in chunks(batches, "html"):
        texts, compared = [], []
        for page, runs in zip(batch.column("html"), batch.column("runs").to_pylist()):
            blocks = page_blocks(page.as_py())
            decided = _decided(blocks)
            if runs:
                blocks = without_common(blocks, set(runs))
            texts.append(" ".join(text for zone, text in blocks if zone == "article") if decided else None)
            compared.append([{"zone": z, "text": t} for z, t in blocks if not (decided and z == "article")])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host", "digest")), pa.array(texts, pa.string()), pa.array(compared, kind)],
            ["page_id", "url", "host", "digest", "text", "blocks"],
        )


def _unique_runs(pages: pa.Table, repeated: pa.Table) -> pa.Table:
    """The text of pages that marks don't decide, without the host's repeated runs outside plain article text."""
    rows = np.flatnonzero(pages.column("asking").to_numpy(zero_copy_only=False))
    found = []
    if len(rows):
        words, rank, _, ends, hashes = _host_runs(pages)
        known = set(repeated.column("run").to_pylist())
        shared = np.flatnonzero(np.array([h in known for h in hashes], bool)[rank])
        edge = np.zeros(len(rank) + RUN_TOKENS, np.int64)
        np.add.at(edge, shared, 1)
        np.add.at(edge, shared + RUN_TOKENS, -1)
        covered = np.cumsum(edge) > 0
        for i in rows.tolist():
            unique = "doubtful" if any(zone == "article" for zone, _ in words[i]) else "open"
            own = covered[ends[i] - len(words[i]) : ends[i]]
            found.append(" ".join(w for (zone, w), c in zip(words[i], own) if zone == "article" or zone in (unique, "doubtful") and not c))
    kept = pages.select(["host", "digest"]).take(pa.array(rows, pa.int64()))
    return kept.append_column("unique_text", pa.array(found, pa.string()))


def common_runs(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each host the ``runs`` on over half of its different articles (three at least), and the hosts with pages that marks don't decide.

    Large hosts are dealt out to several tasks. What over half of all articles share,
    over half share in one of the parts too; such runs are then counted on the whole host.
    """
    groups = F.expr(f"greatest(ceil(count(1) / {HOST_PAGES}), ceil(sum(octet_length(html)) / {HOST_BYTES}))")
    large = pages.groupBy("host").agg(groups.alias("groups")).where("groups > 1")
    dealt = (
        pages.select("host", "html")
        .mapInArrow(_articles, "host string, article string, asking boolean")
        .join(F.broadcast(large), "host", "left")
        .select("host", "article", "asking", F.coalesce("groups", F.lit(1)).alias("groups"))
        .withColumn("part", F.pmod(F.xxhash64("article"), F.col("groups")))
    )
    found = stored(dealt.groupBy("host", "part").applyInArrow(_common_runs, "host string, articles long, asking boolean, run string"))
    asking = found.where("run is null and asking").select("host").distinct()
    totals = found.where("run is null").groupBy("host").agg(F.sum("articles").alias("articles"))
    likely = stored(found.where("run is not null").groupBy("host").agg(F.sort_array(F.collect_set("run")).alias("runs")))
    counts = (
        _with_runs(pages.select("host", "html"), likely, "inner")
        .mapInArrow(_runs_of_articles, "host string, article binary, places array<int>")
        .distinct()
        .select("host", F.explode("places").alias("place"))
        .groupBy("host", "place")
        .agg(F.count(F.lit(1)).alias("on_host"))
    )
    common = counts.join(totals, "host").where(f"2 * on_host > articles and on_host >= {RUN_PAGES}").join(likely, "host")
    return stored(common.groupBy("host").agg(F.collect_list(F.expr("runs[place]")).alias("runs"))), asking


def _with_runs(pages: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """``pages`` with the ``runs`` of their host."""
    few = (runs.agg(F.sum(F.size("runs"))).first()[0] or 0) <= BROADCAST_HASHES
    return pages.join(F.broadcast(runs) if few else runs, "host", how)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    All pages of a host are compared. A marked article loses the blocks that over half
    of the host's different articles carry, such as a notice without a telling name;
    passages that fewer share stay, and so do copied articles. Parts with a doubtful
    name go where other pages of the host repeat them. A page that marks no article
    keeps its text outside menus and the like, without runs that two further pages of
    its host share. Rows with the same html are one page there, and each gets its text.
    Blocks are joined by one blank. Null and empty pages have an empty text; pages
    without a url are compared with each other.
    """
    own = pages.select(
        pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"), F.coalesce(pages[html_col].cast("string"), F.lit("")).alias("html")
    ).withColumns({
        "digest": F.md5("html"),
        "host": F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][^:/]*://([^/?#]*)", 1)), F.lit("")),
    })
    common, asking = common_runs(own)
    kind = (
        f"page_id {pages.schema[id_col].dataType.simpleString()}, url string, host string, digest string, text string, "
        "blocks array<struct<zone:string,text:string>>"
    )
    marked = _with_runs(own, common, "left")
    # Only hosts with a page that its marks don't decide have blocks outside articles to compare.
    few = asking.count() <= BROADCAST_HOSTS
    parsed = stored(marked.join(F.broadcast(asking) if few else asking, "host", "left_semi").mapInArrow(_parse, kind))
    distinct = parsed.groupBy("host", "digest").agg(F.first("blocks").alias("blocks"), F.first(F.col("text").isNull()).alias("asking"))
    size = "aggregate(blocks, 0L, (n, b) -> n + octet_length(b.text))"
    sizes = distinct.groupBy("host").agg(
        F.expr(f"greatest(ceil(count(1) / {HOST_PAGES}), ceil(sum({size}) / {HOST_BYTES}), 1)").alias("groups")
    )
    dealt = stored(distinct.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("digest"), F.col("groups"))))
    runs = stored(dealt.groupBy("host", "part").applyInArrow(_count_runs, "host string, part long, run binary, pages long"))
    often = runs.groupBy("host", "run").agg(F.sum("pages").alias("on_host")).where(F.col("on_host") >= RUN_PAGES)
    repeated = runs.join(often, ["host", "run"]).select("host", "part", "run")
    unique = dealt.groupBy("host", "part").cogroup(repeated.groupBy("host", "part")).applyInArrow(
        _unique_runs, "host string, digest string, unique_text string"
    )
    decided = marked.mapInArrow(_parse, kind).where("text is not null or size(blocks) = 0").select(
        "page_id", "url", F.coalesce("text", F.lit("")).alias("text")
    )
    rest = parsed.where("text is null and size(blocks) > 0").join(unique, ["host", "digest"]).select(
        "page_id", "url", F.col("unique_text").alias("text")
    )
    return decided.union(rest).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
