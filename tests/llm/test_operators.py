"""Text operators against brute-force versions, libraries and round trips on small tables."""

import hashlib
import math
import os
import random
import time
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import main_text, repeats, toxicity
from riskloom.llm.exact_duplicates import exact_duplicates
from riskloom.llm.main_text import main_texts, page_blocks
from riskloom.llm.packing import BestFit, packed_sequences
from riskloom.llm.quality import quality_filter, quality_report
from riskloom.llm.repeats import repeated_passages
from riskloom.llm.secrets import find_spans, mask_secrets, secret_spans
from riskloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces, sentence_pieces
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.token_counts import PrefixScores, log_probabilities, token_counts

SCHEMA = "doc_id long, text string, source string, n_chars long, hash string, row string, kept boolean"
TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(TOKENIZERS, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def table(spark, texts, first=1):
    """Documents with columns whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t), None, "r", None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    parts = ["".join(rng.choice("abcdé ,\n") for _ in range(rng.randint(0, 500))) for _ in range(25)]
    made = []
    for _ in range(80):
        a, b = rng.choice(parts), rng.choice(parts)
        made.append(a[rng.randint(0, 40) :] + rng.choice(["", "x"]) + b)
    return [None, "", " ", "a" * 3000, "ab " * 900, "A b", "a B", "a  b \n c", "日本 語", *made, made[0], made[0].upper()]


OPERATORS = {
    "exact": exact_duplicates, "quality": quality_report, "near": near_duplicates, "secrets": secret_spans,
    "repeats": repeated_passages, "pieces": lambda d: sentence_pieces(d, PIECES),
    "tokens": lambda d: token_counts(d, PIECES), "packing": lambda d: packed_sequences(d, BYTES),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_repeated_rows(spark, name):
    assert OPERATORS[name](table(spark, [])).count() == 0
    twice = table(spark, ["some words", None]).union(table(spark, ["some words", None]))
    assert OPERATORS[name](twice).count() == 4


def test_exact_duplicates(spark, odd_texts):
    def norm(t):
        return (t or "").encode().lower()

    groups = Counter(map(norm, odd_texts))
    last = {norm(t): i for i, t in enumerate(odd_texts, 1)}
    for r in exact_duplicates(table(spark, odd_texts), "largest").collect():
        t = norm(odd_texts[r.doc_id - 1])
        assert (r.keep_id, r.group_size, r.kept) == (last[t], groups[t], r.doc_id == last[t])
        assert r.text_sha256 == hashlib.sha256(t).hexdigest()


def test_quality_statistics_and_filter(spark, odd_texts):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [*odd_texts, good, good + " #" * 30]
    report = {r.doc_id: r for r in quality_report(table(spark, texts)).collect()}
    for i, t in enumerate(texts, 1):
        words = (t or "").encode().split()
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        covered = {k + j for k, r in enumerate(runs) if often[r] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\x0b\f\r")]
        r = report[i]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert report[len(texts) - 1].kept and not report[len(texts)].kept
    kept = quality_filter(table(spark, texts))
    assert kept.columns == table(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in report.items() if r.kept}


def test_quality_white_space_and_real_documents(spark, sf0001):
    odd = ["for five fifty", "a\fb\vc\td\re\nf", "f" * 60, "\f\v"]
    got = {r.doc_id: (r.n_words, r.word_chars) for r in quality_report(table(spark, odd)).collect()}
    assert got == {1: (3, 12), 2: (6, 6), 3: (1, 60), 4: (0, 0)}
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    want = {}
    for r in docs.collect():
        found = [w.decode() for w in (r.text or "").encode().split()]
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\x0b\f\r")]
        runs = Counter(zip(found, found[1:], found[2:]))
        covered = {k + j for k in range(len(found) - 2) if runs[tuple(found[k : k + 3])] > 1 for j in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in r.text or "")
        want[r.doc_id] = (len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered))
    counted = quality_report(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r[0]: tuple(r[1:]) for r in counted.collect()} == want


def test_near_duplicates(spark, odd_texts):
    prints = []
    for t in odd_texts:
        words = (t or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    for r in near_duplicates(table(spark, odd_texts)).collect():
        assert r.fingerprint == f"{prints[r.doc_id - 1]:016x}"
        assert r.component_id == component[r.doc_id - 1] + 1


def test_links_of_crowded_blocks_match_all_pairs(spark):
    from riskloom.llm.simhash import close_links

    rng = random.Random(2)
    prints = {rng.getrandbits(3) << 40 | rng.getrandbits(8) for _ in range(400)}
    found = close_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in found)

    def parts(links):
        root = {p: p for p in prints}

        def top(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            a, b = sorted((top(a), top(b)))
            root[b] = a
        return {p: top(p) for p in prints}

    assert parts((r.a, r.b) for r in found) == parts((a, b) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 2)


def test_secrets_and_masking(spark):
    # All credentials here are made up for the test.
    value = "Zx9" + "q7R" * 8
    texts = [f'Password = "{"k" * 12}" end', "AKIA" + "A1" * 8, "token: short", "é " + "0f" * 10, value, None, *[f"key {value[::-1]}"] * 30]
    docs = table(spark, texts).withColumn("source", F.col("doc_id").cast("string"))
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in secret_spans(docs).collect()}
    assert spans[1] == [("assign", 0, 24, True)]
    assert spans[2] == [("access", 0, 20, True)]
    assert spans[3] == spans[6] == []
    assert spans[4] == [("hex", 2, 22, True)]
    assert spans[5] == [("mixed", 0, len(value), True)]
    assert spans[7] == []  # thirty owners share it: an example
    masked = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert masked[4].text == "é [secret]" and masked[4].n_chars == 10
    assert masked[6].text is None and masked[7].text == texts[6]
    late = "Ab" * 150 + "7"
    assert find_spans(f"x {late} y") == [("mixed", 2, 303, late)]
    # An assignment that ends too soon still takes its characters.
    assert find_spans('token:"password="abcdefghijklmnop"') == []


def test_repeated_deliveries_count_once(spark):
    import corpus_pipeline

    # The password is made up for the test.
    secret = 'password = "' + "k7" * 8 + '" opens the door to the cellar'
    other = "quite another text under an id that was given out twice, on boats and harbours"
    rows = [(4, secret)] * 3 + [(4, secret.upper()), (2, "a b c"), (4, other), (7, other), (9, "a b c"), (None, secret[::-1]), (None, secret[::-1])]
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    kept = corpus_pipeline.without_copies(spark, docs, "")
    one_each = kept.collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in one_each) == sorted([(4, secret), (2, "a b c"), (4, other), (0, secret[::-1])])
    assert corpus_pipeline.without_near_copies(spark, kept, "").count() == 4


def test_masking_gives_one_row_per_row(spark):
    secret = "token: " + "k7" * 8  # made up for the test
    rows = [(1, secret)] * 3 + [(1, "no more"), (None, secret)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    got = sorted((r.doc_id or 0, r.text) for r in mask_secrets(docs).collect())
    assert got == [(0, "[secret]"), (1, "[secret]"), (1, "[secret]"), (1, "[secret]"), (1, "no more")]


@pytest.mark.parametrize("dealt", [False, True])
def test_repeated_passages(spark, odd_texts, dealt, monkeypatch):
    shared = "all of these texts share a sentence of over a hundred letters, and each of them goes on in its own way; "
    odd_texts = [*odd_texts, *[f"{i * 7919} {shared * (1 + i % 2)}{i * 104729}" * 2 for i in range(40)]]
    if dealt:  # many small tasks, and names with more than two passages in several of them
        monkeypatch.setattr(repeats, "TASK_BYTES", 2000)
    seen, want = set(), {}
    for i, t in enumerate(odd_texts, 1):
        data = (t or "").encode()
        hit = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                hit[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, h in zip(data, hit) if not h)
        spans = sum(h and not (k and hit[k - 1]) for k, h in enumerate(hit))
        want[i] = (len(data), sum(hit), spans, hashlib.sha256(kept).hexdigest())
    got = repeated_passages(table(spark, odd_texts).repartition(3), name_passages=2 if dealt else 20_000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_texts_under_one_id_lose_their_own_repeats_only(spark):
    rng = random.Random(9)
    first, own, other = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(3))
    docs = spark.createDataFrame([(1, first), (5, own), (5, other + first[100:250])], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in repeated_passages(docs).collect())
    assert got == [(1, 400, 0), (5, 400, 0), (5, 550, 150)]


def test_packing_is_gapless_and_rebuilds_every_document(spark, odd_texts):
    from tokenizers import Tokenizer

    texts = [*odd_texts, "word " * 5000, "a<|endoftext|>b", "x   \n  y"]
    tokenizer = Tokenizer.from_file(BYTES)
    rows = packed_sequences(table(spark, texts), BYTES, 256).collect()
    placed, pieces = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for own in placed.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    import numpy as np

    for i, t in enumerate(texts, 1):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert len(own) == -(-len(ids) // 256) and sum(r.length for r in own) == len(ids)
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert all(r.ids == ids[r.start : r.start + r.length].tobytes() for r in own)


def test_pieces_match_the_library():
    import sentencepiece

    model = open(PIECES, "rb").read()
    own, library = PieceModel(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = ["", " ", "  a   b ", "a▁b", "😀é\0", "a" * 3000, " " * 200, "an anananan"]
    texts += ["".join(rng.choice("aentirsoé.  \n") for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    for text, (ids, decoded) in zip(texts, own.encode(texts)):
        want = library.encode(text)
        assert ids.decode() == ",".join(map(str, want))
        assert decoded.decode() == library.decode(want) == own.decode(want)


def test_stored_ids_decode_to_the_texts(spark, odd_texts, tmp_path):
    import sentencepiece

    encode_pieces(table(spark, odd_texts), PIECES).write.parquet(str(tmp_path / "ids"))
    stored = spark.read.parquet(str(tmp_path / "ids"))
    decoded = {r.doc_id: r.text for r in decode_pieces(stored, PIECES).collect()}
    digests = {r.doc_id: (r.n_tokens, r.decoded_sha256) for r in sentence_pieces(table(spark, odd_texts), PIECES).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r in stored.collect():
        text = odd_texts[r.doc_id - 1] or ""
        assert r.ids == library.encode(text) and decoded[r.doc_id] == library.decode(r.ids) == text
        assert digests[r.doc_id] == (len(r.ids), hashlib.sha256(text.encode()).hexdigest())


def test_packing_is_as_tight_as_a_search_through_all_open_bins():
    rng = random.Random(11)
    sizes = [rng.choice([rng.randint(1, 100), rng.randint(1, 40)]) for _ in range(3000)]
    packer, bins, used = BestFit(100, 8), [], 0
    for size in sizes:
        number, offset = packer.place(size)
        fitting = [b for b in bins if b[1] >= size]
        if fitting:
            least = min(left for _, left in fitting)
            own = next(b for b in fitting if b[0] == number)  # any of the tightest
            assert own[1] == least
        else:
            if len(bins) >= 8:
                fullest = min(left for _, left in bins)
                bins.remove(next(b for b in reversed(bins) if b[1] == fullest))
            own = [used, 100]
            bins.append(own)
            used += 1
        assert (number, offset) == (own[0], 100 - own[1])
        bins.remove(own)
        own[1] -= size
        if own[1]:
            bins.append(own)
    assert used <= 1.1 * sum(sizes) / 100


def test_prefix_scores_match_all_segmentations():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -2.2, "aba": -6.0, "bb": -4.0}
    trie = PrefixScores(scores)

    def best(word):
        if not word:
            return (0.0, 0)
        cuts = [(word[:k], best(word[k:])) for k in range(1, len(word) + 1) if word[:k] in scores or k == 1]
        return max((scores.get(p, trie.unknown) + s, n - 1) for p, (s, n) in cuts)

    rng = random.Random(4)
    for _ in range(300):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
        assert trie.count(word) == -best(word)[1]
    assert trie._alone("abab") == trie.count("abab")


def test_scores_of_a_unigram_model_stay():
    assert log_probabilities({"a": -1.5, "b": -2.0}) == {"a": -1.5, "b": -2.0}
    ranked = log_probabilities({"b": -1.0, "a": 0.0})
    assert abs(sum(map(math.exp, ranked.values())) - 1) < 1e-12 and ranked["a"] > ranked["b"]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)

    def text(toxic):
        words = [rng.choice("one two three four five six seven eight".split()) for _ in range(60)]
        return " ".join(words + ["vile", "nasty"] * toxic)  # invented texts

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)] + [(1000, None, None), (1001, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(df, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(600, 900))
    assert scores[1000] == scores[1001] == 0
    for r in toxicity.toxicity_scores(df, model).join(df, "doc_id").where("toxic = 1").collect():
        found = [r.text[p.start : p.end] for p in r.passages]
        assert found and all(set(f.split()) <= {"vile", "nasty"} for f in found)


def test_passages_are_maximal():
    assert toxicity.passages([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


@pytest.mark.parametrize("page, want", [
    ('<body class="page right-sidebar"><nav>Menu</nav><article>All of it</article></body>', "All of it"),
    ('<body><article class="post category-social">All of it</article></body>', "All of it"),
    ('<body><form id="aspnetForm"><nav>Menu</nav><article>All of it</article></form></body>', "All of it"),
    ('<body><div class="content sidebar-wrap"><main>All of it</main><aside><article>Teaser</article></aside></div></body>', "All of it"),
    ('<body><article>All of it<div id="comments"><article>Nice</article></div></article></body>', "All of it"),
    ('<body><div class="has related"><article>All of it</article></div></body>', "All of it"),
    ('<body><article>All<p class="advert">Buy<p> of<li class="cookie-notice">Accept</li> <span class="ad">Now</span>it</article></body>', "All of it"),
    ('<body><article>All <a title="a > b">of</a> it<aside>No</aside><script>x = "<article>"</script></article></body>', "All of it"),
])
def test_articles_in_wrappers_stay(page, want):
    assert " ".join(text for zone, text in page_blocks(page) if zone == "article") == want


def test_a_form_around_a_page_without_article_is_the_page():
    page = "<body><form><nav>Menu</nav><div>All of the text</div></form></body>"
    assert page_blocks(page) == [("around", "Menu"), ("open", "All of the text")]
    assert page_blocks("<body><div>All of the text</div><form>Search</form></body>")[1] == ("around", "Search")


def test_broken_pages_take_linear_time():
    for part in ("<a ", '<a title="', "<script ", "<!-- ", "<div><p>", "<", "</div", "<div class='"):
        began = time.perf_counter()
        page_blocks("All of it" + part * (1_000_000 // len(part)))
        assert time.perf_counter() - began < 10


def test_the_host_decides_about_doubtful_parts_of_articles(spark):
    page = '<body><article>Page {} tells<section class="{}">{}</section></article></body>'
    often = "more of what we wrote on this site before today"
    rows = [(i, page.format(i, "related-work", often)) for i in range(4)]
    rows += [(4, page.format(4, "social-history", "only here is this told of the people who lived there"))]
    rows += [(5, page.format(5, "related-work", "a page that came three times is still one page of its host"))] * 3
    rows += [(6, "<body><div>This page came three times and marks no article of its own at all</div></body>")] * 3
    df = spark.createDataFrame([(i, "http://a.b/x", h) for i, h in rows], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in main_texts(df).collect())
    want = {i: f"Page {i} tells" for i in range(4)} | {
        4: "Page 4 tells only here is this told of the people who lived there",
        5: "Page 5 tells a page that came three times is still one page of its host",
        6: "This page came three times and marks no article of its own at all",
    }
    assert got == sorted((i, want[i]) for i, _ in rows)
    assert main_texts(df.limit(0)).count() == 0


@pytest.mark.parametrize("host_pages", [1000, 2])
def test_runs_are_counted_over_a_whole_host(spark, host_pages, monkeypatch):
    monkeypatch.setattr(main_text, "HOST_PAGES", host_pages)
    often, twice = "this line of nine words is on three pages", "while this other line of words is on two"
    texts = [f"tells {i} {often if i < 3 else ''} {twice if i > 9 else ''}" for i in range(12)]
    rows = [(i, f"http://a.b/{i}", f"<body><div>{t}</div></body>") for i, t in enumerate(texts)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"tells {i} {twice if i > 9 else ''}".strip() for i in range(12)}


@pytest.mark.parametrize("host_pages", [1000, 2])
def test_what_most_articles_of_a_host_carry_is_no_article_text(spark, host_pages, monkeypatch):
    monkeypatch.setattr(main_text, "HOST_PAGES", host_pages)
    notice, shared = "get all of our new stories by mail every morning", "a passage that three of these nine articles quote"
    own = [" ".join(f"word{i}x{k}" for k in range(30)) for i in range(9)]
    texts = [f"{own[i]} {shared}" if i < 3 else own[i] for i in range(9)]
    page = "<body><nav>Menu</nav><article><p>{}</p>{}</article></body>"
    rows = [(i, f"http://a.b/{i}", page.format(t, f"<p>{notice}</p>" if i != 4 else "")) for i, t in enumerate(texts)]
    rows += [(20 + i, f"http://c.d/{i}", page.format(f"{own[0]} {i}", "<p>The end</p>")) for i in range(4)]  # near copies
    rows += [(30 + i, f"http://e.f/{i}", page.format(own[i // 4], f"<p>{notice}</p>")) for i in range(8)]  # two different articles
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_texts(df).collect()}
    want = dict(enumerate(texts)) | {20 + i: f"{own[0]} {i} The end" for i in range(4)}
    assert got == want | {30 + i: f"{own[i // 4]} {notice}" for i in range(8)}


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav>Home</nav>{}"
        "<div class='cookie-notice'>Accept</div><footer>&copy; me</footer></body></html>"
    )
    menu = "<div>one two three four five six seven eight nine</div>"
    rows = [(1, "http://a.b/1", page.format("<article><h1>A &amp;  b</h1><p>c<b>d</b><p>e<div id=comments>Nice</div></article>"))]
    rows += [(i, f"http://a.b/{i}", page.format(f"{menu}<div><p>{i} tells</p></div>")) for i in range(2, 7)]
    rows += [(8, None, None), (9, "", "")]
    got = {r.page_id: (r.text, r.n_chars) for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ("A & b cd e", 10)
    assert got[2] == ("2 tells", 7) and got[6] == ("6 tells", 7)
    assert got[8] == got[9] == ("", 0)
