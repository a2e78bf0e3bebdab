"""Encoding and decoding with a SentencePiece BPE model, many words at a time."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.common import chunks, read_bytes, texts

#: What stands for a blank in pieces.
BLANK = "▁"
#: Encoded words that each Python worker remembers.
KNOWN_WORDS = 400_000
NONE = np.iinfo(np.int32).max


class PieceModel:
    """Merges of a BPE model with byte fallback and no text normalisation.

    A text is cut before each run of blanks; no piece goes past such a cut, so its
    words are encoded apart, each distinct one once.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        normal = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        pieces = {sp.id_to_piece(i): i for i in normal}
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("the model has pieces that go from one word into the next")
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Symbols: the pieces, then characters that only occur inside pieces.
        symbols = dict(pieces)
        for c in sorted({c for p in pieces for c in p} - set(pieces)):
            symbols[c] = size + len(symbols)
        self.unknown = 2 * size + len(symbols)  # from here on a symbol is a character beyond the model
        self.of_char = np.arange(0x110000, dtype=np.int64) + self.unknown
        for s, i in symbols.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i
        scores = np.full(size, -np.inf)
        scores[normal] = [sp.get_score(i) for i in normal]
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        merges = {
            symbols[p[:k]] * self.unknown + symbols[p[k:]]: i
            for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        self.text = {i: p.replace(BLANK, " ").encode() for p, i in pieces.items()}
        self.text |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.digits = {i: str(i).encode() for i in self.text}
        self.into = merges
        self.ids_of: dict[str, bytes] = {}
        self.text_of: dict[str, bytes] = {}

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair of symbols becomes and the rank of that merge, ``NONE`` where there is none."""
        key = np.where((left < self.unknown) & (right < self.unknown), left * self.unknown + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        into = np.where(self.pairs[at] == key, self.merged[at], -1)
        return into, np.where(into >= 0, self.rank[into], NONE)

    def _one_by_one(self, word: str) -> list[int]:
        """Merge the leftmost best pair again and again: for words where merges compete."""
        import heapq

        sym = self.of_char[[ord(c) for c in word]].tolist()
        after, before = [*range(1, len(sym)), -1], [*range(-1, len(sym) - 1)]
        into = self.into
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and max(sym[i], sym[after[i]]) < self.unknown:
                new = into.get(sym[i] * self.unknown + sym[after[i]])
                if new is not None:
                    heapq.heappush(heap, (int(self.rank[new]), i, sym[i], sym[after[i]]))

        for i in range(len(sym)):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if sym[i] != a or j < 0 or sym[j] != b:
                continue
            sym[i], sym[j], after[i] = into[a * self.unknown + b], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in sym if s >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Symbols of each word after all merges.

        Each round finds the best merge of every word and applies it at all its
        places from the left at once. Where a merge next to another would open a
        better or equal one, order matters, and the word is merged step by step.
        """
        lengths = np.array([len(w) for w in words], np.int64)
        sym = self.of_char[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]
        word = np.repeat(np.arange(len(words)), lengths)
        done_sym, done_word, competing = [], [], set()
        last = np.full(len(words), -1, np.int64)
        while len(sym):
            into, rank = self._merge(sym[:-1], sym[1:])
            rank = np.append(np.where(word[:-1] == word[1:], rank, NONE), NONE)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank, starts)
            owner = word[starts]
            competing.update(owner[(best <= last[owner])].tolist())
            last[owner] = best
            per_symbol = np.repeat(best, np.diff(np.append(starts, len(sym))))
            open_ = per_symbol != NONE
            done_sym.append(sym[~open_]), done_word.append(word[~open_])
            hit = (rank == per_symbol) & open_
            # Of pairs that overlap in a row, take the first, third and so on.
            at = np.flatnonzero(hit)
            if len(at):
                runs = np.concatenate(([True], np.diff(at) > 1))
                first = at[runs][np.cumsum(runs) - 1]
                at = at[(at - first) % 2 == 0]
                new = into[at]
                close = np.flatnonzero(np.diff(at) == 2)
                if len(close):
                    _, r = self._merge(new[close], sym[at[close] + 2])
                    competing.update(word[at[close[r <= rank[at[close]]]]].tolist())
                sym = sym.copy()
                sym[at] = new
                open_[at + 1] = False
            sym, word = sym[open_], word[open_]
        sym, word = np.concatenate([*done_sym, sym]), np.concatenate([*done_word, word])
        sym = sym[np.argsort(word, kind="stable")]
        counts = np.bincount(word, minlength=len(words))
        ends = np.cumsum(counts)
        flat = sym.tolist()
        out = [flat[e - n : e] for e, n in zip(ends.tolist(), counts.tolist())]
        for i in competing:
            out[i] = self._one_by_one(words[i])
        return out

    def _learn(self, words: list[str]) -> None:
        digits, text = self.digits.__getitem__, self.text.__getitem__
        for word, symbols in zip(words, self.encode_words([BLANK + w for w in words])):
            try:
                self.ids_of[word] = b",".join(map(digits, symbols))
            except KeyError:  # characters beyond the model become their bytes
                symbols = self._with_bytes(word, symbols)
                self.ids_of[word] = b",".join(map(digits, symbols))
            self.text_of[word] = b"".join(map(text, symbols))

    def _with_bytes(self, word: str, symbols: list[int]) -> list[int]:
        chars = {int(self.of_char[ord(c)]): c for c in word}
        return [
            i for s in symbols
            for i in ((s,) if s in self.text else map(self.byte_ids.__getitem__, chars[s].encode("utf-8", "surrogatepass")))
        ]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids: pieces joined, byte pieces as bytes, without the blank put before the text."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode("utf-8", "replace")

    def split(self, text: str) -> list[str]:
        """Words of a text with a blank put before it; each lacks the first of its blanks."""
        marked = BLANK + text.replace(" ", BLANK)
        if BLANK + BLANK not in marked:
            return marked.split(BLANK)[1:]
        return [w[1:] for w in re.findall(f"{BLANK}+[^{BLANK}]*", marked)]

    def encode(self, many: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids in decimal, joined by commas, and the text decoded from them."""
        split = [self.split(t) if t else [] for t in many]
        if len(self.ids_of) > KNOWN_WORDS:
            self.ids_of.clear(), self.text_of.clear()
        new = set().union(*split).difference(self.ids_of)
        if new:
            self._learn(list(new))
        for words in split:
            yield b",".join(map(self.ids_of.__getitem__, words)), b"".join(map(self.text_of.__getitem__, words))[1:]


_models: dict[int, PieceModel] = {}


def _model(definition: bytes) -> PieceModel:
    """A model that each Python worker builds once."""
    key = zlib.crc32(definition)
    return _models.get(key) or _models.setdefault(key, PieceModel(definition))


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ids, the whole text's SentencePiece ids. Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(docs.sparkSession, model))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _model(shared.value)
        for batch in chunks(batches):
            ids = [[int(i) for i in joined.split(b",") if i] for joined, _ in own.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return texts(docs, id_col, text_col).mapInArrow(encode, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ids: doc_id and the text that the ids stand for. Null ids have an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_bytes(encoded.sparkSession, model))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _model(shared.value)
        for batch in chunks(batches, "ids"):
            found = [own.decode(ids or ()) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(encoded[id_col].alias("doc_id"), encoded[ids_col].alias("ids")).mapInArrow(decode, f"doc_id {kind}, text string")


def sentence_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the
    text that they decode to. Null and empty texts have no ids; repeated rows come out alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(docs.sparkSession, model))
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _model(shared.value)
        for batch in chunks(batches):
            counts, ids, decoded = [], [], []
            for joined, text in own.encode(batch.column("text").to_pylist()):
                counts.append(joined.count(b",") + 1 if joined else 0)
                ids.append(hashlib.sha256(joined).hexdigest())
                decoded.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return texts(docs, id_col, text_col).mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
