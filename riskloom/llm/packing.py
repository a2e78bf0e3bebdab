"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import chunks, read_bytes, stored, texts

#: Open sequences of a packing task; further ones close the fullest.
OPEN_BINS = 1024
#: Pieces that one packing task deals with; each task leaves a few sequences part empty.
PIECES_PER_TASK = 100_000
#: Token ids of so many words are remembered by each Python worker.
KNOWN_WORDS = 500_000
#: The byte-level split into pre-tokens that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of texts, as little-endian 32-bit numbers, for a byte-level tokenizer file.

    A pre-token never goes past the blank before a word, so words are encoded one
    by one and remembered. Texts with a blank before other white space, where that
    doesn't hold, are encoded whole, and those with special tokens by the file's own library.
    """

    def __init__(self, definition: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition.decode("utf-8"))
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        # Printable stand-ins for bytes: those that print stand for themselves, others follow from 256 on.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in t): i for t, i in self.whole.get_vocab().items() if t not in special}
        self.encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        if self.special.search(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        if re.search(r" \s", text):
            return array("I", self.encode(text)).tobytes()
        first, *rest = text.split(" ")
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        out = [array("I", self.encode(first)).tobytes()]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", self.encode(" " + word)).tobytes()
            out.append(ids)
        return b"".join(out)


_tokenizers: dict[int, ByteTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces to pack: doc_id, piece, start, length and ids, little-endian 32-bit numbers.

    A document is its token ids and ``end_id``. One longer than ``length`` is cut
    into pieces of that length, the first of which takes what is left over.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(docs.sparkSession, tokenizer))
    kind = docs.schema[id_col].dataType.simpleString()
    ending = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value)
        own = _tokenizers.get(key) or _tokenizers.setdefault(key, ByteTokenizer(shared.value))
        for batch in chunks(batches):
            rows, piece, start, size, tokens = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = own.ids(text.as_py()) + ending
                edges = [0, *range((len(ids) // 4 - 1) % length + 1, len(ids) // 4 + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(i), piece.append(k), start.append(a), size.append(b - a)
                    tokens.append(ids[4 * a : 4 * b])
            columns = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size)), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *columns],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return texts(docs, id_col, text_col).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


class BestFit:
    """Online best fit over a bounded number of open bins.

    Bit ``f`` of ``free`` is set while an open bin has ``f`` places left, so the
    tightest bin that takes a piece is the lowest set bit from its size on.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free, self.bins, self.opened, self.used = 0, [[] for _ in range(capacity + 1)], 0, 0

    def _take(self, left: int) -> int:
        number = self.bins[left].pop()
        if not self.bins[left]:
            self.free ^= 1 << left
        self.opened -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The bin and offset for a piece of ``size``."""
        fitting = self.free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            number = self._take(left)
        else:
            if self.opened >= self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            number, left = self.used, self.capacity
            self.used += 1
        if left > size:
            self.bins[left - size].append(number)
            self.free |= 1 << (left - size)
            self.opened += 1
        return number, self.capacity - left


def pack_pieces(pieces: DataFrame, capacity: int = 2048, open_bins: int = OPEN_BINS) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of up to ``capacity``.

    Pieces are dealt out by hash to tasks that pack on their own, so equal input
    gives equal sequences, also when a task runs again.
    """
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    order = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece")]
    dealt = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(*order)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each piece of each document and its place: doc_id, piece, start, length, ids, sequence_id, offset.

    The ``ids`` of a sequence's pieces, joined by offset, are the sequence.
    Every document ends with token 0, so null and empty texts are pieces of one
    token. Repeated rows are packed each.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer, length, 0, id_col, text_col)), length)
