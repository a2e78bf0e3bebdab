"""Token counts of texts under a unigram model, from a trie of their distinct words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.common import read_bytes, texts

#: Prefixes that each Python worker keeps; the trie starts afresh beyond.
TRIE_NODES = 3_000_000


class PrefixScores:
    """Best unigram segmentation of every prefix in a trie of words.

    ``scores`` has the log-probability of each piece. A node is named by its
    prefix and holds the best score and the fewest pieces that reach it; both
    follow from shorter prefixes, so words that begin alike share the work.
    Characters outside all pieces cost ``unknown`` and count as one piece.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.nodes: dict[str, tuple[float, int]] = {"": (0.0, 0)}
        self.terminal: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces in the best segmentation; of equal ones that with fewest pieces."""
        known = self.terminal.get(word)
        if known is not None:
            return known
        if len(word) > 1000:
            # A very long word is no shared prefix; only the last few places are kept.
            n = self._alone(word)
        else:
            nodes, at = self.nodes, len(word)
            while word[:at] not in nodes:
                at -= 1
            for end in range(at + 1, len(word) + 1):
                nodes[word[:end]] = self._best(word, end, lambda start: nodes[word[:start]])
            n = nodes[word][1]
        self.terminal[word] = n
        return n

    def _best(self, word: str, end: int, reached) -> tuple[float, int]:
        best = None
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(word[start:end])
            if score is None:
                if start < end - 1:
                    continue
                score = self.unknown
            before = reached(start)
            found = (before[0] + score, -before[1] - 1)
            if best is None or found > best:
                best = found
        return best[0], -best[1]

    def _alone(self, word: str) -> int:
        last = {0: (0.0, 0)}
        for end in range(1, len(word) + 1):
            last[end] = self._best(word, end, last.__getitem__)
            last.pop(end - self.longest, None)
        return last[len(word)][1]

    def trim(self) -> None:
        if len(self.nodes) > TRIE_NODES:
            self.nodes, self.terminal = {"": (0.0, 0)}, {}


def log_probabilities(scores: dict[str, float]) -> dict[str, float]:
    """Log-probabilities of pieces with a model's scores.

    Those of a unigram model are log-probabilities. Those of a BPE model are whole
    numbers that only rank its pieces, most frequent first; the n-th gets a share in
    proportion to 1 / n.
    """
    if any(s != round(s) for s in scores.values()):
        return scores
    total = math.log(sum(1 / n for n in range(1, len(scores) + 1)))
    return {piece: -math.log(n) - total for n, piece in enumerate(sorted(scores, key=lambda p: -scores[p]), 1)}


def piece_scores(model: bytes) -> dict[str, float]:
    """Log-probabilities of a SentencePiece model's pieces."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    normal = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    return log_probabilities({sp.id_to_piece(i): sp.get_score(i) for i in normal})


_tries: dict[int, PrefixScores] = {}


def token_counts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words (white-space separated) and n_tokens.

    ``model`` is a SentencePiece file whose pieces mark a blank as "▁". Null and
    empty texts have none of either; repeated rows are counted alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(docs.sparkSession, model))
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        trie = _tries.get(key) or _tries.setdefault(key, PrefixScores(piece_scores(shared.value)))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                trie.trim()
                own = text.as_py().split()
                words.append(len(own))
                known, total = trie.terminal.get, 0
                for w in own:
                    total += known("▁" + w) or trie.count("▁" + w)
                tokens.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return texts(docs, id_col, text_col).mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
