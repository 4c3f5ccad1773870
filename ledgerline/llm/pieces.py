"""SentencePiece encoding and decoding, one pass over the text for each word.

An Aho-Corasick automaton over all pieces reads the text once.  At each
position it reports, along its output links, every piece that ends there, and
each of these relaxes the best split up to that position.

For unigram models the best split has the highest summed score.  For
byte-pair models scores are merge ranks, not likelihoods: there a piece may
follow another only if merging their joined text gives these two again, which
leaves exactly one split, the one that merging the whole text gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
_LETTER, _STOP = "[A-Za-zÀ-ÖØ-öø-ɏ]", "[.,;:!?*%&$#|]"


class PieceModel:
    """Encoder and decoder of one model file's content.

    Supports unigram and byte-pair models with identity normalisation, without
    user-defined symbols, and with white space at the start of pieces.
    """

    def __init__(self, content: bytes, most_words: int = 500_000) -> None:
        model = model_pb2.ModelProto.FromString(content)
        kinds = {p.type for p in model.pieces}
        if (model.trainer_spec.model_type not in (_UNIGRAM, _BPE) or 4 in kinds
                or model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces
                or any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)):
            raise ValueError("this kind of SentencePiece model is not supported")
        self.merges = model.trainer_spec.model_type == _BPE
        self.prefix = model.normalizer_spec.add_dummy_prefix
        self.names = [p.piece if p.type == _NORMAL else "" for p in model.pieces]
        self.scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        self.bytes_of = {i: int(p.piece[3:-1], 16) for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.byte_ids = {b: i for i, b in self.bytes_of.items()}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN)
        self.unknown_score = min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Pieces have white space only in front, so none reaches into the next word.
        units = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        if self.byte_ids and not any(re.search(_LETTER + _STOP, piece) for piece in self.scores):
            # None reaches from a letter over a stop either, which leaves fewer different units.
            units = f"{SPACE}*[^{SPACE}]*?{_LETTER}(?={_STOP})|{units}"
        self.units = re.compile(units)
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(model.pieces):
            if p.type == _NORMAL:
                self.automaton.add_word(p.piece, (i, p.piece, p.score))
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}
        self.stable: dict[tuple[str, str], bool] = {}
        self.most_words = most_words

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null text has none."""
        if not text:
            return np.empty(0, np.int32)
        words = self.units.findall((SPACE if self.prefix else "") + text.replace(" ", SPACE))
        if len(self.known) > self.most_words:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = np.array(self._split(word), np.int32).tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        data = b"".join(
            bytes([self.bytes_of[i]]) if i in self.bytes_of else self.names[i].replace(SPACE, " ").encode()
            for i in ids.tolist())
        text = data.decode(errors="replace")
        return text.removeprefix(" ") if self.prefix else text

    def _split(self, word: str) -> list[int]:
        ending: list[list[tuple[int, str, float]]] = [
            [] if c in self.scores else [(-1, c, self.unknown_score)] for c in word]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        best, last = [0.0] + [-np.inf] * len(word), [None] * (len(word) + 1)
        for end, pieces in enumerate(ending, 1):
            for piece in pieces:
                start = end - len(piece[1])
                score = best[start] + (0.0 if self.merges else piece[2])
                if score > best[end] and (not self.merges or not start or self._stay_apart(last[start], piece)):
                    best[end], last[end] = score, piece
        return self._ids(last)

    def _ids(self, last: list) -> list[int]:
        ids: list[int] = []
        at = len(last) - 1
        while at:
            i, piece, _ = last[at]
            if i >= 0:
                ids.append(i)
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(piece.encode())]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            at -= len(piece)
        return ids[::-1]

    def _stay_apart(self, a: tuple, b: tuple) -> bool:
        """Whether merging the joined text of two pieces ends in these two."""
        pair = a[1], b[1]
        if pair not in self.stable:
            if len(self.stable) > self.most_words:
                self.stable.clear()
            self.stable[pair] = self._merged("".join(pair)) == list(pair)
        return self.stable[pair]

    def _merged(self, text: str) -> list[str]:
        """Merge the neighbours whose joined piece scores highest, the leftmost first, while there are any."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            i = min(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


@lru_cache(maxsize=1)
def shared_model(content: bytes) -> PieceModel:
    """The model of this process, which keeps the words it knows from task to task."""
    return PieceModel(content)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_ids, ids, round_trip`` for each row of ``docs``.

    ``round_trip`` tells whether decoding gives the text back.  It is false
    only where the text itself holds the character that stands for a space, or
    one that a model without byte pieces does not know.  A null text has no ids.
    """
    with open(model_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared_model(content.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist()
                ids = [model.encode(t) for t in texts]
                offsets = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    pa.array([model.decode(i) == (t or "") for i, t in zip(ids, texts)]),
                ], ["doc_id", "n_ids", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_ids long, ids array<int>, round_trip boolean")
