"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the vocabulary reports, in one pass over the
text, every piece that ends at each position; each report relaxes the best
score of that position (Viterbi). Pieces of usual vocabularies hold a space
mark only at their beginning, so the best path of a text is made of the best
paths of its words, and each task computes a word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from gridlens.llm.words import pieces as portions

SPACE = "▁"
# Kinds of pieces in a model file.
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
# What an unknown character costs beyond the worst piece.
_UNKNOWN_PENALTY = 10.0


class PieceEncoder(dict):
    """Encodes texts with a vocabulary; as a mapping, the ids of words met so far.

    Characters without a piece join the automaton when they are first met, at
    the score of an unknown character, and stand for their bytes' pieces.
    """

    def __init__(self, model: bytes, remembered: int = 400_000):
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only vocabularies that leave their input as it is can be decoded exactly")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.remembered = remembered
        scores = [p.score for p in proto.pieces if p.type == _NORMAL]
        top, self.unknown_score = max(scores, default=0.0), min(scores, default=0.0) - _UNKNOWN_PENALTY
        self.bytes, self.unknown, self.characters, self.raw = {}, 0, set(), []
        self.automaton = ahocorasick.Automaton()
        whole_words = True
        for i, p in enumerate(proto.pieces):
            self.raw.append(b"")
            if p.type == _BYTE:
                value = int(p.piece[3:5], 16)
                self.bytes[value], self.raw[i] = i, bytes([value])
            elif p.type == _UNKNOWN:
                self.unknown, self.raw[i] = i, " \u2047 ".encode()
            elif p.type in (_NORMAL, _USER) and p.piece:
                self.raw[i] = p.piece.replace(SPACE, " ").encode()
                self._add(p.piece, p.score if p.type == _NORMAL else len(p.piece) * top - 0.1, (i,))
                whole_words &= not re.search(f"[^{SPACE}]{SPACE}", p.piece)
        self._know(set())
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if whole_words else r"(?s).+")

    def _add(self, piece: str, score: float, ids: tuple[int, ...]) -> None:
        self.automaton.add_word(piece, (len(piece), score, ids))
        if len(piece) == 1:
            self.characters.add(piece)

    def _know(self, characters: set[str]) -> None:
        for c in characters:
            self._add(c, self.unknown_score, tuple(self.bytes[b] for b in c.encode()) if self.bytes else (self.unknown,))
        if len(self.automaton):
            self.automaton.make_automaton()

    def _learn(self, new: list[str]) -> None:
        """Finds the best paths of several words, each of which begins a path of its own."""
        text = "".join(new)
        if unknown := set(text) - self.characters:
            self._know(unknown)
        # best[i]: score of the best path up to character i; the last entry stands for the beginning.
        best, back = [-np.inf] * len(text) + [0.0], [None] * len(text)
        for end, piece in self.automaton.iter(text):
            score = best[end - piece[0]] + piece[1]
            if score > best[end]:
                best[end], back[end] = score, piece
        path, end = [], len(text) - 1
        while end >= 0:
            path.append(back[end])
            end -= back[end][0]
        for word in new:
            ids, left = (), len(word)
            while left:
                length, _, more = path.pop()
                left -= length
                if self.bytes or more != (self.unknown,) or ids[-1:] != more:  # unknown characters in a row are one
                    ids += more
            self[word] = ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        found = [self.words.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self) > self.remembered:
            self.clear()
        new = set().union(*found).difference(self)
        marked = [w for w in new if w[0] == SPACE != w[-1]]
        for first in range(0, len(marked), 2000):
            self._learn(marked[first:first + 2000])
        for word in new.difference(marked):  # without a mark before or a letter after, words would run together
            self._learn([word])
        return [np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int32) for words in found]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def encode_texts(docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Token ids of every whole text.

    Returns the columns ``keep`` and ``n_tokens, ids, exact``. ``exact`` says whether the ids
    decode to the very text: they do unless it holds the space mark U+2581
    itself (it returns as a space), or characters unknown to a vocabulary
    without byte pieces. A null text counts as empty and has no tokens. Other
    columns are ignored.

    ``model_path`` is read once on the driver; its pieces travel with the job.
    For a vocabulary of the BPE kind, scores are merge ranks, and the result is
    the path of the best total rank, which need not be what merging gives.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            for part in portions(batch, len(keep)):
                texts = part.column(len(keep)).to_pylist()
                ids = encoder.encode(texts)
                at = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(np.diff(at).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(ids))),
                     pa.array([encoder.decode(i) == t for i, t in zip(ids, texts)], pa.bool_())],
                    [*keep, "n_tokens", "ids", "exact"])

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*keep, F.coalesce("text", F.lit(""))).mapInArrow(
        encode, f"{kept}n_tokens long, ids array<int>, exact boolean")


def decode_tokens(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts that token ids stand for: ``doc_id`` and ``text``.

    Null ids give an empty text.
    """
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            texts = [encoder.decode(ids.values.to_numpy()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return encoded.select("doc_id", ids).mapInArrow(decode, f"doc_id {key}, text string")
