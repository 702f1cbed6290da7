"""Encoding with SentencePiece vocabularies by a streaming Viterbi search, and decoding.

The search finds the pieces with the highest total log probability. It looks back only as far as the longest piece,
and hands out ids as soon as all paths that may still win agree on a boundary, so
a text of any length takes little memory. No piece continues over the start of a new word, so paths always agree
there; what was found for a word therefore holds wherever it recurs, and is remembered.

A vocabulary of merges has ranks in place of probabilities; by Zipf's law, a piece of rank r is taken to
have a probability in proportion to 1 / (r + 2), and those of all pieces add up to 1. Characters without a piece become bytes, so every text comes back as it was.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

SPACE = "▁"
#: Log probability of a byte that stands for part of a character.
BYTE_SCORE = -25.0
#: Words that a task remembers, and the characters after which a search looks for an agreed boundary.
KNOWN_WORDS, STRIDE = 500_000, 256

#: What begins like the characters up to here: longer pieces by their next character, and the log probability and
#: ids of the piece that ends here (none if there is no such piece).
Node = tuple[dict, float, tuple[int, ...]]


class PieceEncoder(dict):
    """Ids of words as little-endian 32-bit integers, found by :meth:`search` when first looked up."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        super().__init__()
        self.byte: dict[int, int] = {}
        self.bytes: list[bytes] = []
        scored: dict[str, tuple[float, tuple[int, ...]]] = {}
        whole = math.log(sum(1 / (2 - score) for _, score in pieces if score < 0) or 1)
        for number, (piece, score) in enumerate(pieces):
            if re.fullmatch("<0x[0-9A-F]{2}>", piece):
                self.byte[int(piece[3:5], 16)] = number
                self.bytes.append(bytes([int(piece[3:5], 16)]))
                continue
            written = piece.replace(SPACE, " ")
            self.bytes.append(written.encode())
            if score < 0:
                scored[written] = (-math.log(2 - score) - whole, (number,))
        self.longest = max(map(len, scored), default=1)
        self.tree: dict[str, Node] = {}
        for written in sorted({p[:n] for p in scored for n in range(1, len(p) + 1)}, key=len):
            node = ({}, *scored.get(written, (-math.inf, ())))
            self._children(written[:-1])[written[-1]] = node if len(written) > 1 or node[2] else ({}, *self._spelled(written))
        # Words begin at spaces and, unless the vocabulary has pieces across them, at line breaks.
        lines = not any("\n" in p for p in scored)
        self.words = re.compile(" +[^ \n]*|\n+|[^ \n]+" if lines else " +[^ ]*").findall

    def _children(self, written: str) -> dict[str, Node]:
        children = self.tree
        for character in written:
            children = children[character][0]
        return children

    def _spelled(self, character: str) -> tuple[float, tuple[int, ...]]:
        """A character without a piece of its own, in bytes."""
        spelled = character.encode()
        return BYTE_SCORE * len(spelled), tuple(self.byte[b] for b in spelled)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids = array("i", self.search(word)).tobytes()
        return ids

    def search(self, text: str) -> Iterator[int]:
        """The ids of the best pieces of ``text``, each as soon as it is certain."""
        # best, back and ids hold what is known of the places from ``done`` on; those before ``at`` have been left.
        tree, longest, size, done, at = self.tree, self.longest, len(text), 0, 0
        best, back, ids = [0.0], [0], [()]
        while at < size:
            stop = min(at + STRIDE, size)
            room = min(stop + longest, size) + 1 - done - len(best)
            best += [-math.inf] * room
            back += [0] * room
            ids += [()] * room
            for start in range(at, stop):
                here, children, end = best[start - done], tree, start - done
                if text[start] not in tree:
                    tree[text[start]] = ({}, *self._spelled(text[start]))
                for character in text[start : start + longest]:
                    node = children.get(character)
                    if node is None:
                        break
                    end += 1
                    children, score, found = node
                    if here + score > best[end]:
                        best[end], back[end], ids[end] = here + score, start - done, found
                    if not children:
                        break
            at = stop
            # Paths that may still win end behind the last place left. They are followed back until they agree.
            live = {end for end in range(at - done, len(best)) if best[end] > -math.inf}
            while len(live) > 1:
                last = max(live)
                live.remove(last)
                live.add(back[last])
            agreed = place = live.pop()
            path = []
            while place:
                path.append(ids[place])
                place = back[place]
            for found in reversed(path):
                yield from found
            best, ids = best[agreed:], ids[agreed:]
            back = [b - agreed for b in back[agreed:]]
            back[0] = 0
            done += agreed

    def encode(self, text: str) -> bytes:
        """Ids of a text, which is put after a space, as the vocabulary's words are."""
        return b"".join(map(self.__getitem__, self.words(" " + text))) if text else b""

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def _encoder(pieces: tuple[tuple[str, float], ...]) -> PieceEncoder:
    return PieceEncoder(list(pieces))


def _encode(batches: Iterator[pa.RecordBatch], pieces: tuple) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(pieces)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [encoder.encode(text) for text in part.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("row"), ids], names=["row", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], pieces: tuple) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(pieces)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            column = part.column("ids")
            ends = column.offsets.to_numpy()
            ids = column.values.to_numpy()[ends[0] : ends[-1]].tolist()
            ends = (ends - ends[0]).tolist()
            texts = [encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column("row"), column, pa.array(texts, pa.string())], names=["row", "ids", "text"])


def read_pieces(model_file: str | None = None) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a vocabulary file; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()))


def encode(texts: DataFrame, pieces: tuple[tuple[str, float], ...], text_column: str = "text") -> DataFrame:
    """``row``, a struct of all columns of ``texts`` but the text, and ``ids``. A null or empty text has none."""
    rest = [F.col(f"`{c}`") for c in texts.columns if c != text_column]
    rows = texts.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(partial(_encode, pieces=pieces), rows.select("row").schema.add("ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, pieces: tuple[tuple[str, float], ...]) -> DataFrame:
    """Adds ``text`` to ``row`` and ``ids``."""
    return encoded.select("row", "ids").mapInArrow(partial(_decode, pieces=pieces), encoded.select("row", "ids").schema.add("text", "string"))
