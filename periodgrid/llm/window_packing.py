"""Packing of tokenised documents into training windows of a fixed size.

Documents arrive one after another. Whole windows are cut from the front of a long one, and what
remains goes to the open window where it leaves the fewest windows equally full: the packer keeps, in an array, how many open
windows have each fill level, and takes the level that makes the sum of the squared counts smallest.
Varied levels mean that a later document is likely to fit exactly.

Windows still open at the end (or when too many are open) are completed by cutting up the emptiest of them,
so each task leaves at most one window with padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.llm.arrow_text import slices, text_buffer
from periodgrid.llm.word_encoder import WordEncoder

#: Token ids in a window, and the id put after each document.
WINDOW, END_OF_TEXT = 2048, 1
#: Open windows of a task. They take about 8 KB each.
MOST_OPEN = 4096
#: Token ids that a task gathers before it hands pieces on, and bytes of text that it encodes at a time.
OUT_IDS, SLICE_BYTES = 1 << 20, 1 << 20

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: A piece of a document: its id, place and ids, and how many ids the whole document has.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Sum-of-squares packing; ``emit`` gets the pieces of each window once it is complete."""

    def __init__(self, emit: Callable[[list[Piece]], None], size: int = WINDOW, most_open: int = MOST_OPEN) -> None:
        self.emit, self.size, self.most_open = emit, size, most_open
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, document: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            self.emit([(document, at, ids[at : at + self.size], len(ids))])
        if whole < len(ids):
            self.place((document, whole, ids[whole:], len(ids)))
        if self.count.sum() > self.most_open:
            self.complete()

    def place(self, piece: Piece) -> None:
        n = len(piece[2])
        # A window that moves from level h to h + n changes the sum of squares by 2 * (count[h + n] - count[h] + 1).
        # Level 0 stands for a new window, and full windows are not counted.
        change = 2 * (self.count[n:] - self.count[: self.size - n + 1] + 1)
        change[0], change[-1] = 2 * self.count[n] + 1, 1 - 2 * self.count[self.size - n]
        change[1:][self.count[1 : self.size - n + 1] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self.take(level) if level else []
        self.put([*window, piece], level + n)

    def take(self, level: int) -> list[Piece]:
        self.count[level] -= 1
        return self.open[level].pop()

    def put(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self.emit(window)
        elif level:
            self.count[level] += 1
            self.open[level].append(window)

    def complete(self) -> None:
        """Fills the fullest windows with cuts from the emptiest, until at most one is open."""
        while self.count.sum() > 1:
            levels = np.flatnonzero(self.count)
            full, empty = int(levels[-1]), int(levels[0])
            target, source = self.take(full), self.take(empty)
            while source and full < self.size:
                document, start, ids, total = source.pop()
                cut = max(0, len(ids) - (self.size - full))
                if cut:
                    source.append((document, start, ids[:cut], total))
                target.append((document, start + cut, ids[cut:], total))
                full, empty = full + len(ids) - cut, empty - len(ids) + cut
            self.put(target, full)
            self.put(source, empty)

    def finish(self) -> None:
        self.complete()
        for windows in self.open.values():
            for window in windows:
                self.emit(window)
        self.open.clear()


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder, first = _encoder(tokenizer), TaskContext.get().partitionId() << 32
    done: list[list[Piece]] = []
    packer = Packer(done.append)

    def rows() -> pa.RecordBatch:
        nonlocal first
        out: list[tuple] = []
        for window in done:
            offset = 0
            for document, start, ids, total in window:
                out.append((document, start, len(ids), ids.astype("<u4").tobytes(), total, first, offset))
                offset += len(ids)
            first += 1
        done.clear()
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*out, strict=True)) if out else [()] * len(kinds)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        documents = batch.column("doc_id").to_pylist()
        for a, b in slices(offsets, SLICE_BYTES):
            texts = [data[offsets[i] : offsets[i + 1]].tobytes() for i in range(a, b)]
            for document, ids in zip(documents[a:b], encoder.encode(texts), strict=True):
                packer.add(document, np.append(ids, np.uint32(END_OF_TEXT)))
            if len(done) * WINDOW > OUT_IDS:
                yield rows()
    packer.finish()
    yield rows()


def pack(documents: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers; ``start`` is its place in the document and
    ``offset`` that in the sequence. Every id of every document lies in exactly one piece.
    A null text is empty and has only its end mark. Rows with repeated or missing ids are packed like any others.

    ``tokenizer_file`` is read once, where the job starts; it defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInArrow(partial(_pack, tokenizer=tokenizer), SCHEMA)
