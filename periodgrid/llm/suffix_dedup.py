"""Removal of byte strings that repeat anywhere in a collection of texts.

A byte goes if some string of ``LENGTH`` bytes covers it and also starts earlier:
in a document with a smaller id, or earlier in the same document. Strings never
cross documents, overlaps count, and all are judged on the input.

Strings are compared by hashes, and most of them together with their neighbours:

1. A string's *anchor* is the smallest hash among its 32-byte substrings, so equal
   strings have equal anchors wherever they stand. Neighbouring strings with one
   anchor form a *block*; a text has about one block per 35 bytes.
2. Blocks are sorted by anchor, content and place through Spark's shuffle, which
   sorts on disk what memory cannot hold. A block equal to an earlier one repeats as
   a whole, which settles all of its strings.
3. Where blocks share an anchor but differ, they may share some strings, and a block of
   repetitive text may hold a string twice. Only for these are the single strings
   compared, in the order of their places.

Both sorts are read as streams. The first keeps one block in memory; the second keeps eight bytes for
each different string around the anchor that it is reading.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.llm.arrow_text import slices, text_buffer
from periodgrid.llm.tables import stored

#: Bytes of the shortest string that counts as repeated.
LENGTH = 100
#: Bytes of text that a task hashes at a time.
SLICE_BYTES = 1 << 20

_SEED = np.random.default_rng(2024)
_BYTE = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _SEED.integers(0, 2**63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_PLACE = "doc_id long, text_key int, start long, size long"
_BLOCK = ["anchor", "content", "doc_id", "text_key", "start", "size", "periodic"]


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32-byte and of the 100-byte string that start at each byte."""
    by_size, size = {1: _BYTE[data]}, 1
    for step in range(6):
        shorter = by_size[size]
        by_size[2 * size] = shorter[:-size] * _FACTOR[step] + shorter[size:]
        size *= 2
    n = len(data) - LENGTH + 1
    whole = (by_size[64][:n] * _FACTOR[7] + by_size[32][64 : 64 + n]) * _FACTOR[8] + by_size[4][96 : 96 + n]
    return _mix(by_size[32]), _mix(whole)


def _inside(ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` string starts: its text's number, and whether it ends in that text."""
    lengths = np.diff(ends)
    text = np.repeat(np.arange(len(lengths)), lengths)[:n]
    return text, np.arange(n) + LENGTH <= ends[1:][text]


def find_blocks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of the texts that ``ends`` (offsets from 0) cut ``data`` into.

    Returns anchor, content hash, text number, start within the text, number of strings, and
    whether the block may hold a string twice.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none, none.astype(bool)
    short, whole = _hashes(data)
    anchor = short
    for width in (1, 2, 4, 8, 16, 32):
        anchor = np.minimum(anchor[:-width], anchor[width:])
    anchor = np.minimum(anchor[:-5], anchor[5:])
    text, good = _inside(ends, n)
    opens = np.ones(n, bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (good[1:] != good[:-1])
    # Repetitive text has long runs of one anchor. They are cut so that a block's
    # first and last string together cover it, which makes the content hash complete.
    run = np.flatnonzero(opens)
    opens |= (np.arange(n) - np.repeat(run, np.diff(np.append(run, n)))) % LENGTH == 0
    # If a block holds a string twice, its anchor stands in it twice: some string
    # begins with the anchor, and the next one, which has lost that place, still has the same anchor.
    again = np.zeros(n, bool)
    again[:-1] = (short[: n - 1] == anchor[:-1]) & ~opens[1:]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], n) - 1
    periodic = np.logical_or.reduceat(again, first)[good[first]]
    first, last = first[good[first]], last[good[first]]
    size = last - first + 1
    content = _mix(whole[first] * _FACTOR[9] + whole[last] * _FACTOR[10] + size.astype(np.uint64))
    return anchor[first], content, text[first], first - ends[text[first]], size, periodic


def _emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
        for a, b in slices(offsets, SLICE_BYTES):
            ends = offsets[a : b + 1] - offsets[a]
            anchor, content, text, start, size, periodic = find_blocks(data[offsets[a] : offsets[b]], ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), ids[a:b][text], keys[a:b][text], start, size, periodic)],
                names=_BLOCK,
            )


def _same(columns: list[np.ndarray]) -> np.ndarray:
    """Whether each row equals the one before it in all columns; the first has none."""
    same = np.zeros(len(columns[0]), bool)
    same[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return same


def _judge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads blocks sorted by anchor, content and place; returns those that repeat or may do so in part.

    The first block of the latest content waits for the next batch, before whose rows it is put again.
    """
    lead, mixed = None, False
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in _BLOCK]
        if lead is not None:
            rows = [np.concatenate(pair) for pair in zip(lead, rows, strict=True)]
        if not len(rows[0]):
            continue
        anchor, content, doc, key, start, _, periodic = rows
        leads = ~_same([anchor, content])
        first = np.maximum.accumulate(np.where(leads, np.arange(len(leads)), 0))
        # A block at the place of the first one comes from a repeated input row, not from another text.
        repeated = (doc != doc[first]) | (key != key[first]) | (start != start[first])
        yield _places([r[repeated] for r in rows], unsure=False)
        at = np.flatnonzero(leads)
        neighbours = anchor[at][1:] == anchor[at][:-1]
        unsure = np.append(mixed, neighbours) | np.append(neighbours, False) | periodic[at]
        yield _places([r[at[:-1][unsure[:-1]]] for r in rows], unsure=True)
        lead, mixed = [r[at[-1:]] for r in rows], bool(unsure[-1])
    if mixed:
        yield _places(lead, unsure=True)


def _places(rows: list[np.ndarray], unsure: bool) -> pa.RecordBatch:
    anchor, _, doc, key, start, size, _ = rows
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (doc, key, start, size, anchor, np.full(len(doc), unsure))],
        names=["doc_id", "text_key", "start", "size", "anchor", "unsure"],
    )


def _cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each block that may repeat in part."""
    for batch in batches:
        out: dict[str, list] = {c: [] for c in ("anchor", "doc_id", "text_key", "start", "bytes")}
        held = 0
        for row in range(batch.num_rows):
            text = batch.column("text")[row].as_buffer()
            blocks = batch.column("blocks")[row].values
            doc, key = batch.column("doc_id")[row].as_py(), batch.column("text_key")[row].as_py()
            view = memoryview(text)
            for start, size, anchor in zip(*(blocks.field(c).to_pylist() for c in ("start", "size", "anchor")), strict=True):
                for column, value in zip(out.values(), (anchor, doc, key, start, bytes(view[start : start + size + LENGTH - 1])), strict=True):
                    column.append(value)
                held += size + LENGTH
            if held > 4 * SLICE_BYTES:
                yield _strings(out)
                out, held = {c: [] for c in out}, 0
        yield _strings(out)


def _strings(out: dict[str, list]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], names=list(out))


class _Seen:
    """A growing set of hashes as sorted arrays, each more than twice as long as the next, so that adding all of n takes about n log n steps."""

    def __init__(self) -> None:
        self.runs: list[np.ndarray] = []

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = np.zeros(len(values), bool)
        for run in self.runs:
            found |= run[np.minimum(np.searchsorted(run, values), len(run) - 1)] == values
        return found

    def add(self, values: np.ndarray) -> None:
        if len(values):
            self.runs.append(np.sort(values))
        while len(self.runs) > 1 and len(self.runs[-2]) <= 2 * len(self.runs[-1]):
            last = self.runs.pop()
            self.runs[-1] = np.sort(np.concatenate((self.runs[-1], last)), kind="stable")


def _judge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads blocks sorted by anchor and place; returns the runs of strings that came before.

    Strings of the last anchor are remembered, as its blocks may go on in the next batch.
    """
    last, seen, place = None, _Seen(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_buffer(batch.column("bytes"))
        anchors, docs, keys, starts = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "doc_id", "text_key", "start")
        )
        twin = _same([anchors, docs, keys, starts])  # from a repeated input row
        twin[0] = place == (anchors[0], docs[0], keys[0], starts[0])
        place = (anchors[-1], docs[-1], keys[-1], starts[-1])
        for a, b in slices(offsets, SLICE_BYTES):
            ends = offsets[a : b + 1] - offsets[a]
            _, whole = _hashes(data[offsets[a] : offsets[b]])
            block, good = _inside(ends, len(whole))
            at = np.flatnonzero(good & ~twin[a:b][block])
            whole, block = whole[at], block[at] + a
            order = np.argsort(whole, kind="stable")
            repeated = np.zeros(len(whole), bool)
            repeated[order] = _same([whole[order]])
            if anchors[a] == last:
                repeated |= seen.holds(whole)
            if not anchors[a] == last == anchors[b - 1]:
                seen = _Seen()
            last = anchors[b - 1]
            seen.add(whole[(anchors[block] == last) & ~repeated])
            begins = repeated.copy()
            begins[1:] &= ~repeated[:-1] | (block[1:] != block[:-1])
            stops = repeated.copy()
            stops[:-1] &= ~repeated[1:] | (block[1:] != block[:-1])
            first, final = np.flatnonzero(begins), np.flatnonzero(stops)
            own = block[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (docs[own], keys[own], starts[own] + at[first] - ends[own - a], final - first + 1)],
                names=["doc_id", "text_key", "start", "size"],
            )


def _widened(text: memoryview, start: int, end: int) -> tuple[int, int]:
    """The run from ``start`` to ``end``, grown until it cuts no UTF-8 character."""
    while 0 < start < len(text) and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _remove(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        texts, runs = batch.column("text"), batch.column("runs")
        for row in range(batch.num_rows):
            text, parts, end, removed, spans = memoryview(texts[row].as_buffer()), [], 0, 0, 0
            if runs[row].is_valid:
                start, size = (runs[row].values.field(c).to_numpy() for c in ("start", "size"))
                order = np.argsort(start, kind="stable")
                for a, b in zip(start[order].tolist(), (start + size + LENGTH - 1)[order].tolist(), strict=True):
                    if whole_characters:
                        a, b = _widened(text, a, b)
                    if a > end or not spans:
                        parts.append(text[end:a])
                        spans, removed, end = spans + 1, removed + b - a, b
                    elif b > end:
                        removed, end = removed + b - end, b
            parts.append(text[end:])
            for column, value in zip(out.values(), (len(text), removed, spans, b"".join(parts)), strict=True):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True))],
            names=["row", *out],
        )


def cut_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", whole_characters: bool = False) -> DataFrame:
    """What is left of each text once repeated strings of :data:`LENGTH` bytes are gone.

    With ``whole_characters``, characters that such a string covers in part go as well, so what is left can be read as text.

    Returns one row per input row: ``row`` (a struct of all its columns but the text),
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the bytes left).

    * A null text is empty; a text shorter than :data:`LENGTH` bytes stays whole.
    * Rows without an id come after all others. Different texts with one id are ordered by
      a checksum; rows that repeat both id and text count as one document, so neither loses anything to the other.
    * Other columns may have any names.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.hash(text).alias("text_key"),
        text.cast("binary").alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != text_column)).alias("row"),
    )
    place = ["doc_id", "text_key", "start"]
    plain = texts.select("doc_id", "text_key", "text")
    blocks = plain.mapInArrow(_emit_blocks, f"anchor long, content long, {_PLACE}, periodic boolean")
    judged = stored(
        blocks.repartition("anchor")
        .sortWithinPartitions("anchor", "content", *place)
        .mapInArrow(_judge_blocks, f"{_PLACE}, anchor long, unsure boolean"),
        "repeated-blocks",
    )
    unsure = judged.where("unsure").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "size", "anchor")).alias("blocks")
    )
    strings = (
        plain.join(unsure.hint("shuffle_hash"), ["doc_id", "text_key"])
        .mapInArrow(_cut_strings, "anchor long, doc_id long, text_key int, start long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", *place)
        .mapInArrow(_judge_strings, _PLACE)
    )
    runs = (
        judged.where("not unsure").select(*place, "size").unionByName(strings)
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    )
    schema = texts.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return texts.join(runs.hint("shuffle_hash"), ["doc_id", "text_key"], "left").select("row", "text", "runs").mapInArrow(
        partial(_remove, whole_characters=whole_characters), schema
    )
