"""Token-level formatting of conversations for training.

A conversation becomes one sequence of token ids. Role and text of each turn are encoded apart and joined with
reserved ids that no text can produce. Running sums of segment lengths then say which
tokens an assistant wrote, which are those that training should learn from.

When a sequence is written out as text, reserved ids become control strings. Such strings inside a text
are therefore escaped by a backslash after their first character, which :func:`unescape` takes away again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Reserved ids above the vocabulary: start of a turn, start of its text, end of the turn.
TURN, TEXT, END = 50257, 50258, 50259
CONTROL = {TURN: "<|turn|>", TEXT: "<|text|>", END: "<|end|>"}
#: Control strings of this and other common templates, without their first characters.
_CONTROL = re.compile(r"(<)(\\*)(\|[a-z_]+\|>|/?s>)|(\[)(\\*)(/?INST\])")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"{m[1] or m[4]}\\{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"{m[1] or m[4]}{(m[2] or m[5] or '')[1:]}{m[3] or m[6]}", text)


@lru_cache(maxsize=1)
def _encoding(ranks: str):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _format(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encode = _encoding(ranks).encode_ordinary
    for batch in batches:
        sequences, learned = [], []
        for turns in batch.column("turns").to_pylist():
            segments, own = [], []
            for turn in turns:
                segments += [[TURN], encode(escape(turn["role"])), [TEXT], encode(escape(turn["text"])), [END]]
                own += [False, False, False, turn["role"] == "assistant", False]
            ends = np.cumsum([len(s) for s in segments])
            sequences.append([i for s in segments for i in s])
            learned.append([{"start": int(e) - len(s), "end": int(e)} for s, e, o in zip(segments, ends, own, strict=True) if o])
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(sequences, pa.list_(pa.int32())), pa.array(learned, spans)], names=["conv_id", "ids", "learned"]
        )


def _read(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(ranks)

    def decode(ids: list[int]) -> str:
        return encoding.decode_bytes(ids).decode()

    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns, learned, written = [], [], []
        for ids, spans in zip(batch.column("ids").to_pylist(), batch.column("learned").to_pylist(), strict=True):
            found, line, at = [], [], 0
            while at < len(ids):
                middle, end = ids.index(TEXT, at), ids.index(END, at)
                role, text = decode(ids[at + 1 : middle]), decode(ids[middle + 1 : end])
                found.append({"role": unescape(role), "text": unescape(text)})
                line += [CONTROL[TURN], role, CONTROL[TEXT], text, CONTROL[END]]
                at = end + 1
            turns.append(found)
            written.append("".join(line))
            learned.append("".join(unescape(decode(ids[s["start"] : s["end"]])) for s in spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(turns, turns_type), pa.array(learned, pa.string()), pa.array(written, pa.string())],
            names=["conv_id", "turns", "learned_text", "formatted"],
        )


def _ranks(vocabulary: str | None) -> str:
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its token ids and the spans of them to learn from.

    Turns are ordered by number, those without one first, and equal numbers by role and text.
    A null role or text is empty. Rows without a conversation id form one conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    kind = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(
        partial(_format, ranks=_ranks(vocabulary)), f"conv_id {kind}, ids array<int>, learned array<struct<start:int,end:int>>"
    )


def read_conversations(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What token sequences say: their turns, the text to learn from, and the sequence written out as text."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, turns array<struct<role:string,text:string>>, learned_text string, formatted string"
    return formatted.mapInArrow(partial(_read, ranks=_ranks(vocabulary)), schema)
