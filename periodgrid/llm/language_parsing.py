"""Tells the language of a text by how few phrases of known text it takes to write it.

A text is parsed into phrases: each is the longest string from here on that also stands in a sample of a language. The closer the
language, the longer its matches and the fewer the phrases. As a longer sample offers longer matches by chance, a phrase costs as many
bits as it takes to name a place in the sample; the language with the fewest bits per letter wins.

A suffix automaton holds all strings of a sample: following a text from its root, one transition per letter, finds the longest match
without looking back. Many texts and all languages are followed at once, one letter each per step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts per language that are learned from, and characters taken of each. This bounds what the driver gets.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 160, 400
#: Letters that are told apart; rarer ones share their numbers. 0 is all that is no letter, and 63 letters that no sample has.
LETTERS, BREAK, UNKNOWN = 62, 0, 63
#: Letters after which a parse starts anew, so that long texts are parsed in parallel, and how many are followed at once.
PIECE, AT_ONCE = 1024, 1 << 15
#: The answer for texts without letters.
UNDETERMINED = "und"


@dataclass
class Model:
    """Suffix automata of all languages in common arrays.

    A state's transitions stand in ``target`` from ``first`` on, in the order of their letters, which are the bits of ``letters``.
    """

    languages: list[str]
    letter_of: np.ndarray
    letters: np.ndarray
    first: np.ndarray
    target: np.ndarray
    root: np.ndarray
    bits: np.ndarray


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads every substring of ``text`` from state 0."""
    moves: list[dict[int, int]] = [{}]
    longest, shorter, last = [0], [-1], 0
    for letter in text:
        new, at = len(moves), last
        moves.append({})
        longest.append(longest[last] + 1)
        shorter.append(0)
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = shorter[at]
        if at >= 0:
            there = moves[at][letter]
            if longest[there] > longest[at] + 1:
                # Only the shorter strings of that state also end here: they get a state of their own.
                split = len(moves)
                moves.append(dict(moves[there]))
                longest.append(longest[at] + 1)
                shorter.append(shorter[there])
                shorter[there] = split
                while at >= 0 and moves[at].get(letter) == there:
                    moves[at][letter] = split
                    at = shorter[at]
                there = split
            shorter[new] = there
        last = new
    return moves


def number_letters(samples: dict[str, list[str]]) -> np.ndarray:
    """The number of every character: the most frequent letters of the samples have their own."""
    seen = Counter(c for texts in samples.values() for text in texts for c in text.lower() if c.isalpha())
    rank = {c: 1 + at % LETTERS for at, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0])))}
    letters = (chr(c).lower()[0] if chr(c).isalpha() else "" for c in range(0x32000))
    return np.array([rank.get(c, UNKNOWN) if c else BREAK for c in letters], np.uint8)


def read_letters(texts: list[str], letter_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts' letters, with one break for whatever lies between words, and where each text ends."""
    points = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "replace"), np.uint32)
    numbers = letter_of[np.minimum(points, len(letter_of) - 1)]
    ends = np.cumsum([len(t) + 1 for t in texts])
    keep = numbers != BREAK
    keep[1:] |= keep[:-1]
    return numbers[keep], np.cumsum(keep)[ends - 1] if texts else np.zeros(0, np.int64)


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> Model:
    """A model of each non-null language, from at most :data:`SAMPLE_TEXTS` parts of different texts.

    Texts are chosen by their hash, so copies count once and the same table always gives the same model.
    """
    text, code = F.col(text_column), F.xxhash64(text_column)
    start = F.pmod(F.shiftright(code, 20), F.greatest(F.length(text) - SAMPLE_CHARACTERS, F.lit(1))).cast("int") + 1
    part = F.struct(code.alias("code"), F.substring(text, start, F.lit(SAMPLE_CHARACTERS)).alias("part"))
    chosen = (
        labelled.where(F.col(language_column).isNotNull() & text.isNotNull())
        .groupBy(F.col(language_column).cast("string").alias("language"), F.pmod(code, F.lit(SAMPLE_TEXTS)).alias("place")).agg(F.min(part).alias("chosen"))
        .select("language", "chosen.*").collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen):
        samples.setdefault(row["language"], []).append(row["part"])
    return build_model(samples)


def build_model(samples: dict[str, list[str]]) -> Model:
    letter_of = number_letters(samples)
    letters, sizes, targets, root, bits = [], [], [], [], []
    for texts in samples.values():
        numbers, _ = read_letters(texts, letter_of)
        moves, before = suffix_automaton(numbers.tolist()), len(letters)
        root.append(before)
        bits.append(np.log2(len(numbers) + 2))
        letters += (sum(1 << letter for letter in m) for m in moves)
        sizes += map(len, moves)
        targets += (before + m[letter] for m in moves for letter in sorted(m))
    first = np.cumsum([0, *sizes])[:-1]
    return Model(list(samples), letter_of, np.array(letters, np.uint64), first, np.array([*targets, 0]), np.array(root, np.int64), np.array(bits))


def _follow(model: Model, state: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each state has a transition for its text's letter, and where it leads."""
    known = model.letters.take(state)
    bit = np.uint64(1) << letter
    return (known & bit) > 0, model.target.take(model.first.take(state) + np.bitwise_count(known & (bit - np.uint64(1))))


def count_phrases(numbers: np.ndarray, ends: np.ndarray, model: Model) -> np.ndarray:
    """The phrases that each text takes in each language."""
    begins = np.append(0, ends[:-1])
    pieces = -(-(ends - begins) // PIECE)
    text = np.repeat(np.arange(len(ends)), pieces)
    begin = begins[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(ends[text] - begin, PIECE)
    order = np.argsort(-size, kind="stable")
    phrases = np.zeros((len(ends), len(model.root)), np.int64)
    width = max(1, AT_ONCE // max(1, len(model.root)))
    for at in range(0, len(order), width):
        chosen = order[at : at + width]
        start, length = begin[chosen], size[chosen]
        state = np.repeat(model.root[:, None], len(chosen), axis=1)
        ended = np.zeros(state.shape, np.int32)
        for step in range(length[0]):
            going = int(np.searchsorted(-length, -step))
            letter = numbers[start[:going] + step].astype(np.uint64)
            on, after = _follow(model, state[:, :going], letter)
            language, column = np.nonzero(~on)
            # The phrase so far ends before this letter, which begins the next one, or is one by itself if the language lacks it.
            root = model.root[language]
            there, fresh = _follow(model, root, letter[column])
            after[language, column] = np.where(there, fresh, root)
            ended[language, column] += (state[language, column] != root).astype(np.int32) + ~there
            state[:, :going] = after
        np.add.at(phrases, text[chosen], (ended + (state != model.root[:, None])).T)
    return phrases


def tell(texts: list[str], model: Model) -> tuple[list[str], np.ndarray]:
    """The language of each text, and how much cheaper it is than the next best: 0 if they are equal, up to 1."""
    numbers, ends = read_letters(texts, model.letter_of)
    counted = np.append(0, np.cumsum((numbers != BREAK)))
    letters = np.diff(counted[np.append(0, ends)])
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    cost = count_phrases(numbers, ends, model) * model.bits
    best = cost.argmin(axis=1)
    lowest = np.partition(np.column_stack([cost, np.full(len(texts), np.inf)]), 1, axis=1)
    score = np.where(letters > 0, 1 - lowest[:, 0] / np.maximum(lowest[:, 1], 1e-9), 0.0)
    return [model.languages[b] if n else UNDETERMINED for b, n in zip(best.tolist(), letters.tolist(), strict=True)], score


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum([0, *(len(t) for t in batch.column("text").to_pylist())])
        at = 0
        while at < batch.num_rows:
            # As many texts as have about four million characters, one at least.
            end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + (1 << 22), side="right")) - 1)
            part = batch.slice(at, end - at)
            languages, score = tell(part.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(languages, pa.string()), pa.array(score)], names=["row", "language", "score"])
            at = end


def predict(texts: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``texts`` but the text), ``language`` and ``score``, from 0 to 1.

    A text that is null or has no letters is ``und`` with score 0, as are all texts if the model knows no language. Of languages
    that fit equally well, the first in alphabetical order wins, with score 0. Equal texts get equal answers.
    """
    rest = [F.col(f"`{c}`") for c in texts.columns if c != text_column]
    rows = texts.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(partial(_predict, model=model), rows.select("row").schema.add("language", "string").add("score", "double"))
