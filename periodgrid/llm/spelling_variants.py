"""Groups words that are spelling variants of one another, by a sorted vocabulary and a banded edit matrix.

Two words are near if one inserted, deleted or replaced character turns one into the other. A rare word that is near a
much more frequent one is taken for a slip, and the frequent one is its *form*.

To find near words, a sorted list is scanned for each of its words. The edit matrix of the two words has one row per character, of
which only the three cells around the diagonal can hold a distance of one. Neighbours in the list share their first
characters, so they also share the matrix rows of these; and once a row has no cell of at most one, no word that
begins in the same way can be near, and the scan goes on behind them.

No list holds the whole vocabulary. Near words are equal but for one place, so if they are cut into parts, all parts but one are equal.
Words go to one list for each part that may differ. Parts have at most :data:`PART` characters, which
bounds how many words can meet, however large the vocabulary is.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.llm.tables import stored

#: Letters of a word: those of the Latin alphabet, also with accents.
LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Length and number of occurrences from which a word counts, and how many times as frequent its form must be.
LEAST_LENGTH, LEAST_TIMES, MORE_FREQUENT = 7, 2, 10
#: Most characters in the part of two near words that may differ.
PART = 4

#: A matrix row: the distances from a listed word's first d characters to the first d - 1, d and d + 1 of the word looked for.
Row = tuple[int, int, int]


def words_of(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per occurrence of a word of :data:`LEAST_LENGTH` letters or more: the other columns of ``texts``, and ``word``.

    Only A to Z are lower-cased. A null text has no words; a column named word is replaced.
    """
    rest = [F.col(f"`{c}`") for c in texts.columns if c not in (text_column, "word")]
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"[{LETTERS}]{{{LEAST_LENGTH},}}"), F.lit(0))
    word = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", CAPITALS, SMALL)).otherwise(F.col("word"))
    return texts.select(*rest, F.explode(runs).alias("word")).withColumn("word", word)


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """The places (smaller, larger) of all words at a distance of one in a sorted list without repeats."""
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:], strict=False))]
    for at, word in enumerate(words):
        # The rows of the word itself, from which the first neighbour takes what it shares. Characters behind its end equal none.
        rows: list[Row] = [(2, 0, 1), *[(1, 0, 1)] * len(word)]
        padded, place = word + "\0\0\0", at + 1
        while place < len(words):
            other = words[place]
            del rows[shared[place] + 1 :]
            for depth in range(len(rows), len(other) + 1):
                letter, (before, same, behind) = other[depth - 1], rows[-1]
                before = min(before + (padded[depth - 2] != letter), same + 1)
                same = min(same + (padded[depth - 1] != letter), behind + 1, before + 1)
                behind = min(behind + (padded[depth] != letter), same + 1)
                rows.append((before, same, behind))
                if min(before, same, behind) > 1:
                    place = bisect_left(words, other[:depth] + "\U0010ffff", place)
                    break
            else:
                longer = len(word) - len(other)
                if -1 <= longer <= 1 and rows[-1][1 + longer] == 1:
                    yield at, place
                place += 1


def _listed(counts: DataFrame) -> DataFrame:
    """Each word once per list: the list's key, whether the word has its longest length, and the word's part that may differ."""
    parts = F.ceil(F.col("size") / PART)
    by_size = counts.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    by_part = by_size.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    placed = by_part.select(
        "word", "n", "size", "part",
        F.floor(F.col("part") * F.col("size") / parts).cast("int").alias("start"),
        (F.col("size") - F.floor((F.col("part") + 1) * F.col("size") / parts)).cast("int").alias("after"),
    )
    size = F.length("word")
    left, right = F.substring("word", F.lit(1), F.col("start")), F.substring("word", size - F.col("after") + 1, F.col("after"))
    return placed.select(
        F.xxhash64("size", "part", left, right).alias("list"), (size == F.col("size")).alias("longest"), "start",
        F.substring("word", F.col("start") + 1, size - F.col("start") - F.col("after")).alias("middle"), "word", "n",
    )


def _search_list(rows: pa.RecordBatch, out: list[tuple[str, int, int, str]]) -> None:
    """Adds to ``out``, for each word with near ones in its list: the word, their number, and the largest count with its word."""
    middles, words, counts, longest = (rows.column(c).to_pylist() for c in ("middle", "word", "n", "longest"))
    start = rows.column("start")[0].as_py()
    found: dict[int, tuple[int, int, str]] = {}
    same = [0, *(i for i in range(1, len(middles)) if middles[i] != middles[i - 1])]
    for pair in near_pairs([middles[i] for i in same]):
        one, other = (same[i] for i in pair)
        # Where several parts could hold the difference, the pair counts in that of the first unlike character.
        at = len(commonprefix((words[one], words[other])))
        if (longest[one] or longest[other]) and start <= at < start + max(len(middles[one]), len(middles[other])):
            for a, b in ((one, other), (other, one)):
                near, most, form = found.get(a, (0, 0, ""))
                if (-counts[b], words[b]) < (-most, form):
                    most, form = counts[b], words[b]
                found[a] = (near + 1, most, form)
    out += ((words[a], *values) for a, values in found.items())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by list and middle part. The last list of a batch waits for the next one."""
    names, kinds = ["word", "n_near", "form_n", "form"], [pa.string(), pa.int64(), pa.int64(), pa.string()]

    def searched(batch: pa.RecordBatch, ends: np.ndarray) -> pa.RecordBatch:
        out: list[tuple[str, int, int, str]] = []
        for first, end in zip(ends, ends[1:], strict=False):
            if end - first > 1:
                _search_list(batch.slice(first, end - first), out)
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("list").to_numpy()
        if waiting and waiting[0].column("list")[0].as_py() == lists[0] == lists[-1]:
            waiting.append(batch)
            continue
        batch = pa.concat_batches([*waiting, batch])
        lists = batch.column("list").to_numpy()
        ends = np.append(0, np.flatnonzero(lists[1:] != lists[:-1]) + 1)
        yield searched(batch, ends)
        waiting = [batch.slice(ends[-1])]
    if waiting:
        batch = pa.concat_batches(waiting)
        yield searched(batch, np.array([0, batch.num_rows]))


def with_roots(forms: DataFrame, most: int) -> DataFrame:
    """``root`` for each ``word`` with a ``form``: where its forms lead in the end.

    A form is at least :data:`MORE_FREQUENT` times as frequent as its word, so no chain is longer than the largest
    count ``most`` has digits to that base. Every round doubles the steps taken.
    """
    steps, longest = 1, 0
    while MORE_FREQUENT**longest <= most:
        longest += 1
    roots = forms.select("word", F.col("form").alias("root"))
    while steps < longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps *= 2
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """One row per distinct ``word`` that is long and frequent enough: its count ``n``, ``form``, ``root``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence. ``n_near`` counts the near words; ``form`` is the most frequent of them (of equals, the
    smallest) and ``form_n`` its count, if that is large enough, else both are null. ``root`` is where the forms lead, or the word itself.
    Null and short words are left out, and other columns do not matter.
    """
    counts = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TIMES)
    counts = stored(counts, "word-counts")
    lists = _listed(counts).repartition("list").sortWithinPartitions("list", "middle")
    near = lists.mapInArrow(_search, "word string, n_near long, form_n long, form string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    much = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    joined = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(much, F.col("best.form")).alias("form"), F.when(much, -F.col("best.less")).alias("form_n"),
    ), "word-forms")
    roots = with_roots(joined.where("form is not null"), joined.agg(F.max("n")).first()[0] or 0)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
