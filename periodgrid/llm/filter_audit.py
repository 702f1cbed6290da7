"""What five quality filters remove, in every order in which they can be applied.

A text fails some subset of the filters, its *mask*, and goes at the first filter of the order that it fails. So counts per mask
are all that the orders need from the documents.

The 120 orders are ranked lexicographically. All orders that share their first letters have neighbouring ranks, and a mask
goes at step k in exactly those orders whose first k - 1 letters it passes and whose k-th it fails. So each
mask covers few intervals of ranks per step. Its counts are added where an interval begins and taken
off where it ends; running sums over the ranks then give the figures of every order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
MASKS, STEPS = 1 << len(FILTERS), len(FILTERS)
#: Filters A to C: least number of words, and least share of distinct words and largest share of capitals in percent.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
#: Filter D: characters that no text may hold.
SYMBOLS = "#$%&*|"

FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _text_mask(text: Column, words: Column) -> Column:
    """The failures of A to D as bits, from the lowest."""
    size = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [
        size < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * size,
        100 * capitals.cast("long") > MOST_CAPITALS * F.length(text),
        text.rlike(f"[{SYMBOLS}]"),
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def count_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and mask: the numbers of documents, good ones and toxic ones.

    Filter E fails all copies of a text but the one with the smallest id. Groups of copies are counted
    before they are shuffled, and the first one of each group is then moved to the mask without E, so no document has to meet its copies.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = documents.select("doc_id", part.alias("part"), text.alias("text"), words.alias("words")).select(
        "doc_id", "part", _text_mask(F.col("text"), F.col("words")).alias("mask"),
        F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("hash2"),
    ).join(known, "doc_id", "left").withColumn("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)))
    flags = [F.coalesce(c, F.lit(False)).cast("long").alias(c) for c in ("good", "toxic")]
    groups = rows.groupBy("hash", "hash2", "part", "mask", *flags).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    copy = 1 << FILTERS.index("E")
    all_rows = groups.select("part", F.col("mask").bitwiseOR(F.lit(copy)).alias("mask"), "good", "toxic", "n")
    first = groups.groupBy("hash", "hash2").agg(F.min(F.struct("first", "part", "mask", "good", "toxic")).alias("f"))
    moved = first.select("f.part", F.explode(F.array(
        F.struct(F.col("f.mask").alias("mask"), F.lit(1).alias("n")), F.struct(F.col("f.mask").bitwiseOR(F.lit(copy)).alias("mask"), F.lit(-1).alias("n")),
    )).alias("m"), "f.good", "f.toxic").select("part", "m.mask", "good", "toxic", F.col("m.n").cast("long").alias("n"))
    return all_rows.union(moved).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"), F.sum(F.col("toxic") * F.col("n")).alias("toxic"))


def removal_intervals() -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, end rank) of all orders in which a mask goes at a step, both counted from 0."""
    found = []
    for step in range(STEPS):
        width = math.factorial(STEPS - 1 - step)
        for rank in range(0, len(ORDERS), width):
            *passed, failed = (1 << FILTERS.index(letter) for letter in ORDERS[rank][: step + 1])
            found += [(mask, step, rank, rank + width) for mask in range(MASKS) if mask & failed and not mask & sum(passed)]
    return found


def order_figures(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The :data:`FIGURES`, each of shape (parts, orders, steps), from counts of shape (parts, masks, 3)."""
    mask, step, begin, end = np.array(removal_intervals()).T
    changes = np.zeros((len(ORDERS) + 1, STEPS, len(counts), 3), np.int64)
    np.add.at(changes, (begin, step), counts.transpose(1, 0, 2)[mask])
    np.add.at(changes, (end, step), -counts.transpose(1, 0, 2)[mask])
    lost = np.cumsum(changes, axis=0)[:-1].transpose(2, 0, 1, 3)
    removed = lost[..., 0]
    letter = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    bits = 1 << np.arange(STEPS)
    fails = counts[:, :, 0] @ ((np.arange(MASKS)[:, None] & bits) > 0)
    by_filter = np.stack([removed[:, letter == f].sum(axis=1) for f in range(STEPS)], axis=1)
    return {
        "kept": counts[:, :, 0].sum(axis=1)[:, None, None] - np.cumsum(removed, axis=2),
        "removed": removed,
        "redundant": fails[:, letter] - removed,
        "unique_fails": counts[:, bits, 0][:, letter],
        "good_lost": lost[..., 1],
        "toxic_lost": lost[..., 2],
        "shapley": by_filter[:, letter],
    }


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            counts = np.zeros((part.num_rows, MASKS, 3), np.int64)
            masks = part.column("masks")
            row = np.repeat(np.arange(part.num_rows), np.diff(masks.offsets.to_numpy()))
            found = masks.flatten()
            counts[row, found.field("mask").to_numpy()] = np.stack([found.field(c).to_numpy() for c in ("n", "good", "toxic")], axis=1)
            figures = order_figures(counts)
            cells = len(ORDERS) * STEPS
            yield pa.RecordBatch.from_arrays([
                part.column("part").take(pa.array(np.repeat(np.arange(part.num_rows), cells))),
                pa.array(np.repeat(ORDERS, STEPS).tolist() * part.num_rows),
                pa.array(np.tile(np.arange(1, STEPS + 1, dtype=np.int32), len(ORDERS) * part.num_rows)),
                *(pa.array(figures[f].ravel()) for f in FIGURES),
            ], names=["part", "filter_order", "step", *FIGURES])


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (value of ``source``), order of the filters and step, with these numbers of the part's documents:

    ``kept`` after the step, ``removed`` in it, ``redundant`` (failing its filter, but gone before), ``unique_fails`` (failing only its filter),
    ``good_lost`` and ``toxic_lost`` (removed in it and labelled good or toxic), and ``shapley`` (removed by its filter, summed over all orders).

    * A null text is empty, and fails A; a null source is the part "".
    * Rows that repeat both id and text are copies of each other, of which one passes filter E. Documents without an id come after all
      others and have no labels.
    * ``labels`` that repeat an id count as good or toxic if one of them says so. Other columns do not matter.
    """
    masks = count_masks(documents, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return masks.mapInArrow(_audit, "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in FIGURES))
