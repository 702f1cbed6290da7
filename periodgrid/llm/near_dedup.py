"""Near-duplicate documents by min-max hashing.

Documents are linked if their sets of shingles, runs of a few words, overlap by ``SIMILARITY`` or
more (shared shingles over all shingles of both), and a component holds all that links reach.

* A random order of shingles gives two values of a signature: its first and its last
  shingle. Sixty orders thus give 120 values, cut into 24 bands of five. Documents that
  agree in a band are compared; of pairs at the threshold, fewer than one in 10,000 never agree.
* Documents with equal sets form one class, and only its smallest id goes on.
* Each class is first compared with one partner, the head of a band that it shares most
  often. Classes found similar are joined into components. What a band's largest component leaves out
  is then compared with a few of its members, and at last only pairs of *different*
  components within a band remain. A large group of near copies therefore costs a few
  comparisons per member, not one per pair, and no pair is skipped.
* A bit sketch of the signatures drops hopeless pairs; all others are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.llm.components import connected
from periodgrid.llm.tables import stored

#: Least overlap of two linked documents, in percent.
SIMILARITY = 80
ORDERS, BAND = 60, 5
#: Of the sketches' 240 bits, documents at the threshold share 216 on average, with a deviation of 5.5.
LEAST_EQUAL_BITS = 188
#: Rounds in which what is left is compared with single members of each band's largest component.
PROBES = 3
#: Words whose hashes a task remembers.
KNOWN_WORDS = 400_000
#: Shingles hashed at a time.
CHUNK = 4096

_SEED = np.random.default_rng(77)
_ODD = (_SEED.integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_FLIP = _SEED.integers(0, 2**63, ORDERS, dtype=np.uint64)[:, None]
_PLACES = _SEED.integers(0, 2**63, 2 * ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = ["s0", "s1", "s2", "s3"]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(words: list[bytes], known: dict[bytes, int], width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words are one shingle."""
    word = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    run = word
    for step in range(1, min(width, len(word))):
        run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ (word[step:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    run = (run ^ (run >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(run ^ (run >> np.uint64(32)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least and then the greatest value under each order."""
    low = np.full(ORDERS, 2**64 - 1, np.uint64)
    high = np.zeros(ORDERS, np.uint64)
    for at in range(0, len(shingles), CHUNK):
        values = (shingles[None, at : at + CHUNK] ^ _FLIP) * _ODD
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.concatenate((low, high))


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        sizes, sets, signatures = [], [], np.zeros((batch.num_rows, 2 * ORDERS), np.uint64)
        for row, text in enumerate(batch.column("text")):
            words = bytes(text.as_buffer()).lower().split()
            shingles = shingle_hashes(words, known, width) if words else ()
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles) if words else None)
            if words:
                signatures[row] = signature(shingles)
        bands = np.bitwise_xor.reduce(((signatures ^ (signatures >> np.uint64(29))) * _PLACES).reshape(batch.num_rows, -1, BAND), axis=2)
        bands = (bands ^ (bands >> np.uint64(31))) * _PLACES[: bands.shape[1]]
        bits = np.zeros((batch.num_rows, 256), np.uint8)
        bits[:, : 2 * ORDERS] = (signatures >> np.uint64(20)) & np.uint64(1)
        bits[:, 2 * ORDERS : 4 * ORDERS] = (signatures >> np.uint64(21)) & np.uint64(1)
        sketch = np.packbits(bits, axis=1).view(np.int64)
        ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * bands.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64))), *(pa.array(sketch[:, i].copy()) for i in range(4))],
            names=["doc_id", "n_shingles", "shingle_set", "bands", *_SKETCH],
        )


def _confirm(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    def shingles(text: pa.Scalar) -> set:
        words = bytes(text.as_buffer()).lower().split()
        return set(zip(*(words[step:] for step in range(min(width, len(words)))), strict=False))

    for batch in batches:
        linked = []
        for one, other in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
            left, right = shingles(one), shingles(other)
            shared = len(left & right)
            linked.append(100 * shared >= SIMILARITY * (len(left) + len(right) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full shingle sets overlap enough; ``texts`` has doc_id and text."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(lambda batches: _confirm(batches, width), "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 2) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles, component_id (the smallest id that links reach) and kept.

    Words are runs of characters other than ASCII white space, and A to Z count as a to z. A shingle has
    ``width`` words; wider ones link only documents that share longer passages.

    * A document without words has no shingles and no links; one with fewer words than ``width`` has a single shingle of them all.
    * ``kept`` is true for the document that gives the component its id. A row without an id is never
      linked: its component is null and it is kept.
    * Rows with the same id and text all get the same answer.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")
    )
    sketches = ", ".join(f"{s} long" for s in _SKETCH)
    signed = stored(
        texts.mapInArrow(lambda batches: _sign(batches, width), f"doc_id long, n_shingles long, shingle_set binary, bands array<long>, {sketches}"), "signatures"
    )
    classes = (
        signed.where("shingle_set is not null and doc_id is not null").groupBy("shingle_set")
        .agg(F.min("doc_id").alias("head"), *(F.any_value(c).alias(c) for c in ["bands", *_SKETCH]))
    )
    entries = classes.select(F.explode("bands").alias("band"), "head")
    shared = entries.groupBy("band").agg(F.min("head").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    members = stored(entries.join(shared, "band"), "band-members")
    some = texts.join(members.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi")
    compared = stored(some, "compared-texts")

    best = (
        members.where("head <> first").groupBy("head", "first").count()
        .groupBy("head").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("first"))
    )
    links = stored(confirmed(best.select(F.col("first").alias("a"), F.col("head").alias("b")), compared, width), "links")
    for turn in range(PROBES):
        probes = _probes(_open_bands(members, connected(links)), turn)
        links = links.unionByName(stored(confirmed(probes, compared, width), "links"))
    rest = _open_pairs(_open_bands(members, connected(links)), classes, compared, width)
    links = links.unionByName(stored(confirmed(rest, compared, width), "links"))
    found = connected(links)
    answer = (
        classes.select("shingle_set", "head").join(found, F.col("head") == F.col("node"), "left")
        .select("shingle_set", F.coalesce("component", "head").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "shingle_set").join(answer, "shingle_set", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _open_bands(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members of bands that hold several components so far, each with its component and the band's largest."""
    placed = members.join(found, F.col("head") == F.col("node"), "left").select(
        "band", "head", F.coalesce("component", "head").alias("component")
    )
    largest = (
        placed.groupBy("band", "component").count().groupBy("band")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1").select("band", "largest")
    )
    return stored(placed.join(largest, "band"), "open-bands")


def _probes(bands: DataFrame, turn: int) -> DataFrame:
    """Per band, pairs of one member of its largest component, another one each turn, with all members outside."""
    inside = bands.where("component = largest").groupBy("band").agg(F.min_by("head", F.xxhash64("head", F.lit(turn))).alias("a"))
    return bands.where("component <> largest").join(inside, "band").select("a", F.col("head").alias("b")).distinct()


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        sets = [shingle_hashes(bytes(text.as_buffer()).lower().split(), known, width) for text in batch.column("text")]
        short = [(shingles >> np.uint64(32)).astype(np.uint32).view(np.int32) for shingles in sets]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(short, pa.list_(pa.int32()))], names=["head", "shingles"])


def _open_pairs(bands: DataFrame, classes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Pairs that share a band, lie in different components and overlap enough by short hashes of their shingles.

    In each band, only members outside its largest component look for partners. That covers
    every pair of components without pairing the members of the largest with each other.
    A pair that shares several bands comes from the first of them. The overlap is tested one percent
    below the threshold, as short hashes may collide.
    """
    heads = bands.select(F.col("head").alias("doc_id")).distinct()
    sets = texts.join(heads, "doc_id", "left_semi").mapInArrow(lambda batches: _sets(batches, width), "head long, shingles array<int>")
    described = stored(sets.join(classes.select("head", "bands", *_SKETCH), "head"), "open-sets")
    one = bands.where("component <> largest").join(described, "head").alias("one")
    other = bands.join(described, "head").alias("other")
    different = sum(F.bit_count(F.col(f"one.{s}").bitwiseXOR(F.col(f"other.{s}"))) for s in _SKETCH)
    shared = F.size(F.array_intersect("one.shingles", "other.shingles"))
    near = (
        F.when(F.col("one.component") == F.col("other.component"), False)
        .when(4 * ORDERS - different < LEAST_EQUAL_BITS, False)
        .when(F.array_intersect("one.bands", "other.bands")[0] != F.col("one.band"), False)
        .otherwise(100 * shared >= (SIMILARITY - 1) * (F.size("one.shingles") + F.size("other.shingles") - shared))
    )
    pair = one.join(other, (F.col("one.band") == F.col("other.band")) & near)
    return pair.select(F.least("one.head", "other.head").alias("a"), F.greatest("one.head", "other.head").alias("b")).distinct()
