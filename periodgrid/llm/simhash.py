"""SimHash fingerprints, and all pairs of them within a small Hamming distance.

Every word votes with its hash on the 64 bits of its text's fingerprint: for one bits, against zero bits.
Longer words, which are rarer, have more weight, and a repeated word votes each time.
Only built-in functions touch the texts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Longest word length that still adds weight.
LONGEST = 12
#: Pieces that a fingerprint is cut into for the search.
BLOCKS = 6
_LANES = (1 << 32) | 1
_LOW = (1 << 32) - 1


def fingerprints(texts: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``texts``: the columns ``keep`` (all but the text, if None) and ``fingerprint``, a long.

    Equal texts have equal fingerprints. A null text or one without words has the fingerprint 0.
    Columns of map type cannot be kept.
    """
    kept = [c for c in texts.columns if c != text_column] if keep is None else keep
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = texts.select(F.xxhash64(text).alias("text_hash"), F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("kept"), text.alias("text"))
    words = rows.select("text_hash", "kept", F.posexplode(F.split("text", r"[\x20\x09-\x0D]+")).alias("place", "word"))
    weight = F.least(F.length("word"), F.lit(LONGEST)).cast("long")
    voted = words.select("text_hash", "kept", (F.col("place") == 0).cast("long").alias("begins"), F.xxhash64("word").alias("hash"), (weight * weight).alias("weight"))
    # Two bits are counted in each sum, 32 places apart.
    votes = [F.sum(F.shiftrightunsigned("hash", b).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"v{b}") for b in range(BITS // 2)]
    # Columns that are kept belong to the key: as an aggregate, they would make Spark sort all words.
    # Rows that are equal in all of these are counted together, which changes no majority, and then told apart again.
    counted = voted.groupBy("text_hash", "kept").agg(F.sum("begins").alias("rows"), F.sum("weight").alias("all"), *votes)
    out = F.lit(0).cast("long")
    for b in range(BITS // 2):
        for place, ones in ((b, F.col(f"v{b}").bitwiseAND(F.lit(_LOW))), (b + 32, F.shiftrightunsigned(f"v{b}", 32))):
            out = out.bitwiseOR(F.when(2 * ones > F.col("all"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long")))
    repeated = counted.select("kept", "rows", out.alias("fingerprint")).select("kept", "fingerprint", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return repeated.select(*(F.col("kept")[c].alias(c) for c in kept), "fingerprint")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / F.lit(float(BITS))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (query, match, distance) of distinct fingerprints at most ``radius`` bits apart.

    Fingerprints within the radius differ in at most that many of their :data:`BLOCKS` blocks. So there is
    one table for each choice of the other blocks, keyed by their bits, and near fingerprints meet in one of them.
    """
    ends = [round(BITS * i / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(ends, ends[1:], strict=False)]
    tables = []
    for number, chosen in enumerate(combinations(masks, BLOCKS - radius)):
        mask = sum(chosen)
        tables.append(F.struct(F.lit(number).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits")))

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(F.array(*tables)).alias("key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("match")))
    pairs = keyed(queries, "query").join(keyed(fingerprints, "match"), "key").where(distance <= radius)
    return pairs.select("query", "match", distance.alias("distance")).distinct()


def count_within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Per distinct fingerprint of ``queries``: ``fingerprint``, and ``n_within``, the rows of ``fingerprints`` at most ``radius`` bits away.

    Equal fingerprints are counted before the search, so a large group of copies is looked up once.
    """
    times = fingerprints.groupBy(F.col("fingerprint").alias("match")).agg(F.count("*").alias("times"))
    found = within_radius(queries, times.select(F.col("match").alias("fingerprint")), radius)
    return found.join(times, "match").groupBy(F.col("query").alias("fingerprint")).agg(F.sum("times").alias("n_within"))
