"""Sharding by fixed virtual slots.

Documents are hashed into a fixed number of slots, many more than there are shards. A small table, the
slot map, says which shard holds each slot. Shards are balanced by editing the map: whole
slots move, and documents in all other slots stay where they are. Each edit is saved as a new version.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots. The slot map has one row for each, so it always fits into memory.
SLOTS = 8192
#: Bytes that a document takes besides its text.
OVERHEAD = 16


def slotted(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, size in bytes, CRC-32 of the text and virtual slot of each document. A null text has no bytes.

    The slot follows from id and text, so rows without an id spread over the slots too.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = documents.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int"))


def balance(sizes: Mapping[int, int], shards: int, owner: Mapping[int, int] | None = None) -> dict[int, int]:
    """A shard for each slot, such that shards are about equal in bytes.

    New slots go, largest first, to the emptiest shard. Slots that ``owner`` places move only if their shard holds
    more than the mean, and then the smallest ones that suffice.
    """
    placed = {s: o for s, o in (owner or {}).items() if s in sizes and o < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes[slot]
    mean = sum(sizes.values()) / shards
    for slot in sorted(placed, key=lambda s: (sizes[s], s)):
        if load[placed[slot]] - sizes[slot] >= mean:
            load[placed.pop(slot)] -= sizes[slot]
    heap = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        n, shard = heap[0]
        placed[slot] = shard
        heapq.heapreplace(heap, (n + sizes[slot], shard))
    return placed


def save_map(spark: SparkSession, folder: str, version: int, documents: DataFrame, shards: int, owner: Mapping[int, int] | None = None) -> DataFrame:
    """Balance the slots of ``documents`` (from :func:`slotted`), save the map as one version and return it.

    ``first_row`` numbers the rows of a shard: it is where those of a slot begin.
    """
    found = documents.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    shard_of, filled, rows = balance({r["virtual_slot"]: r["bytes"] for r in found}, shards, owner), [0] * shards, []
    for r in sorted(found):
        shard = shard_of[r["virtual_slot"]]
        rows.append((r["virtual_slot"], shard, r["bytes"], r["rows"], filled[shard]))
        filled[shard] += r["rows"]
    schema = "virtual_slot int, shard int, bytes long, rows long, first_row long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/version={version}")
    return read_map(spark, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int, bytes long, rows long, first_row long").parquet(f"{folder}/version={version}")


def assign(documents: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard counted from 0, to slotted documents."""
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        documents.withColumn("within", within).join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_row")), "virtual_slot")
        .withColumn("slot", F.col("first_row") + F.col("within")).drop("within", "first_row", "virtual_slot")
    )
