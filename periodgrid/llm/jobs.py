"""Jobs that apply the operators of this package to a folder of tables.

Each takes ``(spark, tables_dir)`` and returns one row per input row, or per piece of one,
with counts and digests of what its operator made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodgrid.llm import (
    chat_format,
    filter_audit,
    language_parsing,
    main_text,
    near_dedup,
    piece_encoding,
    private_data,
    quality_votes,
    slot_shards,
    suffix_dedup,
    window_packing,
)
from periodgrid.llm.tables import stored
from periodgrid.session import work_folder
from periodgrid.sources.tables import read_table

#: Shards of a sharded collection.
SHARDS = 40


def _joined(spans: Column) -> Column:
    """Spans as one string of kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many strict matches of each kind it has, their digest, and all spans found."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(count, private_data.KINDS), F.sha2(_joined(F.col("base_spans")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what the quality rules measure, and whether it stays."""
    measured = stored(quality_votes.measure(read_table(spark, tables_dir, "documents"), carry=["doc_id"]), "quality-measures")
    judged = quality_votes.judged(measured, quality_votes.good_probability(measured))
    return judged.select("row.doc_id", *quality_votes.MEASURES[:5], "base_failed", "kept", "good_probability")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size, its shard and its place there. Shards hold about equally many bytes."""
    documents = stored(slot_shards.slotted(read_table(spark, tables_dir, "documents")), "slotted-documents")
    slot_map = slot_shards.save_map(spark, work_folder(spark, "slot-map"), 1, documents, SHARDS)
    placed = slot_shards.assign(documents, slot_map)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a tokenised document, where it lies in which training window, and a digest of its ids."""
    pieces = window_packing.pack(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its vocabulary pieces, and whether decoding them gives the text back."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    pieces = piece_encoding.read_pieces()
    decoded = piece_encoding.decode(piece_encoding.encode(documents, pieces), pieces)
    same = F.xxhash64("text") == F.col("row.text_hash")
    return decoded.select("row.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", same.alias("restored"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted token sequence says when it is read back."""
    read = chat_format.read_conversations(chat_format.format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )




def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the size of its shingle set and the component that links put it in."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), width=2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page, its main text."""
    pages = main_text.extract(read_table(spark, tables_dir, "pages"))
    return pages.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier text, and a digest of the rest."""
    cut = suffix_dedup.cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, order of five quality filters and step, what the filter removes and what it has lost to earlier ones."""
    return filter_audit.audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its language as told from its text. Three quarters of the documents teach it; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = read_table(spark, tables_dir, "documents")
    model = language_parsing.learn(documents.where(~held_out).select("text", "lang"))
    told = language_parsing.predict(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return told.select("row.doc_id", "row.held_out", F.col("language").alias("lang_pred"), "score")
