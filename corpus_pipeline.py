"""Turns a table of documents into training windows.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which :func:`run` writes to the
session's shared folder and hands to the next. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodgrid.llm import near_dedup, private_data, quality_votes, suffix_dedup, window_packing
from periodgrid.llm.tables import stored
from periodgrid.sources.tables import read_table

#: Words of a shingle by which near copies are told. Shorter ones also match texts that merely share phrases.
SHINGLE_WORDS = 5


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``docs``, with the lengths of its texts where there is a column for them."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short, mostly repetition, or voted to be poor."""
    good = quality_votes.good_probability(quality_votes.measure(docs, carry=["doc_id"]))
    return quality_votes.judged(quality_votes.measure(docs), good).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id."""
    copies = near_dedup.near_duplicates(docs, width=SHINGLE_WORDS).where("not kept").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages that also stand in an earlier document, with characters that a passage holds in part."""
    cut = suffix_dedup.cut_repeats(docs, whole_characters=True)
    return _with_text(docs, cut.select("row.*", F.col("kept").cast("string").alias("text")))


def private_spans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    found = private_data.find_private_data(docs)
    return _with_text(docs, found.select("row.*", private_data.mask(F.col("text"), F.col("spans")).alias("text")))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into windows; one row per piece."""
    return window_packing.pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("private_spans", private_spans),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir`` and returns the pieces of the training windows."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
