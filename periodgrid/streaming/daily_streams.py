"""Streams of arriving rows, and the daily sums that a batch of them adds.

A batch of procedure rows or journal lines is joined to the static case, transaction and exam tables. For a small
batch these are first narrowed to the keys that it holds, by a semi-join with its distinct keys, broadcast after a size
check; so a small batch never shuffles the large static tables, only reads them. A bulk batch joins them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.operators import facts
from periodgrid.operators.joins import proven_small
from periodgrid.schemas import AMOUNT_SUM, INPUTS

KEY = list(facts.KEY)

# Partial sums of a batch: daily key, measures, and which side a key with a NULL
# code came from (such keys never match across sides, so they stay separate).
FACT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("ce_start", T.DateType()),
        T.StructField("ce_site", T.StringType()),
        T.StructField("ex_type", T.StringType()),
        T.StructField("exams", T.LongType()),
        T.StructField("revenue", AMOUNT_SUM),
        T.StructField("volume_rows", T.LongType()),
        T.StructField("null_code_side", T.StringType()),
    ]
)


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Stream the Parquet files arriving in folder ``source`` with the declared
    schema of ``table``; ``file_glob`` limits which file names belong to it,
    and ``recursive`` also picks up files that arrive inside subfolders."""
    reader = spark.readStream.schema(INPUTS[table])
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def stream_table(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``table`` of a tables folder: its own folder of files when it
    has one, else its single ``<table>.parquet`` file."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return read_stream(spark, path, table, max_files_per_trigger)
    return read_stream(spark, folder, table, max_files_per_trigger, file_glob=f"{table}.parquet")


#: Largest number of distinct keys of a micro-batch for which the static tables
#: are narrowed to those keys first; a bulk batch joins them as they are.
NARROW_MAX_KEYS = 100_000


def _narrowed(static: DataFrame, key: str, keys: DataFrame | None) -> DataFrame:
    """Rows of a static table whose ``key`` occurs in ``keys`` (one column of
    that name), by a broadcast semi-join; ``keys`` None keeps every row."""
    if keys is None:
        return static
    return static.join(F.broadcast(keys), key, "left_semi")


def _small_keys(keys: DataFrame) -> DataFrame | None:
    """The distinct ``keys`` of a batch when they are proven few, else None."""
    distinct = keys.distinct()
    return distinct if proven_small(distinct, max_rows=NARROW_MAX_KEYS, remember=False) else None


def volume_delta(procedures: DataFrame, tables, window: facts.DayWindow) -> DataFrame:
    """Daily volume of a batch of procedure rows: ``KEY, exams, volume_rows``."""
    rows = procedures.select("cx_ce_serial", "cx_key", "cx_quantity").join(
        facts.exam_types(tables), F.col("cx_key") == F.col("ex_serial")
    )
    case_keys = _small_keys(rows.select(F.col("cx_ce_serial").alias("ce_serial")))
    cases = _narrowed(facts.cases_in(tables, window), "ce_serial", case_keys)
    return (
        rows.join(cases, F.col("cx_ce_serial") == F.col("ce_serial"))
        .groupBy(*KEY)
        .agg(F.sum("cx_quantity").alias("exams"), F.count("*").alias("volume_rows"))
    )


def revenue_delta(lines: DataFrame, tables, window: facts.DayWindow) -> DataFrame:
    """Daily revenue of a batch of journal lines: ``KEY, revenue``."""
    rows = lines.select("jo_at_serial", "jo_ref_key", "jo_amount").join(
        facts.exam_types(tables), F.col("jo_ref_key") == F.col("ex_serial")
    )
    tx_keys = _small_keys(rows.select(F.col("jo_at_serial").alias("at_serial")))
    tx = _narrowed(tables["account_transact"].select("at_serial", "at_source_key"), "at_serial", tx_keys)
    # Transactions of few keys have at most as many cases.
    case_keys = None if tx_keys is None else tx.select(F.col("at_source_key").alias("ce_serial")).distinct()
    cases = _narrowed(facts.cases_in(tables, window), "ce_serial", case_keys)
    case_tx = tx.join(cases, F.col("at_source_key") == F.col("ce_serial"))
    return (
        rows.join(case_tx, F.col("jo_at_serial") == F.col("at_serial"))
        .groupBy(*KEY)
        .agg(F.sum("jo_amount").alias("revenue"))
    )


def _side(kind: str) -> F.Column:
    any_null = F.col("ce_site").isNull() | F.col("ex_type").isNull()
    return F.when(any_null, F.lit(kind))


def fact_deltas(procedures: DataFrame, lines: DataFrame, tables, window: facts.DayWindow) -> DataFrame:
    """Partial daily sums of a batch of procedure rows and journal lines, in
    the fact table's layout. Keys with a NULL code are kept apart by side, since
    such keys never match across volume and revenue."""
    vol = volume_delta(procedures, tables, window).select(
        *KEY,
        "exams",
        F.lit(None).cast(AMOUNT_SUM).alias("revenue"),
        "volume_rows",
        _side("volume").alias("null_code_side"),
    )
    rev = revenue_delta(lines, tables, window).select(
        *KEY,
        F.lit(None).cast(T.LongType()).alias("exams"),
        "revenue",
        F.lit(0).cast(T.LongType()).alias("volume_rows"),
        _side("revenue").alias("null_code_side"),
    )
    return vol.unionByName(rev)


def added_up(deltas: DataFrame) -> DataFrame:
    """The daily fact of all batches whose :func:`fact_deltas` are in ``deltas``. A sum is NULL only where every part is."""
    sums = [F.sum(m).cast(FACT_TABLE_SCHEMA[m].dataType).alias(m) for m in ("exams", "revenue", "volume_rows")]
    return deltas.groupBy(*KEY, "null_code_side").agg(*sums)


def split_arrivals(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Procedure rows and journal lines of a batch of :func:`arrivals`."""
    procedures = batch.where(F.col("kind") == "procedure").select(
        F.col("serial").alias("cx_ce_serial"), F.col("ref").alias("cx_key"), F.col("quantity").alias("cx_quantity")
    )
    lines = batch.where(F.col("kind") == "journal").select(
        F.col("serial").alias("jo_at_serial"), F.col("ref").alias("jo_ref_key"), F.col("amount").alias("jo_amount")
    )
    return procedures, lines


def arrivals(procedures: DataFrame, lines: DataFrame) -> DataFrame:
    """Procedure rows and journal lines as one stream of arrivals."""
    p = procedures.select(
        F.lit("procedure").alias("kind"),
        F.col("cx_ce_serial").alias("serial"),
        F.col("cx_key").alias("ref"),
        F.col("cx_quantity").alias("quantity"),
        F.lit(None).cast(INPUTS["account_journal"]["jo_amount"].dataType).alias("amount"),
    )
    j = lines.select(
        F.lit("journal").alias("kind"),
        F.col("jo_at_serial").alias("serial"),
        F.col("jo_ref_key").alias("ref"),
        F.lit(None).cast(T.IntegerType()).alias("quantity"),
        F.col("jo_amount").alias("amount"),
    )
    return p.unionByName(j)
