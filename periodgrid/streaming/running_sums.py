"""Daily sums kept in Spark's state store while rows arrive.

The batch aggregation of :mod:`periodgrid.operators.facts` runs as a stream in update mode: the state store
under the query's checkpoint holds one running sum per day, clinic and modality, and each micro-batch hands
on only the keys that it changed. Those rows are appended to a folder of changes, so a micro-batch writes as
much as it touches, however long the history is. The current sum of a key is the one of its newest batch.

A batch that is repeated after a stop starts from the state before it and arrives at the same sums. Whatever
its first attempt had already written is therefore written again with equal values, and counts once.

State never expires: a line counts on its case's day however late it is posted. The state store keeps the
number of shuffle partitions of the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from periodgrid.operators import facts
from periodgrid.schemas import AMOUNT_SUM

#: Type of each measure that can be kept.
MEASURES = {"exams": T.LongType(), "revenue": AMOUNT_SUM}

#: Key of the daily fact. Missing codes never match between volume and revenue, so ``side`` keeps such keys apart.
FACT_KEY = (*facts.KEY, "side")


def keep_sums(sums: DataFrame, changes: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream ``sums``, an aggregation by day, clinic and modality, and append what it changes to folder ``changes``."""

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(changes)

    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_daily_revenue(lines: DataFrame, tables, window: facts.DayWindow, changes: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep daily revenue of ``window`` current as journal ``lines`` arrive."""
    return keep_sums(facts.daily_revenue(tables.with_tables(account_journal=lines), window), changes, checkpoint, **options)


def stream_daily_volume(procedures: DataFrame, tables, window: facts.DayWindow, changes: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep daily volume of ``window`` current as procedure rows arrive."""
    return keep_sums(facts.daily_volume(tables.with_tables(case_procedure=procedures), window), changes, checkpoint, **options)


def stream_daily_fact(procedures: DataFrame, lines: DataFrame, tables, window: facts.DayWindow, changes: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep volume and revenue of ``window`` current, by :data:`FACT_KEY`, as procedure rows and journal ``lines`` arrive."""
    received, cases = tables.with_tables(case_procedure=procedures, account_journal=lines), facts.cases_in(tables, window)

    def measured(rows: DataFrame, side: str, exams: F.Column, revenue: F.Column) -> DataFrame:
        incomplete = F.col("ce_site").isNull() | F.col("ex_type").isNull()
        return rows.select(*facts.KEY, F.when(incomplete, side).alias("side"), exams.cast("long").alias("exams"), revenue.cast("decimal(18,2)").alias("revenue"))

    volume = measured(facts.performed_exams(received, cases), "volume", F.col("cx_quantity"), F.lit(None))
    revenue = measured(facts.billed_lines(received, cases), "revenue", F.lit(None), F.col("jo_amount"))
    sums = volume.unionByName(revenue).groupBy(*FACT_KEY).agg(*(F.sum(m).alias(m) for m in MEASURES))
    return keep_sums(sums, changes, checkpoint, **options)


def current_sums(spark: SparkSession, changes: str, *measures: str, by: tuple[str, ...] = facts.KEY) -> DataFrame:
    """The newest sums ``measures`` for each key ``by`` in folder ``changes``."""
    day, *codes = by
    keys = [T.StructField(day, T.DateType()), *(T.StructField(c, T.StringType()) for c in codes)]
    schema = T.StructType([*keys, *(T.StructField(m, MEASURES[m]) for m in measures), T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(changes).groupBy(*by).agg(*(F.max_by(m, "batch").alias(m) for m in measures))


def current_fact(spark: SparkSession, changes: str) -> DataFrame:
    """The daily fact that :func:`stream_daily_fact` keeps in folder ``changes``, in the columns of the batch job."""
    return facts.with_month_day(current_sums(spark, changes, *MEASURES, by=FACT_KEY))
