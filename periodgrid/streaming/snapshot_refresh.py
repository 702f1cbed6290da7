"""Refreshing only the snapshot dates that new procedure rows and journal
lines touch.

Each micro-batch of arrivals (see :func:`daily_streams.arrivals`) is turned into
partial daily sums over the two reporting years, which are stored under the
batch's number. The snapshot dates it touches are the current-year days of the batch,
the prior-year days moved forward one year, and the 28 February that a prior
29 February may land on (its row depends on the reporting year, which the
batch may change). Only those dates are rebuilt, from the stored sums of their
days, checked against the reporting contract and written; all other dates keep
their rows, and months without such a date keep their files. So a batch writes what
it touches, however long the history is. The first refresh builds every date; until current-year
rows have arrived there is no reporting year, and the refresh waits.

A batch repeated after a stop writes the same sums and the same dates in place
of those of its first attempt, so it changes nothing. Dates never leave the
snapshot, since rows only arrive.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.config import ReportRun
from periodgrid.functions import shift_one_year
from periodgrid.operators import facts, snapshot
from periodgrid.sinks.monthly_snapshot import replace_dates, store_snapshot
from periodgrid.sinks.partitions import read_partitions, replace_partitions
from periodgrid.sinks.publish import ContractViolation, check_contract
from periodgrid.streaming import daily_streams as ds

log = logging.getLogger(__name__)

#: Stored partial sums, each with the number of the batch that they come from.
DELTAS = T.StructType([*ds.FACT_TABLE_SCHEMA.fields, T.StructField("batch", T.LongType())])


def touched_dates(delta: DataFrame, run: ReportRun) -> list[dt.date]:
    """Snapshot dates whose rows may change with ``delta``: at most one for each day of a year, and 28 February."""
    day = F.col("ce_start")
    current = delta.where(facts.current_window(run).contains(day)).select(day.alias("date"))
    prior = delta.where(facts.prior_window(run).contains(day)).select(shift_one_year(day).alias("date"))
    touched = {row["date"] for row in current.unionByName(prior).distinct().collect()}
    year = run.fy_start.year + (1 if run.fy_start.month > 2 else 0)
    return sorted(touched | {dt.date(year, 2, 28)}) if touched else []


def refresh_batches(sums: str, target: str, tables, run: ReportRun) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: store the batch's partial sums in folder ``sums``, then rebuild the dates
    that it touches in the snapshot stored in folder ``target``."""
    span = facts.DayWindow(first=run.prior_fy_start, last=run.as_of)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = ds.fact_deltas(*ds.split_arrivals(batch), tables, span)
        replace_partitions(delta.withColumn("batch", F.lit(batch_id).cast("long")), sums, "batch")
        stored = read_partitions(spark, sums, DELTAS)
        this_year = stored.where(facts.current_window(run).contains(F.col("ce_start")) & (F.col("volume_rows") > 0))
        first = this_year.agg(F.min("batch").alias("batch"), F.min("ce_start").alias("day")).first()
        if first["day"] is None:
            log.warning("no current-year rows received yet; snapshot refresh deferred")
            return
        dates = None
        if batch_id > first["batch"]:
            days = touched_dates(stored.where(F.col("batch") == batch_id), run)
            if not days:
                return
            stored = stored.where(F.col("ce_start").isin(days) | shift_one_year(F.col("ce_start")).isin(days))
            dates = spark.createDataFrame([(day,) for day in days], "date date")
        # Only keys with volume belong to the yearly extracts.
        fact = ds.added_up(stored).where("volume_rows > 0").select(*facts.KEY, "exams", "revenue").checkpoint()
        known = run if run.reporting_year is not None else replace(run, reporting_year=first["day"].year)
        fresh = snapshot.build_snapshot(tables, known, year_facts=facts.split_years(fact, run), dates=dates).checkpoint()
        _, violations = check_contract(fresh)
        if failed := {rule: n for rule, n in violations.items() if n}:
            raise ContractViolation(f"refreshed rows break the reporting contract: {failed}")
        if dates is None:
            store_snapshot(fresh, target)
        else:
            replace_dates(fresh, days, target)

    return apply


def stream_snapshot_refresh(
    procedures: DataFrame,
    lines: DataFrame,
    tables,
    run: ReportRun,
    sums: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Keep folder ``target`` equal to the snapshot of all rows received so far."""
    writer = (
        ds.arrivals(procedures, lines)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(refresh_batches(sums, target, tables, run))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
