"""Streaming jobs over the input tables: the operational tables' files are the
stream sources, the other tables are static."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from periodgrid.operators import facts
from periodgrid.plans.common import open_run
from periodgrid.session import work_folder
from periodgrid.sinks.monthly_snapshot import stored_snapshot
from periodgrid.streaming import daily_streams as ds
from periodgrid.streaming import running_sums
from periodgrid.streaming.snapshot_refresh import stream_snapshot_refresh


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def journal_stream_daily_revenue(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily revenue of the trailing window, consuming the journal as a stream."""
    tables, run = open_run(spark, tables_dir)
    work = work or work_folder(spark, "journal-stream")
    lines = ds.stream_table(spark, tables_dir, "account_journal")
    window = facts.trailing_window(run)
    _run_to_end(running_sums.stream_daily_revenue(lines, tables, window, f"{work}/changes", f"{work}/checkpoint"))
    return running_sums.current_sums(spark, f"{work}/changes", "revenue")


def case_stream_daily_volume(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily volume of the trailing window, consuming procedure rows as a stream."""
    tables, run = open_run(spark, tables_dir)
    work = work or work_folder(spark, "procedure-stream")
    procedures = ds.stream_table(spark, tables_dir, "case_procedure")
    window = facts.trailing_window(run)
    _run_to_end(running_sums.stream_daily_volume(procedures, tables, window, f"{work}/changes", f"{work}/checkpoint"))
    return running_sums.current_sums(spark, f"{work}/changes", "exams")


def daily_fact_incremental_merge(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The full daily fact of the trailing window, maintained by merging arrivals."""
    tables, run = open_run(spark, tables_dir)
    work = work or work_folder(spark, "fact-merge")
    procedures = ds.stream_table(spark, tables_dir, "case_procedure")
    lines = ds.stream_table(spark, tables_dir, "account_journal")
    window = facts.trailing_window(run)
    _run_to_end(running_sums.stream_daily_fact(procedures, lines, tables, window, f"{work}/changes", f"{work}/checkpoint"))
    return running_sums.current_fact(spark, f"{work}/changes")


def snapshot_incremental_refresh(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The snapshot kept current by rebuilding only the dates that arrivals touch."""
    tables, run = open_run(spark, tables_dir)
    work = work or work_folder(spark, "snapshot-refresh")
    procedures = ds.stream_table(spark, tables_dir, "case_procedure")
    lines = ds.stream_table(spark, tables_dir, "account_journal")
    _run_to_end(stream_snapshot_refresh(procedures, lines, tables, run, f"{work}/sums", f"{work}/snapshot", f"{work}/checkpoint"))
    return stored_snapshot(spark, f"{work}/snapshot")
