"""Shared steps of the packaged jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from periodgrid.config import ReportRun, run_for
from periodgrid.operators import facts
from periodgrid.session import checkpoint_root
from periodgrid.sources.tables import TableSet


def open_run(spark: SparkSession, tables_dir: str) -> tuple[TableSet, ReportRun]:
    """The input tables of ``tables_dir`` and the run settings of the session."""
    return TableSet(spark, tables_dir), run_for(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later steps read the checkpoint instead of recomputing ``df``, and a lost
    executor no longer forces a recomputation from the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def year_facts(tables, run: ReportRun, with_revenue: bool = True) -> tuple[DataFrame, DataFrame]:
    """Current and prior extracts from one checkpointed computation.

    The two extracts feed the reporting year, the date spine, the prior-year
    alignment and the snapshot joins. Filtering a shared lazy plan by period
    would push each filter into its own copy of the joins and aggregations,
    so the daily fact of both years is computed once here instead. Jobs that
    need only dates or volume leave revenue out, since a checkpoint computes
    every column it is given.
    """
    return facts.split_years(checkpointed(facts.year_span_fact(tables, run, with_revenue)), run)
