"""Jobs on the budget, actual and prior-year snapshot and its parts."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodgrid.config import ReportRun, add_years
from periodgrid.operators import calendar, facts, grid, prior_year, reports, snapshot
from periodgrid.plans.common import open_run, year_facts
from periodgrid.schemas import SNAPSHOT
from periodgrid.session import work_folder
from periodgrid.sinks.folder_table import FolderTable
from periodgrid.sinks.monthly_snapshot import stored_snapshot
from periodgrid.sinks.publish import PublishReport, publish_snapshot


def _aligned(tables, run, leap_day="reference", with_revenue=True):
    current, prior = year_facts(tables, run, with_revenue)
    year = prior_year.current_year(current)
    return current, prior, year, prior_year.align_prior_year(prior, year, leap_day)


def prior_year_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior fiscal year moved onto this year's dates with the leap-day rule."""
    tables, run = open_run(spark, tables_dir)
    return _aligned(tables, run)[3]


def prior_year_leap_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior fiscal year moved forward, 29 February summed into the 28th."""
    tables, run = open_run(spark, tables_dir)
    prior = facts.prior_year_extract(tables, run)
    return prior_year.align_prior_year(prior, None, leap_day="merge")


def prior_year_discarded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior-year rows the alignment drops, with the reason."""
    tables, run = open_run(spark, tables_dir)
    current, prior = year_facts(tables, run)
    return prior_year.discarded_prior_rows(prior, prior_year.current_year(current))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dates plus current and shifted prior fact dates, each once."""
    tables, run = open_run(spark, tables_dir)
    current, _, _, aligned = _aligned(tables, run, with_revenue=False)
    return calendar.date_spine(tables["fiscal_dates"], current, aligned)


def dense_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spine date for every clinic and modality, with calendar attributes."""
    tables, run = open_run(spark, tables_dir)
    current, _, _, aligned = _aligned(tables, run, with_revenue=False)
    spine = calendar.date_spine(tables["fiscal_dates"], current, aligned)
    return grid.dense_grid(spine, tables["fiscal_dates"], tables["clinics"], tables["modalities"])


def period_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date and fiscal-year-to-date flags of the calendar rows."""
    tables, run = open_run(spark, tables_dir)
    return calendar.period_flags(tables["fiscal_dates"], run).select("date_value", "MTD", "FYTD")


def calendar_attribute_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finance calendar attributes that disagree with the calendar rules."""
    tables, run = open_run(spark, tables_dir)
    return calendar.calendar_attribute_check(tables["fiscal_dates"], run.fy_start_month)


def holiday_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday dates read from the typed text, unreadable ones left NULL."""
    tables, _ = open_run(spark, tables_dir)
    return calendar.parse_holidays(tables["public_holidays"])


def snapshot_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot as one lazy plan, without publishing it."""
    tables, run = open_run(spark, tables_dir)
    return snapshot.build_snapshot(tables, run, year_facts=year_facts(tables, run))


def publish_run(spark: SparkSession, tables_dir: str, table: FolderTable) -> PublishReport:
    """:func:`publish_tables` for the run and tables of a job."""
    return publish_tables(*open_run(spark, tables_dir), table)


def publish_tables(tables, run: ReportRun, table: FolderTable) -> PublishReport:
    """Build the snapshot, publish it in full to ``table`` and report the rows of each input and of the target."""
    current, prior = year_facts(tables, run)
    inputs = {
        "dates": tables["fiscal_dates"], "public_holidays": tables["public_holidays"], "budget": tables["budget"],
        "clinics": tables["clinics"], "modality": tables["modalities"], "current_year": current, "prior_year": prior,
    }
    counts = reduce(DataFrame.union, (df.agg(F.lit(name), F.count("*")) for name, df in inputs.items())).collect()
    return publish_snapshot(snapshot.build_snapshot(tables, run, year_facts=(current, prior)), table, input_rows=dict(map(tuple, counts)))


def snapshot_run_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the snapshot and return the run's report: rows read per input and rows written."""
    report = publish_run(spark, tables_dir, FolderTable(spark, target or work_folder(spark, "financial-snapshot")))
    rows = [("input", name, n) for name, n in report.input_rows.items()] + [("output", "weekly_snapshot", report.rows_written)]
    return spark.createDataFrame(rows, "kind string, name string, rows long")


def financial_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The flagship job: build the snapshot and publish it in full to ``target``.

    The current and prior extracts are checkpointed to the shared folder
    first, so the contract check and the write read them instead of
    recomputing them from the operational tables. Returns the target's rows
    after the job.
    """
    table = FolderTable(spark, target or work_folder(spark, "financial-snapshot"))
    publish_run(spark, tables_dir, table)
    return table.read(SNAPSHOT)


def snapshot_slice(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Spot check: the first clinic (in code-point order) and modality ``US``
    over the week around the end of February of the current fiscal year.

    With ``stored``, the folder of a snapshot stored by month (see :mod:`periodgrid.sinks.monthly_snapshot`), only
    the files of that week's months are read. Otherwise facts are built for that week and its days of the year before. The whole year's
    volume is then read for its first day alone, which decides the leap-day rule.
    """
    tables, run = open_run(spark, tables_dir)
    year = run.fy_start.year + (1 if run.fy_start.month > 2 else 0)
    first, last = dt.date(year, 2, 24), dt.date(year, 3, 2)
    snap = stored_snapshot(spark, stored, (first, last)) if stored else _snapshot_of_days(tables, run, first, last)
    first_clinic = tables["clinics"].agg(F.min("sl_key")).scalar()
    return snapshot.snapshot_slice(snap, first, last, first_clinic, "US")


def _snapshot_of_days(tables, run: ReportRun, first: dt.date, last: dt.date) -> DataFrame:
    """The snapshot from ``first`` to ``last``, built from facts of these days and of the same days a year before."""
    if run.reporting_year is None:
        detected = prior_year.current_year(facts.daily_volume(tables, facts.current_window(run))).first()
        run = replace(run, reporting_year=detected["current_year"])
    days = (facts.DayWindow(first, min(last, run.as_of)), facts.DayWindow(add_years(first, -1), add_years(last, -1)))
    dates = tables.spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    return snapshot.build_snapshot(tables, run, year_facts=tuple(facts.daily_fact(tables, d) for d in days), dates=dates)


def mtd_fytd_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date and fiscal-year-to-date figures per clinic and modality."""
    return reports.mtd_fytd_summary(snapshot_frame(spark, tables_dir))


def budget_variance_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly budget against actual per clinic, current fiscal year."""
    _, run = open_run(spark, tables_dir)
    return reports.budget_variance_monthly(snapshot_frame(spark, tables_dir), run)


def yoy_growth_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year growth per modality and month, fiscal year to date."""
    _, run = open_run(spark, tables_dir)
    return reports.yoy_growth_by_modality(snapshot_frame(spark, tables_dir), run)


def weekly_fiscal_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals per clinic by fiscal year and week."""
    return reports.weekly_fiscal_rollup(snapshot_frame(spark, tables_dir))


def budget_without_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with planned exams on days without exams, fiscal year to date."""
    tables, run = open_run(spark, tables_dir)
    volume = year_facts(tables, run, with_revenue=False)
    return reports.budget_without_activity(snapshot.build_snapshot(tables, run, year_facts=volume), run)


def full_year_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actuals to date plus the budget of the days still to come, per clinic and modality."""
    _, run = open_run(spark, tables_dir)
    return reports.full_year_outlook(snapshot_frame(spark, tables_dir), run)


def holiday_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals on each public holiday of the snapshot."""
    return reports.holiday_day_totals(snapshot_frame(spark, tables_dir))
