"""Jobs on the daily volume and revenue facts.

Each job takes the session and the folder of input tables and returns a lazy
DataFrame; the run date comes from :func:`periodgrid.config.run_for`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodgrid.operators import facts, prior_year, reports, runs
from periodgrid.plans.common import checkpointed, open_run
from periodgrid.schemas import AMOUNT_SUM


def daily_exam_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original daily fact: trailing window, groups on codes as typed,
    volume-driven join on normalised codes, sorted by day, site and type."""
    tables, run = open_run(spark, tables_dir)
    return facts.daily_fact(tables, facts.trailing_window(run), group_on="raw", how="left", sort=True)


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-window exam volume per day, normalised site and exam type."""
    tables, run = open_run(spark, tables_dir)
    return facts.daily_volume(tables, facts.trailing_window(run))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-window revenue per day, normalised site and exam type."""
    tables, run = open_run(spark, tables_dir)
    return facts.daily_revenue(tables, facts.trailing_window(run))


def daily_fact_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact grouped on normalised codes, volume-driven."""
    tables, run = open_run(spark, tables_dir)
    return facts.daily_fact(tables, facts.trailing_window(run), group_on="normalized", how="left")


def daily_fact_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact on normalised codes keeping keys of either side."""
    tables, run = open_run(spark, tables_dir)
    return facts.daily_fact(tables, facts.trailing_window(run), group_on="normalized", how="full")


def current_year_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiscal year to date: the snapshot's current actuals."""
    tables, run = open_run(spark, tables_dir)
    return facts.current_year_extract(tables, run)


def prior_year_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole prior fiscal year, before alignment."""
    tables, run = open_run(spark, tables_dir)
    return facts.prior_year_extract(tables, run)


def current_year_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting year and whether it is a leap year; fails on an empty current year."""
    tables, run = open_run(spark, tables_dir)
    return prior_year.current_year(facts.current_year_extract(tables, run))


def revenue_without_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue keys of the trailing window that have no volume key."""
    tables, run = open_run(spark, tables_dir)
    window = facts.trailing_window(run)
    cases = facts.cases_in(tables, window)
    rev = facts.revenue(tables, window, cases=cases).select(*facts.KEY, "revenue")
    vol = facts.volume(tables, window, cases=cases).select(*facts.KEY, "exams")
    return reports.revenue_without_volume(rev, vol)


def late_journal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of trailing-window cases posted after the run date."""
    tables, run = open_run(spark, tables_dir)
    return reports.late_journal_lines(tables, run)


def raw_grouping_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How raw-code grouping inflates each normalised daily key."""
    tables, run = open_run(spark, tables_dir)
    window = facts.trailing_window(run)
    # Totals on normalised codes are sums of those on raw codes, so the large tables are read once.
    volume, revenue = (checkpointed(side(tables, window, "raw")) for side in (facts.volume, facts.revenue))
    raw = volume.select(*facts.KEY, "exams").join(revenue.select(*facts.KEY, "revenue"), list(facts.KEY), "left")
    normalized = volume.groupBy(*facts.KEY).agg(F.sum("exams").alias("exams")).join(
        revenue.groupBy(*facts.KEY).agg(F.sum("revenue").cast(AMOUNT_SUM).alias("revenue")), list(facts.KEY), "left"
    )
    return reports.raw_grouping_inflation(normalized, raw)


def future_dated_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and revenue on days after the run date, per site."""
    tables, run = open_run(spark, tables_dir)
    # Only days after the run date are needed, so the window starts there.
    window = facts.DayWindow(first=max(run.as_of, facts.trailing_window(run).first) + dt.timedelta(days=1))
    full = facts.daily_fact(tables, window, group_on="normalized", how="full")
    return reports.future_dated_volume(full, run)


def revenue_per_exam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per exam by modality code and month over the trailing window."""
    tables, run = open_run(spark, tables_dir)
    full = facts.daily_fact(tables, facts.trailing_window(run), group_on="normalized", how="full")
    return reports.revenue_per_exam(full)


def volume_by_case_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-window volume and revenue per case status."""
    tables, run = open_run(spark, tables_dir)
    return reports.volume_by_case_status(tables, run)


def raw_prior_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prior year from facts grouped on codes as typed, moved on a year, with the first row kept per key."""
    tables, run = open_run(spark, tables_dir)
    rows = facts.daily_fact(tables, facts.prior_window(run), group_on="raw")
    return prior_year.first_row_per_key(rows, prior_year.current_year(facts.daily_volume(tables, facts.current_window(run))))


def weekly_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each weekly run of this fiscal year would have reported per clinic, and how far it restated earlier weeks."""
    return runs.weekly_run_history(*open_run(spark, tables_dir))


def unbilled_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams of this fiscal year that no journal line bills, per case."""
    return runs.unbilled_exams(*open_run(spark, tables_dir))


__all__ = [
    "current_year_detect",
    "current_year_extract",
    "daily_exam_revenue",
    "daily_fact_full",
    "daily_fact_normalized",
    "daily_revenue",
    "daily_volume",
    "future_dated_volume",
    "late_journal_lines",
    "prior_year_extract",
    "raw_prior_year",
    "raw_grouping_inflation",
    "revenue_per_exam",
    "revenue_without_volume",
    "unbilled_exams",
    "volume_by_case_status",
    "weekly_run_history",
]
