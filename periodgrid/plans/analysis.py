"""Jobs that explain the figures: accruals, year-on-year comparisons, corrections and what a publication changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from periodgrid.config import add_years
from periodgrid.operators import accruals, calendar, comparisons, corrections, facts, forecast, versions
from periodgrid.plans import audits
from periodgrid.plans.common import checkpointed, open_run, year_facts
from periodgrid.plans.snapshot import publish_tables
from periodgrid.schemas import SNAPSHOT
from periodgrid.session import work_folder
from periodgrid.sinks.folder_table import FolderTable


def revenue_accrual_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue still to be posted for each complete month, by the chain-ladder method."""
    return accruals.revenue_accrual_estimate(*open_run(spark, tables_dir))


def working_day_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This fiscal year and the last one side by side, working day by working day."""
    tables, run = open_run(spark, tables_dir)
    partners = comparisons.working_day_partners(spark, run, calendar.parse_holidays(tables["public_holidays"]))
    return comparisons.working_day_comparison(*year_facts(tables, run), partners)


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clinic's revenue change by volume, modality mix and price."""
    tables, run = open_run(spark, tables_dir)
    return comparisons.revenue_change_drivers(*year_facts(tables, run), run)


def unknown_code_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known codes one slip away from those whose figures the snapshot loses."""
    tables, _ = open_run(spark, tables_dir)
    return corrections.unknown_code_matches(audits.unmatched_fact_keys(spark, tables_dir), tables["clinics"], tables["modalities"])


def shared_budget_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budgets of shared short names divided among their clinics."""
    tables, run = open_run(spark, tables_dir)
    prior = facts.daily_volume(tables, facts.prior_window(run))
    return corrections.shared_budget_split(tables["budget"], tables["clinics"], tables["modalities"], prior)


def year_ahead_budget_draft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next fiscal year's daily budget, drafted from actuals, and a test of the method: this year's to date, as it could have been
    drafted at its start, beside what came of it."""
    tables, run = open_run(spark, tables_dir)

    def draft(known_on: dt.date, first: dt.date, last: dt.date) -> DataFrame:
        months = forecast.complete_year(known_on)
        past = checkpointed(forecast.past_volume(tables, months)), checkpointed(forecast.past_revenue(tables, months))
        return forecast.draft_budget(tables, *past, months, first, last)

    test = draft(run.prior_fy_end, run.fy_start, run.as_of)
    ahead = draft(run.as_of, run.fy_end + dt.timedelta(days=1), add_years(run.fy_end, 1))
    return forecast.beside_actuals(test, facts.current_year_extract(tables, run)).unionByName(forecast.beside_actuals(ahead, None))


def ledger_report_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the ledger's revenue differs from the report's."""
    tables, run = open_run(spark, tables_dir)
    return corrections.ledger_report_bridge(tables, run, facts.daily_volume(tables, facts.current_window(run)))


def snapshot_publication_changes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish last week's run and then this week's to one target, and return the rows that the second one removed and added."""
    tables, run = open_run(spark, tables_dir)
    table = FolderTable(spark, target or work_folder(spark, "weekly-snapshots"))
    published = []
    for as_of in (run.as_of - dt.timedelta(weeks=1), run.as_of):
        weekly = type(run)(as_of, run.fy_start_month, run.reporting_year)
        publish_tables(versions.known_at(tables, as_of), weekly, table)
        published.append(table.latest())
    return versions.changes(*(table.read(SNAPSHOT, commit) for commit in published))
