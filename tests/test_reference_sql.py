"""Every job with reference SQL returns the same rows as that SQL run by DuckDB
over the same tables (as a multiset; doubles compared to 8 significant digits)."""

from __future__ import annotations

import os

import duckdb
import pytest

from periodgrid.plans import analysis, audits, daily, publishing, snapshot
from periodgrid.plans.oracle import reference_sql
from periodgrid.streaming import jobs as streaming
from tests.compare import diff, duck_rows

JOBS = {
    "daily_exam_revenue": daily.daily_exam_revenue,
    "daily_volume": daily.daily_volume,
    "daily_revenue": daily.daily_revenue,
    "daily_fact_normalized": daily.daily_fact_normalized,
    "daily_fact_full": daily.daily_fact_full,
    "daily_fact_backfill": publishing.daily_fact_backfill,
    "daily_fact_by_bucket": publishing.daily_fact_by_bucket,
    "current_year_extract": daily.current_year_extract,
    "prior_year_extract": daily.prior_year_extract,
    "current_year_detect": daily.current_year_detect,
    "revenue_without_volume": daily.revenue_without_volume,
    "late_journal_lines": daily.late_journal_lines,
    "raw_grouping_inflation": daily.raw_grouping_inflation,
    "future_dated_volume": daily.future_dated_volume,
    "revenue_per_exam": daily.revenue_per_exam,
    "volume_by_case_status": daily.volume_by_case_status,
    "raw_prior_year": daily.raw_prior_year,
    "weekly_run_history": daily.weekly_run_history,
    "unbilled_exams": daily.unbilled_exams,
    "revenue_accrual_estimate": analysis.revenue_accrual_estimate,
    "working_day_comparison": analysis.working_day_comparison,
    "revenue_change_drivers": analysis.revenue_change_drivers,
    "ledger_report_bridge": analysis.ledger_report_bridge,
    "full_year_outlook": snapshot.full_year_outlook,
    "volume_lost_in_joins": audits.volume_lost_in_joins,
    "revenue_lost_in_joins": audits.revenue_lost_in_joins,
    "duplicate_procedure_rows": audits.duplicate_procedure_rows,
    "journal_duplicate_lines": audits.journal_duplicate_lines,
    "site_code_spellings": audits.site_code_spellings,
    "exam_type_spellings": audits.exam_type_spellings,
    "unmatched_fact_keys": audits.unmatched_fact_keys,
    "duplicate_dimension_keys": audits.duplicate_dimension_keys,
    "budget_unmatched_rows": audits.budget_unmatched_rows,
    "calendar_gaps": audits.calendar_gaps,
    "snapshot_reconciliation": audits.snapshot_reconciliation,
    "snapshot_contract_check": audits.snapshot_contract_check,
    "extract_load_audit": audits.extract_load_audit,
    "financial_snapshot": snapshot.financial_snapshot,
    "snapshot_publish": publishing.snapshot_publish,
    "snapshot_csv_export": publishing.snapshot_csv_export,
    "prior_year_alignment": snapshot.prior_year_alignment,
    "prior_year_leap_merge": snapshot.prior_year_leap_merge,
    "prior_year_discarded_rows": snapshot.prior_year_discarded_rows,
    "date_spine": snapshot.date_spine,
    "dense_grid": snapshot.dense_grid,
    "period_flags": snapshot.period_flags,
    "calendar_attribute_check": snapshot.calendar_attribute_check,
    "snapshot_slice": snapshot.snapshot_slice,
    "holiday_date_parse": snapshot.holiday_date_parse,
    "mtd_fytd_summary": snapshot.mtd_fytd_summary,
    "budget_variance_monthly": snapshot.budget_variance_monthly,
    "yoy_growth_by_modality": snapshot.yoy_growth_by_modality,
    "weekly_fiscal_rollup": snapshot.weekly_fiscal_rollup,
    "budget_without_activity": snapshot.budget_without_activity,
    "holiday_day_totals": snapshot.holiday_day_totals,
    "journal_stream_daily_revenue": streaming.journal_stream_daily_revenue,
    "case_stream_daily_volume": streaming.case_stream_daily_volume,
    "daily_fact_incremental_merge": streaming.daily_fact_incremental_merge,
    "snapshot_incremental_refresh": streaming.snapshot_incremental_refresh,
}

SQL = reference_sql()
TABLES = [
    "case_event", "case_procedure", "exams", "account_transact", "account_journal",
    "clinics", "modalities", "budget", "fiscal_dates", "public_holidays",
]


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        df = JOBS[name](spark, folder)
        got = df.collect()
        expected = duck_rows(_duck(folder), SQL[name])
        problem = diff(got, expected, df.columns)
        assert not problem, f"{name} on {os.path.basename(folder)}:\n{problem}"
