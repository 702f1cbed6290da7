"""Physical plans: filters reach the scan, only needed columns are read,
dimensions are broadcast, and no Python function runs per row."""

from __future__ import annotations

import pytest

from periodgrid.plans import audits, daily, snapshot


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_filter_and_pruning_reach_the_scan(spark, data_dir):
    plan = _plan(daily.daily_fact_full(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(ce_start,2024-06-02T00:00)" in plan
    case_scans = [block for block in plan.split("\n\n") if "case_event.parquet" in block]
    assert case_scans and all("ce_status" not in b and "ce_created" not in b for b in case_scans)
    journal_scans = [block for block in plan.split("\n\n") if "account_journal.parquet" in block]
    assert journal_scans and all("jo_memo" not in b and "jo_account" not in b for b in journal_scans)


def test_dimensions_are_broadcast(spark, data_dir):
    plan = _plan(snapshot.snapshot_frame(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [
        daily.daily_exam_revenue,
        daily.revenue_per_exam,
        snapshot.mtd_fytd_summary,
        snapshot.prior_year_alignment,
        audits.revenue_lost_in_joins,
        audits.journal_duplicate_lines,
        audits.budget_unmatched_rows,
    ],
)
def test_no_python_functions_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
