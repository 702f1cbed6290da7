"""Run history, unbilled exams, the run report and clean extracts, on small tables made up here."""

from __future__ import annotations

import datetime as dt

from periodgrid.config import ReportRun
from periodgrid.operators import runs
from periodgrid.plans import audits, snapshot
from tests.tables import calendar_rows, case_rows, d, exam_rows, journal_rows, make_tables, money, procedure_rows, transact_rows, ts

CLINICS = [("A", "ALPHA", "Alpha"), ("B", "BETA", "Beta")]


def some_tables(spark, cases=None):
    rows = case_rows((1, "2024-07-03 10:00:00", " a"), (2, "2024-07-10 09:00:00", "A"), (3, "2024-07-04 08:00:00", "A")) if cases is None else cases
    if len(rows) == 3:
        rows[2] = (*rows[2][:4], ts("2024-07-12 00:00:00"))  # registered more than a week late
    return make_tables(
        spark, case_event=rows, clinics=CLINICS, exams=exam_rows((7, "CT"), (8, None)),
        case_procedure=procedure_rows((1, 1, 7, 2), (2, 2, 7, 1), (3, 3, 8, 4), (4, 2, 8, None)),
        account_transact=transact_rows((1, 1), (2, 2)), account_journal=journal_rows((1, 1, 7, 5), (2, 2, 8, -1)),
        fiscal_dates=calendar_rows("2024-07-01", "2024-07-05"), modalities=[("CT", "CT", "Tomography")],
        budget=[(d("2024-07-02"), "ALPHA", "CT", float("nan"), 3.0)],
        public_holidays=[("2024-07-04", "Fair"), ("TBC", None)],
    )


def test_weekly_runs_see_what_had_arrived(spark):
    found = runs.weekly_run_history(some_tables(spark), ReportRun(dt.date(2024, 7, 14))).orderBy("clinic_key", "run_date").collect()
    nothing = (0, money(0), 0, money(0))
    assert [tuple(r) for r in found] == [
        (d("2024-07-07"), "A", 2, money(5), 0, money(0)), (d("2024-07-14"), "A", 7, money(4), 4, money(0)),
        (d("2024-07-07"), "B", *nothing), (d("2024-07-14"), "B", *nothing),
    ]


def test_unbilled_exams(spark):
    found = runs.unbilled_exams(some_tables(spark), ReportRun(dt.date(2024, 7, 14))).orderBy("ce_serial").collect()
    assert [(r.ce_serial, r.ex_serial, r.ex_type, r.quantity, r.case_billed) for r in found] == [(2, 7, "CT", 1, True), (3, 8, None, 4, False)]


def written(tables, folder):
    for name in tables:
        tables[name].write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_run_report_and_clean_extracts(spark, tmp_path):
    folder = written(some_tables(spark), tmp_path)
    report = {r.name: r.rows for r in snapshot.snapshot_run_report(spark, folder).collect()}
    # The late facts reach the snapshot's dates too: five calendar days and the 10th, for two clinics.
    assert report == {
        "dates": 5, "public_holidays": 2, "budget": 1, "clinics": 2, "modality": 1, "current_year": 4, "prior_year": 0, "weekly_snapshot": 12,
    }
    clean = audits.conformed_extracts(spark, folder)
    rows = {name: [r for r in clean.collect() if r.extract == name] for name in report}
    assert [r.budget_exams for r in rows["budget"]] == [None] and rows["budget"][0].budget_revenue == 3.0
    assert [r.date for r in rows["public_holidays"]] == [d("2024-07-04"), None]
    assert {r.FYTD for r in rows["dates"]} == {1} and sum(r.exams or 0 for r in rows["current_year"]) == 7


def test_load_audit_reports_an_empty_current_year(spark, tmp_path):
    audit = {r["extract"]: r for r in audits.extract_load_audit(spark, written(some_tables(spark, []), tmp_path)).collect()}
    assert audit["current_year"]["is_empty"] and not audit["budget"]["is_empty"]
