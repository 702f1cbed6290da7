"""Accruals, comparisons, corrections and changes between publications, worked out by hand on tables made up here."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from periodgrid.config import ReportRun
from periodgrid.operators import accruals, comparisons, corrections, facts, forecast, versions
from periodgrid.plans import analysis
from periodgrid.sinks.folder_table import FolderTable
from tests.tables import case_rows, d, exam_rows, journal_rows, make_tables, money, procedure_rows, transact_rows, ts

FACT = "ce_start date, ce_site string, ex_type string, exams long, revenue decimal(28,2)"


def posted(rows, *days):
    return [(*row[:5], ts(day), *row[6:]) for row, day in zip(rows, days, strict=True)]


def test_chain_ladder_by_hand(spark):
    # Three months; of what is posted at once, as much again comes a month later, and nothing after that.
    cases = case_rows((1, "2025-03-10 09:00:00", "A"), (2, "2025-04-10 09:00:00", "A"), (3, "2025-05-10 09:00:00", "A"), (4, "2025-06-02 09:00:00", "A"))
    lines = journal_rows((1, 1, 7, 100), (2, 1, 7, 100), (3, 2, 7, 40), (4, 2, 7, 40), (5, 3, 7, 10), (6, 3, 7, 99), (7, 1, 7, None), (8, 4, 7, 5))
    days = ["2025-02-01", "2025-04-30 23:59:00", "2025-04-30", "2025-05-01", "2025-05-31 23:59:59", "2025-06-01", "2025-03-01", "2025-05-01"]
    tables = make_tables(
        spark, case_event=cases, exams=exam_rows((7, "CT")), account_transact=transact_rows((1, 1), (2, 2), (3, 3), (4, 4)),
        account_journal=posted(lines, *(day if " " in day else day + " 00:00:00" for day in days)))
    months = dt.date(2025, 3, 1), dt.date(2025, 5, 31)
    triangle = accruals.run_off_triangle(accruals.posted_by_age(tables, *months), *months)
    cells = {(r.month % 12 + 1, r.age): int(r.posted) for r in triangle.collect()}
    assert cells == {(3, 0): 100, (3, 1): 200, (3, 2): 200, (4, 0): 40, (4, 1): 80, (5, 0): 10}
    found = {r.month % 12 + 1: tuple(r)[1:] for r in accruals.chain_ladder(triangle).collect()}
    assert found == {3: (2, money(200), 1.0, money(200), money(0)), 4: (1, money(80), 1.0, money(80), money(0)), 5: (0, money(10), 2.0, money(20), money(10))}


def test_accruals_without_any_line(spark):
    found = accruals.revenue_accrual_estimate(make_tables(spark), ReportRun(dt.date(2025, 6, 15))).collect()
    assert len(found) == 23 and {(r.factor, r.accrual) for r in found} == {(1.0, money(0))}


def test_the_week_of_a_modality(spark):
    volume = spark.createDataFrame(
        [(d("2025-03-03"), "A", "CT", 30, None), (d("2025-03-04"), "A", "CT", 10, None), (d("2025-03-10"), "B", "XR", 60, None), (d("2025-03-04"), None, None, 9, None)], FACT)
    modalities = spark.createDataFrame([("CT",), ("XR",), ("new",), (None,)], "sl_key string")
    alone = {(r.modality_key, r.weekday): r.busyness for r in forecast.week_profile(volume, modalities, own_week_exams=0).where("modality_key in ('CT', 'XR')").collect()}
    assert {k: v for k, v in alone.items() if v} == pytest.approx({("CT", 0): 7 * 0.75, ("CT", 1): 7 * 0.25, ("XR", 0): 7})
    shared = {(r.modality_key, r.weekday): r.busyness for r in forecast.week_profile(volume, modalities, own_week_exams=40).collect()}
    assert len(shared) == 28
    assert shared["new", 0] == pytest.approx(7 * 0.9) and shared["new", 1] == pytest.approx(7 * 0.1)
    assert shared["CT", 0] == pytest.approx(7 * (0.75 + 0.9) / 2)
    idle = forecast.week_profile(volume.where("false"), modalities).collect()
    assert len(idle) == 28 and all(r.busyness == pytest.approx(1) for r in idle)


def _clinic_year(spark, tmp_path, late=False):
    """One exam of 100 each Monday from July 2023 to June 2024 and none after; ``late`` adds cases and lines known only later."""
    days = [d("2023-07-03") + dt.timedelta(weeks=w) for w in range(52)]
    cases = [(i, ts(f"{day} 09:00:00"), "A", "COMPLETE", ts(f"{day} 08:00:00")) for i, day in enumerate(days)]
    lines = posted(journal_rows(*((i, i, 7, 100) for i in range(52))), *(f"{day} 10:00:00" for day in days))
    if late:
        cases.append((99, ts("2024-03-01 09:00:00"), "A", "COMPLETE", ts("2025-06-16 00:00:00")))
        lines += posted(journal_rows((99, 1, 7, 5000)), "2025-06-16 00:00:00")
    tables = make_tables(
        spark, case_event=cases, exams=exam_rows((7, "CT")), clinics=[("A", "A", ""), ("B", "B", "")], modalities=[("CT", "CT", "")],
        case_procedure=procedure_rows(*((c[0], c[0], 7, 1) for c in cases)), account_transact=transact_rows(*((c[0], c[0]) for c in cases)), account_journal=lines)
    for name in tables:
        tables[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    return analysis.year_ahead_budget_draft(spark, str(tmp_path)).collect()


def test_a_budget_draft_by_hand(spark, tmp_path):
    rows = _clinic_year(spark, tmp_path / "known")
    test, draft = [r for r in rows if r.exams is not None], [r for r in rows if r.exams is None]
    assert (len(test), len(draft)) == (350 * 2, 365 * 2)
    # 52 exams in 366 days, all on Mondays.
    for row in test:
        exams = 7 * 52 / 366 if row.clinic_key == "A" and row.date.weekday() == 0 else 0
        assert (row.budget_exams, row.budget_revenue) == (pytest.approx(exams), pytest.approx(100 * exams))
        assert (row.exams, row.revenue) == (0, 0)
    # The months before the draft hold the last four Mondays of June 2024.
    assert sum(r.budget_exams for r in draft) == pytest.approx(7 * 4 / 365 * 52)
    assert {r.revenue for r in draft} == {None}
    assert sorted(_clinic_year(spark, tmp_path / "late", late=True), key=str) == sorted(rows, key=str)


def test_working_days_have_one_partner(spark):
    run = ReportRun(dt.date(2025, 6, 15))
    holidays = spark.createDataFrame([(d("2024-07-04"),), (d("2024-07-04"),), (None,)], "holiday_date date")
    rows = comparisons.working_day_partners(spark, run, holidays).collect()
    this, last = {r.date: r.prior_date for r in rows if r.date}, {r.prior_date: r.date for r in rows if r.prior_date}
    assert (len(this), len(last)) == (365, 366) and len(rows) == len(set(rows))
    # July begins on a Monday in 2024 and on a Saturday in 2023; the holiday shifts what follows.
    assert this[d("2024-07-01")] == d("2023-07-03") and this[d("2024-07-05")] == d("2023-07-06")
    assert this[d("2024-07-04")] is None and this[d("2024-07-06")] is None and last[d("2023-07-01")] is None
    assert all(a.month == b.month and a.weekday() < 5 and b.weekday() < 5 for a, b in this.items() if b)
    current = spark.createDataFrame([(d("2024-07-01"), None, "CT", 2, money(5)), (d("2024-07-04"), "A", "CT", 1, None)], FACT)
    prior = spark.createDataFrame([(d("2023-07-03"), None, "CT", 3, money(7)), (d("2023-07-01"), "A", "CT", None, money(1))], FACT)
    found = {tuple(r) for r in comparisons.working_day_comparison(current, prior, comparisons.working_day_partners(spark, run, holidays)).collect()}
    assert found == {
        (d("2024-07-01"), d("2023-07-03"), None, "CT", 2, money(5), 3, money(7)), (d("2024-07-04"), None, "A", "CT", 1, None, None, None),
        (None, d("2023-07-01"), "A", "CT", None, None, None, money(1)),
    }


def test_revenue_change_adds_up(spark):
    day, before = d("2025-01-10"), d("2024-01-10")
    current = spark.createDataFrame([(day, "A", "CT", 30, money(330)), (day, "A", "MR", 10, money(500)), (day, "N", "CT", 1, money(9)), (day, None, "CT", None, None)], FACT)
    prior = spark.createDataFrame(
        [(before, "A", "CT", 10, money(100)), (before, "A", "MR", 10, money(400)), (before, "G", "CT", 2, money(8)), (d("2024-06-16"), "A", "CT", 99, money(999))], FACT)
    found = {r.clinic_key: tuple(r)[1:] for r in comparisons.revenue_change_drivers(current, prior, ReportRun(dt.date(2025, 6, 15))).collect()}
    # A: 40 exams at last year's average of 25 make 1000, at last year's prices by modality 700, and at this year's 830.
    assert found["A"] == (40, 20, *map(money, (830, 500, 500, -300, 130)))
    assert found["N"] == (1, 0, *map(money, (9, 0, 9, 0, 0))) and found["G"] == (0, 2, *map(money, (0, 8, -8, 0, 0)))
    assert all(sum(v[4:]) == v[2] - v[3] for v in found.values()) and len(found) == 4


def test_nearest_codes_match_brute_force(spark):
    words = ["", "A", "AB", "ABC", "ABD", "ACB", "BC", "ÄBC", "ABC ", "AABC", "ABCDE", "AAA", "AAAA"]

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    frame = spark.createDataFrame([(w,) for w in words], "code string")
    found = corrections.nearest_codes(frame, frame.withColumnRenamed("code", "candidate")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in words for b in words if near(a, b))


def test_unknown_codes_keep_their_figures(spark):
    rows = [("A1", "CT", 2, money(3)), ("A1", "XX", None, money(1)), ("B", "CT", 5, None), ("B2", None, 9, None)]
    unmatched = spark.createDataFrame(rows, "clinic_key string, modality_key string, exams long, revenue decimal(28,2)")
    clinics = spark.createDataFrame([("B",), ("A",), ("A12",)], "sl_key string")
    found = corrections.unknown_code_matches(unmatched, clinics, spark.createDataFrame([("CT",)], "sl_key string")).collect()
    assert {tuple(r) for r in found} == {
        ("clinic", "A1", "A", 2, 2, Decimal("4.00")), ("clinic", "A1", "A12", 2, 2, Decimal("4.00")), ("clinic", "B2", "B", 1, 9, None),
        ("modality", "XX", None, 0, None, Decimal("1.00")),
    }


@pytest.mark.parametrize(("amount", "shares"), [
    (10.0, ["3.34", "3.33", "3.33"]), (-10.0, ["-3.34", "-3.33", "-3.33"]), (0.01, ["0.01", "0.00", "0.00"]), (float("nan"), [None] * 3), (None, [None] * 3),
])
def test_shared_budgets_add_up(spark, amount, shares):
    tables = make_tables(
        spark, clinics=[("A", "TWIN", ""), ("C", "TWIN", ""), ("B", "TWIN", ""), ("D", "SOLE", "")], modalities=[("CT", "CT", ""), ("MR", "MRI", "")],
        budget=[(d("2025-01-01"), "TWIN", "CT", amount, 8.0), (d("2025-01-01"), "TWIN", "MRI", 1.0, 4.0), (d("2025-01-01"), "GONE", "CT", 1.005, None)])
    prior = spark.createDataFrame([(d("2024-01-01"), "A", "MR", 3, None), (d("2024-01-02"), "B", "MR", 1, None), (d("2024-01-02"), "C", "MR", -5, None)], FACT)
    found = {(r.clinic, r.modality, r.clinic_key): (r.budget_exams, r.budget_revenue) for r in
             corrections.shared_budget_split(tables["budget"], tables["clinics"], tables["modalities"], prior).collect()}
    assert [found["TWIN", "CT", c][0] for c in "ABC"] == [s and Decimal(s) for s in shares]
    assert [found["TWIN", "MRI", c][1] for c in "ABC"] == [money(3), money(1), money(0)]
    assert len(found) == 7 and found["GONE", "CT", None][1] is None


def test_ledger_bridge_explains_every_line(spark):
    cases = case_rows((1, "2025-01-10 09:00:00", "a"), (2, "2024-01-10 09:00:00", "A"), (3, "2025-07-10 09:00:00", "A"), (4, None, "A"), (5, "2025-01-11 09:00:00", "Z"), (6, "2025-01-12 09:00:00", "A"))
    lines = [(1, 1, 7, 10), (1, 1, 7, 10), (2, 2, 7, 1), (3, 3, 7, 2), (4, 4, 7, 3), (5, 5, 7, 4), (6, 6, 7, 5), (7, 9, 7, 6), (8, 1, 8, 7), (9, 10, 7, None)]
    tables = make_tables(
        spark, case_event=cases, exams=exam_rows((7, "ct")), clinics=[("A", "A", "")], modalities=[("CT", "CT", "")], account_journal=journal_rows(*lines),
        account_transact=transact_rows(*((i, i) for i in range(1, 7)), (10, 99)), case_procedure=procedure_rows((1, 1, 7, 1), (2, 5, 7, 1)))
    run = ReportRun(dt.date(2025, 6, 15))
    found = corrections.ledger_report_bridge(tables, run, facts.daily_volume(tables, facts.current_window(run))).collect()
    assert {r.status: (r.lines, r.amount) for r in found} == {
        "reported": (2, money(20)), "earlier_year": (1, money(1)), "future": (1, money(2)), "no_start": (1, money(3)), "unknown_code": (1, money(4)),
        "no_volume": (1, money(5)), "no_transaction": (1, money(6)), "no_exam": (1, money(7)), "no_case": (1, None),
    }


def test_changes_turn_the_old_version_into_the_new(spark):
    schema = "a int, b string, c double"
    old, new = [(1, "x", 1.0)] * 3 + [(2, None, None), (3, "y", 0.5)], [(1, "x", 1.0), (2, None, None), (2, None, None), (4, "", 0.5)]
    result = Counter(old)
    for *row, copies in versions.changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect():
        assert copies
        result[tuple(row)] += copies
    assert +result == Counter(new)


def test_a_late_case_changes_the_publication(spark, tmp_path):
    cases = case_rows((1, "2025-06-02 09:00:00", "A"), (2, "2025-06-03 09:00:00", "A"))
    cases[1] = (*cases[1][:4], ts("2025-06-09 00:00:00"))
    tables = make_tables(
        spark, case_event=cases, exams=exam_rows((7, "CT")), clinics=[("A", "A", "")], modalities=[("CT", "CT", "")],
        case_procedure=procedure_rows((1, 1, 7, 1), (2, 2, 7, 4)))
    for name in tables:
        tables[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    target = str(tmp_path / "target")
    found = analysis.snapshot_publication_changes(spark, str(tmp_path), target).collect()
    assert [(r.date, r.exams, r.copies) for r in found] == [(d("2025-06-03"), 4.0, 1)]
    assert len(FolderTable(spark, target).commits()) == 2
