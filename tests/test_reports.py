"""Facts, audits and reports of one small clinic network, made up for the tests, with every expected row worked out by hand.

The run date is 15 June 2025. Clinics are A (Alpha) and B (Beta), modalities US (Ultra) and CT (Tomo). The calendar holds 10 to
18 June 2025 without the 12th; 25 February 2025 enters the snapshot only because there was an exam.
"""

from __future__ import annotations

import pytest

from periodgrid.plans import audits, daily, snapshot
from tests.tables import calendar_rows, case_rows, d, exam_rows, journal_rows, make_tables, money, procedure_rows, transact_rows, ts

CASES = case_rows(
    (1, "2025-06-10 09:00:00", "A"),
    (2, "2025-06-10 10:00:00", "a "),
    (3, "2025-02-25 09:00:00", "A"),
    (4, "2024-06-11 09:00:00", "A"),  # last fiscal year: stands on 11 June 2025 in comparisons
    (5, "2025-06-16 09:00:00", "B"),  # after the run date
    (6, None, "A"),
    (7, "2025-06-13 09:00:00", "X"),  # no such clinic
    (8, "2025-06-13 09:00:00", "B"),  # billed without a procedure
)
EXAMS = exam_rows((7, "US"), (8, " us"), (9, "CT"), (10, None), (11, "ZZ"))
PROCEDURES = procedure_rows(
    (1, 1, 7, 2), (2, 2, 8, 3), (3, 3, 7, 1), (4, 4, 7, 4), (5, 5, 9, 6), (9, 7, 9, 7),
    (6, 6, 7, 10), (7, 99, 7, 20), (8, 1, 999, None),  # lost: no start, no case, no exam
)
LINES = journal_rows(
    (1, 1, 7, 100), (2, 2, 7, 50), (3, 3, 7, 10), (4, 4, 7, 40), (5, 5, 9, 60), (10, 8, 9, 25), (12, 7, 9, 70),
    (6, 6, 7, 1), (7, 9, 7, 2), (8, 77, 7, 4), (9, 1, 999, 8),  # lost: no start, no case, no transaction, no exam
)
LATE_LINE = (11, 1, 7, money(5), "4000", ts("2025-06-20 12:00:00"), None)
BUDGET = [
    (d("2025-06-10"), "Alpha", "Ultra", 4.0, 120.0),
    (d("2025-06-11"), "Alpha", "Ultra", 2.0, 60.0),
    (d("2025-06-17"), "Alpha", "Ultra", 3.0, 90.0),
    (d("2025-06-10"), "Nowhere", "Ultra", 1.0, 30.0),
    (d("2025-06-10"), "Nowhere", "Ultra", 1.0, 30.0),
    (d("2026-01-01"), "Alpha", "Ultra", 1.0, 1.0),
]

FEB, JUN_10, JUN_11, JUN_13, JUN_16 = (d(x) for x in ("2025-02-25", "2025-06-10", "2025-06-11", "2025-06-13", "2025-06-16"))
YEAR_AGO = d("2024-06-11")
NOTHING = (0.0,) * 6

EXPECTED = {
    daily.late_journal_lines: [(JUN_10, "A", "US", 1, money(5), ts("2025-06-20 12:00:00"))],
    daily.future_dated_volume: [("B", 1, 6, money(60))],
    daily.revenue_per_exam: [
        ("US", 2024, 6, 4, money(40), 10.0), ("US", 2025, 2, 1, money(10), 10.0), ("US", 2025, 6, 5, money(155), 31.0),
        ("CT", 2025, 6, 13, money(155), 155 / 13),
    ],
    # Two spellings on each side of the join make four rows of 10 June.
    daily.raw_grouping_inflation: [
        (JUN_10, "A", "US", 4, 10, 5, money(310), money(155)), (FEB, "A", "US", 1, 1, 1, money(10), money(10)),
        (YEAR_AGO, "A", "US", 1, 4, 4, money(40), money(40)), (JUN_16, "B", "CT", 1, 6, 6, money(60), money(60)),
        (JUN_13, "X", "CT", 1, 7, 7, money(70), money(70)),
    ],
    daily.revenue_without_volume: [(JUN_13, "B", "CT", money(25))],
    daily.volume_by_case_status: [("COMPLETE", 6, 23, 8, money(360))],
    audits.volume_lost_in_joins: [("no_case", 1, 20), ("no_start", 1, 10), ("no_exam", 1, None)],
    audits.revenue_lost_in_joins: [
        ("no_transaction", 1, money(4)), ("no_case", 1, money(2)), ("no_start", 1, money(1)), ("no_exam", 1, money(8)),
    ],
    audits.exam_type_spellings: [
        ("US", "US", 1, 5, True), (" us", "US", 1, 1, True), ("CT", "CT", 1, 2, True), (None, None, 1, 0, False), ("ZZ", "ZZ", 1, 0, False),
    ],
    audits.unmatched_fact_keys: [("current_year", JUN_13, "X", "CT", 7, money(70))],
    audits.duplicate_dimension_keys: [("budget", "date+clinic+modality", "2025-06-10|Nowhere|Ultra", 2)],
    audits.budget_unmatched_rows: [(*BUDGET[3], "clinic"), (*BUDGET[4], "clinic"), (*BUDGET[5], "date")],
    audits.calendar_gaps: [(d("2025-06-12"), False)],
    audits.snapshot_reconciliation: [
        ("exams", 13.0, 6.0, -7.0), ("revenue", 235.0, 165.0, -70.0), ("exams_prior", 4.0, 4.0, 0.0), ("revenue_prior", 40.0, 40.0, 0.0),
        ("budget_exams", 12.0, 9.0, -3.0), ("budget_revenue", 331.0, 270.0, -61.0),
    ],
    snapshot.mtd_fytd_summary: [
        ("A", "US", *(6.0, 5.0, 4.0, 180.0, 155.0, 40.0) * 2), *((c, m, *NOTHING * 2) for c, m in (("A", "CT"), ("B", "US"), ("B", "CT"))),
    ],
    snapshot.budget_variance_monthly: [
        ("A", 2025, 2, 0.0, 1.0, 0.0, 10.0, 10.0, None), ("A", 2025, 6, 9.0, 5.0, 270.0, 155.0, -115.0, -115 / 270),
        ("B", 2025, 2, 0.0, 0.0, 0.0, 0.0, 0.0, None), ("B", 2025, 6, 0.0, 0.0, 0.0, 0.0, 0.0, None),
    ],
    snapshot.yoy_growth_by_modality: [
        ("US", 2025, 2, 1.0, 0.0, 10.0, 0.0, None, None), ("US", 2025, 6, 5.0, 4.0, 155.0, 40.0, 0.25, 2.875),
        ("CT", 2025, 2, 0.0, 0.0, 0.0, 0.0, None, None), ("CT", 2025, 6, 0.0, 0.0, 0.0, 0.0, None, None),
    ],
    snapshot.weekly_fiscal_rollup: [
        (None, 0, "A", FEB, 1, 0.0, 0.0, 1.0, 10.0, 0.0, 0.0), (None, 0, "B", FEB, 1, *NOTHING),
        ("FY", 1, "A", JUN_10, 8, 9.0, 270.0, 5.0, 155.0, 4.0, 40.0), ("FY", 1, "B", JUN_10, 8, *NOTHING),
    ],
    snapshot.budget_without_activity: [("A", "US", 1, 2.0, 60.0)],
    snapshot.holiday_day_totals: [(JUN_11, "Founders' Day", 2, 2.0, 60.0, 0.0, 0.0, 4.0, 40.0)],
    snapshot.full_year_outlook: [
        ("A", "US", 9.0, 255.0, 9.0, 270.0, 4.0, 40.0), *((c, m, *NOTHING) for c, m in (("A", "CT"), ("B", "US"), ("B", "CT"))),
    ],
    snapshot.snapshot_slice: [
        (FEB, 0, 0, 0, None, None, 0, None, 0, 0, 0, "A", "Alpha", "", "US", "Ultra", "", 0.0, 0.0, 1.0, 10.0, 0.0, 0.0, None),
    ],
}


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("network")
    tables = make_tables(
        spark, case_event=CASES, exams=EXAMS, case_procedure=PROCEDURES, account_journal=[*LINES, LATE_LINE], budget=BUDGET,
        account_transact=transact_rows(*((i, i) for i in range(1, 9)), (9, 99)),
        clinics=[("A", "Alpha", ""), ("B", "Beta", "")], modalities=[("US", "Ultra", ""), ("CT", "Tomo", "")],
        fiscal_dates=calendar_rows("2025-06-10", "2025-06-11") + calendar_rows("2025-06-13", "2025-06-18"),
        public_holidays=[("2025-06-11", "Founders' Day")])
    for name in tables:
        tables[name].write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _in_order(rows):
    """Rows as comparable tuples, with doubles to nine places."""
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=str)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_by_hand(spark, network, job):
    assert _in_order(job(spark, network).collect()) == _in_order(EXPECTED[job])
