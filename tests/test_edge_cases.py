"""Hand-made edge cases of the daily facts, the prior-year alignment and the
snapshot. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from periodgrid.config import ReportRun, add_years
from periodgrid.functions import is_leap_year, norm_code, parse_typed_date
from periodgrid.operators import facts, prior_year, snapshot
from periodgrid.operators.calendar import calendar_attribute_check, date_spine, fiscal_calendar
from tests.tables import (
    calendar_rows,
    case_rows,
    d,
    exam_rows,
    journal_rows,
    make_tables,
    money,
    transact_rows,
)

RUN = ReportRun("2025-06-15")


def _fact_tables(spark, cases, procs, exams, txs=(), lines=()):
    return make_tables(
        spark,
        case_event=case_rows(*cases),
        case_procedure=list(procs),
        exams=exam_rows(*exams),
        account_transact=transact_rows(*txs),
        account_journal=journal_rows(*lines),
    )


def test_run_windows():
    assert RUN.trailing_cutoff == d("2024-06-01")
    assert RUN.fy_start == d("2024-07-01") and RUN.fy_end == d("2025-06-30")
    assert RUN.prior_fy_start == d("2023-07-01") and RUN.prior_fy_end == d("2024-06-30")
    assert RUN.month_start == d("2025-06-01")
    assert add_years(d("2024-02-29"), 1) == d("2025-02-28")
    assert ReportRun("2025-07-01").fy_start == d("2025-07-01")


def test_norm_code_strips_spaces_only(spark):
    df = spark.createDataFrame([(" a ",), ("b\t",), (None,), ("Cc",)], "x string")
    got = [r[0] for r in df.select(norm_code("x")).collect()]
    assert got == ["A", "B\t", None, "CC"]


def test_leap_years(spark):
    df = spark.createDataFrame([(1900,), (2000,), (2023,), (2024,), (2100,)], "y int")
    assert [r[0] for r in df.select(is_leap_year("y")).collect()] == [False, True, False, True, False]


def test_typed_dates(spark):
    values = ["2025-01-27", "2025-12-29 00:00:00", "27/01/2026", "TBC", None, "2025-02-30", "2025-03-03 10:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_typed_date("t")).collect()]
    assert got == [d("2025-01-27"), d("2025-12-29"), None, None, None, None, None]


def test_two_spellings_multiply_rows_only_with_raw_grouping(spark):
    t = _fact_tables(
        spark,
        cases=[(1, "2025-01-10 09:00:00", "a "), (2, "2025-01-10 10:00:00", "A")],
        procs=[(10, 1, 100, 1), (11, 2, 100, 2)],
        exams=[(100, "CT")],
        txs=[(20, 1), (21, 2)],
        lines=[(30, 20, 100, 10), (31, 21, 100, 20)],
    )
    w = facts.trailing_window(RUN)
    raw = sorted((r.exams, float(r.revenue)) for r in facts.daily_fact(t, w, group_on="raw").collect())
    assert raw == [(1, 10.0), (1, 20.0), (2, 10.0), (2, 20.0)]
    norm = facts.daily_fact(t, w, group_on="normalized").collect()
    assert [(r.ce_site, r.exams, float(r.revenue)) for r in norm] == [("A", 3, 30.0)]


def test_trailing_window_bounds(spark):
    run = ReportRun("2025-03-15")
    t = _fact_tables(
        spark,
        cases=[(1, "2024-03-01 23:59:00", "A"), (2, "2024-03-02 00:00:00", "A"), (3, "2025-12-31 08:00:00", "A")],
        procs=[(10, 1, 100, 1), (11, 2, 100, 1), (12, 3, 100, 1)],
        exams=[(100, "CT")],
    )
    days = sorted(r.ce_start for r in facts.daily_volume(t, facts.trailing_window(run)).collect())
    assert days == [d("2024-03-02"), d("2025-12-31")]


def test_volume_drives_the_join(spark):
    t = _fact_tables(
        spark,
        cases=[(1, "2025-01-01 09:00:00", "A"), (2, "2025-01-02 09:00:00", "A")],
        procs=[(10, 1, 100, 1)],
        exams=[(100, "CT")],
        txs=[(20, 2)],
        lines=[(30, 20, 100, 50)],
    )
    w = facts.trailing_window(RUN)
    left = facts.daily_fact(t, w).collect()
    assert [(r.ce_start, r.exams, r.revenue) for r in left] == [(d("2025-01-01"), 1, None)]
    full = sorted((r.ce_start, r.exams, r.revenue) for r in facts.daily_fact(t, w, how="full").collect())
    assert full == [(d("2025-01-01"), 1, None), (d("2025-01-02"), None, money(50))]


def test_procedures_do_not_multiply_journal_lines(spark):
    t = _fact_tables(
        spark,
        cases=[(1, "2025-01-01 09:00:00", "A")],
        procs=[(10, 1, 100, 1), (11, 1, 100, 1)],
        exams=[(100, "CT")],
        txs=[(20, 1)],
        lines=[(30, 20, 100, 10), (31, 20, 100, 10), (32, 20, 100, -5)],
    )
    (row,) = facts.daily_fact(t, facts.trailing_window(RUN)).collect()
    assert (row.exams, row.revenue) == (2, money(15))


def test_null_site_keeps_volume_without_revenue(spark):
    t = _fact_tables(
        spark,
        cases=[(1, "2025-01-01 09:00:00", None)],
        procs=[(10, 1, 100, 1)],
        exams=[(100, "CT")],
        txs=[(20, 1)],
        lines=[(30, 20, 100, 10)],
    )
    (row,) = facts.daily_fact(t, facts.trailing_window(RUN)).collect()
    assert (row.ce_site, row.exams, row.revenue) == (None, 1, None)


def _prior(spark, rows):
    return spark.createDataFrame(
        [(d(day), "A", "CT", exams, money(exams)) for day, exams in rows],
        "ce_start date, ce_site string, ex_type string, exams bigint, revenue decimal(28,2)",
    )


def _year(spark, year):
    cur = spark.createDataFrame([(dt.date(year, 7, 1),)], "ce_start date")
    return prior_year.current_year(cur)


def _aligned(spark, rows, year, leap_day="reference"):
    out = prior_year.align_prior_year(_prior(spark, rows), _year(spark, year), leap_day)
    return {r.date: r.exams_prior for r in out.collect()}


def test_leap_day_dropped_in_a_non_leap_year(spark):
    assert _aligned(spark, [("2024-02-28", 5), ("2024-02-29", 7)], 2025) == {d("2025-02-28"): 5}


def test_leap_day_loses_to_the_28th_in_a_leap_year(spark):
    assert _aligned(spark, [("2024-02-28", 5), ("2024-02-29", 7)], 2024) == {d("2025-02-28"): 5}
    assert _aligned(spark, [("2024-02-28", 5), ("2024-02-29", 7)], 2024, "merge") == {d("2025-02-28"): 12}


def test_lone_leap_day(spark):
    assert _aligned(spark, [("2024-02-29", 7)], 2024) == {d("2025-02-28"): 7}
    assert _aligned(spark, [("2024-02-29", 7)], 2025) == {}


def test_prior_28th_lands_on_28th_of_a_leap_year(spark):
    assert _aligned(spark, [("2023-02-28", 5)], 2024) == {d("2024-02-28"): 5}


def test_discarded_rows_have_reasons(spark):
    prior = _prior(spark, [("2024-02-28", 5), ("2024-02-29", 7)])
    leap = prior_year.discarded_prior_rows(prior, _year(spark, 2024)).collect()
    assert [(r.ce_start, r.reason) for r in leap] == [(d("2024-02-29"), "duplicate")]
    flat = prior_year.discarded_prior_rows(prior, _year(spark, 2025)).collect()
    assert [(r.ce_start, r.reason) for r in flat] == [(d("2024-02-29"), "not_leap")]


def test_empty_current_year_fails(spark):
    empty = spark.createDataFrame([], "ce_start date")
    with pytest.raises(Exception, match="current-year extract is empty"):
        prior_year.current_year(empty).collect()


def _snapshot_tables(spark, **extra):
    base = dict(
        case_event=case_rows((1, "2025-01-10 09:00:00", "A1")),
        case_procedure=[(10, 1, 100, 2)],
        exams=exam_rows((100, "CT")),
        clinics=[("A1", "ALPHA", "Alpha clinic"), ("A2", "ALPHA", "Alpha annex")],
        modalities=[("CT", "CT", "Computed tomography")],
        fiscal_dates=calendar_rows("2025-01-09", "2025-01-11"),
        budget=[(d("2025-01-10"), "ALPHA", "CT", 100.0, float("nan"))],
        public_holidays=[("2025-01-11", "Day one"), ("2025-01-11", "Day two"), ("2030-01-01", "Far away")],
    )
    base.update(extra)
    return make_tables(spark, **base)


def test_snapshot_grid_budget_and_holidays(spark):
    rows = snapshot.build_snapshot(_snapshot_tables(spark), RUN).collect()
    by = {}
    for r in rows:
        by.setdefault((r.date, r.clinic_key), []).append(r)
    # three calendar dates x two clinics; the holiday date doubles its cells
    assert len(rows) == 2 * 2 + 2 * 2
    # clinics sharing a short name both get the full budget; NaN becomes 0
    assert [r.budget_exams for r in by[(d("2025-01-10"), "A1")]] == [100.0]
    assert [r.budget_exams for r in by[(d("2025-01-10"), "A2")]] == [100.0]
    assert by[(d("2025-01-10"), "A1")][0].budget_revenue == 0.0
    assert by[(d("2025-01-10"), "A1")][0].exams == 2.0
    assert sorted(r.public_holiday for r in by[(d("2025-01-11"), "A1")]) == ["Day one", "Day two"]
    # holiday outside the spine adds no date
    assert d("2030-01-01") not in {r.date for r in rows}


def test_fact_date_outside_the_calendar_gets_a_blank_block(spark):
    t = _snapshot_tables(
        spark,
        case_event=case_rows((1, "2025-01-10 09:00:00", "A1"), (2, "2025-02-01 09:00:00", "ZZ")),
        case_procedure=[(10, 1, 100, 2), (11, 2, 100, 4)],
    )
    rows = snapshot.build_snapshot(t, RUN).where(F.col("date") == F.lit(d("2025-02-01"))).collect()
    assert len(rows) == 2
    assert all(r.year == 0 and r.day_name is None and r.MTD == 0 and r.exams == 0.0 for r in rows)


def test_spine_adds_fact_dates_only(spark):
    t = _snapshot_tables(spark)
    cal = t["fiscal_dates"]
    cur = spark.createDataFrame([(d("2025-03-01"),)], "ce_start date")
    aligned = spark.createDataFrame([(d("2025-01-10"),)], "date date")
    spine = {r.date: r.in_calendar for r in date_spine(cal, cur, aligned).collect()}
    assert spine == {
        d("2025-01-09"): True,
        d("2025-01-10"): True,
        d("2025-01-11"): True,
        d("2025-03-01"): False,
    }


def test_generated_calendar_matches_the_finance_calendar(spark, data_dir):
    given = spark.read.parquet(f"{data_dir}/sf0.001/fiscal_dates.parquet").distinct()
    lo, hi = given.agg(F.min("date_value"), F.max("date_value")).first()
    made = fiscal_calendar(spark, lo, hi)
    assert given.exceptAll(made).count() == 0


def test_calendar_attribute_check_reports_wrong_attributes(spark, data_dir):
    given = spark.read.parquet(f"{data_dir}/sf0.001/fiscal_dates.parquet")
    assert calendar_attribute_check(given).count() == 0
    # a made-up calendar row with a wrong fiscal week and month name
    wrong = spark.createDataFrame(
        [(d("2025-01-10"), 2025, 1, 10, "Friday", "Jan", 2, "FY24/25", 99)], given.schema
    )
    got = sorted((r.attribute, r.calendar_value, r.rule_value) for r in calendar_attribute_check(wrong).collect())
    assert got == [("financial_week", "99", "28"), ("month_name", "Jan", "January")]


def test_reporting_year_override(spark):
    # current facts start in 2024, but the run fixes the reporting year to 2025
    t = _snapshot_tables(
        spark,
        case_event=case_rows((1, "2024-07-10 09:00:00", "A1"), (2, "2024-02-29 09:00:00", "A1")),
        case_procedure=[(10, 1, 100, 2), (11, 2, 100, 3)],
        fiscal_dates=calendar_rows("2025-02-27", "2025-03-01"),
    )
    detected = snapshot.build_snapshot(t, RUN).where(F.col("date") == F.lit(d("2025-02-28"))).collect()
    assert {r.exams_prior for r in detected} == {3.0, 0.0}
    fixed = ReportRun("2025-06-15", reporting_year=2025)
    rows = snapshot.build_snapshot(t, fixed).where(F.col("date") == F.lit(d("2025-02-28"))).collect()
    assert {r.exams_prior for r in rows} == {0.0}


def test_the_daily_fact_is_sorted_with_missing_codes_last(spark):
    t = _fact_tables(
        spark,
        cases=[(1, "2025-01-11 09:00:00", "A"), (2, "2025-01-10 10:00:00", None), (3, "2025-01-10 10:00:00", "B"), (4, "2025-01-10 08:00:00", "A")],
        procs=[(10, 1, 100, 1), (11, 2, 100, 2), (12, 3, 101, 3), (13, 3, 100, 4), (14, 4, 102, 5), (15, 4, 101, 6)],
        exams=[(100, "CT"), (101, None), (102, "MR")],
    )
    in_order = facts.daily_fact(t, facts.trailing_window(RUN), group_on="raw", sort=True).collect()
    assert [(r.ce_start.day, r.ce_site, r.ex_type) for r in in_order] == [
        (10, "A", "MR"), (10, "A", None), (10, "B", "CT"), (10, "B", None), (10, None, "CT"), (11, "A", "CT"),
    ]
