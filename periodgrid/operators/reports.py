"""Reports on the snapshot and on the daily facts.

Each report is one aggregation over a lazily built input, so Spark aggregates
partially on every task and shuffles only the grouped rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.config import ReportRun
from periodgrid.functions import ts_literal
from periodgrid.operators import facts

_MEASURES = ("budget_exams", "exams", "exams_prior", "budget_revenue", "revenue", "revenue_prior")
_SIX = ("budget_exams", "budget_revenue", "exams", "revenue", "exams_prior", "revenue_prior")


def _between(col: str, first: dt.date, last: dt.date):
    return F.col(col).between(F.lit(first), F.lit(last))


def _ratio(num, den):
    """``num / den`` as DOUBLE, NULL when the divisor is 0 or NULL."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast(T.DoubleType())).otherwise(
        num.cast(T.DoubleType()) / den.cast(T.DoubleType())
    )


def full_year_outlook(snapshot: DataFrame, run: ReportRun) -> DataFrame:
    """Expected figures of the whole fiscal year per clinic and modality: actuals to date, then the budget."""
    past = F.col("date") <= F.lit(run.as_of)
    outlook = [F.sum(F.when(past, F.col(m)).otherwise(F.col(f"budget_{m}"))).alias(f"outlook_{m}") for m in ("exams", "revenue")]
    totals = [F.sum(m).alias(m) for m in ("budget_exams", "budget_revenue", "exams_prior", "revenue_prior")]
    year = snapshot.where(_between("date", run.fy_start, run.fy_end))
    return year.groupBy("clinic_key", "modality_key").agg(*outlook, *totals).fillna(0.0)


def mtd_fytd_summary(snapshot: DataFrame) -> DataFrame:
    """Month-to-date and fiscal-year-to-date sums per clinic and modality."""
    aggs = [
        F.expr(f"sum(CASE WHEN {flag} = 1 THEN {m} ELSE 0.0D END) AS {prefix}_{m}")
        for flag, prefix in (("MTD", "mtd"), ("FYTD", "fytd"))
        for m in _MEASURES
    ]
    return snapshot.groupBy("clinic_key", "modality_key").agg(*aggs)


def budget_variance_monthly(snapshot: DataFrame, run: ReportRun) -> DataFrame:
    """Budget against actual per clinic and calendar month of the current fiscal year."""
    rows = snapshot.where(_between("date", run.fy_start, run.fy_end))
    g = rows.groupBy(
        "clinic_key", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(*(F.sum(m).alias(m) for m in ("budget_exams", "exams", "budget_revenue", "revenue")))
    variance = F.col("revenue") - F.col("budget_revenue")
    return g.select("*", variance.alias("variance")).withColumn(
        "variance_pct", _ratio(F.col("variance"), F.col("budget_revenue"))
    )


def yoy_growth_by_modality(snapshot: DataFrame, run: ReportRun) -> DataFrame:
    """Growth of exams and revenue against the aligned prior year, per modality and month."""
    rows = snapshot.where(_between("date", run.fy_start, run.as_of))
    g = rows.groupBy(
        "modality_key", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(*(F.sum(m).alias(m) for m in ("exams", "exams_prior", "revenue", "revenue_prior")))
    return g.select(
        "*",
        _ratio(F.col("exams") - F.col("exams_prior"), F.col("exams_prior")).alias("exams_growth"),
        _ratio(F.col("revenue") - F.col("revenue_prior"), F.col("revenue_prior")).alias("revenue_growth"),
    )


def weekly_fiscal_rollup(snapshot: DataFrame) -> DataFrame:
    """Totals per fiscal year, fiscal week and clinic, with the first date and day count.

    Rows are summed per date first, so the day count is a plain count of the
    second level instead of a distinct count over every row.
    """
    keys = ["financial_year", "financial_week", "clinic_key"]
    per_day = snapshot.groupBy(*keys, "date").agg(*(F.sum(m).alias(m) for m in _SIX))
    return per_day.groupBy(*keys).agg(
        F.min("date").alias("week_start"),
        F.count("*").alias("days"),
        *(F.sum(m).alias(m) for m in _SIX),
    )


def budget_without_activity(snapshot: DataFrame, run: ReportRun) -> DataFrame:
    """Pairs with planned exams on days that recorded none, fiscal year to date."""
    rows = snapshot.where(
        _between("date", run.fy_start, run.as_of) & (F.col("budget_exams") > 0) & (F.col("exams") == 0)
    )
    keys = ["clinic_key", "modality_key"]
    per_day = rows.groupBy(*keys, "date").agg(
        F.sum("budget_exams").alias("budget_exams"), F.sum("budget_revenue").alias("budget_revenue")
    )
    return per_day.groupBy(*keys).agg(
        F.count("*").alias("days"),
        F.sum("budget_exams").alias("missed_budget_exams"),
        F.sum("budget_revenue").alias("missed_budget_revenue"),
    )


def holiday_day_totals(snapshot: DataFrame) -> DataFrame:
    """Totals on each public holiday, with the number of clinics."""
    rows = snapshot.where(F.col("public_holiday").isNotNull())
    keys = ["date", "public_holiday"]
    per_clinic = rows.groupBy(*keys, "clinic_key").agg(*(F.sum(m).alias(m) for m in _SIX))
    return per_clinic.groupBy(*keys).agg(
        F.count("clinic_key").alias("clinics"), *(F.sum(m).alias(m) for m in _SIX)
    )


def revenue_per_exam(full_fact: DataFrame) -> DataFrame:
    """Revenue per exam by modality code and calendar month."""
    g = full_fact.groupBy(
        "ex_type", F.year("ce_start").alias("year"), F.month("ce_start").alias("month")
    ).agg(F.sum("exams").alias("exams"), F.sum("revenue").alias("revenue"))
    per = F.when(
        F.col("exams").isNull() | (F.col("exams") == 0) | F.col("revenue").isNull(), F.lit(None)
    ).otherwise(F.col("revenue").cast(T.DoubleType()) / F.col("exams").cast(T.DoubleType()))
    return g.withColumn("revenue_per_exam", per.cast(T.DoubleType()))


def future_dated_volume(full_fact: DataFrame, run: ReportRun) -> DataFrame:
    """Volume and revenue counted on days after the run date, per site."""
    per_day = (
        full_fact.where(F.col("ce_start") > F.lit(run.as_of))
        .groupBy("ce_site", "ce_start")
        .agg(F.sum("exams").alias("exams"), F.sum("revenue").alias("revenue"))
    )
    return per_day.groupBy("ce_site").agg(
        F.count("*").alias("days"),
        F.sum("exams").alias("exams"),
        F.sum("revenue").cast(T.DecimalType(38, 2)).alias("revenue"),
    )


def raw_grouping_inflation(normalized_fact: DataFrame, raw_fact: DataFrame) -> DataFrame:
    """Per normalised daily key, the rows and totals that raw-code grouping produces."""
    key = list(facts.KEY)
    ref = raw_fact.groupBy(*key).agg(
        F.count("*").alias("reference_rows"),
        F.sum("exams").alias("reference_exams"),
        F.sum("revenue").alias("reference_revenue"),
    )
    r = ref.select(*(F.col(k).alias(f"r_{k}") for k in key), "reference_rows", "reference_exams", "reference_revenue")
    cond = [normalized_fact[k].eqNullSafe(r[f"r_{k}"]) for k in key]
    return normalized_fact.join(r, cond, "left").select(
        *key,
        F.coalesce("reference_rows", F.lit(0)).cast(T.LongType()).alias("reference_rows"),
        "reference_exams",
        "exams",
        "reference_revenue",
        "revenue",
    )


def revenue_without_volume(daily_revenue: DataFrame, daily_volume: DataFrame) -> DataFrame:
    """Revenue keys with no volume key; NULL codes never match, so they are always reported."""
    return daily_revenue.join(daily_volume.select(*facts.KEY), list(facts.KEY), "left_anti")


def late_journal_lines(tables, run: ReportRun) -> DataFrame:
    """Lines of trailing-window cases posted after the run date, per daily key."""
    window = facts.trailing_window(run)
    cases = facts.cases_in(tables, window)
    case_tx = tables["account_transact"].select("at_serial", "at_source_key").join(
        cases, F.col("at_source_key") == F.col("ce_serial")
    )
    after = ts_literal(run.as_of + dt.timedelta(days=1))
    lines = (
        tables["account_journal"]
        .where(F.col("jo_posted") >= after)
        .select("jo_at_serial", "jo_ref_key", "jo_amount", "jo_posted")
        .join(facts.exam_types(tables), F.col("jo_ref_key") == F.col("ex_serial"))
    )
    return (
        lines.join(case_tx, F.col("jo_at_serial") == F.col("at_serial"))
        .groupBy(*facts.KEY)
        .agg(
            F.count("*").alias("late_lines"),
            F.sum("jo_amount").alias("late_revenue"),
            F.min("jo_posted").alias("first_posted"),
        )
    )


def volume_by_case_status(tables, run: ReportRun) -> DataFrame:
    """Trailing-window volume and revenue per case status.

    The daily facts count every case whatever its status; this shows how much
    of them comes from cancelled or merely booked cases.
    """
    window = facts.trailing_window(run)
    cases = tables["case_event"].where(window.condition("ce_start")).select("ce_serial", "ce_status")
    exams = facts.exam_types(tables).select("ex_serial")
    vol = (
        tables["case_procedure"]
        .select("cx_ce_serial", "cx_key", "cx_quantity")
        .join(exams, F.col("cx_key") == F.col("ex_serial"))
        .join(cases, F.col("cx_ce_serial") == F.col("ce_serial"))
        .groupBy("ce_status")
        .agg(F.count("*").alias("procedure_rows"), F.sum("cx_quantity").alias("exams"))
    )
    case_tx = tables["account_transact"].select("at_serial", "at_source_key").join(
        cases, F.col("at_source_key") == F.col("ce_serial")
    )
    rev = (
        tables["account_journal"]
        .select("jo_at_serial", "jo_ref_key", "jo_amount")
        .join(exams, F.col("jo_ref_key") == F.col("ex_serial"))
        .join(case_tx, F.col("jo_at_serial") == F.col("at_serial"))
        .groupBy("ce_status")
        .agg(F.count("*").alias("journal_lines"), F.sum("jo_amount").alias("revenue"))
    )
    out = vol.join(rev, "ce_status", "full")
    return out.select(
        "ce_status",
        F.coalesce("procedure_rows", F.lit(0)).alias("procedure_rows"),
        "exams",
        F.coalesce("journal_lines", F.lit(0)).alias("journal_lines"),
        "revenue",
    )


__all__ = [
    "budget_variance_monthly",
    "budget_without_activity",
    "future_dated_volume",
    "holiday_day_totals",
    "late_journal_lines",
    "mtd_fytd_summary",
    "raw_grouping_inflation",
    "revenue_per_exam",
    "revenue_without_volume",
    "volume_by_case_status",
    "weekly_fiscal_rollup",
    "yoy_growth_by_modality",
]
