"""Daily volume and revenue facts from the operational tables.

Volume is the sum of procedure quantities and revenue the sum of journal
amounts, each dated by the start of its case and keyed by clinic (site) and
modality (exam type). The two are aggregated separately and joined afterwards
(a drill-across), so several procedures of a case never multiply its journal
lines.

Plan shape, chosen for large tables:

* The window is a filter on the case timestamp, pushed into the Parquet scan.
* The exam catalogue is broadcast after a size check, so the procedure and
  journal tables never shuffle for it, and a hot exam causes no skew.
* Revenue joins cases to transactions first (both keyed by case) and then
  journal lines to that result, so the journal, the largest table, is
  shuffled exactly once.
* Both sides aggregate partially before their shuffle; a busy clinic or exam
  is combined map-side, and the drill-across joins two daily-grain results.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.config import ReportRun
from periodgrid.functions import day_of, from_day, norm_code, until_day
from periodgrid.operators.joins import broadcast_small

KEY = ("ce_start", "ce_site", "ex_type")


@dataclass(frozen=True)
class DayWindow:
    """Inclusive range of case days; ``None`` leaves that side open."""

    first: dt.date | None = None
    last: dt.date | None = None

    def condition(self, ts):
        cond = F.col(ts).isNotNull()
        if self.first is not None:
            cond = cond & from_day(ts, self.first)
        if self.last is not None:
            cond = cond & until_day(ts, self.last)
        return cond

    def contains(self, day_col):
        cond = day_col.isNotNull()
        if self.first is not None:
            cond = cond & (day_col >= F.lit(self.first))
        if self.last is not None:
            cond = cond & (day_col <= F.lit(self.last))
        return cond


def trailing_window(run: ReportRun) -> DayWindow:
    """Days after the first of the as-of month a year back, with no upper bound."""
    return DayWindow(first=run.trailing_cutoff + dt.timedelta(days=1))


def current_window(run: ReportRun) -> DayWindow:
    """Fiscal year to date."""
    return DayWindow(first=run.fy_start, last=run.as_of)


def prior_window(run: ReportRun) -> DayWindow:
    """The whole previous fiscal year."""
    return DayWindow(first=run.prior_fy_start, last=run.prior_fy_end)


def cases_in(tables, window: DayWindow) -> DataFrame:
    """Cases of the window: ``ce_serial``, the day, raw and normalised site."""
    return (
        tables["case_event"]
        .where(window.condition("ce_start"))
        .select(
            "ce_serial",
            day_of("ce_start").alias("ce_start"),
            F.col("ce_site").alias("site_raw"),
            norm_code("ce_site").alias("ce_site"),
        )
    )


def exam_types(tables) -> DataFrame:
    """Exam catalogue: ``ex_serial`` with raw and normalised modality code, broadcast."""
    catalogue = tables["exams"].select(
        "ex_serial",
        F.col("ex_type").alias("type_raw"),
        norm_code("ex_type").alias("ex_type"),
    )
    return broadcast_small(catalogue)


def _group_cols(group_on: str) -> list[str]:
    if group_on == "normalized":
        return list(KEY)
    if group_on == "raw":
        return ["ce_start", "site_raw", "type_raw"]
    raise ValueError(f"group_on must be 'raw' or 'normalized', not {group_on!r}")


def performed_exams(tables, cases: DataFrame) -> DataFrame:
    """Procedure rows joined to their exam and their case."""
    procedures = (
        tables["case_procedure"]
        .select("cx_ce_serial", "cx_key", "cx_quantity")
        .join(exam_types(tables), F.col("cx_key") == F.col("ex_serial"))
    )
    return procedures.join(cases, F.col("cx_ce_serial") == F.col("ce_serial"))


def volume(tables, window: DayWindow, group_on: str = "normalized", cases: DataFrame | None = None) -> DataFrame:
    """Daily volume: sum of ``cx_quantity`` by day, site and exam type.

    With ``group_on="raw"`` groups are formed on the codes as typed (the output
    still carries normalised codes, plus ``site_raw`` and ``type_raw``).
    """
    joined = performed_exams(tables, cases if cases is not None else cases_in(tables, window))
    keys = _group_cols(group_on)
    out = joined.groupBy(*keys).agg(F.sum("cx_quantity").alias("exams"))
    if group_on == "raw":
        out = out.select("*", norm_code("site_raw").alias("ce_site"), norm_code("type_raw").alias("ex_type"))
    return out


def billed_lines(tables, cases: DataFrame, *columns: str) -> DataFrame:
    """Journal lines with their amount and ``columns``, joined to their exam and to the case that they bill."""
    case_tx = tables["account_transact"].select("at_serial", "at_source_key").join(
        cases, F.col("at_source_key") == F.col("ce_serial")
    )
    lines = (
        tables["account_journal"]
        .select("jo_at_serial", "jo_ref_key", "jo_amount", *columns)
        .join(exam_types(tables), F.col("jo_ref_key") == F.col("ex_serial"))
    )
    return lines.join(case_tx, F.col("jo_at_serial") == F.col("at_serial"))


def revenue(tables, window: DayWindow, group_on: str = "normalized", cases: DataFrame | None = None) -> DataFrame:
    """Daily revenue: sum of ``jo_amount`` by the day, site and exam type of the line's case.

    Every line counts, whatever its sign, account or posting time.
    """
    joined = billed_lines(tables, cases if cases is not None else cases_in(tables, window))
    keys = _group_cols(group_on)
    out = joined.groupBy(*keys).agg(F.sum("jo_amount").alias("revenue"))
    if group_on == "raw":
        out = out.select("*", norm_code("site_raw").alias("ce_site"), norm_code("type_raw").alias("ex_type"))
    return out


def daily_volume(tables, window: DayWindow) -> DataFrame:
    return volume(tables, window).select(*KEY, "exams")


def daily_revenue(tables, window: DayWindow) -> DataFrame:
    return revenue(tables, window).select(*KEY, "revenue")


def with_month_day(df: DataFrame) -> DataFrame:
    """Prefix ``month`` and ``day`` of ``ce_start`` to a daily fact."""
    return df.select(
        F.month("ce_start").alias("month"),
        F.dayofmonth("ce_start").alias("day"),
        *KEY,
        "exams",
        "revenue",
    )


def daily_fact(
    tables,
    window: DayWindow,
    group_on: str = "normalized",
    how: str = "left",
    sort: bool = False,
) -> DataFrame:
    """Volume and revenue per day, site and exam type.

    ``how="left"`` keeps the volume keys (revenue without volume is dropped);
    ``how="full"`` keeps keys of either side. The join is plain equality on the
    normalised codes, so NULL codes never match. ``group_on="raw"`` groups each
    side on the codes as typed, so a code with two spellings yields one row per
    pair of spellings. ``sort`` orders by day, site, type with NULLs last.
    """
    if how not in ("left", "full"):
        raise ValueError("how must be 'left' or 'full'")
    cases = cases_in(tables, window)
    vol = volume(tables, window, group_on, cases)
    rev = revenue(tables, window, group_on, cases)
    if group_on == "normalized":
        joined = vol.join(rev, list(KEY), how)
    else:
        if how != "left":
            raise ValueError("raw grouping keeps the volume-driven left join")
        v = vol.select(*KEY, "exams")
        r = rev.select(*(F.col(k).alias(f"r_{k}") for k in KEY), "revenue")
        cond = [v[k] == r[f"r_{k}"] for k in KEY]
        joined = v.join(r, cond, "left").select(*KEY, "exams", "revenue")
    out = with_month_day(joined)
    if sort:
        out = out.orderBy(*(F.asc_nulls_last(k) for k in KEY))
    return out


def year_span_fact(tables, run: ReportRun, with_revenue: bool = True) -> DataFrame:
    """Daily fact over the prior fiscal year and the current one to date, in one pass.

    Columns: ``ce_start, ce_site, ex_type, exams, revenue`` on normalised
    codes, volume-driven. Without revenue, that column is NULL and the billing
    tables are not read.
    """
    span = DayWindow(first=run.prior_fy_start, last=run.as_of)
    if not with_revenue:
        return daily_volume(tables, span).withColumn("revenue", F.lit(None).cast("decimal(28,2)"))
    return daily_fact(tables, span, group_on="normalized", how="left").drop("month", "day")


def split_years(span_fact: DataFrame, run: ReportRun) -> tuple[DataFrame, DataFrame]:
    """The current and prior extracts of a :func:`year_span_fact` result.

    Rows are grouped by day, so filtering the grouped rows by day is exact.
    """
    day = F.col("ce_start")
    return span_fact.where(current_window(run).contains(day)), span_fact.where(prior_window(run).contains(day))


def year_facts(tables, run: ReportRun) -> tuple[DataFrame, DataFrame]:
    """Current fiscal year to date and whole prior fiscal year, sharing the
    joins and aggregation of one window spanning both."""
    return split_years(year_span_fact(tables, run), run)


def current_year_extract(tables, run: ReportRun) -> DataFrame:
    return daily_fact(tables, current_window(run)).drop("month", "day")


def prior_year_extract(tables, run: ReportRun) -> DataFrame:
    return daily_fact(tables, prior_window(run)).drop("month", "day")
