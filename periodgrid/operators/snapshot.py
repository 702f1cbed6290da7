"""The budget, actual and prior-year snapshot.

A dense grid of dates x clinics x modalities receives, by left joins, the
daily budget, the current-year actuals and the aligned prior-year actuals,
then the public holiday of each date. Every match adds a row: repeated calendar
dates, restated budget lines and two holidays on one date multiply rows, and
clinics sharing a short name each get the full budget. Facts for codes missing
from the dimensions do not reach the grid.

The fact joins use one key (date, clinic key, modality key). The budget is
keyed by short names, so it is first mapped onto keys through the broadcast
clinic and modality lists; current and prior actuals are combined into one
row per key; the grid is then shuffled once and stays partitioned for both
joins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.config import ReportRun
from periodgrid.functions import zero_if_missing_sql
from periodgrid.operators import facts
from periodgrid.operators.calendar import date_spine, parse_holidays, period_flags
from periodgrid.operators.grid import GRID_KEY, clinic_dim, dense_grid, modality_dim
from periodgrid.operators.joins import broadcast_small
from periodgrid.operators.prior_year import align_prior_year, current_year, fixed_year
from periodgrid.schemas import AMOUNT_SUM, SNAPSHOT, SNAPSHOT_COLUMNS


MEASURES = ("budget_exams", "budget_revenue", "exams", "revenue", "exams_prior", "revenue_prior")


@dataclass
class SnapshotInputs:
    """The parts of one snapshot run, all lazy and sharing their subplans."""

    current: DataFrame
    prior: DataFrame
    year: DataFrame
    aligned: DataFrame
    calendar: DataFrame
    spine: DataFrame
    grid: DataFrame
    holidays: DataFrame


def snapshot_inputs(
    tables,
    run: ReportRun,
    leap_day: str = "reference",
    year_facts: tuple[DataFrame, DataFrame] | None = None,
    dates: DataFrame | None = None,
) -> SnapshotInputs:
    """Build the lazy parts of a snapshot; ``year_facts`` may supply staged
    current and prior extracts instead of computing them, and ``dates`` (a
    ``date`` column) limits the grid to those dates."""
    current, prior = year_facts if year_facts is not None else facts.year_facts(tables, run)
    if run.reporting_year is not None:
        year = fixed_year(current.sparkSession, run.reporting_year)
    else:
        year = current_year(current)
    aligned = align_prior_year(prior, year, leap_day)
    calendar = period_flags(tables["fiscal_dates"], run)
    spine = date_spine(tables["fiscal_dates"], current, aligned)
    if dates is not None:
        spine = spine.join(broadcast_small(dates.select("date").distinct()), "date", "left_semi")
    grid = dense_grid(spine, calendar, tables["clinics"], tables["modalities"])
    holidays = parse_holidays(tables["public_holidays"])
    return SnapshotInputs(current, prior, year, aligned, calendar, spine, grid, holidays)


def budget_by_key(budget: DataFrame, clinics: DataFrame, modalities: DataFrame) -> DataFrame:
    """Budget rows on (date, clinic key, modality key): one row per budget line
    and clinic or modality holding its short name."""
    c = broadcast_small(clinic_dim(clinics).select("clinic_key", "clinic"))
    m = broadcast_small(modality_dim(modalities).select("modality_key", "modality"))
    return (
        budget.join(c, budget["clinic"] == c["clinic"])
        .join(m, budget["modality"] == m["modality"])
        .select(
            budget["date"],
            "clinic_key",
            "modality_key",
            F.col("budget_exams_amount").alias("budget_exams"),
            F.col("budget_revenue_amount").alias("budget_revenue"),
        )
    )


def actuals_by_key(current: DataFrame, aligned: DataFrame) -> DataFrame:
    """Current and aligned prior-year actuals side by side, one row per key.

    Each input holds at most one row per (date, clinic key, modality key), so
    summing the union only places a key's current and prior figures in one
    row; the grid then needs one join for both. Keys with a NULL code can
    never match a grid cell and are left out.
    """
    cur = current.select(
        F.col("ce_start").alias("date"),
        F.col("ce_site").alias("clinic_key"),
        F.col("ex_type").alias("modality_key"),
        F.col("exams").cast(T.LongType()).alias("exams"),
        F.col("revenue").cast(AMOUNT_SUM).alias("revenue"),
        F.lit(None).cast(T.LongType()).alias("exams_prior"),
        F.lit(None).cast(AMOUNT_SUM).alias("revenue_prior"),
    )
    pri = aligned.select(
        "date",
        "clinic_key",
        "modality_key",
        F.lit(None).cast(T.LongType()).alias("exams"),
        F.lit(None).cast(AMOUNT_SUM).alias("revenue"),
        F.col("exams_prior").cast(T.LongType()).alias("exams_prior"),
        F.col("revenue_prior").cast(AMOUNT_SUM).alias("revenue_prior"),
    )
    both = cur.unionByName(pri).where(F.col("clinic_key").isNotNull() & F.col("modality_key").isNotNull())
    return both.groupBy(*GRID_KEY).agg(
        F.sum("exams").alias("exams"),
        F.sum("revenue").cast(AMOUNT_SUM).alias("revenue"),
        F.sum("exams_prior").alias("exams_prior"),
        F.sum("revenue_prior").cast(AMOUNT_SUM).alias("revenue_prior"),
    )


def assemble_snapshot(
    grid: DataFrame, budget: DataFrame, current: DataFrame, aligned: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Join the measures and holidays onto the grid and cast to the 24 columns."""
    key = list(GRID_KEY)
    hol = broadcast_small(
        holidays.where(F.col("holiday_date").isNotNull()).select("holiday_date", "public_holiday")
    )
    joined = (
        grid.join(budget, key, "left")
        .join(actuals_by_key(current, aligned), key, "left")
        .join(hol, F.col("date") == F.col("holiday_date"), "left")
    )
    # One projection given as SQL text: the six measures zero-filled, every
    # column cast to its declared type.
    exprs = []
    for f in SNAPSHOT.fields:
        value = zero_if_missing_sql(f.name) if f.name in MEASURES else f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
        exprs.append(f"{value} AS `{f.name}`")
    return joined.selectExpr(*exprs)


def build_snapshot(
    tables,
    run: ReportRun,
    leap_day: str = "reference",
    year_facts: tuple[DataFrame, DataFrame] | None = None,
    dates: DataFrame | None = None,
) -> DataFrame:
    """The 24-column snapshot for ``run`` from the ten input tables, optionally
    only for ``dates``."""
    parts = snapshot_inputs(tables, run, leap_day, year_facts, dates)
    budget = budget_by_key(tables["budget"], tables["clinics"], tables["modalities"])
    return assemble_snapshot(parts.grid, budget, parts.current, parts.aligned, parts.holidays)


def snapshot_slice(
    snapshot: DataFrame,
    first: dt.date,
    last: dt.date,
    clinic_key: F.Column | str | None = None,
    modality_key: F.Column | str | None = None,
) -> DataFrame:
    """Rows of ``snapshot`` with ``first <= date <= last`` and the given keys."""
    cond = F.col("date").between(F.lit(first), F.lit(last))
    if clinic_key is not None:
        cond = cond & (F.col("clinic_key") == (clinic_key if isinstance(clinic_key, F.Column) else F.lit(clinic_key)))
    if modality_key is not None:
        cond = cond & (
            F.col("modality_key") == (modality_key if isinstance(modality_key, F.Column) else F.lit(modality_key))
        )
    return snapshot.where(cond).select(*SNAPSHOT_COLUMNS)


def empty_snapshot(spark) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT)


__all__ = [
    "SnapshotInputs",
    "assemble_snapshot",
    "budget_by_key",
    "build_snapshot",
    "empty_snapshot",
    "snapshot_inputs",
    "snapshot_slice",
]
