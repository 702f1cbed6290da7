"""Calendar inputs: period flags, typed holiday dates, the date spine and a
fiscal calendar generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.config import ReportRun
from periodgrid.functions import parse_typed_date

CALENDAR_ATTRIBUTES = (
    "year",
    "month",
    "day",
    "day_name",
    "month_name",
    "week_number",
    "financial_year",
    "financial_week",
)


def _flag(day: F.Column, first: dt.date, last: dt.date) -> F.Column:
    return F.coalesce(day.between(F.lit(first), F.lit(last)), F.lit(False)).cast(T.IntegerType())


def period_flags(calendar: DataFrame, run: ReportRun, date_col: str = "date_value") -> DataFrame:
    """Add ``MTD`` and ``FYTD``: 1 from the start of the as-of month, or fiscal
    year, through the as-of date inclusive, else 0. Rows are kept as they are."""
    day = F.col(date_col)
    return calendar.withColumns(
        {"MTD": _flag(day, run.month_start, run.as_of), "FYTD": _flag(day, run.fy_start, run.as_of)}
    )


def parse_holidays(holidays: DataFrame) -> DataFrame:
    """Holidays with ``holiday_date`` read from the typed ``date_value``.

    Unreadable values give a NULL ``holiday_date``; rows are kept as typed.
    """
    return holidays.select("date_value", parse_typed_date("date_value").alias("holiday_date"), "public_holiday")


def date_spine(calendar: DataFrame, current: DataFrame, aligned_prior: DataFrame) -> DataFrame:
    """Distinct dates of the calendar, the current facts and the shifted prior
    facts, with ``in_calendar``. Budget and holiday dates are not sources, and
    gaps in the calendar are not filled."""
    dates = (
        calendar.select(F.col("date_value").alias("date"), F.lit(True).alias("in_calendar"))
        .unionByName(current.select(F.col("ce_start").alias("date"), F.lit(False).alias("in_calendar")))
        .unionByName(aligned_prior.select("date", F.lit(False).alias("in_calendar")))
    )
    return dates.groupBy("date").agg(F.max("in_calendar").alias("in_calendar"))


def rule_attributes(day: F.Column, fy_start_month: int = 7) -> dict[str, F.Column]:
    """Calendar attributes of ``day`` by rule.

    ``week_number`` counts weeks starting on Sunday, week 1 holding 1 January;
    ``financial_year`` is ``FYyy/yy`` of the fiscal year's two calendar years;
    ``financial_week`` counts weeks starting on Monday, week 1 holding the
    first day of the fiscal year; names are full English names.
    """
    jan1 = F.make_date(F.year(day), F.lit(1), F.lit(1))
    # Spark's dayofweek: Sunday = 1 .. Saturday = 7.
    week_number = F.floor((F.datediff(day, jan1) + F.dayofweek(jan1) - 1) / 7) + 1
    fy_first_year = F.when(F.month(day) >= fy_start_month, F.year(day)).otherwise(F.year(day) - 1)
    fy_start = F.make_date(fy_first_year, F.lit(fy_start_month), F.lit(1))
    # Monday-based weekday of the fiscal year's first day: Monday = 0 .. Sunday = 6.
    fy_start_wd = (F.dayofweek(fy_start) + 5) % 7
    financial_week = F.floor((F.datediff(day, fy_start) + fy_start_wd) / 7) + 1
    yy = F.lpad((fy_first_year % 100).cast("string"), 2, "0")
    if fy_start_month == 1:
        financial_year = F.concat(F.lit("FY"), yy)
    else:
        next_yy = F.lpad(((fy_first_year + 1) % 100).cast("string"), 2, "0")
        financial_year = F.concat(F.lit("FY"), yy, F.lit("/"), next_yy)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "day_name": F.date_format(day, "EEEE"),
        "month_name": F.date_format(day, "MMMM"),
        "week_number": week_number.cast("int"),
        "financial_year": financial_year,
        "financial_week": financial_week.cast("int"),
    }


def fiscal_calendar(
    spark: SparkSession, first: dt.date, last: dt.date, fy_start_month: int = 7
) -> DataFrame:
    """Generate calendar rows for ``first`` .. ``last`` by :func:`rule_attributes`."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("date_value")
    )
    attrs = rule_attributes(F.col("date_value"), fy_start_month)
    return days.select("date_value", *(attrs[a].alias(a) for a in CALENDAR_ATTRIBUTES))


def calendar_attribute_check(calendar: DataFrame, fy_start_month: int = 7) -> DataFrame:
    """Calendar rows whose attributes disagree with :func:`rule_attributes`,
    one row per wrong attribute: ``date_value, attribute, calendar_value, rule_value``."""
    rules = rule_attributes(F.col("date_value"), fy_start_month)
    pairs = [
        F.struct(
            F.lit(a).alias("attribute"),
            F.col(a).cast("string").alias("calendar_value"),
            rules[a].cast("string").alias("rule_value"),
        )
        for a in CALENDAR_ATTRIBUTES
    ]
    exploded = calendar.select("date_value", F.explode(F.array(*pairs)).alias("p")).select("date_value", "p.*")
    return exploded.where(~F.col("calendar_value").eqNullSafe(F.col("rule_value")))
