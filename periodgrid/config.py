"""Run parameters of a reporting run: the as-of date and the fiscal calendar.

Every date window in the library derives from one :class:`ReportRun`, so a
scheduled run only has to choose its as-of date. The windows are plain Python
dates; they enter Spark plans as literals, which Catalyst folds and pushes down
to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_years(day: dt.date, years: int) -> dt.date:
    """Move a date by whole calendar years; 29 February clamps to the 28th."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


@dataclass(frozen=True)
class ReportRun:
    """The clock and calendar of one run.

    ``as_of`` is the run date. Fiscal years start on the first day of
    ``fy_start_month``. ``reporting_year`` fixes the year that decides the
    leap-day rule; by default it is the year of the earliest current-year day.
    """

    as_of: dt.date
    fy_start_month: int = 7
    reporting_year: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", _as_date(self.as_of))
        if not 1 <= self.fy_start_month <= 12:
            raise ValueError("fy_start_month must be between 1 and 12")

    @property
    def month_start(self) -> dt.date:
        """First day of the as-of month (start of month to date)."""
        return self.as_of.replace(day=1)

    @property
    def trailing_cutoff(self) -> dt.date:
        """Exclusive lower bound of the trailing window: month start minus a year."""
        return add_years(self.month_start, -1)

    @property
    def fy_start(self) -> dt.date:
        """First day of the fiscal year that holds ``as_of``."""
        year = self.as_of.year if self.as_of.month >= self.fy_start_month else self.as_of.year - 1
        return dt.date(year, self.fy_start_month, 1)

    @property
    def fy_end(self) -> dt.date:
        """Last day of the fiscal year that holds ``as_of``."""
        return add_years(self.fy_start, 1) - dt.timedelta(days=1)

    @property
    def prior_fy_start(self) -> dt.date:
        return add_years(self.fy_start, -1)

    @property
    def prior_fy_end(self) -> dt.date:
        return self.fy_start - dt.timedelta(days=1)


#: Session setting that overrides the run date of the packaged jobs.
AS_OF_CONF = "spark.periodgrid.asOf"

#: Session setting that overrides the first month of the fiscal year.
FY_START_CONF = "spark.periodgrid.fiscalYearStartMonth"

#: Run date of the extract that the packaged jobs report on by default: the
#: day the operational and planning extracts were taken.
EXTRACT_AS_OF = dt.date(2025, 6, 15)


def run_for(spark, as_of: dt.date | str | None = None, fy_start_month: int | None = None) -> ReportRun:
    """Resolve the run: explicit arguments, then session settings, then the extract date."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or EXTRACT_AS_OF
    if fy_start_month is None:
        fy_start_month = int(spark.conf.get(FY_START_CONF, None) or 7)
    return ReportRun(as_of=as_of, fy_start_month=fy_start_month)
