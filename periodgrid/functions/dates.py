"""Date expressions: day of a timestamp, window bounds, the leap-year rule and
the one-year shift used to compare a day with the same day a year earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp without time zone."""
    return _col(ts).cast(T.DateType())


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal."""
    return F.lit(dt.datetime.combine(day, dt.time()).isoformat(sep=" ")).cast(T.TimestampNTZType())


def from_day(ts: Column | str, first_day: dt.date) -> Column:
    """``day_of(ts) >= first_day``, written on the timestamp so the Parquet scan
    can skip row groups by their min/max statistics."""
    return _col(ts) >= ts_literal(first_day)


def until_day(ts: Column | str, last_day: dt.date) -> Column:
    """``day_of(ts) <= last_day``, written on the timestamp for scan pushdown."""
    return _col(ts) < ts_literal(last_day + dt.timedelta(days=1))


def is_leap_year(year: Column | str) -> Column:
    """Gregorian rule: divisible by 4 and not by 100, or divisible by 400."""
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def is_feb29(day: Column | str) -> Column:
    """True on 29 February; false (not NULL) for a NULL date."""
    d = _col(day)
    return F.coalesce((F.month(d) == 2) & (F.dayofmonth(d) == 29), F.lit(False))


def shift_one_year(day: Column | str) -> Column:
    """Same day one calendar year later; 29 February lands on 28 February."""
    return F.add_months(_col(day), 12)


# A typed date is exactly YYYY-MM-DD, optionally followed by one space and a
# midnight time of day.
_TYPED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def parse_typed_date(text: Column | str) -> Column:
    """Read a date typed as text, or NULL when it is not a valid ISO date.

    Other layouts (DD/MM/YYYY, placeholders such as TBC) and impossible dates
    give NULL instead of a guess.
    """
    t = _col(text)
    return F.when(t.rlike(_TYPED_DATE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
