"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from periodgrid.functions.codes import norm_code
from periodgrid.functions.dates import (
    day_of,
    from_day,
    is_feb29,
    is_leap_year,
    parse_typed_date,
    shift_one_year,
    ts_literal,
    until_day,
)
from periodgrid.functions.measures import zero_if_missing, zero_if_missing_sql

__all__ = [
    "day_of",
    "from_day",
    "is_feb29",
    "is_leap_year",
    "norm_code",
    "parse_typed_date",
    "shift_one_year",
    "ts_literal",
    "until_day",
    "zero_if_missing",
    "zero_if_missing_sql",
]
