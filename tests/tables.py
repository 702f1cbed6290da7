"""Small input tables built in the tests. All rows passed in are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from periodgrid.schemas import INPUTS
from periodgrid.sources.tables import TableSet


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def make_tables(spark, **rows) -> TableSet:
    """A TableSet with every input table; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in INPUTS.items()}
    return TableSet(spark, tables=frames)


def calendar_rows(first: str, last: str):
    """Calendar rows with simple attributes for every day of a range."""
    out = []
    day = d(first)
    while day <= d(last):
        out.append(
            (day, day.year, day.month, day.day, day.strftime("%A"), day.strftime("%B"), 1, "FY", 1)
        )
        day += dt.timedelta(days=1)
    return out


def case_rows(*cases):
    """(serial, start, site) -> case_event rows."""
    return [(s, ts(start) if start else None, site, "COMPLETE", ts("2020-01-01 00:00:00")) for s, start, site in cases]


def procedure_rows(*procs):
    """(serial, case, exam, quantity) -> case_procedure rows."""
    return list(procs)


def exam_rows(*exams):
    """(serial, type) -> exams rows."""
    return [(s, f"E{s}", t, "made-up exam", True) for s, t in exams]


def transact_rows(*txs):
    """(serial, case) -> account_transact rows."""
    return [(s, c, "INV", ts("2020-01-01 00:00:00")) for s, c in txs]


def journal_rows(*lines):
    """(serial, transaction, exam, amount) -> account_journal rows."""
    return [(s, t, e, money(a), "4000", ts("2020-01-01 00:00:00"), None) for s, t, e, a in lines]
