"""What was known on a day, and what differs between two versions of a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.functions import until_day


def known_at(tables, day: dt.date):
    """The tables without cases registered and journal lines posted after ``day``."""
    return tables.with_tables(
        case_event=tables["case_event"].where(until_day("ce_created", day)),
        account_journal=tables["account_journal"].where(until_day("jo_posted", day)),
    )


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that ``new`` holds a different number of times than ``old``, with the difference as ``copies``.

    Rows are compared whole, and NULL equals NULL. Adding every row ``copies`` times to ``old`` (or removing it, where negative)
    gives ``new``. Columns of map type cannot be compared.
    """
    both = new.withColumn("copies", F.lit(1)).unionByName(old.withColumn("copies", F.lit(-1)))
    return both.groupBy(*(F.col(f"`{c}`") for c in new.columns)).agg(F.sum("copies").alias("copies")).where("copies <> 0")
