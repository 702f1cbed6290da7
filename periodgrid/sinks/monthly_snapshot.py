"""The snapshot stored by month, so that a refresh writes and a report reads only the months of its dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.schemas import SNAPSHOT
from periodgrid.sinks.partitions import read_partitions, replace_partitions

#: First day of a row's month. The snapshot's own ``month`` is 0 for dates outside the finance calendar.
MONTH = "month_start"


def store_snapshot(rows: DataFrame, folder: str) -> None:
    """Store ``rows`` in place of all stored rows of their months."""
    replace_partitions(rows.withColumn(MONTH, F.trunc("date", "month")), folder, MONTH)


def replace_dates(rows: DataFrame, dates: Iterable[dt.date], folder: str) -> None:
    """Store ``rows`` in place of the stored rows of ``dates``. Other dates of the same months keep their rows."""
    dates = list(dates)
    kept = stored_snapshot(rows.sparkSession, folder, dates).where(~F.col("date").isin(dates))
    store_snapshot(kept.unionByName(rows), folder)


def stored_snapshot(spark: SparkSession, folder: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """The stored rows, by default of all months, else of the months that ``dates`` lie in."""
    stored = read_partitions(spark, folder, T.StructType([*SNAPSHOT.fields, T.StructField(MONTH, T.DateType())]))
    if dates is not None:
        stored = stored.where(F.col(MONTH).isin(sorted({date.replace(day=1) for date in dates})))
    return stored.select(*SNAPSHOT.fieldNames())
