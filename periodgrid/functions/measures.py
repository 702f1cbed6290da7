"""Measure clean-up: missing figures become zero in the reporting table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def zero_if_missing(col: Column | str) -> Column:
    """Cast to DOUBLE; NULL and NaN become 0.0."""
    c = (F.col(col) if isinstance(col, str) else col).cast(T.DoubleType())
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def zero_if_missing_sql(name: str) -> str:
    """SQL text of :func:`zero_if_missing` for column ``name``."""
    c = f"CAST(`{name}` AS DOUBLE)"
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0D ELSE {c} END"
