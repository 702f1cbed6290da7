"""The dense grid: every spine date for every clinic and modality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.operators.calendar import CALENDAR_ATTRIBUTES
from periodgrid.operators.joins import broadcast_small

_INT_ATTRIBUTES = ("year", "month", "day", "week_number", "financial_week", "MTD", "FYTD")

GRID_KEY = ("date", "clinic_key", "modality_key")


def clinic_dim(clinics: DataFrame) -> DataFrame:
    return clinics.select(F.col("sl_key").alias("clinic_key"), F.col("clinic_short").alias("clinic"), "clinic_description")


def modality_dim(modalities: DataFrame) -> DataFrame:
    return modalities.select(
        F.col("sl_key").alias("modality_key"), F.col("modality_short").alias("modality"), "modality_description"
    )


def dense_grid(
    spine: DataFrame,
    calendar: DataFrame,
    clinics: DataFrame,
    modalities: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Cross the spine with every clinic and modality and attach calendar attributes.

    The calendar is joined to the spine first, so a date held twice by the
    calendar gives each of its cells twice. A date without a calendar row gets
    0 for the integer attributes and NULL for the texts. Extra calendar
    columns (such as period flags) are carried along.

    The spine is small, so adaptive execution would read it as one partition
    and a single task would emit the whole grid and run every join after it.
    It is therefore spread round-robin over ``partitions`` tasks (default: the
    session's shuffle partitions) before the broadcast cross join; a
    repartition by date would be dropped, since the spine is already grouped
    by date, and a repartition to a fixed number is never coalesced.
    """
    extra = [c for c in calendar.columns if c != "date_value" and c not in CALENDAR_ATTRIBUTES]
    cal = broadcast_small(calendar.select("date_value", *CALENDAR_ATTRIBUTES, *extra))
    dated = spine.select("date").join(cal, F.col("date") == F.col("date_value"), "left").drop("date_value")
    n = partitions or int(spine.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = dated.repartition(n)
    # Every date x clinic x modality combination is the required output here,
    # and both crossed sides are dimension lists whose size is proven before
    # they are broadcast, so the product grows with the dimensions only.
    grid = dated.crossJoin(broadcast_small(clinic_dim(clinics))).crossJoin(broadcast_small(modality_dim(modalities)))
    columns = [
        "date",
        *CALENDAR_ATTRIBUTES,
        *extra,
        "clinic_key",
        "clinic",
        "clinic_description",
        "modality_key",
        "modality",
        "modality_description",
    ]
    # Integer attributes of dates without a calendar row become 0.
    return grid.selectExpr(
        *(f"CAST(coalesce(`{c}`, 0) AS INT) AS `{c}`" if c in _INT_ATTRIBUTES else f"`{c}`" for c in columns)
    )
