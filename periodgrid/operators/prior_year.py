"""Moving last year's daily actuals onto this year's dates.

The reporting year is the calendar year of the earliest current-year date. In
a non-leap reporting year the prior 29 February is dropped; otherwise it moves
to 28 February, where the row with the earlier original date wins (values are
not summed). The ``merge`` rule instead sums 29 February into the 28th, so
prior totals are preserved.

The year is computed inside the plan as a scalar subquery over the current
extract, so nothing is collected to the driver, and an empty current year
fails the job when the subquery runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.functions import is_feb29, is_leap_year, shift_one_year
from periodgrid.operators.joins import broadcast_small
from periodgrid.schemas import AMOUNT_SUM

ALIGNED_KEY = ("date", "clinic_key", "modality_key")

EMPTY_CURRENT_YEAR = "the current-year extract is empty, so the reporting year is unknown"


def current_year(current: DataFrame, day_col: str = "ce_start", if_empty: int | None = None) -> DataFrame:
    """One row: ``current_year`` (year of the earliest day) and ``is_leap``.

    Without any day, the year is ``if_empty``; the job fails if that is None.
    """
    first = current.agg(F.min(day_col).alias("first_day"))
    year = (
        F.when(F.col("first_day").isNull(), F.raise_error(F.lit(EMPTY_CURRENT_YEAR)) if if_empty is None else F.lit(if_empty))
        .otherwise(F.year("first_day"))
        .cast(T.IntegerType())
    )
    return first.select(year.alias("current_year")).select(
        "current_year", is_leap_year("current_year").alias("is_leap")
    )


def fixed_year(spark, year: int) -> DataFrame:
    """The one-row frame of :func:`current_year` for a given reporting year."""
    return spark.range(1).select(F.lit(year).cast(T.IntegerType()).alias("current_year")).select(
        "current_year", is_leap_year("current_year").alias("is_leap")
    )


def _is_leap(year: DataFrame) -> F.Column:
    """Whether the reporting year of ``year`` (see :func:`current_year`) is a
    leap year, as a scalar subquery."""
    return year.select("is_leap").scalar()


def _renamed(df: DataFrame) -> DataFrame:
    return df.select(
        "date",
        F.col("ce_site").alias("clinic_key"),
        F.col("ex_type").alias("modality_key"),
        "exams_prior",
        "revenue_prior",
    )


def _beaten_by_the_28th(rows: DataFrame, prior: DataFrame) -> tuple[DataFrame, F.Column]:
    """``rows`` joined to the 28 February keys of ``prior``, and a column that is
    true for 29 February rows whose codes (NULLs equal) also have a 28 February
    row in the same year; after the one-year shift
    both land on 28 February and the 28th, the earlier original date, wins.

    Only these rows can collide, so one lookup of a single day's keys replaces
    an aggregation or a window over the whole extract; that day holds at most
    one row per clinic and modality, and its size is checked before broadcast.
    """
    d = F.col("ce_start")
    keys = prior.where((F.month(d) == 2) & (F.dayofmonth(d) == 28)).select(
        F.year(d).alias("_y28"), F.col("ce_site").alias("_s28"), F.col("ex_type").alias("_t28"), F.lit(True).alias("_has28")
    )
    cond = (
        is_feb29(d)
        & (F.year(d) == F.col("_y28"))
        & F.col("ce_site").eqNullSafe(F.col("_s28"))
        & F.col("ex_type").eqNullSafe(F.col("_t28"))
    )
    joined = rows.join(broadcast_small(keys), cond, "left")
    return joined, F.coalesce(F.col("_has28"), F.lit(False))


def align_prior_year(prior: DataFrame, year: DataFrame, leap_day: str = "reference") -> DataFrame:
    """Shift a prior-year extract (``ce_start, ce_site, ex_type, exams, revenue``)
    forward one year.

    ``leap_day="reference"``: drop 29 February when the reporting year is not a
    leap year; otherwise a 29 February row lands on 28 February and loses to a
    28 February row of the same codes (the earlier original date), values not
    summed. ``leap_day="merge"``: keep every row and sum rows that share a
    shifted key. NULL codes compare equal in both. Output: ``date, clinic_key,
    modality_key, exams_prior, revenue_prior``, one row per key.
    """
    if leap_day == "merge":
        shifted = prior.withColumn("date", shift_one_year("ce_start"))
        return _renamed(
            shifted.groupBy("date", "ce_site", "ex_type").agg(
                F.sum("exams").alias("exams_prior"), F.sum("revenue").cast(AMOUNT_SUM).alias("revenue_prior")
            )
        )
    if leap_day != "reference":
        raise ValueError("leap_day must be 'reference' or 'merge'")
    kept = prior.where(_is_leap(year) | ~is_feb29("ce_start"))
    joined, beaten = _beaten_by_the_28th(kept, prior)
    survivors = joined.where(~beaten)
    return _renamed(
        survivors.select(
            shift_one_year("ce_start").alias("date"),
            "ce_site",
            "ex_type",
            F.col("exams").alias("exams_prior"),
            F.col("revenue").alias("revenue_prior"),
        )
    )


def first_row_per_key(prior: DataFrame, year: DataFrame) -> DataFrame:
    """Shift prior-year rows that may repeat a key, and keep one row per shifted date and codes.

    The row with the earliest original date stays, then the one with the smallest exams and the smallest revenue,
    NULLs last; values are not summed. ``discarded_rows`` counts the others. NULL codes compare equal.
    29 February is dropped unless the reporting year is a leap year.
    """
    def nulls_last(measure: str) -> list[F.Column]:
        return [F.col(measure).isNull().alias(f"no_{measure}"), F.col(measure)]

    kept = prior.where(_is_leap(year) | ~is_feb29("ce_start")).withColumn("date", shift_one_year("ce_start"))
    order = F.struct("ce_start", *nulls_last("exams"), *nulls_last("revenue"))
    first = kept.groupBy("date", "ce_site", "ex_type").agg(F.min(order).alias("first"), (F.count("*") - 1).alias("discarded_rows"))
    return first.select(
        "date", F.col("ce_site").alias("clinic_key"), F.col("ex_type").alias("modality_key"), F.col("first.exams").alias("exams_prior"),
        F.col("first.revenue").cast(AMOUNT_SUM).alias("revenue_prior"), "discarded_rows",
    )


def discarded_prior_rows(prior: DataFrame, year: DataFrame) -> DataFrame:
    """Prior-year rows that :func:`align_prior_year` drops, with the reason.

    ``not_leap``: dated 29 February in a non-leap reporting year.
    ``duplicate``: another row with the same codes lands on the same shifted
    date with an earlier original date.
    """
    cols = ["ce_start", "ce_site", "ex_type", "exams", "revenue"]
    leap = _is_leap(year)
    not_leap = prior.where(~leap & is_feb29("ce_start")).select(*cols, F.lit("not_leap").alias("reason"))
    kept = prior.where(leap | ~is_feb29("ce_start"))
    joined, beaten = _beaten_by_the_28th(kept, prior)
    duplicates = joined.where(beaten).select(*cols, F.lit("duplicate").alias("reason"))
    return not_leap.unionByName(duplicates)
