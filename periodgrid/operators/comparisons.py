"""Comparisons of two fiscal years: working day by working day, and by what drove the change of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodgrid.config import ReportRun, add_years
from periodgrid.schemas import AMOUNT_SUM


def working_day_partners(spark, run: ReportRun, holidays: DataFrame) -> DataFrame:
    """Every day of this fiscal year and the last one, once, as ``date`` and ``prior_date``.

    The n-th working day of a month is the partner of the n-th one of that month last year. Other days, and working days that
    one year has more of, stand alone. Working days are Mondays to Fridays that are no ``holiday_date``.
    """
    closed = holidays.where("holiday_date is not null").select(F.col("holiday_date").alias("day")).distinct()
    rank = F.row_number().over(Window.partitionBy("month", "working").orderBy("day"))

    def days(first, last, name: str) -> DataFrame:
        listed = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
        marked = listed.join(closed.withColumn("closed", F.lit(True)), "day", "left").select(
            "day", F.month("day").alias("month"), (F.weekday("day").between(0, 4) & F.col("closed").isNull()).alias("working"))
        return marked.select(F.col("day").alias(name), "month", F.when(F.col("working"), rank).alias("rank"))

    this, last = days(run.fy_start, run.fy_end, "date"), days(run.prior_fy_start, run.prior_fy_end, "prior_date")
    return this.join(last, ["month", "rank"], "full").select("date", "prior_date")


def working_day_comparison(current: DataFrame, prior: DataFrame, partners: DataFrame) -> DataFrame:
    """Both years' daily facts side by side on partner days; every row of either appears exactly once.

    ``partners`` holds one row per day of two years, so it is small enough to be sent to every task.
    """
    key = [F.col("ce_site").alias("clinic_key"), F.col("ex_type").alias("modality_key")]
    exams, revenue = F.lit(None).cast("long"), F.lit(None).cast(AMOUNT_SUM)
    this = current.join(F.broadcast(partners.where("date is not null")), F.col("ce_start") == F.col("date")).select(
        "date", "prior_date", *key, F.col("exams").cast("long"), F.col("revenue").cast(AMOUNT_SUM), exams.alias("exams_prior"), revenue.alias("revenue_prior"))
    last = prior.join(F.broadcast(partners.where("prior_date is not null")), F.col("ce_start") == F.col("prior_date")).select(
        "date", "prior_date", *key, exams.alias("exams"), revenue.alias("revenue"), F.col("exams").cast("long").alias("exams_prior"), F.col("revenue").cast(AMOUNT_SUM).alias("revenue_prior"))
    # Each side has one row per key, and grouping, unlike a join, treats missing codes and days as equal.
    measures = [F.sum("exams").alias("exams"), F.sum("revenue").cast(AMOUNT_SUM).alias("revenue"),
                F.sum("exams_prior").alias("exams_prior"), F.sum("revenue_prior").cast(AMOUNT_SUM).alias("revenue_prior")]
    return this.unionByName(last).groupBy("date", "prior_date", "clinic_key", "modality_key").agg(*measures)


def revenue_change_drivers(current: DataFrame, prior: DataFrame, run: ReportRun) -> DataFrame:
    """Each clinic's revenue change since the same days last year, in three parts that add up to it.

    ``volume_effect``: more or fewer exams at last year's average price. ``mix_effect``: other modalities, at their prices of last year.
    ``price_effect``: the rest. A modality without exams last year has no such price, so its revenue stands for itself.
    """
    def sums(rows: DataFrame, suffix: str) -> DataFrame:
        zero = F.lit(0)
        return rows.groupBy(F.col("ce_site").alias("clinic_key"), "ex_type").agg(
            F.sum(F.coalesce("exams", zero)).alias(f"exams{suffix}"), F.sum(F.coalesce("revenue", zero)).alias(f"revenue{suffix}"))

    same_days = prior.where(F.col("ce_start") <= F.lit(add_years(run.as_of, -1)))
    both = sums(current, "").unionByName(sums(same_days, "_prior"), allowMissingColumns=True)
    measures = ["exams", "revenue", "exams_prior", "revenue_prior"]
    by_type = both.groupBy("clinic_key", "ex_type").agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures))

    def at_prior_price(otherwise: F.Column) -> F.Column:
        """This year's exams at last year's price, with nine decimals."""
        exams, before = (F.col(c).cast("decimal(12,0)") for c in ("exams", "exams_prior"))
        value = exams * F.col("revenue_prior").cast("decimal(18,2)") / F.nullif(before, F.lit(0))
        return F.when(before > 0, value.cast("decimal(30,9)")).otherwise(otherwise.cast("decimal(30,9)"))

    clinics = by_type.withColumn("repriced", at_prior_price(F.col("revenue"))).groupBy("clinic_key").agg(
        *(F.sum(m).alias(m) for m in measures), F.sum("repriced").alias("repriced"))
    mixed, scaled = F.round("repriced", 2), F.round(at_prior_price(F.col("repriced")), 2)
    effects = {"volume_effect": scaled - F.col("revenue_prior"), "mix_effect": mixed - scaled, "price_effect": F.col("revenue") - mixed}
    return clinics.select(
        "clinic_key", F.col("exams").cast("long"), F.col("exams_prior").cast("long"), F.col("revenue").cast(AMOUNT_SUM),
        F.col("revenue_prior").cast(AMOUNT_SUM), *(e.cast(AMOUNT_SUM).alias(n) for n, e in effects.items()))
