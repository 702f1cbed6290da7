"""A daily budget drafted from the last twelve complete months.

Each clinic and modality is expected to go on at its average day, spread over the week as its modality's exams are. Revenue of
recent months is still being posted, so each month counts with what the chain-ladder method expects it to come to. What becomes
known after these months never changes the draft.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodgrid.config import add_years
from periodgrid.operators import accruals, facts
from periodgrid.operators.joins import broadcast_small
from periodgrid.operators.versions import known_at
from periodgrid.schemas import AMOUNT_SUM

#: How many exams of its own a modality needs until its own week weighs as much as the week of all modalities.
OWN_WEEK_EXAMS = 500


def week_profile(volume: DataFrame, modalities: DataFrame, own_week_exams: int = OWN_WEEK_EXAMS) -> DataFrame:
    """How busy each ``weekday`` (0 is Monday) of each ``modality_key`` is, as ``busyness``: 1 is an average day.

    Modalities with few exams in ``volume`` follow the week of all modalities. Without any exam, all days are average.
    """
    sums = volume.groupBy(F.col("ex_type").alias("modality_key"), F.weekday("ce_start").alias("weekday")).agg(
        F.greatest(F.sum("exams"), F.lit(0)).alias("exams"))
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    frame = modalities.select(F.col("sl_key").alias("modality_key")).distinct().select("modality_key", weekdays)
    exams = F.coalesce("exams", F.lit(0))
    # The frame has seven rows per modality, so one task can hold it.
    of_modality, of_weekday, of_all = (F.sum(exams).over(Window.partitionBy(*by)) for by in (["modality_key"], ["weekday"], []))
    common = F.coalesce(of_weekday / F.nullif(of_all, F.lit(0)), F.lit(1 / 7))
    share = (exams + own_week_exams * common) / (of_modality + own_week_exams)
    return frame.join(sums, ["modality_key", "weekday"], "left").select("modality_key", "weekday", (7 * share).alias("busyness"))


def expected_revenue(posted: DataFrame, months: tuple[dt.date, dt.date]) -> DataFrame:
    """What ``months`` are expected to bring per ``ce_site`` and ``ex_type``, as ``revenue``, from what was ``posted`` by age."""
    factors = accruals.chain_ladder(accruals.run_off_triangle(posted, *months)).select("month", "factor")
    return posted.join(F.broadcast(factors), "month").groupBy("ce_site", "ex_type").agg(
        F.sum(F.col("added").cast("double") * F.col("factor")).alias("revenue"))


def complete_year(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the twelve months that are complete at the end of ``day``."""
    following = (day + dt.timedelta(days=1)).replace(day=1)
    return add_years(following, -1), following - dt.timedelta(days=1)


def past_volume(tables, months: tuple[dt.date, dt.date]) -> DataFrame:
    """Daily volume of ``months``, as known at their end."""
    return facts.daily_volume(known_at(tables, months[1]), facts.DayWindow(*months))


def past_revenue(tables, months: tuple[dt.date, dt.date]) -> DataFrame:
    """Revenue of ``months`` by clinic, modality and age, as known at their end."""
    return accruals.posted_by_age(known_at(tables, months[1]), *months, "ce_site", "ex_type")


def draft_budget(tables, volume: DataFrame, posted: DataFrame, months: tuple[dt.date, dt.date], first: dt.date, last: dt.date) -> DataFrame:
    """``date, clinic_key, modality_key, budget_exams, budget_revenue`` for every day of ``first`` to ``last``.

    ``volume`` and ``posted`` are the :func:`past_volume` and :func:`past_revenue` of ``months``; both are read more than once.
    One row per day, row of ``clinics`` and row of ``modalities``; 0 where the past has nothing.
    """
    n_days = (months[1] - months[0]).days + 1
    pair = [F.col("ce_site").alias("clinic_key"), F.col("ex_type").alias("modality_key")]
    exams = volume.groupBy(*pair).agg((F.sum("exams") / n_days).alias("exams_a_day"))
    revenue = expected_revenue(posted, months).select(*pair, (F.col("revenue") / n_days).alias("revenue_a_day"))

    spark = tables.spark
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    days = days.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).withColumn("weekday", F.weekday("date"))
    # Every day of every clinic and modality is the result, so the product grows with these lists only.
    clinics = broadcast_small(tables["clinics"].select(F.col("sl_key").alias("clinic_key")))
    modalities = broadcast_small(tables["modalities"].select(F.col("sl_key").alias("modality_key")))
    grid = days.crossJoin(clinics).crossJoin(modalities)
    keys = ["clinic_key", "modality_key"]
    week = week_profile(volume, tables["modalities"])
    full = grid.join(exams, keys, "left").join(revenue, keys, "left").join(week, ["modality_key", "weekday"], "left")
    expected = [(F.coalesce(f"{m}_a_day", F.lit(0.0)) * F.coalesce("busyness", F.lit(1.0))).alias(f"budget_{m}") for m in ("exams", "revenue")]
    return full.select("date", *keys, *expected)


def beside_actuals(draft: DataFrame, actual: DataFrame | None) -> DataFrame:
    """``draft`` with ``exams`` and ``revenue`` of the daily facts ``actual``, 0 where these have none; NULL without ``actual``."""
    if actual is None:
        return draft.withColumns({"exams": F.lit(None).cast("long"), "revenue": F.lit(None).cast(AMOUNT_SUM)})
    facts_by_key = actual.select(
        F.col("ce_start").alias("date"), F.col("ce_site").alias("clinic_key"), F.col("ex_type").alias("modality_key"), "exams", "revenue")
    zero = F.lit(0)
    return draft.join(facts_by_key, ["date", "clinic_key", "modality_key"], "left").select(
        *draft.columns, F.coalesce("exams", zero).cast("long").alias("exams"), F.coalesce("revenue", zero).cast(AMOUNT_SUM).alias("revenue"))
