"""Revenue still to be posted for past months, estimated from how late earlier months were posted.

The run-off triangle holds, for each case month and each number of months since, the revenue posted until then.
The chain-ladder method takes from it by what factor posted revenue grows from one month of age to the next, over all months that are
old enough to tell. A month's posted revenue, times the factors that lie ahead of it, is what it is expected to come to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodgrid.config import ReportRun
from periodgrid.functions import until_day
from periodgrid.operators import facts
from periodgrid.schemas import AMOUNT_SUM


def _month_number(day: F.Column) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def posted_by_age(tables, first: dt.date, last: dt.date, *by: str) -> DataFrame:
    """Revenue ``added`` at each ``age`` in months of each case ``month`` (years * 12 + months), for each value of the columns ``by``.

    Covers the months of ``first`` to ``last`` and lines posted by ``last``, the end of the youngest month. Lines posted before
    their case count from age 0.
    """
    cases = facts.cases_in(tables, facts.DayWindow(first, last))
    lines = facts.billed_lines(tables, cases, "jo_posted").where(until_day("jo_posted", last))
    month = _month_number(F.col("ce_start"))
    return lines.groupBy(*by, month.alias("month"), F.greatest(_month_number(F.col("jo_posted")) - month, F.lit(0)).alias("age")).agg(
        F.sum("jo_amount").alias("added"))


def run_off_triangle(added: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``month``, ``age`` and ``posted``: revenue that was posted by the end of that age, from the rows of :func:`posted_by_age`.

    Months and ages without lines are there as well.
    """
    start, end = (day.year * 12 + day.month - 1 for day in (first, last))
    cells = added.sparkSession.range(start, end + 1).select(
        F.col("id").cast("int").alias("month"), F.explode(F.sequence(F.lit(0), (F.lit(end) - F.col("id")).cast("int"))).alias("age"))
    so_far = Window.partitionBy("month").orderBy("age")
    return cells.join(added, ["month", "age"], "left").groupBy("month", "age").agg(F.sum("added").alias("added")).select(
        "month", "age", F.sum(F.coalesce("added", F.lit(0))).over(so_far).cast(AMOUNT_SUM).alias("posted"))


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """One row per month of a :func:`run_off_triangle`, at its present age: ``month, age, posted, factor, expected, accrual``.

    An age at which nothing was posted in any month leaves the factor as it is.
    """
    by_age = Window.partitionBy("month").orderBy("age")
    steps = triangle.withColumn("later", F.lead("posted").over(by_age)).where("later is not null")
    total = F.sum("posted").cast("double")
    growth = steps.groupBy("age").agg(F.when(total == 0, 1.0).otherwise(F.sum("later").cast("double") / F.nullif(total, F.lit(0.0))).alias("growth"))
    # One row per age, so that the window holds as many rows as there are months.
    ahead = growth.select("age", F.product("growth").over(Window.orderBy(F.desc("age"))).alias("factor"))
    present = triangle.groupBy("month").agg(F.max("age").alias("age"), F.max_by("posted", "age").alias("posted"))
    factor = F.coalesce("factor", F.lit(1.0))
    expected = F.round(F.col("posted").cast("double") * factor, 2).cast(AMOUNT_SUM)
    return present.join(ahead, "age", "left").select(
        "month", "age", "posted", factor.alias("factor"), expected.alias("expected"), (expected - F.col("posted")).cast(AMOUNT_SUM).alias("accrual"))


def revenue_accrual_estimate(tables, run: ReportRun) -> DataFrame:
    """Posted, expected and outstanding revenue of every complete month since the start of the prior fiscal year."""
    months = run.prior_fy_start, run.month_start - dt.timedelta(days=1)
    estimate = chain_ladder(run_off_triangle(posted_by_age(tables, *months), *months))
    return estimate.select(
        F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"),
        F.col("age").cast("int").alias("age"), "posted", "factor", "expected", "accrual")
