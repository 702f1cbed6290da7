"""Reports that compare what was known when: weekly runs replayed, and exams that nobody has billed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodgrid.config import ReportRun
from periodgrid.functions import day_of, norm_code
from periodgrid.operators import facts
from periodgrid.operators.joins import broadcast_small
from periodgrid.schemas import AMOUNT_SUM


def weekly_run_history(tables, run: ReportRun) -> DataFrame:
    """What a run on each weekly date of this fiscal year would have reported per clinic.

    A row counts from the first run by whose date its case has taken place and all its records have arrived. So
    each row is added once, to that run, and a running sum per clinic gives what every run saw.
    Of what a run adds, days up to the run before restate earlier reports; the first run restates nothing.
    """
    weeks = (run.as_of - run.fy_start).days // 7
    first = run.as_of - dt.timedelta(weeks=weeks)
    window = facts.current_window(run)
    cases = tables["case_event"].where(window.condition("ce_start")).select(
        "ce_serial", day_of("ce_start").alias("day"), norm_code("ce_site").alias("clinic_key"), day_of("ce_created").alias("created")
    )
    exams = broadcast_small(tables["exams"].select("ex_serial"))
    procedures = (
        tables["case_procedure"].join(exams, F.col("cx_key") == F.col("ex_serial")).join(cases, F.col("cx_ce_serial") == F.col("ce_serial"))
        .select("clinic_key", "day", F.greatest("day", "created").alias("known"), F.col("cx_quantity").alias("exams"), F.lit(None).cast(AMOUNT_SUM).alias("revenue"))
    )
    billed = tables["account_transact"].join(cases, F.col("at_source_key") == F.col("ce_serial")).select("at_serial", "clinic_key", "day", "created")
    lines = (
        tables["account_journal"].join(exams, F.col("jo_ref_key") == F.col("ex_serial")).join(billed, F.col("jo_at_serial") == F.col("at_serial"))
        .select("clinic_key", "day", F.greatest("day", "created", day_of("jo_posted")).alias("known"), F.lit(None).cast("int").alias("exams"), F.col("jo_amount").alias("revenue"))
    )

    def added(rows: DataFrame) -> DataFrame:
        """Sums per clinic and first run that saw them, all and those of days before that run's own week."""
        week = F.greatest(F.ceil(F.date_diff("known", F.lit(first)) / 7), F.lit(0)).cast("int")
        seen = rows.where(F.col("known") <= F.lit(run.as_of)).withColumn("week", week)
        earlier = (F.col("week") > 0) & (F.date_diff("day", F.lit(first)) <= 7 * (F.col("week") - 1))
        return seen.groupBy("clinic_key", "week").agg(
            F.sum("exams").alias("exams"), F.sum("revenue").alias("revenue"),
            F.sum(F.when(earlier, F.col("exams"))).alias("exams_restated"), F.sum(F.when(earlier, F.col("revenue"))).alias("revenue_restated"),
        )

    runs = tables["clinics"].select(F.col("sl_key").alias("clinic_key"), F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
    measures = {"exams": "long", "revenue": AMOUNT_SUM, "exams_restated": "long", "revenue_restated": AMOUNT_SUM}
    both = added(procedures).unionByName(added(lines)).groupBy("clinic_key", "week").agg(*(F.sum(m).alias(m) for m in measures))
    so_far = Window.partitionBy("clinic_key").orderBy("week")
    values = {m: F.sum(m).over(so_far) if m in ("exams", "revenue") else F.col(m) for m in measures}
    return runs.join(both, ["clinic_key", "week"], "left").select(
        F.date_add(F.lit(first), F.col("week") * 7).alias("run_date"), "clinic_key",
        *(F.coalesce(v, F.lit(0)).cast(measures[m]).alias(m) for m, v in values.items()),
    )


def unbilled_exams(tables, run: ReportRun) -> DataFrame:
    """Exams performed this fiscal year, per case and exam, that no journal line of the case bills.

    A line bills an exam whatever its amount and posting time. ``case_billed`` says whether the case has any line.
    """
    cases = tables["case_event"].where(facts.current_window(run).condition("ce_start")).select(
        "ce_serial", day_of("ce_start").alias("ce_start"), norm_code("ce_site").alias("ce_site"), "ce_status"
    )
    exams = broadcast_small(tables["exams"].select("ex_serial", norm_code("ex_type").alias("ex_type")))
    performed = (
        tables["case_procedure"].join(exams, F.col("cx_key") == F.col("ex_serial")).join(cases, F.col("cx_ce_serial") == F.col("ce_serial"))
        .groupBy("ce_serial", "ex_serial", "ce_start", "ce_site", "ex_type", "ce_status").agg(F.sum("cx_quantity").alias("quantity")).where("quantity > 0")
    )
    transactions = tables["account_transact"].select("at_serial", F.col("at_source_key").alias("ce_serial")).join(cases.select("ce_serial"), "ce_serial")
    billed = (
        tables["account_journal"].select("jo_at_serial", F.col("jo_ref_key").alias("ex_serial"))
        .join(transactions, F.col("jo_at_serial") == F.col("at_serial")).select("ce_serial", "ex_serial").distinct()
    )
    any_line = billed.select("ce_serial").distinct().withColumn("case_billed", F.lit(True))
    return performed.join(billed, ["ce_serial", "ex_serial"], "left_anti").join(any_line, "ce_serial", "left").select(
        "ce_serial", "ex_serial", "ce_start", "ce_site", "ex_type", "ce_status", "quantity", F.coalesce("case_billed", F.lit(False)).alias("case_billed")
    )
