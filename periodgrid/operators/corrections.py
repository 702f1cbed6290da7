"""Proposals for figures that the snapshot loses or counts twice: unknown codes, shared budgets and unreported ledger lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodgrid.config import ReportRun
from periodgrid.functions import day_of, norm_code
from periodgrid.operators.joins import broadcast_small
from periodgrid.schemas import AMOUNT_SUM


def _shortened(code: F.Column) -> F.Column:
    """The code itself and all that remains of it without one of its characters. Two codes within one edit share one of these."""
    size = F.length(code)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, size)))
    return F.array_distinct(F.when(size > 0, F.concat(F.array(code), without)).otherwise(F.array(code)))


def nearest_codes(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs (``code``, ``candidate``) of an unknown and a known code exactly one inserted, removed or replaced character apart."""
    left = unknown.select("code", F.explode(_shortened(F.col("code"))).alias("form"))
    right = known.select("candidate", F.explode(_shortened(F.col("candidate"))).alias("form"))
    return left.join(right, "form").where(F.levenshtein("code", "candidate") == 1).select("code", "candidate").distinct()


def unknown_code_matches(unmatched: DataFrame, clinics: DataFrame, modalities: DataFrame) -> DataFrame:
    """For each unknown code of :func:`periodgrid.operators.audits.unmatched_fact_keys`, the known ones it may stand for, and what it carries.

    A code without a candidate has one row with a NULL candidate.
    """
    parts = []
    for kind, column, dimension in (("clinic", "clinic_key", clinics), ("modality", "modality_key", modalities)):
        known = dimension.select(F.col("sl_key").alias("candidate")).distinct()
        codes = (
            unmatched.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("code"))
            .agg(F.sum("exams").alias("exams"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
            .join(known.select(F.col("candidate").alias("code")), "code", "left_anti")
        )
        near = nearest_codes(codes, known)
        number = near.groupBy("code").agg(F.count("*").alias("candidates"))
        parts.append(codes.join(near, "code", "left").join(number, "code", "left").select(
            F.lit(kind).alias("kind"), "code", "candidate", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "exams", "revenue"))
    return parts[0].unionByName(parts[1])


def _shares(amount: F.Column, members: F.Column) -> F.Column:
    """``amount`` divided among ``members`` (clinic_key, weight) in whole cents by largest remainder, in the order of the members.

    A negative amount is divided like a positive one. Equal remainders favour the smaller key. Without any weight, all count alike.
    """
    cents = F.abs(F.round(amount, 2).cast(AMOUNT_SUM) * 100).cast("decimal(20,0)")
    total = F.aggregate(members, F.lit(0).cast("long"), lambda t, m: t + m["weight"])
    weight = lambda m: F.when(total > 0, m["weight"]).otherwise(1).cast("decimal(12,0)")
    whole = F.when(total > 0, total).otherwise(F.size(members)).cast("decimal(12,0)")
    parts = F.transform(members, lambda m: F.struct(
        (-((cents * weight(m)) % whole)).alias("left"), m["clinic_key"].alias("clinic_key"), F.floor(cents * weight(m) / whole).cast("decimal(20,0)").alias("cents")))
    given = F.aggregate(parts, F.lit(0).cast("decimal(20,0)"), lambda t, p: (t + p["cents"]).cast("decimal(20,0)"))
    ranked = F.transform(F.array_sort(parts), lambda p, i: F.struct(
        p["clinic_key"].alias("clinic_key"), ((p["cents"] + F.when(i < cents - given, 1).otherwise(0)) * F.signum(amount).cast("int") / 100).cast(AMOUNT_SUM).alias("share")))
    return F.map_from_entries(ranked)


def shared_budget_split(budget: DataFrame, clinics: DataFrame, modalities: DataFrame, prior: DataFrame) -> DataFrame:
    """Each budget row divided among the clinics that have its short name, by their exams of the modality in the prior year.

    The shares of a row add up to its amounts, rounded to cents. Missing amounts stay missing, and a row of an unknown clinic stays whole.
    """
    exams = (
        prior.groupBy(F.col("ce_site").alias("clinic_key"), "ex_type").agg(F.sum("exams").alias("exams"))
        .join(broadcast_small(modalities.select(F.col("sl_key").alias("ex_type"), F.col("modality_short").alias("modality"))), "ex_type")
        .groupBy("clinic_key", "modality").agg(F.sum("exams").alias("exams")).where("exams > 0")
    )
    weights = exams.groupBy("clinic_key").agg(F.map_from_entries(F.collect_list(F.struct("modality", "exams"))).alias("weights"))
    listed = clinics.select(F.col("sl_key").alias("clinic_key"), F.col("clinic_short").alias("clinic")).join(weights, "clinic_key", "left")
    groups = broadcast_small(listed.groupBy("clinic").agg(F.collect_list(F.struct("clinic_key", "weights")).alias("listed")))
    weight = lambda m: F.coalesce(F.try_element_at(m["weights"], F.col("modality")), F.lit(0)).cast("long")
    members = F.transform("listed", lambda m: F.struct(m["clinic_key"].alias("clinic_key"), weight(m).alias("weight")))
    amounts = {"budget_exams": "budget_exams_amount", "budget_revenue": "budget_revenue_amount"}
    rows = budget.join(groups, "clinic", "left").select("date", "clinic", "modality", members.alias("members"), *(F.nanvl(c, F.lit(None).cast("double")).alias(n) for n, c in amounts.items()))
    shared = rows.select("*", *(_shares(F.col(n), F.col("members")).alias(f"{n}_shares") for n in amounts)).select(
        "*", F.explode_outer(F.transform("members", lambda m: m["clinic_key"])).alias("clinic_key"))
    share = lambda n: F.when(F.col("clinic_key").isNull(), F.round(n, 2).cast(AMOUNT_SUM)).otherwise(F.try_element_at(F.col(f"{n}_shares"), F.col("clinic_key")))
    return shared.select("date", "clinic_key", "clinic", "modality", *(share(n).alias(n) for n in amounts))


def ledger_report_bridge(tables, run: ReportRun, volume_keys: DataFrame) -> DataFrame:
    """All journal lines by posting month, account and the first reason why the report of this fiscal year leaves them out, or ``reported``.

    ``volume_keys`` are the days and codes with volume in this fiscal year to date. Lines are summed per day and codes before they
    meet these, so no busy day or clinic is joined line by line.
    """
    cases = tables["case_event"].select("ce_serial", day_of("ce_start").alias("ce_start"), norm_code("ce_site").alias("ce_site"), F.lit(True).alias("has_case"))
    billed = tables["account_transact"].select("at_serial", "at_source_key", F.lit(True).alias("has_tx")).join(
        cases, F.col("at_source_key") == F.col("ce_serial"), "left")
    exams = broadcast_small(tables["exams"].select("ex_serial", norm_code("ex_type").alias("ex_type"), F.lit(True).alias("has_exam")))
    lines = tables["account_journal"].select("jo_at_serial", "jo_ref_key", "jo_amount", "jo_account", F.trunc("jo_posted", "month").alias("posted_month")).join(
        exams, F.col("jo_ref_key") == F.col("ex_serial"), "left").join(billed, F.col("jo_at_serial") == F.col("at_serial"), "left")
    lost = (
        F.when(F.col("has_tx").isNull(), "no_transaction").when(F.col("has_case").isNull(), "no_case")
        .when(F.col("ce_start").isNull(), "no_start").when(F.col("has_exam").isNull(), "no_exam")
        .when(F.col("ce_start") < F.lit(run.fy_start), "earlier_year").when(F.col("ce_start") > F.lit(run.as_of), "future")
    )
    key = ["ce_start", "ce_site", "ex_type"]
    summed = lines.withColumn("lost", lost).groupBy(
        "posted_month", "jo_account", "lost", *(F.when(F.col("lost").isNull(), F.col(k)).alias(k) for k in key)
    ).agg(F.count("*").alias("lines"), F.sum("jo_amount").alias("amount"))
    clinics, modalities = (
        broadcast_small(tables[t].select(F.col("sl_key").alias(k), F.lit(True).alias(f"has_{k}")).distinct()) for t, k in (("clinics", "ce_site"), ("modalities", "ex_type")))
    known = summed.join(clinics, "ce_site", "left").join(modalities, "ex_type", "left").join(
        volume_keys.select(*key, F.lit(True).alias("has_volume")), key, "left")
    status = F.coalesce(
        "lost", F.when(F.col("has_ce_site").isNull() | F.col("has_ex_type").isNull(), "unknown_code").when(F.col("has_volume").isNull(), "no_volume").otherwise("reported"))
    return known.groupBy("posted_month", "jo_account", status.alias("status")).agg(F.sum("lines").alias("lines"), F.sum("amount").cast(AMOUNT_SUM).alias("amount"))
