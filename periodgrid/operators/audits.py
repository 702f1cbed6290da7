"""Data-quality audits: rows the reporting joins lose, duplicates that multiply
rows, code spellings, calendar gaps and the output contract.

Every audit runs over whole tables. Duplicate checks group with partial
aggregation (min, max and counts), so a group of copies holding a large share
of the rows is combined on each task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.functions import norm_code
from periodgrid.operators.joins import broadcast_small
from periodgrid.schemas import AMOUNT_SUM, SNAPSHOT, SNAPSHOT_WIDTHS


def _first_reason(pairs: list[tuple[F.Column, str]]) -> F.Column:
    expr = None
    for cond, reason in pairs:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def volume_lost_in_joins(tables) -> DataFrame:
    """Procedure rows that never reach volume: ``no_case``, ``no_start``, ``no_exam``."""
    cases = tables["case_event"].select("ce_serial", "ce_start", F.lit(True).alias("has_case"))
    exams = broadcast_small(tables["exams"].select("ex_serial", F.lit(True).alias("has_exam")))
    rows = (
        tables["case_procedure"]
        .select("cx_ce_serial", "cx_key", "cx_quantity")
        .join(exams, F.col("cx_key") == F.col("ex_serial"), "left")
        .join(cases, F.col("cx_ce_serial") == F.col("ce_serial"), "left")
    )
    reason = _first_reason(
        [
            (F.col("has_case").isNull(), "no_case"),
            (F.col("ce_start").isNull(), "no_start"),
            (F.col("has_exam").isNull(), "no_exam"),
        ]
    )
    return (
        rows.select(reason.alias("reason"), "cx_quantity")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count("*").alias("procedure_rows"), F.sum("cx_quantity").cast(T.LongType()).alias("quantity"))
    )


def revenue_lost_in_joins(tables) -> DataFrame:
    """Journal lines that never reach revenue: ``no_transaction``, ``no_case``,
    ``no_start``, ``no_exam``."""
    cases = tables["case_event"].select("ce_serial", "ce_start", F.lit(True).alias("has_case"))
    tx = (
        tables["account_transact"]
        .select("at_serial", "at_source_key", F.lit(True).alias("has_tx"))
        .join(cases, F.col("at_source_key") == F.col("ce_serial"), "left")
        .select("at_serial", "has_tx", "has_case", "ce_start")
    )
    exams = broadcast_small(tables["exams"].select("ex_serial", F.lit(True).alias("has_exam")))
    rows = (
        tables["account_journal"]
        .select("jo_at_serial", "jo_ref_key", "jo_amount")
        .join(exams, F.col("jo_ref_key") == F.col("ex_serial"), "left")
        .join(tx, F.col("jo_at_serial") == F.col("at_serial"), "left")
    )
    reason = _first_reason(
        [
            (F.col("has_tx").isNull(), "no_transaction"),
            (F.col("has_case").isNull(), "no_case"),
            (F.col("ce_start").isNull(), "no_start"),
            (F.col("has_exam").isNull(), "no_exam"),
        ]
    )
    return (
        rows.select(reason.alias("reason"), "jo_amount")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count("*").alias("lines"), F.sum("jo_amount").cast(AMOUNT_SUM).alias("amount"))
    )


def _copies(df: DataFrame, key: str, columns: list[str], what: str, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """Keys held by two or more rows, failing when copies disagree in any column.

    ``columns`` are compared by their minimum and maximum and reported;
    ``text_columns`` are compared through a 64-bit hash of each value, so every
    aggregation buffer has a fixed width and the check runs as a hash
    aggregation that combines copies on each task before the shuffle. NULLs are
    compared by counting the non-NULL values.
    """
    checked = [(c, F.col(c)) for c in columns] + [(c, F.xxhash64(c)) for c in text_columns]
    aggs = [F.count("*").alias("copies")]
    for name, value in checked:
        aggs += [
            F.min(value).alias(f"min_{name}"),
            F.max(value).alias(f"max_{name}"),
            F.count(name).alias(f"n_{name}"),
        ]
    g = df.groupBy(key).agg(*aggs).where(F.col("copies") >= 2)
    disagree = None
    for name, _ in checked:
        d = (F.col(f"min_{name}") != F.col(f"max_{name}")) | (
            (F.col(f"n_{name}") != 0) & (F.col(f"n_{name}") != F.col("copies"))
        )
        d = F.coalesce(d, F.lit(False))
        disagree = d if disagree is None else disagree | d
    # The check sits in a column every caller keeps, so pruning cannot drop it.
    copies = F.when(
        disagree, F.raise_error(F.concat(F.lit(f"copies of {what} "), F.col(key).cast("string"), F.lit(" disagree")))
    ).otherwise(F.col("copies"))
    return g.select(key, copies.cast(T.LongType()).alias("copies"), *(F.col(f"min_{c}").alias(c) for c in columns))


def duplicate_procedure_rows(procedures: DataFrame) -> DataFrame:
    """Procedure ids delivered more than once, with the volume the copies add."""
    g = _copies(procedures, "cx_serial", ["cx_ce_serial", "cx_key", "cx_quantity"], "cx_serial")
    return g.select(
        "cx_serial",
        "copies",
        "cx_ce_serial",
        "cx_key",
        "cx_quantity",
        (F.col("cx_quantity").cast(T.LongType()) * (F.col("copies") - 1)).alias("excess_quantity"),
    )


def journal_duplicate_lines(journal: DataFrame) -> DataFrame:
    """Journal line ids loaded more than once, with the revenue the copies add."""
    cols = ["jo_at_serial", "jo_ref_key", "jo_amount", "jo_posted"]
    g = _copies(journal, "jo_serial", cols, "jo_serial", text_columns=("jo_account", "jo_memo"))
    return g.select(
        "jo_serial",
        "copies",
        "jo_at_serial",
        "jo_ref_key",
        "jo_amount",
        "jo_posted",
        (F.col("jo_amount") * (F.col("copies") - 1)).cast(AMOUNT_SUM).alias("excess_amount"),
    )


def site_code_spellings(case_event: DataFrame, clinics: DataFrame) -> DataFrame:
    """Every raw clinic code on cases, its normalised code and whether a clinic has it."""
    known = broadcast_small(clinics.select(F.col("sl_key").alias("known_key")).distinct())
    g = case_event.groupBy(F.col("ce_site").alias("ce_site_raw")).agg(F.count("*").alias("cases"))
    g = g.withColumn("code", norm_code("ce_site_raw"))
    return g.join(known, F.col("code") == F.col("known_key"), "left").select(
        "ce_site_raw", "code", "cases", F.col("known_key").isNotNull().alias("known")
    )


def exam_type_spellings(exams: DataFrame, procedures: DataFrame, modalities: DataFrame) -> DataFrame:
    """Every raw modality code of the catalogue with its exams, procedure rows and whether it is known."""
    per_exam = procedures.groupBy("cx_key").agg(F.count("*").alias("procedure_rows"))
    catalogue = exams.select("ex_serial", F.col("ex_type").alias("ex_type_raw"))
    rows = catalogue.join(per_exam, F.col("ex_serial") == F.col("cx_key"), "left")
    g = rows.groupBy("ex_type_raw").agg(
        F.count("*").alias("exams"), F.coalesce(F.sum("procedure_rows"), F.lit(0)).cast(T.LongType()).alias("procedure_rows")
    )
    known = broadcast_small(modalities.select(F.col("sl_key").alias("known_key")).distinct())
    g = g.withColumn("code", norm_code("ex_type_raw"))
    return g.join(known, F.col("code") == F.col("known_key"), "left").select(
        "ex_type_raw", "code", "exams", "procedure_rows", F.col("known_key").isNotNull().alias("known")
    )


def _unknown(df: DataFrame, site: str, modality: str, clinics: DataFrame, modalities: DataFrame) -> DataFrame:
    ck = broadcast_small(clinics.select(F.col("sl_key").alias("_ck")).distinct())
    mk = broadcast_small(modalities.select(F.col("sl_key").alias("_mk")).distinct())
    return (
        df.join(ck, F.col(site) == F.col("_ck"), "left")
        .join(mk, F.col(modality) == F.col("_mk"), "left")
        .where(F.col("_ck").isNull() | F.col("_mk").isNull())
        .drop("_ck", "_mk")
    )


def unmatched_fact_keys(current: DataFrame, aligned: DataFrame, clinics: DataFrame, modalities: DataFrame) -> DataFrame:
    """Current and aligned prior fact rows whose codes are missing from the dimensions."""
    cur = _unknown(current, "ce_site", "ex_type", clinics, modalities).select(
        F.lit("current_year").alias("extract"),
        F.col("ce_start").alias("date"),
        F.col("ce_site").alias("clinic_key"),
        F.col("ex_type").alias("modality_key"),
        "exams",
        "revenue",
    )
    pri = _unknown(aligned, "clinic_key", "modality_key", clinics, modalities).select(
        F.lit("prior_year").alias("extract"),
        "date",
        "clinic_key",
        "modality_key",
        F.col("exams_prior").alias("exams"),
        F.col("revenue_prior").alias("revenue"),
    )
    return cur.unionByName(pri)


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols))


def duplicate_keys(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Key values held by two or more rows of ``df`` (exact comparison)."""
    g = df.groupBy(*cols).agg(F.count("*").alias("occurrences")).where(F.col("occurrences") >= 2)
    return g.select(
        F.lit(table).alias("table_name"),
        F.lit("+".join(cols)).alias("key_name"),
        _key_text(cols).alias("key_value"),
        "occurrences",
    )


def duplicate_dimension_keys(tables, holidays: DataFrame) -> DataFrame:
    """Duplicate keys of the inputs joined without uniqueness checks."""
    parts = [
        duplicate_keys(tables["fiscal_dates"], "fiscal_dates", ["date_value"]),
        duplicate_keys(tables["clinics"], "clinics", ["sl_key"]),
        duplicate_keys(tables["clinics"], "clinics", ["clinic_short"]),
        duplicate_keys(tables["modalities"], "modalities", ["sl_key"]),
        duplicate_keys(tables["modalities"], "modalities", ["modality_short"]),
        duplicate_keys(tables["budget"], "budget", ["date", "clinic", "modality"]),
        duplicate_keys(holidays.where(F.col("holiday_date").isNotNull()), "public_holidays", ["holiday_date"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def budget_unmatched_rows(budget: DataFrame, spine: DataFrame, clinics: DataFrame, modalities: DataFrame) -> DataFrame:
    """Budget rows that reach no snapshot cell, with the first failing reason."""
    dates = broadcast_small(spine.select(F.col("date").alias("_d")))
    shorts = broadcast_small(clinics.select(F.col("clinic_short").alias("_c")).distinct())
    mods = broadcast_small(modalities.select(F.col("modality_short").alias("_m")).distinct())
    rows = (
        budget.join(dates, F.col("date") == F.col("_d"), "left")
        .join(shorts, F.col("clinic") == F.col("_c"), "left")
        .join(mods, F.col("modality") == F.col("_m"), "left")
    )
    reason = _first_reason([(F.col("_d").isNull(), "date"), (F.col("_c").isNull(), "clinic"), (F.col("_m").isNull(), "modality")])
    return rows.select(
        "date",
        "clinic",
        "modality",
        F.col("budget_exams_amount").alias("budget_exams"),
        F.col("budget_revenue_amount").alias("budget_revenue"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def calendar_gaps(calendar: DataFrame, current: DataFrame, aligned: DataFrame) -> DataFrame:
    """Dates inside the calendar's range that it lacks, and whether facts pull them in."""
    bounds = calendar.agg(F.min("date_value").alias("lo"), F.max("date_value").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    have = calendar.select(F.col("date_value").alias("date")).distinct()
    gaps = days.join(have, "date", "left_anti")
    fact_days = (
        current.select(F.col("ce_start").alias("_f")).unionByName(aligned.select(F.col("date").alias("_f"))).distinct()
    )
    return gaps.join(fact_days, F.col("date") == F.col("_f"), "left").select(
        "date", F.col("_f").isNotNull().alias("has_facts")
    )


CONTRACT_RULES = ("columns", "date_not_null", *(f"{c}_len" for c in SNAPSHOT_WIDTHS))


def columns_rule(df: DataFrame) -> int:
    """1 when names, order or types differ from the 24 declared columns, else 0."""
    declared = [(f.name, f.dataType) for f in SNAPSHOT.fields]
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    return 0 if declared == actual else 1


def contract_aggregates(snapshot: DataFrame) -> list[F.Column]:
    """``rows`` and the violation count of every data rule, as aggregates over the snapshot.

    ``date_not_null`` counts NULL dates; a width rule counts values longer than
    the column allows (characters, spaces included; NULL passes). A rule whose
    column is missing counts every row.
    """
    present = set(snapshot.columns)
    rows = F.count("*")
    aggs = [rows.alias("rows")]
    aggs.append((F.count_if(F.col("date").isNull()) if "date" in present else rows).alias("date_not_null"))
    for col, width in SNAPSHOT_WIDTHS.items():
        value = F.count_if(F.length(F.col(col).cast("string")) > width) if col in present else rows
        aggs.append(value.alias(f"{col}_len"))
    return aggs


def contract_violations(snapshot: DataFrame) -> DataFrame:
    """One row per rule of the reporting table's contract: ``rule, violations, passed``."""
    counts = snapshot.agg(*contract_aggregates(snapshot))
    exprs = [F.struct(F.lit("columns").alias("rule"), F.lit(columns_rule(snapshot)).cast(T.LongType()).alias("violations"))]
    for rule in CONTRACT_RULES[1:]:
        exprs.append(F.struct(F.lit(rule).alias("rule"), F.col(rule).cast(T.LongType()).alias("violations")))
    exploded = counts.select(F.explode(F.array(*exprs)).alias("r")).select("r.rule", "r.violations")
    return exploded.withColumn("passed", F.col("violations") == 0)


def reconciliation(current: DataFrame, aligned: DataFrame, budget: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Source and snapshot totals per measure, and their difference."""

    def total(col: str) -> F.Column:
        c = F.col(col).cast(T.DoubleType())
        return F.coalesce(F.sum(F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)), F.lit(0.0))

    sources = [
        ("exams", current, "exams"),
        ("revenue", current, "revenue"),
        ("exams_prior", aligned, "exams_prior"),
        ("revenue_prior", aligned, "revenue_prior"),
        ("budget_exams", budget, "budget_exams_amount"),
        ("budget_revenue", budget, "budget_revenue_amount"),
    ]
    src = None
    for measure, df, col in sources:
        part = df.agg(total(col).alias("source_total")).select(F.lit(measure).alias("measure"), "source_total")
        src = part if src is None else src.unionByName(part)
    measures = [m for m, _, _ in sources]
    snap = snapshot.agg(*(F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures))
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("snapshot_total")) for m in measures]
    snap_rows = snap.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    out = src.join(snap_rows, "measure")
    return out.withColumn("difference", F.col("snapshot_total") - F.col("source_total"))


def extract_load_audit(extracts: dict[str, tuple[DataFrame, list[str]]], lost: dict[str, DataFrame]) -> DataFrame:
    """Per extract: rows, emptiness, duplicate keys (NULL counts as one value) and lost rows.

    ``extracts`` maps an extract name to its frame and key columns; ``lost``
    maps an extract name to the rows the snapshot will lose.
    """
    parts = []
    for name, (df, keys) in extracts.items():
        g = df.groupBy(*keys).agg(F.count("*").alias("_n"))
        stats = g.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast(T.LongType()).alias("rows"),
            F.count("*").alias("_keys"),
        )
        lost_rows = lost[name].agg(F.count("*")).scalar() if name in lost else F.lit(0).cast(T.LongType())
        row = stats.select(
            F.lit(name).alias("extract"),
            "rows",
            (F.col("rows") - F.col("_keys")).alias("duplicate_keys"),
            lost_rows.alias("lost_rows"),
        )
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("extract", "rows", (F.col("rows") == 0).alias("is_empty"), "duplicate_keys", "lost_rows")


__all__ = [
    "budget_unmatched_rows",
    "calendar_gaps",
    "CONTRACT_RULES",
    "columns_rule",
    "contract_aggregates",
    "contract_violations",
    "duplicate_dimension_keys",
    "duplicate_keys",
    "duplicate_procedure_rows",
    "exam_type_spellings",
    "extract_load_audit",
    "journal_duplicate_lines",
    "reconciliation",
    "revenue_lost_in_joins",
    "site_code_spellings",
    "unmatched_fact_keys",
    "volume_lost_in_joins",
]
