"""Data-quality audit jobs over the input tables and the snapshot."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from periodgrid.operators import audits, calendar, prior_year, snapshot
from periodgrid.plans.common import open_run, year_facts
from periodgrid.schemas import AMOUNT_SUM, SNAPSHOT
from periodgrid.sources.conform import conform_extract

log = logging.getLogger(__name__)


def volume_lost_in_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure rows that never reach volume, by reason, over the whole history."""
    tables, _ = open_run(spark, tables_dir)
    return audits.volume_lost_in_joins(tables)


def revenue_lost_in_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines that never reach revenue, by reason, over the whole history."""
    tables, _ = open_run(spark, tables_dir)
    return audits.revenue_lost_in_joins(tables)


def duplicate_procedure_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure rows delivered more than once and the volume they add."""
    tables, _ = open_run(spark, tables_dir)
    return audits.duplicate_procedure_rows(tables["case_procedure"])


def journal_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines loaded more than once and the revenue they add."""
    tables, _ = open_run(spark, tables_dir)
    return audits.journal_duplicate_lines(tables["account_journal"])


def site_code_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clinic code as keyed on cases, normalised, and whether it is known."""
    tables, _ = open_run(spark, tables_dir)
    return audits.site_code_spellings(tables["case_event"], tables["clinics"])


def exam_type_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every modality code of the catalogue, its activity, and whether it is known."""
    tables, _ = open_run(spark, tables_dir)
    return audits.exam_type_spellings(tables["exams"], tables["case_procedure"], tables["modalities"])


def _year_parts(tables, run, with_revenue=True):
    current, prior = year_facts(tables, run, with_revenue)
    year = prior_year.current_year(current)
    return current, prior, prior_year.align_prior_year(prior, year)


def unmatched_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and aligned prior rows whose codes the dimensions lack."""
    tables, run = open_run(spark, tables_dir)
    current, _, aligned = _year_parts(tables, run)
    return audits.unmatched_fact_keys(current, aligned, tables["clinics"], tables["modalities"])


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held twice or more in inputs joined without uniqueness checks."""
    tables, _ = open_run(spark, tables_dir)
    return audits.duplicate_dimension_keys(tables, calendar.parse_holidays(tables["public_holidays"]))


def budget_unmatched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget rows that reach no snapshot cell, with the reason."""
    tables, run = open_run(spark, tables_dir)
    current, _, aligned = _year_parts(tables, run, with_revenue=False)
    spine = calendar.date_spine(tables["fiscal_dates"], current, aligned)
    return audits.budget_unmatched_rows(tables["budget"], spine, tables["clinics"], tables["modalities"])


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates the calendar lacks within its range, and whether facts pull them in."""
    tables, run = open_run(spark, tables_dir)
    current, _, aligned = _year_parts(tables, run, with_revenue=False)
    return audits.calendar_gaps(tables["fiscal_dates"], current, aligned)


def snapshot_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per measure in the sources and in the snapshot."""
    tables, run = open_run(spark, tables_dir)
    parts = snapshot.snapshot_inputs(tables, run, year_facts=year_facts(tables, run))
    budget = snapshot.budget_by_key(tables["budget"], tables["clinics"], tables["modalities"])
    snap = snapshot.assemble_snapshot(parts.grid, budget, parts.current, parts.aligned, parts.holidays)
    return audits.reconciliation(parts.current, parts.aligned, tables["budget"], snap)


def snapshot_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting table's contract rules checked over the snapshot."""
    tables, run = open_run(spark, tables_dir)
    return audits.contract_violations(snapshot.build_snapshot(tables, run, year_facts=year_facts(tables, run)))


def extract_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, emptiness, duplicate keys and lost rows of the seven extracts.

    The seven summary rows are logged: a warning for each empty extract and
    the audit's own shape.
    """
    tables, run = open_run(spark, tables_dir)
    current, prior = year_facts(tables, run)
    # An empty current year is a finding of this audit, so it must not fail the job.
    aligned = prior_year.align_prior_year(prior, prior_year.current_year(current, if_empty=run.fy_start.year))
    holidays = calendar.parse_holidays(tables["public_holidays"])
    extracts = {
        "dates": (tables["fiscal_dates"], ["date_value"]),
        "public_holidays": (holidays, ["holiday_date"]),
        "budget": (tables["budget"], ["date", "clinic", "modality"]),
        "clinics": (tables["clinics"], ["sl_key"]),
        "modality": (tables["modalities"], ["sl_key"]),
        "current_year": (current, ["ce_start", "ce_site", "ex_type"]),
        "prior_year": (aligned, ["date", "clinic_key", "modality_key"]),
    }
    unmatched = audits.unmatched_fact_keys(current, aligned, tables["clinics"], tables["modalities"])
    lost = {
        "current_year": unmatched.where(F.col("extract") == "current_year"),
        "prior_year": unmatched.where(F.col("extract") == "prior_year"),
    }
    audit = audits.extract_load_audit(extracts, lost)
    rows = audit.collect()
    for row in rows:
        if row["is_empty"]:
            log.warning("extract %s returned no rows", row["extract"])
    log.info("load audit: %d rows x %d columns", len(rows), len(audit.columns))
    return spark.createDataFrame(rows, audit.schema)


def _raw_extracts(tables, run) -> dict[str, DataFrame]:
    """The seven snapshot inputs as they are read."""
    current, prior = year_facts(tables, run)
    return {
        "dates": tables["fiscal_dates"],
        "public_holidays": tables["public_holidays"],
        "budget": tables["budget"],
        "clinics": tables["clinics"],
        "modality": tables["modalities"],
        "current_year": current,
        "prior_year": prior,
    }


def conformed_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven snapshot inputs as clean rows, before anything is aligned or joined.

    ``extract`` names the input. Columns have their snapshot names, dates are parsed, and
    NaN is NULL; columns that an input lacks are NULL.
    """
    tables, run = open_run(spark, tables_dir)
    sources = _raw_extracts(tables, run)
    sources["dates"] = calendar.period_flags(sources["dates"], run)
    types = {f.name: f.dataType for f in SNAPSHOT.fields} | {
        "exams": LongType(), "revenue": AMOUNT_SUM, "exams_prior": LongType(), "revenue_prior": AMOUNT_SUM
    }
    parts = []
    for name, df in sources.items():
        clean = conform_extract(df, name)
        columns = [(F.col(c) if c in clean.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        parts.append(clean.select(F.lit(name).alias("extract"), *columns))
    return reduce(DataFrame.unionByName, parts)


def extract_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven snapshot inputs read, renamed and date-parsed; one row per
    extract with its conformed columns, rows and unreadable dates."""
    sources = _raw_extracts(*open_run(spark, tables_dir))
    parts = []
    for name, df in sources.items():
        conformed = conform_extract(df, name)
        nulls = F.count_if(F.col("date").isNull()) if "date" in conformed.columns else F.lit(0)
        parts.append(
            conformed.agg(F.count("*").alias("rows"), nulls.cast("long").alias("null_dates")).select(
                F.lit(name).alias("extract"), F.lit(",".join(conformed.columns)).alias("columns"), "rows", "null_dates"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

