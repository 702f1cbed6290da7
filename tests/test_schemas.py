"""Output column names and types of the jobs."""

from __future__ import annotations

import pytest

from periodgrid.plans import audits, daily, snapshot

FACT7 = "month int, day int, ce_start date, ce_site string, ex_type string, exams bigint, revenue decimal(28,2)"
EXTRACT = "ce_start date, ce_site string, ex_type string, exams bigint, revenue decimal(28,2)"
ALIGNED = "date date, clinic_key string, modality_key string, exams_prior bigint, revenue_prior decimal(28,2)"

SCHEMAS = {
    daily.daily_exam_revenue: FACT7,
    daily.daily_fact_normalized: FACT7,
    daily.daily_fact_full: FACT7,
    daily.daily_volume: "ce_start date, ce_site string, ex_type string, exams bigint",
    daily.daily_revenue: "ce_start date, ce_site string, ex_type string, revenue decimal(28,2)",
    daily.current_year_extract: EXTRACT,
    daily.prior_year_extract: EXTRACT,
    daily.current_year_detect: "current_year int, is_leap boolean",
    daily.revenue_per_exam: "ex_type string, year int, month int, exams bigint, revenue decimal(38,2), revenue_per_exam double",
    daily.future_dated_volume: "ce_site string, days bigint, exams bigint, revenue decimal(38,2)",
    daily.late_journal_lines: (
        "ce_start date, ce_site string, ex_type string, late_lines bigint, late_revenue decimal(28,2), "
        "first_posted timestamp_ntz"
    ),
    snapshot.prior_year_alignment: ALIGNED,
    snapshot.prior_year_leap_merge: ALIGNED,
    snapshot.period_flags: "date_value date, MTD int, FYTD int",
    snapshot.date_spine: "date date, in_calendar boolean",
    snapshot.holiday_date_parse: "date_value string, holiday_date date, public_holiday string",
    audits.volume_lost_in_joins: "reason string, procedure_rows bigint, quantity bigint",
    audits.revenue_lost_in_joins: "reason string, lines bigint, amount decimal(28,2)",
    audits.snapshot_contract_check: "rule string, violations bigint, passed boolean",
    audits.duplicate_dimension_keys: "table_name string, key_name string, key_value string, occurrences bigint",
}


def _types(ddl: str):
    return [tuple(part.strip().split(" ", 1)) for part in ddl.replace("decimal(28,2)", "decimal(28|2)").replace(
        "decimal(38,2)", "decimal(38|2)").split(",")]


@pytest.mark.parametrize("job", list(SCHEMAS), ids=lambda j: j.__name__)
def test_output_schema(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    got = [(f.name, f.dataType.simpleString().replace(",", "|")) for f in df.schema.fields]
    want = [(n, t.replace("integer", "int")) for n, t in _types(SCHEMAS[job])]
    assert got == want
