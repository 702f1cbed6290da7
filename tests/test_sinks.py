"""Publishing, CSV export, the folder table and the contract check. All rows
are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest

from periodgrid.operators.audits import contract_violations, duplicate_procedure_rows
from periodgrid.plans.publishing import CSV_OPTIONS, export_csv
from periodgrid.schemas import SNAPSHOT
from periodgrid.sinks.folder_table import CommitConflict, FolderTable
from periodgrid.sinks.jdbc_table import create_table_sql, swap_sql
from periodgrid.sinks.publish import ContractViolation, publish_snapshot
from periodgrid.sources.conform import conform_extract, export_types, rename_columns
from periodgrid.sources.jdbc import extract_name, load_named_sql
from tests.tables import d


def _row(clinic_key="A1", holiday=None, day="2025-01-10", exams=1.0):
    return (
        d(day) if day else None, 2025, 1, 10, "Friday", "January", 2, "FY24/25", 28, 0, 1,
        clinic_key, "ALPHA", "Alpha, \"north\"\nsite", "CT", "CT", "Computed tomography",
        1.5, 10.0, exams, 20.0, 0.0, 0.0, holiday,
    )


def _snap(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT)


def _target(spark, fmt="parquet", options=None):
    return FolderTable(spark, tempfile.mkdtemp(prefix="pg-target-") + "/table", fmt=fmt, options=options)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_replaces_in_full_and_reruns_do_not_double(spark):
    target = _target(spark)
    first = _snap(spark, [_row("A1"), _row("A2")])
    report = publish_snapshot(first, target)
    assert report.written and report.rows_written == 2
    publish_snapshot(first, target)
    assert _rows(target.read(SNAPSHOT)) == _rows(first)
    second = _snap(spark, [_row("B1")])
    publish_snapshot(second, target)
    assert _rows(target.read(SNAPSHOT)) == _rows(second)


def test_publish_creates_the_target_and_skips_an_empty_snapshot(spark):
    target = _target(spark)
    report = publish_snapshot(_snap(spark, []), target)
    assert not report.written
    assert target.exists() and target.read(SNAPSHOT).count() == 0
    publish_snapshot(_snap(spark, [_row()]), target)
    publish_snapshot(_snap(spark, []), target)
    assert target.read(SNAPSHOT).count() == 1


def test_a_refused_snapshot_leaves_no_files(spark, tmp_path):
    target = FolderTable(spark, str(tmp_path / "table"))
    publish_snapshot(_snap(spark, [_row("A1")]), target)
    for refused in ([_row("A" * 11), _row("A2")], []):
        try:
            publish_snapshot(_snap(spark, refused), target)
        except ContractViolation as problem:
            assert "clinic_key_len': 1" in str(problem)
    assert len(list((tmp_path / "table").glob("v-*"))) == len(target.commits()) == 1


def test_an_export_replaces_the_files_of_the_one_before(spark, tmp_path):
    folder = str(tmp_path / "csv")
    for key in ("A1", "A2", "A3"):
        target = FolderTable(spark, folder, fmt="csv", options=CSV_OPTIONS, hide_replaced=True)
        export_csv(_snap(spark, [_row(key)]), target)
        whole = spark.read.options(**CSV_OPTIONS, header=True, recursiveFileLookup=True, pathGlobFilter="*.csv").csv(folder)
        assert [r.clinic_key for r in whole.collect()] == [key]
    assert [r.clinic_key for r in target.read(SNAPSHOT, target.commits()[0]).collect()] == ["A1"]


def test_contract_failure_keeps_the_old_rows(spark):
    target = _target(spark)
    good = _snap(spark, [_row()])
    publish_snapshot(good, target)
    with pytest.raises(ContractViolation):
        publish_snapshot(_snap(spark, [_row("A1234567890")]), target)
    nullable = SNAPSHOT.fields[0].__class__("date", SNAPSHOT.fields[0].dataType, True)
    schema = SNAPSHOT.__class__([nullable, *SNAPSHOT.fields[1:]])
    with pytest.raises(ContractViolation):
        publish_snapshot(spark.createDataFrame([_row(day=None)], schema), target)
    assert _rows(target.read(SNAPSHOT)) == _rows(good)


def test_contract_rules(spark):
    rules = {r.rule: (r.violations, r.passed) for r in contract_violations(_snap(spark, [_row("A" * 11)])).collect()}
    assert rules["clinic_key_len"] == (1, False)
    assert rules["columns"] == (0, True) and rules["date_not_null"] == (0, True)
    assert len(rules) == 12
    renamed = _snap(spark, [_row()]).withColumnRenamed("clinic", "clinic_name")
    assert {r.rule: r.violations for r in contract_violations(renamed).collect()}["columns"] == 1


def test_commits_are_exclusive(spark):
    target = _target(spark)
    target.create_if_absent(SNAPSHOT)
    stale = target.latest()
    target.replace(_snap(spark, [_row()]))
    with pytest.raises(CommitConflict):
        target._commit("v-other", None, 0, stale)


def test_csv_round_trip_keeps_quotes_line_breaks_and_spaces(spark):
    target = _target(spark, "csv", CSV_OPTIONS)
    snap = _snap(spark, [_row(holiday="Regatta Day "), _row("A2", holiday=None)])
    back = export_csv(snap, target)
    assert _rows(back) == _rows(snap)
    export_csv(snap, target)
    assert target.read(SNAPSHOT).count() == 2
    version = target.latest().version
    first_line = spark.read.text(f"{target.path}/{version}").first()[0]
    assert first_line == ",".join(SNAPSHOT.fieldNames())


def test_rename_without_chaining_and_dotted_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, `x.amount` int")
    out = rename_columns(df, {"a": "b", "b": "c", "x.amount": "x", "missing": "y"})
    assert out.columns == ["b", "c", "x"]


def test_conform_parses_dates_and_clears_nan(spark):
    df = spark.createDataFrame(
        [("2025-01-01", 1.0), ("TBC", float("nan"))], "date_value string, budget_revenue_amount double"
    )
    rows = conform_extract(df, "public_holidays").collect()
    assert rows[0].date == d("2025-01-01") and rows[1].date is None
    assert rows[1].budget_revenue_amount is None


def test_disagreeing_copies_fail(spark):
    ok = spark.createDataFrame([(1, 10, 100, 1), (1, 10, 100, 1), (2, 11, 100, None), (2, 11, 100, None)],
                               "cx_serial long, cx_ce_serial long, cx_key long, cx_quantity int")
    got = {r.cx_serial: (r.copies, r.excess_quantity) for r in duplicate_procedure_rows(ok).collect()}
    assert got == {1: (2, 1), 2: (2, None)}
    bad = spark.createDataFrame([(1, 10, 100, 1), (1, 10, 100, 2)], ok.schema)
    with pytest.raises(Exception, match="disagree"):
        duplicate_procedure_rows(bad).collect()


def test_reporting_table_sql():
    ddl = create_table_sql("weekly_snapshot", {"modality": "VARCHAR(100)"})
    assert ddl.startswith('CREATE TABLE weekly_snapshot ("date" DATE NOT NULL, "year" INT')
    assert '"modality" VARCHAR(100)' in ddl and '"public_holiday" VARCHAR(50))' in ddl
    delete, insert = swap_sql("weekly_snapshot", "stage_1", {"clinic": "VARCHAR(100)"})
    assert delete == "DELETE FROM weekly_snapshot"
    assert 'CAST("clinic" AS VARCHAR(100))' in insert and insert.endswith("FROM stage_1")


def test_snapshot_schema_has_the_declared_columns():
    assert len(SNAPSHOT.fields) == 24 and not SNAPSHOT["date"].nullable


def test_export_types(spark):
    out = export_types(_snap(spark, [_row()]), ("exams", "revenue"))
    row = out.first()
    assert row.date == "2025-01-10" and isinstance(row.exams, float)


def test_named_sql_extracts(spark):
    frames = load_named_sql(spark, {"fetch_one.sql": "SELECT 1 AS x", "fetch_two.sql": "SELECT x + 1 AS y FROM fetch_one"})
    assert extract_name("fetch_budget.sql") == "fetch_budget"
    assert frames["fetch_two"].first().y == 2


def test_disagreeing_text_in_journal_copies_fails(spark):
    from periodgrid.operators.audits import journal_duplicate_lines
    from tests.tables import journal_rows

    rows = journal_rows((1, 10, 100, 5), (1, 10, 100, 5), (2, 11, 100, None), (2, 11, 100, None))
    ok = spark.createDataFrame(rows, "jo_serial long, jo_at_serial long, jo_ref_key long, jo_amount decimal(18,2), "
                               "jo_account string, jo_posted timestamp_ntz, jo_memo string")
    got = {r.jo_serial: (r.copies, r.excess_amount) for r in journal_duplicate_lines(ok).collect()}
    assert got[1][0] == 2 and float(got[1][1]) == 5.0 and got[2] == (2, None)
    # made-up copies that differ only in their memo text
    memo = [rows[0], (*rows[1][:6], "changed memo")]
    with pytest.raises(Exception, match="disagree"):
        journal_duplicate_lines(spark.createDataFrame(memo, ok.schema)).collect()


def test_own_old_versions_are_removed_when_asked(spark):
    import os

    path = tempfile.mkdtemp(prefix="pg-keep-") + "/table"
    first = FolderTable(spark, path)
    first.replace(_snap(spark, [_row("A1")]))
    own = FolderTable(spark, path, keep_own=1)
    for key in ("B1", "B2", "B3"):
        own.replace(_snap(spark, [_row(key)]))
    versions = sorted(v for v in os.listdir(path) if v.startswith("v-"))
    # the version of the other run stays; of this run's three, only the newest
    assert len(versions) == 2 and first.commits()[0].version in versions
    assert [r.clinic_key for r in own.read(SNAPSHOT).collect()] == ["B3"]
