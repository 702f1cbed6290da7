"""Interrupted commits, grown tables, exact dates and jobs that leave the journal alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from periodgrid.functions.dates import parse_typed_date
from periodgrid.operators.joins import proven_small
from periodgrid.plans import publishing, snapshot
from periodgrid.sinks.folder_table import CommitConflict, FolderTable


def test_stop_before_the_commit_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    table = FolderTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(3), batch=1)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(FolderTable, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.replace(spark.range(5), batch=2)
    assert table.last_batch() == 1 and table.read().count() == 3
    table.replace(spark.range(7), batch=2)
    assert table.last_batch() == 2 and table.read().count() == 7


def test_a_commit_is_never_overwritten(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "t"))
    first = table.replace(spark.range(3))
    with pytest.raises(CommitConflict):
        table._commit("v-other", None, None, None)
    assert table.latest() == first


def test_a_table_that_grew_is_counted_again(spark, tmp_path):
    path = str(tmp_path / "grows")
    spark.range(10).write.parquet(path)
    assert proven_small(spark.read.parquet(path), max_rows=100)
    spark.range(5000).write.mode("append").parquet(path)
    assert not proven_small(spark.read.parquet(path), max_rows=100)


def test_typed_date_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2025-01-27",), ("2025-01-27\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_typed_date("t")).collect()] == [False, True]


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = [("a", 1), ("", 2), (None, 3), ('q"\n,', 4)]
    table = FolderTable(
        spark, str(tmp_path / "csv"), fmt="csv", options=publishing.CSV_OPTIONS, read_options=publishing.CSV_READ_OPTIONS
    )
    back = publishing.export_csv(spark.createDataFrame(rows, "t string, n int"), table)
    assert [tuple(r) for r in back.orderBy("n").collect()] == rows


@pytest.mark.parametrize("job", [snapshot.date_spine, snapshot.dense_grid, snapshot.budget_without_activity])
def test_jobs_on_dates_and_volume_do_not_read_the_journal(spark, data_dir, job, monkeypatch):
    read = []
    from periodgrid.sources import tables

    original = tables.read_table
    monkeypatch.setattr(tables, "read_table", lambda s, folder, name: read.append(name) or original(s, folder, name))
    assert job(spark, f"{data_dir}/sf0.001").select(F.count("*")).first()[0] > 0
    assert "case_procedure" in read and "account_journal" not in read
