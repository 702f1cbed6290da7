"""Streams over the operational tables split into arriving files: after every
file the result equals the batch job over the rows received so far, and a
restart from the checkpoint neither loses nor double counts rows."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from periodgrid.config import ReportRun
from periodgrid.operators import facts, snapshot
from periodgrid.schemas import SNAPSHOT
from periodgrid.sinks.monthly_snapshot import store_snapshot, stored_snapshot
from periodgrid.sources.tables import TableSet
from periodgrid.streaming import daily_streams as ds
from periodgrid.streaming import running_sums
from periodgrid.streaming.snapshot_refresh import refresh_batches, stream_snapshot_refresh
from tests.compare import multiset
from tests.tables import calendar_rows, case_rows, exam_rows, make_tables, procedure_rows

RUN = ReportRun("2025-06-15")


def _chunks(df, parts):
    """The rows of ``df`` in file order, cut into ``parts`` arrivals."""
    ordered = df.coalesce(1).collect()
    size = -(-len(ordered) // parts)
    return [ordered[i * size : (i + 1) * size] for i in range(parts)]


def _arrive(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _split(spark, df, parts, folder):
    """Write ``df`` as ``parts`` files in file order."""
    os.makedirs(folder)
    for i, rows in enumerate(_chunks(df, parts)):
        _arrive(spark, rows, df.schema, folder, i)
    return [f"{folder}/part-{i:03d}" for i in range(parts)]


def _tables(spark, data_dir):
    return TableSet(spark, f"{data_dir}/sf0.001")


def _batches(spark, changes):
    """Rows that each micro-batch wrote, by batch."""
    rows = spark.read.parquet(changes).collect()
    return {b: [r for r in rows if r["batch"] == b] for b in {r["batch"] for r in rows}}


def test_revenue_stream_restarts_without_loss(spark, data_dir):
    tables = _tables(spark, data_dir)
    work = tempfile.mkdtemp(prefix="pg-stream-")
    arrivals, changes = f"{work}/arrivals", f"{work}/changes"
    os.makedirs(arrivals)
    journal = tables["account_journal"]
    window = facts.trailing_window(RUN)
    cols = [*facts.KEY, "revenue"]
    for i, rows in enumerate(_chunks(journal, 3)):
        # one arrival per run; each run restarts from the same checkpoint
        _arrive(spark, rows, journal.schema, arrivals, i)
        lines = ds.read_stream(spark, arrivals, "account_journal", recursive=True)
        running_sums.stream_daily_revenue(lines, tables, window, changes, f"{work}/checkpoint").awaitTermination()
        received = spark.read.schema(journal.schema).parquet(*[f"{arrivals}/part-{j:03d}" for j in range(i + 1)])
        batch = facts.daily_revenue(tables.with_tables(account_journal=received), window)
        assert multiset(running_sums.current_sums(spark, changes, "revenue").collect(), cols) == multiset(batch.collect(), cols)


def _small_volume(spark, work):
    """Two cases on different days, and a function that lets procedure rows arrive and runs the stream."""
    tables = make_tables(spark, case_event=case_rows((1, "2025-03-03 09:00", "A"), (2, "2025-03-04 09:00", None)), exams=exam_rows((7, "CT")))
    arrivals = f"{work}/arrivals"
    os.makedirs(arrivals)
    schema = tables["case_procedure"].schema

    def arrive(number, *rows):
        _arrive(spark, procedure_rows(*rows), schema, arrivals, number)
        run()

    def run():
        procedures = ds.read_stream(spark, arrivals, "case_procedure", recursive=True)
        running_sums.stream_daily_volume(procedures, tables, facts.trailing_window(RUN), f"{work}/changes", f"{work}/checkpoint").awaitTermination()

    return arrive, run


def test_a_batch_writes_only_the_days_it_touches(spark, tmp_path):
    arrive, _ = _small_volume(spark, tmp_path)
    arrive(0, (1, 1, 7, 2), (2, 2, 7, 5))
    arrive(1, (3, 1, 7, 1), (4, 1, 7, None))
    written = list(_batches(spark, f"{tmp_path}/changes").values())
    assert [sorted((str(r["ce_start"]), r["exams"]) for r in rows) for rows in written if rows] == [
        [("2025-03-03", 2), ("2025-03-04", 5)],
        [("2025-03-03", 3)],
    ]
    now = running_sums.current_sums(spark, f"{tmp_path}/changes", "exams").collect()
    assert {(str(r["ce_start"]), r["ce_site"], r["exams"]) for r in now} == {("2025-03-03", "A", 3), ("2025-03-04", None, 5)}


def test_a_batch_repeated_after_a_stop_counts_once(spark, tmp_path):
    arrive, run = _small_volume(spark, tmp_path)
    arrive(0, (1, 1, 7, 2))
    arrive(1, (2, 1, 7, 4))
    # Without the mark that the last batch is complete, the stream has to repeat it.
    commits = tmp_path / "checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    run()
    written = _batches(spark, f"{tmp_path}/changes")
    assert max(len(rows) for rows in written.values()) == 2
    now = running_sums.current_sums(spark, f"{tmp_path}/changes", "exams").collect()
    assert [r["exams"] for r in now] == [6]


def test_fact_merge_stream_equals_full_fact(spark, data_dir):
    tables = _tables(spark, data_dir)
    work = tempfile.mkdtemp(prefix="pg-merge-")
    procs = _split(spark, tables["case_procedure"], 2, f"{work}/procs")
    lines = _split(spark, tables["account_journal"], 2, f"{work}/lines")
    window = facts.trailing_window(RUN)
    p_src = ds.read_stream(spark, f"{work}/procs", "case_procedure", max_files_per_trigger=1, recursive=True)
    l_src = ds.read_stream(spark, f"{work}/lines", "account_journal", max_files_per_trigger=1, recursive=True)
    running_sums.stream_daily_fact(p_src, l_src, tables, window, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    got = running_sums.current_fact(spark, f"{work}/changes")
    want = facts.daily_fact(tables, window, how="full")
    assert len(procs) == 2 and len(lines) == 2
    assert multiset(got.collect(), got.columns) == multiset(want.collect(), got.columns)


def _files(folder):
    """Data files below ``folder`` by partition."""
    return {part.name: sorted(f.name for f in part.glob("*.parquet")) for part in Path(folder).glob("*=*")}


def test_snapshot_refresh_equals_full_snapshot_after_each_arrival(spark, data_dir, tmp_path):
    tables = _tables(spark, data_dir)
    procs, journal = tables["case_procedure"], tables["account_journal"]
    p_chunks, j_chunks = _chunks(procs, 4), _chunks(journal, 4)
    arrived, sums, target = f"{tmp_path}/arrived", f"{tmp_path}/sums", f"{tmp_path}/snapshot"
    os.makedirs(f"{arrived}/procs")
    os.makedirs(f"{arrived}/lines")
    cols = SNAPSHOT.fieldNames()
    checked = 0
    for i in range(4):
        _arrive(spark, p_chunks[i], procs.schema, f"{arrived}/procs", i)
        _arrive(spark, j_chunks[i], journal.schema, f"{arrived}/lines", i)
        p_src = ds.read_stream(spark, f"{arrived}/procs", "case_procedure", recursive=True)
        l_src = ds.read_stream(spark, f"{arrived}/lines", "account_journal", recursive=True)
        stream_snapshot_refresh(p_src, l_src, tables, RUN, sums, target, f"{tmp_path}/checkpoint").awaitTermination()
        received = tables.with_tables(
            case_procedure=spark.read.schema(procs.schema).parquet(*[f"{arrived}/procs/part-{j:03d}" for j in range(i + 1)]),
            account_journal=spark.read.schema(journal.schema).parquet(*[f"{arrived}/lines/part-{j:03d}" for j in range(i + 1)]),
        )
        if facts.current_year_extract(received, RUN).isEmpty():
            assert not os.path.exists(target)
            continue
        want = snapshot.build_snapshot(received, RUN)
        assert multiset(stored_snapshot(spark, target).collect(), cols) == multiset(want.collect(), cols)
        checked += 1
    # the first refresh builds every date, later ones only the touched dates
    assert checked >= 2


def test_a_refresh_rebuilds_only_touched_dates_and_repeats_without_effect(spark, tmp_path):
    tables = make_tables(
        spark,
        case_event=case_rows((1, "2025-03-03 09:00", "A"), (2, "2024-02-29 09:00", "A"), (3, "2024-03-10 09:00", "A")),
        exams=exam_rows((7, "CT")),
        fiscal_dates=calendar_rows("2025-01-30", "2025-03-12"),
        clinics=[("A", "old", "made-up clinic")],
        modalities=[("CT", "ct", "made-up modality")],
    )
    renamed = tables.with_tables(clinics=spark.createDataFrame([("A", "new", "made-up clinic")], tables["clinics"].schema))
    sums, target = f"{tmp_path}/sums", f"{tmp_path}/snapshot"

    def arrive(tables, batch, *rows):
        """Months whose files changed when ``rows`` arrived."""
        procedures = spark.createDataFrame(procedure_rows(*rows), tables["case_procedure"].schema)
        before = _files(target)
        refresh_batches(sums, target, tables, RUN)(ds.arrivals(procedures, tables["account_journal"]), batch)
        return {part[-10:] for part, files in _files(target).items() if before.get(part) != files}

    def figures():
        rows = stored_snapshot(spark, target).where("exams + exams_prior > 0").collect()
        return {str(r["date"]): (r["exams"], r["exams_prior"]) for r in rows}

    assert arrive(tables, 0, (1, 3, 7, 4)) == set()  # a prior year alone has nothing to be compared with
    assert arrive(tables, 1, (2, 1, 7, 2)) == {"2025-01-01", "2025-02-01", "2025-03-01"}
    assert figures() == {"2025-03-03": (2, 0), "2025-03-10": (0, 4)}
    for _ in range(2):
        # The prior 29 February has no place in 2025, but the 28th is looked at again.
        assert arrive(renamed, 2, (3, 3, 7, 1), (4, 2, 7, 9)) == {"2025-02-01", "2025-03-01"}
        assert figures() == {"2025-03-03": (2, 0), "2025-03-10": (0, 5)}
        rows = stored_snapshot(spark, target).collect()
        assert len(rows) == 42 and {str(r["date"]) for r in rows if r["clinic"] == "new"} == {"2025-02-28", "2025-03-10"}
    assert arrive(renamed, 3) == set()


def test_a_slice_of_the_stored_snapshot_reads_only_its_months(spark, data_dir, tmp_path):
    from periodgrid.plans import snapshot as jobs

    folder = f"{data_dir}/sf0.001"
    store_snapshot(jobs.snapshot_frame(spark, folder), f"{tmp_path}/snapshot")
    stored = jobs.snapshot_slice(spark, folder, stored=f"{tmp_path}/snapshot")
    plan = spark._jvm.PythonSQLUtils.explainString(stored._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [month_start" in plan and "GreaterThanOrEqual(date,2025-02-24)" in plan
    assert "case_event" not in plan and "account_journal" not in plan
    want = jobs.snapshot_slice(spark, folder).collect()
    assert want and multiset(stored.collect(), stored.columns) == multiset(want, stored.columns)
