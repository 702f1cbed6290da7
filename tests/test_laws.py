"""Laws the jobs obey on the shared test tables: totals that must be preserved,
row counts that follow from the inputs, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from periodgrid.plans import daily, snapshot
from periodgrid.plans.common import open_run
from tests.compare import diff


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_leap_merge_preserves_prior_totals(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    merged = snapshot.prior_year_leap_merge(spark, folder)
    prior = daily.prior_year_extract(spark, folder)
    assert _total(merged, "exams_prior") == _total(prior, "exams")
    assert _total(merged, "revenue_prior") == _total(prior, "revenue")


def test_full_fact_keeps_both_sides_totals(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    full = daily.daily_fact_full(spark, folder)
    assert _total(full, "exams") == _total(daily.daily_volume(spark, folder), "exams")
    assert _total(full, "revenue") == _total(daily.daily_revenue(spark, folder), "revenue")


def test_grid_row_count_law(spark, data_dir):
    folder = f"{data_dir}/odd"
    tables, _ = open_run(spark, folder)
    spine = snapshot.date_spine(spark, folder)
    per_date = tables["fiscal_dates"].groupBy(F.col("date_value").alias("date")).count()
    cells = tables["clinics"].count() * tables["modalities"].count()
    expected = (
        spine.join(per_date, "date", "left").select(F.greatest(F.coalesce("count", F.lit(0)), F.lit(1)).alias("n"))
        .agg(F.sum("n"))
        .first()[0]
        * cells
    )
    assert snapshot.dense_grid(spark, folder).count() == expected


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = snapshot.mtd_fytd_summary(spark, folder)
        few_rows = few.collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many_rows = snapshot.mtd_fytd_summary(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not diff(few_rows, [r.asDict() for r in many_rows], few.columns)


def test_spellings_sum_to_code_counts(spark, data_dir):
    from periodgrid.plans import audits

    folder = f"{data_dir}/odd"
    sp = audits.site_code_spellings(spark, folder)
    per_code = {r.code: r.n for r in sp.groupBy("code").agg(F.sum("cases").alias("n")).collect()}
    tables, _ = open_run(spark, folder)
    direct = {
        r.code: r.n
        for r in tables["case_event"].groupBy(F.trim(F.upper("ce_site")).alias("code")).agg(F.count("*").alias("n")).collect()
    }
    assert per_code == direct


def test_extract_conform_keeps_rows_and_renames(spark, data_dir):
    from periodgrid.plans import audits

    folder = f"{data_dir}/odd"
    tables, run = open_run(spark, folder)
    got = {r.extract: r for r in audits.extract_conform(spark, folder).collect()}
    assert got["dates"].rows == tables["fiscal_dates"].count()
    assert got["budget"].rows == tables["budget"].count()
    assert got["public_holidays"].rows == tables["public_holidays"].count()
    assert got["current_year"].rows == daily.current_year_extract(spark, folder).count()
    assert got["clinics"].columns == "clinic_key,clinic,clinic_description"
    assert got["budget"].columns.split(",")[-2:] == ["budget_exams", "budget_revenue"]
    assert got["prior_year"].columns == "date,clinic_key,modality_key,exams_prior,revenue_prior"
    # typed holiday dates that cannot be read become NULL dates
    unreadable = tables["public_holidays"].where(
        ~F.coalesce(F.col("date_value").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"), F.lit(False))
    ).count()
    assert got["public_holidays"].null_dates == unreadable


def test_hot_case_and_hot_transaction_are_counted_whole(spark):
    """One case holds a third of all procedure rows and one transaction a third
    of all journal lines (made-up rows); the daily fact equals a plain sum."""
    from periodgrid.config import ReportRun
    from periodgrid.operators import facts
    from tests.tables import case_rows, exam_rows, journal_rows, make_tables, transact_rows

    cases = [(i, f"2025-01-{1 + i % 28:02d} 09:00:00", "A" if i % 2 else "b ") for i in range(1, 301)]
    procs = [(10_000 + i, 1 if i < 300 else 2 + i % 299, 100 + i % 3, 1 + i % 2) for i in range(900)]
    txs = [(5_000 + i, i) for i in range(1, 301)]
    lines = [(20_000 + i, 5_001 if i < 400 else 5_002 + i % 299, 100 + i % 3, 1 + i % 7) for i in range(1200)]
    t = make_tables(
        spark,
        case_event=case_rows(*cases),
        case_procedure=procs,
        exams=exam_rows((100, "CT"), (101, "MR"), (102, "US")),
        account_transact=transact_rows(*txs),
        account_journal=journal_rows(*lines),
    )
    day = {c: start[:10] for c, start, _ in cases}
    site = {c: s.strip().upper() for c, _, s in cases}
    kind = {100: "CT", 101: "MR", 102: "US"}
    want_volume, want_revenue = {}, {}
    for _, case, exam, qty in procs:
        k = (day[case], site[case], kind[exam])
        want_volume[k] = want_volume.get(k, 0) + qty
    tx_case = dict(txs)
    for _, tx, exam, amount in lines:
        case = tx_case[tx]
        k = (day[case], site[case], kind[exam])
        want_revenue[k] = want_revenue.get(k, 0) + amount
    full = facts.daily_fact(t, facts.trailing_window(ReportRun("2025-06-15")), how="full").collect()
    got_volume = {(str(r.ce_start), r.ce_site, r.ex_type): r.exams for r in full if r.exams is not None}
    got_revenue = {(str(r.ce_start), r.ce_site, r.ex_type): float(r.revenue) for r in full if r.revenue is not None}
    assert got_volume == want_volume
    assert got_revenue == {k: float(v) for k, v in want_revenue.items()}
