"""Tables stored in buckets give the same facts, without being shuffled for their joins."""

from __future__ import annotations

import pytest

from periodgrid.operators import facts
from periodgrid.sources.buckets import read_buckets, store_in_buckets
from periodgrid.sources.tables import TableSet
from tests.compare import multiset
from tests.tables import make_tables

BUCKETS = 8


@pytest.fixture
def no_small_joins(spark):
    """Keeps test tables from being broadcast only because they are small."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def _shuffled_by(df) -> set[str]:
    """Join keys of the operational tables by which the plan of ``df`` shuffles rows."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    keys = ("ce_serial", "cx_ce_serial", "at_source_key", "at_serial", "jo_at_serial")
    return {key for key in keys if f"hashpartitioning({key}#" in plan}


def test_bucketed_tables_join_without_a_shuffle(spark, data_dir, tmp_path, no_small_joins):
    plain = TableSet(spark, f"{data_dir}/sf0.001")
    store_in_buckets(plain, str(tmp_path), BUCKETS)
    stored = read_buckets(spark, str(tmp_path), BUCKETS, plain)
    everything = facts.DayWindow()
    assert _shuffled_by(facts.daily_volume(plain, everything)) == {"ce_serial", "cx_ce_serial"}
    assert _shuffled_by(facts.daily_volume(stored, everything)) == set()
    # Only the billed cases move, to the journal lines.
    assert _shuffled_by(facts.daily_revenue(stored, everything)) == {"at_serial"}
    want, got = (facts.daily_fact(tables, everything, how="full") for tables in (plain, stored))
    assert multiset(got.collect(), got.columns) == multiset(want.collect(), want.columns)


def test_another_session_reads_the_buckets(spark, data_dir, tmp_path):
    plain = TableSet(spark, f"{data_dir}/sf0.001")
    store_in_buckets(plain, str(tmp_path), BUCKETS)
    for table in spark.catalog.listTables():
        if "_buckets_" in table.name:
            spark.sql(f"DROP TABLE {table.name}")
    stored = read_buckets(spark, str(tmp_path), BUCKETS, plain)
    for name in ("case_event", "account_journal"):
        assert stored[name].schema == plain[name].schema
        assert stored[name].exceptAll(plain[name]).isEmpty() and stored[name].count() == plain[name].count()


def test_empty_tables_have_buckets(spark, tmp_path):
    empty = make_tables(spark)
    store_in_buckets(empty, str(tmp_path), BUCKETS)
    assert facts.daily_fact(read_buckets(spark, str(tmp_path), BUCKETS, empty), facts.DayWindow(), how="full").isEmpty()
