"""Jobs that write: the published snapshot, its CSV export, the fact backfill and bucketed operational tables.

All but the last write into a folder table (see :mod:`periodgrid.sinks.folder_table`)
and return the rows read back from it. Without an explicit target, a new
folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodgrid.operators import facts
from periodgrid.plans.common import open_run
from periodgrid.plans.snapshot import financial_snapshot, snapshot_frame
from periodgrid.schemas import DAILY_FACT, SNAPSHOT
from periodgrid.session import work_folder
from periodgrid.sinks.folder_table import FolderTable
from periodgrid.sources.buckets import read_buckets, store_in_buckets

# CSV layout for spreadsheet users: header line, ISO dates, RFC 4180 quoting
# (fields with a comma, quote or line break are quoted, inner quotes doubled),
# NULL as an empty field and empty text as a quoted one, UTF-8, and spaces around values kept as written.
CSV_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty field reads as NULL only if no other text stands for NULL.
CSV_READ_OPTIONS = {"nullValue": "\u0001", "emptyValue": ""}


def snapshot_publish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the snapshot as a validated full refresh; returns the target's rows."""
    return financial_snapshot(spark, tables_dir, target)


def export_csv(df: DataFrame, target: FolderTable) -> DataFrame:
    """Write ``df`` as a new CSV version of ``target`` and read it back with ``df``'s types."""
    target.replace(df)
    return target.read(df.schema)


def snapshot_csv_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The snapshot as CSV files with a header line; returns the files read back."""
    snap = snapshot_frame(spark, tables_dir)
    folder = target or work_folder(spark, "snapshot-csv")
    table = FolderTable(spark, folder, fmt="csv", options=CSV_OPTIONS, read_options=CSV_READ_OPTIONS, hide_replaced=True)
    return export_csv(snap.select(*SNAPSHOT.fieldNames()), table)


def daily_fact_backfill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the normalised daily fact over the whole history, stored by year
    and month of the day; a rerun commits a new complete version."""
    tables, _ = open_run(spark, tables_dir)
    fact = facts.daily_fact(tables, facts.DayWindow(), group_on="normalized", how="left")
    table = FolderTable(spark, target or work_folder(spark, "daily-fact"))
    out = fact.withColumn("fact_year", F.year("ce_start"))
    # Cluster rows by the partition columns so each task writes few files; a
    # rebalance (unlike a plain repartition) lets adaptive execution split a
    # month that holds a large share of the rows over several tasks.
    out = out.hint("rebalance", "fact_year", "month")
    table.replace(out, partition_by=["fact_year", "month"])
    stored = table.read()
    return stored.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in DAILY_FACT.fields))


def daily_fact_by_bucket(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the operational tables in buckets of their join keys, and return the full daily fact computed from these."""
    tables, run = open_run(spark, tables_dir)
    folder = target or work_folder(spark, "operational-buckets")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_in_buckets(tables, folder, buckets)
    return facts.daily_fact(read_buckets(spark, folder, buckets, tables), facts.trailing_window(run), how="full")
