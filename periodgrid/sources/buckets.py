"""Operational tables stored in buckets of their join keys, so that later joins need not shuffle them.

Cases, procedures and transactions are bucketed by case, journal lines by transaction. Joins of procedures or transactions
with cases then read matching buckets side by side. Journal lines stay where they are too, while the billed cases of the
window, a far smaller set, are moved to them. This pays for tables that several jobs read between two extracts.

Choose at least as many buckets as shuffle partitions; Spark shuffles tables with fewer. A bucket is read by one task, so a
table in which one case holds a large share of the rows is better left unbucketed, where adaptive execution splits such a case.
"""

from __future__ import annotations

import zlib

from pyspark.sql import SparkSession

from periodgrid.schemas import INPUTS
from periodgrid.sources.tables import TableSet

#: The column by whose values each table is bucketed.
BUCKET_KEYS = {
    "case_event": "ce_serial",
    "case_procedure": "cx_ce_serial",
    "account_transact": "at_source_key",
    "account_journal": "jo_at_serial",
}


def _catalog_name(folder: str, table: str, buckets: int) -> str:
    return f"{table}_{buckets}_buckets_{zlib.crc32(folder.rstrip('/').encode()):08x}"


def store_in_buckets(tables: TableSet, folder: str, buckets: int) -> None:
    """Write the operational tables into new subfolders of ``folder``, one sorted file per bucket."""
    for name, key in BUCKET_KEYS.items():
        writer = tables[name].repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.option("path", f"{folder.rstrip('/')}/{name}").format("parquet").saveAsTable(_catalog_name(folder, name, buckets))


def read_buckets(spark: SparkSession, folder: str, buckets: int, others: TableSet) -> TableSet:
    """``others`` with the operational tables that :func:`store_in_buckets` wrote to ``folder`` in place of its own."""
    stored = {}
    for name, key in BUCKET_KEYS.items():
        table = _catalog_name(folder, name, buckets)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in INPUTS[name])
        location = f"{folder.rstrip('/')}/{name}".replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        stored[name] = spark.table(table)
    return others.with_tables(**stored)
