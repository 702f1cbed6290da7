"""Loading the snapshot into a relational reporting table over JDBC.

The load never leaves a partial table: the rows are written by the executors,
in batches of 1,000, into a staging table made for this run; then one database
transaction deletes the old rows and copies the staged ones in, and the
staging table is dropped. The reporting table is created when absent and
never altered. The contract is checked before anything is deleted.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from periodgrid.schemas import SNAPSHOT, SNAPSHOT_COLUMNS, SNAPSHOT_SQL_TYPES
from periodgrid.sinks.publish import ContractViolation, PublishReport, check_contract

log = logging.getLogger(__name__)

BATCH_SIZE = 1000


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def create_table_sql(table: str, types: dict[str, str] | None = None) -> str:
    """DDL of the reporting table; ``types`` overrides column types for a dialect."""
    types = {**SNAPSHOT_SQL_TYPES, **(types or {})}
    cols = ", ".join(f"{_q(c)} {types[c]}" for c in SNAPSHOT_COLUMNS)
    return f"CREATE TABLE {table} ({cols})"


def swap_sql(table: str, staging: str, casts: dict[str, str] | None = None) -> list[str]:
    """Statements of the swap transaction: delete old rows, copy staged rows in."""
    casts = casts or {}
    select = ", ".join(f"CAST({_q(c)} AS {casts[c]})" if c in casts else _q(c) for c in SNAPSHOT_COLUMNS)
    cols = ", ".join(_q(c) for c in SNAPSHOT_COLUMNS)
    return [f"DELETE FROM {table}", f"INSERT INTO {table} ({cols}) SELECT {select} FROM {staging}"]


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in (table, table.upper(), table.lower()):
        rs = meta.getTables(None, None, name, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def load_reporting_table(
    snapshot: DataFrame,
    url: str,
    table: str = "weekly_snapshot",
    properties: dict[str, str] | None = None,
    column_types: dict[str, str] | None = None,
    copy_casts: dict[str, str] | None = None,
) -> PublishReport:
    """Replace the rows of ``table`` with ``snapshot`` in one transaction.

    ``column_types`` adapts the DDL to a database (for example ``VARCHAR`` for
    a database without ``NVARCHAR``); ``copy_casts`` casts staged columns on
    the copy into the reporting table.
    """
    spark = snapshot.sparkSession
    properties = dict(properties or {})
    rows, violations = check_contract(snapshot)
    failed = {rule: n for rule, n in violations.items() if n}
    if failed:
        raise ContractViolation(f"snapshot breaks the reporting contract: {failed}")
    conn = _connection(spark, url, properties)
    try:
        if not _table_exists(conn, table):
            stmt = conn.createStatement()
            try:
                stmt.execute(create_table_sql(table, column_types))
            finally:
                stmt.close()
        if rows == 0:
            log.warning("snapshot is empty; %s keeps its rows and nothing was written", table)
            return PublishReport(table, 0, False, violations)
        staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
        snapshot.select(*SNAPSHOT_COLUMNS).write.jdbc(
            url, staging, mode="errorifexists", properties={**properties, "batchsize": str(BATCH_SIZE)}
        )
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in swap_sql(table, staging, copy_casts):
                    stmt.executeUpdate(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
                conn.setAutoCommit(True)
        finally:
            stmt = conn.createStatement()
            try:
                stmt.execute(f"DROP TABLE {staging}")
            finally:
                stmt.close()
        return PublishReport(table, rows, True, violations)
    finally:
        conn.close()


def read_reporting_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The reporting table read back with the snapshot's column types."""
    df = spark.read.jdbc(url, table, properties=dict(properties or {}))
    lower = {c.lower(): c for c in df.columns}
    return df.select(*(df[lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in SNAPSHOT.fields))
