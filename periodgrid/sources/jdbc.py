"""Reading extracts from relational databases or Spark SQL.

A query runs in the source database and its aliases become column names. For
large tables, :func:`read_table_parallel` splits the read into ranges of a
numeric column so every executor reads a slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` in the database at ``url`` and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (or a parenthesised subquery with an alias) in ``partitions`` ranges of ``column``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def extract_name(file_name: str) -> str:
    """The name of an extract: its file name up to the first dot."""
    return file_name.split(".")[0]


def load_named_queries(
    sources: Iterable[tuple[str, Mapping[str, str], Mapping[str, str] | None]],
    spark: SparkSession,
) -> dict[str, DataFrame]:
    """Run named queries against several databases into one namespace.

    ``sources`` yields ``(url, {file_name: query_text}, properties)``. Names
    are file names up to the first dot; a later source wins a clash.
    """
    frames: dict[str, DataFrame] = {}
    for url, queries, properties in sources:
        for file_name, text in queries.items():
            frames[extract_name(file_name)] = read_query(spark, url, text, properties)
    return frames


def load_named_sql(spark: SparkSession, queries: Mapping[str, str], register: bool = True) -> dict[str, DataFrame]:
    """Run named Spark SQL queries, in order, into one namespace.

    Names are file names up to the first dot; a later query wins a clash.
    With ``register`` each result is also a temporary view under its name, so
    later queries can read earlier ones.
    """
    frames: dict[str, DataFrame] = {}
    for file_name, text in queries.items():
        name = extract_name(file_name)
        frames[name] = spark.sql(text)
        if register:
            frames[name].createOrReplaceTempView(name)
    return frames
