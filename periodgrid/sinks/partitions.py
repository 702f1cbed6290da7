"""Folders of Parquet files in which a job replaces some partitions and leaves all others alone.

Spark writes the new rows beside the old ones first and then swaps whole partitions, one after the other. A stop in
between can leave some partitions new and others old; writing the same rows again completes the swap. Readers that
must see all changes at once need a :class:`~periodgrid.sinks.folder_table.FolderTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_partitions(rows: DataFrame, folder: str, by: str) -> None:
    """Write ``rows`` to ``folder``, where they replace every partition whose value of ``by`` they hold.

    Rows of one value are kept together; adaptive execution splits values with many rows over several tasks. ``rows`` may
    be computed from what ``folder`` holds, as that is only replaced once all rows are written.
    """
    writer = rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(by).parquet(folder)


def read_partitions(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of ``folder`` in the columns of ``schema``. A filter on the partition column decides which files are read."""
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
