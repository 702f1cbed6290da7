"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from periodgrid.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it from there.

    Later steps neither compute it again nor depend on the executors that made it.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
