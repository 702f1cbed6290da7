"""Reading the input tables with their declared schemas.

A :class:`TableSet` maps table names to lazy DataFrames. Tables are read from a
folder of Parquet data (one ``<name>.parquet`` file or folder per table), or
supplied directly, for example from JDBC reads or from test rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from periodgrid.schemas import INPUTS


class TableSet(Mapping[str, DataFrame]):
    """Named input tables, read on first use and then reused within a job."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def with_tables(self, **frames: DataFrame) -> "TableSet":
        """A copy in which some tables are replaced, e.g. by a batch of new rows."""
        merged = dict(self._frames)
        merged.update(frames)
        return TableSet(self.spark, self.folder, merged)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema when it has one."""
    reader = spark.read
    if name in INPUTS:
        reader = reader.schema(INPUTS[name])
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> TableSet:
    """A :class:`TableSet` over ``folder``; ``names`` are read eagerly as lazy frames."""
    tables = TableSet(spark, folder)
    for name in names or ():
        tables[name]
    return tables
