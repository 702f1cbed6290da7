"""A folder table whose full replacements are atomic.

Layout under the table folder::

    _commits/00000000000000000001.json   {"version": "v-...", "batch": 7, ...}
    v-<id>/part-*.parquet                one folder per committed version

A write puts the new rows into a fresh version folder first. The next commit
is then written to a file of another name and renamed into place without
overwriting, so it appears complete or not at all. This needs a file system
with atomic renames, such as HDFS or a local disk; on object stores without them, let
one writer at a time commit. Readers take the highest commit. A stop during a write therefore leaves either all old or all new rows,
a rerun never doubles rows, and two concurrent writers cannot both commit the
same sequence number. Earlier versions stay on disk for readers still using
them. A table opened with ``keep_own`` removes versions that it wrote itself in
this run once ``keep_own`` newer ones are committed (a stream commits a
version per micro-batch); versions from other runs are never removed. With
``hide_replaced``, a replaced version gets a name that begins with an underscore, which Spark and
other readers of whole folders skip, so they see the current rows once.

The file-system calls go through Hadoop's ``FileSystem`` API of the session,
so the same code works for any path scheme the cluster is configured for.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class CommitConflict(RuntimeError):
    """Another writer committed the same sequence number first."""


@dataclass(frozen=True)
class Commit:
    sequence: int
    version: str
    batch: int | None
    rows: int | None


class FolderTable:
    """A table in ``path`` replaced by atomic commits; ``fmt`` is ``parquet`` or ``csv``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fmt: str = "parquet",
        options: dict | None = None,
        keep_own: int | None = None,
        read_options: dict | None = None,
        hide_replaced: bool = False,
    ):
        if fmt not in ("parquet", "csv"):
            raise ValueError("fmt must be 'parquet' or 'csv'")
        if keep_own is not None and keep_own < 1:
            raise ValueError("keep_own must be at least 1")
        self.spark = spark
        self.keep_own = keep_own
        self.hide_replaced = hide_replaced
        self._own_versions: list[str] = []
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self.read_options = dict(read_options or {})
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())

    # -- commits -------------------------------------------------------------
    def _commit_dir(self):
        return self._Path(f"{self.path}/_commits")

    def _commit_names(self) -> list[str]:
        d = self._commit_dir()
        if not self._fs.exists(d):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(d)]
        return sorted(n for n in names if n.endswith(".json"))

    def _load(self, name: str) -> Commit:
        stream = self._fs.open(self._Path(f"{self.path}/_commits/{name}"))
        try:
            data = json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()
        return Commit(int(name[:-5]), data["version"], data.get("batch"), data.get("rows"))

    def commits(self) -> list[Commit]:
        """Every commit, oldest first."""
        return [self._load(name) for name in self._commit_names()]

    def latest(self) -> Commit | None:
        """The newest commit; only its file is read (names sort by sequence)."""
        names = self._commit_names()
        return self._load(names[-1]) if names else None

    def exists(self) -> bool:
        return self.latest() is not None

    def _commit(self, version: str, batch: int | None, rows: int | None, expected: Commit | None) -> Commit:
        seq = (expected.sequence + 1) if expected else 1
        self._fs.mkdirs(self._commit_dir())
        target = self._Path(f"{self.path}/_commits/{seq:020d}.json")
        body = json.dumps({"version": version, "batch": batch, "rows": rows}).encode("utf-8")
        draft = self._Path(f"{self.path}/_commits/{seq:020d}-{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(body))
        finally:
            stream.close()
        self._publish(draft, target, seq)
        return Commit(seq, version, batch, rows)

    def _publish(self, draft, target, seq: int) -> None:
        """Rename a complete commit file into place; an existing one is never replaced."""
        jvm = self.spark._jvm
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self.spark._jsc.hadoopConfiguration()
        )
        try:
            context.rename(draft, target, self.spark.sparkContext._gateway.new_array(rename, 0))
        except Exception as exc:
            self._fs.delete(draft, False)
            if not self._fs.exists(target):
                raise
            raise CommitConflict(f"commit {seq} of {self.path} already exists") from exc

    # -- data ----------------------------------------------------------------
    def _reader(self, schema: T.StructType | None):
        reader = self.spark.read.options(**{**self.options, **self.read_options})
        if self.fmt == "csv":
            reader = reader.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader

    def read(self, schema: T.StructType | None = None, commit: Commit | None = None) -> DataFrame:
        """Rows of ``commit``, by default the latest one."""
        commit = commit or self.latest()
        if commit is None:
            raise FileNotFoundError(f"no committed table at {self.path}")
        path = f"{self.path}/{commit.version}"
        if self.hide_replaced and not self._fs.exists(self._Path(path)):
            path = f"{self.path}/_{commit.version}"
        return self._reader(schema).format(self.fmt).load(path)

    def _write_version(self, df: DataFrame, partition_by: list[str] | None) -> str:
        version = f"v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").options(**self.options)
        if self.fmt == "csv":
            writer = writer.option("header", True)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(self.fmt).save(f"{self.path}/{version}")
        return version

    def create_if_absent(self, schema: T.StructType) -> bool:
        """Commit an empty version with ``schema`` when the table has no commit yet."""
        if self.exists():
            return False
        empty = self.spark.createDataFrame([], schema)
        version = self._write_version(empty, None)
        self._commit(version, None, 0, None)
        return True

    def replace(
        self,
        df: DataFrame,
        partition_by: list[str] | None = None,
        batch: int | None = None,
        rows: int | None = None,
    ) -> Commit:
        """Write ``df`` as a new version and commit it; readers switch at the commit."""
        return self.replace_if(df, lambda: rows, partition_by, batch)

    def replace_if(
        self,
        df: DataFrame,
        accept: Callable[[], int | None],
        partition_by: list[str] | None = None,
        batch: int | None = None,
    ) -> Commit:
        """Write ``df`` as a new version, and commit it with the number of rows that ``accept`` then returns.

        If ``accept`` raises, the new version is removed and the table stays as it was.
        """
        expected = self.latest()
        version = self._write_version(df, partition_by)
        try:
            rows = accept()
        except Exception:
            self._fs.delete(self._Path(f"{self.path}/{version}"), True)
            raise
        commit = self._commit(version, batch, rows, expected)
        self._own_versions.append(version)
        self._drop_old_own_versions()
        if self.hide_replaced and expected is not None:
            old = self._Path(f"{self.path}/{expected.version}")
            if self._fs.exists(old):
                self._fs.rename(old, self._Path(f"{self.path}/_{expected.version}"))
        return commit

    def _drop_old_own_versions(self) -> None:
        """Remove versions written by this object beyond the newest ``keep_own``."""
        if self.keep_own is None:
            return
        while len(self._own_versions) > self.keep_own:
            old = self._own_versions.pop(0)
            self._fs.delete(self._Path(f"{self.path}/{old}"), True)

    def last_batch(self) -> int | None:
        commit = self.latest()
        return None if commit is None else commit.batch
