"""Versioned tables on plain Parquet (or CSV) files.

Each commit writes a complete new version into its own numbered folder; Spark
writes ``_SUCCESS`` there when the job commits. Readers take the newest
folder that has ``_SUCCESS``, so they see the old table or the new one, never
a mix, and a failed write is simply ignored. Nothing is overwritten or
deleted, which also makes it safe to read the current version while writing
the next. One writer at a time is assumed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


class VersionedTable:
    """A table stored as numbered, immutable versions under ``location``."""

    WIDTH = 10

    def __init__(self, spark: SparkSession, location: str, schema, fmt: str = "parquet",
                 partition_by=None, write_options=None, read_options=None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.partition_by = list(partition_by or [])
        self.write_options = dict(write_options or {})
        self.read_options = dict(read_options or {})

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.location):
            if name.isdigit():
                out.append(int(name))
        return sorted(out)

    def _dir(self, version: int) -> str:
        return f"{self.location}/{version:0{self.WIDTH}d}"

    def current_version(self):
        """Newest committed version number, or None when nothing is committed."""
        for v in reversed(self._versions()):
            if exists(self.spark, self._dir(v) + "/_SUCCESS"):
                return v
        return None

    def read(self) -> DataFrame:
        """The newest committed version; an empty table when none exists yet."""
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).format(self.fmt)
        for k, val in self.read_options.items():
            reader = reader.option(k, val)
        df = reader.load(self._dir(v))
        return df.select(*[f.name for f in self.schema.fields])

    def commit(self, df: DataFrame) -> int:
        """Writes ``df`` as the next version and returns its number. Numbers
        skip any folder left by an earlier failed attempt."""
        versions = self._versions()
        return self.commit_as(df, (versions[-1] + 1) if versions else 1)

    def commit_as(self, df: DataFrame, v: int) -> int:
        """Writes ``df`` as version ``v``, which must not exist yet."""
        writer = df.select(*[f.name for f in self.schema.fields]).write.format(self.fmt)
        for k, val in self.write_options.items():
            writer = writer.option(k, val)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.mode("errorifexists").save(self._dir(v))
        return v


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's
    ``spark.checkpoint.dir``, or else the checkpoint folder that was set on its
    Spark context. Only when neither is set and Spark runs in local mode does this pick a fresh local folder and register it."""
    conf = spark.sparkContext.getConf()
    d = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    d = d or spark.sparkContext.getCheckpointDir()
    if not d:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="cohortcast-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/cohortcast/{label}-{uuid.uuid4().hex[:12]}"


class FoldedTable:
    """A table kept as a compacted base plus small delta versions.

    ``fold`` must be associative and idempotent (a maximum or minimum per
    key, for instance), so that folding the base and every newer delta gives
    the table however the rows were split. :meth:`append` writes only the
    new rows, so a micro-batch costs what the batch costs; after
    ``compact_every`` deltas it also writes a new base. A base version is
    numbered by the last delta it contains, so readers take exactly the
    deltas after it. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, location: str, schema, fold, compact_every: int = 16):
        self.spark = spark
        self.schema = schema
        self.fold = fold
        self.compact_every = compact_every
        self.base = VersionedTable(spark, f"{location.rstrip('/')}/base", schema)
        self.deltas = VersionedTable(spark, f"{location.rstrip('/')}/delta", schema)

    def _pending(self):
        """The newest base and the committed deltas after it; older ones are never looked at."""
        covered = self.base.current_version() or 0
        return covered, [v for v in self.deltas._versions()
                         if v > covered and exists(self.spark, self.deltas._dir(v) + "/_SUCCESS")]

    def _load(self, covered: int, deltas: list[int]) -> DataFrame:
        paths = ([self.base._dir(covered)] if covered else []) + [self.deltas._dir(v)
                                                                   for v in deltas]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*[f.name for f in self.schema.fields])

    def read(self) -> DataFrame:
        """The folded table: the newest base and every delta after it."""
        covered, deltas = self._pending()
        return self.fold(self._load(covered, deltas)) if deltas else self._load(covered, [])

    def unfolded(self) -> DataFrame:
        """The rows behind :meth:`read`, which may hold several for a key. Rows can be
        chosen by key here, so that only those are folded."""
        return self._load(*self._pending())

    def append(self, rows: DataFrame) -> int:
        """Commits ``fold(rows)`` as the next delta, compacting when due."""
        n = self.deltas.commit(self.fold(rows))
        covered, deltas = self._pending()
        if len(deltas) >= self.compact_every and not exists(self.spark,
                                                            self.base._dir(deltas[-1])):
            self.base.commit_as(self.fold(self._load(covered, deltas)), deltas[-1])
        return n
