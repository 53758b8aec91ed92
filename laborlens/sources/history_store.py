"""Storage for change histories on plain Parquet, with atomic commits.

Plain Parquet has no transactions, so each store commits by renaming a fully
written staging directory into place; a directory rename is atomic on HDFS and
local file systems. Staging and set-aside folders start with ``_``, which Spark's
file listing skips, so readers never see a partial write. One writer at a time
is assumed.

- ``VersionedStore``: the whole table is rewritten each run as
  ``version=NNNNNN``; readers take the newest committed version, so a run stopped
  mid-write leaves the previous version readable.
- ``RunStore``: each run appends one partition ``run=NNNNNN``; stored rows never
  change and older rows read null in later columns (``mergeSchema``).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")
_RUN = re.compile(r"^run=(\d+)$")
STAGING = "_staging"
SET_ASIDE = "_set_aside"


class FileSystemAt:
    """The Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self.fs = self._path_cls(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        return self._path_cls("/".join([self.root, *parts]))

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.path(*parts)))

    def child_dirs(self) -> list[str]:
        if not self.exists():
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path()) if s.isDirectory()]

    def children(self) -> list[str]:
        """Names of the files and folders at the path."""
        return [s.getPath().getName() for s in self.fs.listStatus(self.path())]

    def rename(self, src: str, dst: str) -> None:
        if self.exists(dst):
            raise FileExistsError(f"{self.root}/{dst} already exists (concurrent writer?)")
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not commit {src} as {dst} under {self.root}")

    def delete_own(self, *parts: str) -> None:
        """Remove a staging folder this process created in the current run."""
        self.fs.delete(self.path(*parts), True)


def _numbered(names: list[str], pattern: re.Pattern) -> list[tuple[int, str]]:
    out = []
    for n in names:
        m = pattern.match(n)
        if m:
            out.append((int(m.group(1)), n))
    return sorted(out)


def _stage(spark: SparkSession, fs: FileSystemAt, df: DataFrame,
           check_rows: bool = True) -> tuple[str, bool]:
    """Write ``df`` to a new staging folder; return it and whether it holds rows
    (read back from the written files, so the frame is computed only once)."""
    name = f"{STAGING}/{uuid.uuid4().hex}"
    df.write.parquet(f"{fs.root}/{name}")
    has_rows = not check_rows or not spark.read.parquet(f"{fs.root}/{name}").isEmpty()
    return name, has_rows


def write_set_aside(rows: DataFrame, root: str, label: str) -> None:
    """Keep rows a run set aside, beside the store and hidden from its readers."""
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{SET_ASIDE}/{label}")


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fs = FileSystemAt(spark, root)

    def versions(self) -> list[tuple[int, str]]:
        return [(v, n) for v, n in _numbered(self.fs.child_dirs(), _VERSION)
                if self.fs.exists(n, "_SUCCESS")]

    def read(self, check_empty: bool = True) -> DataFrame | None:
        """The newest committed version, or None when there is none (or, with
        ``check_empty``, when it is empty)."""
        versions = self.versions()
        if not versions:
            return None
        df = self.spark.read.parquet(f"{self.fs.root}/{versions[-1][1]}")
        return None if check_empty and df.isEmpty() else df

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; readers switch to it atomically."""
        versions = self.versions()
        n = versions[-1][0] + 1 if versions else 1
        staged, _ = _stage(self.spark, self.fs, df, check_rows=False)
        self.fs.rename(staged, f"version={n:06d}")
        return n


class RunStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fs = FileSystemAt(spark, root)

    def runs(self) -> list[tuple[int, str]]:
        return _numbered(self.fs.child_dirs(), _RUN)

    def read(self, check_empty: bool = True) -> DataFrame | None:
        """All stored rows with a ``run`` column, or None when nothing is stored."""
        if not self.runs():
            return None
        df = self.spark.read.option("mergeSchema", "true").parquet(self.fs.root)
        return None if check_empty and df.isEmpty() else df

    def append(self, df: DataFrame) -> int | None:
        """Store ``df`` as the next run; an empty ``df`` stores nothing."""
        runs = self.runs()
        n = runs[-1][0] + 1 if runs else 1
        staged, has_rows = _stage(self.spark, self.fs, df)
        if not has_rows:
            self.fs.delete_own(staged)
            return None
        self.fs.rename(staged, f"run={n:06d}")
        return n
