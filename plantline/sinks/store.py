"""A folder of Parquet tables with atomic replaces, keyed appends and partition upserts.

* ``publish`` writes a complete new version of a table into its own folder
  (``<name>/v=<n>``); the version becomes visible only once Spark's job
  commit has written its ``_SUCCESS`` marker, so readers never see a
  half-written table, and no job ever overwrites the files it is reading.
* ``append`` adds files to a table (``<name>/``), used for insert-only
  targets and ledgers.
* ``replace_partition`` replaces one partition, even by no rows, used for
  per-run logs.

File-system calls go through Hadoop's ``FileSystem`` so the same code works
on local disks, HDFS or object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
# Surrogate keys are hexadecimal text: half its size is gone with zstd, none with Spark's default.
COMPRESSION = "zstd"
SUCCESS = "_SUCCESS"


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # file-system helpers
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def children(self, name: str) -> list[str]:
        """Names of the files and folders directly under ``name``."""
        return self._children(self.path(name))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    # versioned tables
    def versions(self, name: str) -> list[int]:
        out = []
        for child in self._children(self.path(name)):
            if child.startswith(VERSION_PREFIX) and self._exists(f"{self.path(name)}/{child}/{SUCCESS}"):
                out.append(int(child[len(VERSION_PREFIX) :]))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self.path(name)}/{VERSION_PREFIX}{v[-1]}" if v else None

    def read(self, name: str) -> DataFrame | None:
        """The latest committed version of a published table, or None."""
        p = self.current_path(name)
        return self.spark.read.parquet(p) if p else None

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it as read back."""
        taken = [
            int(c[len(VERSION_PREFIX) :]) for c in self._children(self.path(name)) if c.startswith(VERSION_PREFIX)
        ]
        nxt = (max(taken) + 1) if taken else 1
        target = f"{self.path(name)}/{VERSION_PREFIX}{nxt}"
        df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
        return self.spark.read.parquet(target)

    @contextmanager
    def scratch(self, df: DataFrame, partition_by: str) -> Iterator[DataFrame]:
        """``df`` as stored for the length of a ``with`` block, in a new folder that goes when the block ends."""
        path = self.path(f"_work/scratch-{uuid.uuid4().hex}")
        try:
            df.write.partitionBy(partition_by).parquet(path)
            yield self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        finally:
            self._fs.delete(self._Path(path), True)

    # append-only tables
    def read_appended(self, name: str, schema: str | None = None) -> DataFrame | None:
        """An append-only table, or None when nothing was ever written to it.

        With ``schema`` an existing but still empty table reads as no rows.
        """
        p = self.path(name)
        if not (self._exists(p) and self._children(p)):
            return None
        if schema:
            return self.spark.read.schema(schema).parquet(p)
        try:
            return self.spark.read.parquet(p)
        except AnalysisException as exc:
            if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partition(self, name: str, df: DataFrame, column: str, value: str) -> None:
        """Replace the partition ``column`` = ``value`` of ``name`` by ``df``, also when ``df`` has no rows."""
        folder = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)
        df.drop(column).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={folder}")
