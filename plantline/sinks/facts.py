"""Facts stored in buckets by key, so that a merge rewrites only what it touches.

A fact's rows lie in as many folders as it has buckets.  A manifest, a small table
of one row per bucket, names the current folder of each bucket with its row count
and its first and last event time.  A merge writes the touched buckets to new
folders, then a new manifest: readers see the fact before or after, never a mixture,
and untouched buckets keep their files.  How far a fact reaches in time is read from
the manifest alone.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from plantline.sinks.store import COMPRESSION, Store

BUCKET = "__bucket"
MANIFEST = "bucket int, path string, rows bigint, first timestamp_ntz, last timestamp_ntz, columns string"


def merge_by_key(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row."""
    kept = stored.join(batch.select(key).distinct(), key, "left_anti").select(*stored.columns)
    return kept.unionByName(batch)


class FactTable:
    def __init__(self, store: Store, name: str, key: str, time_col: str):
        self.store, self.name, self.key, self.time_col = store, name, key, time_col

    def manifest(self) -> DataFrame | None:
        """One row per bucket of the current version, or None when the fact was never written."""
        return self.store.read(f"{self.name}/_manifest")

    def read(self) -> DataFrame | None:
        manifest = self.manifest()
        return None if manifest is None else self._rows(manifest.collect())

    def _rows(self, buckets: list) -> DataFrame:
        """The rows of some buckets; the number of buckets is fixed and small, so their paths may be listed."""
        schema = StructType.fromJson(json.loads(buckets[0]["columns"]))
        paths = [b["path"] for b in buckets if b["path"]]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def last_time(self) -> Column:
        """The latest event time of the stored rows, NULL for none, read from the manifest."""
        return self.manifest().select(F.max("last")).scalar()

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, buckets: int, touched: list[int]) -> DataFrame:
        """Write ``rows``, which are all of the ``touched`` buckets; returns their manifest rows."""
        spark, folder = self.store.spark, self.store.path(f"{self.name}/files-{uuid.uuid4().hex}")
        schema = json.dumps(rows.schema.jsonValue())
        rows.withColumn(BUCKET, self._bucket(buckets)).repartition(buckets, BUCKET).write.partitionBy(BUCKET).parquet(folder, compression=COMPRESSION)
        stored = spark.read.schema(StructType([*rows.schema, StructField(BUCKET, IntegerType())])).parquet(folder)
        found = stored.groupBy(F.col(BUCKET).alias("bucket")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(self.time_col).alias("first"), F.max(self.time_col).alias("last")
        )
        path = F.when(F.col("rows").isNotNull(), F.concat(F.lit(f"{folder}/{BUCKET}="), F.col("bucket")))
        every = spark.createDataFrame([(b,) for b in touched], "bucket int").join(F.broadcast(found), "bucket", "left")
        return every.select(
            "bucket", path.alias("path"), F.coalesce("rows", F.lit(0)).alias("rows"), "first", "last", F.lit(schema).alias("columns")
        )

    def _commit(self, manifest: DataFrame) -> DataFrame:
        self.store.publish(f"{self.name}/_manifest", manifest.coalesce(1))
        return self.read()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the whole fact; returns it as read back."""
        buckets = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._commit(self._write(rows, buckets, list(range(buckets))))

    def merge(self, batch: DataFrame) -> DataFrame:
        """Put ``batch`` (stored, as it is read more than once) in place of the rows with its keys; returns the fact."""
        current = {b["bucket"]: b for b in self.manifest().collect()}
        touched = [r[0] for r in batch.select(self._bucket(len(current))).distinct().collect()]
        if not touched:
            return self.read()
        merged = merge_by_key(self._rows([current[b] for b in touched]), batch, self.key)
        untouched = self.manifest().where(~F.col("bucket").isin(touched))
        return self._commit(untouched.unionByName(self._write(merged, len(current), touched)))
