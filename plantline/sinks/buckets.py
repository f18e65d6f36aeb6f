"""Append-only tables whose files are bucketed by a key.

Joins on the key read such a table without shuffling it, however large it has
grown.  The files are the table: a session whose catalog doesn't know it learns
it from its folder, whose name holds the number of buckets.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame

from plantline.sinks.store import Store


class BucketedTable:
    def __init__(self, store: Store, name: str, columns: str, key: str, partitions: str | None = None):
        """``columns`` and ``partitions`` are SQL column lists; ``partitions`` become folders."""
        self.spark, self.key, self.partitions = store.spark, key, partitions
        known = [int(found[1]) for found in map(re.compile(r"buckets-(\d+)").fullmatch, store.children(name)) if found]
        self.buckets = known[0] if known else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = store.path(f"{name}/buckets-{self.buckets}")
        self.table = f"{re.sub(r'[^0-9a-z]', '_', name.lower())}_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(self.table):
            every = ", ".join(filter(None, (columns, partitions)))
            names = ", ".join(part.split()[0] for part in partitions.split(", ")) if partitions else None
            self.spark.sql(
                f"CREATE TABLE {self.table} ({every}) USING parquet" + (f" PARTITIONED BY ({names})" if names else "")
                + f" CLUSTERED BY ({key}) INTO {self.buckets} BUCKETS LOCATION :path",
                {"path": self.path},
            )
            if known and partitions:
                self.spark.catalog.recoverPartitions(self.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def folders(self) -> list[dict[str, str]]:
        """The partition values of each folder, known to the catalog without reading a file."""
        names = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()]
        return [dict(part.split("=", 1) for part in name.split("/")) for name in names]

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` placed as this table's buckets are: joins with it and appends to it need no further shuffle."""
        return rows.repartition(self.buckets, self.key)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``, matched by column name; the new files appear together when the job commits."""
        rows.select(*self.read().columns).write.insertInto(self.table)
