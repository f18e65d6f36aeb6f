"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
the digest.  New documents are grouped by digest, the groups the index does
not know yet are found by a sort-merge anti-join that reads the index without
shuffling it, and only those are appended.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.common import stored, table
from plantline.sinks.store import Store
from plantline.sinks.workspace import new_workspace

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without its ASCII white space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


class DigestIndex:
    """Digests of all texts seen so far, with the document that stands for each.

    ``name`` is a catalog table; ``path`` is where its files lie.  Open an
    existing index by giving the same path again: if the catalog doesn't know
    the table (any more), it learns it from the files, which stay as they are.
    ``buckets`` counts for a new index only; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int):
        self.spark, self.name = spark, name
        known = [int(found[1]) for found in map(re.compile(r"buckets-(\d+)").fullmatch, Store(spark, path).children("")) if found]
        self.buckets = known[0] if known else buckets
        # The folder's name tells later sessions how its files are bucketed.
        self.path = f"{path.rstrip('/')}/buckets-{self.buckets}"

    def rows(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet"
                f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :path",
                {"path": self.path},
            )
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        self.rows()
        (
            rows.select("digest", "keep_id")
            .repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .mode("append")
            .saveAsTable(self.name)
        )

    def absent(self, groups: DataFrame) -> DataFrame:
        """The groups whose text the index lacks."""
        return groups.join(self.rows().hint("merge"), "digest", "left_anti")


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every document whether it stays, and add the new texts to ``index``.

    Of equal texts the longest original stays, then the smallest ``doc_id``; a
    text the index already knows keeps the document recorded there, and all its
    new copies go.  Returns (doc_id, keep_id, group_size, kept, text_sha256),
    one row per input row; null texts are equal to empty ones, and an empty
    table gives no rows.  ``group_size`` counts the copies in ``docs``.
    """
    digests = stored(
        docs.select(
            "doc_id",
            F.unhex(text_digest(F.col("text"))).alias("digest"),
            F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        ),
        "digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min_by("doc_id", F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"))).alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
    )
    groups = stored(groups, "digest-groups")
    index.append(stored(index.absent(groups), "new-digests"))
    # Stored, so that the last join shuffles both sides and Spark can split a very large group of copies.
    keepers = stored(groups.select("digest", "group_size").join(index.rows().hint("merge"), "digest"), "keepers")
    return digests.join(keepers, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared folder, with as many buckets as a shuffle has partitions."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", new_workspace(spark, "digest-index"), buckets)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one of each group of equal documents, starting from an empty index."""
    return deduplicate(table(spark, folder, "documents"), new_index(spark))
