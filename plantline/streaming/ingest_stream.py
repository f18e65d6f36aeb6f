"""Streaming ingestion of workbooks dropped into a folder.

The drop folder is a Structured Streaming file source (``binaryFile``),
read in arrival order.  Each micro-batch decodes its workbooks and loads
them exactly as a batch load does, against the ledger as earlier batches
left it, so a content hash already loaded in any batch is skipped.  The
stream's checkpoint records which files were taken; if a batch fails after
its load committed, the retried batch finds its sheets in the ledger and
loads nothing twice.  Processed files are moved to an archive folder outside
the source folder: Spark moves a batch's files once a later batch runs, and
``ingest_available`` moves those of the last batch when the query has ended.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.config import RunConfig
from plantline.plans.ingest_jobs import load
from plantline.sinks.bronze import BronzeCatalog
from plantline.sinks.store import Store
from plantline.sources.workbook import BINARY_FILE_SCHEMA, LOCK_PREFIX, WORKBOOK_GLOB, read_workbooks


def workbook_stream(spark: SparkSession, drop_folder: str, archive_folder: str, max_files: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", WORKBOOK_GLOB)
        .option("latestFirst", "false")
        .option("cleanSource", "archive")
        .option("sourceArchiveDir", archive_folder)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    files = reader.load(drop_folder)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(
        name.alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("file_modified_at"),
        "content",
        "path",
    ).where(~name.startswith(LOCK_PREFIX))


def start_ingest_stream(
    spark: SparkSession,
    catalog: BronzeCatalog,
    drop_folder: str,
    archive_folder: str,
    checkpoint: str,
    cfg: RunConfig,
    max_files: int | None = None,
) -> StreamingQuery:
    """Process every available workbook in batches, then stop (``availableNow``).

    Batch ``n`` loads under run id ``<run_id>-<n>`` at ``cfg.as_of``, and lists its
    files beside the checkpoint for ``archive_processed``.
    """

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.select("path").write.mode("overwrite").parquet(f"{file_lists(checkpoint)}/{epoch_id}")
        cells = read_workbooks(spark, files=batch)
        load(catalog, cells, cfg.at(cfg.as_of, f"{cfg.run_id}-{epoch_id}"), by_arrival=True)

    return (
        workbook_stream(spark, drop_folder, archive_folder, max_files)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def file_lists(checkpoint: str) -> str:
    """Folder that holds one list of files for each batch of the stream with this checkpoint."""
    return f"{checkpoint.rstrip('/')}-files"


def last_batch(spark: SparkSession, checkpoint: str) -> set[str]:
    """Paths of the files that the stream took last; Spark itself archives those of a batch when the next one begins."""
    batches = [int(name) for name in Store(spark, file_lists(checkpoint)).children("") if name.isdigit()]
    if not batches:
        return set()
    rows = spark.read.schema("path string").parquet(f"{file_lists(checkpoint)}/{max(batches)}").collect()
    return {unquote(urlparse(row["path"]).path) for row in rows}


def archive_processed(spark: SparkSession, drop_folder: str, archive_folder: str, checkpoint: str) -> int:
    """Move the files of the last batch that still lie in the drop folder to the archive; returns how many.

    Call it only when the stream has ended without error.  Files keep their
    full source path below the archive, as those Spark archives itself.
    """
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    source = new_path(drop_folder)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    taken = last_batch(spark, checkpoint)
    waiting = [s.getPath() for s in files.listStatus(source) if s.isFile()]
    moved = [path for path in waiting if path.toUri().getPath() in taken]
    for path in moved:
        target = new_path(archive_folder + path.toUri().getPath())
        files.mkdirs(target.getParent())
        if not files.rename(path, target):
            raise OSError(f"cannot move {path} to {target}")
    return len(moved)


def ingest_available(
    spark: SparkSession,
    catalog: BronzeCatalog,
    drop_folder: str,
    archive_folder: str,
    checkpoint: str,
    cfg: RunConfig,
    max_files: int | None = None,
) -> int:
    """Load every waiting workbook, then retire all of them to the archive; returns the files moved at the end."""
    start_ingest_stream(spark, catalog, drop_folder, archive_folder, checkpoint, cfg, max_files).awaitTermination()
    return archive_processed(spark, drop_folder, archive_folder, checkpoint)
