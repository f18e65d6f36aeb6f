"""Web archives (WARC): records of captured pages, and reading them back from archive files."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.common import map_batches

RECORDS = "archive string, offset long, record binary"


def page_record(page_id: Column, url: Column, html: Column, date: str = "2026-01-01T00:00:00Z") -> Column:
    """One WARC 1.1 resource record (binary) of a page; nulls count as empty."""
    body = F.coalesce(html, F.lit(""))
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
        body,
        F.lit("\r\n\r\n"),
    )
    return text.cast("binary")


def archive_pages(pages: DataFrame, archives: int) -> DataFrame:
    """(archive, offset, record): pages (page_id, url, html) dealt to ``archives`` archives, in order of page_id."""
    name = F.concat(F.lit("pages-"), F.lpad(F.pmod(F.xxhash64("page_id"), F.lit(archives)).cast("string"), 5, "0"), F.lit(".warc"))
    records = pages.select(name.alias("archive"), "page_id", page_record(F.col("page_id"), F.col("url"), F.col("html")).alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0))
    return records.select("archive", offset.cast("long").alias("offset"), "record")


def split_records(data: io.BufferedIOBase) -> Iterator[tuple[int, bytes]]:
    """(offset, record) of each record of an uncompressed archive; a broken rest is one last record."""
    offset = 0
    while head := data.readline():
        parts, length = [head], 0
        while (line := data.readline()) not in (b"\r\n", b"\n", b""):
            parts.append(line)
            if line.lower().startswith(b"content-length:") and line[15:].strip().isdigit():
                length = int(line[15:])
        parts.append(line)
        parts.append(data.read(length + 4))
        record = b"".join(parts)
        yield offset, record
        offset += len(record)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(archive, offset, record) of the .warc and .warc.gz files under ``path``; offsets count unpacked bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                data = io.BytesIO(content)
                for offset, record in split_records(gzip.GzipFile(fileobj=data) if content[:2] == b"\x1f\x8b" else data):
                    yield pd.DataFrame({"archive": [file.rsplit("/", 1)[-1]], "offset": [offset], "record": [record]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(path)
    return map_batches(files.select("path", "content"), run, RECORDS)
