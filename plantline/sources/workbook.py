"""Spreadsheet workbooks (.xlsx) as a distributed Spark source.

Files are listed and read with Spark's ``binaryFile`` source, so discovery,
hashing and decoding run on executors, many files in parallel.  Decoding is
a per-file Python step (``mapInPandas``) built on ``zipfile`` and the XML
parser; each workbook is decoded within one task, and the output is one row
per (file, sheet, row) with every cell as text.

The decoder handles shared and inline strings, rich-text runs, sparse
cells, error and boolean cells, and date-styled serial numbers (written out
as ``yyyy-mm-dd hh:mm:ss``).  A sheet has as many columns as its widest row
(or as it declares, unless that is the whole grid), and rows missing between
others are blank rows.  Sheets are read as streams, row by row, so a task
holds one workbook's bytes and shared strings, never a whole sheet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from plantline.schemas import SHEETS

WORKBOOK_GLOB = "*.xlsx"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LOCK_PREFIX = "~$"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
# Columns of the whole grid; a sheet declares them when entire rows were formatted.
_GRID_COLUMNS = 16_384
# Rows handed to Spark at once.
BATCH_ROWS = 5_000


class WorkbookError(ValueError):
    """A workbook or one of its sheets cannot be read; the message names both."""


def _base_name(path_col: str = "path") -> F.Column:
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def list_workbooks(spark: SparkSession, folder: str, with_content: bool = False) -> DataFrame:
    """Workbooks directly in ``folder`` (no subfolders), lock files ignored.

    Columns: file_name, path, file_modified_at and, when asked, content.
    The content column is only read when selected.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", WORKBOOK_GLOB)
            .option("recursiveFileLookup", "false")
            .load(f"{folder.rstrip('/')}/{WORKBOOK_GLOB}")
        )
    except AnalysisException as exc:
        # A glob matching no file is reported as a missing path: no workbook is waiting.
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame([], BINARY_FILE_SCHEMA)
    cols = [
        _base_name().alias("file_name"),
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("file_modified_at"),
    ]
    if with_content:
        cols.append(F.col("content"))
    listed = files.select(*cols)
    return listed.where(~F.col("file_name").startswith(LOCK_PREFIX) & F.col("file_name").endswith(".xlsx"))


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, path of the waiting workbooks, ordered by name (binary order)."""
    return list_workbooks(spark, folder).select("file_name", "path").orderBy("file_name")


def fingerprint_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name and lower-case hex SHA-256 of each workbook's bytes."""
    files = list_workbooks(spark, folder, with_content=True)
    return files.select("file_name", F.sha2(F.col("content"), 256).alias("file_hash"))


# Decoding -----------------------------------------------------------------


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Za-z]+(?=\d+$)", ref)
    if not letters:
        raise ValueError(f"bad cell reference {ref!r}")
    n = 0
    for ch in letters[0].upper():
        n = n * 26 + ord(ch) - 64
    return n


def _text_of(node: ET.Element) -> str:
    """Concatenated text runs of a string item, phonetic runs excluded."""
    phonetic = {id(t) for rph in node.iter(f"{_M}rPh") for t in rph.iter(f"{_M}t")}
    return "".join((t.text or "") for t in node.iter(f"{_M}t") if id(t) not in phonetic)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    found = []
    with z.open("xl/sharedStrings.xml") as part:
        for _, node in ET.iterparse(part):
            if node.tag == f"{_M}si":
                found.append(_text_of(node))
                node.clear()
    return found


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find("m:numFmts", _NS)
    if fmts is not None:
        for f in fmts.findall("m:numFmt", _NS):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", "")).lower()
            custom[int(f.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    out = set()
    xfs = root.find("m:cellXfs", _NS)
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
    return out


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = {}
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[s.get(f"{{{_NS['r']}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out[s.get("name")] = path
    return out


def _serial_text(value: str) -> str:
    moment = _EXCEL_EPOCH + dt.timedelta(days=float(value))
    if moment.microsecond >= 500_000:
        moment += dt.timedelta(seconds=1)
    moment = moment.replace(microsecond=0)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(c: ET.Element, strings: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return _text_of(node) if node is not None else None
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return strings[int(raw)]
    if kind == "b":
        return "True" if raw.strip() == "1" else "False"
    if kind in ("str", "e"):
        return raw
    if c.get("s") is not None and int(c.get("s")) in date_styles:
        return _serial_text(raw)
    return raw


def _declared_width(z: zipfile.ZipFile, path: str) -> int:
    with z.open(path) as part:
        for _, node in ET.iterparse(part, events=("start",)):
            if node.tag == f"{_M}dimension" and node.get("ref"):
                width = _col_index(node.get("ref").split(":")[-1])
                return width if width < _GRID_COLUMNS else 0
            if node.tag == f"{_M}sheetData":
                break
    return 0


def _stored_rows(z: zipfile.ZipFile, path: str) -> Iterator[tuple[int, Iterator[tuple[int, ET.Element]]]]:
    """(row number, its cells with their column numbers) of the rows a sheet's file holds, one row at a time."""

    def numbered(row: ET.Element) -> Iterator[tuple[int, ET.Element]]:
        col = 0
        for cell in row.iterfind("m:c", _NS):
            col = _col_index(cell.get("r")) if cell.get("r") else col + 1
            yield col, cell

    number, data = 0, None
    with z.open(path) as part:
        for event, node in ET.iterparse(part, events=("start", "end")):
            if node.tag == f"{_M}sheetData":
                data = node
            elif event == "end" and node.tag == f"{_M}row":
                before, number = number, int(node.get("r", number + 1))
                if number <= before:
                    raise ValueError(f"row {number} follows row {before}")
                yield number, numbered(node)
                data.clear()


def _sheet_rows(z: zipfile.ZipFile, path: str, text: Callable[[ET.Element], str | None]) -> Iterator[list[str | None]]:
    """Every row of a sheet, padded to the sheet's width, which a first pass over the file finds."""
    width = _declared_width(z, path)
    for _, cells in _stored_rows(z, path):
        for col, cell in cells:
            if col > width and text(cell):
                width = col
    expected = 1
    for number, cells in _stored_rows(z, path):
        for _ in range(expected, number):
            yield [None] * width
        row: list[str | None] = [None] * width
        for col, cell in cells:
            if col <= width:
                row[col - 1] = text(cell) or None
        yield row
        expected = number + 1


def decode_workbook(name: str, content: bytes, sheets: list[str], skip_missing: bool = False) -> Iterator[tuple]:
    """Yield (sheet_name, row_no, cells) of the named sheets of one workbook."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        paths = _sheet_paths(z)
        strings = _shared_strings(z)
        date_styles = _date_styles(z)
    except Exception as exc:
        raise WorkbookError(f"{name}: not a readable workbook ({exc})") from exc
    for sheet in sheets:
        if sheet not in paths:
            if skip_missing:
                continue
            raise WorkbookError(f"{name}: sheet {sheet!r} is missing")
        try:
            for i, cells in enumerate(_sheet_rows(z, paths[sheet], lambda cell: _cell_text(cell, strings, date_styles))):
                yield sheet, i, cells
        except Exception as exc:
            raise WorkbookError(f"{name}: sheet {sheet!r} cannot be read ({exc})") from exc


CELLS_SCHEMA = (
    "file_name string, file_hash string, file_modified_at timestamp_ntz, "
    "sheet_name string, row_no int, cells array<string>"
)


def _decoder(sheets: list[str], skip_missing: bool):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file_name", "file_hash", "file_modified_at", "sheet_name", "row_no", "cells"]
        for batch in batches:
            for name, modified, content in zip(batch["file_name"], batch["file_modified_at"], batch["content"]):
                data = bytes(content)
                digest = hashlib.sha256(data).hexdigest()
                rows = decode_workbook(name, data, sheets, skip_missing)
                while part := list(islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame([(name, digest, modified, *row) for row in part], columns=columns)

    return decode


def read_workbooks(
    spark: SparkSession,
    folder: str | None = None,
    files: DataFrame | None = None,
    sheets: list[str] | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Cell table of the named sheets of every workbook: one row per (file, sheet, row).

    Columns: file_name, file_hash (hex SHA-256 of the bytes), file_modified_at,
    sheet_name, row_no (0 is the header row) and cells (text, empty cells
    NULL).  Pass either a folder or an already listed ``files`` frame with
    content (as a file stream batch provides).  Each file's bytes are read
    once, for both the hash and the decoding.  A missing sheet fails the job
    with the file and sheet named, unless ``skip_missing``.
    """
    import plantline
    from plantline.session import ship_package

    ship_package(spark, plantline)
    if files is None:
        files = list_workbooks(spark, folder, with_content=True)
    named = sheets or SHEETS
    return files.select("file_name", "file_modified_at", "content").mapInPandas(
        _decoder(named, skip_missing), CELLS_SCHEMA
    )
