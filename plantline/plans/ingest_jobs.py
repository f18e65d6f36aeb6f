"""Ingestion jobs over a folder holding the dropped sheets' cells and the ledger.

``sheet_rows`` is the cell table of the workbooks waiting in the drop
folder (as the workbook reader produces it) and ``ingestion_log`` the ledger
of sheets already loaded.  Each function takes a Spark session and that
folder and returns a lazy DataFrame, except ``load`` which writes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.operators import ingest
from plantline.plans.parallel import run_all
from plantline.schemas import BRONZE_COLUMNS, BRONZE_TABLES, all_data_columns, ddl
from plantline.sinks.bronze import BronzeCatalog
from plantline.sinks.store import Store
from plantline.sinks.workspace import new_workspace
from plantline.sources.tables import read_bronze, read_table

LINEAGE_OUT = ["target_table", "file_name", "row_no", "_id", "_source_file", "_ingested_at", "_dag_run_id"]


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_rows")


def nullify_tokens(spark: SparkSession, root: str) -> DataFrame:
    return ingest.nullify_tokens(_cells(spark, root)).select("file_name", "sheet_name", "row_no", "cells")


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    return ingest.header_columns(_cells(spark, root)).select(
        "file_name", "sheet_name", "col_no", "raw_header", "normalized"
    )


def apply_aliases(spark: SparkSession, root: str) -> DataFrame:
    return ingest.header_columns(_cells(spark, root)).select("file_name", "sheet_name", "col_no", "column_name")


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    kept = ingest.drop_blank_rows(ingest.nullify_tokens(_cells(spark, root)))
    return kept.select("file_name", "sheet_name", "row_no")


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ingest.timestamp_cells(_cells(spark, root))


def coerce_numerics(spark: SparkSession, root: str) -> DataFrame:
    return ingest.numeric_cells(_cells(spark, root))


def append_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every dropped sheet (no ledger check), appended to six tables with their own columns.

    The rows are typed once and stored, then dealt to their tables.  Returns
    what the tables hold, under the columns of all six.
    """
    store = Store(spark, new_workspace(spark, "append_bronze"))
    rows = store.publish("typed_rows", ingest.append_rows(_cells(spark, root)))
    place = [("file_name", "string"), ("row_no", "int")]

    def append(name: str) -> DataFrame:
        columns = place + BRONZE_COLUMNS[name]
        store.append(name, rows.where(F.col("target_table") == name).select(*[c for c, _ in columns]))
        return store.read_appended(name, ddl(columns)).withColumn("target_table", F.lit(name))

    tables = run_all({name: (lambda name=name: append(name)) for name in BRONZE_TABLES})
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables.values())
    return together.select("target_table", "file_name", "row_no", *[c for c, _ in all_data_columns()])


def _sheets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The dropped sheets' sizes, and those of them to load."""
    sheets = ingest.sheet_sizes(_cells(spark, root))
    return sheets, ingest.sheets_to_load(sheets, read_table(spark, root, "ingestion_log"))


def skip_ingested(spark: SparkSession, root: str) -> DataFrame:
    return _sheets(spark, root)[1].drop("rows_ingested")


def add_lineage(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    cfg = cfg or RunConfig()
    # One row per sheet, stored: which sheets are loaded is decided once.
    loaded = Store(spark, new_workspace(spark, "add_lineage")).publish("loaded", _sheets(spark, root)[1])
    before = ingest.ids_before(loaded, ingest.max_ids(read_bronze(spark, root)))
    rows = ingest.with_lineage(ingest.kept_rows(_cells(spark, root), loaded), before, cfg.run_id, cfg.as_of)
    return rows.select(*LINEAGE_OUT)


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.summary(*_sheets(spark, root))


def record_ingestion(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """The ledger after this load: old rows unchanged plus one row per newly loaded sheet."""
    cfg = cfg or RunConfig()
    ledger = read_table(spark, root, "ingestion_log")
    new = ingest.ledger_rows(_sheets(spark, root)[1], cfg.run_id, cfg.as_of)
    return ledger.unionByName(new.select(*ledger.columns))


@dataclass
class LoadResult:
    ledger_rows: DataFrame
    summary: DataFrame


def load(catalog: BronzeCatalog, cells: DataFrame, cfg: RunConfig, by_arrival: bool = False) -> LoadResult:
    """Load the cell table's new sheets into the catalog: bronze rows first, ledger last.

    The cells are decoded once, into a folder that lasts as long as the load;
    typed rows go straight to their tables.  Returns the ledger rows this
    load wrote (one per loaded sheet) and the per file and sheet summary.
    """
    store, batch = catalog.store, uuid.uuid4().hex
    with store.scratch(cells, "sheet_name") as held:
        # One row per sheet each.
        sheets = store.publish(f"_work/{batch}/sheets", ingest.sheet_sizes(held))
        loaded = store.publish(f"_work/{batch}/loaded", ingest.sheets_to_load(sheets, catalog.ledger(), by_arrival))
        new_ledger = ingest.ledger_rows(loaded, cfg.run_id, cfg.as_of)
        if loaded.limit(1).count():
            # Stored before the append, so that the load never reads the tables it writes.
            before = store.publish(f"_work/{batch}/ids", ingest.ids_before(loaded, ingest.max_ids(catalog.tables())))
            catalog.load(batch, ingest.with_lineage(ingest.kept_rows(held, loaded), before, cfg.run_id, cfg.as_of), new_ledger)
    return LoadResult(ledger_rows=new_ledger, summary=ingest.summary(sheets, loaded))
