"""Reading the stored tables of a plant data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; filters on ``_ingested_at`` reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.text import ts_literal
from plantline.schemas import BRONZE_TABLES, LEDGER_COLUMNS, SHEET_ROWS_COLUMNS, bronze_schema, ddl


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Stored layouts of the tables a plant folder holds; reading with them skips schema inference.
KNOWN_SCHEMAS = {
    **{t: ddl(bronze_schema(t)) for t in BRONZE_TABLES},
    "ingestion_log": ddl(LEDGER_COLUMNS),
    "sheet_rows": ddl(SHEET_ROWS_COLUMNS),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class LazyTables(dict):
    """Table name -> DataFrame, each read on first use (listing and footers cost time)."""

    def __init__(self, loader, names: list[str]):
        super().__init__()
        self._loader = loader
        self._names = list(names)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        df = self._loader(name)
        self[name] = df
        return df

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def keys(self):
        return list(self._names)

    def items(self):
        return [(n, self[n]) for n in self._names]

    def values(self):
        return [self[n] for n in self._names]


def read_bronze(
    spark: SparkSession, root: str, ingested_before: str | None = None, tables: list[str] | None = None
) -> dict[str, DataFrame]:
    """The bronze tables of a folder, optionally limited to rows loaded before a time.

    Tables are read when first used, so a job touching two tables lists two.
    """

    def load(name: str) -> DataFrame:
        df = read_table(spark, root, name)
        if ingested_before is not None:
            df = df.where(F.col("_ingested_at") < ts_literal(ingested_before))
        return df

    return LazyTables(load, tables or BRONZE_TABLES)
