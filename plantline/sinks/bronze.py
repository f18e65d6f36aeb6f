"""Bronze tables and the ingestion ledger, with crash-safe loads.

A catalog is a set of read-only seed tables (the history already loaded,
``<seed>/<table>.parquet``) plus loads appended under a store.  Each load is
tagged with a ``load_batch`` id: its bronze rows are written first, then its
ledger rows, and readers only see bronze rows whose batch is in the ledger.
A crash between the two writes therefore leaves no half-visible load, and a
retry (with a new batch id) loads the sheets again.  The batch column is
dropped on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.plans.parallel import run_all
from plantline.schemas import BRONZE_TABLES, LEDGER_COLUMNS, bronze_schema, ddl
from plantline.sinks.store import Store

BATCH = "load_batch"
LEDGER = "ingestion_log"


class BronzeCatalog:
    def __init__(
        self,
        spark: SparkSession,
        store: Store,
        seed_root: str | None = None,
        seeds: dict[str, DataFrame] | None = None,
    ):
        """``seed_root`` holds ``<table>.parquet`` seeds; ``seeds`` overrides single tables."""
        self.spark = spark
        self.store = store
        self.seed_root = seed_root.rstrip("/") if seed_root else None
        self.seeds = seeds or {}

    def _seed(self, name: str, columns: list[tuple[str, str]]) -> DataFrame:
        if name in self.seeds:
            return self.seeds[name].select(*[c for c, _ in columns])
        if self.seed_root:
            return self.spark.read.parquet(f"{self.seed_root}/{name}.parquet").select(*[c for c, _ in columns])
        return self.spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in columns))

    def _appended_ledger(self) -> DataFrame | None:
        return self.store.read_appended(LEDGER, ddl(LEDGER_COLUMNS + [(BATCH, "string")]))

    def committed_batches(self) -> DataFrame | None:
        appended = self._appended_ledger()
        return None if appended is None else appended.select(BATCH).distinct()

    def ledger(self) -> DataFrame:
        cols = [c for c, _ in LEDGER_COLUMNS]
        seed = self._seed(LEDGER, LEDGER_COLUMNS)
        appended = self._appended_ledger()
        return seed if appended is None else seed.unionByName(appended.select(*cols))

    def table(self, name: str) -> DataFrame:
        schema = bronze_schema(name)
        cols = [c for c, _ in schema]
        seed = self._seed(name, schema)
        appended = self.store.read_appended(name, ddl([*schema, (BATCH, "string")]))
        batches = self.committed_batches()
        if appended is None or batches is None:
            return seed
        visible = appended.join(batches, BATCH, "left_semi").select(*cols)
        return seed.unionByName(visible)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in BRONZE_TABLES}

    def load(self, batch_id: str, rows: DataFrame, ledger_rows: DataFrame) -> None:
        """Append typed rows (with lineage and ``target_table``) to their tables, then their ledger rows.

        Each of the six tables has its own columns, matched by name, and one folder per load.
        """

        def append(name: str) -> None:
            own = rows.where(F.col("target_table") == name).select(*[c for c, _ in bronze_schema(name)], F.lit(batch_id).alias(BATCH))
            self.store.append(name, own, partition_by=[BATCH])

        run_all({name: (lambda name=name: append(name)) for name in BRONZE_TABLES})
        # The ledger append is the commit point of the load.  One file (a row per sheet) appears whole or not at all.
        self.store.append(LEDGER, ledger_rows.coalesce(1).withColumn(BATCH, F.lit(batch_id)), partition_by=[BATCH])
