"""The daily chain: ingest new workbooks, check quality, rebuild gold.

Quality and gold run even when no workbook is new.  Every step writes
through the same store, and re-running with the same run id and time
changes no count: loads skip sheets already in the ledger, and the run's
violations and log rows are replaced, not added to.  Each finished step is
recorded, so a run that stopped goes on with the next one.

Gold is built from the validated rows as the quality runs stored them, each with
the time at which it was first found valid: the latest OEE reading of a work
order is the one validated last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.config import RunConfig
from plantline.plans import gold_refresh as gr
from plantline.plans.ingest_jobs import LoadResult, load
from plantline.plans.models import GOLD_TABLES, GoldModels
from plantline.plans.order_state import latest_orders
from plantline.plans.parallel import run_all
from plantline.plans.quality_run import QUARANTINE, VALIDATED, read_check_results, read_run_log, routed, run_quality
from plantline.plans.steps import RunSteps
from plantline.schemas import BRONZE_TABLES
from plantline.sinks.bronze import LEDGER, BronzeCatalog
from plantline.sinks.store import Store
from plantline.sources.workbook import read_workbooks


def ingest_workbooks(spark: SparkSession, catalog: BronzeCatalog, drop_folder: str, cfg: RunConfig) -> LoadResult:
    """Load the drop folder's new sheets (each content hash once) into the catalog."""
    return load(catalog, read_workbooks(spark, drop_folder), cfg)


def table_counts(spark: SparkSession, catalog: BronzeCatalog) -> DataFrame:
    """(table_name, rows) of every table the chain writes, as stored now (counted concurrently)."""
    store = catalog.store
    tables: dict[str, DataFrame | None] = {t: catalog.table(t) for t in BRONZE_TABLES}
    tables[LEDGER] = catalog.ledger()
    tables["check_results"], tables["run_log"] = read_check_results(store), read_run_log(store)
    for target in (VALIDATED, QUARANTINE):
        for t in BRONZE_TABLES:
            tables[f"{target}_{t}"] = routed(store, target, t)
    for name in GOLD_TABLES:
        tables[name] = gr.read_model(store, name)
    counts = run_all({n: (lambda df=df: df.count() if df is not None else 0) for n, df in tables.items()})
    return spark.createDataFrame([(n, counts[n]) for n in tables], "table_name string, rows bigint")


def validated_models(store: Store, bronze: dict[str, DataFrame], cfg: RunConfig) -> GoldModels:
    """The gold models over the rows that quality runs have stored as validated."""
    models = GoldModels(bronze, cfg, validated={t: routed(store, VALIDATED, t) for t in BRONZE_TABLES})
    models.__dict__["stg_realisations"] = latest_orders(store)
    return models


def run_daily(
    spark: SparkSession,
    catalog: BronzeCatalog,
    cells: DataFrame,
    cfg: RunConfig,
    incremental: bool = False,
) -> DataFrame:
    """Ingest ``cells`` (a cell table of the dropped workbooks), then quality, then gold."""
    store = catalog.store
    steps = RunSteps(store, cfg)
    steps.run("ingest", lambda: load(catalog, cells, cfg))
    bronze = catalog.tables()
    run_quality(store, bronze, cfg, steps)
    build = gr.build_incremental if incremental else gr.build_full
    steps.run("gold", lambda: build(store, validated_models(store, bronze, cfg)))
    steps.finish()
    return table_counts(spark, catalog)


def daily_refresh(
    spark: SparkSession,
    catalog: BronzeCatalog,
    drop_folder: str,
    cfg: RunConfig,
    incremental: bool = False,
) -> DataFrame:
    """The whole chain over a drop folder of workbooks."""
    return run_daily(spark, catalog, read_workbooks(spark, drop_folder), cfg, incremental)

