"""Building and publishing the gold tables: full rebuilds and incremental fact merges.

A full refresh materialises the staging models once (cutting their lineage
so a lost executor recomputes from the stored copy, not from bronze), then
publishes the four dimensions, the three facts and the feature table as new
versions, and finally writes the assertion report.

An incremental refresh rebuilds the dimensions and the feature table, but
feeds each fact only the rows at or after the fact's high-water mark (the
largest event time already stored), merged by surrogate key: stored rows
whose key occurs in the batch are replaced, the others kept.  Facts are stored
in buckets by key (``plantline.sinks.facts``), so a merge rewrites only the
buckets its batch falls into, and the mark needs no scan.  Late rows, rows
without a time and updates to older orders are missed by design; a
``full_refresh`` flag rebuilds the facts from scratch instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions.text import ts_literal
from plantline.operators import assertions
from plantline.plans.models import GOLD_TABLES, STAGED, GoldModels
from plantline.plans.parallel import run_all
from plantline.sinks.facts import FactTable
from plantline.sinks.store import Store

# Fact name -> (key column, event-time column).
FACT_KEYS = {
    "fact_production": ("production_key", "date_debut"),
    "fact_arrets": ("arret_key", "date_debut"),
    "fact_rebuts": ("rebut_key", "date_saisie"),
}
# The staging model that gives each fact its rows: dimension joins drop none, so its largest time is the fact's.
FACT_SOURCES = {"fact_production": "stg_realisations", "fact_arrets": "stg_arrets", "fact_rebuts": "stg_rebuts"}
FACTS = list(FACT_KEYS)
DIMENSIONS = ["dim_machine", "dim_produit", "dim_motif_arret", "dim_temps"]
# High-water mark of an empty fact.
EMPTY_MARK = "1900-01-01 00:00:00"


@dataclass
class GoldBuild:
    """Stored tables; for an incremental run also its models, each fact's batch, and each fact as rebuilt from all rows."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    batches: dict[str, DataFrame] = field(default_factory=dict)
    full: dict[str, DataFrame] = field(default_factory=dict)
    models: GoldModels | None = None


def materialise(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Write an intermediate model once and read it back (lineage cut)."""
    return store.publish(name, df)


def _staged_models(store: Store, models: GoldModels) -> GoldModels:
    """Store the staging layer the dimensions and facts share, the four models concurrently."""
    staged = GoldModels(models.bronze, models.cfg, models.keywords, models.validated_until, models._validated)
    plans = {name: getattr(models, name) for name in STAGED}
    stored = run_all({name: (lambda name=name: materialise(store, f"_work/{name}", plans[name])) for name in STAGED})
    for name, df in stored.items():
        staged.__dict__[name] = df
    return staged


def _publish_dimensions(store: Store, m: GoldModels) -> dict[str, DataFrame]:
    plans = {name: getattr(m, name) for name in DIMENSIONS}
    stored = run_all({name: (lambda name=name: store.publish(name, plans[name])) for name in DIMENSIONS})
    m.__dict__.update(stored)
    return stored


def fact_table(store: Store, fact: str) -> FactTable:
    return FactTable(store, fact, *FACT_KEYS[fact])


def read_model(store: Store, name: str) -> DataFrame | None:
    """The current version of a gold table, or None."""
    return fact_table(store, name).read() if name in FACT_KEYS else store.read(name)


def _publish_facts(store: Store, m: GoldModels) -> dict[str, DataFrame]:
    plans = {fact: getattr(m, fact) for fact in FACTS}
    return run_all({fact: (lambda fact=fact: fact_table(store, fact).replace(plans[fact])) for fact in FACTS})


def _publish_features(store: Store, m: GoldModels, tables: dict[str, DataFrame]) -> None:
    """Store the feature table and the assertion report of the dimensions and facts in ``tables``, and add both."""
    m.__dict__["fact_production"] = tables["fact_production"]
    checked = tables | {assertions.VALIDATED_REALISATIONS: m.validated("raw_excel_realisations")}
    plans = {"production_features": m.production_features, "assertion_report": assertions.report(checked)}
    tables.update(run_all({name: (lambda name=name: store.publish(name, plans[name])) for name in plans}))


def build_star(store: Store, models: GoldModels) -> tuple[GoldModels, GoldBuild]:
    """Store the dimensions and facts built from the validated rows of ``models``; also returns the stored staging models."""
    m = _staged_models(store, models)
    build = GoldBuild()
    build.tables.update(_publish_dimensions(store, m))
    build.tables.update(_publish_facts(store, m))
    return m, build


def build_full(store: Store, models: GoldModels) -> GoldBuild:
    """Rebuild every gold table from the validated rows of ``models``."""
    m, build = build_star(store, models)
    _publish_features(store, m, build.tables)
    return build


def high_water_batch(candidate: DataFrame, last_time: Column, time_col: str) -> DataFrame:
    """Rows of a fact build at or after ``last_time``, the latest one stored (NULL: 1900-01-01); NULL times never pass."""
    return candidate.where(F.col(time_col) >= F.coalesce(last_time, ts_literal(EMPTY_MARK)))


def build_incremental(store: Store, models: GoldModels, full_refresh: bool = False) -> GoldBuild:
    """Rebuild dimensions and features; merge each fact's high-water batch into its stored version."""
    if full_refresh:
        return build_full(store, models)
    m = _staged_models(store, models)
    build = GoldBuild(models=m)
    build.tables.update(_publish_dimensions(store, m))
    build.full.update({fact: getattr(m, fact) for fact in FACTS})

    def refresh(fact: str) -> tuple[DataFrame, DataFrame]:
        table = fact_table(store, fact)
        if table.manifest() is None:
            return build.full[fact], table.replace(build.full[fact])
        batch = materialise(store, f"_work/batch_{fact}", high_water_batch(build.full[fact], table.last_time(), table.time_col))
        return batch, table.merge(batch)

    for fact, (batch, table) in run_all({fact: (lambda fact=fact: refresh(fact)) for fact in FACTS}).items():
        build.batches[fact], build.tables[fact] = batch, table
    _publish_features(store, m, build.tables)
    return build


def model_rows(build: GoldBuild, names: list[str] | None = None) -> DataFrame:
    """(model, rows) for the built tables, counted from the stored versions."""
    spark = next(iter(build.tables.values())).sparkSession
    wanted = names or GOLD_TABLES
    counts = run_all({n: build.tables[n].count for n in wanted})
    return spark.createDataFrame([(n, counts[n]) for n in wanted], "model string, rows bigint")
