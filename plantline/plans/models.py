"""The chain from bronze to gold, as lazily built DataFrames.

``GoldModels`` wires the staging, dimension, fact and feature builders
together for one run.  Each attribute is built once and shared, so a job
asking for several models reuses the same sub-plans (and Spark reuses the
identical shuffles inside one query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.functions.stops import PLANNED_KEYWORDS
from plantline.functions.text import ts_literal
from plantline.operators import marts, quality, staging
from plantline.plans.parallel import run_all
from plantline.sinks.workspace import shared_root


class GoldModels:
    def __init__(
        self,
        bronze: dict[str, DataFrame],
        cfg: RunConfig,
        keywords: tuple[str, ...] = PLANNED_KEYWORDS,
        validated_until: str | None = None,
        validated: dict[str, DataFrame] | None = None,
    ):
        """Validated rows are those in ``validated``, by table, or else taken from ``bronze``.

        ``validated_until``: rows loaded before this time were validated then, by an earlier run.
        """
        self.bronze = bronze
        self.cfg = cfg
        self.keywords = keywords
        self.validated_until = validated_until
        self._validated = dict(validated or {})

    def validated(self, table: str) -> DataFrame:
        if table not in self._validated:
            rows = quality.validated_rows(self.bronze[table], table, self.cfg)
            if self.validated_until:
                earlier = ts_literal(self.validated_until)
                known = F.col("_ingested_at") < earlier
                rows = rows.withColumn("validated_at", F.when(known, earlier).otherwise(F.col("validated_at")))
            self._validated[table] = rows
        return self._validated[table]

    def checkpointed(self, *names: str) -> "GoldModels":
        """The same models over staging models computed once and checkpointed: ``names``, or all of them.

        Jobs that combine several models (facts, features, assertions) would
        otherwise recompute the validation and latest-snapshot steps once per
        consumer, because column pruning makes each consumer's sub-plan
        differ.  The staging models are written concurrently to the shared
        checkpoint folder (``spark.checkpoint.dir``), which also cuts their
        lineage back to bronze.
        """
        plans = {name: getattr(self, name) for name in names or STAGED}
        shared_root(next(iter(plans.values())).sparkSession)
        out = GoldModels(self.bronze, self.cfg, self.keywords, self.validated_until, self._validated)
        out.__dict__.update(run_all({name: (lambda name=name: plans[name].checkpoint(eager=True)) for name in plans}))
        return out

    @cached_property
    def stg_realisations(self) -> DataFrame:
        return staging.stg_realisations(self.validated("raw_excel_realisations"))

    @cached_property
    def stg_arrets(self) -> DataFrame:
        return staging.stg_arrets(self.validated("raw_excel_arrets"))

    @cached_property
    def stg_rebuts(self) -> DataFrame:
        return staging.stg_rebuts(self.validated("raw_excel_rebuts"))

    @cached_property
    def stg_cadences(self) -> DataFrame:
        return staging.stg_cadences(self.validated("raw_excel_cadences"))

    @cached_property
    def latest_cadence(self) -> DataFrame:
        return staging.latest_cadence(self.stg_cadences)

    @cached_property
    def int_production_cadence(self) -> DataFrame:
        return staging.int_production_cadence(self.stg_realisations, self.latest_cadence)

    @cached_property
    def dim_machine(self) -> DataFrame:
        return marts.dim_machine(self.stg_realisations, self.stg_arrets)

    @cached_property
    def dim_produit(self) -> DataFrame:
        return marts.dim_produit(self.stg_realisations)

    @cached_property
    def dim_motif_arret(self) -> DataFrame:
        return marts.dim_motif_arret(self.stg_arrets, self.keywords)

    @cached_property
    def dim_temps(self) -> DataFrame:
        return marts.dim_temps(self.stg_realisations, self.stg_arrets)

    @cached_property
    def stoppage_rollup(self) -> DataFrame:
        return marts.stoppage_rollup(self.stg_arrets)

    @cached_property
    def scrap_rollup(self) -> DataFrame:
        return marts.scrap_rollup(self.stg_rebuts)

    @cached_property
    def fact_production(self) -> DataFrame:
        return marts.fact_production(self.int_production_cadence, self.dim_machine, self.dim_produit, self.dim_temps)

    @cached_property
    def fact_arrets(self) -> DataFrame:
        return marts.fact_arrets(self.stg_arrets, self.dim_machine, self.dim_motif_arret, self.dim_temps)

    @cached_property
    def fact_rebuts(self) -> DataFrame:
        return marts.fact_rebuts(
            self.stg_rebuts, self.int_production_cadence, self.dim_machine, self.dim_produit, self.dim_temps
        )

    @cached_property
    def production_features(self) -> DataFrame:
        return marts.production_features(
            self.fact_production, self.dim_machine, self.dim_produit, self.stoppage_rollup, self.scrap_rollup
        )


# Staging models shared by the dimensions, facts and features.
STAGED = ["stg_realisations", "stg_arrets", "stg_rebuts", "latest_cadence"]

GOLD_TABLES = [
    "dim_machine",
    "dim_produit",
    "dim_motif_arret",
    "dim_temps",
    "fact_production",
    "fact_arrets",
    "fact_rebuts",
    "production_features",
]
