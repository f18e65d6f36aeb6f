"""Gold-layer jobs over a plant data folder, one function per model or check.

Each job takes a Spark session and the folder holding the bronze tables,
and returns a lazy DataFrame.  Validation uses the run configuration (by
default ``as_of`` 2026-09-01 and the standard OEE thresholds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.functions.calendar import calendar_attributes
from plantline.functions.keys import surrogate_key
from plantline.functions.measures import duration_minutes as minutes_between
from plantline.functions.measures import scrap_rate as scrap_rate_of
from plantline.functions.product import product_code, product_label
from plantline.functions.stops import is_planned_stop as planned_flag
from plantline.functions.text import is_blank, trim_spaces
from plantline.operators.marts import UNSPECIFIED
from plantline.plans.models import GoldModels
from plantline.sources.tables import read_bronze, read_table


def models(spark: SparkSession, root: str, cfg: RunConfig | None = None, ingested_before: str | None = None) -> GoldModels:
    return GoldModels(read_bronze(spark, root, ingested_before), cfg or RunConfig())


def stg_realisations(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).stg_realisations


def stg_arrets(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).stg_arrets


def stg_rebuts(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).stg_rebuts


def stg_cadences(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).stg_cadences


def latest_cadence(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).latest_cadence


def int_production_cadence(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).int_production_cadence


def dim_machine(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).dim_machine


def dim_produit(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).dim_produit


def dim_motif_arret(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).dim_motif_arret


def dim_temps(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).dim_temps


def fact_production(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).checkpointed("stg_realisations", "stg_arrets", "latest_cadence").fact_production


def fact_arrets(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).checkpointed("stg_realisations", "stg_arrets").fact_arrets


def fact_rebuts(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).checkpointed().fact_rebuts


def production_features(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).checkpointed().production_features


def stoppage_rollup(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).stoppage_rollup


def scrap_rollup(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return models(spark, root, cfg).scrap_rollup


# Scalar functions applied over whole bronze tables.


def duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Fractional minutes of every work-order snapshot."""
    real = read_table(spark, root, "raw_excel_realisations")
    return real.select("_id", minutes_between("date_debut", "date_fin").alias("duree_min"))


def scrap_rate(spark: SparkSession, root: str) -> DataFrame:
    """Scrap rate in percent of every work-order snapshot."""
    real = read_table(spark, root, "raw_excel_realisations")
    return real.select("_id", scrap_rate_of("qte_rebut", "qte_produite").alias("taux_rebut_pct"))


def parse_product(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product texts split into code and label."""
    real = read_table(spark, root, "raw_excel_realisations")
    texts = real.where(~is_blank("produit")).select(trim_spaces("produit").alias("produit")).distinct()
    return texts.select("produit", product_code("produit").alias("code"), product_label("produit").alias("libelle"))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Row-id key and (type, reason) key of every stoppage, as stored."""
    arr = read_table(spark, root, "raw_excel_arrets")
    return arr.select(
        "_id",
        surrogate_key("_id").alias("id_key"),
        surrogate_key("type_arret", "motif").alias("pair_key"),
    )


def is_planned_stop(spark: SparkSession, root: str) -> DataFrame:
    """Planned flag of every distinct trimmed stoppage type."""
    arr = read_table(spark, root, "raw_excel_arrets")
    types = arr.select(F.coalesce(trim_spaces("type_arret"), F.lit(UNSPECIFIED)).alias("type_arret")).distinct()
    return types.select("type_arret", planned_flag("type_arret").alias("est_planifie"))


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every day with a work-order or stoppage start."""
    days = (
        read_table(spark, root, "raw_excel_realisations")
        .select(F.to_date("date_debut").alias("day"))
        .unionByName(read_table(spark, root, "raw_excel_arrets").select(F.to_date("date_debut").alias("day")))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return days.select(*calendar_attributes("day"))
