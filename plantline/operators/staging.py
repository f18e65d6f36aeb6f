"""Staging models over validated rows: light cleaning and latest-record picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.product import product_code
from plantline.functions.text import is_blank, trim_spaces


def most_advanced(rows: DataFrame, code: Column, row_id: str) -> DataFrame:
    """The row of each ``code`` with the latest ``date_fin`` (NULL last), then the largest ``qte_produite`` with NULL
    ranked first, then the largest ``row_id``.

    ``row_number() == 1`` is planned as a window group limit, which keeps only
    the local top row of each group before the shuffle, so a very large work
    order does not move all its snapshots.
    """
    order = Window.partitionBy(code).orderBy(
        F.col("date_fin").desc_nulls_last(),
        F.col("qte_produite").desc_nulls_first(),
        F.col(row_id).desc(),
    )
    return rows.select("*", F.row_number().over(order).alias("__rn")).where(F.col("__rn") == 1).drop("__rn")


def stg_realisations(validated: DataFrame) -> DataFrame:
    """The most advanced validated snapshot of each work order (by trimmed ``code_of``), text trimmed."""
    latest = most_advanced(validated.where(~is_blank("code_of")), trim_spaces("code_of"), "_id")
    return latest.select(
        F.col("_id").alias("source_id"),
        trim_spaces("code_of").alias("code_of"),
        trim_spaces("atelier").alias("atelier"),
        trim_spaces("machine").alias("machine"),
        trim_spaces("produit").alias("produit"),
        "date_debut",
        "date_fin",
        "qte_prevue",
        "qte_produite",
        "qte_rebut",
        trim_spaces("statut").alias("statut"),
        "quality_score",
        "validated_at",
    )


def newer_realisations(stored: DataFrame, validated: DataFrame) -> DataFrame:
    """The most advanced snapshots of the work orders in ``validated``, which may be ones that ``stored`` has already.

    ``stored`` is an earlier result of ``stg_realisations``.  A work order's best row is
    the best of its best rows so far, so this equals ranking all snapshots anew.
    """
    new = stg_realisations(validated)
    known = stored.join(new.select("code_of"), "code_of", "left_semi").select(*new.columns)
    return most_advanced(known.unionByName(new), F.col("code_of"), "source_id")


def stg_arrets(validated: DataFrame) -> DataFrame:
    """Validated stoppages with trimmed text; repeated exports stay repeated."""
    return validated.select(
        F.col("_id").alias("source_id"),
        trim_spaces("code_of").alias("code_of"),
        trim_spaces("machine").alias("machine"),
        trim_spaces("motif").alias("motif"),
        trim_spaces("type_arret").alias("type_arret"),
        "date_debut",
        "date_fin",
        "duree_min",
        "validated_at",
    )


def stg_rebuts(validated: DataFrame) -> DataFrame:
    """Validated scrap entries with trimmed text, without the sheet's machine and product."""
    return validated.select(
        F.col("_id").alias("source_id"),
        trim_spaces("code_of").alias("code_of"),
        trim_spaces("motif").alias("motif"),
        trim_spaces("composant_cible").alias("composant_cible"),
        "quantite",
        "date_saisie",
        F.col("validated_at").alias("date_validation"),
    )


def stg_cadences(validated: DataFrame) -> DataFrame:
    """Validated OEE readings: order code, produced quantity and the four percentages."""
    return validated.select(
        F.col("_id").alias("source_id"),
        trim_spaces("code_of").alias("code_of"),
        "qte_produite",
        "trs_pct",
        "disponibilite_pct",
        "performance_pct",
        "qualite_pct",
        "validated_at",
    )


def latest_cadence(stg_cad: DataFrame) -> DataFrame:
    """The most recently validated reading per order; ties go to the larger source_id.

    All readings of one quality run share ``validated_at``, so the id breaks
    ties deterministically.
    """
    order = Window.partitionBy("code_of").orderBy(F.col("validated_at").desc(), F.col("source_id").desc())
    return stg_cad.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") == 1).drop("__rn")


def int_production_cadence(stg_real: DataFrame, latest_cad: DataFrame) -> DataFrame:
    """Each order's final snapshot with its latest OEE reading and product code."""
    cad = latest_cad.select("code_of", "trs_pct", "disponibilite_pct", "performance_pct", "qualite_pct")
    return stg_real.join(cad, "code_of", "left").select(
        "code_of",
        "atelier",
        "machine",
        "produit",
        product_code("produit").alias("produit_code"),
        "date_debut",
        "date_fin",
        "qte_prevue",
        "qte_produite",
        "qte_rebut",
        "statut",
        "trs_pct",
        "disponibilite_pct",
        "performance_pct",
        "qualite_pct",
    )
