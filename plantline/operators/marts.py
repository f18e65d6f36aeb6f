"""Star schema: dimensions, facts, per-order roll-ups and the feature table.

Functions take the staging DataFrames (and dimensions) and return lazy
DataFrames.  Dimension lookups are left joins, for which adaptive execution
picks the strategy from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.calendar import calendar_attributes
from plantline.functions.keys import surrogate_key
from plantline.functions.measures import duration_minutes, scrap_rate
from plantline.functions.product import product_code, product_label
from plantline.functions.stops import PLANNED_KEYWORDS, is_planned_stop
from plantline.functions.text import is_blank

UNSPECIFIED = "NON_RENSEIGNE"
# Margin of the day calendar on each side of the activity span.
CALENDAR_MARGIN_DAYS = 7
LONG_STOP_MINUTES = 60


def dim_machine(stg_real: DataFrame, stg_arr: DataFrame) -> DataFrame:
    """One row per non-blank machine of work orders and stoppages.

    ``atelier`` is the largest workshop (binary order) seen on its work
    orders, NULL for machines seen only in stoppages.  The union is grouped
    with map-side partial aggregation, so a machine carrying a large share
    of stoppages costs one row per task before the shuffle.
    """
    from_orders = stg_real.where(~is_blank("machine")).select("machine", "atelier")
    from_stops = stg_arr.where(~is_blank("machine")).select("machine", F.lit(None).cast("string").alias("atelier"))
    machines = from_orders.unionByName(from_stops).groupBy("machine").agg(F.max("atelier").alias("atelier"))
    return machines.select(
        surrogate_key("machine").alias("machine_key"),
        "machine",
        "atelier",
        F.lit(None).cast("string").alias("ligne"),
        F.lit(None).cast("decimal(18,4)").alias("capacite"),
    )


def dim_produit(stg_real: DataFrame) -> DataFrame:
    """One row per distinct product text carrying a ``[code]``, keyed by code.

    Two texts with one code give two rows with the same key; the uniqueness
    assertion reports them.
    """
    texts = stg_real.where(~is_blank("produit")).select("produit").distinct()
    parsed = texts.select(product_code("produit").alias("code"), product_label("produit").alias("libelle"))
    return parsed.where(F.col("code").isNotNull()).select(
        surrogate_key("code").alias("produit_key"),
        "code",
        "libelle",
        F.lit(None).cast("string").alias("famille"),
        F.lit(None).cast("string").alias("gamme"),
    )


def _reason_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "type_arret": F.coalesce(F.col("type_arret"), F.lit(UNSPECIFIED)),
            "motif": F.coalesce(F.col("motif"), F.lit(UNSPECIFIED)),
        }
    )


def dim_motif_arret(stg_arr: DataFrame, keywords: tuple[str, ...] = PLANNED_KEYWORDS) -> DataFrame:
    """Distinct (type, reason) pairs of stoppages with the planned flag."""
    pairs = _reason_columns(stg_arr.select("type_arret", "motif")).distinct()
    return pairs.select(
        surrogate_key("type_arret", "motif").alias("motif_key"),
        "type_arret",
        "motif",
        is_planned_stop("type_arret", keywords).alias("est_planifie"),
    )


def dim_temps(stg_real: DataFrame, stg_arr: DataFrame) -> DataFrame:
    """Day calendar from the first start to the last end, a week of margin each side.

    The bounds are one global min/max (partial aggregates per task), and the
    spine has one row per day of the span, whatever the data volume.
    """
    spans = stg_real.select("date_debut", "date_fin").unionByName(stg_arr.select("date_debut", "date_fin"))
    bounds = spans.agg(
        F.min("date_debut").alias("lo"),
        F.max(F.coalesce(F.col("date_fin"), F.col("date_debut"))).alias("hi"),
    )
    days = bounds.select(
        F.explode(
            F.sequence(
                F.date_sub(F.to_date("lo"), CALENDAR_MARGIN_DAYS),
                F.date_add(F.to_date("hi"), CALENDAR_MARGIN_DAYS),
            )
        ).alias("day")
    )
    return days.select(*calendar_attributes("day"))


def stoppage_rollup(stg_arr: DataFrame) -> DataFrame:
    """Per order: number of stoppages, total minutes, stoppages over an hour."""
    return stg_arr.groupBy("code_of").agg(
        F.count(F.lit(1)).alias("nb_arrets"),
        F.sum("duree_min").cast("decimal(20,2)").alias("duree_arrets_totale_min"),
        F.count_if(F.col("duree_min") > LONG_STOP_MINUTES).alias("nb_arrets_longs"),
    )


def scrap_rollup(stg_reb: DataFrame) -> DataFrame:
    """Per order: number of scrap lines and declared scrapped quantity."""
    return stg_reb.groupBy("code_of").agg(
        F.count(F.lit(1)).alias("nb_lignes_rebut"),
        F.sum("quantite").cast("bigint").alias("qte_rebut_declaree"),
    )


def _day_key(dim_t: DataFrame) -> DataFrame:
    return dim_t.select(F.col("date").alias("__day"), "temps_key")


def fact_production(ipc: DataFrame, dim_m: DataFrame, dim_p: DataFrame, dim_t: DataFrame) -> DataFrame:
    """One row per work order (and per product row of its code) with its keys and OEE."""
    machines = dim_m.select("machine", "machine_key")
    products = dim_p.select(F.col("code").alias("produit_code"), "produit_key")
    joined = (
        ipc.join(machines, "machine", "left")
        .join(products, "produit_code", "left")
        .withColumn("__day", F.to_date("date_debut"))
        .join(_day_key(dim_t), "__day", "left")
    )
    return joined.select(
        surrogate_key("code_of").alias("production_key"),
        "code_of",
        "machine_key",
        "produit_key",
        "temps_key",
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


def fact_arrets(stg_arr: DataFrame, dim_m: DataFrame, dim_r: DataFrame, dim_t: DataFrame) -> DataFrame:
    """One row per validated stoppage with machine, reason and day keys."""
    machines = dim_m.select("machine", "machine_key")
    reasons = dim_r.select(F.col("type_arret").alias("__t"), F.col("motif").alias("__m"), "motif_key")
    stops = stg_arr.withColumns(
        {
            "__t": F.coalesce(F.col("type_arret"), F.lit(UNSPECIFIED)),
            "__m": F.coalesce(F.col("motif"), F.lit(UNSPECIFIED)),
            "__day": F.to_date("date_debut"),
        }
    )
    joined = (
        stops.join(machines, "machine", "left")
        .join(reasons, ["__t", "__m"], "left")
        .join(_day_key(dim_t), "__day", "left")
    )
    return joined.select(
        surrogate_key("source_id").alias("arret_key"),
        "code_of",
        "machine_key",
        "motif_key",
        "temps_key",
        "date_debut",
        "date_fin",
        "duree_min",
    )


def fact_rebuts(stg_reb: DataFrame, ipc: DataFrame, dim_m: DataFrame, dim_p: DataFrame, dim_t: DataFrame) -> DataFrame:
    """One row per validated scrap entry; machine and product come through its order.

    Scrap of unknown orders stays with NULL machine and product keys.
    """
    orders = ipc.select("code_of", F.col("machine").alias("__machine"), "produit_code")
    machines = dim_m.select(F.col("machine").alias("__machine"), "machine_key")
    products = dim_p.select(F.col("code").alias("produit_code"), "produit_key")
    joined = (
        stg_reb.join(orders, "code_of", "left")
        .join(machines, "__machine", "left")
        .join(products, "produit_code", "left")
        .withColumn("__day", F.to_date("date_saisie"))
        .join(_day_key(dim_t), "__day", "left")
    )
    return joined.select(
        surrogate_key("source_id").alias("rebut_key"),
        "code_of",
        "machine_key",
        "produit_key",
        "composant_cible",
        "motif",
        "temps_key",
        "quantite",
        "date_saisie",
    )


def production_features(
    fact_p: DataFrame, dim_m: DataFrame, dim_p: DataFrame, stops: DataFrame, scrap: DataFrame
) -> DataFrame:
    """The production fact flattened with machine, workshop, label and per-order totals.

    Stoppages and scrap are aggregated per order before the join, so the
    join never fans out over individual stoppage rows.
    """
    machines = dim_m.select("machine_key", "machine", "atelier")
    labels = dim_p.select("produit_key", F.col("libelle").alias("produit"))
    joined = (
        fact_p.join(machines, "machine_key", "left")
        .join(labels, "produit_key", "left")
        .join(stops, "code_of", "left")
        .join(scrap, "code_of", "left")
    )
    zero_dec = F.lit(0).cast("decimal(20,2)")
    return joined.select(
        "production_key",
        "code_of",
        "machine",
        "atelier",
        "produit",
        "date_debut",
        "date_fin",
        duration_minutes("date_debut", "date_fin").alias("duree_of_min"),
        "qte_prevue",
        "qte_produite",
        "qte_rebut",
        "trs_pct",
        "disponibilite_pct",
        "performance_pct",
        "qualite_pct",
        F.coalesce(F.col("nb_arrets"), F.lit(0)).cast("bigint").alias("nb_arrets"),
        F.coalesce(F.col("duree_arrets_totale_min"), zero_dec).alias("duree_arrets_totale_min"),
        F.coalesce(F.col("nb_arrets_longs"), F.lit(0)).cast("bigint").alias("nb_arrets_longs"),
        F.coalesce(F.col("nb_lignes_rebut"), F.lit(0)).cast("bigint").alias("nb_lignes_rebut"),
        F.coalesce(F.col("qte_rebut_declaree"), F.lit(0)).cast("bigint").alias("qte_rebut_declaree"),
        scrap_rate("qte_rebut", "qte_produite").alias("taux_rebut_pct"),
    )
