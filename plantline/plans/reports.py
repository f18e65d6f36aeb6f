"""Operational reports over the gold models and the bronze history.

Each function takes a Spark session and the folder of bronze tables and
returns a lazy DataFrame.  Shares over a whole table use a scalar subquery
for the total (planned by Spark, never collected by hand).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.functions.keys import row_digest
from plantline.functions.product import product_code
from plantline.operators import assertions
from plantline.operators.marts import UNSPECIFIED
from plantline.operators.ordering import ordered_position
from plantline.plans.gold_jobs import models
from plantline.plans.models import GOLD_TABLES, GoldModels
from plantline.schemas import BRONZE_COLUMNS
from plantline.sources.tables import read_table


def oee_by_machine_day(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Orders, pieces and mean OEE of latest readings per machine and start day."""
    ipc = models(spark, root, cfg).int_production_cadence
    return (
        ipc.withColumn("jour", F.to_date("date_debut"))
        .groupBy("machine", "jour")
        .agg(
            F.count(F.lit(1)).alias("nb_of"),
            F.sum("qte_produite").cast("bigint").alias("qte_produite"),
            F.avg(F.col("trs_pct").cast("double")).alias("avg_trs_pct"),
            F.count_if(F.col("trs_pct").isNull()).alias("orders_without_reading"),
        )
    )


def downtime_pareto(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Stoppage reasons by minutes lost, with share and cumulative share."""
    stops = models(spark, root, cfg).stg_arrets
    per_reason = (
        stops.select(
            F.coalesce("type_arret", F.lit(UNSPECIFIED)).alias("type_arret"),
            F.coalesce("motif", F.lit(UNSPECIFIED)).alias("motif"),
            "duree_min",
        )
        .groupBy("type_arret", "motif")
        .agg(
            F.count(F.lit(1)).alias("nb_arrets"),
            F.coalesce(F.sum("duree_min"), F.lit(0)).cast("decimal(20,2)").alias("total_min"),
        )
    )
    total = per_reason.select(F.sum("total_min")).scalar()
    ranked = ordered_position(
        per_reason,
        [F.col("total_min").desc(), F.col("type_arret").asc(), F.col("motif").asc()],
        running={"__cum": F.col("total_min")},
    )
    share = F.when(total != 0, F.col("total_min").cast("double") * 100 / total.cast("double"))
    cumulative = F.when(total != 0, F.col("__cum").cast("double") * 100 / total.cast("double"))
    return ranked.select(
        "type_arret",
        "motif",
        "nb_arrets",
        "total_min",
        share.alias("share_pct"),
        F.col("position").cast("int").alias("position"),
        cumulative.alias("cumulative_pct"),
    )


def planned_downtime_share(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Weekly planned and unplanned stoppage minutes per machine."""
    m = models(spark, root, cfg).checkpointed()
    facts = (
        m.fact_arrets.join(m.dim_machine.select("machine_key", "machine"), "machine_key", "left")
        .join(m.dim_motif_arret.select("motif_key", "est_planifie"), "motif_key", "left")
        .join(m.dim_temps.select("temps_key", "annee", "semaine"), "temps_key", "left")
    )
    zero = F.lit(0).cast("decimal(20,2)")
    weekly = facts.groupBy("machine", "annee", "semaine").agg(
        F.coalesce(F.sum(F.when(F.col("est_planifie"), F.col("duree_min"))), zero).cast("decimal(20,2)").alias("planned_min"),
        F.coalesce(F.sum(F.when(~F.col("est_planifie"), F.col("duree_min"))), zero)
        .cast("decimal(20,2)")
        .alias("unplanned_min"),
    )
    total = F.col("planned_min") + F.col("unplanned_min")
    return weekly.select(
        "machine",
        "annee",
        "semaine",
        "planned_min",
        "unplanned_min",
        F.when(total != 0, F.col("planned_min").cast("double") * 100 / total.cast("double")).alias("planned_share_pct"),
    )


def scrap_by_component(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Validated scrap by (component, reason) with each pair's share of all pieces."""
    scrap = models(spark, root, cfg).stg_rebuts
    groups = scrap.groupBy("composant_cible", "motif").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.coalesce(F.sum("quantite"), F.lit(0)).cast("bigint").alias("quantite"),
    )
    total = groups.select(F.sum("quantite")).scalar()
    return groups.select(
        "composant_cible",
        "motif",
        "nb_lignes",
        "quantite",
        F.when(total != 0, F.col("quantite").cast("double") * 100 / total.cast("double")).alias("share_pct"),
    )


def overlapping_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical stoppage or scrap rows loaded more than once."""
    frames = []
    for table in ["raw_excel_arrets", "raw_excel_rebuts"]:
        data_cols = [c for c, _ in BRONZE_COLUMNS[table]]
        groups = (
            read_table(spark, root, table)
            .groupBy(row_digest(*data_cols).alias("digest"))
            .agg(
                F.min("_id").alias("first_id"),
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct("_source_file").alias("files"),
            )
            .where(F.col("copies") >= 2)
        )
        frames.append(
            groups.select(
                F.lit(table).alias("source_table"),
                "first_id",
                "copies",
                "files",
                (F.col("copies") - 1).alias("excess"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def product_key_conflicts(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Product codes exported under several labels."""
    from plantline.functions.product import product_label

    real = models(spark, root, cfg).stg_realisations
    parsed = real.select(
        "code_of", product_code("produit").alias("code"), product_label("produit").alias("libelle")
    ).where(F.col("code").isNotNull())
    labels = parsed.select("code", "libelle").distinct().groupBy("code").agg(
        F.count(F.lit(1)).alias("n_labels"), F.array_sort(F.collect_list("libelle")).alias("libelles")
    )
    orders = parsed.groupBy("code").agg(F.count_distinct("code_of").alias("n_orders"))
    return labels.where(F.col("n_labels") >= 2).join(orders, "code").select("code", "n_labels", "libelles", "n_orders")


def assertion_tables(m: GoldModels) -> dict[str, DataFrame]:
    tables = {name: getattr(m, name) for name in GOLD_TABLES}
    tables[assertions.VALIDATED_REALISATIONS] = m.validated("raw_excel_realisations")
    return tables


def assert_not_null(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return assertions.null_counts(assertion_tables(models(spark, root, cfg).checkpointed()))


def assert_unique(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return assertions.duplicates(assertion_tables(models(spark, root, cfg).checkpointed()))


def assertion_report(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return assertions.report(assertion_tables(models(spark, root, cfg).checkpointed()))


def changeover_summary(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per machine: validated changeovers, their total and mean minutes, first and last start.

    Changeovers are checked and validated like every sheet but feed no gold
    model; this report puts them to use.  Machines are trimmed, case kept.
    """
    from plantline.functions.text import trim_spaces
    from plantline.operators import quality as q

    cfg = cfg or RunConfig()
    table = "raw_excel_changements"
    valid = q.validated_rows(read_table(spark, root, table), table, cfg)
    return (
        valid.select(trim_spaces("machine").alias("machine"), "duree_min", "date_debut")
        .groupBy("machine")
        .agg(
            F.count(F.lit(1)).alias("nb_changements"),
            F.coalesce(F.sum("duree_min"), F.lit(0)).cast("decimal(20,2)").alias("total_min"),
            F.avg(F.col("duree_min").cast("double")).alias("avg_min"),
            F.min("date_debut").alias("first_debut"),
            F.max("date_debut").alias("last_debut"),
        )
    )


def export_quality(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per loaded report file and table: rows, valid rows, quarantined rows and the valid rate.

    Points at the exports that bring the most rule breakers.
    """
    from plantline.functions.measures import half_up_pct
    from plantline.operators import quality as q
    from plantline.schemas import BRONZE_TABLES
    from plantline.sources.tables import read_bronze

    cfg = cfg or RunConfig()
    bronze = read_bronze(spark, root)
    frames = []
    for t in BRONZE_TABLES:
        flagged = q.with_rule_flags(bronze[t], t, cfg).select("_source_file", "row_class")
        frames.append(
            flagged.groupBy("_source_file").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("row_class") == q.VALID).alias("rows_valid"),
                F.count_if(F.col("row_class") != q.VALID).alias("rows_quarantined"),
            ).select(F.col("_source_file").alias("source_file"), F.lit(t).alias("source_table"), "rows", "rows_valid",
                     "rows_quarantined", half_up_pct(F.col("rows_valid"), F.col("rows")).alias("quality_rate_pct"))
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def oee_by_workshop_week(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Weekly OEE of each workshop, from each work order's final snapshot and latest reading.

    Orders are joined to their machine's workshop (machine dimension) and to
    the ISO year and week of their start day (day dimension): orders, produced
    pieces, and the mean OEE and factors of the orders' latest readings.
    Orders without a reading count in nb_of but not in the means.  Working
    from the one-row-per-order model keeps orders whose code has two product
    labels from counting twice, without a deduplicating shuffle.
    """
    m = models(spark, root, cfg).checkpointed()
    orders = m.int_production_cadence.withColumn("__day", F.to_date("date_debut"))
    joined = orders.join(m.dim_machine.select("machine", F.col("atelier").alias("__atelier")), "machine", "left").join(
        m.dim_temps.select(F.col("date").alias("__day"), "annee", "semaine"), "__day", "left"
    )

    def mean(c: str):
        return F.avg(F.col(c).cast("double"))

    return joined.groupBy(F.col("__atelier").alias("atelier"), "annee", "semaine").agg(
        F.count(F.lit(1)).alias("nb_of"),
        F.sum("qte_produite").cast("bigint").alias("qte_produite"),
        mean("trs_pct").alias("avg_trs_pct"),
        mean("disponibilite_pct").alias("avg_disponibilite_pct"),
        mean("performance_pct").alias("avg_performance_pct"),
        mean("qualite_pct").alias("avg_qualite_pct"),
    )


def changeover_matrix(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Changeovers and their mean minutes per machine, previous and next product, for planning production order.

    Changeovers repeated by overlapping exports count once.  A product is NULL
    when its order is not named, not found or has no product code.
    """
    m = models(spark, root, cfg)
    columns = ["machine", "of_precedent", "of_suivant", "date_debut", "date_fin", "duree_min"]
    changes = m.validated("raw_excel_changements").select(*columns).distinct()
    products = m.stg_realisations.where("code_of is not null").select(
        F.trim("code_of").alias("code_of"), product_code(F.col("produit")).alias("product")
    )
    before = products.select(F.col("code_of").alias("previous"), F.col("product").alias("produit_precedent"))
    after = products.select(F.col("code_of").alias("next"), F.col("product").alias("produit_suivant"))
    return (
        changes.join(before, F.trim("of_precedent") == F.col("previous"), "left")
        .join(after, F.trim("of_suivant") == F.col("next"), "left")
        .groupBy(F.trim("machine").alias("machine"), "produit_precedent", "produit_suivant")
        .agg(F.count(F.lit(1)).alias("nb_changements"), F.avg(F.col("duree_min").cast("double")).alias("avg_duree_min"))
    )
