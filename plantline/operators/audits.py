"""Checks between stored tables: loads against the ledger, fact keys against what they refer to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.schemas import SHEET_TABLES

LOAD = ["source_table", "filename", "dag_run_id"]
UNLOGGED = "unlogged"

# The columns of each fact that refer to another table, and the table each of them refers to.
REFERENCES = {
    "fact_production": ["machine_key", "produit_key", "temps_key"],
    "fact_arrets": ["machine_key", "motif_key", "temps_key", "code_of"],
    "fact_rebuts": ["machine_key", "produit_key", "temps_key", "code_of"],
}
REFERRED = {
    "machine_key": "dim_machine",
    "produit_key": "dim_produit",
    "motif_key": "dim_motif_arret",
    "temps_key": "dim_temps",
    "code_of": "fact_production",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_report(ledger: DataFrame, bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows of every load (table, workbook, run) by the ledger and in bronze, and whether they agree.

    Both sides are counted before they meet, so a load of any size is one
    row per task; grouping, unlike a join, lets a missing run match another.
    """
    sheets = F.create_map(*[F.lit(v) for pair in SHEET_TABLES.items() for v in pair])
    none = F.lit(None).cast("bigint")
    logged = ledger.select(
        sheets[F.col("sheet_name")].alias("source_table"),
        "filename",
        "dag_run_id",
        F.coalesce("rows_ingested", F.lit(0)).cast("bigint").alias("ledger_rows"),
        none.alias("bronze_rows"),
    ).where("source_table IS NOT NULL")
    stored = [
        rows.groupBy(F.col("_source_file").alias("filename"), F.col("_dag_run_id").alias("dag_run_id"))
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
        .select(F.lit(name).alias("source_table"), "filename", "dag_run_id", none.alias("ledger_rows"), "bronze_rows")
        for name, rows in bronze.items()
    ]
    loads = _union([logged, *stored]).groupBy(*LOAD).agg(
        F.sum("ledger_rows").alias("ledger_rows"), F.coalesce(F.sum("bronze_rows"), F.lit(0)).alias("bronze_rows")
    )
    status = (
        F.when(F.col("ledger_rows").isNull(), UNLOGGED)
        .when(F.col("ledger_rows") == F.col("bronze_rows"), "matched")
        .when(F.col("bronze_rows") == 0, "missing")
        .otherwise("differs")
    )
    return loads.withColumn("status", status)


def rows_of_loads(rows: DataFrame, loads: DataFrame, present: bool) -> DataFrame:
    """The bronze rows that belong (or do not belong) to any of ``loads`` (filename, dag_run_id)."""
    same = rows["_source_file"].eqNullSafe(loads["filename"]) & rows["_dag_run_id"].eqNullSafe(loads["dag_run_id"])
    return rows.join(loads, same, "left_semi" if present else "left_anti")


def reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each fact whose reference is missing, unknown, or stands for several rows.

    Facts are counted per value before the join, so a value that many rows
    share is joined once.
    """
    used = []
    for model, columns in REFERENCES.items():
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        used.append(
            tables[model].select(F.lit(model).alias("model"), F.inline(values)).groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        )
    referred = [
        tables[name].groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("copies")).withColumn("column_name", F.lit(c))
        for c, name in REFERRED.items()
    ]
    spark = tables["fact_production"].sparkSession
    # A row without weight for every reference keeps those of empty facts in the report.
    names = [(model, c, None, 0) for model, columns in REFERENCES.items() for c in columns]
    every = spark.createDataFrame(names, "model string, column_name string, value string, n bigint")
    joined = _union([*used, every]).join(_union(referred), ["column_name", "value"], "left")

    def rows_where(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    return joined.groupBy("model", "column_name").agg(
        F.sum("n").alias("rows"),
        rows_where("value IS NULL").alias("missing"),
        rows_where("value IS NOT NULL AND copies IS NULL").alias("unknown"),
        rows_where("copies > 1").alias("ambiguous"),
    )
