"""Data assertions on the validated work orders and the gold tables.

Ten not-null and eight uniqueness checks.  A check returns the failing rows
(NULL values, or values occurring more than once); the report counts them.
Failures never stop a build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALIDATED_REALISATIONS = "validated_raw_excel_realisations"

# (model, column) pairs that must be filled.
NOT_NULL = [
    (VALIDATED_REALISATIONS, "_id"),
    (VALIDATED_REALISATIONS, "code_of"),
    ("dim_machine", "machine_key"),
    ("dim_produit", "produit_key"),
    ("dim_motif_arret", "motif_key"),
    ("dim_temps", "temps_key"),
    ("fact_production", "production_key"),
    ("fact_production", "code_of"),
    ("fact_arrets", "arret_key"),
    ("fact_rebuts", "rebut_key"),
]

# (model, column) pairs that must not repeat a non-NULL value.
UNIQUE = [
    (VALIDATED_REALISATIONS, "_id"),
    ("dim_machine", "machine_key"),
    ("dim_produit", "produit_key"),
    ("dim_motif_arret", "motif_key"),
    ("dim_temps", "temps_key"),
    ("fact_production", "production_key"),
    ("fact_arrets", "arret_key"),
    ("fact_rebuts", "rebut_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, value, n) of the unique columns: rows per value, partially aggregated before the shuffle."""
    frames = []
    for model in dict.fromkeys(m for m, _ in UNIQUE):
        cols = [c for m, c in UNIQUE if m == model]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        frames.append(tables[model].select(F.lit(model).alias("model"), F.inline(pairs)))
    known = _union(frames).where(F.col("value").isNotNull())
    return known.groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, failures: NULL rows per required column, from one plain aggregate per model."""
    frames = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL):
        cols = [c for m, c in NOT_NULL if m == model]
        totals = tables[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])
        frames.append(totals.select(F.lit(model).alias("model"), F.inline(pairs)))
    return _union(frames)


def duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, unique_field, n_records: non-NULL values seen more than once."""
    return _value_counts(tables).where("n > 1").select(
        "model", "column_name", F.col("value").alias("unique_field"), F.col("n").alias("n_records")
    )


def _name(kind: str, model: str, col: str) -> str:
    prefix = "source_" if model == VALIDATED_REALISATIONS else ""
    return f"{prefix}{kind}_{model}_{col}"


def report(tables: dict[str, DataFrame]) -> DataFrame:
    """assertion, failures, should_warn, should_error for all eighteen checks.

    For uniqueness, failures is the number of distinct duplicated values.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [(_name("not_null", m, c), "not_null", m, c) for m, c in NOT_NULL]
    names += [(_name("unique", m, c), "unique", m, c) for m, c in UNIQUE]
    wanted = spark.createDataFrame(names, "assertion string, kind string, model string, column_name string")
    repeated = duplicates(tables).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    found = null_counts(tables).withColumn("kind", F.lit("not_null")).unionByName(repeated.withColumn("kind", F.lit("unique")))
    failures = F.coalesce("failures", F.lit(0)).cast("bigint")
    return wanted.join(found, ["kind", "model", "column_name"], "left").select(
        "assertion", failures.alias("failures"), (failures != 0).alias("should_warn"), (failures != 0).alias("should_error")
    )
