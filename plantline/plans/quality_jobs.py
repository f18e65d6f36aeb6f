"""Quality jobs over a plant data folder: rule checks, classes, routing and reports.

Every function takes a Spark session and the folder of bronze tables and
returns a lazy DataFrame covering all six tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.operators import quality
from plantline.operators.ordering import ordered_position
from plantline.operators.rules import rules_for
from plantline.schemas import BRONZE_TABLES
from plantline.sources.tables import read_bronze, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rules(table: str):
    def job(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
        return quality.rule_hits(read_table(spark, root, table), table, cfg or RunConfig())

    job.__name__ = f"rules_{table.removeprefix('raw_excel_')}"
    job.__doc__ = f"Rows of {table} breaking its rules, one row per broken rule."
    return job


rules_realisations = _rules("raw_excel_realisations")
rules_arrets = _rules("raw_excel_arrets")
rules_rebuts = _rules("raw_excel_rebuts")
rules_cadences = _rules("raw_excel_cadences")
rules_progressions = _rules("raw_excel_progressions")
rules_changements = _rules("raw_excel_changements")


def all_violations(bronze: dict[str, DataFrame], cfg: RunConfig) -> DataFrame:
    return _union([quality.violations(bronze[t], t, cfg) for t in BRONZE_TABLES])


def violations(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Violation rows of all six tables for one run (not stored)."""
    return all_violations(read_bronze(spark, root), cfg or RunConfig())


def classify_rows(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    cfg = cfg or RunConfig()
    bronze = read_bronze(spark, root)
    return _union([quality.classify(bronze[t], t, cfg) for t in BRONZE_TABLES])


def rule_violation_counts(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    cfg = cfg or RunConfig()
    bronze = read_bronze(spark, root)
    return _union([quality.rule_counts(bronze[t], t, cfg) for t in BRONZE_TABLES])


def quality_scores(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Score of every valid row: share of its table's rules passed, INFO counted."""
    cfg = cfg or RunConfig()
    bronze = read_bronze(spark, root)
    frames = []
    for t in BRONZE_TABLES:
        n_rules = len(rules_for(t))
        frames.append(
            quality.with_rule_flags(bronze[t], t, cfg)
            .where(F.col("row_class") == quality.VALID)
            .select(
                F.lit(t).alias("source_table"),
                "_id",
                "n_info",
                F.lit(n_rules).alias("n_rules"),
                quality.quality_score(F.col("n_info"), n_rules).alias("quality_score"),
            )
        )
    return _union(frames)


def routed_validated(bronze: dict[str, DataFrame], cfg: RunConfig) -> DataFrame:
    frames = [
        quality.validated_rows(bronze[t], t, cfg).select(
            F.lit(t).alias("source_table"),
            "_id",
            "quality_score",
            "quality_flags",
            "validated_at",
            "validated_dag_run_id",
        )
        for t in BRONZE_TABLES
    ]
    return _union(frames)


def routed_quarantine(bronze: dict[str, DataFrame], cfg: RunConfig) -> DataFrame:
    frames = [
        quality.quarantined_rows(bronze[t], t, cfg).select(
            F.lit(t).alias("source_table"),
            "_id",
            "failed_rules",
            "severity_max",
            "quarantined_at",
            "quarantine_dag_run_id",
        )
        for t in BRONZE_TABLES
    ]
    return _union(frames)


def route_validated(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return routed_validated(read_bronze(spark, root), cfg or RunConfig())


def route_quarantine(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return routed_quarantine(read_bronze(spark, root), cfg or RunConfig())


def stats_of(bronze: dict[str, DataFrame], cfg: RunConfig) -> DataFrame:
    return _union([quality.table_stats(bronze[t], t, cfg) for t in BRONZE_TABLES])


def quality_run_stats(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return stats_of(read_bronze(spark, root), cfg or RunConfig())


def quality_global_rate(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return quality.global_rate(quality_run_stats(spark, root, cfg))


def quality_table_report(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    return quality.table_report(quality_run_stats(spark, root, cfg))


OEE_RULE_PREFIX = "QC003"


def oee_anomalies(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """OEE rule violations of readings, INFO before CRITICAL (severity text descending), then row id.

    The position is computed with a distributed ordering, never a
    single-partition window.
    """
    cfg = cfg or RunConfig()
    table = "raw_excel_cadences"
    hits = quality.violations(read_table(spark, root, table), table, cfg).where(
        F.col("rule_code").startswith(OEE_RULE_PREFIX)
    )
    found = hits.select("source_row_id", "rule_code", "severity", "description")
    return ordered_position(found, [F.col("severity").desc(), F.col("source_row_id").asc(), F.col("rule_code").asc()])


def quarantine_reasons(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per table and blocking rule: quarantined rows, rows failing only it, share of quarantine."""
    q = route_quarantine(spark, root, cfg)
    per_table = q.groupBy("source_table").agg(F.count(F.lit(1)).alias("__total"))
    codes = q.select(
        "source_table",
        F.explode("failed_rules").alias("rule_code"),
        (F.size("failed_rules") == 1).alias("__sole"),
    )
    counts = codes.groupBy("source_table", "rule_code").agg(
        F.count(F.lit(1)).alias("quarantined_rows"),
        F.count_if("__sole").alias("sole_reason_rows"),
    )
    severity = F.create_map(
        *[x for t in BRONZE_TABLES for r in rules_for(t) for x in (F.lit(f"{t}/{r.code}"), F.lit(r.severity))]
    )
    from plantline.functions.measures import half_up_pct

    return counts.join(per_table, "source_table").select(
        "source_table",
        "rule_code",
        severity[F.concat_ws("/", "source_table", "rule_code")].alias("severity"),
        "quarantined_rows",
        "sole_reason_rows",
        half_up_pct(F.col("quarantined_rows"), F.col("__total")).alias("share_pct"),
    )
