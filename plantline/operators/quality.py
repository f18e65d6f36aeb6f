"""Rule evaluation, row classification and routing to validated or quarantine.

Every bronze table is checked in one scan: each rule becomes a boolean
column, the row class and the INFO count are plain boolean arithmetic over
them (inside whole-stage codegen), and every report below derives from that
one projection.  Violations are emitted by exploding a per-row array of the
broken rules, so no row id ever travels to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.functions.measures import half_up_pct
from plantline.functions.text import ts_literal
from plantline.operators.rules import CRITICAL, INFO, WARNING, Rule, rules_for

VALID = "VALID"

VIOLATION_COLUMNS = [
    "dag_run_id",
    "source_table",
    "source_row_id",
    "rule_code",
    "rule_family",
    "severity",
    "description",
    "is_violated",
    "checked_at",
]


def _flag(rule: Rule) -> str:
    return f"__v_{rule.code}"


def with_rule_flags(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Add one boolean column per rule plus the row's class and INFO count.

    Added columns: ``__v_<code>`` per rule, ``row_class`` (CRITICAL, WARNING
    or VALID) and ``n_info`` (distinct INFO rules broken).
    """
    rules = rules_for(table)
    flagged = df.selectExpr("*", *[f"{r.sql(cfg)} AS {_flag(r)}" for r in rules])

    def any_of(sev: str) -> str:
        return " OR ".join(_flag(r) for r in rules if r.severity == sev) or "false"

    infos = [f"CAST({_flag(r)} AS INT)" for r in rules if r.severity == INFO]
    return flagged.selectExpr(
        "*",
        f"CASE WHEN {any_of(CRITICAL)} THEN '{CRITICAL}' WHEN {any_of(WARNING)} THEN '{WARNING}' "
        f"ELSE '{VALID}' END AS row_class",
        f"CAST({' + '.join(infos) or '0'} AS INT) AS n_info",
    )


def violations(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """One row per (row, broken rule) of a bronze table; passes are not recorded."""
    rules = rules_for(table)

    def entry(r: Rule) -> str:
        text = r.description.replace("'", "''")
        return (
            f"CASE WHEN {r.sql(cfg)} THEN named_struct('rule_code', '{r.code}', 'rule_family', '{r.family}', "
            f"'severity', '{r.severity}', 'description', '{text}') END"
        )

    broken = f"explode(array({', '.join(entry(r) for r in rules)})) AS v"
    return (
        df.selectExpr("_id", broken)
        .where(F.col("v").isNotNull())
        .select(
            F.lit(cfg.run_id).alias("dag_run_id"),
            F.lit(table).alias("source_table"),
            F.col("_id").alias("source_row_id"),
            "v.rule_code",
            "v.rule_family",
            "v.severity",
            "v.description",
            F.lit(True).alias("is_violated"),
            ts_literal(cfg.as_of).alias("checked_at"),
        )
    )


def rule_hits(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Rule-set check of one table: (source_row_id, rule_code, severity) per broken rule."""
    return violations(df, table, cfg).select("source_row_id", "rule_code", "severity")


def classify(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Class of every row: source_table, _id, row_class, n_info, quarantined."""
    return (
        with_rule_flags(df.select(*df.columns), table, cfg)
        .select(
            F.lit(table).alias("source_table"),
            "_id",
            "row_class",
            "n_info",
            (F.col("row_class") != VALID).alias("quarantined"),
        )
    )


def quality_score(n_info: Column, n_rules: int) -> Column:
    """(1 - n_info / n_rules) * 100 rounded half up to 2 places, exact decimal."""
    return half_up_pct(F.lit(n_rules) - n_info, F.lit(n_rules))


def _info_flags(rules: list[Rule]) -> Column:
    codes = sorted(r.code for r in rules if r.severity == INFO)
    if not codes:
        return F.lit(VALID)
    joined = F.concat_ws(", ", *[F.when(F.col(f"__v_{c}"), F.lit(c)) for c in codes])
    return F.when(joined == "", F.lit(VALID)).otherwise(joined)


def _failed_rules(rules: list[Rule]) -> Column:
    blocking = sorted(r.code for r in rules if r.severity in (CRITICAL, WARNING))
    return F.array_compact(F.array(*[F.when(F.col(f"__v_{c}"), F.lit(c)) for c in blocking]))


def validated_rows(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Bronze rows with no CRITICAL or WARNING violation, scored and flagged.

    Output: the bronze columns followed by quality_score, quality_flags,
    validated_at and validated_dag_run_id.
    """
    rules = rules_for(table)
    flagged = with_rule_flags(df, table, cfg).where(F.col("row_class") == VALID)
    return flagged.select(
        *[F.col(c) for c in df.columns if c not in ("row_class", "n_info") and not c.startswith("__v_")],
        quality_score(F.col("n_info"), len(rules)).alias("quality_score"),
        _info_flags(rules).alias("quality_flags"),
        ts_literal(cfg.as_of).alias("validated_at"),
        F.lit(cfg.run_id).alias("validated_dag_run_id"),
    )


def quarantined_rows(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Bronze rows with any CRITICAL or WARNING violation.

    Output: the bronze columns followed by failed_rules (distinct blocking
    codes, sorted; INFO never listed), severity_max, quarantined_at and
    quarantine_dag_run_id.
    """
    rules = rules_for(table)
    flagged = with_rule_flags(df, table, cfg).where(F.col("row_class") != VALID)
    return flagged.select(
        *[F.col(c) for c in df.columns if c not in ("row_class", "n_info") and not c.startswith("__v_")],
        _failed_rules(rules).alias("failed_rules"),
        F.col("row_class").alias("severity_max"),
        ts_literal(cfg.as_of).alias("quarantined_at"),
        F.lit(cfg.run_id).alias("quarantine_dag_run_id"),
    )


def checked_rows(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Every bronze row with all that a quality run records about it.

    Output: the bronze columns, row_class, quality_score, quality_flags,
    failed_rules, and ``broken``, one entry for each broken rule.
    """
    rules = rules_for(table)

    def entry(r: Rule) -> str:
        text = r.description.replace("'", "''")
        return (
            f"IF({_flag(r)}, named_struct('rule_code', '{r.code}', 'rule_family', '{r.family}', "
            f"'severity', '{r.severity}', 'description', '{text}'), NULL)"
        )

    return with_rule_flags(df, table, cfg).select(
        *df.columns,
        "row_class",
        quality_score(F.col("n_info"), len(rules)).alias("quality_score"),
        _info_flags(rules).alias("quality_flags"),
        _failed_rules(rules).alias("failed_rules"),
        F.expr(f"array_compact(array({', '.join(entry(r) for r in rules)}))").alias("broken"),
    )


def class_counts() -> list[Column]:
    """Aggregates over ``row_class``: rows checked, valid, warning and critical."""
    return [
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(F.col("row_class") == VALID).alias("rows_valid"),
        F.count_if(F.col("row_class") == WARNING).alias("rows_warning"),
        F.count_if(F.col("row_class") == CRITICAL).alias("rows_critical"),
    ]


def table_stats(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Rows checked, valid, warning, critical and quarantined, with the valid rate.

    An empty table yields no row.
    """
    classes = with_rule_flags(df.select(*df.columns), table, cfg).select("row_class")
    return with_rate(classes.agg(*class_counts()), table)


def with_rate(counts: DataFrame, table: str) -> DataFrame:
    """The statistics line of a table from its ``class_counts``; none for an empty table."""
    return counts.where(F.col("rows_checked") > 0).select(
        F.lit(table).alias("source_table"),
        "rows_checked",
        "rows_valid",
        "rows_warning",
        "rows_critical",
        (F.col("rows_warning") + F.col("rows_critical")).alias("rows_quarantined"),
        half_up_pct(F.col("rows_valid"), F.col("rows_checked")).alias("quality_rate_pct"),
    )


def rule_counts(df: DataFrame, table: str, cfg: RunConfig) -> DataFrame:
    """Violating rows per rule, zeros included; no rows for an empty table."""
    rules = rules_for(table)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(r.violated(cfg)).alias(r.code) for r in rules],
    ).where(F.col("__rows") > 0)
    stacked = counts.unpivot([], [r.code for r in rules], "rule_code", "violations")
    severity = F.create_map(*[x for r in rules for x in (F.lit(r.code), F.lit(r.severity))])
    return stacked.select(
        F.lit(table).alias("source_table"),
        "rule_code",
        severity[F.col("rule_code")].alias("severity"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def global_rate(stats: DataFrame) -> DataFrame:
    """Overall valid share of one run and the tables under 90 percent."""
    return stats.agg(
        F.coalesce(F.sum("rows_checked"), F.lit(0)).cast("bigint").alias("total_checked"),
        F.coalesce(F.sum("rows_valid"), F.lit(0)).cast("bigint").alias("total_valid"),
        F.array_sort(
            F.collect_list(F.when(F.col("quality_rate_pct") < 90, F.col("source_table")))
        ).alias("tables_below_90"),
    ).select(
        "total_checked",
        "total_valid",
        F.coalesce(half_up_pct(F.col("total_valid"), F.col("total_checked")), F.lit(0).cast("decimal(5,2)")).alias(
            "global_rate_pct"
        ),
        "tables_below_90",
    )


def table_report(stats: DataFrame) -> DataFrame:
    """Tables of one run from worst to best quality rate, flagged under 90.

    The run log holds one row per bronze table, so the ordering window
    covers a handful of rows.
    """
    from pyspark.sql import Window

    order = Window.orderBy(F.col("quality_rate_pct").asc_nulls_last(), F.col("source_table"))
    return stats.select(
        "source_table",
        "quality_rate_pct",
        (F.coalesce(F.col("quality_rate_pct"), F.lit(0)) < 90).alias("below_90"),
        F.row_number().over(order).cast("int").alias("position"),
    )
