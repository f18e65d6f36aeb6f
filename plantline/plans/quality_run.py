"""One quality run: check, log and route every bronze table, persisting the results.

Each bronze table is read once.  Its rows, dealt to the buckets of the table's
record by row id, meet the ids already routed, which are not shuffled.  One
write then adds to the record, in folders by kind:

1. ``validated``: VALID rows not routed there before (a row keeps the first
   version routed, even if a later run classes it otherwise);
2. ``quarantine``: the other rows not routed there before;
3. ``violation``: one row per broken rule of any row, old ones included.

Counts are observed while the rows are written.  The statistics line of
(table, run) is written last and names the check it comes from, so that checking a
run again replaces its violations, and a check that stopped halfway shows none.

The whole history is rechecked on every run, so statistics are cumulative
while the inserted counts are new rows only.  The global rate and the tables
under 90 percent are reported, never enforced.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.functions.text import ts_literal
from plantline.operators import quality
from plantline.plans.parallel import run_all
from plantline.plans.steps import RunSteps
from plantline.schemas import BRONZE_TABLES, bronze_schema, ddl
from plantline.sinks.buckets import BucketedTable
from plantline.sinks.store import Store

log = logging.getLogger(__name__)

RUN_LOG_COLUMNS = [
    "dag_run_id",
    "source_table",
    "rows_checked",
    "rows_valid",
    "rows_warning",
    "rows_critical",
    "rows_quarantined",
    "quality_rate_pct",
    "run_at",
]


@dataclass
class RunOutcome:
    stats: DataFrame
    inserted: dict[tuple[str, str], int]


VALIDATED, QUARANTINE, VIOLATION = "validated", "quarantine", "violation"
ROUTE_COLUMNS = {
    VALIDATED: "quality_score decimal(5,2), quality_flags string, validated_at timestamp_ntz, validated_dag_run_id string",
    QUARANTINE: "failed_rules array<string>, severity_max string, quarantined_at timestamp_ntz, quarantine_dag_run_id string",
    VIOLATION: "rule_code string, rule_family string, severity string, description string",
}


def _names(kind: str) -> list[str]:
    return [part.split()[0] for part in ROUTE_COLUMNS[kind].split(", ")]


def record(store: Store, table: str) -> BucketedTable:
    """All that quality runs have stored about one bronze table."""
    columns = ", ".join([ddl(bronze_schema(table)), *ROUTE_COLUMNS.values()])
    return BucketedTable(store, f"checked/{table}", columns, "_id", "kind string, check_id string")


def routed(store: Store, target: str, table: str) -> DataFrame:
    """The rows of a bronze table in ``target`` (validated or quarantine), as they were when first routed there."""
    rows = record(store, table).read().where(F.col("kind") == target)
    return rows.select(*[c for c, _ in bronze_schema(table)], *_names(target))


def to_write(rows: DataFrame, table: str, cfg: RunConfig, target: BucketedTable, route: bool, counts: Observation) -> DataFrame:
    """What one check adds to ``target``: rows not routed before, and violations."""
    checked = target.dealt(quality.checked_rows(rows, table, cfg))
    own = F.when(F.col("row_class") == quality.VALID, F.lit(VALIDATED)).otherwise(F.lit(QUARANTINE))
    is_new = F.lit(route)
    # Without stored rows of a kind there is nothing to meet, and no row needs sorting for it.
    stored = {folder["kind"] for folder in target.folders()} if route else set()
    for kind in sorted(stored & {VALIDATED, QUARANTINE}):
        known = target.read().where(F.col("kind") == kind).select("_id", F.lit(True).alias(f"in_{kind}"))
        checked = checked.join(known.hint("merge"), "_id", "left")
        is_new = is_new & ~((own == kind) & F.col(f"in_{kind}").isNotNull())
    checked = checked.withColumns({"own": own, "is_new": is_new})
    inserted = [F.count_if(F.col("is_new") & (F.col("own") == kind)).alias(kind) for kind in (VALIDATED, QUARANTINE)]
    # Observed behind the last shuffle, where a task that is run again counts once.
    checked = checked.observe(counts, *quality.class_counts(), *inserted)
    # A row that is new to its target follows its violations as one more entry, without a rule.
    entries = checked.withColumn("entry", F.explode(F.expr("IF(is_new, array_append(broken, NULL), broken)")))
    kind = F.when(F.col("entry").isNull(), F.col("own")).otherwise(F.lit(VIOLATION))
    run, time = F.lit(cfg.run_id), ts_literal(cfg.as_of)
    values = {
        VALIDATED: [F.col("quality_score"), F.col("quality_flags"), time, run],
        QUARANTINE: [F.col("failed_rules"), F.col("row_class"), time, run],
        VIOLATION: [F.col(f"entry.{name}") for name in _names(VIOLATION)],
    }
    return entries.select(
        "_id",
        *[F.when(F.col("entry").isNull(), F.col(c)).alias(c) for c, _ in bronze_schema(table) if c != "_id"],
        *[F.when(kind == k, value).alias(name) for k in values for name, value in zip(_names(k), values[k])],
        kind.alias("kind"),
    )


def check_table(store: Store, rows: DataFrame, table: str, cfg: RunConfig, route: bool = True) -> dict[tuple[str, str], int]:
    """Check and log one bronze table, and unless ``route`` is off, route its rows; returns how many were new per target."""
    target, counts, check_id = record(store, table), Observation(), uuid.uuid4().hex
    target.append(to_write(rows, table, cfg, target, route, counts).withColumn("check_id", F.lit(check_id)))
    seen = counts.get
    names = ["rows_checked", "rows_valid", "rows_warning", "rows_critical"]
    totals = store.spark.createDataFrame([tuple(seen.get(n, 0) for n in names)], ", ".join(f"{n} bigint" for n in names))
    stats = quality.with_rate(totals, table).select("*", ts_literal(cfg.as_of).alias("run_at"), F.lit(check_id).alias("check_id"))
    # Each table owns its own source_table=<name> folder, so concurrent runs never share a write path.
    store.replace_partition(f"run_log/source_table={table}", stats.drop("source_table"), "dag_run_id", cfg.run_id)
    return {(kind, table): seen.get(kind, 0) for kind in (VALIDATED, QUARANTINE)}


def run_quality(store: Store, bronze: dict[str, DataFrame], cfg: RunConfig, steps: RunSteps | None = None) -> RunOutcome:
    """One quality run over all bronze tables, the tables checked concurrently; those finished in ``steps`` are left out."""
    steps = steps or RunSteps()
    results = run_all({t: (lambda t=t: steps.run(f"quality {t}", lambda: check_table(store, bronze[t], t, cfg))) for t in BRONZE_TABLES})
    inserted = {k: v for part in results.values() for k, v in (part or {}).items()}
    stats = read_run_log(store).where(F.col("dag_run_id") == cfg.run_id)
    _report(stats)
    return RunOutcome(stats=stats, inserted=inserted)


RUN_LOG_SCHEMA = (
    "rows_checked bigint, rows_valid bigint, rows_warning bigint, rows_critical bigint, rows_quarantined bigint, "
    "quality_rate_pct decimal(5,2), run_at timestamp_ntz, check_id string, source_table string, dag_run_id string"
)


def read_run_log(store: Store) -> DataFrame:
    """The run log: one row per (run, table), partitioned by table then run."""
    return store.read_appended("run_log", RUN_LOG_SCHEMA).select(*RUN_LOG_COLUMNS)


def read_check_results(store: Store, run_id: str | None = None) -> DataFrame:
    """The violations found by the last check of each table in a run, or in every run."""
    checks = store.read_appended("run_log", RUN_LOG_SCHEMA)
    checks = checks.where(F.col("dag_run_id") == run_id) if run_id else checks

    def found(table: str) -> DataFrame:
        last = checks.where(F.col("source_table") == table).select("dag_run_id", "source_table", "check_id", F.col("run_at").alias("checked_at"))
        rows = record(store, table).read().where(F.col("kind") == VIOLATION).withColumn("is_violated", F.lit(True))
        return rows.withColumnRenamed("_id", "source_row_id").join(last, "check_id").select(*quality.VIOLATION_COLUMNS)

    return reduce(DataFrame.unionByName, map(found, BRONZE_TABLES))


def _report(stats: DataFrame) -> None:
    summary = quality.global_rate(stats.drop("dag_run_id", "run_at")).first()
    if summary is None:
        return
    log.info("quality rate %s%% over %s rows", summary["global_rate_pct"], summary["total_checked"])
    for t in summary["tables_below_90"]:
        log.warning("table %s is under 90%% valid rows", t)
