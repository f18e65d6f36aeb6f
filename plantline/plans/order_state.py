"""The latest state of every work order, kept from run to run.

Ranking all snapshots ever loaded grows with the history.  Validated rows are
only ever added, so the best snapshot of each work order can be stored and
compared with new ones alone: a run reads the rows that quality checks added since
the last one, and rewrites the buckets of the orders these belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators.staging import newer_realisations, stg_realisations
from plantline.plans.quality_run import VALIDATED, record
from plantline.sinks.facts import FactTable
from plantline.sinks.store import Store

ORDERS, SOURCE = "latest_orders", "raw_excel_realisations"


def latest_orders(store: Store) -> DataFrame:
    """``stg_realisations`` over all validated rows of ``store``, brought up to date from the rows not seen yet.

    The checks whose rows are in the state are noted after it is written.  If a run
    stops in between, the next one compares the same rows again, which changes nothing.
    """
    table, validated = FactTable(store, ORDERS, "code_of", "date_fin"), record(store, SOURCE)
    checks = {f["check_id"] for f in validated.folders() if f["kind"] == VALIDATED}
    seen = store.read(f"{ORDERS}/_checks")
    new = checks - {r["check_id"] for r in seen.collect()} if seen is not None else checks
    rows = validated.read().where((F.col("kind") == VALIDATED) & F.col("check_id").isin(sorted(new)))
    if table.manifest() is None:
        table.replace(stg_realisations(rows))
    elif new:
        table.merge(store.publish(f"_work/{ORDERS}", newer_realisations(table.read(), rows)))
    if new:
        store.publish(f"{ORDERS}/_checks", store.spark.createDataFrame([(c,) for c in sorted(checks)], "check_id string").coalesce(1))
    return table.read()
