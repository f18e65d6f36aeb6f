"""Physical plan checks: no Python on the hot path, no cross products, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from plantline.plans import gold_jobs, ingest_jobs, quality_jobs, reports

LAZY_JOBS = {
    "route_validated": quality_jobs.route_validated,
    "route_quarantine": quality_jobs.route_quarantine,
    "quality_run_stats": quality_jobs.quality_run_stats,
    "oee_anomalies": quality_jobs.oee_anomalies,
    "quarantine_reasons": quality_jobs.quarantine_reasons,
    "fact_production": gold_jobs.fact_production,
    "fact_arrets": gold_jobs.fact_arrets,
    "fact_rebuts": gold_jobs.fact_rebuts,
    "production_features": gold_jobs.production_features,
    "dim_temps": gold_jobs.dim_temps,
    "downtime_pareto": reports.downtime_pareto,
    "planned_downtime_share": reports.planned_downtime_share,
    "assertion_report": reports.assertion_report,
    "append_bronze_rows": lambda spark, root: ingest_jobs.ingest.append_rows(ingest_jobs._cells(spark, root)),
    "add_lineage": ingest_jobs.add_lineage,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_or_cross_products(spark, sf001, name):
    plan = plan_text(LAZY_JOBS[name](spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_cut_off_filter_and_pruning_reach_the_scan(spark, sf001):
    from plantline.sources.tables import read_bronze

    df = read_bronze(spark, sf001, ingested_before="2026-01-01 00:00:00")["raw_excel_arrets"].select("_id", "duree_min")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(_ingested_at), LessThan(_ingested_at" in plan
    assert "ReadSchema: struct<_id:bigint,_ingested_at:timestamp_ntz,duree_min:decimal(10,2)>" in plan


def test_latest_snapshot_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(gold_jobs.stg_realisations(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_numbering_loaded_rows_reads_the_cells_once_beside_their_headers(spark, sf001):
    plan = plan_text(ingest_jobs.add_lineage(spark, sf001))
    assert plan.count("sheet_rows.parquet") == 2
    assert plan.count("FileScan") <= 14
