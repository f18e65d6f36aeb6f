"""Each job against its reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from plantline.plans import gold_jobs, ingest_jobs, quality_jobs, refresh_jobs, reports
from plantline.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck

PAIRS = {
    "rules_realisations": (quality_jobs.rules_realisations, ref.RULES_REALISATIONS),
    "rules_arrets": (quality_jobs.rules_arrets, ref.RULES_ARRETS),
    "rules_rebuts": (quality_jobs.rules_rebuts, ref.RULES_REBUTS),
    "rules_cadences": (quality_jobs.rules_cadences, ref.RULES_CADENCES),
    "rules_progressions": (quality_jobs.rules_progressions, ref.RULES_PROGRESSIONS),
    "rules_changements": (quality_jobs.rules_changements, ref.RULES_CHANGEMENTS),
    "quality_run_stats": (quality_jobs.quality_run_stats, ref.QUALITY_RUN_STATS),
    "stg_realisations": (gold_jobs.stg_realisations, ref.STG_REALISATIONS),
    "stg_arrets": (gold_jobs.stg_arrets, ref.STG_ARRETS),
    "stg_rebuts": (gold_jobs.stg_rebuts, ref.STG_REBUTS),
    "stg_cadences": (gold_jobs.stg_cadences, ref.STG_CADENCES),
    "latest_cadence": (gold_jobs.latest_cadence, ref.LATEST_CADENCE),
    "int_production_cadence": (gold_jobs.int_production_cadence, ref.INT_PRODUCTION_CADENCE),
    "dim_machine": (gold_jobs.dim_machine, ref.DIM_MACHINE),
    "dim_produit": (gold_jobs.dim_produit, ref.DIM_PRODUIT),
    "dim_motif_arret": (gold_jobs.dim_motif_arret, ref.DIM_MOTIF_ARRET),
    "dim_temps": (gold_jobs.dim_temps, ref.DIM_TEMPS),
    "stoppage_rollup": (gold_jobs.stoppage_rollup, ref.STOPPAGE_ROLLUP),
    "scrap_rollup": (gold_jobs.scrap_rollup, ref.SCRAP_ROLLUP),
    "fact_production": (gold_jobs.fact_production, ref.FACT_PRODUCTION),
    "fact_arrets": (gold_jobs.fact_arrets, ref.FACT_ARRETS),
    "fact_rebuts": (gold_jobs.fact_rebuts, ref.FACT_REBUTS),
    "production_features": (gold_jobs.production_features, ref.PRODUCTION_FEATURES),
    "duration_minutes": (gold_jobs.duration_minutes, ref.DURATION_MINUTES),
    "scrap_rate": (gold_jobs.scrap_rate, ref.SCRAP_RATE),
    "parse_product": (gold_jobs.parse_product, ref.PARSE_PRODUCT),
    "surrogate_key": (gold_jobs.surrogate_keys, ref.SURROGATE_KEYS),
    "is_planned_stop": (gold_jobs.is_planned_stop, ref.PLANNED_STOP_TYPES),
    "calendar_attributes": (gold_jobs.calendar_days, ref.CALENDAR_DAYS),
    "overlapping_export_rows": (reports.overlapping_export_rows, ref.OVERLAPPING_EXPORT_ROWS),
    "scrap_by_component": (reports.scrap_by_component, ref.SCRAP_BY_COMPONENT),
    "oee_by_machine_day": (reports.oee_by_machine_day, ref.OEE_BY_MACHINE_DAY),
    "downtime_pareto": (reports.downtime_pareto, ref.DOWNTIME_PARETO),
    "changeover_summary": (reports.changeover_summary, ref.CHANGEOVER_SUMMARY),
    "oee_by_workshop_week": (reports.oee_by_workshop_week, ref.OEE_BY_WORKSHOP_WEEK),
    "classify_rows": (quality_jobs.classify_rows, ref.CLASSIFY_ROWS),
    "rule_violation_counts": (quality_jobs.rule_violation_counts, ref.RULE_VIOLATION_COUNTS),
    "quality_table_report": (quality_jobs.quality_table_report, ref.QUALITY_TABLE_REPORT),
    "quality_global_rate": (quality_jobs.quality_global_rate, ref.QUALITY_GLOBAL_RATE),
    "quarantine_reasons": (quality_jobs.quarantine_reasons, ref.QUARANTINE_REASONS),
    "planned_downtime_share": (reports.planned_downtime_share, ref.PLANNED_DOWNTIME_SHARE),
    "product_key_conflicts": (reports.product_key_conflicts, ref.PRODUCT_KEY_CONFLICTS),
    "nullify_tokens": (ingest_jobs.nullify_tokens, ref.NULLIFY_TOKENS),
    "drop_blank_rows": (ingest_jobs.drop_blank_rows, ref.DROP_BLANK_ROWS),
    "normalize_headers": (ingest_jobs.normalize_headers, ref.NORMALIZE_HEADERS),
    "apply_aliases": (ingest_jobs.apply_aliases, ref.APPLY_ALIASES),
    "skip_ingested": (ingest_jobs.skip_ingested, ref.SKIP_INGESTED),
    "ingestion_summary": (ingest_jobs.ingestion_summary, ref.INGESTION_SUMMARY),
    "record_ingestion": (ingest_jobs.record_ingestion, ref.RECORD_INGESTION),
    "quality_score": (quality_jobs.quality_scores, ref.QUALITY_SCORES),
    "route_validated": (quality_jobs.route_validated, ref.ROUTE_VALIDATED),
    "route_quarantine": (quality_jobs.route_quarantine, ref.ROUTE_QUARANTINE),
    "parse_timestamps": (ingest_jobs.parse_timestamps, ref.PARSE_TIMESTAMPS),
    "coerce_numerics": (ingest_jobs.coerce_numerics, ref.COERCE_NUMERICS),
    "append_bronze_rows": (lambda spark, root: ingest_jobs.ingest.append_rows(ingest_jobs._cells(spark, root)), ref.APPEND_BRONZE),
    "add_lineage": (ingest_jobs.add_lineage, ref.ADD_LINEAGE),
    "quality_run": (refresh_jobs.quality_run, ref.QUALITY_RUN),
    "publish_table": (refresh_jobs.publish_table, ref.PUBLISH_TABLE),
    "gold_full_refresh": (refresh_jobs.gold_full_refresh, ref.GOLD_FULL_REFRESH),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, root), duck(root), sql)
