"""Reports and the scrap-rate model on rows with known answers, made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plantline.plans import quality_jobs, refresh_jobs, reports, scrap_model
from plantline.plans import gold_refresh as gr
from plantline.plans.models import GoldModels
from plantline.config import RunConfig
from plantline.schemas import BRONZE_TABLES, bronze_schema
from plantline.sources.tables import read_bronze


def write_bronze(spark, folder, **tables) -> str:
    """Bronze tables holding the given rows (column name to value); the other columns are NULL."""
    for name in BRONZE_TABLES:
        columns = [c for c, _ in bronze_schema(name)]
        rows = [tuple(row.get(c) for c in columns) for row in tables.get(name, [])]
        text = ", ".join(f"`{c}` string" for c in columns)
        typed = [F.col(c).cast(t).alias(c) for c, t in bronze_schema(name)]
        spark.createDataFrame(rows, text).select(*typed).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def reading(i: int, trs: str, file: str = "a.xlsx") -> dict:
    return {"_id": str(i), "_source_file": file, "_ingested_at": "2026-01-02 00:00:00", "code_of": f"OF{i}", "machine": "M1", "trs_pct": trs}


def test_anomalies_are_numbered_by_severity_text_then_row(spark, tmp_path):
    root = write_bronze(spark, tmp_path, raw_excel_cadences=[reading(i, trs) for i, trs in enumerate(["170", "120", "50", "-5", "110", "180"], 1)])
    found = quality_jobs.oee_anomalies(spark, root).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, len(found) + 1))
    assert [(r.severity, r.source_row_id) for r in found] == sorted(
        ((r.severity, r.source_row_id) for r in found), key=lambda x: ([-ord(c) for c in x[0]], x[1])
    )
    assert {r.source_row_id for r in found} >= {1, 2, 4, 5, 6}


def test_export_quality_counts_per_file(spark, tmp_path):
    stops = [
        {"_id": str(i), "_source_file": file, "_ingested_at": "2026-01-02 00:00:00", "code_of": "OF1", "machine": "M1",
         "date_debut": "2026-01-01 08:00:00", "date_fin": end, "duree_min": "60", "motif": "Panne", "type_arret": "Subi"}
        for i, (file, end) in enumerate([("a.xlsx", "2026-01-01 09:00:00"), ("a.xlsx", "2026-01-01 07:00:00"), ("b.xlsx", "2026-01-01 09:00:00")], 1)
    ]
    got = {r.source_file: r for r in reports.export_quality(spark, write_bronze(spark, tmp_path, raw_excel_arrets=stops)).collect()}
    assert {f: (r.source_table, r.rows, r.rows_valid, r.rows_quarantined, float(r.quality_rate_pct)) for f, r in got.items()} == {
        "a.xlsx": ("raw_excel_arrets", 2, 1, 1, 50.0),
        "b.xlsx": ("raw_excel_arrets", 1, 1, 0, 100.0),
    }


def test_scrap_model_beats_the_mean_where_scrap_follows_quality(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        quality = rng.uniform(80, 100)
        rows.append((f"k{i}", f"OF{i}", f"M{i % 3}", "A", quality, 100 - quality + rng.gauss(0, 0.5)))
    features = spark.createDataFrame(rows, "production_key string, code_of string, machine string, atelier string, qualite_pct double, taux_rebut_pct double")
    for name in scrap_model.NUMERIC_FEATURES:
        if name not in features.columns:
            features = features.withColumn(name, F.lit(1.0))
    frame = scrap_model.feature_frame(features).cache()
    spread = frame.where("split = 'test'").agg(F.stddev_pop("label")).first()[0]
    assert scrap_model.fit(frame).rmse < spread / 4


def test_high_water_batch_starts_at_the_earlier_maximum(spark, sf001):
    cut = "2025-06-01 00:00:00"
    batch = refresh_jobs.high_water_filter(spark, sf001, cutoff=cut)
    got = {r.model: (r["n"], r["first"]) for r in batch.groupBy("model").agg(F.count("*").alias("n"), F.min("event_time").alias("first")).collect()}
    before = GoldModels(read_bronze(spark, sf001, ingested_before=cut), RunConfig().at(cut))
    now = GoldModels(read_bronze(spark, sf001), RunConfig())
    for fact, (_, time) in gr.FACT_KEYS.items():
        mark = getattr(before, fact).agg(F.max(time)).first()[0]
        want = getattr(now, fact).where(F.col(time) >= F.lit(mark)).agg(F.count("*"), F.min(time)).first()
        assert got.get(fact, (0, None)) == tuple(want), fact
