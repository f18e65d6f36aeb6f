"""The daily chain over a growing history: resumed runs, incremental refreshes, facts in buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.operators import staging
from plantline.plans import daily, quality_run
from plantline.plans import gold_refresh as gr
from plantline.plans.models import GoldModels
from plantline.plans.order_state import latest_orders
from plantline.plans.steps import RunSteps
from plantline.schemas import BRONZE_TABLES
from plantline.sinks.bronze import BronzeCatalog
from plantline.sinks.facts import FactTable
from plantline.sinks.store import Store
from plantline.sources.tables import read_bronze

CUT = "2025-06-01 00:00:00"


def catalog_of(spark, store, folder, before=None):
    bronze = read_bronze(spark, folder, ingested_before=before)
    return BronzeCatalog(spark, store, seeds={t: bronze[t] for t in BRONZE_TABLES} | {"ingestion_log": spark.read.parquet(f"{folder}/ingestion_log.parquet")})


@pytest.fixture(scope="module")
def refreshed(spark, sf001, tmp_path_factory):
    """A store after a full run over the history up to CUT, then an incremental run over all of it."""
    store = Store(spark, str(tmp_path_factory.mktemp("daily") / "wh"))
    none = spark.read.parquet(f"{sf001}/sheet_rows.parquet").where("false")
    daily.run_daily(spark, catalog_of(spark, store, sf001, CUT), none, RunConfig().at(CUT, "run_1"))
    counts = daily.run_daily(spark, catalog_of(spark, store, sf001), none, RunConfig(run_id="run_2"), incremental=True)
    return store, {r["table_name"]: r["rows"] for r in counts.collect()}


def test_incremental_run_keeps_validation_times(spark, sf001, refreshed):
    store, _ = refreshed
    rows = quality_run.routed(store, "validated", "raw_excel_cadences")
    old = F.col("_ingested_at") < F.lit(CUT).cast("timestamp_ntz")
    times = {(r["old"], str(r["validated_at"])) for r in rows.select(old.alias("old"), "validated_at").distinct().collect()}
    assert times == {(True, CUT), (False, RunConfig().as_of)}
    # The latest reading of an order is the one validated last, as a build with these times gives it.
    expected = GoldModels(read_bronze(spark, sf001), RunConfig(), validated_until=CUT).latest_cadence
    got = daily.validated_models(store, read_bronze(spark, sf001), RunConfig()).latest_cadence
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_incremental_run_writes_assertions_and_counts(spark, refreshed):
    store, counts = refreshed
    report = {r["assertion"]: r["failures"] for r in store.read("assertion_report").collect()}
    assert len(report) == 18 and any(report.values())
    repeated = gr.read_model(store, "fact_production").groupBy("production_key").count().where("count > 1").count()
    assert report["unique_fact_production_production_key"] == repeated
    for fact in gr.FACTS:
        assert counts[fact] == gr.read_model(store, fact).count() > 0
    assert counts["run_log"] == 12


def test_latest_orders_equal_a_full_ranking(spark, sf001, refreshed):
    store, _ = refreshed
    expected = staging.stg_realisations(quality_run.routed(store, "validated", "raw_excel_realisations"))
    paths = {r["path"] for r in FactTable(store, "latest_orders", "code_of", "date_fin").manifest().collect()}
    got = latest_orders(store)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0 and got.count() > 100
    # Nothing new was validated since the run, so nothing was written.
    assert paths == {r["path"] for r in FactTable(store, "latest_orders", "code_of", "date_fin").manifest().collect()}


def test_a_new_snapshot_replaces_only_a_less_advanced_one(spark):
    def rows(*orders):
        columns = "atelier machine produit statut".split()
        shaped = spark.createDataFrame(orders, "_id long, code_of string, date_fin string, qte_produite int")
        texts = {c: F.lit(" x ") for c in columns}
        return shaped.withColumns(texts | {c: F.lit(1) for c in ("qte_prevue", "qte_rebut", "quality_score")} | {
            "date_fin": F.col("date_fin").cast("timestamp_ntz"), "date_debut": F.lit(None).cast("timestamp_ntz"), "validated_at": F.lit(None).cast("timestamp_ntz")})

    old = [(1, "A", "2025-01-02", 5), (2, "B", None, None), (3, "C", "2025-01-01", 5), (4, "D", None, 1)]
    new = [(5, " A ", "2025-01-01", 9), (6, "B", None, 7), (7, "C", "2025-01-01", 5), (8, "E", None, 1), (9, " ", None, 1), (10, None, None, 1)]
    got = staging.newer_realisations(staging.stg_realisations(rows(*old)), rows(*new))
    assert {r["code_of"]: r["source_id"] for r in got.collect()} == {"A": 1, "B": 2, "C": 7, "E": 8}


def test_a_stopped_run_goes_on_with_the_next_step(spark, sf001, tmp_path, monkeypatch):
    store, cfg = Store(spark, str(tmp_path / "wh")), RunConfig(run_id="run_3")
    catalog, done = catalog_of(spark, store, sf001, "2024-03-01 00:00:00"), []
    none = spark.read.parquet(f"{sf001}/sheet_rows.parquet").where("false")
    check = quality_run.check_table

    def failing(store, rows, table, cfg):
        done.append(table)
        if table == "raw_excel_rebuts" and done.count(table) == 1:
            raise RuntimeError("stopped")
        return check(store, rows, table, cfg)

    monkeypatch.setattr(quality_run, "check_table", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        daily.run_daily(spark, catalog, none, cfg)
    first = {r["table_name"]: r["rows"] for r in daily.run_daily(spark, catalog, none, cfg).collect()}
    # The five tables that were done are not checked again.
    assert sorted(done) == sorted([*BRONZE_TABLES, "raw_excel_rebuts"])
    assert first["run_log"] == 6 and first["fact_production"] > 0
    # Once finished, the same run starts anew.
    assert not RunSteps(store, cfg).done and RunSteps(store, cfg).execution == 2


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    table = FactTable(store, "fact", "k", "t")
    time = F.expr("timestamp_ntz'2025-01-01 00:00:00' + make_interval(0, 0, 0, id)")
    rows = spark.range(400).select(F.concat(F.lit("k"), F.col("id") % 390).alias("k"), time.alias("t"), F.lit("old").alias("v"))
    table.replace(rows)
    before, reader = {r["bucket"]: r["path"] for r in table.manifest().collect()}, table.read()
    last = spark.range(1).select(table.last_time().alias("t"))
    assert str(last.first()["t"]) == "2026-02-04 00:00:00"
    batch = spark.createDataFrame([("k3", "new"), ("k3", "newer"), ("k3", None)], "k string, v string").select("k", F.lit(None).cast("timestamp_ntz").alias("t"), "v")
    after = table.merge(batch)
    changed = [b for b, path in {r["bucket"]: r["path"] for r in table.manifest().collect()}.items() if before[b] != path]
    assert len(changed) == 1 and len(before) == 8
    want = rows.where("k <> 'k3'").unionByName(batch)
    assert after.exceptAll(want).count() == want.exceptAll(after).count() == 0
    # Who opened the fact before the merge still reads the old one.
    assert reader.exceptAll(rows).count() == 0 and reader.count() == 400
    assert table.merge(batch.where("false")).count() == after.count()


def test_an_empty_fact(spark, tmp_path):
    table = FactTable(Store(spark, str(tmp_path / "wh")), "fact", "k", "t")
    assert table.read() is None
    rows = spark.createDataFrame([("a", None)], "k string, t timestamp_ntz")
    assert table.replace(rows.where("false")).columns == ["k", "t"]
    assert spark.range(1).select(table.last_time().alias("t")).first()["t"] is None
    assert table.merge(rows).collect() == rows.collect()
