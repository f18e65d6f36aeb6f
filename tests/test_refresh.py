"""Persisted jobs: routing replays, run-log upserts, publishes and incremental merges.

The tables hold no row loaded after the default cut-off, so these tests use
an earlier one to get a real earlier state and late rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Observation
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.operators import quality
from plantline.plans import gold_refresh as gr
from plantline.plans import refresh_jobs
from plantline.plans.models import GoldModels
from plantline.plans.quality_run import check_table, read_check_results, read_run_log, record, routed, run_quality, to_write
from plantline.sinks.store import Store
from plantline.sources.tables import read_bronze

CUT = "2025-06-01 00:00:00"


def test_insert_if_absent_replays(spark, sf001, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    first = run_quality(store, read_bronze(spark, sf001, ingested_before=CUT), RunConfig().at(CUT, "run_1"))
    second = run_quality(store, read_bronze(spark, sf001), RunConfig(run_id="run_2"))
    third = run_quality(store, read_bronze(spark, sf001), RunConfig(run_id="run_3"))
    assert sum(first.inserted.values()) > 0 and sum(second.inserted.values()) > 0
    assert sum(third.inserted.values()) == 0
    total = read_bronze(spark, sf001)["raw_excel_arrets"].count()
    v, q = (routed(store, target, "raw_excel_arrets").select("_id") for target in ("validated", "quarantine"))
    assert v.count() == v.distinct().count() and q.count() == q.distinct().count()
    assert v.union(q).distinct().count() == total


def test_run_log_keeps_last_execution(spark, sf001, tmp_path):
    log = refresh_jobs.upsert_run_log(spark, sf001, cutoff=CUT)
    rows = {(r.dag_run_id, r.source_table): r for r in log.collect()}
    assert len(rows) == 12 and log.count() == 12
    full = read_bronze(spark, sf001)["raw_excel_realisations"].count()
    assert rows[("run_1", "raw_excel_realisations")].rows_checked == full
    assert str(rows[("run_1", "raw_excel_realisations")].run_at) == "2026-09-01 00:00:00"


def test_publish_replaces_whole_table(spark, sf001):
    table = refresh_jobs.publish_table(spark, sf001, cutoff=CUT)
    want = GoldModels(read_bronze(spark, sf001), RunConfig()).dim_machine
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_merge_matches_brute_force(spark, sf001):
    merged = refresh_jobs.merge_by_key(spark, sf001, cutoff=CUT)
    before = GoldModels(read_bronze(spark, sf001, ingested_before=CUT), RunConfig().at(CUT))
    now = GoldModels(read_bronze(spark, sf001), RunConfig())
    for fact, (key, time_col) in gr.FACT_KEYS.items():
        old = [(r[key], r[time_col]) for r in getattr(before, fact).collect()]
        new = [(r[key], r[time_col]) for r in getattr(now, fact).collect()]
        mark = max((t for _, t in old if t is not None), default=None)
        batch = [(k, t) for k, t in new if t is not None and (mark is None or t >= mark)]
        keys = {k for k, _ in batch}
        want = sorted([x for x in old if x[0] not in keys] + batch, key=str)
        got = sorted(((r.row_key, r.event_time) for r in merged.where(F.col("model") == fact).collect()), key=str)
        assert got == want, fact


def test_gaps_compare_whole_rows_as_multisets_in_one_shuffle(spark):
    key = {n: f"{i:032x}" for i, n in enumerate(["same", "twice", "late", "timeless", "extra", "stale"], 10)}
    time = datetime(2026, 8, 2)
    full = [("same", time, 1), ("twice", time, 1), ("twice", time, 1), ("late", time, 1), ("timeless", None, 1), ("stale", time, 1), ("stale", None, 2)]
    incremental = [("same", time, 1), ("twice", time, 1), ("extra", time, 1), ("stale", time, 3)]
    left, right = (spark.createDataFrame([(key[n], t, v) for n, t, v in rows], "k string, t timestamp_ntz, v int") for rows in (full, incremental))
    gaps = refresh_jobs.fact_gaps(left, right, "k", "t")
    assert gaps._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    want = [("twice", time, "stale"), ("late", time, "late"), ("timeless", None, "null_time"), ("extra", None, "extra"), ("stale", time, "stale")]
    assert {tuple(r) for r in gaps.collect()} == {(key[n], t, reason) for n, t, reason in want}


def test_incremental_and_gap_report(spark, sf001):
    inc = {r.model: r for r in refresh_jobs.gold_incremental_refresh(spark, sf001, cutoff=CUT).collect()}
    full = {r.model: r for r in refresh_jobs.gold_incremental_refresh(spark, sf001, cutoff=CUT, full_refresh=True).collect()}
    assert all(r.missed == 0 for r in full.values())
    assert inc["fact_arrets"].missed > 0
    gaps = refresh_jobs.incremental_gap_report(spark, sf001, cutoff=CUT)
    reasons = {r.reason for r in gaps.collect()}
    assert reasons <= {"extra", "null_time", "late", "stale"} and "late" in reasons
    late = gaps.where("reason in ('late', 'null_time')").groupBy("model").count().collect()
    assert {r.model: r["count"] for r in late} == {m: r.missed for m, r in inc.items() if r.missed}


def test_rechecking_a_run_replaces_its_rows(spark, sf001, tmp_path):
    store = Store(spark, str(tmp_path / "wh"))
    bronze = read_bronze(spark, sf001, tables=["raw_excel_changements", "raw_excel_rebuts"])
    cfg = RunConfig(run_id="run_9")
    for _ in range(2):
        for t in ["raw_excel_changements", "raw_excel_rebuts"]:
            check_table(store, bronze[t], t, cfg)
    found = read_check_results(store, "run_9")
    assert found.count() == found.dropDuplicates(["source_table", "source_row_id", "rule_code"]).count() > 0
    assert read_run_log(store).where("dag_run_id = 'run_9'").count() == 2


def test_a_clean_recheck_leaves_no_violation(spark, sf001, tmp_path):
    store, table = Store(spark, str(tmp_path / "wh")), "raw_excel_rebuts"
    rows = read_bronze(spark, sf001, tables=[table])[table]
    cfg = RunConfig(run_id="run 7/a")
    check_table(store, rows, table, cfg)
    broken = [r["source_row_id"] for r in read_check_results(store, cfg.run_id).select("source_row_id").distinct().collect()]
    assert broken
    check_table(store, rows.where(~F.col("_id").isin(broken)), table, cfg)
    assert read_check_results(store, cfg.run_id).count() == 0


def test_earlier_loads_keep_their_validation_time(spark, sf001):
    cfg = RunConfig()
    models = GoldModels(read_bronze(spark, sf001), cfg, validated_until=CUT)
    times = models.validated("raw_excel_cadences").groupBy((F.col("_ingested_at") < F.lit(CUT).cast("timestamp_ntz")).alias("old")).agg(
        F.min("validated_at").cast("string").alias("first"), F.max("validated_at").cast("string").alias("last")
    )
    assert {(r["old"], r["first"], r["last"]) for r in times.collect()} == {(True, CUT, CUT), (False, cfg.as_of, cfg.as_of)}


def test_one_scan_and_no_shuffle_of_routed_rows(spark, sf001, tmp_path):
    store, table = Store(spark, str(tmp_path / "wh")), "raw_excel_rebuts"
    rows = read_bronze(spark, sf001, tables=[table])[table]
    check_table(store, rows, table, RunConfig())
    plan = to_write(rows, table, RunConfig(run_id="run_2"), record(store, table), True, Observation())
    text = plan._jdf.queryExecution().executedPlan().toString()
    # The rows are dealt to buckets once; both lists of routed ids are read where they lie.
    assert text.count("Exchange") == 1 and text.count("SortMergeJoin") == 2
    assert text.count(f"{table}.parquet") == 1


def test_first_check_sorts_no_row_to_meet_an_empty_record(spark, sf001, tmp_path):
    store, table = Store(spark, str(tmp_path / "wh")), "raw_excel_rebuts"
    rows = read_bronze(spark, sf001, tables=[table])[table]
    text = to_write(rows, table, RunConfig(), record(store, table), True, Observation())._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1 and "Join" not in text and "Sort" not in text


def test_routed_rows_match_the_rules(spark, sf001, tmp_path):
    store, cfg = Store(spark, str(tmp_path / "wh")), RunConfig(run_id="run_5")
    bronze = read_bronze(spark, sf001)
    run_quality(store, bronze, cfg)
    # A later session, whose catalog knows nothing, finds the same rows.
    for table in bronze:
        spark.sql(f"DROP TABLE {record(store, table).table}")
    for table, rows in bronze.items():
        for target, want in (("validated", quality.validated_rows), ("quarantine", quality.quarantined_rows)):
            got, expected = routed(store, target, table), want(rows, table, cfg)
            assert got.columns == expected.columns and got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
        found = read_check_results(store, cfg.run_id).where(F.col("source_table") == table)
        expected = quality.violations(rows, table, cfg)
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_an_empty_table_is_not_logged(spark, sf001, tmp_path):
    store, table = Store(spark, str(tmp_path / "wh")), "raw_excel_rebuts"
    rows = read_bronze(spark, sf001, tables=[table])[table].where("false")
    assert set(check_table(store, rows, table, RunConfig()).values()) == {0}
    assert read_run_log(store).count() == 0
