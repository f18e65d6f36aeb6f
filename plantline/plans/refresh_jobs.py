"""Jobs that persist results: quality runs, gold refreshes, merges and publishes.

Each job writes into a fresh workspace folder under the session's shared
checkpoint folder and returns what it wrote, as read back.  The earlier
state of replay and incremental jobs is built from bronze rows loaded before
a cut-off time (``_ingested_at`` before 2026-08-01 by default).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import DEFAULT_CUTOFF, RunConfig
from plantline.functions.keys import row_digest
from plantline.plans import gold_refresh as gr
from plantline.plans.models import STAGED, GoldModels
from plantline.plans.parallel import run_all
from plantline.plans.quality_run import check_table, read_check_results, read_run_log, routed, run_quality
from plantline.schemas import BRONZE_TABLES
from plantline.sinks.store import Store
from plantline.sinks.workspace import new_workspace
from plantline.sources.tables import read_bronze

SECOND_RUN = "run_2"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _store(spark: SparkSession, label: str) -> Store:
    return Store(spark, new_workspace(spark, label))


def evaluate_rules(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Check all six tables and store the run's violations, replacing an earlier check of the run."""
    cfg = cfg or RunConfig()
    store = _store(spark, "evaluate_rules")
    bronze = read_bronze(spark, root)
    run_all({t: (lambda t=t: check_table(store, bronze[t], t, cfg, route=False)) for t in BRONZE_TABLES})
    return read_check_results(store, cfg.run_id)


def quality_run(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """One persisted quality run; returns its run-log rows."""
    cfg = cfg or RunConfig()
    outcome = run_quality(_store(spark, "quality_run"), read_bronze(spark, root), cfg)
    return outcome.stats


def insert_if_absent(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Two quality runs over a growing history; counts rows newly inserted per target."""
    store = _store(spark, "insert_if_absent")
    first = run_quality(store, read_bronze(spark, root, ingested_before=cutoff), RunConfig().at(cutoff, "run_1"))
    second = run_quality(store, read_bronze(spark, root), RunConfig(run_id=SECOND_RUN))
    rows = []
    for target in ["validated", "quarantine"]:
        for t in BRONZE_TABLES:
            total = routed(store, target, t).count()
            rows.append((target, t, first.inserted[(target, t)], second.inserted[(target, t)], total))
    return spark.createDataFrame(
        rows, "target string, source_table string, inserted_run1 bigint, inserted_run2 bigint, total bigint"
    )


def upsert_run_log(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """run_1 at the cut-off, run_1 again over all rows, then run_2: one log row per (run, table)."""
    store = _store(spark, "upsert_run_log")
    run_quality(store, read_bronze(spark, root, ingested_before=cutoff), RunConfig().at(cutoff, "run_1"))
    run_quality(store, read_bronze(spark, root), RunConfig(run_id="run_1"))
    run_quality(store, read_bronze(spark, root), RunConfig(run_id=SECOND_RUN))
    return read_run_log(store)


def _models(spark: SparkSession, root: str, cfg: RunConfig, before: str | None = None, validated_until: str | None = None) -> GoldModels:
    return GoldModels(read_bronze(spark, root, ingested_before=before), cfg, validated_until=validated_until)


def gold_full_refresh(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Rebuild and publish all gold tables, then the assertion report; rows per table."""
    cfg = cfg or RunConfig()
    build = gr.build_full(_store(spark, "gold_full"), _models(spark, root, cfg))
    return gr.model_rows(build)


def _state_a(store: Store, spark: SparkSession, root: str, cutoff: str) -> gr.GoldBuild:
    return gr.build_full(store, _models(spark, root, RunConfig().at(cutoff), before=cutoff))


def _event_rows(model: str, df: DataFrame) -> DataFrame:
    key, time_col = gr.FACT_KEYS[model]
    return df.select(F.lit(model).alias("model"), F.col(key).alias("row_key"), F.col(time_col).alias("event_time"))


def gold_incremental_refresh(
    spark: SparkSession, root: str, cfg: RunConfig | None = None, cutoff: str = DEFAULT_CUTOFF, full_refresh: bool = False
) -> DataFrame:
    """State A at the cut-off, then an incremental run at ``as_of``; per fact: rows, batch rows, missed keys."""
    cfg = cfg or RunConfig()
    store = _store(spark, "gold_incremental")
    _state_a(store, spark, root, cutoff)
    now = _models(spark, root, cfg, validated_until=cutoff)
    build = gr.build_incremental(store, now, full_refresh=full_refresh)
    rows = []
    for fact in gr.FACTS:
        key, _ = gr.FACT_KEYS[fact]
        result = build.tables[fact]
        full = build.full.get(fact) or getattr(now, fact)
        missed = full.select(key).distinct().join(result.select(key), key, "left_anti").count()
        batch = build.batches.get(fact, result)
        rows.append((fact, result.count(), batch.count(), missed))
    return spark.createDataFrame(rows, "model string, rows bigint, batch_rows bigint, missed bigint")


def high_water_filter(
    spark: SparkSession, root: str, cfg: RunConfig | None = None, cutoff: str = DEFAULT_CUTOFF, full_refresh: bool = False
) -> DataFrame:
    """Rows each fact's incremental run takes: at or after state A's largest event time."""
    cfg = cfg or RunConfig()
    before = _models(spark, root, RunConfig().at(cutoff), before=cutoff)
    # Each fact takes its times from one staging model, and dimension joins drop no row.
    now = _models(spark, root, cfg).checkpointed()
    frames = []
    for fact, (_, time_col) in gr.FACT_KEYS.items():
        batch = getattr(now, fact)
        if not full_refresh:
            last_time = getattr(before, gr.FACT_SOURCES[fact]).select(F.max(time_col)).scalar()
            batch = gr.high_water_batch(batch, last_time, time_col)
        frames.append(_event_rows(fact, batch))
    return _union(frames)


def merge_by_key(spark: SparkSession, root: str, cfg: RunConfig | None = None, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the facts as of the cut-off, then merge each one's high-water batch into the buckets it touches."""
    cfg = cfg or RunConfig()
    store = _store(spark, "merge_by_key")
    before = _models(spark, root, RunConfig().at(cutoff), before=cutoff).checkpointed()
    now = _models(spark, root, cfg).checkpointed()

    def merged(fact: str) -> DataFrame:
        table = gr.fact_table(store, fact)
        table.replace(getattr(before, fact))
        batch = gr.high_water_batch(getattr(now, fact), table.last_time(), table.time_col)
        return _event_rows(fact, table.merge(gr.materialise(store, f"_work/batch_{fact}", batch)))

    return _union(list(run_all({fact: (lambda fact=fact: merged(fact)) for fact in gr.FACTS}).values()))


def publish_table(spark: SparkSession, root: str, cfg: RunConfig | None = None, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Publish dim_machine at the cut-off, publish it again over all rows, read it back."""
    cfg = cfg or RunConfig()
    store = _store(spark, "publish_table")
    store.publish("dim_machine", _models(spark, root, RunConfig().at(cutoff), before=cutoff).dim_machine)
    store.publish("dim_machine", _models(spark, root, cfg).dim_machine)
    return store.read("dim_machine")


def fact_gaps(full: DataFrame, incremental: DataFrame, key: str, time_col: str) -> DataFrame:
    """(row_key, event_time, reason) of every key whose rows differ between two builds of a fact.

    Rows are compared as multisets per key through a SHA-256 digest of the
    whole row, counted per (key, digest) on each side: a key differs when
    any of its digests has different counts.  Both sides are dealt by key once,
    which serves the digests and the keys alike; surrogate keys and digests
    travel as 16 bytes each.
    """

    def side(df: DataFrame, sign: int) -> DataFrame:
        time = F.col(time_col) if sign > 0 else F.lit(None).cast("timestamp_ntz")
        return df.select(F.unhex(key).alias("row_key"), F.substring(row_digest(*full.columns), 1, 16).alias("digest"), time.alias("event_time"), F.lit(sign).alias("side"))

    dealt = side(full, 1).unionByName(side(incremental, -1)).repartition("row_key")
    ends = F.min("event_time").alias("event_time"), F.min("side").alias("least"), F.max("side").alias("most")
    digests = dealt.groupBy("row_key", "digest").agg(F.sum("side").alias("surplus"), *ends)
    keys = digests.groupBy("row_key").agg(
        F.max(F.col("surplus") != 0).alias("differs"), F.min("event_time").alias("event_time"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    reason = (
        F.when(F.col("most") < 0, F.lit("extra"))
        .when(F.col("event_time").isNull(), F.lit("null_time"))
        .when(F.col("least") > 0, F.lit("late"))
        .otherwise(F.lit("stale"))
    )
    return keys.where("differs").select(F.lower(F.hex("row_key")).alias("row_key"), "event_time", reason.alias("reason"))


def incremental_gap_report(
    spark: SparkSession, root: str, cfg: RunConfig | None = None, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Fact rows an incremental refresh gets wrong against a full refresh, with the reason."""
    cfg = cfg or RunConfig()
    store = _store(spark, "incremental_gap")
    _state_a(store, spark, root, cutoff)
    build = gr.build_incremental(store, _models(spark, root, cfg, validated_until=cutoff))
    now = _models(spark, root, cfg)
    # Only the choice of the latest OEE reading depends on when rows were validated; all else is as the incremental run stored it.
    same = [name for name in [*STAGED, *gr.DIMENSIONS] if name != "latest_cadence"]
    now.__dict__.update({name: getattr(build.models, name) for name in same})
    frames = []
    for fact in gr.FACTS:
        gaps = fact_gaps(getattr(now, fact), build.tables[fact], *gr.FACT_KEYS[fact])
        frames.append(gaps.select(F.lit(fact).alias("model"), "row_key", "event_time", "reason"))
    return _union(frames)
