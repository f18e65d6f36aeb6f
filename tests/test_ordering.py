"""Distributed positions and running sums against a brute-force ordering."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantline.operators.ordering import ordered_position


def brute(rows):
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    out, run = {}, 0
    for i, (k, v) in enumerate(ordered, start=1):
        run += v
        out[k] = (i, run)
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=50), min_size=0, max_size=60))
def test_positions_match_sorted_order(spark, values):
    rows = [(f"k{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(3)
    got = ordered_position(df, [F.col("v").desc(), F.col("k").asc()], running={"cum": F.col("v")}).collect()
    assert {r.k: (r.position, r.cum) for r in got} == brute(rows)


def test_positions_over_many_slices(spark):
    rng = random.Random(3)
    rows = [(f"k{i:05d}", rng.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    got = ordered_position(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    want = brute(rows)
    assert {r.k: r.position for r in got} == {k: p for k, (p, _) in want.items()}


def test_positions_with_columns_outside_the_order(spark):
    """Range bounds from tiny samples differ each time the sort runs; positions must not."""
    settings = {
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = spark.range(20_000).select(F.xxhash64("id").alias("k"), F.concat(F.lit("row "), "id").alias("note"))
        rows = ordered_position(df, [F.col("k")]).orderBy("position").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r["position"] for r in rows] == list(range(1, 20_001))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)
