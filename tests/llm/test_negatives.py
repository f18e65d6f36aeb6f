"""Hard negatives against a plain version over all pairs, on invented vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score double, block int"


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    usable: dict[int, tuple] = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            usable.setdefault(i, (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]))
    out = []
    for i, (label, vector) in usable.items():
        if i % 10:
            continue
        near = sorted((-sum(a * b for a, b in zip(vector, v)), j, own) for j, (own, v) in usable.items() if j != i)
        for score, j, _ in [n for n in near if n[2] == label][:5]:
            fits = [n for n in near if n[2] != label and 80 * -score <= 100 * -n[0] <= 100 * -score][:5]
            out += [(i, j, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fits, 1)]
    return sorted(out)


def vectors(size: int, width: int = 6) -> list[tuple]:
    rng = random.Random(size)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(width)], 0.1, 3) for i in range(size)]
    odd = [(None, 1, [1.0] * width), (10_010, None, [1.0] * width), (10_020, 1, None), (10_030, 1, [1.0, None]), (10_040, 1, [float("nan")] * width)]
    return rows + [(*r, 0.1, 3) for r in [*odd, (10_050, 2, [float("inf")] * width), (10_060, 1, [1.0, 1.0]), (10_070, 1, []), (20, *rows[20][1:3])]]


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(1)
    for rows, inner, columns in [(1, 1, 1), (17, 17, 17), (33, 64, 50), (100, 37, 129), (40, 0, 40)]:
        a, b = rng.integers(-(2**20), 2**20, (rows, inner)), rng.integers(-(2**20), 2**20, (inner, columns))
        assert (negatives.multiply(a, b) == a @ b).all()


@pytest.mark.parametrize("limits", [{}, {"TASK_ANCHORS": 7, "TASK_ROWS": 11, "TILE_ANCHORS": 3, "TILE_ROWS": 4}])
def test_negatives_match_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(negatives, name, value)
    rows = vectors(130)
    got = negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = plain_negatives(rows)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame(vectors(30), SCHEMA)
    assert negatives.mine_hard_negatives(rows.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0


def test_components_too_large_for_exact_scores_stop_the_job(spark):
    rows = spark.createDataFrame([(10, 1, [1e30], 0.0, 0)], SCHEMA)
    with pytest.raises(Exception, match="would not be exact"):
        negatives.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).count()
