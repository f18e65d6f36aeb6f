"""Hard negatives: rows of another label that are nearly as close to an anchor as its best matches.

Anchors meet all rows in tiles of bounded size, spread over a grid of tasks.  A tile's
inner products are one product of integer matrices, multiplied by Strassen's recursion:
seven products of half the size in place of eight, odd sizes padded with zeros, all
additions exact.  Each task keeps only the best few rows of every anchor, and these
short lists are merged.  The first pass finds the positives (same label); the second
finds, below the score of each positive, the best rows of other labels.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import plantline
from plantline.llm.common import stored
from plantline.session import ship_package

# Vector components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative's score is between these percentages of the positive's.
LOWEST, HIGHEST = 80, 100
# Scaled components from here on would let the sums of products overflow.
TOO_LARGE = 1 << 22
# Anchors and rows that meet in one task, and in one product.
TASK_ANCHORS, TASK_ROWS = 1 << 14, 1 << 17
TILE_ANCHORS, TILE_ROWS = 512, 4096
# Matrices with a side of at most this are multiplied directly.
LEAF = 16
_NONE = np.iinfo(np.int64).min
_PICKED = "anchor_id long, place int, vec_id long, score long"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, by Strassen's recursion."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = (n // 2 for n in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = m1 + m4 - m5 + m7
    out[:r, c:] = m3 + m5
    out[r:, :c] = m2 + m4
    out[r:, c:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


class BestRows:
    """The ``most`` best (score, id) of each anchor; rows must arrive by id, so that of equal scores the smaller id stays."""

    def __init__(self, anchors: int, most: int):
        self.most = most
        self.scores = np.full((anchors, most), _NONE)
        self.ids = np.zeros((anchors, most), np.int64)

    def add(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the best of ``scores`` (one line for each anchor of ``which``), which is used up."""
        line = np.arange(len(which))
        found, names = [self.scores[which]], [self.ids[which]]
        for _ in range(min(self.most, len(ids))):
            at = scores.argmax(axis=1)
            found.append(scores[line, at][:, None])
            names.append(ids[at][:, None])
            scores[line, at] = _NONE
        found, names = np.hstack(found), np.hstack(names)
        # Reversing the bits reverses the order, also of the smallest number.
        order = np.argsort(~found, axis=1, kind="stable")[:, : self.most]
        self.scores[which] = np.take_along_axis(found, order, 1)
        self.ids[which] = np.take_along_axis(names, order, 1)

    def table(self, anchor_ids: np.ndarray, place: int) -> pa.Table:
        anchor, at = np.nonzero(self.scores != _NONE)
        columns = anchor_ids[anchor], np.full(len(anchor), place, np.int32), self.ids[anchor, at], self.scores[anchor, at]
        return pa.table(list(map(pa.array, columns)), ["anchor_id", "place", "vec_id", "score"])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the lines of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _columns(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids, labels and vectors of a task's anchors and rows, the rows by id."""
    rows = rows.sort_by("vec_id")
    width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (anchors, rows))
    parts = [(t["vec_id"].to_numpy(), t["label"].to_numpy(), _matrix(t["vector"], width)) for t in (anchors, rows)]
    return *parts[0], *parts[1]


def _tiles(count: int, size: int) -> list[slice]:
    return [slice(i, i + size) for i in range(0, count, size)]


def _positives(most: int) -> Callable:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not (len(anchors) and len(rows)):
            return BestRows(0, most).table(np.zeros(0, np.int64), 0)
        anchor_ids, anchor_labels, a, ids, labels, b = _columns(anchors, rows)
        best = BestRows(len(a), most)
        for label in np.unique(anchor_labels):
            same = np.flatnonzero(labels == label)
            own = np.flatnonzero(anchor_labels == label)
            for which in (own[t] for t in _tiles(len(own), TILE_ANCHORS)):
                for others in (same[t] for t in _tiles(len(same), TILE_ROWS)):
                    scores = multiply(a[which], b[others].T)
                    scores[anchor_ids[which][:, None] == ids[others]] = _NONE
                    best.add(which, scores, ids[others])
        return best.table(anchor_ids, 0)

    return run


def _negatives(most: int, lowest: int, highest: int) -> Callable:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not (len(anchors) and len(rows)):
            return BestRows(0, most).table(np.zeros(0, np.int64), 0)
        anchor_ids, anchor_labels, a, ids, labels, b = _columns(anchors, rows)
        limits = _matrix(anchors["limits"], int(np.max(anchors["limits"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))))
        given = anchors["limits"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        best = [BestRows(len(a), most) for _ in range(limits.shape[1])]
        for tile in _tiles(len(a), TILE_ANCHORS):
            which = np.arange(len(a))[tile]
            for others in _tiles(len(b), TILE_ROWS):
                scores = multiply(a[tile], b[others].T)
                scores[anchor_labels[tile][:, None] == labels[others]] = _NONE
                for place, kept in enumerate(best):
                    # The best below the upper bound; whether they also reach the lower one is asked at the end.
                    below = 100 * scores <= highest * limits[tile, place, None]
                    kept.add(which, np.where(below & (scores != _NONE), scores, _NONE), ids[others])
        for place, kept in enumerate(best):
            short = (lowest * limits[:, place, None] > 100 * kept.scores) | (given <= place)[:, None]
            kept.scores[short] = _NONE
        return pa.concat_tables(kept.table(anchor_ids, place) for place, kept in enumerate(best))

    return run


def _meet(anchors: DataFrame, rows: DataFrame, use: Callable) -> DataFrame:
    """Hand every pair of a block of anchors and a slice of rows to ``use``, in a task of its own."""
    spark = rows.sparkSession
    blocks = -(-anchors.count() // TASK_ANCHORS) or 1
    slices = max(-(-rows.count() // TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(other, every).groupBy("block", "slice")

    left, right = dealt(anchors, "block", blocks, "slice", slices), dealt(rows, "slice", slices, "block", blocks)
    return left.cogroup(right).applyInArrow(use, _PICKED)


def _best(picked: DataFrame, most: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return picked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def usable_rows(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with whole-number components, one row for each vec_id."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fits = F.forall("vector", lambda v: F.abs(v) < TOO_LARGE)
    error = F.raise_error(F.lit(f"a scaled component reaches {TOO_LARGE}: inner products would not be exact"))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = whole.select("vec_id", F.col("label").cast("long").alias("label"), x.alias("vector"))
    whole = whole.select("vec_id", "label", F.when(fits, F.col("vector").cast("array<int>")).otherwise(error).alias("vector"))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score about as high.

    ``rows`` are (vec_id, label, embedding); ``anchors`` is a condition on vec_id.
    Scores are inner products of the scaled vectors; of equal scores the smaller
    vec_id comes first.  A negative scores between ``lowest`` and ``highest`` percent of
    the positive, so positives with a negative score have none.  Returns (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score).

    Rows without vec_id, label or vector, or with a missing or non-finite component,
    take no part.  Shorter vectors count as ending in zeros.  Of rows that repeat a
    vec_id, the one with the smallest label, then vector, counts.
    """
    ship_package(rows.sparkSession, plantline)
    rows = stored(usable_rows(rows, scale), "vectors")
    chosen = rows.where(anchors)
    found = stored(_best(_meet(chosen, rows, _positives(positives)), positives, "anchor_id"), "positives")
    by_place = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    limits = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(by_place.alias("limits"))
    picked = _meet(stored(chosen.join(limits, "vec_id"), "anchors"), rows, _negatives(negatives, lowest, highest))
    best = _best(picked, negatives, "anchor_id", "place").withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    matches = found.select("anchor_id", F.col("vec_id").alias("positive_id"), (F.col("rank") - 1).alias("place"), F.col("score").alias("positive_score"))
    return best.join(matches, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
