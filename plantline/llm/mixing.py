"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of
times.  Rounding that number for each document alone would miss the source's
target by chance; here documents are paired and words move between the two
until one of them has a whole number of copies.  The sum of words never
changes, so only the last unresolved document of a source adds an error.  The
pairs form a tree: groups of documents are rounded apart, each leaves at most
one unresolved document, and those meet in the next level.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.common import map_batches, stored, table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE, MOST_COPIES = 1.5, 2
GROUP_ROWS, FAN_IN = 20_000, 64
_STATE = "source string, part long, doc_id long, size long, source_size long, target double, copies long, chance double"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORDS)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    ``share`` times all words are dealt out by weight; a target stops at
    ``most`` times its source's size and the excess goes to the others.  That
    is a common level per unit of weight under which small sources are full:
    with sources ordered by size per weight, the level follows from running
    sums.  Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    everything = Window.partitionBy()
    fill = Window.orderBy((F.col("source_size") / F.col("weight")), F.col("source").asc_nulls_last())
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(onward)
    # From the first source that the level does not fill on, the level stays the same.
    limit = F.col("source_size") * most / F.col("weight")
    totals = totals.withColumn("level", level).withColumn("limit", limit)
    common = F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least(F.col("source_size") * float(most), F.coalesce(common, F.lit(float("inf"))) * F.col("weight"))
    return totals.select("source", "source_size", target.alias("target"))


def _settle(sizes: list[int], copies: list[int], chances: list[float], seed: str, last: bool) -> None:
    """Round chances to whole copies in place; one may stay open unless this is the last level.

    Each step moves words between two open documents, up or down at random so
    that every document's expected copies stay the same.
    """
    rng = random.Random(hashlib.sha256(seed.encode()).digest())
    held = None
    for i, size in enumerate(sizes):
        if not size or not chances[i]:
            chances[i] = 0.0
            continue
        if held is None:
            held = i
            continue
        p, q, a, b = chances[held], chances[i], sizes[held], size
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        moved = up if rng.random() * (up + down) < down else -down
        chances[held], chances[i] = p + moved / a, q - moved / b
        pair, held = (held, i), None
        for k in pair:
            if min(chances[k], 1 - chances[k]) < 1e-9:
                copies[k] += round(chances[k])
                chances[k] = 0.0
            else:
                held = k
    if last and held is not None:
        copies[held] += chances[held] >= 0.5
        chances[held] = 0.0


def _round_groups(last: bool):
    """Round each (source, part) group of sorted rows; groups may span batches."""

    def finish(key: tuple, parts: list[pd.DataFrame]) -> pd.DataFrame:
        group = pd.concat(parts, ignore_index=True)
        columns = [group[c].tolist() for c in ("size", "copies", "chance")]
        _settle(*columns, repr(key), last)
        return group.assign(copies=columns[1], chance=columns[2])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts = None, []
        for batch in batches:
            for (source, part), rows in batch.groupby(["source", "part"], sort=False, dropna=False):
                now = (None if pd.isna(source) else source, int(part))
                if parts and now != key:
                    yield finish(key, parts)
                    parts = []
                key = now
                parts.append(rows)
        if parts:
            yield finish(key, parts)

    return run


def mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Copies of each document so that each source's words meet its target.

    ``sizes`` has (doc_id, source, size), ``targets`` what ``source_targets``
    returns.  Returns doc_id, size, source_size, target, copies, taken, one row
    per input row.  A document is taken floor(r) or ceil(r) times, r = target /
    source size, and a source misses its target by at most half of one
    document.  Null sources form a source of their own; documents without words
    are taken floor(r) times.  Reruns agree: groups depend on doc_id, and the
    random draws on the group.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    groups, rows = 1, sizes.count()
    while groups * GROUP_ROWS < rows:
        groups *= FAN_IN
    pending = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "source",
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"),
        "doc_id",
        "size",
        "source_size",
        "target",
        F.floor(rate).alias("copies"),
        (rate - F.floor(rate)).alias("chance"),
    )
    settled = []
    while True:
        dealt = pending.repartition("source", "part").sortWithinPartitions("source", "part", F.desc("size"), "doc_id")
        level = stored(map_batches(dealt, _round_groups(groups == 1), _STATE), "rounded")
        settled.append(level.where("chance = 0"))
        if groups == 1:
            break
        groups //= FAN_IN
        pending = level.where("chance > 0").withColumn("part", F.col("part") % groups)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix documents (doc_id, text, source) with the standard weights, share and limit."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(sizes, stored(source_targets(sizes), "targets"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document."""
    return mix_documents(table(spark, folder, "documents"))
