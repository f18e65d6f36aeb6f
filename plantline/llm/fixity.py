"""Fixity audit of archive replicas with hash trees.

Every replica keeps a tree of hashes for each archive: records at the bottom,
above them ranges of offsets that widen by a fixed factor, one root at the top.
Equal roots prove equal archives.  Where roots differ, only the children of
differing nodes are compared, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.common import stored

# A node of level n covers 2 ** (LEAF_BITS + (n - 1) * FAN_BITS) bytes of an archive; level 0 holds the records.
LEAF_BITS, FAN_BITS = 16, 6


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """One node per range of 2 ** ``bits`` bytes: the hash of its children's offsets and hashes in order."""
    child = F.struct("offset", "hash")
    children = F.array_sort(F.collect_list(child))
    joined = F.concat_ws("", F.transform(children, lambda c: F.concat(F.hex(c["offset"]), F.lit(":"), c["hash"], F.lit(";"))))
    start = F.shiftleft(F.shiftright("offset", bits), bits)
    return nodes.groupBy("archive", start.alias("offset")).agg(F.sha2(joined, 256).alias("hash"))


def hash_tree(records: DataFrame, label: str = "tree") -> list[DataFrame]:
    """Levels of the trees of all archives, from records to roots, for (archive, offset, record).

    Only hashes are kept.  A null record hashes like an empty one, and a null
    archive name is an archive of its own.
    """
    record = F.coalesce("record", F.lit(b""))
    leaves = records.select(F.coalesce("archive", F.lit("")).alias("archive"), "offset", F.octet_length(record).alias("length"), F.sha2(record, 256).alias("hash"))
    levels = [stored(leaves, label)]
    bits, end = LEAF_BITS, levels[0].agg(F.max("offset")).first()[0] or 0
    while True:
        levels.append(stored(_parents(levels[-1], bits), label))
        if end >> bits == 0:
            return levels
        bits += FAN_BITS


def audit(left: list[DataFrame], right: list[DataFrame]) -> DataFrame:
    """Damage between two replicas, given their hash trees.

    Returns (archive, offset, left_length, right_length, left_hash, right_hash,
    problem), one row per differing record: ``changed``, or ``missing left`` or
    ``missing right``.  Equal replicas give no rows.
    """
    while len(left) < len(right):
        left = [*left, _raised(left)]
    while len(right) < len(left):
        right = [*right, _raised(right)]
    suspects = None
    for level in range(len(left) - 1, 0, -1):
        a, b = left[level], right[level]
        if suspects is not None:
            a, b = (_below(nodes, suspects, level + 1) for nodes in (a, b))
        suspects = _differing(a, b).select("archive", "offset")
        suspects = stored(suspects, "suspects")
    a, b = (_below(nodes, suspects, 1) for nodes in (left[0], right[0]))
    problem = F.when(F.col("left_hash").isNull(), "missing left").when(F.col("right_hash").isNull(), "missing right").otherwise("changed")
    return _differing(a, b).select("archive", "offset", "left_length", "right_length", "left_hash", "right_hash", problem.alias("problem"))


def _bits(level: int) -> int:
    return LEAF_BITS + (level - 1) * FAN_BITS


def _raised(levels: list[DataFrame]) -> DataFrame:
    """One more level on top, for comparison with a replica whose longest archive is longer."""
    return stored(_parents(levels[-1], _bits(len(levels))), "tree")


def _below(nodes: DataFrame, suspects: DataFrame, level: int) -> DataFrame:
    """The nodes that lie in a suspected range of ``level``."""
    start = F.shiftleft(F.shiftright("offset", _bits(level)), _bits(level))
    return nodes.withColumn("range", start).join(suspects.withColumnRenamed("offset", "range"), ["archive", "range"], "left_semi").drop("range")


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """Nodes that only one side has, or whose hashes differ; equal offsets are matched in order of their hash."""
    order = Window.partitionBy("archive", "offset").orderBy("hash")

    def side(nodes: DataFrame, name: str) -> DataFrame:
        values = [F.col(c).alias(f"{name}_{c}") for c in nodes.columns if c not in ("archive", "offset")]
        return nodes.withColumn("copy", F.row_number().over(order)).select("archive", "offset", "copy", *values)

    both = side(a, "left").join(side(b, "right"), ["archive", "offset", "copy"], "full")
    return both.where(~F.col("left_hash").eqNullSafe(F.col("right_hash"))).drop("copy")
