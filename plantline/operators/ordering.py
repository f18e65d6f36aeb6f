"""Positions and running totals over a total order, without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Here the rows are range-partitioned by the order instead, each task numbers
its own sorted slice, and the per-slice row counts (one row per slice, so
bounded by the number of partitions) are prefix-summed and broadcast back as
offsets.  Running totals work the same way with per-slice sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.sinks.workspace import new_workspace

_PID = "__slice"
_SEQ = "__seq"


def ordered_position(
    df: DataFrame,
    order: list[Column],
    position: str = "position",
    running: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``position`` (1-based rank in ``order``) and optional running sums.

    ``order`` must be a total order (break ties with unique columns), so the
    numbering is deterministic and survives task retries.  ``running`` maps
    an output name to a numeric column; each output is the sum of that
    column over all rows at or before the row's position.
    """
    running = running or {}
    value_cols = {f"__v_{k}": v for k, v in running.items()}
    sorted_slices = df.withColumns(value_cols).repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_slices.withColumns({_PID: F.spark_partition_id(), _SEQ: F.monotonically_increasing_id()})
    # Numbered once and stored: range bounds are sampled anew whenever the sort runs again,
    # and then the row counts of the slices would not fit their rows.
    path = new_workspace(df.sparkSession, "ordered")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)

    per_slice = tagged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(_SEQ).alias("__first"),
        *[F.sum(c).alias(f"__s{c}") for c in value_cols],
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        _PID,
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        *[F.coalesce(F.sum(f"__s{c}").over(before), F.lit(0)).alias(f"__o{c}") for c in value_cols],
    )
    out = tagged.join(F.broadcast(offsets), _PID).withColumn(
        position, F.col("__offset") + F.col(_SEQ) - F.col("__first") + F.lit(1)
    )
    if value_cols:
        upto = Window.partitionBy(_PID).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumns({k: F.col(f"__o__v_{k}") + F.sum(f"__v_{k}").over(upto) for k in running})
    keep = [c for c in df.columns] + [position] + list(running)
    return out.select(*keep)
