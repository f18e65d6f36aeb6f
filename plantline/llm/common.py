"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

import plantline
from plantline.session import ship_package
from plantline.sinks.workspace import new_workspace

# Characters handled at once by array code, so that memory stays bounded whatever the batch holds.
CHUNK_CHARS = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back: lost executors cost no recomputation."""
    path = f"{new_workspace(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` with this package available to the Python workers, and with exact long columns.

    Pandas would turn longs with a null among them into floats, and so round
    large ids.  Nulls are therefore sent as flags and put back as missing values.
    """
    ship_package(df.sparkSession, plantline)
    longs = [f.name for f in df.schema if f.nullable and f.dataType == LongType()]
    flags = {name: f"{name} is missing" for name in longs}

    def put_back(batch: pd.DataFrame) -> pd.DataFrame:
        for name, flag in flags.items():
            missing = batch.pop(flag).to_numpy(bool)
            if missing.any():
                batch[name] = pd.arrays.IntegerArray(batch[name].to_numpy(np.int64), missing)
        return batch

    filled = df.withColumns({flag: F.isnull(name) for name, flag in flags.items()}).withColumns({name: F.coalesce(name, F.lit(0)) for name in longs})
    return filled.mapInPandas(lambda batches: fn(map(put_back, batches)), schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_unique_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a doc_id of its own for every row, and the name of the column that holds the given one.

    Where doc_ids are missing or repeated, rows are numbered in their order, nulls
    last, and stored, so that every reader sees the same numbers.  Where they are
    unique already, nothing moves, and the name is doc_id itself.
    """
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    given = free_name(docs, "doc_id")
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()
    rows = docs.repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    return stored(rows.withColumn(given, F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id()), "numbered"), given


def pieces(texts: list[str], most: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts holding about ``most`` characters (one text at least)."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its key's text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``docs`` joined to at most ``most`` rows of ``labels`` (doc_id and other columns).

    The rows are chosen by a hash of doc_id, so that reruns take the same ones,
    and before any text is read: they are few enough to send to every task.
    """
    return docs.join(F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)), "doc_id")


def with_ids(docs: DataFrame, ids: DataFrame, present: bool = True) -> DataFrame:
    """The rows of ``docs`` whose doc_id is (or is not) among those of ``ids``; a null doc_id matches null."""
    names = ids.select(F.col("doc_id").alias("__id"))
    return docs.join(names, docs["doc_id"].eqNullSafe(names["__id"]), "left_semi" if present else "left_anti")
