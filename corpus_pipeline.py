"""From raw documents to a training mix: filter, deduplicate, decontaminate, then weigh the sources.

Every stage takes (spark, docs, folder) and returns the documents it keeps with
all their columns; the last one adds how often each document enters the mix.
Every row is judged on its own, also where doc_ids are missing or repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.common import free_name, stored, table, with_ids, with_unique_ids
from plantline.llm.decontamination import find_contaminated
from plantline.llm.exact_dedup import deduplicate, new_index
from plantline.llm.mixing import mix_documents
from plantline.llm.quality import accepted, quality_labels, train
from plantline.llm.simhash import near_duplicates

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def row_by_row(stage: Stage) -> Stage:
    """Give the stage documents with unique doc_ids, and its result the original ones."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        rows, given = with_unique_ids(docs)
        kept = stage(spark, rows, folder)
        if given == "doc_id":
            return kept
        return kept.select(*(F.col(given).alias(c) if c == "doc_id" else c for c in kept.columns if c != given))

    return run


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the quality classifier accepts."""
    return accepted(docs, train(docs, quality_labels(table(spark, folder, "labels"))))


@row_by_row
def exact_copies_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return with_ids(docs, deduplicate(docs, new_index(spark)).where("kept"))


@row_by_row
def near_copies_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return with_ids(docs, near_duplicates(docs).where("doc_id <=> component_id"))


@row_by_row
def benchmark_free(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return with_ids(docs, find_contaminated(docs, table(spark, folder, "benchmark")), present=False)


@row_by_row
def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with ``copies`` (0: not in the mix) and ``taken``, the words these copies hold.

    Columns of ``docs`` with these names stay, with an underscore behind their name.
    """
    docs = docs.withColumnsRenamed({name: free_name(docs, name) for name in ("copies", "taken")})
    return docs.join(mix_documents(docs).select("doc_id", "copies", "taken"), "doc_id").select(*docs.columns, "copies", "taken")


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_copies_removed),
    ("near-duplicate removal", near_copies_removed),
    ("benchmark decontamination", benchmark_free),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
