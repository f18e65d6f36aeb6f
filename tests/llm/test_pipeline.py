"""Each stage of the corpus pipeline on its own, with repeated rows, missing ids and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus import words

SCHEMA = "doc_id long, text string, source string, n_chars long, copies string, taken int, doc_id_ int"
ITEM = "A baker sells 12 loaves in the morning and 7 more after lunch so how many loaves are sold on that day"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def texts_kept(stage, spark, folder, rows):
    """Sorted (doc_id, text) of what a stage keeps; every other column must come back as it was."""
    docs = spark.createDataFrame([(i, t, "s", None, "mine", 5, 6) for i, t in rows], SCHEMA)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert all(tuple(r)[2:] == ("s", None, "mine", 5, 6) for r in found)
    return sorted((r["doc_id"] or -1, r["text"] or "") for r in found)


def test_one_row_of_each_exact_copy_stays(spark, folder):
    rows = [(1, "same text"), (1, "same text"), (1, "other"), (None, "sametext"), (None, "own"), (None, "own"), (2, None), (3, "")]
    assert texts_kept(corpus_pipeline.exact_copies_removed, spark, folder, rows) == [(-1, "own"), (1, "other"), (1, "same text"), (2, "")]


def test_one_row_of_each_near_copy_stays(spark, folder):
    rng = random.Random(1)
    a, b, c = (words(rng, 300) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, c)]
    assert texts_kept(corpus_pipeline.near_copies_removed, spark, folder, rows) == sorted([(-1, c), (1, a), (1, b)])


def test_only_contaminated_rows_go(spark, folder):
    rows = [(None, "clean"), (None, f"See: {ITEM}"), (1, ITEM.replace("12", "15")), (1, "clean too"), (2, None)]
    assert texts_kept(corpus_pipeline.benchmark_free, spark, folder, rows) == [(-1, "clean"), (1, "clean too"), (2, "")]


def test_the_mix_keeps_every_row_and_the_columns_of_the_caller(spark, folder):
    rows = [(1, "a b c"), (1, "a b c"), (None, "d e"), (None, None)]
    docs = spark.createDataFrame([(i, t, "s", None, "mine", 5, 6) for i, t in rows], SCHEMA)
    found = corpus_pipeline.mixed(spark, docs, folder)
    assert found.columns == ["doc_id", "text", "source", "n_chars", "copies_", "taken_", "doc_id_", "copies", "taken"]
    kept = found.collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in kept) == [(-1, ""), (-1, "d e"), (1, "a b c"), (1, "a b c")]
    assert all((r["copies_"], r["taken_"], r["doc_id_"]) == ("mine", 5, 6) for r in kept)
    assert all(r["taken"] == r["copies"] * len((r["text"] or "").split()) for r in kept)


def test_rejected_documents_go(spark, folder):
    rng = random.Random(2)
    docs = [(i, words(rng, 40) if i % 2 else "!! ".join(words(rng, 10).split()) * 3) for i in range(200)]
    kept = {i for i, _ in texts_kept(corpus_pipeline.good_quality, spark, folder, docs)}
    assert kept == set(range(1, 200, 2))


def test_stages_accept_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
