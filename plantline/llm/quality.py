"""Document quality: a factorisation machine over hashed words, structure and metadata.

Each document becomes one row of numbers: how often words fall into each hash
bucket, statistics of its structure, and its metadata.  The machine adds a
linear part and all pairwise interactions, whose weights are dot products of
short factor vectors; half of (sum squared minus sum of squares) gives all the
interactions in time linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import plantline
from plantline.llm.common import bounded_sample, fold, map_batches, pieces, table
from plantline.session import ship_package

BUCKETS, RANK = 1024, 8
# Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 10_000
ACCEPT_FROM = 0.3
STATISTICS = 20

# Kinds of bytes: letters, capitals, digits, spaces, line breaks, sentence marks, other ASCII, other scripts.
_KIND = np.full(256, 6, np.uint8)
_KIND[128:] = 7
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?'\"-()")):
    _KIND[list(_bytes)] = _kind


class _Buckets(dict):
    """Word to hash bucket, remembered for words seen before."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode()) % BUCKETS
        return bucket


def document_features(text: str, n_chars: float, buckets: _Buckets) -> np.ndarray:
    """Structure and metadata statistics, then word shares by hash bucket, of one whole text."""
    words = text.split()
    raw = text.encode()
    kinds = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=8) / max(1, len(raw))
    out = np.zeros(STATISTICS + BUCKETS, np.float32)
    n = len(words)
    out[:8] = kinds * 3
    out[8] = np.log1p(len(text)) / 8
    if n:
        ids = np.fromiter(map(buckets.__getitem__, words), np.int64, n)
        counts = np.bincount(ids, minlength=BUCKETS)
        lines = [line for line in text.split("\n") if line]
        out[9] = len(text) / n / 10
        out[10] = len(set(words)) / n
        out[11] = counts.max() / n
        out[12] = (ids[1:] == ids[:-1]).mean() if n > 1 else 0
        out[13] = len(set(lines)) / max(1, len(lines))
        out[14] = np.log1p(n / max(1, len(lines))) / 5
        out[15] = min(1.0, kinds[6] * len(raw) / n)
        out[16] = np.count_nonzero(counts) / min(n, BUCKETS)
        out[STATISTICS:] = np.sqrt(counts / n)
    out[17] = 1.0 if np.isnan(n_chars) else 0.0
    out[18] = 0.0 if np.isnan(n_chars) else np.log1p(max(0.0, n_chars)) / 8
    out[19] = 0.0 if np.isnan(n_chars) else min(1.0, abs(n_chars - len(text)) / (len(text) + 1))
    return out


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(1) - (x**2 @ (self.factors**2)).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.linear + pairs / 2, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 1200, batch: int = 256, rate: float = 0.01, decay: float = 1e-4) -> FactorisationMachine:
        """Fit by log loss with Adam; without both labels it returns the share of label 1."""
        rng = np.random.default_rng(7)
        share = (y.sum() + 1) / (len(y) + 2)
        w = np.zeros(x.shape[1], np.float32)
        v = rng.normal(0, 0.02, (x.shape[1], RANK)).astype(np.float32)
        bias = np.array([np.log(share / (1 - share))], np.float32)
        if len(set(y.tolist())) < 2:
            return cls(float(bias[0]), w, v * 0)
        params = [bias, w, v]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step = 0
        epochs = max(1, steps * batch // max(batch, len(y)))
        for epoch in range(epochs):
            order = rng.permutation(len(y))
            pace = rate * (1 - epoch / epochs) + 1e-4
            for start in range(0, len(y), batch):
                rows = order[start : start + batch]
                xb = x[rows]
                error = (cls(bias[0], w, v).scores(xb) - y[rows]).astype(np.float32) / len(rows)
                sums = xb @ v
                pull = xb.T @ (error[:, None] * sums) - v * ((xb**2).T @ error)[:, None]
                step += 1
                for p, g, m, s in zip(params, (error.sum(keepdims=True), xb.T @ error + decay * w, pull + decay * v), first, second):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return cls(float(bias[0]), w, v)


def _with_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buckets = _Buckets()
    for batch in batches:
        rows = [document_features(t or "", n, buckets).tobytes() for t, n in zip(batch["text"], batch["n_chars"].astype(float))]
        yield pd.DataFrame({"label": batch["label"], "features": rows})


def train(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on at most ``TRAINING_ROWS`` of the labels (doc_id, label 0 or 1) and their documents."""
    sample = bounded_sample(docs.select("doc_id", "text", "n_chars"), labels.where("label is not null"), TRAINING_ROWS)
    rows = map_batches(sample.select("text", "n_chars", "label"), _with_features, "label double, features binary").toPandas()
    if rows.empty:
        return FactorisationMachine(0.0, np.zeros(STATISTICS + BUCKETS, np.float32), np.zeros((STATISTICS + BUCKETS, RANK), np.float32))
    x = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), -1)
    return FactorisationMachine.fit(x, rows["label"].to_numpy(np.float32))


def _scores(model: FactorisationMachine, texts: list[str], sizes: list[float], buckets: _Buckets) -> np.ndarray:
    found = [
        model.scores(np.stack([document_features(t, n, buckets) for t, n in zip(texts[part], sizes[part])])) for part in pieces(texts)
    ]
    return np.concatenate(found) if found else np.zeros(0)


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) of every whole text; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = _Buckets()
        for batch in batches:
            texts, sizes = [t or "" for t in batch["text"]], batch["n_chars"].astype(float).tolist()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": _scores(shared.value, texts, sizes, buckets)})

    return map_batches(docs.select("doc_id", "text", "n_chars"), run, "doc_id long, score double")


def accepted(docs: DataFrame, model: FactorisationMachine, at_least: float = ACCEPT_FROM) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``at_least`` that much."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ship_package(docs.sparkSession, plantline)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = [float("nan") if n is None else float(n) for n in batch.column("n_chars").to_pylist()]
            yield batch.filter(pa.array(_scores(shared.value, texts, sizes, buckets) >= at_least))

    return docs.mapInArrow(run, docs.schema)


def quality_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, label) without the fifth held out for evaluation."""
    return labels.where(fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; one fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    scored = score(docs, train(docs, quality_labels(table(spark, folder, "labels"))))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )
