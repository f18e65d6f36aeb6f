"""Toxic spans: a linear-chain conditional random field over the words of a text.

Labels exist for documents only, so words are labelled first: cues (whole words
and word beginnings) that occur almost only in toxic documents mark the toxic
words of those documents.  The field learns from these words how strongly each
cue speaks for a toxic word and how toxic words follow each other.  Scoring runs
forward-backward over the whole text.  Words without any cue all have the same
potentials, so a gap of any length is one power of a 2 x 2 matrix and costs the
same as a single word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.common import bounded_sample, fold, map_batches, stored, table

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5, 6)
# Labelled documents the field is fitted on, at most.
TRAINING_ROWS = 12_000
# How much likelier a cue's labels must be under its own rate than under the average one (natural log).
EVIDENCE = 12.0
# Words on either side of a cue in a training window, and the most windows used.
WINDOW, TRAINING_WINDOWS = 8, 6_000
ACCEPT_FROM = 0.3


def word_cues(word: str) -> list[str]:
    """The whole word (with an end mark) and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _cue_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per cue and label, summed over each batch."""
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            words = set(WORD.findall((text or "").lower()))
            counts[int(label)].update({cue for word in words for cue in word_cues(word)})
        for label, cues in counts.items():
            yield pd.DataFrame({"cue": list(cues), "label": label, "n": list(cues.values())}).astype({"cue": str, "n": "int64"})


def toxic_cues(sample: DataFrame) -> dict[str, int]:
    """Cues with strong evidence for toxic documents, numbered; shorter ones win over those they imply."""
    toxic, rows = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    if not toxic or toxic == rows:
        return {}
    rate = toxic / rows
    counts = map_batches(sample, _cue_rows, "cue string, label int, n long").groupBy("cue").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("hits"), F.sum("n").alias("n")
    )
    share = F.col("hits") / F.col("n")
    misses = F.col("n") - F.col("hits")
    gain = F.col("hits") * F.log(share / rate) + F.when(misses > 0, misses * F.log((1 - share) / (1 - rate))).otherwise(0)
    strong = counts.where((share > 0.8) & (gain > EVIDENCE)).orderBy(F.desc("hits"), F.length("cue"), "cue").limit(20_000)
    return {row["cue"]: i for i, row in enumerate(strong.select("cue").collect())}


@dataclass
class ToxicField:
    """States: 0 clean, 1 toxic.  Potentials are logs; a clean word's own potential is 0."""

    cues: dict[str, int]
    weights: np.ndarray
    word_bias: float
    moves: np.ndarray
    base: float = 0.02
    slope: float = 1.0
    offset: float = 0.0

    def emission(self, word: str) -> float:
        """Log potential of a toxic word beyond the common bias; 0 for words without cues."""
        return float(sum(self.weights[i] for c in word_cues(word.lower()) if (i := self.cues.get(c)) is not None))

    def marginals(self, at: np.ndarray, own: np.ndarray, length: int) -> np.ndarray:
        """Probability of being toxic for the words ``at`` with potentials ``own``, given the whole text."""
        plain = np.exp(self.moves) * np.exp([0.0, self.word_bias])
        values, left = np.linalg.eig(plain)
        inverse, top = np.linalg.inv(left), np.argmax(values)
        ratios = values / values[top]

        def gap(n: int) -> np.ndarray:
            return (left * ratios**n) @ inverse

        n = len(at)
        forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
        state, before = np.array([1.0, 0.0]), -1
        for i in range(n):
            state = state @ gap(at[i] - before - 1) @ plain * [1.0, np.exp(min(own[i], 50.0))]
            state /= state.sum()
            forward[i], before = state, at[i]
        state, after = np.ones(2), length
        for i in range(n - 1, -1, -1):
            state = gap(after - at[i] - 1) @ state
            state /= state.sum()
            backward[i], after = state, at[i]
            state = plain @ (state * [1.0, np.exp(min(own[i], 50.0))])
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def read(self, text: str, known: dict[str, float]) -> tuple[float, list[int], list[int]]:
        """Document score, and where toxic spans begin and end (in characters)."""
        words = WORD.findall(text)
        own = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
        at = np.flatnonzero(own)
        if not len(at):
            return self.base, [], []
        toxic = self.marginals(at, own[at], len(words))
        odds = -np.log1p(-np.minimum(toxic, 1 - 1e-9)).sum()
        score = 1 / (1 + np.exp(-(self.offset + self.slope * np.log(np.expm1(min(odds, 50.0)) + 1e-12))))
        offending, begins, ends, last = set(at[toxic >= 0.5].tolist()), [], [], -2
        if offending:
            for i, match in enumerate(WORD.finditer(text)):
                if i in offending:
                    if i == last + 1:
                        ends[-1] = match.end()
                    else:
                        begins.append(match.start())
                        ends.append(match.end())
                    last = i
        return float(max(score, self.base)), begins, ends


class _Known(dict):
    """Potentials of words seen before."""

    def __init__(self, field: ToxicField):
        super().__init__()
        self.field = field

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = self.field.emission(word)
        return value


def _windows(cues: dict[str, int]):
    """Words around each cue and around one plain word per document: cue numbers and word labels."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, label in zip(batch["text"], batch["label"]):
                words = WORD.findall((text or "").lower())
                found = {i: hit for i, w in enumerate(words) if (hit := [cues[c] for c in word_cues(w) if c in cues])}
                for middle in [*list(found)[:2], len(words) // 2]:
                    span = range(middle - WINDOW, middle + WINDOW + 1)
                    out.append(([[*found.get(i, [])] for i in span], [int(bool(label) and i in found) for i in span]))
            yield pd.DataFrame(out, columns=["cues", "toxic"])

    return run


def _fit(cues: dict[str, int], rows: pd.DataFrame, steps: int = 150, rate: float = 0.1) -> ToxicField:
    """Maximum likelihood of the labelled windows: observed minus expected counts, from forward-backward."""
    labels = np.array(rows["toxic"].tolist())
    n, length = labels.shape
    where = [(r, t, c) for r, window in enumerate(rows["cues"]) for t, hit in enumerate(window) for c in hit]
    row, time, cue = np.array(where, int).reshape(-1, 3).T
    weights, bias, moves = np.zeros(len(cues)), -3.0, np.zeros((2, 2))
    size = len(cues) + 1 + 4
    first, second = np.zeros(size), np.zeros(size)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    for step in range(1, steps + 1):
        own = np.full((n, length), bias)
        np.add.at(own, (row, time), weights[cue])
        potential = np.stack([np.ones_like(own), np.exp(np.minimum(own, 30))], -1)
        move = np.exp(moves)
        ahead, back = np.ones((length, n, 2)), np.ones((length, n, 2))
        ahead[0] = potential[:, 0]
        for t in range(1, length):
            ahead[t] = (ahead[t - 1] @ move) * potential[:, t]
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            back[t] = (back[t + 1] * potential[:, t + 1]) @ move.T
            back[t] /= back[t].sum(1, keepdims=True)
        both = ahead * back
        toxic = (both[..., 1] / both.sum(2)).T
        expected = np.zeros((2, 2))
        for t in range(length - 1):
            joint = ahead[t][:, :, None] * move * (potential[:, t + 1] * back[t + 1])[:, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        error = labels - toxic
        slopes = np.concatenate([np.bincount(cue, error[row, time], len(cues)), [error.sum()], (pairs - expected).ravel()])
        slopes = slopes / n - 1e-3 * np.concatenate([weights, [0.0], moves.ravel()]) / 10
        first += 0.1 * (slopes - first)
        second += 0.01 * (slopes**2 - second)
        change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias, moves = weights + change[: len(cues)], bias + change[len(cues)], moves + change[-4:].reshape(2, 2)
    return ToxicField(cues, weights, float(bias), moves)


def train(docs: DataFrame, labels: DataFrame) -> ToxicField:
    """Fit on at most ``TRAINING_ROWS`` of the labels (doc_id, label 0 or 1); without toxic ones every word is clean."""
    sample = bounded_sample(docs.select("doc_id", "text"), labels.where("label is not null"), TRAINING_ROWS)
    sample = stored(sample, "toxic-sample").select("text", "label")
    cues = toxic_cues(sample)
    if not cues:
        return ToxicField({}, np.zeros(0), -10.0, np.zeros((2, 2)))
    windows = map_batches(sample, _windows(cues), "cues array<array<int>>, toxic array<int>")
    field = _fit(cues, windows.orderBy(F.xxhash64("cues", "toxic")).limit(TRAINING_WINDOWS).toPandas())

    # Calibrate on the same documents: how often texts without any cue, and with weak or strong ones, are toxic.
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Known(field)
        for batch in batches:
            scores = [field.read(t or "", known)[0] for t in batch["text"]]
            yield pd.DataFrame({"score": scores, "label": batch["label"]})

    seen = map_batches(sample, found, "score double, label double").toPandas()
    silent = seen["score"] <= field.base
    loud, label = np.clip(seen["score"][~silent], 1e-12, 1 - 1e-12), seen["label"][~silent].to_numpy()
    field.base = float((seen["label"][silent].sum() + 0.5) / (silent.sum() + 10))
    odds = np.log(loud / (1 - loud)).to_numpy()
    for _ in range(2_000 if len(odds) else 0):
        error = label - 1 / (1 + np.exp(-(field.offset + field.slope * odds)))
        field.offset += 0.05 * error.mean()
        field.slope = max(0.05, field.slope + 0.01 * (error * odds).mean())
    return field


def score(docs: DataFrame, field: ToxicField) -> DataFrame:
    """(doc_id, score, begins, ends) of every whole text; null and empty texts get the base rate and no spans."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Known(shared.value)
        for batch in batches:
            rows = [shared.value.read(text or "", known) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=["score", "begins", "ends"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, score double, begins array<int>, ends array<int>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; one quarter of the labels is held out."""
    docs = table(spark, folder, "documents")
    known = table(spark, folder, "labels").where(fold(F.col("doc_id"), 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = score(docs, train(docs, known))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
        "begins",
        "ends",
    )
