"""Language identification with interpolated Kneser-Ney character models.

Character sequences are counted over all texts of known language.  For every
sequence of up to four characters the model holds its probability in each
language, interpolated down to shorter contexts; sequences are hashed and kept
in sorted arrays, so that a whole batch of text is looked up by binary search.
All sequences are kept.  Large models come in parts, dealt by the two middle
characters of a sequence: everything that scores one character lies in one part,
and a task holds one part at a time.  The language with the lowest cross-entropy per character wins.

How badly a text may fit its language is learnt from all texts of known language,
scored by the finished model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.common import CHUNK_CHARS, fold, map_batches, pieces, stored, table

ORDER = 4
# Letters with their marks, such as the vowel signs of Indian scripts.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"
# Sequences times languages in one part of the model, which bounds what a task holds at once.
PART_CELLS = 4_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letters_only(text: str | None) -> str:
    """Lower-cased words with one space between, and a start context of spaces; empty without letters."""
    words = WORD.findall((text or "").lower())
    return " " * (ORDER - 1) + " ".join(words) + " " if words else ""


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` characters."""
    n = len(codes) - length + 1
    out = np.zeros(max(0, n), np.uint64)
    for i in range(length if n > 0 else 0):
        out *= _FACTOR
        out += codes[i : i + n] + np.uint64(1)
    return out


def _middle(codes: np.ndarray) -> np.ndarray:
    """A number below 2^31 for every two neighbouring characters, which deals sequences to parts."""
    return (_hashes(codes, 2) * _FACTOR >> np.uint64(33)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of character sequences per language, summed over each piece of text."""
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            texts = [t for t in map(letters_only, rows["text"]) if t]
            for part in pieces(texts):
                joined = "".join(texts[part])
                codes = _codes(joined)
                _, first, counts = np.unique(_hashes(codes, ORDER), return_index=True, return_counts=True)
                sequences = [joined[i : i + ORDER] for i in first.tolist()]
                yield pd.DataFrame({"lang": lang, "sequence": sequences, "middle": _middle(codes)[first + 1], "n": counts})


def count_sequences(docs: DataFrame) -> DataFrame:
    """(lang, sequence, middle, n) over all documents (text, lang) of known language."""
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    found = map_batches(known, _count, "lang string, sequence string, middle long, n long")
    return found.groupBy("lang", "sequence", "middle").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """Log probabilities of sequences of one length and log back-off weights of contexts, per language."""

    keys: np.ndarray
    scores: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _look_up(levels: list[Level], codes: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Log probability of the characters at ``ends`` given the ``order`` - 1 before them."""
    if not order:
        return np.log(1e-5)
    level = levels[order - 1]
    wanted = np.zeros(len(ends), np.uint64)
    context = wanted
    for i in range(order):
        context = wanted
        wanted = wanted * _FACTOR + codes[ends - (order - 1 - i)] + np.uint64(1)
    at = np.minimum(np.searchsorted(level.keys, wanted), len(level.keys) - 1)
    out = level.scores[at]
    lost = np.flatnonzero(level.keys[at] != wanted)
    if len(lost):
        at = np.minimum(np.searchsorted(level.contexts, context[lost]), len(level.contexts) - 1)
        weight = np.where((level.contexts[at] == context[lost])[:, None], level.weights[at], 0.0)
        out[lost] = weight + _look_up(levels, codes, ends[lost], order - 1)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    parts: list[Broadcast]
    # The highest cross-entropy accepted per language; any, for a language not named.
    limits: dict[str, float] = field(default_factory=dict)

    def _sums(self, levels: list[Level], part: int, texts: list[str]) -> np.ndarray:
        """Log probabilities of the characters that a part scores, summed per text."""
        codes = _codes("".join(texts))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(sizes) - sizes
        scored = np.ones(len(codes), bool)
        for i in range(ORDER - 1):
            scored[begins + i] = False
        ends = np.flatnonzero(scored)
        if len(self.parts) == 1:
            scores = _look_up(levels, codes, ends, ORDER)
        else:
            own = np.flatnonzero(_middle(codes)[ends - 2] % len(self.parts) == part)
            scores = np.zeros((len(ends), len(self.languages)), np.float32)
            scores[own] = _look_up(levels, codes, ends[own], ORDER)
        counts = sizes - (ORDER - 1)
        return np.add.reduceat(scores, np.cumsum(counts) - counts, axis=0)

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character of prepared texts, none of them empty, in every language."""
        total = np.zeros((len(texts), len(self.languages)))
        for number, part in enumerate(self.parts):
            for piece in pieces(texts, CHUNK_CHARS * 4 // max(4, len(self.languages))):
                total[piece] += self._sums(part.value, number, texts[piece])
            if len(self.parts) > 1:
                # A broadcast keeps its value once read; without it, the next batch reads it again.
                vars(part).pop("_value", None)
        return -total / (np.fromiter(map(len, texts), float, len(texts)) - (ORDER - 1))[:, None]


def _row_hashes(chars: np.ndarray) -> np.ndarray:
    """The hash of each row of characters; 0 for rows without any."""
    out = np.zeros(len(chars), np.uint64)
    for column in chars.T:
        out = out * _FACTOR + column + np.uint64(1)
    return out


def _grid(rows: pd.DataFrame, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each different sequence in order of hash, and its count in every language."""
    chars = _codes("".join(rows["sequence"])).reshape(len(rows), -1)
    _, first, at = np.unique(_row_hashes(chars), return_index=True, return_inverse=True)
    counts = np.zeros((len(first), len(languages)))
    counts[at, pd.Index(languages).get_indexer(rows["lang"])] = rows["n"]
    return chars[first], counts


def _without_first(chars: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences one character shorter; they count the different characters seen before them, not their occurrences."""
    _, first, at = np.unique(_row_hashes(chars[:, 1:]), return_index=True, return_inverse=True)
    kinds = np.zeros((len(first), counts.shape[1]))
    np.add.at(kinds, at, counts > 0)
    return chars[first, 1:], kinds


def _level(chars: np.ndarray, counts: np.ndarray, discount: np.ndarray, lower: tuple[Level, np.ndarray] | None) -> tuple[Level, np.ndarray]:
    """One order of the model, and its probabilities, from sequences in order of hash and the order below."""
    contexts, number = np.unique(_row_hashes(chars[:, :-1]), return_inverse=True)
    totals, kinds = np.zeros((2, len(contexts), counts.shape[1]))
    np.add.at(totals, number, counts)
    np.add.at(kinds, number, counts > 0)
    weight = np.where(totals > 0, discount * kinds / np.maximum(totals, 1), 1.0)
    below = lower[1][np.searchsorted(lower[0].keys, _row_hashes(chars[:, 1:]))] if lower else 1.0 / len(chars)
    chance = np.maximum(counts - discount, 0) / np.maximum(totals, 1)[number] + weight[number] * below
    return Level(_row_hashes(chars), np.log(chance + 1e-12).astype(np.float32), contexts, np.log(weight + 1e-12).astype(np.float32)), chance


def build_model(counts: DataFrame, cells: int = PART_CELLS) -> LanguageModel | None:
    """The model from all sequence counts; None if no text of known language exists."""
    by_order = [counts.select("lang", "sequence", "n")]
    while len(by_order) < ORDER:
        by_order.append(by_order[-1].groupBy("lang", F.expr("substring(sequence, 2)").alias("sequence")).agg(F.count("*").alias("n")))
    by_order.reverse()
    rare = None
    for order, grams in enumerate(by_order):
        found = grams.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).withColumn("order", F.lit(order))
        rare = found if rare is None else rare.unionByName(found)
    rare = rare.toPandas()
    if rare.empty:
        return None
    languages = sorted(rare["lang"].unique())
    rare["discount"] = (rare["once"] / (rare["once"] + 2 * rare["twice"]).clip(lower=1)).where(rare["once"] > 0, 0.5)
    discounts = rare.pivot(index="order", columns="lang", values="discount")[languages].to_numpy()
    # Single characters and pairs are few and belong to every part.
    single = _level(*_grid(by_order[0].toPandas(), languages), discounts[0], None)
    pair = _level(*_grid(by_order[1].toPandas(), languages), discounts[1], single)
    parts = -(-counts.select("sequence").distinct().count() * len(languages) // cells)
    shared = []
    for part in range(parts):
        rows = counts.where(F.col("middle") % parts == part).select("lang", "sequence", "n").toPandas()
        levels, lower = [single[0], pair[0]], pair
        if len(rows):
            longest = _grid(rows, languages)
            for grams, discount in zip((_without_first(*longest), longest), discounts[2:]):
                lower = _level(*grams, discount, lower)
                levels.append(lower[0])
        else:
            nothing, scores = np.zeros(1, np.uint64), np.zeros((1, len(languages)), np.float32)
            none = Level(nothing, scores, nothing, scores)
            levels += [none, none]
        shared.append(counts.sparkSession.sparkContext.broadcast(levels))
    return LanguageModel(languages, shared)


def _scored(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, known, lang_pred, score, entropy) of every whole text of ``docs`` (doc_id, text, known)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [letters_only(t) if model else "" for t in batch["text"]]
            out = pd.DataFrame({"doc_id": batch["doc_id"], "known": batch["known"], "lang_pred": UNKNOWN, "score": 0.0, "entropy": np.nan})
            out = out.reset_index(drop=True)
            rows = [i for i, t in enumerate(texts) if t]
            known = [texts[i] for i in rows]
            if known:
                entropy = model.entropies(known)
                best = entropy.argmin(1)
                least = entropy.min(1)
                sizes = np.minimum(np.fromiter(map(len, known), float, len(known)), 50)
                share = 1 / np.exp(-(entropy - least[:, None]) * sizes[:, None]).sum(1)
                out.loc[rows, "lang_pred"] = np.array(model.languages, object)[best]
                out.loc[rows, "score"] = share
                out.loc[rows, "entropy"] = least
            yield out

    return map_batches(docs.select("doc_id", "text", "known"), run, "doc_id long, known boolean, lang_pred string, score double, entropy double")


def _limits(scored: DataFrame) -> dict[str, float]:
    """The highest cross-entropy accepted per language, from all scored texts of known language."""
    fit = scored.where("known and entropy is not null").groupBy("lang_pred").agg(F.avg("entropy"), F.stddev_pop("entropy"))
    return {lang: mean + 4 * spread + 0.1 for lang, mean, spread in fit.collect()}


def _judged(scored: DataFrame, limits: dict[str, float]) -> DataFrame:
    limit = F.lit(float("inf"))
    if limits:
        limit = F.coalesce(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("lang_pred")], limit)
    accepted = F.coalesce(F.col("entropy") <= limit, F.lit(False))
    return scored.select("doc_id", "lang_pred", "score", "entropy", accepted.alias("accepted"))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, entropy, accepted) of every whole text.

    The score is the share of the best language among all, from their
    cross-entropies.  ``accepted`` is false where even the best language fits
    worse than known texts of it do.  Null texts and texts without letters are
    ``und`` with score 0, and so is everything without a model.
    """
    return _judged(_scored(docs.withColumn("known", F.lit(False)), model), model.limits if model else {})


def _counted(docs: DataFrame) -> LanguageModel | None:
    return build_model(stored(count_sequences(docs), "sequences"))


def train(docs: DataFrame) -> LanguageModel | None:
    """Count all documents (doc_id, text, lang), build the model, and learn how well known texts fit."""
    model = _counted(docs)
    if model:
        model.limits = _limits(_scored(docs.withColumn("known", F.col("lang").isNotNull()), model))
    return model


def identify_all(docs: DataFrame, learn: Column) -> DataFrame:
    """As ``identify`` by a model trained on the rows of ``docs`` (doc_id, text, lang) where ``learn`` holds.

    Each text is scored once, for its own row and for how well known texts fit.
    """
    known = F.coalesce(learn & F.col("lang").isNotNull(), F.lit(False))
    scored = stored(_scored(docs.withColumn("known", known), _counted(docs.where(known))), "scored")
    return _judged(scored, _limits(scored))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; one quarter of the known languages is held out."""
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_all(table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "accepted")
