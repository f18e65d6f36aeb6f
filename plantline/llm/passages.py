"""Removal of repeated passages by words: windows that an earlier document holds already.

A word goes if a window of 50 consecutive words that covers it also starts in a
document with a smaller doc_id.

1. *Cut.*  Every window is named after the smallest hash among its 8-word pieces.
   Equal windows have equal names and neighbours mostly share one, so a text falls
   into passages of about 70 words.  Only names found in several documents go on.
2. *Index.*  Passages are dealt to shards by name.  Each shard builds an FM-index over
   the distinct ones: their Burrows-Wheeler transform in a wavelet matrix of packed bits.
3. *Search.*  The passages stream through their shard backwards, word by word.  The
   length matched so far, cut at 50, tells which windows occur, and the interval
   of the index that they reach tells the earliest document with each.
4. *Remove.*  Every document learns the earliest holders of its passages and drops
   the windows of earlier documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import plantline
from plantline.llm.common import map_batches, stored, table
from plantline.session import ship_package

LENGTH, PIECE = 50, 8
# Windows in one passage at most: text that repeats one word would otherwise be a single passage.
WINDOWS = 64
# Words that one shard indexes; passages of a name with more are dealt again, window by window.
SHARD_WORDS = 1_000_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LAST = np.iinfo(np.int64).max
PASSAGES = "id long, key long, start long, size long, name long, content long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """One number for each word; ``split`` parts bytes at exactly the ASCII white space."""
    words = (text or "").encode().split()
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from every place on, put together from those of 1, 2, 4, ... words."""
    out, done, span = None, 0, 1
    while True:
        if size & span:
            out = words if out is None else _mix(out[: len(words) - done] * _A + words[done:])
            done += span
        if 2 * span > size:
            return out[: len(out) if done == span else len(words)]
        words, span = _mix(words[:-span] * _A + words[span:]), 2 * span


def cut_passages(words: np.ndarray, length: int, piece: int) -> tuple[np.ndarray, ...]:
    """(start, size, name, content) of the passages of a text; together they hold all its windows."""
    if len(words) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    least, width, span = _window_hashes(words, piece), length - piece + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    new = np.concatenate(([True], least[1:] != least[:-1]))
    place = np.arange(len(least))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % WINDOWS == 0
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(least))) + length - 1
    # A hash of any range of words, whatever stands around it, from sums of place-weighted hashes.
    weight, back = np.full((2, len(words)), _A)
    back[:] = np.uint64(pow(int(_A), -1, 1 << 64))
    weight[0] = back[0] = 1
    weight, back = np.multiply.accumulate(weight), np.multiply.accumulate(back)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_mix(words) * weight)))
    return start, size, least[start], _mix((sums[start + size] - sums[start]) * back[start] + size.astype(np.uint64))


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, in one packed bit for each bit of each symbol."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for bit in reversed(range(max(1, int(kinds - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.first = self._down(np.arange(kinds), np.zeros(kinds, np.int64))

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._down(symbols, places) - self.first[symbols]


class PassageIndex:
    """FM-index over passages, each with the document it comes from."""

    def __init__(self, passages: list[np.ndarray], docs: np.ndarray, length: int = LENGTH):
        self.length = length
        sizes = np.array([len(p) for p in passages])
        self.words, symbols = np.unique(np.concatenate(passages), return_inverse=True)
        # Each passage ends in a mark of its own, smaller than any word.
        ends = np.cumsum(sizes + 1) - 1
        text = np.zeros(ends[-1] + 1, np.int64)
        is_word = np.ones(len(text), bool)
        is_word[ends] = False
        text[is_word] = symbols + 1
        rank = np.where(is_word, text + len(ends), 0)
        rank[ends] = np.arange(len(ends))
        order, shorter, same = self._sorted(rank)
        self.size = len(text)
        self.bwt = WaveletMatrix(text[order - 1], len(self.words) + 1)
        self.smaller = np.cumsum(np.bincount(text, minlength=len(self.words) + 1)) - np.bincount(text, minlength=len(self.words) + 1)
        # Intervals of suffixes that agree in length - 1 words, and in length words with their earliest document.
        self.shorter, self.shorter_group = np.append(np.flatnonzero(shorter), self.size), np.cumsum(shorter) - 1
        self.group = np.cumsum(same) - 1
        self.earliest = np.minimum.reduceat(np.repeat(docs, sizes + 1)[order], np.flatnonzero(same))

    def _sorted(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffix array by doubling, and where suffixes start to differ in ``length`` - 1 and ``length`` words."""
        span, named, wanted = 1, {}, {self.length - 1, self.length}
        while True:
            for size in [n for n in wanted if span <= n < 2 * span]:
                named[size] = self._pairs(rank, size - span)
            pairs = self._pairs(rank, span)
            order = np.argsort(pairs)
            new = np.concatenate(([True], pairs[order[1:]] != pairs[order[:-1]]))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(new) - 1
            span *= 2
            if span > self.length and new.all():
                break
        differ = [np.concatenate(([True], named[n][order[1:]] != named[n][order[:-1]])) for n in (self.length - 1, self.length)]
        return order, *differ

    @staticmethod
    def _pairs(rank: np.ndarray, shift: int) -> np.ndarray:
        """A number for the words at each place and those ``shift`` further on; the text's end counts as nothing."""
        later = np.zeros(len(rank), np.int64)
        later[: max(0, len(rank) - shift)] = rank[shift:] + 1
        return rank * (len(rank) + int(rank.max()) + 2) + later

    def earliest_documents(self, passages: list[np.ndarray]) -> list[np.ndarray]:
        """For each window of each passage, the earliest document that holds it (a very large number: none)."""
        sizes = np.array([len(p) for p in passages])
        offsets = np.cumsum(sizes) - sizes
        words = np.concatenate(passages)
        symbols = np.searchsorted(self.words, words)
        known = self.words[np.minimum(symbols, len(self.words) - 1)] == words
        symbols = np.where(known, symbols + 1, 0)
        found = np.full(len(words), _LAST)
        # Matched so far: the words from begin to end, which the suffixes low to high start with.
        end = offsets + sizes
        active = np.flatnonzero(sizes >= self.length)
        begin, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), self.size)
        while len(active):
            symbol = symbols[begin[active] - 1]
            places = self.bwt.count(np.tile(symbol, 2), np.concatenate((low[active], high[active]))) + np.tile(self.smaller[symbol], 2)
            low[active], high[active] = np.split(places, 2)
            begin[active] -= 1
            # No document goes on like this: no window ending here occurs, so the next one to the left is tried.
            lost = active[(low[active] >= high[active]) | (symbol == 0)]
            end[lost] -= 1
            begin[lost], low[lost], high[lost] = end[lost], 0, self.size
            # A whole window: note it, and forget its last word.
            full = active[end[active] - begin[active] == self.length]
            found[begin[full]] = self.earliest[self.group[low[full]]]
            group = self.shorter_group[low[full]]
            low[full], high[full] = self.shorter[group], self.shorter[group + 1]
            end[full] -= 1
            active = active[end[active] - offsets[active] >= self.length]
        return [found[i : i + max(0, n - self.length + 1)] for i, n in zip(offsets, sizes)]


def _cut(length: int, piece: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [cut_passages(word_hashes(text), length, piece) for text in batch["text"]]
            counts = [len(p[0]) for p in parts]
            start, size, name, content = (np.concatenate(x) for x in zip(*parts))
            keys = (np.repeat(batch[c].to_numpy(), counts) for c in ("id", "key"))
            yield pd.DataFrame(dict(zip(PASSAGES.replace(" long", "").split(", "), (*keys, start, size, name.view(np.int64), content.view(np.int64)))))

    return run


def _cut_windows(length: int) -> Callable:
    """Every window of the given passages as a passage of its own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, key, text, starts, sizes in batch.itertuples(index=False):
                hashes = _window_hashes(word_hashes(text), length).view(np.int64)
                at = np.concatenate([np.arange(i, i + n - length + 1) for i, n in zip(starts, sizes)])
                yield pd.DataFrame({"id": doc, "key": key, "start": at, "size": length, "name": hashes[at], "content": hashes[at]})

    return run


def _take_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, _, text, starts, sizes, names, contents in batch.itertuples(index=False):
            words = word_hashes(text)
            yield pd.DataFrame(
                {"id": doc, "name": names, "content": contents, "words": [words[i : i + n].tobytes() for i, n in zip(starts, sizes)]}
            )


def _search(length: int) -> Callable:
    """Index the passages of a shard, and give the earliest document of each stretch of windows in them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        passages = [np.frombuffer(w, np.uint64) for w in rows["words"]]
        found = PassageIndex(passages, rows["id"].to_numpy(), length).earliest_documents(passages)
        docs, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
        place = np.concatenate([np.arange(len(f)) for f in found])
        first = np.flatnonzero(np.concatenate(([True], (docs[1:] != docs[:-1]) | (owner[1:] != owner[:-1]))))
        last = np.append(first[1:], len(docs)) - 1
        named = rows.iloc[owner[first]]
        return pd.DataFrame(
            {"name": named["name"].to_numpy(), "content": named["content"].to_numpy(), "begin": place[first], "end": place[last] + length, "earliest": docs[first]}
        )

    return run


def _remove(keep_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(batch["text"], batch["begins"], batch["ends"]):
                words = (text.as_py() or "").encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                if begins.is_valid:
                    np.add.at(edges, begins.values.to_numpy(), 1)
                    np.add.at(edges, ends.values.to_numpy(), -1)
                    kept = b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])
                else:
                    kept = b" ".join(words)
                removed = int(np.count_nonzero(np.cumsum(edges)))
                rows.append((len(words), removed, hashlib.sha256(kept).hexdigest(), *([kept.decode()] if keep_text else [])))
            names = ["n_words", "n_removed", "kept_sha256", "kept"][: 3 + keep_text]
            columns = list(zip(*rows)) or [[]] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names])

    return run


def _with_passages(docs: DataFrame, passages: DataFrame, *columns: str) -> DataFrame:
    """Documents that hold some of ``passages``, with one list for each of ``columns``."""
    held = passages.groupBy("id", "key").agg(F.collect_list(F.struct(*columns)).alias("held"))
    return docs.join(held, ["id", "key"]).select("id", "key", "text", *(F.col(f"held.{c}").alias(c) for c in columns))


def _distinct(passages: DataFrame) -> DataFrame:
    """Each text of a passage once, with its earliest place (``at``) and the last document that holds it."""
    return passages.groupBy("name", "content").agg(F.min(F.struct("id", "key", "start", "size")).alias("at"), F.max("id").alias("last"))


def remove_passages(docs: DataFrame, length: int = LENGTH, keep_text: bool = False, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Remove what earlier documents hold already, for windows of ``length`` words (16 or more).

    Returns (doc_id, n_words, n_removed, kept_sha256), one row per document, and with
    ``keep_text`` the remaining words, one space apart, as ``kept``.  Texts are judged as
    they came in, so a passage stays in the first document that holds it.  Null texts
    have no words.  Documents without doc_id come after all others; they, and rows
    that share a doc_id, are not earlier than each other and keep what they share.
    """
    ship_package(docs.sparkSession, plantline)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    keyed = docs.select("id", "key", "text")
    passages = stored(map_batches(keyed, _cut(length, PIECE), PASSAGES), "passages")
    distinct = stored(_distinct(passages), "distinct-passages")
    words = F.sum("at.size").alias("words")
    common = stored(distinct.groupBy("name").agg(words).where(F.col("words") > shard_words).select("name"), "common-names")
    if not common.isEmpty():
        again = map_batches(_with_passages(keyed, passages.join(common, "name", "left_semi"), "start", "size"), _cut_windows(length), PASSAGES)
        passages = stored(passages.join(common, "name", "left_anti").unionByName(again), "passages")
        distinct = stored(_distinct(passages), "distinct-passages")
    several = distinct.groupBy("name").agg(F.min("at.id").alias("least"), F.max("last").alias("most")).where("least < most")
    shared = stored(distinct.join(several, "name", "left_semi").select("name", "content", "at.*"), "shared-passages")
    shards = int((shared.agg(F.sum("size")).first()[0] or 0) // shard_words) + 1
    indexed = map_batches(_with_passages(keyed, shared, "start", "size", "name", "content"), _take_words, "id long, name long, content long, words binary")
    found = indexed.groupBy(F.pmod("name", F.lit(shards))).applyInPandas(_search(length), "name long, content long, begin long, end long, earliest long")
    copies = passages.join(stored(found, "earliest"), ["name", "content"]).where("earliest < id")
    spans = copies.groupBy("id", "key").agg(F.collect_list(F.struct((F.col("start") + F.col("begin")).alias("b"), (F.col("start") + F.col("end")).alias("e"))).alias("spans"))
    rows = docs.join(spans, ["id", "key"], "left").select("doc_id", "text", F.col("spans.b").alias("begins"), F.col("spans.e").alias("ends"))
    return rows.mapInArrow(_remove(keep_text), "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * keep_text)


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 50 words and more from all documents."""
    return remove_passages(table(spark, folder, "documents"))
