"""Periodic runs: stretches of words that repeat themselves at once, such as looping machine output.

A run is a stretch of consecutive words whose words ``period`` apart are equal,
at least two periods long, that no neighbouring word extends.  Runs are found
while a text grows: blocks of 1, 2, 4, ... words become catchers once complete,
and every appended word compares the windows that end with it to the catchers a
possible period back.  A catch is a repetition in the making.  It is followed to the
left at once and to the right as words arrive, and is a run when it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import plantline
from plantline.session import ship_package

# Shortest run, in words.
LEAST = 12
# Words appended at once; only the memory used depends on it.
PIECE = 1 << 18
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@lru_cache(maxsize=64)
def caught_periods(size: int, least: int) -> list[tuple[int, int]]:
    """Ranges (first, last) of the periods that catchers of ``size`` words look for.

    A run of period q repeats at least r = max(least - q, q) words; these hold a whole
    block if 2 * size - 1 <= r.  Each period belongs to the largest such size.
    """

    def own(period: int) -> bool:
        return 2 * size - 1 <= max(least - period, period) < 4 * size - 1

    short = [q for q in range(1, min(least, 4 * size - 1)) if own(q)]
    ranges = [[q for _, q in part] for _, part in groupby(enumerate(short), lambda x: x[1] - x[0])]
    found = [(part[0], part[-1]) for part in ranges]
    first, last = max(2 * size - 1, least), 4 * size - 2
    return found + [(first, last)] * (first <= last)


class RunCatcher:
    """Runs of a text given piece by piece, as one number for each word."""

    def __init__(self, least: int = LEAST):
        self.least = max(least, 2)
        self.words = np.zeros(0, np.uint64)
        # For each block size: hashes of the complete blocks, and of the latest windows at any place.
        self.catchers: list[np.ndarray] = []
        self.latest: list[np.ndarray] = []
        # Repetitions [start, end, period]; the last ones may still grow.
        self.growing: list[list[int]] = []
        self.closed: list[list[int]] = []

    def append(self, words: np.ndarray) -> None:
        old = len(self.words)
        self.words = np.concatenate((self.words, words)) if old else words
        self._follow(self.growing)
        windows, level, size = words, 0, 1
        while len(windows):
            if level == len(self.catchers):
                self.catchers.append(np.zeros(0, np.uint64))
                self.latest.append(np.zeros(0, np.uint64))
            first = max(0, old - size + 1)
            self.catchers[level] = np.concatenate((self.catchers[level], windows[-first % size :: size]))
            windows = np.concatenate((self.latest[level], windows))
            for periods in caught_periods(size, self.least):
                self._catch(level, size, windows, first, *periods)
            self.latest[level] = windows[-size:]
            windows = (windows[:-size] * _A) ^ (windows[size:] + _B)
            windows = (windows ^ (windows >> np.uint64(31))) * _B
            windows ^= windows >> np.uint64(29)
            level, size = level + 1, 2 * size

    def _catch(self, level: int, size: int, windows: np.ndarray, first: int, low: int, high: int) -> None:
        """Compare the windows starting at ``first`` or later to the catchers ``low`` to ``high`` words before them."""
        end = len(self.words) - size + 1
        a, b = max(0, -((high - first) // size)), (end - 1 - low) // size + 1
        if a >= b:
            return
        # One row for each catcher: the windows it may meet, as far as they are there.
        begin, known = a * size + low, end - len(windows)
        row = np.zeros((b - 1) * size + high + 1 - begin, np.uint64)
        here = windows[max(0, begin - known) :]
        row[max(0, known - begin) :][: len(here)] = here[: len(row) - max(0, known - begin)]
        catchers = self.catchers[level]
        met = as_strided(row, (b - a, high - low + 1), (8 * size, 8)) == catchers[a:b, None]
        block, shift = np.divmod(np.flatnonzero(met), high - low + 1)
        block += a
        at = block * size + low + shift
        new = (at >= first) & (at < end)
        block, at = block[new], at[new]
        # A repetition that the block before has caught is known already.
        new = (block == 0) | (windows[np.maximum(at - size - known, 0)] != catchers[block - 1])
        start, at = block[new] * size, at[new]
        if len(start):
            new = ~self._inside(start, at + size, at - start)
            caught = [self._leftwards(i, j, size) for i, j in zip(start[new].tolist(), at[new].tolist())]
            self.growing += self._follow(caught)

    def _inside(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether a known run with a period that divides ``period`` covers all from ``start`` to ``end``."""
        runs = np.array([r for r in self.growing + self.closed if self._long(r)], np.int64).reshape(-1, 3)
        if not len(runs):
            return np.zeros(len(start), bool)
        runs = runs[np.lexsort((-runs[:, 2], runs[:, 1], runs[:, 0]))]
        reach = np.maximum.accumulate(runs[:, 1])
        # The run reaching furthest among those that start early enough; of equal ones that with the smallest period.
        widest = np.maximum.accumulate(np.where(runs[:, 1] == reach, np.arange(len(runs)), 0))
        before = np.searchsorted(runs[:, 0], start, "right") - 1
        run = runs[widest[np.maximum(before, 0)]]
        return (before >= 0) & (run[:, 1] >= end) & (period % run[:, 2] == 0)

    def _leftwards(self, start: int, at: int, size: int) -> list[int]:
        """The repetition caught at ``start`` and ``at``, with the equal words before it (fewer than ``size``)."""
        most = min(size - 1, start)
        differs = np.flatnonzero(self.words[start - most : start] != self.words[at - most : at])
        return [start - (most - 1 - int(differs[-1]) if len(differs) else most), at, at - start]

    def _follow(self, repetitions: list[list[int]]) -> list[list[int]]:
        """Follow repetitions over the words that have arrived; those that go on are returned, others closed."""
        growing, total = [], len(self.words)
        for repetition in repetitions:
            _, end, period = repetition
            step = 64
            while end < total:
                differs = self.words[end : end + step] != self.words[end - period : min(end + step, total) - period]
                stop = int(differs.argmax())
                if differs[stop]:
                    end += stop
                    break
                end, step = end + len(differs), 4 * step
            else:
                growing.append(repetition)
            repetition[1] = end
            if end < total and self._long(repetition):
                self.closed.append(repetition)
        if repetitions is self.growing:
            self.growing = growing
        return growing

    def _long(self, repetition: list[int]) -> bool:
        start, end, period = repetition
        return end - start >= max(self.least, 2 * period)

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs in the text so far, by start, then period."""
        smallest: dict[tuple[int, int], int] = {}
        for start, end, period in filter(self._long, self.closed + self.growing):
            smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted(((start, end - start, period) for (start, end), period in smallest.items()), key=lambda r: (r[0], r[2]))


def text_runs(words: list[bytes], least: int = LEAST) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs among ``words``."""
    if len(words) < least:
        return []
    catcher = RunCatcher(least)
    numbers = pd.util.hash_array(np.array(words, object), categorize=False)
    for i in range(0, len(numbers), PIECE):
        catcher.append(numbers[i : i + PIECE])
    return catcher.runs()


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that follow the first period of a run."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def _find(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                # Splits at exactly the ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
                words = (text.as_py() or "").encode().split()
                found = text_runs(words, least)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(collapsed(words, found).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t) for t in runs], pa.int64()), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                ["doc_id", "n_runs", "runs", "collapsed"],
            )

    return run


def find_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Periodic runs of at least ``least`` words in every document, and its text with each run cut to one period.

    Returns (doc_id, n_runs, runs, collapsed), one row per document, repeated rows
    included.  ``runs`` are (start, length, period) in words, by start, then
    period.  Texts that are null, empty or shorter than ``least`` words have none.
    In ``collapsed`` words stand one space apart.
    """
    ship_package(docs.sparkSession, plantline)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_find(least), f"doc_id long, n_runs long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per document of ``find_runs``: its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period;
    documents without runs have nulls there.
    """

    def order(run: Column) -> Column:
        return F.struct((-run["length"]).alias("less"), run["start"].alias("start"), run["period"].alias("period"))

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    longest = F.array_min(F.transform("runs", order))
    return found.withColumn("longest", longest).select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("1000 * -longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
