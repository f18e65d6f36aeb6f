"""Benchmark decontamination by templates.

A question stays the same question when its numbers, names or units are
replaced.  Texts are therefore reduced to templates, in which those are typed
placeholders, and windows of template words are looked up in the windows of the
benchmark.  So are windows of the plain words, because names are told by their
capitals, which copies may have lost or gained.  Where enough windows of one
item line up, the filled-in values are compared: each value of the item must
stand for one value of the document throughout, unless the windows without any
changed value are enough by themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.common import map_batches, table

WINDOW_WORDS = 8
# An item is found where this share of its windows lines up, or this many windows in one place.
SHARE, PASSAGE_WINDOWS = 0.5, 13
# Words that are no placeholders which a window needs to count.
FIXED_WORDS = 4
# A name, number or unit may take up to this many words more or fewer than the one it replaces.
DRIFT = 2
# Characters of benchmark text whose windows are held in memory at once; larger benchmarks take several passes.
BLOCK_CHARS = 20_000_000

# Scripts without spaces between words, such as Thai and Chinese: each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_TOKEN = re.compile(rf"\d+(?:[.,:/]\d+)*|[{_UNSPACED}]|[^\W\d_{_UNSPACED}]+|[.!?。！？\n]")
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "mg g kg t lb lbs oz gram grams kilogram kilograms ton tons tonne tonnes pound pounds ounce ounces "
    "ml cl l liter liters litre litres gallon gallons cup cups "
    "ms s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars cent cents euro euros usd eur gbp "
    "mph kmh hz khz mhz ghz w kw mw kwh v a j kj cal kcal pa bar degree degrees celsius fahrenheit".split()
)
NUMBER, NAME, UNIT = (np.uint64(n) for n in (11, 13, 17))
# The lowest three bits of a token's code: what it may stand for.
_PLAIN, _CAPITAL, _NUMBER, _UNIT, _MARK = range(5)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """Token to a hash of its lower-cased form, with its kind in the lowest bits."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        low = token.lower()
        if token in ".!?。！？\n":
            kind = _MARK
        elif token[0].isdigit():
            kind = _NUMBER
        elif low in UNITS:
            kind = _UNIT
        else:
            kind = _CAPITAL if token[0].isupper() and token[1:].islower() else _PLAIN
        self[token] = code = xxhash.xxh64_intdigest(low.encode()) & ~7 | kind
        return code


@dataclass
class Template:
    """Words of a text, as they stand (values) and with placeholders (words)."""

    values: np.ndarray
    words: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        return self.words <= UNIT

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every window of ``size`` words: with placeholders, and of the plain words."""
        return _hashes(self.words, size), _hashes(self.values, size)

    def telling(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether each window has enough fixed words: with placeholders, and in plain words, where names are fixed."""
        return tuple(size - _sums(slots, size) >= FIXED_WORDS for slots in (self.slots, self.slots & (self.words != NAME)))


def _hashes(words: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size if n else 0):
        out *= _FACTOR
        out += words[i : i + n]
    return out


def _sums(marked: np.ndarray, size: int) -> np.ndarray:
    """How many words are marked in every window."""
    total = np.concatenate(([0], np.cumsum(marked)))
    return total[size:] - total[:-size]


def template(text: str | None, codes: _Codes) -> Template:
    """Numbers, units after a number, and capitalised words within a sentence become placeholders."""
    tokens = _TOKEN.findall(text or "")
    found = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    kinds = (found & np.uint64(7)).astype(np.int8)
    before = np.concatenate(([_MARK], kinds[:-1])) if len(kinds) else kinds
    words = found & ~np.uint64(7)
    values = words.copy()
    words[kinds == _NUMBER] = NUMBER
    words[(kinds == _UNIT) & (before == _NUMBER)] = UNIT
    words[(kinds == _CAPITAL) & (before != _MARK)] = NAME
    kept = kinds != _MARK
    return Template(values[kept], words[kept])


@dataclass
class Index:
    """Windows of one block of a benchmark, sorted by hash, by window size."""

    # Item, its template, and which of its windows count with placeholders and in plain words.
    items: list[tuple[int, Template, np.ndarray, np.ndarray]]
    sizes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[int, str | None]]) -> Index:
        codes, items, found = _Codes(), [], defaultdict(list)
        for item_id, text in rows:
            shape = template(text, codes)
            size = min(WINDOW_WORDS, len(shape.words))
            if size < FIXED_WORDS:
                continue
            (typed, plain), (by_type, by_word) = shape.windows(size), shape.telling(size)
            # An item of little more than numbers and names is found where all its words are the same.
            by_word |= not by_word.any()
            if len(by_word):
                for hashes, at in ((typed, np.flatnonzero(by_type)), (plain, np.flatnonzero(by_word & ~(by_type & (typed == plain))))):
                    found[size].append((hashes[at], np.full(len(at), len(items)), at))
                items.append((item_id, shape, by_type, by_word))
        sizes = {}
        for size, parts in found.items():
            hashes, owners, places = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            sizes[size] = hashes[order], owners[order], places[order]
        return cls(items, sizes)

    def search(self, text: str | None, codes: _Codes) -> list[tuple[int, float, int]]:
        """(item_id, share of its windows found, changed values) of each item that the text contains."""
        shape = template(text, codes)
        lined_up: dict[tuple[int, int], set[int]] = defaultdict(set)
        for size, (hashes, owners, places) in self.sizes.items():
            typed, plain = shape.windows(size)
            other = np.flatnonzero(typed != plain)
            wanted, begins = np.concatenate((typed, plain[other])), np.concatenate((np.arange(len(typed)), other))
            first = np.searchsorted(hashes, wanted)
            hits = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == wanted)
            last = np.searchsorted(hashes, wanted[hits], "right")
            for at, low, high in zip(begins[hits].tolist(), first[hits].tolist(), last.tolist()):
                for owner, place in zip(owners[low:high].tolist(), places[low:high].tolist()):
                    lined_up[owner, at - place].add(place)
        best: dict[int, tuple[float, int]] = {}
        for owner, places in _neighbouring(lined_up):
            item_id, item, *counting = self.items[owner]
            every = np.array(sorted(set().union(*places.values())))
            share = _share(every, counting)
            if share < SHARE and len(every) < PASSAGE_WINDOWS:
                continue
            changed, consistent, same = compare_values(item, shape, places)
            if consistent or _share(same, counting) >= SHARE or len(same) >= PASSAGE_WINDOWS:
                best[item_id] = max(best.get(item_id, (0.0, 0)), (share, changed))
        return [(item_id, *found) for item_id, found in best.items()]


def _neighbouring(lined_up: dict[tuple[int, int], set[int]]) -> Iterator[tuple[int, dict[int, set[int]]]]:
    """Windows found of each item by shift, those together whose shifts differ little: a longer name moves all behind it."""
    group: dict[int, set[int]] = {}
    last = None
    for owner, shift in sorted(lined_up):
        if group and (owner != last[0] or shift - last[1] > DRIFT):
            yield last[0], group
            group = {}
        group[shift] = lined_up[owner, shift]
        last = owner, shift
    if group:
        yield last[0], group


def _share(at: np.ndarray, counting: list[np.ndarray]) -> float:
    """The share of an item's windows that ``at`` makes up: of those with placeholders or of those in plain words."""
    return max(float(counts[at].sum() / max(1, counts.sum())) for counts in counting)


def compare_values(item: Template, text: Template, found: dict[int, set[int]]) -> tuple[int, bool, np.ndarray]:
    """How many different values were replaced in the windows ``found``, by shift, whether each became one value throughout, and the unchanged windows.

    Different values may become the same one: numbers often coincide.
    """
    pairs, unchanged = set(), set()
    for shift, places in found.items():
        at = np.array(sorted(places))
        words = at[:, None] + np.arange(min(WINDOW_WORDS, len(item.words)))
        old, new, slots = item.values[words], text.values[words + shift], item.slots[words]
        pairs |= set(zip(old[slots].tolist(), new[slots].tolist()))
        unchanged |= set(at[(old == new).all(1)].tolist())
    replaced = {before for before, after in pairs if before != after}
    return len(replaced), len(pairs) == len({before for before, _ in pairs}), np.array(sorted(unchanged), np.int64)


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, changed) for every document that contains an item of ``benchmark`` (item_id, text).

    ``changed`` counts replaced numbers, names and units; 0 means a plain copy.
    Clean documents have no row.  Items of fewer than four words say too little to
    be found; those with fewer than four besides numbers, names and units are
    found only word for word.  Null and empty texts contain nothing.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    schema = "doc_id long, item_id long, share double, changed long"
    out = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        shared = docs.sparkSession.sparkContext.broadcast(Index.of([tuple(r) for r in part.collect()]))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            codes = _Codes()
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"]) for hit in shared.value.search(text, codes)]
                hits = pd.DataFrame(rows, columns=["doc_id", "item_id", "share", "changed"], dtype=object)
                yield hits.astype({"doc_id": "Int64", "item_id": "Int64", "share": float, "changed": int})

        found = map_batches(docs.select("doc_id", "text"), run, schema)
        out = found if out is None else out.unionByName(found)
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, in the same or in changed words."""
    return find_contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
