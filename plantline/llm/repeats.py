"""Removal of long repeated passages: byte strings that an earlier document holds already.

A byte goes if a string of 50 bytes covering it also starts in a document with a
smaller doc_id.  Where doc_ids are missing or repeated, rows are numbered in that
order first.  Sorting all suffixes of a corpus would move every byte fifty
times, so the work is cut down first, without losing a match:

1. *Runs.*  Every string of 50 bytes is named after the smallest hash among its
   16-byte pieces.  Equal strings have equal names, and neighbours mostly share
   one, so a text falls into runs of about 18 strings.  Per run only its name and a
   hash of its bytes are sent.  A run whose bytes an earlier document holds
   goes whole; a run whose name is found nowhere else stays.
2. *Suffixes.*  What is left (names shared by different runs, mostly where a copied
   passage begins or ends) is compared byte by byte: all suffixes of these runs are
   sorted, and the nearest suffixes of earlier documents, before and behind each
   one in that order, give its longest previous factor, cut at 50 bytes.
3. *Texts.*  The removed ranges meet their documents again.

Numbers travel as packed arrays, one row from each task to each place; a place is
a partition of the next step.  Places grow in number with the texts, not in size,
and a place compares its strings in slices, so that a task's memory stays bounded.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.common import map_batches, stored, table, with_unique_ids

LENGTH, PIECE = 50, 16
# Runs packed together before they are sent.
PACK = 1_500_000
# Bytes of text per place, and strings compared at once within one.
PLACE_BYTES, SLICE = 16_000_000, 1_000_000
_A, _B, _C = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_PRIME = 1_000_003
PACKED = "place int, kind int, docs binary, a binary, b binary, c binary"
# Kinds of rows; texts come last in a partition.
COPIED, COMPARE, RUNS, REMOVED, TEXT = range(5)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def _words(data: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    return as_strided(data[: len(data) // 8 * 8].view(order), (len(data) - 7,), (1,))


def text_runs(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, name, hash of the bytes) of the runs of strings starting at begin to end - 1."""
    if len(raw) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    words = _words(np.frombuffer(raw + bytes(8 - len(raw) % 8), np.uint8))[: len(raw) - 7]
    count = len(raw) - PIECE + 1
    least = _mix(words[:count] * _A + words[PIECE - 8 : PIECE - 8 + count] * _C)
    width, span = LENGTH - PIECE + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    begin = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    end = np.append(begin[1:], len(least))
    # A hash of any range of bytes, whatever stands around it, from sums of place-weighted word hashes.
    place = np.full(len(words), _A)
    place[0] = 1
    place = np.multiply.accumulate(place)
    back = np.full(len(words), np.uint64(pow(int(_A), -1, 1 << 64)))
    back[0] = 1
    back = np.multiply.accumulate(back)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_mix(words * _C + _A) * place)))
    content = (sums[end + LENGTH - 8] - sums[begin]) * back[begin]
    return begin, end, _mix(least[begin] * _A), _mix(content + (end - begin).astype(np.uint64))


def _place(docs: np.ndarray, places: int) -> np.ndarray:
    return docs % _PRIME % places


def _packed(kind: int, place: np.ndarray, docs: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """One row per place, holding its entries in order of doc_id."""
    order = np.lexsort((docs, place))
    place, docs, columns = place[order], docs[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else []
    rows = [
        (int(place[i]), kind, docs[i:j].tobytes(), *(c[i:j].tobytes() for c in columns), *[None] * (3 - len(columns)))
        for i, j in zip(cuts, [*cuts[1:], len(place)])
    ]
    return pd.DataFrame(rows, columns=["place", "kind", "docs", "a", "b", "c"])


def _send_runs(places: int) -> Callable:
    """Send one entry per run content to the place of its name; later copies in the same pack are settled at once."""

    def pack(found: list[tuple]) -> Iterator[pd.DataFrame]:
        docs, name, content = (np.concatenate(x) for x in zip(*found))
        if not len(docs):
            return
        order = np.lexsort((docs, content, name))
        docs, name, content = docs[order], name[order], content[order]
        first = np.concatenate(([True], (name[1:] != name[:-1]) | (content[1:] != content[:-1])))
        earliest = docs[np.flatnonzero(first)[np.cumsum(first) - 1]]
        later = docs > earliest
        yield _packed(COPIED, _place(docs[later], places), docs[later], content[later])
        docs, name, content = docs[first], name[first], content[first]
        yield _packed(RUNS, (name % np.uint64(places)).astype(np.int64), docs, (name // np.uint64(places)).astype(np.uint32), content)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for batch in batches:
            for doc, text in zip(batch["id"].tolist(), batch["text"]):
                _, _, name, content = text_runs((text or "").encode())
                found.append((np.full(len(name), doc), name, content))
                size += len(name)
                if size > PACK:
                    yield from pack(found)
                    found, size = [], 0
        if found:
            yield from pack(found)

    return run


def _column(rows: pd.DataFrame, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind)


def _whole_place(finish: Callable[[pd.DataFrame], Iterator[pd.DataFrame]], kind: int) -> Callable:
    """Hand all rows of ``kind`` of a partition, which is one place, to ``finish``, and pass other rows on."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            own = batch["kind"] == kind
            yield batch[~own]
            held.append(batch[own])
        if any(map(len, held)):
            yield from finish(pd.concat(held))

    return run


def _match_runs(places: int) -> Callable:
    """Decide the runs of one place: copied from an earlier document, to compare, or (no output) unique."""

    def finish(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        docs, name, content = _column(rows, "docs", np.int64), _column(rows, "a", np.uint32), _column(rows, "b", np.uint64)
        order = np.lexsort((docs, content, name))
        docs, name, content = docs[order], name[order], content[order]
        new_name = np.concatenate(([True], name[1:] != name[:-1]))
        first = new_name | np.concatenate(([True], content[1:] != content[:-1]))
        copied = docs > docs[np.flatnonzero(first)[np.cumsum(first) - 1]]
        yield _packed(COPIED, _place(docs[copied], places), docs[copied], content[copied])
        starts, group = np.flatnonzero(new_name), np.cumsum(new_name) - 1
        mixed = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
        compare = first & mixed[group] & (np.add.reduceat(first, starts, dtype=np.int64) > 1)[group]
        yield _packed(COMPARE, _place(docs[compare], places), docs[compare], content[compare])

    return _whole_place(finish, RUNS)


def _joined(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with overlapping and touching ones joined."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order]) if len(end) else end
    first = np.concatenate(([True], begin[1:] > end[:-1])) if len(begin) else np.zeros(0, bool)
    return begin[first], end[np.append(np.flatnonzero(first)[1:] - 1, len(end) - 1)] if len(end) else end


def _with_notes(use: Callable, ready: Callable) -> Callable:
    """Read the packed rows of a partition, which come first, then hand its texts one by one to ``use``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        notes, held, out, size = {}, [], [], 0
        for batch in batches:
            packed = batch["kind"] != TEXT
            held.append(batch[packed])
            if packed.all():
                continue
            if any(map(len, held)):
                notes, held = ready(pd.concat(held)), []
            texts = batch[~packed]
            for row in zip(texts["id"].tolist(), texts["text"], texts["doc_id"].tolist()):
                out.append(use(notes, *row))
                size += len(row[1] or "")
                if size >= PLACE_BYTES:
                    yield from use.finish(out)
                    out, size = [], 0
        if out:
            yield from use.finish(out)

    return run


def _by_doc(rows: pd.DataFrame, *names: str, kind=np.uint64) -> dict[int, tuple[np.ndarray, ...]]:
    docs, columns = _column(rows, "docs", np.int64), [_column(rows, n, kind) for n in names]
    order = np.argsort(docs, kind="stable")
    docs, columns = docs[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1]))) if len(docs) else []
    return {int(docs[i]): tuple(c[i:j] for c in columns) for i, j in zip(cuts, [*cuts[1:], len(docs)])}


class _Compare:
    """Turn copied runs into removed ranges, and send the bytes of the runs to compare to the place of their name."""

    def __init__(self, places: int):
        self.places = places

    @staticmethod
    def ready(rows: pd.DataFrame) -> dict[int, dict]:
        return {kind: _by_doc(rows[rows["kind"] == kind], "a") for kind in (COPIED, COMPARE)}

    def __call__(self, notes: dict, doc: int, text: str | None, doc_id: int | None):
        copied, compare = (notes.get(kind, {}).get(doc) for kind in (COPIED, COMPARE))
        if copied is None and compare is None:
            return None
        raw = (text or "").encode()
        begin, end, name, content = text_runs(raw)
        gone = np.isin(content, copied[0]) if copied else np.zeros(len(content), bool)
        check = np.isin(content, compare[0]) & ~gone if compare else ~np.ones(len(content), bool)
        parts = [raw[i : j + LENGTH - 1] for i, j in zip(begin[check].tolist(), end[check].tolist())]
        return doc, *_joined(begin[gone], end[gone] + LENGTH - 1), name[check], begin[check], parts

    def finish(self, found: list) -> Iterator[pd.DataFrame]:
        found = [x for x in found if x]
        if not found:
            return
        docs, begins, ends = (np.concatenate(x) for x in zip(*[(np.full(len(b), doc), b, e) for doc, b, e, *_ in found]))
        yield _packed(REMOVED, _place(docs, self.places), docs, begins, ends)
        rows = defaultdict(list)
        for doc, _, _, name, begin, parts in found:
            for where, start, part in zip((name % np.uint64(self.places)).tolist(), begin.tolist(), parts):
                rows[where].append((doc, start, len(part), part))
        packs = []
        for where, entries in rows.items():
            docs, begins, sizes, parts = zip(*entries)
            packs.append((where, COMPARE, *(np.array(x, np.int64).tobytes() for x in (docs, begins, sizes)), b"".join(parts)))
        yield pd.DataFrame(packs, columns=["place", "kind", "docs", "a", "b", "c"])


def previous_smaller(values: np.ndarray, shared: np.ndarray, enough: int) -> np.ndarray:
    """How much each entry shares with the nearest smaller one before it; 0 if that is less than ``enough``.

    ``shared`` tells how much each entry has in common with the one directly
    before it; entries further apart share the least of what lies between.
    Every entry looks one place back, and from a place that is not smaller it
    goes on to where that one looks, so that distances double.
    """
    look, common = np.arange(len(values)) - 1, shared.copy()
    common[:1] = 0
    searching = np.flatnonzero(common >= enough)
    while True:
        searching = searching[values[look[searching]] >= values[searching]]
        if not len(searching):
            return np.where(common >= enough, common, 0)
        passed = look[searching]
        look[searching], common[searching] = look[passed], np.minimum(common[searching], common[passed])
        searching = searching[common[searching] >= enough]


def _in_several(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The places of all names that occur in more than one document."""
    order = np.argsort(names)
    names, docs = names[order], docs[order]
    new = np.concatenate(([True], names[1:] != names[:-1]))[: len(names)]
    starts = np.flatnonzero(new)
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    return order[several[np.cumsum(new) - 1]]


def _keys(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The ``LENGTH`` bytes from each place ``at`` on, as numbers in the order of the bytes."""
    words = _words(np.concatenate((data, np.zeros(16 - len(data) % 8, np.uint8))), ">u8")
    return [words[at + shift].astype(np.uint64) for shift in (*range(0, LENGTH - 7, 8), LENGTH - 8)]


def _string_names(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the ``LENGTH`` bytes from each place ``at`` on."""
    name, *keys = _keys(data, at)
    for key in keys:
        name = _mix(name * _A + key)
    return name


def previous_factors(data: np.ndarray, at: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes starting ``at`` in ``data`` share with one of an earlier document: ``LENGTH``, or 0 for fewer.

    In the order of suffixes, the longest previous factor is shared with the
    nearest suffix of an earlier document before or behind.
    """
    keys = _keys(data, at)
    # Equal ones by document: then the searches below take few steps.
    order = np.lexsort((docs, *keys[::-1]))
    same = np.ones(len(order), bool)
    same[0] = False
    for key in keys:
        key = key[order]
        same[1:] &= key[1:] == key[:-1]
    shared, docs = np.where(same, LENGTH, 0), docs[order]
    before = previous_smaller(docs, shared, LENGTH)
    behind = previous_smaller(docs[::-1], np.append(0, shared[:0:-1]), LENGTH)[::-1]
    factors = np.zeros(len(at), np.int64)
    factors[order] = np.maximum(before, behind)
    return factors


def repeated_strings(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``data`` the strings start that an earlier document holds too, and the part each belongs to.

    Part i has ``counts[i]`` strings, from ``offsets[i]`` on.  Equal strings have
    equal hashes, so one slice of the hashes after another is compared.
    """
    owners = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    shifts = offsets - np.cumsum(counts) + counts
    total = len(owners)
    names = np.empty(total, np.uint64)
    for start in range(0, total, SLICE):
        strings = np.arange(start, min(start + SLICE, total))
        at = strings + shifts[owners[strings]]
        names[strings] = _string_names(data[at[0] : at[-1] + LENGTH], at - at[0])
    slices = -(-total // SLICE)
    found = [np.zeros(0, np.int64)]
    for number in range(slices):
        strings = np.flatnonzero(names % np.uint64(slices) == number)
        if len(strings):
            # Strings that only one document holds need no place in the order.
            strings = strings[_in_several(names[strings], docs[owners[strings]])]
        if len(strings):
            owner = owners[strings]
            found.append(strings[previous_factors(data, strings + shifts[owner], docs[owner]) == LENGTH])
    strings = np.sort(np.concatenate(found))
    return strings + shifts[owners[strings]], owners[strings]


def _sort_suffixes(places: int) -> Callable:
    def finish(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        docs, begins, sizes = (_column(rows, c, np.int64) for c in ("docs", "a", "b"))
        offsets = np.cumsum(sizes) - sizes
        at, owner = repeated_strings(_column(rows, "c", np.uint8), offsets, sizes - LENGTH + 1, docs)
        if not len(at):
            return
        new = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])))
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
        shift = (begins - offsets)[owner[first]]
        docs = docs[owner[first]]
        yield _packed(REMOVED, _place(docs, places), docs, at[first] + shift, at[last] + shift + LENGTH)

    return _whole_place(finish, COMPARE)


class _Remove:
    """Cut the removed ranges out of each text."""

    def __init__(self, keep_text: bool):
        self.keep_text = keep_text

    @staticmethod
    def ready(rows: pd.DataFrame) -> dict:
        return _by_doc(rows, "a", "b", kind=np.int64)

    def __call__(self, notes: dict, doc: int, text: str | None, doc_id: int | None):
        raw = (text or "").encode()
        begins, ends = _joined(*notes[doc]) if doc in notes else (np.zeros(0, np.int64),) * 2
        begins, ends = np.minimum(begins, len(raw)).tolist(), np.minimum(ends, len(raw)).tolist()
        kept = b"".join(raw[i:j] for i, j in zip([0, *ends], [*begins, len(raw)]))
        row = (doc_id, len(raw), len(raw) - len(kept), len(begins), hashlib.sha256(kept).hexdigest())
        return (*row, kept) if self.keep_text else row

    def finish(self, rows: list) -> Iterator[pd.DataFrame]:
        columns = dict(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), zip(*rows)))
        yield pd.DataFrame(columns | {"doc_id": pd.array(columns["doc_id"], "Int64")})


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Remove what earlier documents hold already, for strings of 50 bytes and more.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256), one row per
    document, and with ``keep_text`` the remaining bytes as ``kept``.  Texts are
    judged as they came in, so a passage is removed from all documents but the
    first.  Null texts count as empty; documents without doc_id come last, and
    rows that share a doc_id, or have none, follow each other as they are read.
    """
    rows, given = with_unique_ids(docs.select("doc_id", "text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PLACE_BYTES))
    place = F.pmod(F.pmod("doc_id", F.lit(_PRIME)), F.lit(places)).cast("int")
    texts = rows.select(place.alias("place"), F.lit(TEXT).alias("kind"), F.col("doc_id").alias("id"), "text", F.col(given).alias("doc_id"))

    def meet(packed: DataFrame, use, schema: str) -> DataFrame:
        dealt = texts.unionByName(packed, allowMissingColumns=True).repartitionById(places, "place").sortWithinPartitions("kind")
        return map_batches(dealt, _with_notes(use, use.ready), schema)

    def by_place(packed: DataFrame, use: Callable) -> DataFrame:
        return map_batches(packed.repartitionById(places, "place"), use, PACKED)

    runs = by_place(map_batches(texts.select("id", "text"), _send_runs(places), PACKED), _match_runs(places))
    suffixes = by_place(meet(stored(runs, "runs"), _Compare(places), PACKED), _sort_suffixes(places))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    return meet(stored(suffixes, "removed"), _Remove(keep_text), result)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents."""
    return remove_repeats(table(spark, folder, "documents"))
