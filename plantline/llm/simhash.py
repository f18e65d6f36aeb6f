"""Near-duplicate detection by SimHash fingerprints and a self-join of binary tries.

A fingerprint has 64 bits.  Two that differ in at most three bits agree in at
least one of four blocks of 16 bits, and in the other 48 bits in at least one of
four blocks of 12.  Each fingerprint is therefore dealt to 16 tries by 28 bits,
and every link is found in a trie that both share.  In a trie, pairs of nodes
are followed down together: the differing bits add up, and a pair is dropped as
soon as they exceed the budget.

A trie that holds very many fingerprints, such as those of one text copied with
ever new changes, is not joined in one task: its fingerprints are dealt again to
four smaller tries each, by a quarter of the bits they do not share yet.  Some
quarter has no differing bit, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.common import map_batches, stored, table
from plantline.llm.components import connected_components

SHINGLE_WORDS, MOST_BITS, SEED = 3, 3, 42
# Node pairs followed at once; more are set aside, which bounds memory for dense tries.
FRONTIER = 1_000_000
# Fingerprints of a trie that one task joins; larger tries are dealt again.
TRIE_VALUES = 100_000


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, repeats included; zero without words."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - words_each + 1)
    begins = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(begins, ends[-n:].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):
        piece = hashes[start : start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; the 64 bits are held in a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, words_each) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "fingerprint": found})

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, fingerprint long")


def _deeper(tries: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Four tries for each one, given and returned as the bits that the values of a trie share."""
    out = []
    for shared in tries:
        rest = [bit for bit in range(64) if bit not in shared]
        out += [(*shared, *rest[a:b]) for a, b in pairwise(len(rest) * i // 4 for i in range(5))]
    return out


def _dealt(values: DataFrame, tries: list[tuple[int, ...]]) -> DataFrame:
    """(trie, shared, fingerprint, doc_id), sorted and whole per partition, for values (trie, fingerprint, doc_id).

    A value of trie n goes to the tries 4 n to 4 n + 3 of ``tries``.
    """
    masks = np.array([sum(1 << bit for bit in shared) for shared in tries], np.uint64).view(np.int64).tolist()
    number = F.explode(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.col("trie") * 4 + i))
    mask = F.element_at(F.lit(masks), F.col("trie") + 1).cast("long")
    rows = values.select(number.alias("trie"), "fingerprint", "doc_id")
    rows = rows.select("trie", mask.bitwiseAND(F.col("fingerprint")).alias("shared"), "fingerprint", "doc_id")
    return rows.repartition("trie", "shared").sortWithinPartitions("trie", "shared", "fingerprint")


def trie_links(values: np.ndarray, tries: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``most_bits``, for values sorted within runs of equal ``tries``.

    A trie node is a range of the sorted values that share their leading bits.
    """
    starts = np.flatnonzero(np.concatenate(([True], tries[1:] != tries[:-1])))
    ends = np.append(starts[1:], len(values))
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    waiting = [(0, np.stack([starts, ends, starts, ends, np.zeros(len(starts), np.int64)]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            waiting += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= most_bits)
        if near.any():
            yield a[near], b[near]
        pairs = pairs[:, ~single]
        if not pairs.shape[1] or depth == 64:
            continue
        # In a node the values whose next bit is 0 come first.
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)))
        a0, a1, b0, b1, bits = pairs
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        children = np.concatenate(
            [
                np.stack([a0, am, b0, bm, bits]),
                np.stack([am, a1, bm, b1, bits]),
                np.stack([a0, am, bm, b1, bits + 1]),
                np.stack([am, a1, b0, bm, bits + 1])[:, ~same],
            ],
            axis=1,
        )
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= most_bits)
        waiting.append((depth + 1, children[:, alive]))


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of linked positions; each set is named by its smallest position."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _join_tries(most_bits: int, most_values: int):
    """Join each whole trie of a sorted partition; return a spanning star per connected set, not all pairs.

    Rows are links (trie -1, a, b), or fingerprints of too large a trie (trie, a = doc_id, b = fingerprint).
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        values, docs = rows["fingerprint"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
        trie, shared = rows["trie"].to_numpy(), rows["shared"].to_numpy()
        order = np.lexsort((values, shared, trie))
        values, docs, trie, shared = values[order], docs[order], trie[order], shared[order]
        tries = np.cumsum(np.concatenate(([False], (trie[1:] != trie[:-1]) | (shared[1:] != shared[:-1])))[: len(rows)])
        roots = np.arange(len(rows))
        for a, b in trie_links(values, tries, most_bits):
            roots = _unite(roots, a, b)
        linked = np.flatnonzero(roots != np.arange(len(rows)))
        return pd.DataFrame({"trie": -1, "a": docs[linked], "b": docs[roots[linked]]})

    def again(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"trie": rows["trie"], "a": rows["doc_id"], "b": rows["fingerprint"]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last trie of a batch, which may go on in the next one.
        trie = shared = None
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            goes_on = (batch["trie"] == trie) & (batch["shared"] == shared)
            more, batch = batch[goes_on], batch[~goes_on]
            held.append(more)
            size += len(more)
            if size > most_values:
                yield from map(again, held)
                held = []
            if batch.empty:
                continue
            trie, shared = batch["trie"].iat[-1], batch["shared"].iat[-1]
            last = (batch["trie"] == trie) & (batch["shared"] == shared)
            yield join(pd.concat([*held, batch[~last]], ignore_index=True))
            held, size = [batch[last]], int(last.sum())
        if held:
            yield join(pd.concat(held, ignore_index=True))

    return run


def find_links(values: DataFrame, most_bits: int = MOST_BITS, most_values: int = TRIE_VALUES) -> DataFrame:
    """Links (a, b) that connect all ``values`` (doc_id, fingerprint; all different) within ``most_bits``."""
    tries = _deeper([()])
    waiting = values.select(F.explode(F.sequence(F.lit(0), F.lit(3))).alias("trie"), "fingerprint", "doc_id")
    found = []
    while True:
        tries = _deeper(tries)
        joined = stored(map_batches(_dealt(waiting, tries), _join_tries(most_bits, most_values), "trie int, a long, b long"), "links")
        found.append(joined.where("trie < 0").select("a", "b"))
        waiting = joined.where("trie >= 0").select("trie", F.col("b").alias("fingerprint"), F.col("a").alias("doc_id"))
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, found)


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``most_bits`` (0 to 3) differing bits.

    Returns (doc_id, fingerprint as 16 hex digits, component_id), one row per
    input row; component_id is the smallest doc_id of the group, and a document
    without partners is its own group.  Null and empty texts have the
    fingerprint zero and are linked like others.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("fingerprints are dealt to tries for at most 3 differing bits")
    found = stored(fingerprints(docs, words_each), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    links = find_links(distinct, most_bits)
    groups = distinct.join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, folder, "documents"))
