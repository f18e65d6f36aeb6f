"""Periodic runs and repeated word passages against brute-force versions, on invented words."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from plantline.llm import passages, periodic
from tests.llm.test_corpus import by_id, documents, words


def brute_runs(text: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(text) // 2 + 1):
        i = 0
        while i < len(text) - period:
            j = i
            while j < len(text) - period and text[j] == text[j + period]:
                j += 1
            if j - i + period >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = j + (i == j)
    return sorted(((i, j - i, period) for (i, j), period in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random) -> list[bytes]:
    size, kinds = rng.choice([5, 12, 13, 30, 60, 200]), rng.choice([1, 2, 3, 5, 50])
    text = [b"w%d" % rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randrange(3)):
        start, end = sorted(rng.choices(range(size + 1), k=2))
        period = 1 + rng.randrange(max(1, (size - start) // 2 + 1))
        for i in range(start, end):
            text[i] = text[start + (i - start) % period]
    return text


def test_runs_match_brute_force_however_the_text_arrives(monkeypatch):
    rng = random.Random(1)
    fibonacci, longer = [b"a"], [b"a", b"b"]
    while len(longer) < 300:
        fibonacci, longer = longer, longer + fibonacci
    thue_morse = [b"ab"[bin(i).count("1") % 2 :][:1] for i in range(300)]
    for number, text in enumerate([longer, thue_morse, *(looping_words(rng) for _ in range(120))]):
        least = rng.choice([2, 7, 12, 12, 20])
        for piece in (1 << 18, 64, 1 if number % 10 == 0 else 50):
            monkeypatch.setattr(periodic, "PIECE", piece)
            assert periodic.text_runs(text, least) == brute_runs(text, least)


def test_a_very_long_loop_is_one_run():
    assert periodic.text_runs([b"the"] * 200_000) == [(0, 200_000, 1)]


def test_documents_with_runs(spark):
    rng = random.Random(2)
    loops = [b" ".join(looping_words(rng)).decode() for _ in range(30)]
    texts = [*loops, None, "", " \n", "a", "x y " * 9, "x\ty\x0bz\r" * 9 + "é", "no break space", loops[0]]
    found = periodic.find_runs(documents(spark, texts))
    got, lines = by_id(found), by_id(periodic.run_digests(found))
    assert len(got) == len(texts) and found.where("false").count() == 0
    for i, text in enumerate(texts):
        parts = (text or "").encode().split()
        want = brute_runs(parts, 12)
        assert [tuple(r) for r in got[i]["runs"]] == want and got[i]["n_runs"] == len(want)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(parts) if k not in gone)
        assert got[i]["collapsed"].encode() == kept
        best = min(((-length, start, period) for start, length, period in want), default=None)
        line = lines[i]
        assert line["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()
        assert line["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        values = (line["start"], line["length"], line["period"], line["exponent_milli"])
        assert values == ((best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4)


def test_missing_and_large_ids_stay_exact(spark):
    rows = spark.createDataFrame([(None, "a b"), (2**53 + 1, "a b"), (2**53 + 1, None)], "doc_id long, text string")
    for df in (periodic.find_runs(rows), passages.remove_passages(rows)):
        assert sorted((r["doc_id"] for r in df.collect()), key=str) == [2**53 + 1, 2**53 + 1, None]


def test_index_finds_the_earliest_document_of_every_window():
    rng = random.Random(3)
    for _ in range(100):
        length, kinds = rng.choice([2, 3, 8, 33]), rng.choice([1, 2, 8, 100])
        made = [np.array([rng.randrange(kinds) for _ in range(rng.choice([1, length, 3 * length]))], np.uint64) for _ in range(12)]
        indexed, docs = made[:8], np.array([rng.randrange(9) for _ in range(8)])
        earliest: dict[bytes, int] = {}
        for part, doc in zip(indexed, docs.tolist()):
            for i in range(len(part) - length + 1):
                key = part[i : i + length].tobytes()
                earliest[key] = min(doc, earliest.get(key, doc))
        # The last four were never indexed.
        for part, got in zip(made, passages.PassageIndex(indexed, docs, length).earliest_documents(made)):
            want = [earliest.get(part[i : i + length].tobytes(), passages._LAST) for i in range(len(part) - length + 1)]
            assert got.tolist() == want


@pytest.fixture(scope="module")
def repeating():
    """Invented texts that share long and short passages; one phrase stands in most of them, in other surroundings."""
    rng = random.Random(4)
    phrase, shared = words(rng, 12), [words(rng, n) for n in (49, 50, 51, 130, 400)]
    texts = [f"{words(rng, rng.randint(0, 90))} {phrase} {words(rng, rng.randint(0, 90))}" for _ in range(40)]
    texts += [f"{words(rng, rng.randint(0, 60))} {rng.choice(shared)}\n{words(rng, 20)}" for _ in range(40)]
    return [*texts, *texts[:8], *shared, None, "", "a", "the " * 49, "the " * 300, "the " * 700, words(rng, 20_000), "short text"]


@pytest.mark.parametrize("shard_words", [passages.SHARD_WORDS, 1500])
def test_removed_passages_match_brute_force(spark, repeating, shard_words):
    got = by_id(passages.remove_passages(documents(spark, repeating), keep_text=True, shard_words=shard_words))
    seen: dict[tuple, int] = {}
    assert len(got) == len(repeating)
    for i, text in enumerate(repeating):
        parts = (text or "").split()
        gone = set()
        for k in range(len(parts) - 49):
            if seen.setdefault(tuple(parts[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(parts) if k not in gone)
        row = got[i]
        assert (row["n_words"], row["n_removed"], row["kept"]) == (len(parts), len(gone), kept)
        assert row["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rng = random.Random(5)
    first, second, other = (words(rng, 80) for _ in range(3))
    rows = [(1, first), (1, first), (2, first), (2, other), (None, second), (None, f"{second} x"), (None, first)]
    out = passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string"), keep_text=True).collect()
    kept = sorted((str(r["doc_id"]), r["kept"]) for r in out)
    assert kept == sorted([("1", first), ("1", first), ("2", ""), ("2", other), ("None", second), ("None", f"{second} x"), ("None", "")])


def test_empty_tables(spark):
    empty = documents(spark, ["a"]).where("false")
    assert periodic.find_runs(empty).count() == 0 and passages.remove_passages(empty).count() == 0
