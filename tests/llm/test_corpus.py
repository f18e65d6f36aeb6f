"""Corpus operators against brute-force versions, on small invented rows and odd ones."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from itertools import product

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from plantline.llm import components, decontamination, exact_dedup, fixity, language, main_text, mixing, quality, repeats, simhash, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, digest string, place int"


def words(rng: random.Random, n: int, stems="ba de ki lo mu ra se ti vo zu") -> str:
    return " ".join("".join(rng.choices(stems.split(), k=rng.randint(1, 4))) for _ in range(n))


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with nulls in any column, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "xx", sources[i % len(sources)], None if t is None or i % 3 else len(t), 0.5, "d", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, shared passages, and empty, null, short and very long ones."""
    rng = random.Random(3)
    base = [words(rng, rng.randint(5, 200)) for _ in range(60)]
    shared = words(rng, 30)
    near = base[4].split()
    near[2] = "other"
    return [
        *base, base[0], base[0] + " \n", base[1].replace(" ", "\t"), " ".join(near), f"{base[5]} {shared}", f"{shared} {base[6]}",
        None, "", " \n", "a", "the " * 500, "the " * 700, words(rng, 20_000), "Ünï " * 40, " x y",
    ]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_dedup_keeps_the_longest_original(spark, texts):
    got = by_id(exact_dedup.deduplicate(documents(spark, texts), exact_dedup.new_index(spark)))
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(ids), i == keep)
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_dedup_remembers_earlier_loads(spark):
    index = exact_dedup.new_index(spark)
    exact_dedup.deduplicate(documents(spark, ["one", "two"]), index).collect()
    later = documents(spark, ["three", "t w o"]).withColumn("doc_id", F.col("doc_id") + 10)
    got = by_id(exact_dedup.deduplicate(later, index))
    assert got[10]["kept"] and not got[11]["kept"] and got[11]["keep_id"] == 1
    assert index.rows().count() == 3


def test_digest_index_outlives_its_catalog_entry(spark, tmp_path):
    path = f"{tmp_path}/it's an index"
    first = exact_dedup.DigestIndex(spark, "digests_kept", path, 3)
    exact_dedup.deduplicate(documents(spark, ["one", "two"]), first).collect()
    spark.sql("DROP TABLE digests_kept")
    again = exact_dedup.DigestIndex(spark, "digests_again", path, 8)
    later = documents(spark, ["three", "t w o"]).withColumn("doc_id", F.col("doc_id") + 10)
    got = by_id(exact_dedup.deduplicate(later, again))
    assert got[10]["kept"] and (got[11]["kept"], got[11]["keep_id"]) == (False, 1)
    assert again.buckets == 3 and again.rows().count() == 3
    # Nor does the index lose its order: it is joined without a shuffle of its own.
    groups = spark.createDataFrame([(b"x",)], "digest binary")
    assert again.absent(groups)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def brute_fingerprint(text: str | None) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not tokens:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42) for i in range(max(1, len(tokens) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, texts):
    got = by_id(simhash.near_duplicates(documents(spark, texts)))
    prints = [brute_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == root


def test_trie_links_find_every_pair_of_dense_values():
    rng = random.Random(5)
    values = np.array(sorted({0xABC << 40 | sum(1 << rng.randrange(12) for _ in range(3)) for _ in range(300)}), np.uint64)
    found = {frozenset(p) for a, b in simhash.trie_links(values, np.zeros(len(values), int), 3) for p in zip(a.tolist(), b.tolist())}
    want = {frozenset((i, j)) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 3}
    assert found == want


def test_large_tries_are_dealt_again_without_losing_links(spark):
    rng = random.Random(6)
    # Made-up fingerprints: all within a few bits of one value, so that most tries hold nearly all of them.
    values = sorted({0x5A5A << 30 ^ sum(1 << rng.randrange(64) for _ in range(3)) for _ in range(400)} | {0x5A5A << 30})
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 3:
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        links = simhash.find_links(spark.createDataFrame(signed, "doc_id long, fingerprint long"), most_values=20)
        found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    finally:
        spark.conf.set(size, before)
    assert [found.get(i, i) for i in range(len(values))] == [top(i) for i in range(len(values))]


def test_short_texts_have_no_repeats(spark):
    rows = repeats.remove_repeats(documents(spark, ["short", "tiny", None, "", "short"])).collect()
    assert sorted((r["n_bytes"], r["n_removed"], r["n_spans"]) for r in rows) == [(0, 0, 0), (0, 0, 0), (4, 0, 0), (5, 0, 0), (5, 0, 0)]


def test_repeats_match_brute_force(spark, texts):
    got = by_id(repeats.remove_repeats(documents(spark, texts), keep_text=True))
    seen: dict[bytes, int] = {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if seen.setdefault(raw[p : p + 50], i) < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        row = got[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert bytes(row["kept"]) == kept and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_previous_factors_match_their_definition():
    rng = np.random.default_rng(8)
    data = np.tile(rng.integers(0, 2, 60, np.uint8), 12)
    data[rng.integers(0, len(data), 9)] ^= 1
    at = np.flatnonzero(np.arange(len(data) - 49) % 60 < 11)
    docs = rng.integers(0, 5, 12)[at // 60]
    held = [bytes(data[i : i + 50]) for i in at]
    want = [50 * any(h == other and d > e for other, e in zip(held, docs)) for h, d in zip(held, docs)]
    assert repeats.previous_factors(data, at, docs).tolist() == want and 0 < sum(want) < 50 * len(want)
    # The nearest smaller one before each, whatever the order.
    values, shared = rng.integers(0, 9, 200), rng.integers(3, 40, 200)
    for i, got in enumerate(repeats.previous_smaller(values, shared, 5)):
        j = max((j for j in range(i) if values[j] < values[i]), default=None)
        least = 0 if j is None else min(shared[j + 1 : i + 1])
        assert got == (least if least >= 5 else 0)


def test_places_of_repeats_grow_in_number_with_the_texts(spark, texts, monkeypatch):
    docs = documents(spark, texts)
    want = repeats.remove_repeats(docs)
    monkeypatch.setattr(repeats, "PLACE_BYTES", 5_000)
    got = repeats.remove_repeats(docs)
    assert got.rdd.getNumPartitions() >= sum(len((t or "").encode()) for t in texts) / 5_000 > want.rdd.getNumPartitions()
    assert sorted(got.collect()) == sorted(want.collect())


def test_strings_of_a_place_are_compared_in_bounded_memory():
    rng = np.random.default_rng(9)
    parts = rng.integers(0, 256, (30_000, 120), np.uint8)
    parts[20_000:, 30:90] = parts[:10_000, 30:90]
    parts[20_000:, [29, 90]] = parts[:10_000, [29, 90]] ^ 1
    docs, starts = np.arange(30_000), np.arange(30_000) * 120
    rows = pd.DataFrame([(0, repeats.COMPARE, docs.tobytes(), starts.tobytes(), np.full(30_000, 120).tobytes(), parts.tobytes())], columns=["place", "kind", "docs", "a", "b", "c"])
    tracemalloc.start()
    try:
        found = pd.concat(repeats._sort_suffixes(1)(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    begins, ends = (np.frombuffer(b"".join(found[c]), np.int64) for c in "ab")
    assert (begins == starts[20_000:] + 30).all() and (ends == begins + 60).all() and len(begins) == 10_000
    # 2.1 million strings; with their keys side by side they would take some 200 MB.
    assert peak < 130e6, peak


def test_repeats_are_cut_only_from_the_rows_that_hold_them(spark):
    rng = random.Random(6)
    copied, *own = (words(rng, 60) for _ in range(5))
    rows = [(1, copied), (None, copied), (None, own[0]), (2, copied), (2, own[1]), (None, own[2]), (None, own[2])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), keep_text=True).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in got)
    assert kept == sorted([(1, copied), (0, ""), (0, own[0]), (2, ""), (2, own[1]), (0, own[2]), (0, "")])


def test_mix_meets_targets_and_agrees_on_reruns(spark, texts):
    docs = documents(spark, texts * 5)
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(texts) * 5
    assert sorted(rows) == sorted(mixing.mix_documents(docs.repartition(5)).collect())
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts * 5)}
    source = {i: ("a", "b", None)[i % 3] for i in sizes}
    totals = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in ("a", "b", None)}
    target = dict.fromkeys(totals, 0.0)
    left, open_ = 1.5 * sum(totals.values()), {"a": 3, "b": 1, None: 2}
    while left > 1e-6 and open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        left = 0.0
        for s, n in share.items():
            target[s] += n
            if target[s] >= 2 * totals[s]:
                left += target[s] - 2 * totals[s]
                target[s] = 2 * totals[s]
                open_.pop(s)
    for s in totals:
        own = [r for r in rows if source[r["doc_id"]] == s]
        assert own[0]["source_size"] == totals[s] and own[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["taken"] for r in own) - target[s]) <= max(sizes.values()) / 2 + 1
        assert all(r["size"] == sizes[r["doc_id"]] and r["taken"] <= 2 * r["size"] for r in own)


def test_decontamination_finds_changed_values_but_not_mixed_up_ones(spark):
    item = "A train leaves the old station with 40 people and at the next stop 12 people leave before Anna counts 40 seats again"
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    docs = [
        f"Some text before. {item}. And some after.",
        "Intro. " + item.replace("40", "55").replace("12", "7").replace("Anna", "Maria"),
        "Intro. " + item.replace("40", "55", 1).replace("12", "7"),  # 40 stands for two values
        "a train is late and the old station has no people today so nobody leaves", None, "",
    ]
    got = {r["doc_id"]: r for r in decontamination.find_contaminated(documents(spark, docs), bench).collect()}
    assert set(got) == {0, 1} and got[0]["changed"] == 0 and got[1]["changed"] == 3


def found_items(spark, items, docs):
    """(doc_id, item_id) of every match."""
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.find_contaminated(documents(spark, docs), bench).collect()}


def test_decontamination_accepts_coinciding_values_and_long_unchanged_parts(spark):
    fruit = "A farmer sells 12 apples and 7 pears on the market and then walks home along the river"
    team = "Before noon Anna opens the small shop near the bridge " + "and sells bread to every guest who comes in from the cold street " * 2 + "until Anna goes home"
    docs = [fruit.replace("12", "9").replace("7", "9"), team.replace("Anna goes", "Maria goes")]
    assert found_items(spark, [fruit, team], docs) == {(0, 0), (1, 1)}


def test_decontamination_finds_copies_with_other_capitals(spark):
    items = ["Where does the river meet the sea", "After lunch Anna told Peter that Maria and Paul saw Laura near Rome with Oscar and Emma"]
    docs = [f"Question: {items[0]}", f'He asked "{items[0]}"', items[1].lower(), items[1].upper(), "the river is far from the sea"]
    assert found_items(spark, items, docs) == {(0, 0), (1, 0), (2, 1), (3, 1)}


def test_decontamination_finds_short_unspaced_and_renamed_items(spark):
    longer = "On the market Anna buys seven red apples and gives half of them to her little brother before she walks back home"
    items = ["What is 12 plus 30?", "水星离太阳有多远的距离", longer, "12 30"]
    docs = [
        "He wrote: what is 12 plus 30? Nobody knew.", "What is 13 plus 30?", "老师问水星离太阳有多远的距离然后离开了", "太阳和水星都很远",
        longer.replace("Anna", "Maria Lopez"), longer.replace("Anna buys", "they buy")[:60], "12 30 12 30",
    ]
    assert found_items(spark, items, docs) == {(0, 0), (2, 1), (4, 2)}


def test_archive_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é" * (i * 7 % 900)) for i in range(400)] + [(None, None, None)], "page_id long, url string, html string")
    records = warc.archive_pages(pages, 3).persist()
    whole = fixity.hash_tree(records)
    assert fixity.audit(whole, fixity.hash_tree(records.repartition(7))).count() == 0
    rows = records.orderBy("archive", "offset").collect()
    lost, bad = rows[10], rows[300]
    hurt = records.where(~((F.col("archive") == lost["archive"]) & (F.col("offset") == lost["offset"]))).withColumn(
        "record", F.when((F.col("archive") == bad["archive"]) & (F.col("offset") == bad["offset"]), F.lit(b"?")).otherwise(F.col("record"))
    )
    got = {(r["archive"], r["offset"], r["problem"]) for r in fixity.audit(whole, fixity.hash_tree(hurt)).collect()}
    assert got == {(lost["archive"], lost["offset"], "missing right"), (bad["archive"], bad["offset"], "changed")}


def test_archive_files_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "\r\n\r\nWARC/1.1" * i) for i in range(5)], "page_id long, url string, html string")
    rows = warc.archive_pages(pages, 1).orderBy("offset").collect()
    (tmp_path / rows[0]["archive"]).write_bytes(b"".join(r["record"] for r in rows))
    assert warc.read_archives(spark, str(tmp_path)).orderBy("offset").collect() == rows


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""), ("", ""), ("<p>", ""), ("plain &amp; text", "plain & text"),
        ("<body><nav>Home</nav><article><h1>T</h1><p>One,\n two.<p><b>Three<br>four</b></article><div class=ad>Buy it, now.</div><footer>f</footer>", "T\n\nOne, two.\n\nThree four"),
        ("<main><header>Site</header><div class='post'><h2>Head</h2><p>Long text, with marks, and more text.</p><p>Short.</p></div>"
         "<aside>Other things, many of them, all over.</aside><div id='comments'><p>I do not agree, not at all, no.</p></div>"
         "<form>Search, now</form><script>var a = '<p>no, no</p>';</script></main>", "Head\n\nLong text, with marks, and more text.\n\nShort."),
    ],
)
def test_main_text(page, text):
    assert main_text.main_text(page) == text


PARAGRAPH = "Long text, with marks, and more text. " * 5


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="site has-sidebar"><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><div class="sidebar">Also, this.</div></div>',
        f"<form action='/'><div>Menu</div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></form>",
        f'<div class="a-widget text"><p>{PARAGRAPH}</p></div><div class="a-widget x"><p>{PARAGRAPH}</p></div><div class="main-menu">One</div>',
        f"<article><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><ul><li><a href=/1>First, more</a><li><a href=/2>Second</a></ul></article>",
        f'<div id="x"><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div class="comment-list"><p>{PARAGRAPH * 9}</p></div><form><p>Your name, please</p></form>',
    ],
)
def test_marks_that_most_of_the_text_bears_say_nothing(page):
    assert main_text.main_text(page).split("\n\n")[-2:] == [PARAGRAPH.strip()] * 2


def brute_scores(texts: list[tuple[str, str]]) -> list[bool]:
    """Chosen nodes of (path, text) in page order, from the definition of the ratios."""
    def ratio(path, measure):
        own = [measure(t) for p, t in texts if p == path]
        return sum(own) / len(own)

    def smooth(values):
        wide = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(wide, wide[1:], wide[2:])]

    lengths, marks = (smooth([ratio(p, m) for p, _ in texts]) for m in (len, lambda t: sum(c in ",.;:!?" for c in t)))
    fused = [a * (1 + b) for a, b in zip(lengths, marks)]
    return [f >= min(max(fused), sum(fused) / len(fused) / 2) for f in fused]


def test_path_ratios_match_their_definition():
    rng = random.Random(9)
    for _ in range(50):
        nodes = [(rng.choice(["p", "div", "h2", "section"]), words(rng, rng.randint(1, 30)) + rng.choice(["", ".", ", x."])) for _ in range(12)]
        elements, blocks = main_text.read_blocks("".join(f"<{tag}>{text}</{tag}>" for tag, text in nodes))
        assert main_text.content_nodes(elements, blocks).tolist() == brute_scores(nodes)


def labelled(spark, make, n=400):
    rng = random.Random(11)
    texts = [make(rng, i % 4 == 0) for i in range(n)] + [None, "", "12 34"]
    docs = documents(spark, texts).drop("score", "digest", "place")
    return docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, n, 2)], "doc_id long, label int")


def test_quality_separates_unseen_documents(spark):
    docs, labels = labelled(spark, lambda rng, good: words(rng, 40) if good else "!! ".join(words(rng, 10).split()) * 3)
    model = quality.train(docs, labels)
    got = by_id(quality.score(docs, model))
    assert len(got) == 403 and all(0 <= r["score"] <= 1 for r in got.values())
    assert all((got[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(1, 400, 2) if i % 4 != 0)
    assert quality.accepted(docs, model).columns == docs.columns


def test_pairwise_scores_match_explicit_pairs():
    rng = np.random.default_rng(3)
    x, linear, factors = rng.normal(size=(6, 9)), rng.normal(size=9), rng.normal(size=(9, 3))
    got = quality.FactorisationMachine(0.25, linear, factors).scores(x)
    for row, value in zip(x, got):
        pairs = sum(factors[i] @ factors[j] * row[i] * row[j] for i in range(9) for j in range(i))
        assert value == pytest.approx(1 / (1 + np.exp(-(0.25 + row @ linear + pairs))))


def test_toxic_marginals_match_all_label_sequences():
    rng = np.random.default_rng(4)
    for length in range(1, 9):
        field = toxicity.ToxicField({}, np.zeros(0), -1.0, rng.normal(size=(2, 2)))
        own = np.where(rng.random(length) < 0.6, rng.normal(size=length) * 2, 0.0)
        own[rng.integers(length)] = 1.5
        total, toxic = 0.0, np.zeros(length)
        for labels in product((0, 1), repeat=length):
            moves = sum(field.moves[a, b] for a, b in zip((0, *labels), labels))
            weight = np.exp(moves + np.dot(labels, own + field.word_bias))
            total, toxic = total + weight, toxic + weight * np.array(labels)
        at = np.flatnonzero(own)
        assert field.marginals(at, own[at], length) == pytest.approx(toxic[at] / total)


def test_toxic_words_are_located(spark):
    def make(rng, toxic):
        text = words(rng, 30).split()
        if toxic:  # an invented insult
            text[rng.randrange(30)] = "Grumblo" + rng.choice(["n", "x", ""])
        return " ".join(text)

    docs, labels = labelled(spark, make)
    got = by_id(toxicity.score(docs, toxicity.train(docs, labels)))
    texts = by_id(docs)
    for i in range(400):
        spans = [texts[i]["text"][a:b] for a, b in zip(got[i]["begins"], got[i]["ends"])]
        assert (got[i]["score"] >= 0.3) == (i % 4 == 0) and all(s.startswith("Grumblo") for s in spans) and bool(spans) == (i % 4 == 0)


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    stems = {"aa": "ba de ki lo mu", "bb": "sch ung ver ein ich"}
    rows = [(i, words(rng, 20, stems["ab"[i % 2] * 2]), "ab"[i % 2] * 2) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 !", "bb"), (202, "", None)], "doc_id long, text string, lang string")
    got = by_id(language.identify(docs, language.train(docs.where("doc_id % 4 < 2"))))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (200, 201, 202))


def test_all_known_texts_tell_how_well_a_language_fits(spark):
    rng = random.Random(5)
    # Invented texts, most of them alike; the few others widen what is accepted, however many there are.
    rows = [(i, words(rng, 3, "xa qy wu" if i % 50 == 7 else "ba de"), None if i % 9 == 5 else "aa") for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learn = F.col("doc_id") % 4 != 2
    model = language.train(docs.where(learn))
    entropy = {i: r["entropy"] for i, r in by_id(language.identify(docs, model)).items()}
    known = [entropy[i] for i, _, lang in rows if i % 4 != 2 and lang]
    assert len(known) > 2_500 and model.limits["aa"] == pytest.approx(np.mean(known) + 4 * np.std(known) + 0.1, rel=1e-9)
    assert sorted(language.identify_all(docs, learn).collect()) == sorted(language.identify(docs, model).collect())


def test_language_models_keep_every_sequence_in_any_number_of_parts(spark):
    rng = random.Random(4)
    # Invented words; the first language has far more different sequences than the second has occurrences.
    common = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20_000)) for _ in range(35)]
    rare = words(rng, 12)
    docs = spark.createDataFrame([*((i, t, "aa") for i, t in enumerate(common)), (99, rare, "bb")], "doc_id long, text string, lang string")
    counts = language.count_sequences(docs).persist()
    whole, parts = (language.build_model(counts, cells) for cells in (10_000_000, 500_000))
    assert len(whole.parts) == 1 < len(parts.parts) and whole.languages == parts.languages == ["aa", "bb"]
    some = docs.where("doc_id > 32")
    one, several = (by_id(language.identify(some, model)) for model in (whole, parts))
    assert one[99]["lang_pred"] == "bb" and one[33]["lang_pred"] == "aa"
    assert all(several[i]["lang_pred"] == row["lang_pred"] and several[i]["entropy"] == pytest.approx(row["entropy"], rel=1e-4) for i, row in one.items())


@pytest.mark.parametrize("text, letters", [("½ ² ①", ""), ("12 _ !", ""), ("हिन्दी 7", "   हिन्दी "), ("Ab1c", "   ab c ")])
def test_only_letters_and_their_marks_tell_a_language(text, letters):
    assert language.letters_only(text) == letters


def test_large_ids_stay_exact_beside_missing_ones(spark):
    big = 2**53 + 1
    rows = [(big, "one two", "aa", "s", 7), (None, "three", None, None, None), (None, None, "bb", "s", 1), (big + 2, "four", "bb", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)
    labels = spark.createDataFrame([(big, 1), (big + 2, 0)], "doc_id long, label int")
    pages = docs.selectExpr("doc_id as page_id", "source as url", "text as html")
    bench = spark.createDataFrame([(big, "one two"), (big, "a b c d e f g")], "item_id long, text string")
    for found in (
        quality.score(docs, quality.train(docs, labels)), toxicity.score(docs, toxicity.train(docs, labels)), language.identify(docs, language.train(docs)),
        simhash.near_duplicates(docs), mixing.mix_documents(docs), main_text.extract(pages).withColumnRenamed("page_id", "doc_id"),
        repeats.remove_repeats(docs), exact_dedup.deduplicate(docs, exact_dedup.new_index(spark)),
    ):
        assert sorted(r["doc_id"] or 0 for r in found.collect()) == [0, 0, big, big + 2], found.columns
    quoting = docs.withColumn("text", F.when(F.col("doc_id").isNull(), "x a b c d e f g").otherwise("a b c d e f g"))
    found = decontamination.find_contaminated(quoting, bench).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in found) == [(0, big), (0, big), (big, big), (big + 2, big)]


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    tree = fixity.hash_tree(warc.archive_pages(pages, 1))
    for result in (
        exact_dedup.deduplicate(none, exact_dedup.new_index(spark)), simhash.near_duplicates(none), repeats.remove_repeats(none),
        mixing.mix_documents(none), decontamination.find_contaminated(none, bench), main_text.extract(pages), fixity.audit(tree, tree),
        quality.score(none, quality.train(none, labels)), toxicity.score(none, toxicity.train(none, labels)), language.identify(none, language.train(none)),
    ):
        assert result.count() == 0
