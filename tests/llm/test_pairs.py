"""Operators that compare documents with each other or with a benchmark, against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
from corpus import ODD, documents, prose
from keyshift.llm import decontamination, repeats, similarity
from keyshift.llm.common import join_ids
from keyshift.session import sql_conf

PASSAGE = prose("passage", 70)


def near_copies():
    """A chain of edited copies, a text with many copies, and texts that share one passage."""
    base = prose("base", 200).split()
    texts = [" ".join(base)]
    for n in range(1, 12):
        edited = list(base)
        for at in range(0, 4 * n, 4):
            edited[(at * 7) % 200] = f"edit{n}x{at}"
        texts.append(" ".join(edited))
    texts += [prose("hot")] * 7
    texts += [f"{prose(n, 90)} {PASSAGE} {prose(-n - 1, 60)}" for n in range(8)]
    texts += [" ".join(base[:k]) for k in (160, 163, 164, 165, 170)]
    return texts + ODD


def shingles(text):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(texts):
    sets = {i: shingles(t) for i, t in enumerate(texts, 1)}
    home = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = home[i], home[j]
                home = {k: min(a, b) if h in (a, b) else h for k, h in home.items()}
    return {i: (len(sets[i]), home[i]) for i in sets}


def test_components_equal_those_of_all_pairs(spark):
    texts = near_copies()
    found = similarity.similar_components(documents(spark, texts)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected_components(texts)


def test_large_blocks_lose_no_link(spark):
    # two clusters that share most of their words, dealt into cells of four documents
    texts = near_copies()[:12] + [t + " " + prose("tail", 60) for t in near_copies()[:12]]
    sets = similarity._with_sets(
        documents(spark, texts),
        spark.createDataFrame([(i, 1) for i in range(1, 25)], "doc_id long, block long"), 5)
    edges = similarity.block_links(sets, cell=4)
    home = {r.node: r.component for r in similarity.components(edges).collect()}
    expected = expected_components(texts)
    assert {i: home.get(i, i) for i in expected} == {i: c for i, (_, c) in expected.items()}


def test_many_edited_copies_of_an_absent_text_lose_no_link(spark):
    # most pairs are just under the limit, so neither one middle nor one shared shingle decides
    base, draw, texts = prose("absent", 64).split(), random.Random(5), []
    for n in range(240):
        edited = list(base)
        for _ in range(1 + n % 3):
            edited[draw.randrange(64)] = f"edit{draw.randrange(60)}"
        texts.append(" ".join(edited))
    expected = expected_components(texts)
    assert 5 < len({home for _, home in expected.values()}) < 235
    found = similarity.similar_components(documents(spark, texts)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_work_on_edited_copies_grows_with_their_number(spark, monkeypatch):
    # few copies link, though all edits are to the same few words
    base, draw, texts, carried = prose("grown", 150).split(), random.Random(8), [], []
    for _ in range(800):
        edited = list(base)
        for at in draw.sample(range(150), draw.randint(1, 20)):
            edited[at] = f"edit{draw.randrange(3)}"
        texts.append(" ".join(edited))
    recentred = similarity._recentred

    def counted(rows, percent):
        found = recentred(rows, percent)
        carried[-1] += found.selectExpr("sum(size(diff))").first()[0]
        return found

    monkeypatch.setattr(similarity, "_recentred", counted)
    for size in (200, 800):
        carried.append(0)
        docs = documents(spark, texts[:size])
        blocks = docs.selectExpr("cast(doc_id AS long) AS doc_id", "1L AS block")
        similarity.block_links(similarity._with_sets(docs, blocks, 5), cell=12)
    assert carried[1] < 4.4 * carried[0]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    found = {r.node: r.component for r in similarity.components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_components_are_stored_in_few_files(spark):
    pairs = spark.range(2000).selectExpr("id AS a", "id - id % 5 AS b")
    with sql_conf(spark, {"spark.sql.shuffle.partitions": "40",
                          "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        found = similarity.components(pairs)
    assert found.count() == 2000
    assert len(found.inputFiles()) <= similarity.LEAST_FILES


def test_one_of_each_keeps_columns_and_one_row(spark):
    rows = documents(spark, ["same text here for all of us"] * 3 + [prose(1)])
    rows = rows.union(rows).union(documents(spark, ["no id"]).selectExpr(
        "null", "text", "lang", "source", "start", "shard"))
    kept = similarity.one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4]


def test_joins_with_many_ids_equal_those_with_few(spark):
    rows = spark.createDataFrame([(None if i % 50 == 0 else i % 700, i) for i in range(1500)],
                                 "doc_id int, n int")
    ids = spark.createDataFrame([(i, -i) for i in range(0, 1400, 3)], "doc_id long, m long")
    for how in ("inner", "left_anti"):
        found, expected = (sorted(join_ids(rows, ids, ["doc_id"], limit, how).collect(), key=str)
                           for limit in (10, 10_000))
        assert found == expected and len(found) > 400


def test_ids_beyond_the_limit_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(similarity, "BROADCAST_IDS", 3)
    texts = near_copies()
    docs = documents(spark, texts)
    kept = similarity.one_of_each(docs)
    kept.explain()
    assert re.search(r"SortMergeJoin \[doc_id#\d+L\], \[doc_id#\d+L\], LeftAnti", capsys.readouterr().out)
    expected = {home for _, home in expected_components(texts).values()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(expected)
    assert kept.columns == docs.columns


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert similarity.similar_components(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(none, bench).count() == 0
    assert not decontamination.contamination(documents(spark, ODD), bench).where(
        "contaminated").count()


def test_repeats_equal_brute_force(spark):
    texts = near_copies()
    seen, expected = set(), {}
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + d for k, w in enumerate(windows) if w in seen for d in range(50)}
        seen.update(windows)
        expected[i] = (len(words), len(gone),
                       " ".join(w for k, w in enumerate(words) if k not in gone))
    found = repeats.without_repeats(documents(spark, texts)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 1000


def test_equal_windows_have_equal_seeds():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 2**63, 50).astype(np.uint64)
    for _ in range(20):
        noise = rng.integers(0, 2**63, 60).astype(np.uint64)
        seeds = repeats.window_seeds(np.concatenate([noise[:30], shared, noise[30:]]))
        assert seeds[30] == repeats.window_seeds(shared)[0]


def test_contamination_equals_brute_force(spark):
    items = {7: prose("item", 25), 70: "Tiny Item", 8: prose("item", 25), 9: None, 10: "...",
             11: "solo", 12: prose("absent", 30)}
    quoted = prose("item", 25).split()
    texts = ODD + [f"{prose(1)} {' '.join(quoted[3:16]).upper()}! {prose(2)}",
                   f"{' '.join(quoted[:9])} cut {' '.join(quoted[9:])}",
                   "a TINY, item and SOLO", "tiny é item", " ".join(quoted)]

    def words(text):
        fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))

    windows = defaultdict(set)
    for item, text in items.items():
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item))
    expected = {}
    for i, text in enumerate(texts, 1):
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        expected[i] = (len(w), len(hit), len(found), sorted(found), bool(hit))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contamination(documents(spark, texts), benchmark)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    kept = decontamination.without_contaminated(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[-1]}
