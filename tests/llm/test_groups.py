"""Clusters, fingerprint components and spelling variants, against brute force."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from corpus import ODD, documents, prose
from keyshift.llm import clustering, fingerprints, spelling

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- clusters ---------------------------------------------------------------------------------
def vectors():
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(i % 4, 1, 64)]) for i in range(300)]
    rows += [(500, rows[0][1]), (500, rows[0][1]), (501, [0.0] * 64), (502, [-0.001] * 64)]
    bad = [(600, None), (601, []), (602, [1.0] * 63), (603, [1.0] * 63 + [None]),
           (604, [1.0] * 63 + [math.nan]), (605, [1.0] * 63 + [-math.inf])]
    return rows, bad


def expected_clusters(rows, k=16, rounds=3):
    ints = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    order = sorted(ints, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        homes = [nearest(v)[1] for _, v in ints]
        for n in set(homes):
            mine = [v for (_, v), h in zip(ints, homes) if h == n]
            centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    found = [(i, *nearest(v)[::-1]) for i, v in ints]
    inertia = Counter()
    for _, n, d in found:
        inertia[n] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, n, d, inertia[n], sum(inertia.values()), digests[n]) for i, n, d in found)


def test_clusters_equal_brute_force(spark):
    rows, bad = vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows + bad],
                                  "vec_id long, embedding array<float>, cluster string")
    found = clustering.cluster_vectors(table.repartition(7))
    assert Counter(map(tuple, found.collect())) == expected_clusters(rows)


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    assert clustering.cluster_vectors(spark.createDataFrame([], kind)).count() == 0
    few = [(1, [1.0] * 64), (2, [2.0] * 64), (None, [9.0] * 64)]
    found = clustering.cluster_vectors(spark.createDataFrame(few, kind)).collect()
    assert {r.cluster for r in found} == {0, 1, 2} and {r.inertia for r in found} == {0}
    with pytest.raises(Exception, match="too large for exact distances"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], kind)).count()


def test_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(0)
    centroids, points = rng.integers(-2, 3, (9, 3)), rng.integers(-3, 4, (500, 3))
    distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
    assert (clustering.Bisectors(centroids).nearest(points) == distances.argmin(1)).all()


# --- fingerprints -----------------------------------------------------------------------------
def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
              for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def joined(items, near):
    """The smallest item of each item's component."""
    home = {i: i for i in items}
    for i in items:
        for j in items:
            if i < j and home[i] != home[j] and near(i, j):
                a, b = sorted((home[i], home[j]))
                home = {k: a if h == b else h for k, h in home.items()}
    return home


def test_fingerprint_components_equal_all_pairs(spark):
    base = prose("base", 400).split()
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(0, 400, 9)]
    texts += ODD + ["same text twice"] * 30 + [prose(n, 5 + n) for n in range(60)]
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts, 1)}
    home = joined(prints, lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    found = fingerprints.close_components(documents(spark, texts).repartition(5)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {
        i: (f"{p:016x}", home[i]) for i, p in prints.items()}
    assert len(set(home.values())) < len(set(prints.values()))


def scattered(count, rng):
    """Codes around a few centres, so that many pairs lie at the edge of the budget."""
    centres = rng.integers(0, 2**64, 5, np.uint64)
    codes = []
    for _ in range(count):
        code = int(rng.choice(centres))
        for bit in rng.integers(0, 64, rng.integers(0, 9)):
            code ^= 1 << int(bit)
        codes.append(code)
    return np.unique(np.array(codes, np.uint64))


@pytest.mark.parametrize("seed", range(4))
def test_trie_finds_the_components_of_a_cell(seed):
    codes = scattered(300, np.random.default_rng(seed)) >> np.uint64(1)  # the first bit is shared
    codes = np.unique(codes)
    home = joined(range(len(codes)),
                  lambda i, j: int(codes[i] ^ codes[j]).bit_count() <= 4)
    assert fingerprints.trie_components(codes, 1).tolist() == list(home.values())


def test_crowded_cells_are_cut_finer(spark):
    codes = scattered(400, np.random.default_rng(9))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    links = fingerprints.fingerprint_links(table, crowd=40).collect()
    place = {int(c): i for i, c in enumerate(codes.view(np.int64))}
    found = fingerprints._connect(np.arange(len(codes)),
                                  *np.array([(place[a], place[b]) for a, b in links]).T)
    home = joined(range(len(codes)), lambda i, j: int(codes[i] ^ codes[j]).bit_count() <= 4)
    assert found.tolist() == list(home.values())


def test_no_documents(spark):
    none = documents(spark, ["x"]).where("false")
    assert fingerprints.close_components(none).count() == 0
    assert spelling.spelling_variants(none).count() == 0


# --- spelling ---------------------------------------------------------------------------------
def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected_variants(texts):
    counts = Counter()
    for i, text in enumerate(texts, 1):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(FOLD)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def misspelled_texts():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeéÉ"), rng.integers(4, 8))) for _ in range(300)]
    words += ["letter", "lettr", "letters", "latter", "x" * 5000, "x" * 5001, "y" * 4000]
    share = rng.dirichlet(np.full(len(words), 0.3))
    return [" ".join(rng.choice(words, 400, p=share)) for _ in range(40)] + [
        f"{'x' * 5000} {'x' * 5001} Letter-LETTERS".replace("x" * 5000, "x" * 5000 + " ")] * 4 + [
        f"{'chain ' * 20}{'chais ' * 8}{'chaas ' * 3}"] + ODD


@pytest.mark.parametrize("slice_", [spelling.SLICE, 7])
def test_variants_equal_brute_force(spark, monkeypatch, slice_):
    monkeypatch.setattr(spelling.blocked, "__defaults__", (slice_,))
    texts = misspelled_texts()
    found = spelling.spelling_variants(documents(spark, texts).repartition(3)).collect()
    expected = expected_variants(texts)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(form != root for _, form, root, *_ in expected if form)
