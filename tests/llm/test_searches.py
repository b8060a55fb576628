"""Searches over documents and vectors against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.llm import small_worlds, toplists
from rankwise.llm.graph_search import nearest
from rankwise.llm.hard_negatives import bit_planes, hard_negatives, looked_up, subset_sums
from rankwise.llm.lexical_search import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The last columns have names that the operators use themselves.
VECTORS = "vec_id long, embedding array<float>, label int, row int, id string, key string, codes int, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def texts():
    rnd = random.Random(8)
    vocabulary = ["the", "The", "Éa", "éa", "x1", "日本", "a-b", "it's"] + [f"w{i}" for i in range(80)]
    words = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    return [None, "", " ...\t", "one", words(20_000), *[words(rnd.randint(1, 60)) for _ in range(150)], *["w1 w2 w3"] * 30]


@pytest.mark.parametrize("block", [1 << 22, 8])
def test_ranked_documents(spark, monkeypatch, block):
    monkeypatch.setattr(toplists, "BLOCK_VALUES", block)
    docs = [*enumerate(texts()), (7, "w1 w5"), (None, "w1 w2")]
    items = [(1, "w1 W2 w2 zzz"), (2, "the éa 日本"), (3, "zzz"), (4, None), (5, "w7"), (5, "w8 w7"), (None, "w1"), (6, " ".join(f"w{i}" for i in range(40)))]
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total, held = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms(t))
    want = set()
    for item, asked in wanted.items():
        scores = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * n // total
            gains = [math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in asked if t in c]
            if sum(gains) > 0 and None not in (i, item):
                scores.append((-sum(gains), i))
        want |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:10])}
    documents = spark.createDataFrame([(i, t, 0, "a", "b") for i, t in docs], "doc_id long, text string, length int, terms string, id string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search(documents, benchmark)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert set(map(tuple, got.collect())) == want
    if block > 8:
        assert lexical_search(documents.limit(0), benchmark).count() == 0
        assert lexical_search(documents, benchmark.limit(0)).count() == 0


def made_up_vectors(n):
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 0.1, (n, 12)).astype(np.float32)
    vectors[200:290] = vectors[3]  # copies
    vectors[300:400] = vectors[4] + rng.normal(0, 1e-4, (100, 12))  # nearly copies
    rows = [(i, v.tolist(), i % 5) for i, v in enumerate(vectors)] + [(7, vectors[8].tolist(), 1), (50, vectors[9].tolist(), 2), (50, vectors[50].tolist(), 0)]
    odd = [(9000, None, 1), (9050, [], 1), (9002, [1.0, None], 1), (9003, [math.nan] * 12, 1), (9100, [math.inf] * 12, 1), (None, vectors[0].tolist(), 1),
           (9150, [0.5, 0.25], 1), (9151, [0.25, 0.25], 1), (9152, [0.25, 0.125], 2)]
    return rows, rows[:-1] + odd[-3:], rows + odd


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "a", "b", 2, "c") for r in rows], VECTORS).repartition(3)


@pytest.mark.parametrize("block", [1 << 22, 100])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(toplists, "BLOCK_VALUES", block)
    _, valid, rows = made_up_vectors(700)
    rows = rows + [(9200, [0.5] * 12, None)]
    codes = [[math.floor(256 * x) for x in v] for _, v, _ in valid]
    want = Counter()
    for a, (anchor, _, label) in enumerate(valid):
        if anchor % 50 == 0:
            ranked = sorted((-int(np.dot(codes[a], c)), valid[b][0], valid[b][2]) for b, c in enumerate(codes) if b != a and len(c) == len(codes[a]))
            for high, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [r for r in ranked if r[2] != label and 50 * -high <= 100 * -r[0] <= 95 * -high][:3]
                want.update((anchor, positive, i + 1, r[1], -high, -r[0]) for i, r in enumerate(fits))
    got = hard_negatives(frame(spark, rows), F.col("id") % 50 == 0)
    assert Counter(map(tuple, got.collect())) == want and len(want) > 50
    if block > 100:
        assert hard_negatives(frame(spark, rows).limit(0), F.col("id") % 50 == 0).count() == 0


@pytest.mark.parametrize("largest", [160, 2 ** 40])
def test_lookups_give_exact_products(largest):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-largest, largest, (5, 61)), rng.integers(-largest, largest, (40, 61))
    assert (looked_up(subset_sums(a), bit_planes(b)) == b @ a.T).all()


def test_graph_neighbours(spark, monkeypatch):
    monkeypatch.setattr("rankwise.llm.graph_search.SHARD_ROWS", 500)
    _, valid, rows = made_up_vectors(1800)
    got = defaultdict(list)
    for r in sorted(nearest(frame(spark, rows + [(9250, [0.0] * 12, 1)]), F.col("id") % 50 == 0, k=5).collect(), key=lambda r: r.rank):
        got[r.query_id].append((r.vec_id, r.score))
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) for _, v, _ in valid]
    found = total = 0
    for q, (query, _, _) in enumerate(valid):
        if query % 50 == 0 and query != 50:  # two vectors share this id
            near = sorted((-float(unit[q] @ u), valid[i][0]) for i, u in enumerate(unit) if i != q and len(u) == len(unit[q]))[:5]
            assert len(got[query]) == len(near)
            assert [s for _, s in got[query]] == sorted((s for _, s in got[query]), reverse=True)
            found, total = found + len({i for _, i in near} & {i for i, _ in got[query]}), total + len(near)
            of = {i: float(unit[q] @ unit[j]) for j, (i, _, _) in enumerate(valid) if len(unit[j]) == len(unit[q]) and i not in (7, 50)}
            assert all(abs(of[i] - s) < 1e-12 for i, s in got[query] if i in of)
    assert len(got[50]) == 10
    assert found / total > 0.95
    # All copies are equally near: the smallest ids are named.
    assert [i for i, _ in got[200]] == [3, 201, 202, 203, 204]
    assert nearest(frame(spark, rows).limit(0), F.col("id") % 50 == 0).count() == 0


def test_a_graph_reaches_all_its_nodes():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[:1000] = vectors[0] + rng.normal(0, 1e-3, (1000, 16))
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    layers = small_worlds.build(vectors)
    node, near = small_worlds.search(layers, vectors, vectors, 32)
    assert (node[:, 0] == np.arange(len(vectors))).mean() > 0.98
    assert (np.diff(near, axis=1) <= 0).all()
