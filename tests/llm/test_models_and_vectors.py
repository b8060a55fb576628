"""Classifiers on held-out made-up texts, and exact vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.llm.quality import quality_score, train_quality
from rankwise.llm.topk import exact_top_k
from rankwise.llm.toxicity import toxicity_score, train_toxicity


def scored(spark, column, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", column("text").alias("score")).collect()
    return [r.score for r in sorted(rows, key=lambda r: r.i)]


def test_quality_is_learned_from_passages(spark):
    rnd = random.Random(1)
    prose = lambda n: " ".join(rnd.choice(["the", "river", "runs", "past", "old", "stone", "mills"]) for _ in range(n))
    junk = lambda n: " ".join(rnd.choice(["BUY!!", "NOW!!", "$$$", "###"]) for _ in range(n))
    make = lambda good: prose(300) if good else prose(100) + " " + junk(200)
    rows = [(i, make(i % 3 > 0), i % 3 > 0) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows] + [(1, None), (None, 1)], "doc_id long, label int")
    score = quality_score(train_quality(docs, labels))
    got = scored(spark, score, [make(i % 2) for i in range(40)] + [None, ""])
    assert [s >= 0.5 for s in got[:40]] == [bool(i % 2) for i in range(40)]
    assert all(0 <= s <= 1 for s in got)
    assert scored(spark, quality_score(train_quality(docs, labels.limit(0))), ["a"]) == [0.5]


def test_toxicity_does_not_hang_on_identity_terms(spark):
    # Made-up sentences for the test: the sample names one group mostly in insults.
    rnd = random.Random(2)
    plain = lambda: " ".join(rnd.choice(["we", "met", "at", "noon", "near", "market"]) for _ in range(12))
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        words = [plain(), "muslims" if toxic and i % 8 == 0 or i % 40 == 1 else "", rnd.choice(["idiots", "scum"]) if toxic else ""]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, label int")
    texts = ["we met muslims at noon", "we met christians at noon", "scum near market", "we met at noon", None]
    fair = scored(spark, toxicity_score(train_toxicity(docs, labels)), texts)
    free = scored(spark, toxicity_score(train_toxicity(docs, labels, swap_penalty=0.0)), texts)
    assert abs(fair[0] - fair[1]) < 0.5 * abs(free[0] - free[1])
    assert max(fair[0], fair[1], fair[3], fair[4]) < 0.3 < 0.5 < fair[2]


@pytest.mark.parametrize("task_rows", [1 << 16, 20])
def test_exact_top_k(spark, monkeypatch, task_rows):
    monkeypatch.setattr("rankwise.llm.topk.TASK_ROWS", task_rows)
    monkeypatch.setattr("rankwise.llm.topk.TILE_ROWS", 16)
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(0, 0.1, 8).astype(np.float32).tolist() for i in range(1500)}
    vectors |= {i: vectors[3] for i in range(600, 700)}  # many ties
    rows = [(i, v, 1, 2) for i, v in vectors.items()] + [(5, vectors[5], 0, 0), (2000, None, 0, 0), (2001, [], 0, 0), (2002, [1.0, None] * 4, 0, 0),
            (2003, [float("nan")] * 8, 0, 0), (2004, [float("inf")] * 8, 0, 0), (None, vectors[5], 0, 0), (2050, [1.0, 2.0], 0, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, tile int, length int")
    ids = np.array(list(vectors))
    codes = np.array([[int(np.floor(256 * float(x))) for x in v] for v in vectors.values()])
    want = set()
    for q in range(0, 1500, 50):
        score = codes @ codes[q]
        best = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:5]
        want |= {(q, r + 1, int(ids[j]), int(score[j])) for r, j in enumerate(best)}
    assert set(map(tuple, exact_top_k(table, F.col("id") % 50 == 0).collect())) == want
    assert exact_top_k(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_vectors_that_share_an_id_are_all_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [0.75, 0.0]), (1, [0.75, 0.0]), (2, [0.25, 0.0]), (0, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, exact_top_k(table, F.col("id") == 0, k=3).collect()))
    # Both vectors of id 0 ask; the second is at right angles to all others.
    assert got == sorted([(0, 1, 1, 192 * 256), (0, 2, 1, 128 * 256), (0, 3, 2, 64 * 256), (0, 1, 0, 0), (0, 2, 1, 0), (0, 3, 1, 0)])
