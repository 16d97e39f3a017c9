"""Exact search against a sort of all scores."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cartlens.llm import topk


def test_matches_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS_PER_BLOCK", 40)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 5)
    draw = random.Random(3)
    vectors = {i: [draw.gauss(0, 0.2) for _ in range(8)] for i in range(150)} | {i: [0.25] * 8 for i in range(150, 200)}
    rows = [(i, v, "clash") for i, v in vectors.items()] + [(7, vectors[7], "clash")]
    rows += [(300, None, "x"), (320, [None] * 8, "x"), (340, [math.nan] * 8, "x"), (360, [math.inf] * 8, "x"), (None, [1.0] * 8, "x"), (400, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = topk.top_k(topk.integer_vectors(table), F.col("vec_id") % 20 == 0, k=7).collect()
    whole = {r.vec_id: r.vector for r in topk.integer_vectors(table).collect()}
    assert whole.keys() == {*vectors, 400}
    for q in range(0, 200, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == 8)
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]
    assert not [r for r in found if r.query_id >= 200]
    assert topk.top_k(topk.integer_vectors(table.limit(0)), F.lit(True)).count() == 0


def test_few_vectors_give_all(spark):
    table = spark.createDataFrame([(i, [i / 10, 0.5]) for i in range(3)], "vec_id long, embedding array<double>")
    assert topk.top_k(topk.integer_vectors(table), F.lit(True), k=20).count() == 6


def test_search_ends_before_the_lists_do():
    draw = np.random.default_rng(5)
    vectors = draw.integers(-64, 64, (3000, 6))
    own = np.arange(0, 3000, 50)
    query, row, score, share = topk.no_random_access_top_k(vectors[own], own, vectors, 5)
    assert (share < 1).all() and np.median(share) < 0.7
    for i, o in enumerate(own):
        scores = vectors @ vectors[o]
        best = [r for r in np.lexsort((np.arange(3000), -scores)) if r != o][:5]
        assert row[query == i].tolist() == best and score[query == i].tolist() == scores[best].tolist()
