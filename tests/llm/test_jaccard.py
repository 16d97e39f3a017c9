"""Jaccard components against a direct comparison of all pairs. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import jaccard


def gram_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets):
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("group, grams", [(16, 1 << 20), (3, 300)])
def test_components_match_all_pairs(spark, monkeypatch, group, grams):
    monkeypatch.setattr(jaccard, "GROUP", group)
    monkeypatch.setattr(jaccard, "GRAMS_PER_BLOCK", grams)
    draw = random.Random(9)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "RED"]
    passage = draw.choices(words, k=60)
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(5, 120)) + passage * draw.randint(0, 1)
        for _ in range(draw.choice([1, 2, 25])):
            copy = [draw.choice(words) if draw.random() < draw.choice([0, 0.01, 0.03]) else w for w in base]
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "red", "RED", "red w1", "red w1 w2 w3 w4", " ".join(words * 300), " ".join(words * 300 + ["end"])]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 5), (None, "red", "clash", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, set_id string, size int").repartition(3)
    sets = [gram_set(t) for t in texts]
    root = components(sets)
    got = jaccard.near_duplicates(table).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r.doc_id if r.doc_id is not None else texts.index("red")
        assert (r.n_shingles, r.component_id) == (len(sets[i]), root[i]), texts[i]
    assert jaccard.near_duplicates(table.limit(0)).count() == 0


def test_similar_sets_share_early_grams_under_every_order():
    draw = np.random.default_rng(3)
    for _ in range(60):
        base = draw.integers(-(1 << 62), 1 << 62, draw.integers(1, 60))
        a = np.unique(base)
        b = np.unique(np.r_[base[: -(-len(base) * 9 // 10)], draw.integers(0, 1 << 62, len(base) // 10)])
        common = draw.integers(0, 9, 1 << jaccard.BUCKET_BITS).astype(np.uint8)
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
            for order in range(jaccard.ORDERS):
                assert len(np.intersect1d(*(jaccard.first_grams(x, order, common, 80) for x in (a, b))))


def test_wanted_rows_are_found_without_a_shuffle(spark):
    rows = spark.range(40_000).select("id", F.xxhash64("id").alias("place")).repartition(4)
    found = rows.where(jaccard.marked(rows.where("id % 8 = 0").select("place"))("place"))
    assert found.where("id % 8 = 0").count() == 5_000 and found.count() < 8_000
    assert not rows.where(jaccard.marked(rows.where("id < 0").select("place"))("place")).count()
    few = spark.createDataFrame([(i, "made up text of seven words " + str(i // 2)) for i in range(40)], "doc_id long, text string")
    assert {r.component_id for r in jaccard.near_duplicates(few).collect()} == set(range(0, 40, 2))
