"""Ranked search against a direct evaluation of every document. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from cartlens.llm import lexical


def expected(documents, items, k):
    def terms(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)

    held = [(i, t) for i, t in ((i, terms(t)) for i, t in documents) if t]
    count, total, out = len(held), sum(len(t) for _, t in held), {}
    for item, text in items:
        scores = []
        for i, found in held:
            score = 0
            for t in set(terms(text)) & set(found):
                w = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in f for _, f in held) + 1)))
                tf, m = found.count(t), 10 + 90 * len(found) * count // total
                score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out[item] = [(n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return out


def test_matches_a_direct_evaluation(spark, monkeypatch):
    monkeypatch.setattr(lexical, "FIRST_DEPTH", 4)
    draw = random.Random(5)
    words = ["the", "The", "naïve", "été", "B2B", "x", "rain", "snow", "wind", "ice-cold", "日本", "a_b"]
    documents = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for i in range(300)]
    documents += [(400 + i, "snow wind rain") for i in range(15)]
    documents += [(500, None), (501, ""), (502, " -- "), (503, "snow " * 50_000), (7, documents[7][1]), (None, "snow ice")]
    items = [(1, "Snow, rain & WIND"), (2, "the été naïve the"), (3, "unknown"), (4, None), (5, "--"), (6, "日本 cold b")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(2)
    asked = spark.createDataFrame([(i, t, 1) for i, t in [*items, (None, "snow")]], "item_id long, text string, rank int")
    want = expected(documents, items, 10)
    for size in (lexical.ITEM_BYTES, 20):
        monkeypatch.setattr(lexical, "ITEM_BYTES", size)
        got = lexical.search(docs, asked, 10).collect()
        for item, rows in want.items():
            assert sorted((r["rank"], r.doc_id, r.score) for r in got if r.item_id == item) == rows
        assert {r.item_id for r in got} == {item for item, rows in want.items() if rows}
    assert lexical.search(docs.limit(0), asked).count() == 0
    assert lexical.search(docs, asked.limit(0)).count() == 0


def test_reading_ends_before_the_lists():
    """One row leads every list, so the others are settled after the first look."""
    n, draw = 20_000, np.random.default_rng(1)
    lists = []
    for weight in (5, 9, 2):
        rest = draw.permutation(np.arange(1, n))
        lists.append((weight, np.r_[0, rest], np.r_[10_000, np.sort(draw.integers(1, 1000, n - 1))[::-1]]))
    rows, scores, read = lexical.no_random_access_ranking(lists, n, 1)
    assert scores[rows == 0].tolist() == [160_000]
    assert read < n / 10
