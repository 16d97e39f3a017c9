"""Budgets over a source tree and seeded epochs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cartlens.llm import mixing

LEVELS = ["domain", "lang", "source"]


def budgets(spark, leaves, **policy):
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    rows = mixing.split_budget(table, LEVELS, mixing.MixPolicy(**policy)).collect()
    return {(r.domain, r.lang, r.source): r.budget for r in rows}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = [("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "x", "4", 1000), ("b", None, "5", 990)]
    got = budgets(spark, leaves, max_epochs=1, budget=0.5)
    # Each domain gets 1000 and each language 500; source 1 has only 10, so its sibling takes the rest.
    assert got == {("a", "x", "1"): 10, ("a", "x", "2"): 490, ("a", "y", "3"): 500, ("b", "x", "4"): 500, ("b", None, "5"): 500}
    leaves = [("a", "x", "1", 10), ("a", "x", "2", 20), ("a", "y", "3", 1000), ("b", "x", "4", 1000)]
    got = budgets(spark, leaves, max_epochs=1, budget=0.5)
    # Sources 1 and 2 give all they have, and language y, the next above them, takes what they lack.
    assert got == {("a", "x", "1"): 10, ("a", "x", "2"): 20, ("a", "y", "3"): 477, ("b", "x", "4"): 507}


def test_weights_and_epochs(spark):
    leaves = [("a", "x", "1", 100), ("b", "x", "2", 300), ("c", "x", "3", 100)]
    got = budgets(spark, leaves, max_epochs=4, budget=1.0, weights=({"a": 3.0, "c": 0.0}, {}, {}))
    assert got == {("a", "x", "1"): 375, ("b", "x", "2"): 125}


def test_documents_are_drawn_in_seeded_order(spark):
    rows = [(i, " ".join(["w"] * (i % 5 + 1)), "big" if i % 4 else "small", "clash", 1) for i in range(200)]
    rows += [(5, rows[5][1], "big", "clash", 1), (900, None, "big", "clash", 1), (901, "", None, "clash", 1), (902, "one two", None, "clash", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, level_0 string, cut int")
    policy = mixing.MixPolicy(weights=({},), max_epochs=3, budget=1.0, seed=1)
    out = mixing.draw_mix(table, {"source": F.col("source")}, policy)
    assert out.columns == [*table.columns, "epoch"]
    got = out.collect()
    sizes = Counter(r[2] for r in rows for _ in r[1] or "")
    drawn = Counter(r.source for r in got for _ in r.text or "")
    assert drawn[None] == 3 * len("one two")
    total = sum(sizes.values())
    half = (total - drawn[None]) // 2
    assert 0 <= half - drawn["small"] <= 9 and 0 <= half - drawn["big"] <= 18
    times = Counter(r.doc_id for r in got if r.source == "small")
    assert set(times.values()) <= {2, 3} or set(times.values()) <= {1, 2}
    assert sorted(map(str, got)) == sorted(map(str, mixing.draw_mix(table.repartition(5), {"source": F.col("source")}, policy).collect()))
    assert mixing.draw_mix(table.limit(0), {"source": F.col("source")}, policy).count() == 0


def test_texts_without_spaces_have_their_full_cost(spark):
    table = spark.createDataFrame([("文" * 1000,), ("w " * 1500,), (None,)], "text string")
    assert [r[0] for r in table.select(mixing.text_bytes()).collect()] == [3000, 3000, 0]
