"""Quality counts, binomial bounds and risk-controlled thresholds."""

from __future__ import annotations

import math
import re
from collections import Counter

from cartlens.llm import quality


def test_counts_match_their_definitions():
    run = " ".join(f"w{i}" for i in range(10))
    texts = [None, "", " \n\t", "a b c#|", f"{run}\nx\n{run}\n {run}\n\n\n", "A a " * 50 + "end", "é # \n é # ", run]
    for text in texts:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        found = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if found[r] > 1 for k in range(8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        got = quality.text_statistics(text)
        assert got[:6] == (
            len(words), sum(map(len, words)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), len(lines)
        )


def test_binomial_chance_is_exact():
    for failures, trials, p in ((0, 100, 0.03), (3, 500, 0.01), (40, 900, 0.05), (5, 5, 0.2)):
        at_most = sum(math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(failures + 1))
        assert abs(quality.chance_of_so_few(failures, trials, p) - at_most) < 1e-9


def test_holm_correction():
    assert quality.pass_together({"a": 0.04, "b": 0.001, "c": 0.02}, 0.05) == ["b", "c", "a"]
    assert quality.pass_together({"a": 0.04, "b": 0.001, "c": 0.03}, 0.05) == ["b"]
    assert quality.pass_together({}, 0.05) == []


def test_each_language_gets_the_strictest_step_that_its_good_documents_allow(spark):
    # Made-up counts: symbols per thousand characters of good documents; a tenth of the French ones have 120.
    rows = [(i, lang, 120 if lang == "fr" and i % 10 == 0 else 10) for lang, start, n in (("en", 0, 900), ("fr", 1000, 600), ("de", 2000, 20)) for i in range(start, start + n)]
    stats = "named_struct('n_words', 100L, 'word_chars', 1000L, 'n_symbols', symbols, 'n_dup_lines', 0L, 'n_repeat_words', 0L, 'n_lines', 9L, 'n_capitals', 20L)"
    measured = spark.createDataFrame(rows, "doc_id long, lang string, symbols long").selectExpr("doc_id", "lang", f"{stats} stats")
    labels = measured.selectExpr("doc_id", "1 quality")
    cutoffs = quality.fit_thresholds(measured, labels).cutoffs
    # The step at 100 fails for French and is the last one; German has too few documents.
    assert {k: v["symbols"] for k, v in cutoffs.items()} == {"en": 100, "fr": 150}


def documents(spark, n):
    # Made-up texts: every tenth is full of symbols and labelled as bad, the others have a few.
    words = " ".join(f"word{i}" for i in range(30))
    rows = [(i, words + (" #" * 90 if i % 10 == 0 else " #" * (i % 3)) + f" {i}", "en", "clash") for i in range(n)]
    rows += [(n, None, None, "clash"), (n + 1, "", "en", "clash"), (1, rows[1][1], "en", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, stats string")


def test_thresholds_reject_bad_and_keep_good(spark):
    table = documents(spark, 3000)
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 3000)] + [(1, 1), (None, 1)], "doc_id long, quality int")
    report = quality.quality_report(table, labels).collect()
    assert len(report) == 3003
    assert all(r.kept == (r.doc_id % 10 > 0 and r.doc_id < 3000) for r in report)
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns and kept.count() == 2701


def test_without_enough_labels_only_the_base_rule_rejects(spark):
    table = documents(spark, 50)
    labels = spark.createDataFrame([(i, 1) for i in range(1, 40)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        report = quality.quality_report(table, given)
        assert report.where("kept = base_failed").count() == 0
    assert quality.quality_report(table.limit(0), labels).count() == 0
