"""Held-out accuracy of the language and toxicity models on made-up texts, and their odd inputs."""

from __future__ import annotations

import random

from cartlens.llm import langid, toxicity

WORDS = {
    "en": ["the", "and", "of", "thing", "with", "that", "other", "this"],
    "de": ["der", "und", "nicht", "ein", "schön", "mit", "auf", "heit"],
    "fr": ["le", "et", "que", "une", "dans", "était", "eau", "nous"],
    "es": ["el", "y", "que", "una", "niño", "ción", "los", "para"],
}


def test_languages(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(WORDS[lang], k=12)), lang, "x") for i, lang in enumerate(list(WORDS) * 60)]
    learn = spark.createDataFrame(rows[:160] + [(1, None, "en", "x"), (2, "text", None, "x")], "doc_id long, text string, lang string, score string")
    held = [*rows[160:], (900, None, "en", "x"), (901, "12 !?", "en", "x"), (902, "der und " * 100_000, None, "x"), (902, "der und", None, "x")]
    model = langid.fit_languages(learn)
    found = langid.identify_languages(spark.createDataFrame(held, learn.schema), model).collect()
    assert len(found) == len(held)
    truth = {r[0]: r[2] for r in held[:80]} | {900: "und", 901: "und", 902: "de"}
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in found)
    nothing = langid.fit_languages(learn.limit(0))
    assert {r.lang_pred for r in langid.identify_languages(learn, nothing).collect()} == {"und"}
    assert langid.identify_languages(learn.limit(0), model).count() == 0


def test_copies_of_a_text_are_learned_once(spark):
    copies = spark.range(20_000).selectExpr("42L hash", "if(id % 2 = 0, 'en', 'fr') lang", "'the same text' text")
    assert langid.text_features(copies.repartition(5)).count() == 2


def test_toxicity_chain(spark):
    draw = random.Random(5)
    clean = [w for words in WORDS.values() for w in words]
    abuse = ["idiot", "moron", "trash", "scum", "achlichen"]

    def text(toxic):
        return " ".join(draw.choices(clean, k=60) + (draw.choices(abuse, k=4) if toxic else []))

    rows = [(i, text(i % 3 == 0), "x") for i in range(600)]
    table = spark.createDataFrame([*rows, (1, rows[1][1], "x"), (900, None, "x"), (901, "", "x"), (902, "word " * 100_000, "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(3, 1), (4, None), (None, 1)], "doc_id long, toxic int")
    chain = toxicity.fit_toxicity_chain(table, labels)
    found = toxicity.score_toxicity(table, chain).collect()
    assert len(found) == 604
    held = [r for r in found if 400 <= r.doc_id < 600]
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in held) >= 0.97 * len(held)
    insulted = {i for i, t, _ in rows if "idiot" in t or "moron" in t}
    assert sum((r.p_insult > 0.5) == (r.doc_id in insulted) for r in held) >= 0.9 * len(held)
    assert not any(r.toxic for r in found if r.doc_id >= 900)
    nothing = toxicity.fit_toxicity_chain(table, labels.limit(0))
    assert toxicity.score_toxicity(table, nothing).where("toxic").count() == 0
    assert toxicity.score_toxicity(table.limit(0), chain).count() == 0
