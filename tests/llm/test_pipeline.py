"""The corpus pipeline over a small folder of documents with odd rows. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline
from cartlens.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, epoch int, n_replaced string, text_hash long, stats int"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 9))) for _ in range(words))


def store(spark, rows, labels) -> str:
    """A new folder with the documents and labels tables; the documents have more columns, named like internal ones."""
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents = [(i, t, lang, source, None if t is None else len(t), 7, "x", 7, 7) for i, t, lang, source in rows]
    spark.createDataFrame(documents, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_take_effect_on_odd_rows(spark):
    draw = random.Random(8)
    rows = [(i, prose(draw, 60), ["en", "de", None][i % 3], f"src{i % 4}" if i % 5 else None) for i in range(40)]
    copied = prose(draw, 400)
    rows += [(100 + i, copied + " end" * (i % 2), "en", "src0") for i in range(12)]
    rows += [(200, None, "en", "src1"), (201, "", "en", "src1"), (202, "too short", "en", "src1"), (203, prose(draw, 10) + " same words" * 60, "en", "src1")]
    rows += [(204, prose(draw, 60_000), "fr", "src2"), (205, prose(draw, 40) + " write to jane.roe@example.org", None, None), rows[0], (None, prose(draw, 50), "en", None)]
    folder = store(spark, rows, [(0, 1, 0), (0, 1, 0), (1, None, None), (None, 0, 1), (999, 1, 0)])

    docs, kept = spark.read.parquet(os.path.join(folder, "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(folder, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.collect()
        assert name == "byte-level BPE" or docs.columns == columns

    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    clean = {r[0] for r in rows} - {200, 201, 202, 203}
    assert ids["quality rules"] == clean and len(kept["quality rules"]) == len(rows) - 4
    assert ids["near duplicates"] == clean - set(range(101, 112)) and len(kept["near duplicates"]) == len(clean) - 11
    assert ids["personal data"] == ids["near duplicates"]
    masked = {r.doc_id: r for r in kept["personal data"]}
    assert "jane.roe" not in masked[205].text and masked[205].n_chars == len(masked[205].text)
    assert masked[1].text == rows[1][1]
    assert ids["source mix"] <= ids["personal data"]
    assert len(kept["byte-level BPE"]) == len(kept["source mix"])
    ranks = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    texts = {r.doc_id: r.text for r in kept["source mix"]}
    assert all(r.n_tokens == len(bpe.encode_tokens(ranks, texts[r.doc_id])) for r in kept["byte-level BPE"])


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (None, "", None, None)]])
def test_nothing_to_keep(spark, rows):
    assert corpus_pipeline.run(spark, store(spark, rows, [])).count() == 0
