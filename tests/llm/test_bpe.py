"""Chunked encoding against the tokenizer on whole texts, and decoding as an exact round trip."""

from __future__ import annotations

import random

import numpy as np

from cartlens.llm import bpe

RANKS = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")


def test_chunks_give_the_same_tokens(spark):
    draw = random.Random(6)
    parts = ["word", " ", "  ", "\n", "\n\n ", "'s", "'ll", "12", "é", "ß.", "!?", " ", "<|endoftext|>", "🙂", "日本", "a" * 70]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 400))) for _ in range(80)]
    texts += [None, "", "x", " " * 500, "b" * 1000, "ok. " * 50 + "c" * 300 + " end. " * 50, texts[0]]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[0], 1)], "doc_id long, text string, token_ids int")
    encoded = bpe.encode_documents(table, RANKS, chunk=64, overlap=24)
    got = encoded.select("*", bpe.decode_column("token_ids", RANKS).alias("decoded")).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id or 0] or ""
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == bpe.encode_tokens(RANKS, text) and r.n_tokens == len(ids)
        assert bytes(r.decoded).decode() == text
    assert bpe.encode_documents(table.limit(0), RANKS).count() == 0


def test_chunks_of_a_text_are_dealt_over_tasks(spark):
    table = spark.createDataFrame([(1, "some words " * 400)], "doc_id long, text string")
    encoded = bpe.encode_documents(table, RANKS, chunk=64, overlap=24)
    assert encoded.collect()[0].n_tokens == len(bpe.encode_tokens(RANKS, "some words " * 400))
    plan = encoded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # Both the split and the encoding read the chunks from one shuffle by text and chunk.
    assert "BroadcastHashJoin" not in plan and "ShuffledHashJoin" in plan
    assert plan.count("REPARTITION_BY_COL") == 2 and "ReusedExchange" in plan
