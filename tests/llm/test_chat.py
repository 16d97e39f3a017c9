"""Chat formatting: escapes, shared prefixes and reading back. All turns are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from cartlens.llm import bpe, chat

RANKS = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")


def test_escapes_are_reversible():
    for text in ("</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST]", "plain < s>", "", "<<s>", r"\</s>"):
        written = chat.escape(text)
        assert chat.unescape(written) == text
        assert not any(mark in written for mark in chat.MARKS)


def test_round_trip_and_shared_turns(spark, monkeypatch):
    monkeypatch.setattr(chat, "CONVERSATIONS_PER_PACK", 4)
    rows = []
    for c in range(12):
        rows += [(c, 0, "user", "Hello </s>"), (c, 1, "assistant", "Hi [INST]"), (c, 2, "user", f"question {c % 5}"), (c, 3, "assistant", "ü" * c)]
    rows += [(20, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(300)]
    rows += [(21, 0, None, None), (21, 0, None, None), (21, None, "user", "x"), (None, 0, "assistant", "alone"), (22, 0, "assistant", "long " * 20_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = chat.format_conversations(table, RANKS)
    got = {r.conv_id: r for r in chat.read_conversations(packs, RANKS).collect()}
    expected = defaultdict(list)
    for c, _, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0)):
        expected[c].append((role or "", text or ""))
    assert got.keys() == expected.keys()
    for c, turns in expected.items():
        assert [(t.role, t.text) for t in got[c].turns] == turns
        assert got[c].trained == "".join(text for role, text in turns if role == "assistant")
    none = chat.format_conversations(table.limit(0), RANKS)
    assert none.count() == 0 and chat.read_conversations(none, RANKS).count() == 0


def test_tree_is_written_once_depth_first():
    a, b, c, d = ("user", "a"), ("assistant", "b"), ("user", "c"), ("user", "d")
    turns, last = chat.prefix_tree([[a, b, c], [a, b, d], [a, b, c], [c]])
    ids, positions, segments, of_turn = chat.write_tree(turns, RANKS, "assistant")
    assert len(segments) == 5 and last[0] == last[2]
    first, second = segments[of_turn[last[0]]], segments[of_turn[last[1]]]
    assert first["attends"] == second["attends"] == [{"start": 0, "stop": first["start"]}]
    assert positions[: first["stop"]] == list(range(first["stop"]))
    assert positions[second["start"]] == positions[first["start"]]
    assert segments[of_turn[last[3]]]["attends"] == [] and positions[segments[of_turn[last[3]]]["start"]] == 0
    assert len(ids) == len(positions) == segments[-1]["stop"]


def test_common_beginnings_are_written_once_in_all_packs(spark, monkeypatch):
    monkeypatch.setattr(chat, "CONVERSATIONS_PER_PACK", 4)
    rows, expected = [], {}
    for c in range(60):
        turns = [("system", "Be kind."), ("user", f"topic {c % 3}"), ("assistant", f"About {c % 3}"), ("user", f"question {c % 30}")]
        expected[c] = turns[: 1 if c >= 50 else 4]
        rows += [(c, t, *turn) for t, turn in enumerate(expected[c])]
    packs = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), RANKS).collect()
    distinct = {tuple(turns[: n + 1]) for turns in expected.values() for n in range(len(turns))}
    assert sum(len(p.segments) for p in packs) == len(distinct)
    by_number = {p.pack: p for p in packs}
    for p in packs:
        for x in p.after:
            before = by_number[x.pack]
            assert p.position_ids[x.start] == before.position_ids[before.segments[x.segment].stop - 1] + 1
    got = {r.conv_id: r for r in chat.read_conversations(spark.createDataFrame(packs, chat.PACK_SCHEMA), RANKS).collect()}
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in got.items()} == expected


def test_one_first_turn_for_all_gives_packs_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(chat, "CONVERSATIONS_PER_PACK", 4)
    rows, expected = [], {}
    for c in range(400):
        # One made-up system prompt starts every conversation; topics, greetings and questions branch below it.
        turns = [("system", "Be kind."), ("user", f"topic {c % 40}"), ("assistant", f"About {c % 40}"), ("user", f"question {c % 80}"), ("assistant", f"{c}")]
        expected[c] = turns[: 1 + c % 5] if c >= 380 else turns
        rows += [(c, t, *turn) for t, turn in enumerate(expected[c])]
    packs = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), RANKS).collect()
    distinct = {tuple(turns[: n + 1]) for turns in expected.values() for n in range(len(turns))}
    assert sum(len(p.segments) for p in packs) == len(distinct)
    assert len({p.pack for p in packs}) == len(packs) and max(p.level for p in packs) > 1
    common = [p for p in packs if p.level]
    assert len(common) > 8 and max(len(p.conversations) for p in common) < 20
    got = chat.read_conversations(spark.createDataFrame(packs, chat.PACK_SCHEMA), RANKS).collect()
    assert len(got) == 400
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in got} == expected
