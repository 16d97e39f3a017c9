"""Conversation repair against a search over all edit strings. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from cartlens.llm import repair

CHARS = " \t\n\x0b\f\r"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = text.rstrip(CHARS)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def best_repair(rows):
    """(cost, edits, repaired lines) of the least cheapest repair, by trying all edits in order of cost."""
    found, broken = [], faults(rows)
    limit = 4 * len(rows)

    def go(at, cost, edits, kept):
        initials = "".join(r[:1] or "-" for r, _ in kept)
        if cost > limit or not re.fullmatch("(s?(ua)*u?)?", initials):
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            found.append((cost, edits, [f"{r}:{t}" for r, t in kept]))
        for role in ("user", "assistant"):
            go(at, cost + 3, edits + "I", [*kept, (role, "")])
        if at < len(rows):
            role, text = rows[at]
            go(at + 1, cost + 4, edits + "D", kept)
            if broken[at] not in ("blank", "duplicate"):
                more = 3 * (broken[at] == "truncated")
                go(at + 1, cost + more, edits + "K", [*kept, (role, text)])
                for new in ("user", "assistant"):
                    go(at + 1, cost + more + 3, edits + "R", [*kept, (new, text)])

    go(0, 0, "", [])
    return min(found)


def check(spark, rows, asked):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, row int, part string")
    ids = spark.createDataFrame([(i,) for i in asked], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_report(repair.repair_conversations(table.repartition(3)), ids).collect()}
    assert got.keys() == set(asked)
    return got


def test_matches_a_search_over_all_edits(spark):
    draw, rows = random.Random(4), []
    texts = ["Hello there.", "Why?", "cut sho", " ", "", "Fine! \n"]
    for conv in range(60):
        for turn in sorted(draw.sample(range(8), draw.randint(1, 4))):
            rows.append((conv, turn, draw.choice(["user", "assistant", "system", "tool", "", "user"]), draw.choice(texts)))
    rows += [(100, None, None, "A turn without a number."), (100, 0, "assistant", None), (101, 1, "system", "Alone.")]
    got = check(spark, rows, [*range(60), 100, 101, 102])
    for conv in [*range(60), 100, 101]:
        said = [(t, r or " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        cost, edits, lines = best_repair([(r, x) for _, r, x in said])
        r, turns = got[conv], [t for t, _, _ in said if t is not None]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        broken = faults([(r, x) for _, r, x in said])
        assert [r.blank, r.duplicate, r.truncated] == [broken.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (_, a, _), (_, b, _) in zip(said, said[1:]))
    assert (got[102].cost, got[102].audit, got[102].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())


def test_long_conversation_is_cut_anywhere(spark, monkeypatch):
    """One conversation over all partitions is repaired like one that is held whole."""
    split = []
    find = repair._split_conversations
    monkeypatch.setattr(repair, "_split_conversations", lambda ordered: split.append(find(ordered)) or split[0])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    draw = random.Random(6)
    roles = [draw.choice(["user", "assistant", "assistant", "system", "tool"]) for _ in range(6000)]
    rows = [(5, i, r, f"Turn {i}" + "." * (i % 3 > 0)) for i, r in enumerate(roles)] + [(i, 0, "user", "Hi.") for i in (4, 6)]
    try:
        r = check(spark, rows, [4, 5, 6])[5]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(split[0]) == 8
    state = {"system": repair.SYSTEM, "user": repair.USER, "assistant": repair.ASSISTANT, "tool": repair.START}
    whole = repair.cheapest_edits(bytes(state[x] + repair.TRUNCATED * (i % 3 == 0) for i, x in enumerate(roles)))
    assert r.audit == "".join(e for e, _ in whole) and r.truncated == 2000


def test_empty_tables(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    edits = repair.repair_conversations(table)
    assert edits.count() == 0 and repair.repair_report(edits, table).count() == 0
