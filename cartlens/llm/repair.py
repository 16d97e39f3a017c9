"""Repair of conversation structure by the fewest edits, found with cost vectors stored only at checkpoints.

A repaired conversation is empty, or user and assistant turns in pairs with at
most one system turn before them. Each message is kept (free), given the other
role (3) or deleted (4), and empty messages can be inserted anywhere (3). Blank
messages and repeats must go; a message cut short that stays costs 3 more. Of
all cheapest repairs the one with the smallest string of edit initials is taken.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.workspace import checkpoint_root

KEEP, RELABEL, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
#: What the repaired turns so far end with, numbered by state; an inserted or relabelled turn leads to FOLLOWING.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: Cost of completing a conversation after its last message, by state.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 40
#: A message's code is the state that its own role leads to (START: no known role) plus its fault, if any.
TRUNCATED, DUPLICATE, BLANK = 4, 8, 16
BLANK_CHARS = " \t\n\x0b\f\r"


def _kept(code: int, state: int) -> int | None:
    """The state after a message that stays as it is; None if it can't follow ``state``."""
    role = code % 4
    fits = role and not code & (DUPLICATE | BLANK) and (role == FOLLOWING[state] or (role, state) == (SYSTEM, START))
    return role if fits else None


@cache
def _costs(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost by state before a message, from those after it."""
    stay = CUT_SHORT if code & TRUNCATED else 0
    costs = []
    for state in range(4):
        ways = [DELETE + after[state]]
        if not code & (DUPLICATE | BLANK):
            ways.append(RELABEL + stay + after[FOLLOWING[state]])
        if (kept := _kept(code, state)) is not None:
            ways.append(KEEP + stay + after[kept])
        costs.append(min(ways))
    for _ in range(2):
        costs = [min(c, INSERT + costs[FOLLOWING[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, NEVER) for c in costs)


@cache
def _step(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs before a message less their minimum, and that minimum; so only few vectors ever occur."""
    costs = _costs(code, after)
    least = min(costs)
    return tuple(c if c == NEVER else c - least for c in costs), least


@cache
def _edits(code: int, after: tuple[int, ...], state: int) -> tuple[tuple[str, int], ...]:
    """(initial, state after it) of the least cheapest edits up to and including one message."""
    costs, stay, out = _costs(code, after), CUT_SHORT if code & TRUNCATED else 0, []
    while DELETE + after[state] != costs[state]:
        if INSERT + costs[FOLLOWING[state]] == costs[state]:
            state = FOLLOWING[state]
            out.append(("I", state))
            continue
        kept = _kept(code, state)
        if kept is not None and KEEP + stay + after[kept] == costs[state]:
            return (*out, ("K", kept))
        return (*out, ("R", FOLLOWING[state]))
    return (*out, ("D", state))


def cheapest_edits(codes: bytes, after: tuple[int, ...] | None = None, state: int = START) -> list[tuple[str, int]]:
    """(initial, state after it) of the least cheapest repair of a run of messages.

    ``after`` has the cost of what follows the run, by state; without it the
    conversation ends here. Cost vectors are first computed from the back and
    stored at every sqrt(n)-th message. Each stretch between two of them is
    computed again when the walk from the front reaches it, so about
    2 * sqrt(n) vectors are held at a time.
    """
    costs = after or END
    width = math.isqrt(len(codes)) + 1
    stored = {len(codes): costs}
    for at in range(len(codes) - 1, -1, -1):
        costs = _step(codes[at], costs)[0]
        if at % width == 0:
            stored[at] = costs
    out: list[tuple[str, int]] = []
    for first in range(0, len(codes), width):
        last = min(first + width, len(codes))
        vectors = [stored[last]]
        for at in range(last - 1, first, -1):
            vectors.append(_step(codes[at], vectors[-1])[0])
        for at in range(first, last):
            out += _edits(codes[at], vectors.pop(), state)
            state = out[-1][1]
    while after is None and END[state]:
        state = FOLLOWING[state]
        out.append(("I", state))
    return out


def run_costs(codes: bytes) -> list[int]:
    """Cost of a run of messages from every state to every state: 4 x 4 values, row by row."""
    columns = []
    for end in range(4):
        costs, total = tuple(0 if s == end else NEVER for s in range(4)), 0
        for code in reversed(codes):
            costs, least = _step(code, costs)
            total += least
        columns.append([min(c + total, NEVER) for c in costs])
    return [c for row in zip(*columns) for c in row]


def _runs(batches: Iterator[pd.DataFrame]) -> list[tuple[int, str, bytes, np.ndarray]]:
    """(partition, conversation, codes, row numbers) of each conversation's messages in one partition, in order."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return []
    rows = pd.concat(batches, ignore_index=True)
    names, part = rows["conv_id"].to_numpy(), int(rows["part"].iloc[0])
    cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(rows)]
    codes, numbers = rows["code"].to_numpy("uint8").tobytes(), rows["row"].to_numpy()
    return [(part, names[a], codes[a:b], numbers[a:b]) for a, b in zip(cuts, cuts[1:])]


def _split_conversations(ordered: DataFrame) -> dict[tuple[int, str], tuple[tuple[int, ...] | None, int]]:
    """{(partition, conversation): (costs after it, state before it)} of conversations that lie in several partitions.

    These costs are the checkpoints between partitions. Only the first and the
    last conversation of a partition can be split, so the driver sees at most
    two small rows for each partition, however long a conversation is.
    """

    def costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = _runs(batches)
        for part, name, codes, _ in runs[:1] + runs[1:][-1:]:
            yield pd.DataFrame({"part": [part], "name": [name], "costs": [run_costs(codes)]})

    ends = ordered.mapInPandas(costs, "part int, name string, costs array<long>").collect()
    chains = [list(chain) for _, chain in groupby(sorted(ends, key=itemgetter(0)), key=itemgetter(1))]
    after: dict[tuple[int, str], tuple[int, ...] | None] = {}
    for chain in (c for c in chains if len(c) > 1):
        follows = None
        for part, name, matrix in reversed(chain):
            after[part, name] = follows
            before = [min(matrix[4 * s + e] + (follows or END)[e] for e in range(4)) for s in range(4)]
            follows = tuple(c - min(before) for c in before)
    if not after:
        return {}

    def moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, name, codes, _ in _runs(batches):
            if (part, name) in after:
                last = [cheapest_edits(codes, after[part, name], s)[-1][1] for s in range(4)]
                yield pd.DataFrame({"part": [part], "name": [name], "last": [last]})

    last = {(r[0], r[1]): r[2] for r in ordered.mapInPandas(moves, "part int, name string, last array<int>").collect()}
    split, state, before = {}, START, None
    for part, name in sorted(after, key=itemgetter(0)):
        state = state if name == before else START
        split[part, name] = (after[part, name], state)
        state, before = last[part, name][state], name
    return split


def repair_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, part, step, turn, role, text, fault, edit, new_role): every message with its edit, and the inserted ones.

    ``messages`` is (conv_id, turn, role, text). Conversations are read by
    turn, nulls first, then by role and text digest. Null roles and texts count
    as one blank; messages without a conv_id are left out. ``fault`` is the
    first that holds of blank, duplicate (role and text were there before) and
    truncated (the last character is no full stop, question or exclamation
    mark). ``new_role`` is null for deleted messages; inserted ones have null
    turn, role and fault and an empty text. (part, step) gives the order. An
    empty table gives no rows.

    Only some bytes a message are sorted, into ranges that may cut a
    conversation anywhere, so a very long one is repaired by many tasks.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    said, role = F.rtrim("text", F.lit(BLANK_CHARS)), F.substring("role", 1, 1)
    state = F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(START)
    fault = F.when(said == "", BLANK).when(F.substring(said, -1, 1).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    order = ["conv_id", "turn", "role", "digest", "row"]
    short = rows.select(*order[:3], F.md5("text").alias("digest"), "row", state.alias("state"), fault.alias("fault"))
    first = short.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "row"))["row"].alias("row"))
    repeated = F.col("first").isNull() & (F.col("fault") != BLANK)
    ordered = (
        short.join(first.select("row", F.lit(True).alias("first")), "row", "left")
        .select(*order, (F.col("state") + F.when(repeated, DUPLICATE).otherwise(F.col("fault"))).alias("code"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("part"), F.col("conv_id").cast("string").alias("conv_id"), "row", "code")
        .checkpoint()
    )
    split = _split_conversations(ordered)

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = _runs(batches)
        edits: list[tuple[str, int]] = []
        ends = []
        for part, name, codes, _ in runs:
            edits += cheapest_edits(codes, *split.get((part, name), ()))
            ends.append(len(edits))
        if runs:
            out = pd.DataFrame(edits, columns=["edit", "state"])
            own = (out["edit"] != "I").to_numpy()
            out["row"], out["code"] = -1, 0
            out.loc[own, "row"] = np.concatenate([numbers for *_, numbers in runs])
            out.loc[own, "code"] = list(b"".join(codes for _, _, codes, _ in runs))
            names = np.repeat(np.array([name for _, name, _, _ in runs], object), np.diff(ends, prepend=0))
            yield out.assign(conv_id=names, part=runs[0][0], step=np.arange(len(out)))

    edits = ordered.mapInPandas(edit, "conv_id string, part int, step long, row long, code int, edit string, state int")
    code, kept = F.col("code"), F.col("edit") == "K"
    return edits.join(rows.drop("conv_id"), "row", "left").select(
        F.col("conv_id").cast(messages.schema["conv_id"].dataType).alias("conv_id"),
        "part", "step", "turn", "role", F.coalesce("text", F.lit("")).alias("text"),
        F.when(code >= BLANK, "blank").when(code >= DUPLICATE, "duplicate").when(code >= TRUNCATED, "truncated").alias("fault"),
        "edit",
        F.when(kept, F.col("role")).when(F.col("edit") != "D", F.when(F.col("state") == USER, "user").otherwise("assistant")).alias("new_role"),
    )


class _Report:
    """Counts, edits and digest of one conversation, fed message by message."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turns, self.first, self.last, self.role = 0, None, None, None
        self.audit: list[str] = []
        self.repaired, self.messages = hashlib.sha256(), 0

    def add(self, turn, role, text: bytes, fault, edit: str, new_role) -> None:
        self.audit.append(edit)
        self.counts["cost"] += {"K": KEEP, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault is not None:
                self.counts[fault] += 1
                self.counts["cost"] += CUT_SHORT * (fault == "truncated" and edit != "D")
            if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.role = role
        if edit != "D":
            self.repaired.update(b"\n" * (self.messages > 0) + new_role.encode() + b":" + text)
            self.messages += 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.repaired.hexdigest()}


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REPORT_COLUMNS = [c.split()[0] for c in REPORT.split(", ")]


def repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: its faults, the cost and initials of its edits and a digest of the result.

    ``gaps`` is the number of turn numbers missing between the first and last,
    ``illegal`` that of neighbours whose roles can't follow each other. The
    digest is the SHA-256 of the repaired ``role:text`` lines. Conversations
    without messages have zeros, no edits and the digest of nothing. Messages
    pass through in order, so a long conversation is never held whole.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, current = None, None
        for batch in batches:
            done = []
            turns = [None if t is None else int(t) for t in batch["turn"]]
            for conv_id, turn, *message in zip(batch["conv_id"], turns, *(batch[c] for c in ("role", "text", "fault", "edit", "new_role"))):
                if conv_id != name:
                    if current:
                        done.append({"name": name, **current.row()})
                    name, current = conv_id, _Report()
                current.add(turn, *message)
            yield pd.DataFrame(done, columns=["name", *REPORT_COLUMNS])
        if current:
            yield pd.DataFrame([{"name": name, **current.row()}])

    found = (
        repaired.select(
            F.col("conv_id").cast("string").alias("conv_id"), "part", "step", F.col("turn").cast("string").alias("turn"),
            "role", F.col("text").cast("binary").alias("text"), "fault", "edit", "new_role",
        )
        .repartition("conv_id").sortWithinPartitions("conv_id", "part", "step")
        .mapInPandas(report, f"name string, {REPORT}")
    )
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    nothing = {c: 0 for c in REPORT_COLUMNS[:-2]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("conv_id").cast("string") == F.col("name"), "left").drop("name").fillna(nothing)
