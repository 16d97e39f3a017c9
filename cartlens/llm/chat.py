"""Chat transcripts as training sequences in which shared beginnings are written once."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.bpe import decode_tokens, encode_tokens, vocabulary_size
from cartlens.operators.skew import hot_keys, salted_join
from cartlens.sources.workspace import checkpoint_root

#: A turn is written as START role SPLIT text END; each mark is one token above the vocabulary.
START, SPLIT, END = "<s>", "[INST]", "</s>"
MARKS = (START, SPLIT, END)
_MARK = r"(/?s>|/?INST\])"
CONVERSATIONS_PER_PACK = 256
PACK_SCHEMA = """pack long, level int, token_ids array<int>, position_ids array<int>,
    segments array<struct<start int, stop int, text_start int, text_stop int, trained boolean, attends array<struct<start int, stop int>>>>,
    conversations array<struct<conv_id long, segment int, after struct<pack long, segment int>>>,
    after array<struct<start int, stop int, pack long, segment int>>"""


def escape(text: str) -> str:
    """Put one more backslash into every mark, so that none is left; also into marks that already have some."""
    return re.sub(r"([<\[])(\\*)" + _MARK, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + _MARK, r"\1\2\3", text)


@dataclass
class _Turn:
    role: str
    text: str
    depth: int
    parent: int
    children: dict[tuple[str, str], int] = field(default_factory=dict)


def prefix_tree(conversations: list[list[tuple[str, str]]]) -> tuple[list[_Turn], list[int]]:
    """All distinct beginnings as turns of a tree (turn 0 is its empty root), and each conversation's last turn."""
    turns, last = [_Turn("", "", 0, -1)], []
    for conversation in conversations:
        at = 0
        for role, text in conversation:
            following = turns[at].children.get((role, text))
            if following is None:
                following = turns[at].children[role, text] = len(turns)
                turns.append(_Turn(role, text, turns[at].depth + 1, at))
            at = following
        last.append(at)
    return turns, last


def write_tree(turns: list[_Turn], ranks: bytes, trained_role: str) -> tuple[list[int], list[int], list[dict], dict[int, int]]:
    """Token ids, position ids and segments of the turns, depth first, and the segment of each turn.

    Positions count the tokens of a turn's own conversation. ``attends`` are
    the token ranges of the turns before it, joined where they touch; besides
    these a token sees the earlier ones of its own segment.
    """
    mark = {m: vocabulary_size(ranks) + i for i, m in enumerate(MARKS)}
    ids: list[int] = []
    positions: list[int] = []
    segments: list[dict] = []
    of_turn: dict[int, int] = {}
    waiting = list(reversed(turns[0].children.values()))
    while waiting:
        at = waiting.pop()
        turn = turns[at]
        attends: list[dict] = []
        offset = 0
        if turn.parent:
            above = segments[of_turn[turn.parent]]
            attends = [dict(x) for x in above["attends"]]
            if attends and attends[-1]["stop"] == above["start"]:
                attends[-1]["stop"] = above["stop"]
            else:
                attends.append({"start": above["start"], "stop": above["stop"]})
            offset = positions[above["stop"] - 1] + 1
        start = len(ids)
        ids += [mark[START], *encode_tokens(ranks, escape(turn.role)), mark[SPLIT]]
        text_start = len(ids)
        ids += encode_tokens(ranks, escape(turn.text))
        text_stop = len(ids)
        ids.append(mark[END])
        positions += range(offset, offset + len(ids) - start)
        of_turn[at] = len(segments)
        segments.append({
            "start": start, "stop": len(ids), "text_start": text_start, "text_stop": text_stop,
            "trained": turn.role == trained_role, "attends": attends,
        })
        waiting += reversed(turn.children.values())
    return ids, positions, segments, of_turn


def format_conversations(messages: DataFrame, ranks: bytes, trained_role: str = "assistant") -> DataFrame:
    """Packs of conversations from ``messages`` (conv_id, turn, role, text), see PACK_SCHEMA.

    Turns follow each other by ``turn``, ties and repeated rows by role and
    text; null roles and texts are empty; rows without a conv_id are one
    conversation. Every distinct beginning is written once in all packs.

    The tree of all conversations is cut where few of them go on. A beginning
    that more than CONVERSATIONS_PER_PACK of them share has level 1, one that
    more than its square share has level 2, and so on. Packs of level 0 hold
    the conversations; those of a higher level hold common beginnings in their
    place, without a conv_id. What goes on in a pack of a lower level names
    the segment that it continues, and so does, in ``after``, each range of
    its tokens: tokens there also see that segment and all that it sees, and
    their positions count on from it. Between two cuts, few beginnings follow
    the same turn, so no pack grows with the table. A conversation that is no
    longer than its common beginning has no segment of its own. Segment -1
    stands for none.
    """
    checkpoint_root(messages.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("array<string>")
    def beginnings(conversations: pd.Series) -> pd.Series:
        out = []
        for turns in conversations:
            digest, keys = hashlib.sha256(), []
            for t in turns:
                for part in (t["role"].encode(), t["text"].encode()):
                    digest.update(len(part).to_bytes(8, "big") + part)
                keys.append(digest.hexdigest()[:32])
            out.append(keys)
        return pd.Series(out, dtype=object)

    whole = whole.withColumn("keys", beginnings("turns")).checkpoint()
    keyed = whole.select("conv_id", F.posexplode("keys").alias("at", "key"))
    level = F.greatest(F.ceil(F.log("n") / math.log(CONVERSATIONS_PER_PACK)) - 1, F.lit(1)).cast("int")
    common = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CONVERSATIONS_PER_PACK)
    common = common.withColumn("level", level).checkpoint()
    hot = hot_keys(common, ["key"], "n")

    # A conversation's cuts are the last turns of each level on its way down.
    cut = F.expr("filter(path, (x, i) -> i = size(path) - 1 or path[i + 1].level < x.level)")
    cuts = (
        salted_join(keyed, common.drop("n"), ["key"], "inner", hot, ["conv_id"])
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "level", "key"))).alias("path"))
        .select(F.col("conv_id").alias("id"), cut.alias("cuts")).checkpoint()
    )
    same = F.col("conv_id").eqNullSafe(F.col("id"))
    # Every conversation with a common beginning has the same cuts before it, so any of them can give its turns.
    shared = (
        cuts.select("id", F.explode(F.expr("transform(cuts, (x, i) -> struct(x as own, get(cuts, i - 1) as before))")).alias("c"))
        .groupBy("c").agg(F.min(F.struct("id")).alias("holder")).select("c.*", "holder.id")
    )

    def part(before: str, level: Column, name: Column, conv_id: Column, stop: Column) -> list[Column]:
        start = F.coalesce(F.col(f"{before}.at") + 1, F.lit(0))
        following = F.coalesce(F.get("keys", start), F.col("conv_id").cast("string"), F.lit(""))
        return [
            level.alias("level"), name.alias("name"), conv_id.alias("conv_id"), F.col(f"{before}.key").alias("key"),
            following.alias("following"), F.slice("turns", start + 1, stop - start).alias("turns"),
        ]

    no_id = F.lit(None).cast("long")
    parts = {0: whole.join(cuts, same, "left").withColumn("before", F.get("cuts", F.size("cuts") - 1)).select(
        part("before", F.lit(0), F.lit(""), F.col("conv_id"), F.size("turns"))
    )}
    sizes = {0: whole.count()} | {r["level"]: r["count"] for r in shared.groupBy("own.level").count().collect()}
    if len(sizes) > 1:
        held = whole.join(shared, same).select(part("before", F.col("own.level"), F.col("own.key"), no_id, F.col("own.at") + 1)).checkpoint()
        parts |= {n: held.where(F.col("level") == n) for n in sizes if n}

    def write(group: pd.DataFrame) -> pd.DataFrame:
        ids, positions, segments, members, after, names, offsets = [], [], [], [], [], [], []
        for (pack, segment, offset), rows in group.sort_values(["name", "conv_id"]).groupby(["after_pack", "after_segment", "offset"]):
            turns, last = prefix_tree([[(t["role"], t["text"]) for t in c] for c in rows["turns"]])
            new_ids, new_positions, new_segments, of_turn = write_tree(turns, ranks, trained_role)
            start, first = len(ids), len(segments)
            for s in new_segments:
                for x in (s, *s["attends"]):
                    x |= {k: v + start for k, v in x.items() if k in ("start", "stop", "text_start", "text_stop")}
            ids += new_ids
            positions += [p + int(offset) for p in new_positions]
            segments += new_segments
            before = {"pack": int(pack), "segment": int(segment)}
            if segment >= 0 and new_ids:
                after.append({"start": start, "stop": len(ids), **before})
            for conv_id, name, t in zip(rows["conv_id"], rows["name"], last):
                own = first + of_turn[t] if t else -1
                members.append({"conv_id": None if pd.isna(conv_id) else int(conv_id), "segment": own, "after": before})
                names.append(name)
                offsets.append(positions[segments[own]["stop"] - 1] + 1 if t else int(offset))
        return pd.DataFrame({
            "pack": group["pack"].head(1).to_numpy(), "level": group["level"].head(1).to_numpy(), "token_ids": [ids], "position_ids": [positions],
            "segments": [segments], "conversations": [members], "after": [after], "names": [names], "offsets": [offsets],
        })

    ends = messages.sparkSession.createDataFrame([], "key string, after_pack long, after_segment int, offset int")
    written, first_pack = [], 0
    for level in sorted(sizes, reverse=True):
        packs = math.ceil(sizes[level] / CONVERSATIONS_PER_PACK) or 1
        placed = salted_join(parts[level], ends, ["key"], "left", hot, ["following"]).select(
            (F.pmod(F.xxhash64("following"), F.lit(packs)) + first_pack).alias("pack"), "level", "name", "conv_id", "turns",
            F.coalesce("after_pack", F.lit(0)).alias("after_pack"), F.coalesce("after_segment", F.lit(-1)).alias("after_segment"),
            F.coalesce("offset", F.lit(0)).alias("offset"),
        )
        done = placed.groupBy("pack").applyInPandas(write, PACK_SCHEMA + ", names array<string>, offsets array<int>")
        if level:
            done = done.checkpoint()
            end = done.select("pack", F.explode(F.arrays_zip("names", "conversations", "offsets")).alias("end"))
            ends = ends.unionByName(end.select(
                F.col("end.names").alias("key"), F.col("pack").alias("after_pack"),
                F.col("end.conversations.segment").alias("after_segment"), F.col("end.offsets").alias("offset"),
            ))
        written.append(done.drop("names", "offsets"))
        first_pack += packs
    return reduce(DataFrame.unionByName, written)


def read_conversations(packs: DataFrame, ranks: bytes) -> DataFrame:
    """(conv_id, formatted, turns, trained) of every conversation in ``packs``, from its tokens alone.

    ``formatted`` is the text as a model sees it, ``turns`` the roles and texts
    in it, and ``trained`` all text under the loss mask, both without escapes.
    """
    checkpoint_root(packs.sparkSession)
    size = vocabulary_size(ranks)

    def text(ids: np.ndarray) -> str:
        marks = np.flatnonzero(ids >= size)
        out, at = [], 0
        for m in [*marks.tolist(), len(ids)]:
            out.append(decode_tokens(ranks, ids[at:m].tolist()).decode())
            if m < len(ids):
                out.append(MARKS[ids[m] - size])
            at = m + 1
        return "".join(out)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, ids, segments, members in zip(batch["pack"], batch["token_ids"], batch["segments"], batch["conversations"]):
                by_start = {s["start"]: s for s in segments}
                rows = []
                for member in members:
                    own = segments[member["segment"]] if member["segment"] >= 0 else None
                    path, trained = [], []
                    for part in [*own["attends"], own] if own else []:
                        at = part["start"]
                        while at < part["stop"]:
                            segment = by_start[at]
                            path.append(text(ids[at : segment["stop"]]))
                            if segment["trained"]:
                                trained.append(unescape(text(ids[segment["text_start"] : segment["text_stop"]])))
                            at = segment["stop"]
                    turns = [p.removeprefix(START).removesuffix(END).split(SPLIT) for p in path]
                    turns = [{"role": unescape(role), "text": unescape(body)} for role, body in turns]
                    after = member["after"] if member["after"]["segment"] >= 0 else {"pack": None, "segment": None}
                    rows.append((pack, member["segment"], after["pack"], after["segment"], member["conv_id"], "".join(path), turns, "".join(trained)))
                columns = ["pack", "segment", "after_pack", "after_segment", "conv_id", "formatted", "turns", "trained"]
                yield pd.DataFrame(rows, columns=columns).astype({"after_pack": "Int64", "after_segment": "Int32", "conv_id": "Int64"})

    schema = """pack long, segment int, after_pack long, after_segment int, conv_id long,
        formatted string, turns array<struct<role string, text string>>, trained string"""
    packs = packs.select("pack", "level", "token_ids", "segments", "conversations").checkpoint()
    levels = sorted({0} | {r["level"] for r in packs.select("level").distinct().collect()}, reverse=True)
    key, texts = ["after_pack", "after_segment"], ["formatted", "turns", "trained"]
    followed = packs.select(F.explode("conversations.after").alias("after")).where("after.segment >= 0")
    followed = followed.groupBy(F.col("after.pack").alias(key[0]), F.col("after.segment").alias(key[1])).agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(followed.checkpoint(), key, "n") if len(levels) > 1 else None
    before = None
    for level in levels:
        rows = packs.where(F.col("level") == level).drop("level").mapInPandas(read, schema)
        if before is not None:
            joined = salted_join(rows, before, key, "left", hot, ["conv_id", "pack", "segment"])
            rows = joined.select("pack", "segment", "conv_id", *(
                F.when(F.col(f"{c}_before").isNull(), F.col(c)).otherwise(F.concat(f"{c}_before", c)).alias(c) for c in texts
            ))
        if level:
            ends = rows.select(F.col("pack").alias(key[0]), F.col("segment").alias(key[1]), *(F.col(c).alias(f"{c}_before") for c in texts)).checkpoint()
            before = ends if before is None else before.unionByName(ends)
    return rows.select("conv_id", *texts)
