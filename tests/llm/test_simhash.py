"""SimHash components against a direct comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from cartlens.llm import simhash
from cartlens.operators.components import connected_components


def fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], radius: int = 3) -> list[int]:
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(1)
    words = ["Wörter", "red", "Green", "BLUE", "one", "two", "three", " x", "y"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 9))) for _ in range(60)]
    long = [draw.choice(words) + str(i) for i in range(3000)]
    texts += [" ".join(long), " ".join([*long[:-1], "changed"]), " ".join(long), None, "", " \t\n", "red", "RED"]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 5), (None, "red", "clash", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, text_hash string, component_id int")
    got = simhash.near_duplicates(table).collect()
    assert len(got) == len(rows)
    prints = [fingerprint(t) for t in texts]
    root = components(prints)
    for r in got:
        i = r.doc_id if r.doc_id is not None else texts.index("red")
        assert r.fingerprint % (1 << 64) == prints[i]
        assert r.component_id == root[i]

    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert simhash.near_duplicates(table.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(table.limit(0)).count() == 0


def test_block_links_connect_what_is_near():
    draw = np.random.default_rng(2)
    centres = draw.integers(0, 1 << 62, 6)
    prints = np.concatenate([c ^ (1 << draw.integers(0, 63, 50)) ^ (1 << draw.integers(0, 63, 50)) for c in centres])
    keys = np.repeat([1, 1, 2, 3, 4, 5], 50)
    root = np.arange(len(prints))
    for i, j in zip(*simhash.block_links(keys, prints, 3)):
        assert keys[i] == keys[j] and int(prints[i] ^ prints[j]).bit_count() <= 3
        root[root == max(root[i], root[j])] = min(root[i], root[j])
    expected = []
    for key in np.unique(keys):
        at = np.flatnonzero(keys == key)
        expected += [at[0] + r for r in components([int(x) for x in prints[at]])]
    assert root.tolist() == expected


def test_blocks_beyond_the_radius_are_abandoned(monkeypatch):
    compared = []
    add = simhash._add_planes
    monkeypatch.setattr(simhash, "_add_planes", lambda counter, planes, limit: compared.append(planes.size) or add(counter, planes, limit))
    draw = np.random.default_rng(3)
    for n in (2, 3, 9, 17, 100):
        prints = draw.integers(-(1 << 63), 1 << 63, n)
        compared.clear()
        assert not len(simhash.block_links(np.zeros(n, int), prints, 3)[0])
        everything = sum(64 * -(-(n - shift) // 8) for shift in range(1, n))
        assert sum(compared) < 0.5 * everything
    # One near pair keeps only its own eight pairs in the comparison.
    prints = np.r_[prints, prints[0] ^ 1]
    compared.clear()
    assert len(simhash.block_links(np.zeros(101, int), prints, 3)[0]) == 1
    assert sum(compared) < 0.5 * sum(64 * -(-(101 - shift) // 8) for shift in range(1, 101))


def test_hot_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "ROWS_PER_BLOCK", 8)
    prints = [1 << i for i in range(40)] + [(1 << 63) - 1]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = connected_components(simhash.fingerprint_links(table), "a", "b").collect()
    assert {r.node for r in found} == set(prints[:40]) and {r.component for r in found} == {1}
