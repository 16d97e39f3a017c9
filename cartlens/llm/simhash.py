"""Near duplicates by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.columns import unused
from cartlens.operators.components import connected_components
from cartlens.sources.workspace import checkpoint_root

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
ROWS_PER_BLOCK = 4096
PLANES_AT_ONCE = 8


def text_fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set
    if more than half of the shingle hashes have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(w) for w in zip(*(words[i:] for i in range(shingle)))]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[i : i + SHINGLES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row; ``text_hash`` tells rows of one doc_id apart."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text").cast("binary")).alias("fingerprint")
    )


def shared_bits(radius: int) -> list[list[tuple[int, int]]]:
    """Bit ranges such that two fingerprints within ``radius`` agree on all ranges of at least one entry.

    The 64 bits are cut into radius + 2 ranges; differing bits touch at most
    ``radius`` of them, so at least two ranges are equal.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    return [list(pair) for pair in combinations(zip(edges, edges[1:]), 2)]


def block_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect fingerprints of one key within ``radius`` bits; rows must be sorted by key.

    The block is stored as 64 bit planes, one bit a row. For every distance d
    between rows, whole planes are compared with themselves shifted by d rows,
    and a carry-save counter of two bits and an overflow bit counts the
    differing planes of eight pairs a byte at once. A block of eight pairs is
    abandoned as soon as all its counters have overflowed. Returned are the row numbers of a
    spanning forest, not all pairs.
    """
    size = np.diff(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]))
    left_in_key = np.concatenate([np.arange(n, 0, -1) for n in size]) if len(size) else np.zeros(0, int)
    root = np.arange(len(keys))
    rows = np.flatnonzero(left_in_key > 1)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    links: list[tuple[int, int]] = []
    shift = 1
    while len(rows):
        planes, shifted = np.packbits(bits[:, rows], axis=1), np.packbits(bits[:, rows + shift], axis=1)
        count = _carry_save_counts(planes, shifted, radius, len(rows))
        near = np.unpackbits(~count, count=len(rows)).astype(bool)
        a, b = rows[near], rows[near] + shift
        for i, j in zip(*(x[root[a] != root[b]].tolist() for x in (a, b))):
            ri, rj = _find(root, i), _find(root, j)
            if ri != rj:
                root[max(ri, rj)] = min(ri, rj)
                links.append((i, j))
        while not np.array_equal(up := root[root], root):
            root = up
        shift += 1
        rows = rows[left_in_key[rows] > shift]
    pairs = np.array(links, dtype=int).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _carry_save_counts(planes: np.ndarray, shifted: np.ndarray, radius: int, pairs: int) -> np.ndarray:
    """One bit for each of ``pairs`` pairs, set where more than ``radius`` planes differ.

    Bits past the last pair are set from the start. After every few planes,
    bytes with all bits set are taken out of the comparison.
    """
    over = np.packbits(np.arange(8 * planes.shape[1]) >= pairs)
    blocks = np.arange(len(over))
    counter = np.zeros(((radius + 1).bit_length(), len(over)), np.uint8)
    for start in range(0, BITS, PLANES_AT_ONCE):
        some = slice(start, start + PLANES_AT_ONCE)
        over[blocks] |= _add_planes(counter, planes[some, blocks] ^ shifted[some, blocks], radius + 1)
        still = over[blocks] != 255
        blocks, counter = blocks[still], counter[:, still]
        if not len(blocks):
            break
    return over


def _add_planes(counter: np.ndarray, differing: np.ndarray, limit: int) -> np.ndarray:
    """Add bit planes to the digits of ``counter``; returns a bit for each count that was at ``limit`` after some plane."""
    over = np.zeros(counter.shape[1], np.uint8)
    for carry in differing:
        for digit in counter:
            digit[:], carry = digit ^ carry, digit & carry
        reached = np.full_like(over, 255)
        for k, digit in enumerate(counter):
            reached &= digit if limit >> k & 1 else ~digit
        over |= reached
    return over


def _find(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = root[i]
    return int(i)


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` differing bits.

    Each fingerprint goes to one group for every pair of bit ranges. A group of
    more than ROWS_PER_BLOCK fingerprints is cut into blocks, and every two
    blocks of it are compared in a group of their own.
    """
    fp = F.col("fingerprint")
    keys = []
    for i, ranges in enumerate(shared_bits(radius)):
        mask = sum(((1 << b) - (1 << a)) for a, b in ranges)
        mask -= (mask >> (BITS - 1)) << BITS
        keys.append(F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(mask))))
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / ROWS_PER_BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    groups = (
        keyed.join(sizes.select("key", blocks.alias("blocks")), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = np.searchsorted(batch["key"].to_numpy(), batch["key"].iloc[-1]) if len(batch) else 0
            rest = batch.iloc[last:]
            yield linked(batch.iloc[:last])
        if rest is not None:
            yield linked(rest)

    def linked(batch: pd.DataFrame) -> pd.DataFrame:
        prints = batch["fingerprint"].to_numpy("int64")
        i, j = block_links(batch["key"].to_numpy("int64"), prints, radius)
        return pd.DataFrame({"a": prints[i], "b": prints[j]})

    return groups.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, keep_id, keep_hash) for every row of ``documents``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    linked rows share a component. ``component_id`` is the smallest doc_id of
    the component (null if all are null); (keep_id, keep_hash) names its first
    row. Null and empty texts have fingerprint 0 and are linked like any other;
    rows that repeat a doc_id stay separate rows; an empty table gives none.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, shingle).checkpoint()
    # Struct order puts null ids first, so ids are compared behind a null flag.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    linked = connected_components(fingerprint_links(prints, radius), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("keep"))
    return (
        prints.join(grouped.select("fingerprint", "component").join(kept, "component"), "fingerprint")
        .select(
            "doc_id", "text_hash", "fingerprint",
            F.col("keep.doc_id").alias("component_id"),
            F.col("keep.doc_id").alias("keep_id"), F.col("keep.text_hash").alias("keep_hash"),
        )
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``documents`` without near duplicates: the first row of each component stays.

    All columns are kept, whatever their names. Of rows equal in doc_id and text one stays.
    """
    text_hash, keep_id, keep_hash = unused(documents, "text_hash", "keep_id", "keep_hash")
    groups = near_duplicates(documents.select("doc_id", "text"), shingle, radius)
    first = groups.select(F.col("keep_id").alias(keep_id), F.col("keep_hash").alias(keep_hash)).distinct()
    rows = documents.withColumn(text_hash, F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(first[keep_id]) & (rows[text_hash] == first[keep_hash])
    return rows.join(first, same, "left_semi").dropDuplicates(["doc_id", text_hash]).drop(text_hash)
