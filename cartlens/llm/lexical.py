"""Ranked lexical search over impact-sorted posting lists that are only read in order."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.sources.workspace import checkpoint_root

#: Bytes of item texts that are searched in one run over the documents; more items take more runs.
ITEM_BYTES = 16 << 20
#: Postings read of every list before the first look at the bounds; each later look reads four times as deep.
FIRST_DEPTH = 64

#: Digits, letters and all bytes of non-ASCII characters stay, A-Z in lower case; every other byte becomes a blank.
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_TERM_BYTES = bytes(b if b > 127 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII digits and letters and of non-ASCII characters."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """A term's weight when ``holding`` of ``documents`` hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_impact(tf: np.ndarray, n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a score per unit of weight: more occurrences count less and less, long texts count less."""
    length = 10 + 90 * n * documents // total
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def no_random_access_ranking(
    lists: Sequence[tuple[int, np.ndarray, np.ndarray]], n_rows: int, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """(rows, scores, postings read) of every row that may be among the ``k`` best, with its whole score.

    Each list is (weight, rows, impacts), impacts falling. Lists are read in
    order, all to the same depth. What was read bounds a row's score from
    below; the last impact read of each list bounds what a row not met there
    may still gain. Once few rows have an upper bound that reaches the k-th
    best lower bound, the rest of the lists is read for these rows alone, so
    ties at the last rank stay whole. Scores stay exact below 2**53.
    """
    sizes = np.array([len(rows) for _, rows, _ in lists])
    score, depth, read = np.zeros(n_rows), FIRST_DEPTH, np.zeros(len(lists), int)
    while True:
        upto = np.minimum(sizes, depth)
        new = [(rows[a:b], weight * impacts[a:b]) for (weight, rows, impacts), a, b in zip(lists, read, upto)]
        score += np.bincount(np.concatenate([r for r, _ in new]), np.concatenate([s for _, s in new]), n_rows)
        read = upto
        if (read == sizes).all():
            possible = score > 0
            break
        last = np.array([w * impacts[b - 1] if b < len(impacts) else 0 for (w, _, impacts), b in zip(lists, read)])
        met = np.bincount(np.concatenate([rows[:b] for (_, rows, _), b in zip(lists, read)]), np.repeat(last, read), n_rows)
        limit = np.partition(score, n_rows - k)[n_rows - k] if n_rows > k else 0
        possible = score + last.sum() - met >= max(limit, 1)
        if np.count_nonzero(possible) <= 4 * k:
            for (weight, rows, impacts), b in zip(lists, read):
                at = np.flatnonzero(possible[rows[b:]]) + b
                score[rows[at]] += weight * impacts[at]
            possible &= score > 0
            break
        depth *= 4
    rows = np.flatnonzero(possible)
    return rows, score[rows].astype(np.int64), int(read.sum())


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, term, tf) for every document with a term: their number, and which of ``vocabulary`` occur how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                counts = Counter(text_terms(text))
                held = [(vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys()]
                out.append((doc_id, counts.total(), [t for t, _ in held], [c for _, c in held]))
            yield pd.DataFrame(out, columns=["doc_id", "n", "term", "tf"]).query("n > 0")

    texts = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInPandas(count, "doc_id string, n long, term array<int>, tf array<int>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents for every item, ties to the smaller doc_id.

    ``documents`` is (doc_id, text), ``items`` is (item_id, text). Document
    statistics cover all documents. Items of one item_id are one item with the
    terms of all their texts. Items without terms find nothing, nor do those
    without an item_id; a document without a doc_id counts in the statistics
    and is never returned; rows that repeat a doc_id are ranked each.

    The items are cut into runs of bounded size, whose terms every task knows.
    Each task sorts the postings of its documents by impact and reads them in
    order; the best of all tasks are merged.
    """
    checkpoint_root(documents.sparkSession)
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    runs = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES) or 1
    found = [_search_run(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(runs)) == run), k) for run in range(runs)]
    merged = found[0]
    for other in found[1:]:
        merged = merged.unionByName(other)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_run(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of every task for a bounded number of items."""
    item_terms: dict[int, set[bytes]] = defaultdict(set)
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        item_terms[item_id].update(text_terms(bytes(text)))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*item_terms.values())))}
    asked = {item: sorted(vocabulary[t] for t in terms) for item, terms in item_terms.items() if terms}

    counts = term_counts(documents, vocabulary).checkpoint()
    n_documents, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holding in counts.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(n_documents, holding)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = batch["term"].map(len).to_numpy()
            if not held.sum():
                continue
            row, term = np.repeat(np.arange(len(batch)), held), np.concatenate(batch["term"].to_numpy())
            tf, n = np.concatenate(batch["tf"].to_numpy()).astype(np.int64), np.repeat(batch["n"].to_numpy(), held)
            impact = term_impact(tf, n, n_documents, total)
            order = np.lexsort((row, -impact, term))
            row, impact = row[order], impact[order]
            start = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))
            ids = batch["doc_id"].to_numpy()
            for item, wanted in asked.items():
                lists = [(weights[t], row[start[t] : start[t + 1]], impact[start[t] : start[t + 1]]) for t in wanted if start[t] < start[t + 1]]
                if lists:
                    rows, scores, _ = no_random_access_ranking(lists, len(batch), k)
                    best = np.lexsort((ids[rows], -scores))[:k]
                    yield pd.DataFrame({"item_id": item, "doc_id": ids[rows[best]], "score": scores[best]})

    return counts.where("doc_id is not null").mapInPandas(rank, "item_id long, doc_id long, score long")
