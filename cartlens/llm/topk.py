"""Exact top-k inner-product search that reads sorted lists in order and stops by score bounds."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.sources.workspace import checkpoint_root

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
#: The first queries of a block look at the bounds after each of so many equal parts of the lists, and show when to look for the others.
PROBES, PARTS = 16, 32


def no_random_access_top_k(
    queries: np.ndarray, own_rows: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of each query's ``k`` best vectors, ties to the smaller vector row, and the share of the lists that each query read.

    Each dimension has its values sorted from the top, for positive query
    weights, and from the bottom, for negative ones. These lists are only read
    in order. A value not read yet lies between the last one read and the end
    of its list, which bounds every vector's score from both sides. A query is
    finished once few vectors have an upper bound that reaches its k-th best
    lower bound; only their scores are then resolved. ``own_rows`` is the row
    of each query among ``vectors``, or -1; it is no candidate.

    Every look at the bounds costs as much as a product with all vectors. So
    only PROBES queries look often; the others look where half of these, and
    where all of them, were finished, and at the end of the lists.
    """
    n, k = len(vectors), min(k, len(vectors))
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(np.float64)
    down = np.argsort(-vectors, axis=0, kind="stable")
    order = np.hstack([down, down[::-1]])
    values = np.take_along_axis(np.hstack([vectors, vectors]).astype(np.float64), order, axis=0)
    lists = np.arange(values.shape[1])
    depth_read = np.zeros(len(queries), int)
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, vectors.dtype))]

    def read_lists(waiting: np.ndarray, looks: Sequence[int]) -> None:
        known, unread, read = np.repeat(values[-1:], n, axis=0), np.ones(values.shape, bool), 0
        for depth in looks:
            if not len(waiting):
                return
            known[order[read:depth], lists] = values[read:depth]
            unread[order[read:depth], lists] = False
            read = depth
            lower = weights[waiting] @ known.T
            upper = lower if depth == n else weights[waiting] @ np.where(unread, values[depth - 1], known).T
            has_own = np.flatnonzero(own_rows[waiting] >= 0)
            for bound in (lower, upper):
                bound[has_own, own_rows[waiting][has_own]] = -np.inf
            limit = np.partition(lower, n - k, axis=1)[:, n - k]
            candidates = upper >= limit[:, None]
            done = (candidates.sum(1) <= 8 * k) | (depth == n)
            for i in np.flatnonzero(done):
                rows = np.flatnonzero(candidates[i])
                scores = vectors[rows] @ queries[waiting[i]]
                best = np.lexsort((rows, -scores))
                best = best[rows[best] != own_rows[waiting[i]]][:k]
                found.append((np.full(len(best), waiting[i]), rows[best], scores[best]))
            depth_read[waiting[done]] = depth
            waiting = waiting[~done]

    probes, others = np.split(np.arange(len(queries)), [PROBES])
    read_lists(probes, sorted({-(-n * part // PARTS) for part in range(1, PARTS + 1)}))
    if len(others):
        read_lists(others, sorted({int(np.sort(depth_read[probes])[len(probes) // 2]), int(depth_read[probes].max()), n}))
    return *(np.concatenate(x) for x in zip(*found)), depth_read / n


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); one vector for each vec_id.

    Rows without an id or a vector, and vectors with a null or non-finite
    component, are left out. Of several vectors of one id the smallest counts.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .groupBy("vec_id").agg(F.min(F.transform(x, lambda v: F.floor(v * scale))).alias("vector"))
    )


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best other vectors for each query, ties to the smaller vec_id.

    ``vectors`` is (vec_id, vector) with whole numbers; vectors of different
    length are not compared. Queries and vectors are cut into blocks of bounded
    size, each pair of blocks is searched in a task of its own, and the best of
    all blocks are merged. A query without other vectors has no rows.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vector", is_query.alias("is_query")).checkpoint()
    total, asked = vectors.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    v_blocks, q_blocks = math.ceil(total / VECTORS_PER_BLOCK) or 1, math.ceil(asked / QUERIES_PER_BLOCK) or 1

    def blocks(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    size = F.size("vector").alias("size")
    left = vectors.where("is_query").select("vec_id", "vector", size, blocks(q_blocks).alias("q"), every(v_blocks).alias("v"))
    right = vectors.select("vec_id", "vector", size, every(q_blocks).alias("q"), blocks(v_blocks).alias("v"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        block = block.sort_values("vec_id")
        ids, query_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        own = np.where(ids[at] == query_ids, at, -1)
        q, v, score, _ = no_random_access_top_k(np.stack(asked["vector"]), own, np.stack(block["vector"]), k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": score})

    key = ["size", "q", "v"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
