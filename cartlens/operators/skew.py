"""Skew-safe equi-joins of event-sized data with per-key lookup tables.

One automated account can produce a large share of all events. A plain
shuffle join on its key would send all of its rows to one task, and a
window partitioned by that key would sort them in one task. Instead, keys
whose row count exceeds a threshold are "hot": their rows are spread over
several salt values on the large side, and the lookup rows of those keys are
replicated once per salt value on the small side. Cold keys keep salt 0, so
the small side grows only by the number of extra salts of hot keys.

The hot-key list is counted before it is used: a short list is broadcast, a
longer one is joined like any other table.

Cold keys share tasks, and a session has a fixed number of these for each
shuffle. :func:`dealt_out` takes more of them for a large table, so that a
task's rows do not grow with the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"
NULL_SALTS = 1024


@dataclass(frozen=True)
class SkewPolicy:
    """How hot keys are detected and split.

    rows_per_task: rows of one key that one task should receive. An event with
        all its columns takes about half a kilobyte while it is sorted.
    max_broadcast_keys: longest list of hot keys that is broadcast.
    shuffled_rows: rows of all keys together that one task should receive.
    """

    rows_per_task: int = 200_000
    max_broadcast_keys: int = 100_000
    shuffled_rows: int = 500_000


DEFAULT_POLICY = SkewPolicy()


def dealt_out(rows: DataFrame, count: int, keys: Sequence[str], policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """``rows``, about ``count`` of them, dealt out by ``keys`` to enough tasks.

    They are left as they are if the session's number of shuffle partitions is
    enough; the next step by these keys then shuffles them as usual.
    """
    tasks = math.ceil(count / policy.shuffled_rows)
    enough = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows if enough else rows.repartition(tasks, *keys)


def total_rows(counts: DataFrame, count_col: str) -> int:
    """The number of rows counted by a stored table with one row per key."""
    return counts.agg(F.sum(count_col)).first()[0] or 0


def hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Keys of ``counts`` heavy enough to split, with the number of salts for each.

    ``counts`` has one row per key and the key's row count in ``count_col``. It
    is read here to count the hot keys, so it should be a stored table.
    """
    hot = counts.where(F.col(count_col) > policy.rows_per_task).select(
        *keys, F.ceil(F.col(count_col) / F.lit(policy.rows_per_task)).cast("int").alias(SALTS)
    )
    short = hot.limit(policy.max_broadcast_keys + 1).count() <= policy.max_broadcast_keys
    return F.broadcast(hot) if short else hot


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: DataFrame,
    spread_by: Sequence[str],
    keep_salts: bool = False,
    count: int = 0,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, splitting the hot keys listed in ``hot``.

    ``spread_by`` are columns of ``big`` whose hash picks a row's salt; it must
    be deterministic so that a recomputed task sends each row to the same place.
    ``how`` is 'inner' or 'left' (rows of ``big`` are preserved). Rows with a
    null key match nothing and are spread over many salts.
    ``keep_salts`` keeps the number of salts of each row's key as ``_salts``
    (null for keys that are not hot). ``count`` is about the number of rows of
    ``big``; a large table is dealt out to more tasks, see :func:`dealt_out`.
    """
    keys = list(keys)
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    salts = F.when(no_key, F.lit(NULL_SALTS)).otherwise(F.coalesce(F.col(SALTS), F.lit(1)))
    salt_of_row = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), salts).cast("int")
    big_s = big.join(hot, keys, "left").withColumn(SALT, salt_of_row)
    if not keep_salts:
        big_s = big_s.drop(SALTS)
    small_s = (
        small.join(hot, keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)))
        .drop(SALTS)
    )
    return dealt_out(big_s, count, keys + [SALT], policy).join(small_s, keys + [SALT], how).drop(SALT)
