"""Sessions rebuilt from the event order, and summaries of recorded session ids.

A user's session starts at their first event, at every login (any status),
and at the event after a logout or a successful checkout. There is no
inactivity rule.

The running session number needs the user's events in order. An account with
more events than one task should order is cut into time ranges of about that
many events, however short these ranges are. Events are numbered within their
range, and a short table of ranges carries the session count and the state at
the boundary on to the next range. This table is broadcast, so events are
shuffled once to be numbered.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.predicates import epoch_micros, is_cart_event, is_successful_checkout, safe_ratio
from cartlens.operators.skew import DEFAULT_POLICY, SkewPolicy, dealt_out
from cartlens.sources.workspace import checkpoint_root

ORDER = ["timestamp", "source_file", "line_no"]


def _second() -> Column:
    return F.floor(epoch_micros("timestamp") / 1_000_000)


def time_ranges(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """(keys, second, time_range) for the seconds of users with more than ``policy.rows_per_task`` events.

    Each range holds about that many events. A single second is never cut.
    Events are added up by hour first, so no task orders all seconds of a user.
    There are few such users in any table, so they are broadcast. Other ``keys``
    than the user, such as those of a daily cart, are cut in the same way.
    """
    heavy = events.groupBy(*keys).count().where(F.col("count") > policy.rows_per_task).select(*keys)
    seconds = (
        events.join(F.broadcast(heavy), [*keys], "left_semi")
        .groupBy(*keys, _second().alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("hour", F.floor(F.col("second") / 3600))
    )

    def earlier(*within: str, by: str) -> Column:
        before = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(before), F.lit(0))

    hours = seconds.groupBy(*keys, "hour").agg(F.sum("n").alias("n"))
    hours = hours.select(*keys, "hour", earlier(*keys, by="hour").alias("before"))
    in_hour = seconds.withColumn("in_hour", earlier(*keys, "hour", by="second"))
    number = F.floor((F.col("before") + F.col("in_hour")) / policy.rows_per_task)
    return in_hour.join(hours, [*keys, "hour"]).select(*keys, "second", number.alias("time_range"))


def range_bounds(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """The :func:`time_ranges` as a stored table (keys, _range, _from, _until), with the first and last second of each."""
    checkpoint_root(events.sparkSession)
    return (
        time_ranges(events, policy, keys)
        .groupBy(*keys, F.col("time_range").alias("_range"))
        .agg(F.min("second").alias("_from"), F.max("second").alias("_until"))
        .checkpoint()
    )


def in_ranges(rows: DataFrame, ranges: DataFrame, how: str, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """``rows`` with the columns of their time range; there is a range for every ``policy.rows_per_task`` events at most."""
    found = F.broadcast(ranges.withColumnsRenamed({k: "_of_" + k for k in keys}))
    within = _second().between(F.col("_from"), F.col("_until"))
    for k in keys:
        within = within & (F.col(k) == F.col("_of_" + k))
    return rows.join(found, within, how).drop("_from", "_until", *["_of_" + k for k in keys])


def _numbered(events: DataFrame, policy: SkewPolicy) -> tuple[DataFrame, int]:
    """The events of :func:`numbered_events` with their ``_range``, by which they are dealt out, and their number."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    count = rows.count()
    cuts = range_bounds(rows, policy)
    login = F.coalesce(F.col("activity_type") == "login", F.lit(False))
    ender = F.coalesce(F.col("activity_type") == "logout", F.lit(False)) | is_successful_checkout()
    in_range = Window.partitionBy("user_id", "_range").orderBy(*ORDER)

    def starts(of: DataFrame) -> DataFrame:
        """Whether a session starts at each event, as far as its range tells; ``_after`` is null at the range's first event."""
        after = dealt_out(of, count, ["user_id", "_range"], policy).withColumn("_after", F.lag(ender).over(in_range))
        return after.withColumn("_start", (login | F.coalesce("_after", F.lit(False))).cast("int"))

    # Only the events of users with several ranges are read twice.
    ranges = (
        starts(in_ranges(rows, cuts, "inner"))
        .groupBy("user_id", "_range")
        .agg(
            F.sum("_start").alias("_starts"),
            F.max_by(ender, F.struct(*ORDER)).alias("_ends"),
            F.max(F.when(F.col("_after").isNull(), login)).alias("_opens"),
        )
    )
    of_user = Window.partitionBy("user_id").orderBy("_range")
    # A range's first event starts a session after an ender or as the user's first, unless it already counts as a login.
    first = (F.coalesce(F.lag("_ends").over(of_user), F.lit(True)) & ~F.col("_opens")).cast("int")
    before = F.coalesce(F.sum(F.col("_starts") + F.col("_first")).over(of_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = ranges.withColumn("_first", first).select("user_id", "_range", (before + F.col("_first")).alias("_offset"))
    cuts = cuts.join(offsets, ["user_id", "_range"]).checkpoint()

    running = F.sum("_start").over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opens = F.first(login).over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole_user = F.when(opens, 0).otherwise(1)
    numbered = (
        starts(in_ranges(rows, cuts, "left"))
        .select("*", running.alias("_running"), whole_user.alias("_whole"))
        .withColumn("session_no", (F.coalesce("_offset", "_whole") + F.col("_running")).cast("bigint"))
        .select(*events.columns, "_range", "session_no")
    )
    return numbered, count


def numbered_events(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Events of non-null user and time with ``session_no`` (1, 2, ... per user)."""
    return _numbered(events, policy)[0].drop("_range")


def _by_session(events: DataFrame, policy: SkewPolicy, totals: dict[str, tuple[Column, Callable[[str], Column]]]) -> DataFrame:
    """One row per session; each total has an aggregate for its events within a time range, and one that adds these up."""
    session = ["user_id", "session_no"]
    numbered, count = _numbered(events, policy)
    parts = numbered.groupBy(*session, "_range").agg(*[of_range.alias(name) for name, (of_range, _) in totals.items()])
    return dealt_out(parts, count, session, policy).groupBy(*session).agg(*[add(name).alias(name) for name, (_, add) in totals.items()])


def sessionize(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per rebuilt session: start, end, events, cart events and whether it holds a purchase."""
    return _by_session(
        events,
        policy,
        {
            "session_start": (F.min("timestamp"), F.min),
            "session_end": (F.max("timestamp"), F.max),
            "events": (F.count(F.lit(1)), F.sum),
            "cart_events": (F.count_if(is_cart_event()), F.sum),
            "purchased": (F.bool_or(is_successful_checkout()), F.bool_or),
        },
    )


def session_abandonment(events: DataFrame) -> DataFrame:
    """Per session start date: sessions with cart events, and those without a successful checkout."""
    shopping = sessionize(events).where(F.col("cart_events") > 0)
    return (
        shopping.groupBy(F.to_date("session_start").alias("session_date"))
        .agg(F.count(F.lit(1)).alias("shopping_sessions"), F.count_if(~F.col("purchased")).alias("abandoned_sessions"))
        .withColumn("rate", safe_ratio("abandoned_sessions", "shopping_sessions"))
    )


def checkout_latencies(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per session with a cart-add before its first successful checkout: seconds from the first add to it."""
    add = F.coalesce(F.col("activity_type") == "cart-add", F.lit(False))
    firsts = _by_session(
        events,
        policy,
        {
            "_checkout": (F.min(F.when(is_successful_checkout(), F.struct(*ORDER))), F.min),
            "_add": (F.min(F.when(add, F.struct(*ORDER))), F.min),
        },
    )
    return firsts.where(F.col("_add").isNotNull() & F.col("_checkout").isNotNull() & (F.col("_add") < F.col("_checkout"))).select(
        "user_id",
        "session_no",
        F.to_date("_checkout.timestamp").alias("checkout_date"),
        ((epoch_micros("_checkout.timestamp") - epoch_micros("_add.timestamp")) / 1e6).alias("latency"),
    )


def checkout_latency_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per checkout date: number of latencies and approximate median and 90th percentile."""
    return (
        checkout_latencies(events)
        .groupBy("checkout_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("latency", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("checkout_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def recorded_session_summary(events: DataFrame) -> DataFrame:
    """Per recorded session id: users, events, first and last time, length in seconds, purchase."""
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.bool_or(is_successful_checkout()).alias("purchased"),
        )
        .withColumn(
            "duration_seconds",
            (epoch_micros("session_end") - epoch_micros("session_start")) / 1e6,
        )
        .select("session_id", "users", "events", "session_start", "session_end", "duration_seconds", "purchased")
    )
