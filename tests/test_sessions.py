"""Session numbering does not depend on the time buckets that spread a user's events."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlens.operators import sessions
from cartlens.operators.skew import SkewPolicy
from cartlens.sources.tables import activity
from tests.compare import normalise
from tests.golden import busy_events, golden_events


def test_cutting_users_does_not_change_sessions(spark, odd_dir):
    events = activity(spark, odd_dir)
    whole, cut, finely_cut = (
        normalise([tuple(r) for r in sessions.sessionize(events, SkewPolicy(rows_per_task=n)).collect()]) for n in (10**9, 50, 1)
    )
    assert whole == cut == finely_cut


def test_busy_hour_is_spread(spark):
    """An account with all its events in one hour is ordered in ranges of bounded size."""
    rows = [(i, f"10:{i // 20:02d}", "bot", "login" if i % 7 == 0 else "cart-add", "success", "p1", 1, "1.00", None) for i in range(1, 1000)]
    events = golden_events(spark, rows)
    policy = SkewPolicy(rows_per_task=100)
    sizes = [r.n for r in sessions.time_ranges(events, policy).groupBy("time_range").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 10 and max(sizes) <= 6
    found = sessions.sessionize(events, policy).agg(F.count(F.lit(1)), F.sum("events")).first()
    assert tuple(found) == (1 + 999 // 7, 999)


def test_boundaries(spark):
    rows = [
        (1, "01:00", "x1", "cart-add", "success", "p1", 1, "10.00", None),
        (2, "01:01", "x1", "checkout", "success", None, None, None, None),
        (3, "05:00", "x1", "cart-add", "success", "p1", 1, "10.00", None),
        (4, "05:01", "x1", "login", "failed", None, None, None, "mfa_failed"),
        (5, "05:02", "x1", "logout", "success", None, None, None, None),
        (6, "09:00", "x1", "cart-add", "success", "p1", 1, "10.00", None),
    ]
    got = [(r.session_no, r.events, r.purchased) for r in sessions.sessionize(golden_events(spark, rows)).orderBy("session_no").collect()]
    assert got == [(1, 2, True), (2, 1, False), (3, 2, False), (4, 1, False)]


def test_a_busy_account_is_cut_into_small_ranges(spark):
    events = spark.range(900_000).select(F.lit("busy").alias("user_id"), F.timestamp_seconds(F.col("id") / 10).cast("timestamp_ntz").alias("timestamp"))
    assert sessions.time_ranges(events).select("time_range").distinct().count() == 5


def test_tasks_grow_with_the_events(spark):
    events = busy_events(spark, 900)
    policy = SkewPolicy(rows_per_task=50, shuffled_rows=50)
    sessionized, latencies = sessions.sessionize(events, policy), sessions.checkout_latencies(events, policy)
    for found, whole in ((sessionized, sessions.sessionize(events)), (latencies, sessions.checkout_latencies(events))):
        assert found.rdd.getNumPartitions() == 18
        assert normalise([tuple(r) for r in found.collect()]) == normalise([tuple(r) for r in whole.collect()])


def test_busy_accounts_are_found_without_moving_their_events(spark):
    """The events of one account are counted where they are read, not gathered in one task."""
    events = spark.range(1000).select(F.lit("busy").alias("user_id"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("timestamp"))
    plan = sessions.time_ranges(events, SkewPolicy(rows_per_task=100))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and all("broadcast" in line for line in plan.splitlines() if "LeftSemi" in line)
