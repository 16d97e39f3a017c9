"""Approximate reports meet their error bounds; pair counts and models check out against brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from cartlens.operators import approx, pairs, reports, sessions
from cartlens.operators.skew import SkewPolicy
from cartlens.schemas import ACTIVITY_SCHEMA, CUSTOMER_MASTER_SCHEMA
from cartlens.sources.tables import activity
from tests.golden import event_tuples


def _within_rank(values: list, got, q: float, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_daily_active_users_within_five_percent(spark, odd_dir):
    events = activity(spark, odd_dir)
    exact = {r[0]: r[1] for r in events.groupBy("landing_date").agg(F.count_distinct("user_id")).collect()}
    for r in approx.approx_daily_active_users(events).collect():
        assert abs(r.users_estimate - exact[r.landing_date]) <= 0.05 * exact[r.landing_date]


def test_cart_value_quantiles_rank_error(spark, odd_dir):
    events = activity(spark, odd_dir)
    values = defaultdict(list)
    for r in reports.cart_segments(events).collect():
        values[r.landing_date].append(r.total_cart_price)
    got = approx.approx_cart_value_quantiles(events).collect()
    assert {r.landing_date for r in got} == set(values)
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(values[r.landing_date], v, q, 0.01)


def test_checkout_latency_quantiles_rank_error(spark, odd_dir):
    events = activity(spark, odd_dir)
    lat = defaultdict(list)
    for r in sessions.checkout_latencies(events).collect():
        lat[r.checkout_date].append(r.latency)
    for r in sessions.checkout_latency_quantiles(events).collect():
        assert r.n == len(lat[r.checkout_date])
        assert _within_rank(lat[r.checkout_date], r.p50, 0.5, 0.01)
        assert _within_rank(lat[r.checkout_date], r.p90, 0.9, 0.01)


def test_frequent_products_meet_support(spark, odd_dir):
    events = activity(spark, odd_dir)
    lines = pairs.abandoned_lines(events, known_users=False).collect()
    count = defaultdict(int)
    for r in lines:
        count[r.product_id] += 1
    n = len(lines)
    got = {r.product_id: r.lines_estimate for r in approx.frequent_abandoned_products(events, 0.01).collect()}
    assert {p for p, c in count.items() if c >= 0.01 * n} <= set(got)
    assert all(count[p] >= 0.009 * n and abs(c - count[p]) <= 0.001 * n for p, c in got.items())


def test_pairs_small_blocks_equal_brute_force(spark, odd_dir):
    events = activity(spark, odd_dir)
    carts = defaultdict(set)
    for r in pairs.abandoned_lines(events).collect():
        carts[(r.landing_date, r.user_id)].add(r.product_id)
    expected = defaultdict(int)
    for items in carts.values():
        ordered = sorted(items)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                expected[(a, b)] += 1
    got = pairs.co_abandoned_pairs(events, carts_per_chunk=40, products_per_block=7).collect()
    assert {(r.product_a, r.product_b): r.carts for r in got} == dict(expected)
    # Carts above two products take the block product, the rest list their pairs; carts above
    # two lines count as hot and are split over salts when their sizes are joined back.
    tiny = SkewPolicy(rows_per_task=2)
    mixed = pairs.co_abandoned_pairs(
        events, carts_per_chunk=40, products_per_block=7, max_listed_cart=2, policy=tiny
    ).collect()
    assert {(r.product_a, r.product_b): r.carts for r in mixed} == dict(expected)
    blocks_only = pairs.co_abandoned_pairs(events, carts_per_chunk=40, products_per_block=7, max_listed_cart=0).collect()
    assert {(r.product_a, r.product_b): r.carts for r in blocks_only} == dict(expected)


def _planted(spark):
    """Made-up shoppers: 'steady' users abandon every cart, 'buyers' check out every time."""
    data, cust = [], []
    landed = dt.datetime(2026, 5, 1)
    for u in range(60):
        user = f"user{u:03d}"
        abandons = u % 2 == 0
        cust.append((user, user, None, None, None, "Mobile" if abandons else "Desktop", "EU", None, "f", landed))
        for day in range(1, 9):
            when = dt.date(2026, 6, day)
            day_rows = [(1, "10:00", user, "cart-add", "success", "p1", 2 + (u % 3), "20.00", None)]
            if not abandons:
                day_rows.append((2, "10:05", user, "checkout", "success", None, None, None, None))
            data.extend(event_tuples(day_rows, day=when, file=f"raw/202606{day:02d}/{user}.json"))
    events = spark.createDataFrame(data, ACTIVITY_SCHEMA)
    return events, spark.createDataFrame(cust, CUSTOMER_MASTER_SCHEMA)
