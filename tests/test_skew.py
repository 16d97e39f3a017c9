"""Salting hot keys changes the plan, never the result."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlens.operators import carts, orders, reports
from cartlens.operators.skew import SkewPolicy, dealt_out, hot_keys, salted_join
from cartlens.sources.tables import activity, customers
from tests.compare import normalise
from tests.golden import busy_events

# Tiny thresholds so that every busy cart and line is treated as hot.
FORCED = SkewPolicy(rows_per_task=3)


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_hot_keys_do_not_depend_on_the_other_keys(spark):
    counts = spark.createDataFrame([(f"k{i}", i) for i in range(1, 101)], "k string, rows long")
    for longest in (5, 100_000):
        hot = hot_keys(counts, ["k"], "rows", SkewPolicy(rows_per_task=10, max_broadcast_keys=longest))
        got = {r.k: r._salts for r in hot.collect()}
        assert len(got) == 90 and got["k100"] == 10 and got["k11"] == 2
        # Only a list of bounded length is broadcast.
        assert ("broadcast" in hot._jdf.queryExecution().logical().toString()) == (longest > 90)


def test_salted_join_keeps_every_row(spark):
    big = spark.range(1000).select((F.col("id") % 3).cast("string").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([("0", "zero"), ("1", "one"), ("1", "uno")], "k string, name string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    hot = hot_keys(counts, ["k"], "rows", SkewPolicy(rows_per_task=50))
    salted = salted_join(big, small, ["k"], "left", hot, ["v"])
    plain = big.join(small, ["k"], "left")
    assert _rows(salted.select("k", "v", "name")) == _rows(plain.select("k", "v", "name"))


def test_tasks_grow_with_the_table(spark):
    rows = spark.range(1000)
    assert dealt_out(rows, 1000, ["id"], SkewPolicy(shuffled_rows=20)).rdd.getNumPartitions() == 50
    assert dealt_out(rows, 1000, ["id"], SkewPolicy(shuffled_rows=200)) is rows


def test_cart_rows_of_a_large_table_meet_their_carts_in_more_tasks(spark):
    events = busy_events(spark, 900)
    policy = SkewPolicy(shuffled_rows=50)
    for scope in ("day", "all"):
        few, many = (carts.abandoned_events(events, scope, policy=p) for p in (SkewPolicy(), policy))
        assert many.rdd.getNumPartitions() == 18
        assert _rows(many) == _rows(few)


def test_rows_of_many_lines_meet_their_resets_in_more_tasks(spark):
    events = busy_events(spark, 900)
    for scope in ("day", "all"):
        rows = carts.abandoned_rows(events, scope, policy=SkewPolicy(rows_per_task=100))
        few, many = (carts.open_cart_lines(rows, scope, p) for p in (SkewPolicy(), SkewPolicy(shuffled_rows=5)))
        assert many.rdd.getNumPartitions() == -(-rows.where("product_id is not null").count() // 5) > 8
        assert _rows(many) == _rows(few) != []


def test_reports_equal_with_forced_salting(spark, odd_dir):
    events = activity(spark, odd_dir)
    cust = customers(spark, odd_dir)
    assert _rows(reports.promotion_report(events, cust, policy=FORCED)) == _rows(reports.promotion_report(events, cust))
    assert _rows(carts.flag_cart_events(events, policy=FORCED)) == _rows(carts.flag_cart_events(events))
    assert _rows(reports.enriched_events(events, cust, with_flag=True, policy=FORCED)) == _rows(
        reports.enriched_events(events, cust, with_flag=True)
    )


def test_results_survive_repartitioning(spark, small_dir):
    events = activity(spark, small_dir)
    shuffled = events.repartition(7, "source_file")
    assert _rows(carts.open_cart_lines(carts.abandoned_events(shuffled))) == _rows(
        carts.open_cart_lines(carts.abandoned_events(events))
    )


def test_many_days_equal_union_of_single_days(spark, small_dir):
    events = activity(spark, small_dir)
    cust = customers(spark, small_dir)
    days = [r[0] for r in events.select("landing_date").distinct().collect()][:3]
    together = reports.promotion_report(events.where(F.col("landing_date").isin(days)), cust)
    separate = None
    for d in days:
        one = reports.promotion_report(events.where(F.col("landing_date") == d), cust)
        separate = one if separate is None else separate.unionByName(one)
    assert _rows(together) == _rows(separate)


def test_only_lines_with_a_reset_are_looked_up(spark):
    rows = spark.createDataFrame(
        [("a", "p", "cart-add", 1), ("a", "q", "cart-add", 2), ("a", "q", "cart-update", 3), ("b", "p", "cart-remove", None)],
        "user_id string, product_id string, activity_type string, at int",
    ).selectExpr("*", "timestamp_ntz'2026-05-01 10:00:00' + make_dt_interval(0, at) AS timestamp", "'f' AS source_file", "1L AS line_no")
    state = carts._line_state(rows, ["user_id", "product_id"], ["timestamp"])
    assert [(r.user_id, r.product_id) for r in state.collect()] == [("a", "q")]


def test_purchases_of_a_busy_account_are_found_across_its_time_ranges(spark):
    events = busy_events(spark, 900)
    cut = orders.purchased_lines(events, SkewPolicy(rows_per_task=3, shuffled_rows=50))
    assert cut.count() > 100
    assert _rows(cut) == _rows(orders.purchased_lines(events))


def test_lines_without_salts_are_shuffled_once(spark):
    rows = spark.range(10).selectExpr(
        "'a' AS user_id", "'p' AS product_id", "if(id = 4, 'cart-update', 'cart-add') AS activity_type", "1L AS quantity", "1.5BD AS cart_price",
        "timestamp_ntz'2026-05-01 10:00:00' + make_dt_interval(0, 0, int(id)) AS timestamp", "'f' AS source_file", "id AS line_no",
    )
    totals = carts.line_totals(rows, ["user_id"])
    assert [r.final_quantity for r in totals.collect()] == [6]
    assert totals._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
