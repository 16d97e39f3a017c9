"""The cart rules on a hand-built day whose expected results follow from the rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cartlens.operators import carts, insights, reports, sessions
from tests.golden import golden_customers, golden_events


@pytest.fixture(scope="module")
def events(spark):
    return golden_events(spark)


@pytest.fixture(scope="module")
def customers(spark):
    return golden_customers(spark)


def _totals(df):
    return {r.user_id: (r.total_quantity, r.total_cart_price) for r in df.collect()}


def test_row_counts(events, customers):
    assert carts.flag_cart_events(events, lossless=True).count() == 21
    assert carts.abandoned_events(events).count() == 17
    assert carts.flag_cart_events(events).count() == 20
    assert carts.open_cart_lines(carts.abandoned_events(events)).count() == 13
    assert reports.promotion_report(events, customers).count() == 9
    assert reports.enriched_events(events, customers).count() == 25
    assert sessions.sessionize(events).count() == 16


def test_promotion_report(events, customers):
    got = {
        r.user_id: (r.total_quantity, r.total_cart_price, r.cart_status, r.price_bucket)
        for r in reports.promotion_report(events, customers).collect()
    }
    d = Decimal
    assert got == {
        "u01": (3, d("100.00"), "Abandoned", "Bucket5"),
        "u02": (2, d("100.01"), "Abandoned", "Bucket10"),
        "u04": (2, d("60.01"), "Abandoned", "Bucket5"),
        "u05": (3, d("80.00"), "Abandoned", "Bucket5"),
        "u06": (0, d("250.00"), "Active", "Not_Eligible"),
        "u07": (2, d("250.00"), "Abandoned", "Bucket10"),
        "u08": (4, d("40.00"), "Abandoned", "Bucket5"),
        "u12": (2, d("0.50"), "Abandoned", "Not_Eligible"),
        "u13": (1, d("250.00"), "Active", "Not_Eligible"),
    }


def test_trend_totals(events, customers):
    d = Decimal
    assert _totals(reports.trend_totals(events)) == {
        "u01": (3, d("100.00")), "u02": (2, d("100.01")), "u03": (3, d("40.00")), "u04": (4, d("120.01")),
        "u05": (3, d("80.00")), "u06": (0, d("250.00")), "u07": (2, d("250.00")), "u08": (4, d("40.00")),
        "u09": (2, d("40.00")), "u11": (2, d("40.00")), "u12": (2, d("0.50")), "u13": (1, d("250.00")),
    }
    enriched = {r.user_id for r in reports.enriched_events(events, customers).collect()}
    assert "u11" not in enriched and "u10" not in enriched


def test_options(events, customers):
    line_value = _totals(carts.cart_totals(carts.abandoned_events(events), value_mode="line_value"))
    assert line_value["u01"][1] == Decimal("140.00")
    assert line_value["u05"][1] == Decimal("120.00")
    lossless = _totals(carts.cart_totals(carts.flag_cart_events(events, lossless=True)))
    assert lossless["u04"] == (9, Decimal("160.01"))
    success_only = carts.abandoned_events(events, include_failed=False)
    assert success_only.where("user_id = 'u07'").count() == 0


def test_tied_reset_takes_earlier_line(events):
    reset = carts.latest_cart_reset(carts.abandoned_events(events)).where("user_id = 'u08'").collect()
    assert [(r.reset_action, r.reset_quantity) for r in reset] == [("cart-update", 4)]


def test_insights(events, customers):
    by_region = {r.region: (r.abandoned_carts, r.rank) for r in insights.abandonment_by_region(events, customers).collect()}
    assert by_region == {"EU": (4, 1), "US": (3, 2), "APAC": (1, 3), "LATAM": (1, 3)}
    trend = insights.abandonment_trend(events).collect()
    assert [(r.carts, r.abandoned_carts) for r in trend] == [(12, 10)]
    top = {(r.failure_reason, r.failures) for r in insights.top_failure_reasons(events, 10).collect()}
    assert top == {("card_declined", 1), ("out_of_stock", 1)}


def test_final_successful_checkout_empties_cart(spark):
    rows = [
        (1, "01:00", "x1", "cart-add", "success", "p1", 2, "10.00", None),
        (2, "01:05", "x1", "cart-update", "success", "p1", 3, "10.00", None),
        (3, "01:10", "x1", "checkout", "success", None, None, None, None),
    ]
    assert carts.abandoned_events(golden_events(spark, rows)).count() == 0


def test_prices_sum_exactly(spark):
    rows = [
        (1, "01:00", "x1", "cart-add", "success", "p1", 1, "10.00", None),
        (2, "01:01", "x1", "cart-add", "success", "p2", 1, "58.02", None),
        (3, "01:02", "x1", "cart-add", "success", "p3", 1, "31.98", None),
    ]
    seg = reports.cart_segments(golden_events(spark, rows)).collect()
    assert [(r.total_cart_price, r.price_bucket) for r in seg] == [(Decimal("100.00"), "Bucket5")]


def test_reset_before_checkout_does_not_count(spark):
    rows = [
        (1, "01:00", "x1", "cart-update", "success", "p1", 4, "10.00", None),
        (2, "01:05", "x1", "checkout", "success", None, None, None, None),
        (3, "01:10", "x1", "cart-add", "success", "p1", 1, "10.00", None),
    ]
    assert _totals(carts.cart_totals(carts.abandoned_events(golden_events(spark, rows)))) == {
        "x1": (1, Decimal("10.00"))
    }


def test_null_user_and_product_left_out_of_totals(spark):
    rows = [
        (1, "01:00", None, "cart-add", "success", "p1", 2, "10.00", None),
        (2, "01:01", "x1", "cart-add", "success", None, 2, "10.00", None),
        (3, "01:02", "x1", "cart-add", "success", "p2", None, None, None),
    ]
    events = golden_events(spark, rows)
    assert carts.abandoned_events(events).count() == 3
    assert _totals(carts.cart_totals(carts.abandoned_events(events))) == {"x1": (0, Decimal("0.00"))}


def test_empty_day_gives_typed_empty_results(spark, customers):
    logins = [(1, "01:00", "x1", "login", "success", None, None, None, None)]
    events = golden_events(spark, logins)
    report = reports.promotion_report(events, customers)
    assert report.count() == 0
    assert dict(report.dtypes)["total_cart_price"] == "decimal(22,2)"
    assert reports.enriched_events(events, customers).count() == 0
