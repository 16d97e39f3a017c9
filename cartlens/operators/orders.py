"""What shoppers bought: the cart lines behind every successful checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.predicates import is_cart_event, is_successful_checkout
from cartlens.operators.carts import ROW_ID, cart_keys, line_totals
from cartlens.operators.sessions import in_ranges, range_bounds
from cartlens.operators.skew import DEFAULT_POLICY, SkewPolicy, dealt_out


def orders(events: DataFrame) -> DataFrame:
    """(cart, ordered_at, order_id): successful checkouts of a cart at one instant are one order."""
    known = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    return (
        events.where(is_successful_checkout() & known)
        .groupBy(*cart_keys(), F.col("timestamp").alias("ordered_at"))
        .agg(F.min("order_id").alias("order_id"))
    )


def _cart_moves(events: DataFrame) -> DataFrame:
    """The cart rows of products and the successful checkouts of known carts and times, these with their time as ``_order``."""
    wanted = is_successful_checkout() | (is_cart_event() & F.col("product_id").isNotNull())
    return events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & wanted).select(
        *cart_keys(), *ROW_ID, "timestamp", "activity_type", "product_id", "quantity", "cart_price",
        F.when(is_successful_checkout(), F.col("timestamp")).alias("_order"),
    )


def purchased_rows(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY, count: int | None = None) -> DataFrame:
    """Cart rows with ``ordered_at``, the time of the first order at or after them; rows without one are left out.

    Rows are shuffled once, by cart. A busy account's day is cut into time
    ranges, so that no task has to sort all of it: its rows look for an order
    within their range, and otherwise take the first one of a later range.
    ``count`` is about the number of rows, if it is known.
    """
    cart = cart_keys()
    rows = _cart_moves(events)
    count = rows.count() if count is None else count
    cuts = range_bounds(rows, policy, cart)
    first = in_ranges(rows.where("_order is not null"), cuts, "inner", cart).groupBy(*cart, "_range").agg(F.min("_order").alias("_first"))
    from_last = Window.partitionBy(*cart).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    later = cuts.join(first, [*cart, "_range"], "left").withColumn("_later", F.min("_first").over(from_last)).drop("_first")
    # The window's range includes rows of the same instant: an order takes what happens up to and including its time.
    in_range = Window.partitionBy(*cart, "_range").orderBy(F.desc("timestamp"))
    return (
        dealt_out(in_ranges(rows, later, "left", cart), count, [*cart, "_range"], policy)
        .withColumn("ordered_at", F.coalesce(F.min("_order").over(in_range), "_later"))
        .where(is_cart_event() & F.col("ordered_at").isNotNull())
        .drop("_order", "_range", "_later")
    )


def purchased_lines(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Quantity and value of every product in every order, by the same line rules as for abandoned carts."""
    order = [*cart_keys(), "ordered_at"]
    count = _cart_moves(events).count()
    return (
        line_totals(purchased_rows(events, policy, count), order, count=count)
        .join(orders(events), order)
        .select(*order, "product_id", "order_id", "final_quantity", "product_cart_price")
    )
