"""Carts across landing days: customer history, bucket changes, recoveries, carts cleared later.

Per-user sequences here have one row per landing day at most, so windows
partitioned by user are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.predicates import safe_ratio
from cartlens.operators.carts import abandoned_rows, cart_summary, cart_totals
from cartlens.operators.customers import current_customers
from cartlens.operators.insights import DAY, abandoned_carts
from cartlens.operators.reports import cart_segments, segment_carts
from cartlens.operators.skew import DEFAULT_POLICY, SkewPolicy
from cartlens.schemas import TOTAL_MONEY

PROMOTED = ("Bucket5", "Bucket10")


def customer_abandonment_history(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per user: abandoned days, value, first and last abandoned day, and days with a promotion bucket."""
    totals = cart_totals(abandoned_rows(events, policy=policy))
    carts = abandoned_carts(events, policy, totals)
    buckets = segment_carts(totals).select(*DAY, "price_bucket")
    return (
        carts.join(buckets, DAY, "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("abandoned_days"),
            F.sum("value").cast(TOTAL_MONEY).alias("abandoned_value"),
            F.min("landing_date").alias("first_day"),
            F.max("landing_date").alias("last_day"),
            F.count_if(F.col("price_bucket").isin(*PROMOTED)).alias("promoted_days"),
        )
    )


def repeat_abandoners(events: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """Users abandoning carts on at least k landing days, with their current contact details."""
    days = (
        cart_summary(events)
        .where("has_abandoned")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("abandoned_days"))
        .where(F.col("abandoned_days") >= k)
    )
    contact = current_customers(customers).select("user_id", "name", "user_email", "region")
    return days.join(contact, "user_id", "inner").select("user_id", "name", "user_email", "region", "abandoned_days")


def scope_cleared_carts(events: DataFrame) -> DataFrame:
    """Carts abandoned within their day whose every abandoned row precedes the user's latest checkout overall.

    Such carts vanish when carts span all days. The latest abandoned time of a
    cart with abandoned rows equals its latest cart-row time.
    """
    summary = cart_summary(events)
    overall = summary.groupBy("user_id").agg(F.max("last_checkout").alias("cleared_by"))
    return (
        summary.where("has_abandoned")
        .join(overall.where(F.col("cleared_by").isNotNull()), "user_id")
        .where(F.col("last_cart_event").isNull() | (F.col("last_cart_event") <= F.col("cleared_by")))
        .select("landing_date", "user_id", "cleared_by")
    )


def promotion_bucket_summary_daily(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Carts and value per landing day, cart status and price bucket."""
    return (
        cart_segments(events, policy=policy)
        .groupBy("landing_date", "cart_status", "price_bucket")
        .agg(F.count(F.lit(1)).alias("carts"), F.sum("total_cart_price").cast(TOTAL_MONEY).alias("value"))
    )


def promotion_tier_changes(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Segment rows whose price bucket differs from the user's previous segmented day."""
    seg = cart_segments(events, policy=policy).select(*DAY, "price_bucket")
    w = Window.partitionBy("user_id").orderBy("landing_date")
    return (
        seg.withColumn("previous_date", F.lag("landing_date").over(w))
        .withColumn("previous_bucket", F.lag("price_bucket").over(w))
        .where(F.col("previous_date").isNotNull() & (F.col("previous_bucket") != F.col("price_bucket")))
        .select("user_id", "landing_date", "previous_date", "previous_bucket", "price_bucket")
    )


def promotion_recovery_rate(events: DataFrame, days: int = 7, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Promoted carts and the share whose user checks out successfully 1..days landing days later.

    Each checkout day credits the promoted days before it through an
    equi-join, so no pairs of days are enumerated.
    """
    promoted = cart_segments(events, policy=policy).where(F.col("price_bucket").isin(*PROMOTED)).select(*DAY)
    credited = (
        cart_summary(events)
        .where(F.col("successful_checkouts") > 0)
        .select(
            "user_id",
            F.explode(F.sequence(F.date_sub("landing_date", days), F.date_sub("landing_date", 1))).alias("landing_date"),
        )
        .distinct()
        .withColumn("recovered", F.lit(True))
    )
    return (
        promoted.join(credited, DAY, "left")
        .groupBy("landing_date")
        .agg(F.count(F.lit(1)).alias("promoted"), F.count_if(F.col("recovered")).alias("recovered"))
        .withColumn("rate", safe_ratio("recovered", "promoted"))
    )


def carts_recovered_next_day(events: DataFrame) -> DataFrame:
    """Abandoned carts per day, and those whose user checks out successfully in the next day's files after them."""
    summary = cart_summary(events)
    next_day = summary.where(F.col("successful_checkouts") > 0).select(
        "user_id",
        F.date_sub("landing_date", 1).alias("landing_date"),
        F.col("last_checkout").alias("_next_checkout"),
        F.lit(True).alias("_has_next"),
    )
    last = F.col("last_cart_event")
    recovered = F.coalesce(F.col("_has_next"), F.lit(False)) & (last.isNull() | (F.col("_next_checkout") > last))
    return (
        summary.where("has_abandoned")
        .join(next_day, DAY, "left")
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("abandoned_carts"),
            F.count_if(F.coalesce(recovered, F.lit(False))).alias("recovered_next_day"),
        )
    )
