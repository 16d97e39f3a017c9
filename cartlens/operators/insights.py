"""Insights over carts: by region, day, device, category, product and failure reason.

All of them aggregate first and join afterwards, so joins see one row per
cart or per user rather than one per event. Ranks are computed on the small
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.predicates import is_add, is_cart_event, is_checkout, is_failed, is_successful_checkout, safe_ratio
from cartlens.operators.carts import ROW_ID, _counting, abandoned_rows, cart_summary, cart_totals, stored_cart_summary
from cartlens.operators.customers import current_customers
from cartlens.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys, salted_join
from cartlens.schemas import TOTAL_MONEY

DAY = ["landing_date", "user_id"]


def abandoned_carts(
    events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY, totals: DataFrame | None = None
) -> DataFrame:
    """Carts with at least one abandoned row, with their value (total_cart_price, 0 without counting lines).

    ``totals`` may pass cart totals of the abandoned rows already built, so
    callers that also need segments compute them once.
    """
    carts = cart_summary(events).where("has_abandoned").select(*DAY, "last_cart_event")
    if totals is None:
        totals = cart_totals(abandoned_rows(events, policy=policy))
    return carts.join(totals.select(*DAY, "total_cart_price"), DAY, "left").select(
        *DAY,
        "last_cart_event",
        F.coalesce("total_cart_price", F.lit(0).cast(TOTAL_MONEY)).cast(TOTAL_MONEY).alias("value"),
    )


def _with_profile(df: DataFrame, customers: DataFrame, column: str) -> DataFrame:
    current = current_customers(customers).select("user_id", column)
    return df.join(current, "user_id", "inner")


def abandonment_by_region(events: DataFrame, customers: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Abandoned carts and their value per current customer region, densely ranked by count."""
    per_region = (
        _with_profile(abandoned_carts(events, policy), customers, "region")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("abandoned_carts"), F.sum("value").cast(TOTAL_MONEY).alias("abandoned_value"))
    )
    return per_region.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc("abandoned_carts"))).cast("int")
    )


def abandonment_by_region_daily(
    events: DataFrame, customers: DataFrame, policy: SkewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Abandoned carts and their value per landing day and current customer region."""
    return (
        _with_profile(abandoned_carts(events, policy), customers, "region")
        .groupBy("landing_date", "region")
        .agg(F.count(F.lit(1)).alias("abandoned_carts"), F.sum("value").cast(TOTAL_MONEY).alias("abandoned_value"))
    )


def abandonment_trend(events: DataFrame) -> DataFrame:
    """Per landing day: carts with cart events, abandoned carts, their rate and the day's dense rank."""
    per_day = (
        cart_summary(events)
        .groupBy("landing_date")
        .agg(F.count_if("has_cart_events").alias("carts"), F.count_if("has_abandoned").alias("abandoned_carts"))
        .where(F.col("carts") > 0)
    )
    return per_day.select(
        "landing_date",
        "carts",
        "abandoned_carts",
        safe_ratio("abandoned_carts", "carts").alias("rate"),
        F.dense_rank().over(Window.orderBy(F.desc("abandoned_carts"))).cast("int").alias("rank"),
    )


def abandonment_by_device_type(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Carts, abandoned carts and abandonment rate per current customer device type."""
    carts = cart_summary(events).where("has_cart_events").select("user_id", "has_abandoned")
    return (
        _with_profile(carts, customers, "device_type")
        .groupBy("device_type")
        .agg(F.count(F.lit(1)).alias("carts"), F.count_if("has_abandoned").alias("abandoned_carts"))
        .withColumn("rate", safe_ratio("abandoned_carts", "carts"))
    )


def top_failure_reasons(
    events: DataFrame, n: int = 10, abandoned_only: bool = True, policy: SkewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The n most frequent (activity_type, failure_reason) of failed events shoppers met in abandoned carts.

    Counted: failed rows with a reason, after the cart's last successful
    checkout (or in a cart without one), in a cart with an abandoned row.
    ``abandoned_only=False`` counts every failed row with a reason.
    """
    failed = events.where(is_failed() & F.col("failure_reason").isNotNull())
    if abandoned_only:
        summary = stored_cart_summary(events)
        lookup = summary.where("has_abandoned").select(*DAY, "last_checkout")
        failed = salted_join(
            failed.where(F.col("user_id").isNotNull()), lookup, DAY, "inner", hot_keys(summary, DAY, "rows", policy), ROW_ID
        )
        last = F.col("last_checkout")
        failed = failed.where(F.coalesce(last.isNull() | (F.col("timestamp") > last), F.lit(False)))
    counts = failed.groupBy("activity_type", "failure_reason").agg(F.count(F.lit(1)).alias("failures"))
    top = counts.orderBy(F.desc("failures"), "activity_type", "failure_reason").limit(n)
    order = Window.orderBy(F.desc("failures"), "activity_type", "failure_reason")
    return top.withColumn("position", F.row_number().over(order).cast("int"))


def failure_reasons_all_events(events: DataFrame) -> DataFrame:
    """Every (activity_type, failure_reason) of failed events with its count and share of all failures."""
    counts = events.where(is_failed()).groupBy("activity_type", "failure_reason").agg(
        F.count(F.lit(1)).alias("failures")
    )
    return counts.withColumn("share", safe_ratio(F.col("failures"), F.sum("failures").over(Window.partitionBy())))


def failure_reason_trend_daily(events: DataFrame) -> DataFrame:
    """Daily failures and distinct users per (activity_type, failure_reason)."""
    return (
        events.where(is_failed())
        .groupBy("landing_date", "activity_type", "failure_reason")
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("user_id").alias("users"))
    )


def abandoned_value_by_category(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Lines, quantity and value left in abandoned carts per landing day and product category."""
    counting = _counting(abandoned_rows(events, policy=policy), DAY, ["quantity", "cart_price", "category"])
    return counting.groupBy("landing_date", "category").agg(
        F.count_distinct("user_id", "product_id").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("cart_price"), F.lit(0)).cast(TOTAL_MONEY).alias("value"),
    )


def top_abandoned_products(events: DataFrame, n: int = 20, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """The n products left in the most abandoned carts, with quantity and value left."""
    counting = _counting(abandoned_rows(events, policy=policy), DAY, ["quantity", "cart_price"])
    per_product = counting.groupBy("product_id").agg(
        F.count_distinct("landing_date", "user_id").alias("carts"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("cart_price").cast(TOTAL_MONEY).alias("value"),
    )
    top = per_product.orderBy(F.desc("carts"), "product_id").limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("carts"), "product_id")).cast("int"))


def checkout_outcomes_by_payment_method(events: DataFrame) -> DataFrame:
    """Checkout attempts and amounts per (payment_method, status), with the share within the method."""
    counts = events.where(is_checkout()).groupBy("payment_method", "status").agg(
        F.count(F.lit(1)).alias("checkouts"),
        F.coalesce(F.sum("cart_total_amount"), F.lit(0)).cast(TOTAL_MONEY).alias("amount"),
    )
    method_total = F.sum("checkouts").over(Window.partitionBy("payment_method"))
    return counts.withColumn("share", safe_ratio(F.col("checkouts"), method_total))


def login_failure_rates(events: DataFrame) -> DataFrame:
    """Login attempts, failures and failure rate per login method."""
    return (
        events.where(F.coalesce(F.col("activity_type") == "login", F.lit(False)))
        .groupBy("login_method")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(is_failed()).alias("failures"))
        .withColumn("rate", safe_ratio("failures", "attempts"))
    )


def activity_profile(events: DataFrame) -> DataFrame:
    """Events per (activity_type, status) with shares within the type and of all rows."""
    counts = events.groupBy("activity_type", "status").agg(F.count(F.lit(1)).alias("events"))
    return counts.select(
        "activity_type",
        "status",
        "events",
        safe_ratio(F.col("events"), F.sum("events").over(Window.partitionBy("activity_type"))).alias("share_of_type"),
        safe_ratio(F.col("events"), F.sum("events").over(Window.partitionBy())).alias("share_of_all"),
    )


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Distinct users per landing day who logged in, added to cart, tried to check out and succeeded.

    Users are reduced to one row per (day, user) first, so the distinct counts
    are plain counts over a small table.
    """
    per_user = events.groupBy("landing_date", "user_id").agg(
        F.bool_or(F.coalesce((F.col("activity_type") == "login") & (F.col("status") == "success"), F.lit(False))).alias("li"),
        F.bool_or(is_add()).alias("ad"),
        F.bool_or(is_checkout()).alias("at"),
        F.bool_or(is_successful_checkout()).alias("pu"),
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("landing_date").agg(
        *[F.count_if(known & F.col(c)).alias(name) for c, name in
          [("li", "logged_in"), ("ad", "added"), ("at", "attempted"), ("pu", "purchased")]]
    )


def new_vs_returning_users_daily(events: DataFrame) -> DataFrame:
    """Daily active users split into first-time and returning users."""
    days = events.where(F.col("user_id").isNotNull()).select("landing_date", "user_id").distinct()
    first = days.groupBy("user_id").agg(F.min("landing_date").alias("first_day"))
    return (
        days.join(first, "user_id")
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("landing_date") == F.col("first_day")).alias("new_users"),
        )
        .withColumn("returning_users", F.col("active") - F.col("new_users"))
    )


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """Events per (weekday 1=Monday..7=Sunday, hour, activity_type) of the event time."""
    ts = F.col("timestamp")
    return (
        events.where(ts.isNotNull())
        .groupBy(
            (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"), "activity_type"
        )
        .agg(F.count(F.lit(1)).alias("events"))
    )


def high_volume_users(events: DataFrame, p: float = 0.02) -> DataFrame:
    """Users whose rows are at least a share p of their landing day's rows."""
    per_user = events.groupBy("landing_date", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_cart_event()).alias("cart_events"),
        F.count_if(is_checkout()).alias("checkouts"),
    )
    per_day = per_user.groupBy("landing_date").agg(F.sum("events").alias("_day_rows"))
    return (
        per_user.where(F.col("user_id").isNotNull())
        .join(per_day, "landing_date")
        .withColumn("share", safe_ratio("events", "_day_rows"))
        .where(F.col("share") >= p)
        .select("landing_date", "user_id", "events", "share", "cart_events", "checkouts")
    )


def product_catalog_snapshot(events: DataFrame) -> DataFrame:
    """Product dimension from cart events: latest name, category and price, first and last seen, counts."""
    ts = F.col("timestamp")
    rows = events.where(is_cart_event() & F.col("product_id").isNotNull() & ts.isNotNull())
    latest = F.max(F.struct(ts, "source_file", "line_no", "product_name", "category", "cart_price"))
    return rows.groupBy("product_id").agg(
        latest.alias("_l"),
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
        F.count(F.lit(1)).alias("cart_events"),
        F.count_distinct("cart_price").alias("prices"),
    ).select(
        "product_id",
        F.col("_l.product_name").alias("product_name"),
        F.col("_l.category").alias("category"),
        F.col("_l.cart_price").alias("cart_price"),
        "first_seen",
        "last_seen",
        "cart_events",
        "prices",
    )


def late_landing_report(events: DataFrame) -> DataFrame:
    """Files and events per (landing_date, lag_days): days between landing and a file's latest event."""
    per_file = events.groupBy("source_file", "landing_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("_last")
    )
    return (
        per_file.withColumn("lag_days", F.date_diff("landing_date", F.to_date("_last")).cast("int"))
        .groupBy("landing_date", "lag_days")
        .agg(F.count_distinct("source_file").alias("files"), F.sum("rows").cast("bigint").alias("events"))
    )


def abandoned_value_by_hour(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Abandoned carts and their value by hour of day (0-23) of the cart's last cart event.

    Shows when shoppers leave carts, for timing promotion messages. A cart
    whose cart events have no time falls in the null hour.
    """
    return (
        abandoned_carts(events, policy)
        .groupBy(F.hour("last_cart_event").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("abandoned_carts"), F.sum("value").cast(TOTAL_MONEY).alias("abandoned_value"))
    )


def checkout_failure_recovery(events: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per landing day: failed checkouts and those the same shopper follows with a successful one that day.

    A failed checkout (known user and time) is recovered when the cart's last
    successful checkout is strictly later. Failed rows meet the per-cart
    summary through the salted join, so a heavy account stays spread out.
    """
    summary = stored_cart_summary(events)
    failed = events.where(
        is_checkout() & is_failed() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    joined = salted_join(
        failed, summary.select(*DAY, "last_checkout"), DAY, "inner", hot_keys(summary, DAY, "rows", policy), ROW_ID
    )
    recovered = F.coalesce(F.col("last_checkout") > F.col("timestamp"), F.lit(False))
    return (
        joined.groupBy("landing_date")
        .agg(F.count(F.lit(1)).alias("failed_checkouts"), F.count_if(recovered).alias("recovered"))
        .withColumn("rate", safe_ratio("recovered", "failed_checkouts"))
    )
