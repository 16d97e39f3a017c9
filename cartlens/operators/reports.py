"""Published reports: segments, the promotion report, the enriched trend table, the audience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.predicates import is_cart_event
from cartlens.functions.segments import cart_status, discount_pct, price_bucket
from cartlens.operators.carts import (
    ROW_ID,
    abandoned_rows,
    cart_keys,
    stored_cart_summary,
    cart_totals,
    flagged_rows,
)
from cartlens.operators.daily import DailyCarts
from cartlens.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys, salted_join, total_rows
from cartlens.schemas import CUSTOMER_FIELDS, ENRICHED_COLUMNS, TOTAL_MONEY
from cartlens.sources.workspace import checkpoint_root


def segment_carts(totals: DataFrame, min_quantity: int = 2, min_value: int = 1, threshold: int = 100) -> DataFrame:
    """Adds ``cart_status`` and ``price_bucket`` to cart totals."""
    return totals.withColumn("cart_status", cart_status("total_quantity", min_quantity)).withColumn(
        "price_bucket", price_bucket("total_quantity", "total_cart_price", min_quantity, min_value, threshold)
    )


def cart_segments(
    events: DataFrame,
    scope: str = "day",
    value_mode: str = "unit_price_sum",
    include_failed: bool = True,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Totals, status and bucket of every cart with counting lines among its abandoned rows."""
    abandoned = abandoned_rows(events, scope, include_failed, policy)
    return segment_carts(cart_totals(abandoned, scope, value_mode))


def promotion_report(
    events: DataFrame,
    customers: DataFrame,
    scope: str = "day",
    value_mode: str = "unit_price_sum",
    include_failed: bool = True,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Each customer's abandoned-cart totals, status and bucket, joined to every record of the customer.

    A customer listed twice gets two rows; users missing from the master get none.
    The join runs after aggregation, so it sees one row per cart.
    """
    return report_on_totals(cart_totals(abandoned_rows(events, scope, include_failed, policy), scope, value_mode), customers, scope)


def report_on_totals(totals: DataFrame, customers: DataFrame, scope: str = "day") -> DataFrame:
    """The promotion report from the totals of the abandoned carts."""
    keys = cart_keys(scope)
    contact = customers.select("user_id", "name", "user_email", "phone_number")
    return segment_carts(totals).join(contact, "user_id", "inner").select(
        *keys[:-1],
        "user_id",
        "name",
        "user_email",
        "phone_number",
        "total_quantity",
        "total_cart_price",
        "cart_status",
        "price_bucket",
    )


def promotion_corrections(events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Carts whose discount bucket changes when ``late_events`` join ``events``, with both buckets and values.

    Only landing days that ``events`` already has are compared, and of these
    only the days that late events touch are computed. A cart without counting
    lines is not eligible and worth 0.
    """
    checkpoint_root(events.sparkSession)
    late = late_events.select(*events.columns).checkpoint()
    touched = [r[0] for r in late.select("landing_date").distinct().collect() if r[0] is not None]
    known = events.where(F.col("landing_date").isin(touched))
    days = [r[0] for r in known.select("landing_date").distinct().collect()]
    late = late.where(F.col("landing_date").isin(days))

    def bucket(rows: DataFrame, name: str) -> DataFrame:
        return cart_segments(rows).select(
            *cart_keys(), F.col("price_bucket").alias(f"{name}_bucket"), F.col("total_cart_price").alias(f"{name}_cart_price")
        )

    both = bucket(known, "old").join(bucket(known.unionByName(late), "new"), cart_keys(), "full")
    both = both.fillna("Not_Eligible", ["old_bucket", "new_bucket"]).withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(TOTAL_MONEY) for c in ("old_cart_price", "new_cart_price")}
    )
    return both.where("old_bucket <> new_bucket").select(
        *cart_keys(), "old_bucket", "new_bucket", "old_cart_price", "new_cart_price"
    )


def trend_totals(
    events: DataFrame, scope: str = "day", policy: SkewPolicy = DEFAULT_POLICY, summary: DataFrame | None = None
) -> DataFrame:
    """Cart totals over the flagged cart events (the flag value itself is ignored)."""
    return cart_totals(flagged_rows(events, False, scope, policy, summary), scope, "unit_price_sum")


def enriched_events(
    events: DataFrame,
    customers: DataFrame,
    with_flag: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
    carts: DailyCarts | None = None,
) -> DataFrame:
    """Every event of each cart with trend totals, with each customer record's profile and the totals.

    The per-cart profile (totals x customer records, plus the last checkout
    when ``with_flag``) is small; it meets the events in one salted join on the
    cart key. ``with_flag`` adds ``abandoned``: a cart row after the cart's last
    successful checkout, or in a cart without one. ``carts`` are the events'
    carts, if they are stored already.
    """
    keys = cart_keys("day")
    summary = carts.summary if carts else stored_cart_summary(events, "day")
    totals = carts.trend_totals.drop("open_rows") if carts else trend_totals(events, "day", policy, summary)
    profile = totals.join(customers.select(*CUSTOMER_FIELDS), "user_id", "inner")
    if with_flag:
        profile = profile.join(summary.select(*keys, "last_checkout"), keys, "inner")
    joined = salted_join(
        events.where(F.col("user_id").isNotNull()),
        profile,
        keys,
        "inner",
        hot_keys(summary, keys, "rows", policy),
        ROW_ID,
        count=total_rows(summary, "rows"),
        policy=policy,
    )
    out = joined.select(*ENRICHED_COLUMNS, *(["last_checkout"] if with_flag else []))
    if with_flag:
        last = F.col("last_checkout")
        flag = is_cart_event() & F.coalesce(last.isNull() | (F.col("timestamp") > last), F.lit(False))
        out = out.withColumn("abandoned", flag).drop("last_checkout")
    return out


def promotion_audience(report: DataFrame) -> DataFrame:
    """Eligible customers with their discount (5 or 10 percent); identical rows once."""
    return (
        report.where(F.col("price_bucket").isin("Bucket5", "Bucket10"))
        .select("landing_date", "user_id", "name", "user_email", discount_pct().cast("int").alias("discount_pct"))
        .distinct()
    )
