"""Approximate aggregates: distinct users, cart value quantiles, heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.pairs import abandoned_lines
from cartlens.operators.reports import cart_segments
from cartlens.operators.skew import DEFAULT_POLICY, SkewPolicy
from cartlens.schemas import TOTAL_MONEY


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per landing day (relative standard deviation rsd)."""
    return events.groupBy("landing_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )


def approx_cart_value_quantiles(events: DataFrame, accuracy: int = 10_000, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per landing day, approximate p50, p90 and p99 of abandoned cart value (rank error about 1/accuracy)."""
    return (
        cart_segments(events, policy=policy)
        .groupBy("landing_date")
        .agg(F.percentile_approx("total_cart_price", [0.5, 0.9, 0.99], accuracy).alias("_q"))
        .select("landing_date", *[F.col("_q")[i].cast(TOTAL_MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def frequent_abandoned_products(events: DataFrame, support: float = 0.01, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Products held by at least ``support`` of all abandoned cart lines, with their line counts.

    Lines are distinct (landing_date, user_id, product_id) of abandoned rows
    with a product; rows of a null user form their own line. Counting is one
    partially aggregated pass; the threshold is a scalar subquery over the
    per-product counts, so only products at or above it are returned.
    """
    lines = abandoned_lines(events, policy, known_users=False)
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = per_product.agg(F.sum("lines_estimate")).scalar()
    return per_product.where(F.col("lines_estimate") >= total * F.lit(support))
