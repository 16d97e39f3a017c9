"""Jobs of the cart rules over ``cart_activity`` (and ``customer_master``).

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import carts, orders, reports
from cartlens.sources.tables import activity, customers


def last_successful_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cart, the time of its last successful checkout."""
    return carts.last_successful_checkout(activity(spark, data_dir))


def abandoned_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events after the user's last successful checkout of the same landing day."""
    return carts.abandoned_events(activity(spark, data_dir))


def abandoned_cart_events_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned cart events with a cart spanning all landing days of a user."""
    return carts.abandoned_events(activity(spark, data_dir), scope="all")


def abandoned_cart_events_success_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned cart events, successful cart changes only."""
    return carts.abandoned_events(activity(spark, data_dir), include_failed=False)


def flagged_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events flagged abandoned or not, with the lossy merge rule."""
    return carts.flag_cart_events(activity(spark, data_dir))


def flagged_cart_events_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart event flagged abandoned or not."""
    return carts.flag_cart_events(activity(spark, data_dir), lossless=True)


def latest_cart_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per abandoned cart line, the latest update or remove."""
    return carts.latest_cart_reset(carts.abandoned_events(activity(spark, data_dir)))


def open_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned events that still count for their line after its latest reset."""
    return carts.open_cart_lines(carts.abandoned_rows(activity(spark, data_dir)))


def product_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and value left in each abandoned cart line."""
    return carts.product_totals(carts.abandoned_rows(activity(spark, data_dir)))


def abandoned_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and value left in each abandoned cart."""
    return carts.cart_totals(carts.abandoned_rows(activity(spark, data_dir)))


def purchased_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and value of each product behind every successful checkout."""
    return orders.purchased_lines(activity(spark, data_dir))


def trend_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cart's totals over flagged cart events, as in the trend table."""
    return reports.trend_totals(activity(spark, data_dir))


def cart_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and discount bucket of every abandoned cart."""
    return reports.cart_segments(activity(spark, data_dir))


def daily_promotion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The promotion report for every landing day."""
    return reports.promotion_report(activity(spark, data_dir), customers(spark, data_dir))


def promotion_report_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion report with one cart per user over all landing days."""
    return reports.promotion_report(activity(spark, data_dir), customers(spark, data_dir), scope="all")


def promotion_report_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion report valuing carts at quantity times unit price."""
    return reports.promotion_report(activity(spark, data_dir), customers(spark, data_dir), value_mode="line_value")


def promotion_report_success_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion report ignoring failed cart changes."""
    return reports.promotion_report(activity(spark, data_dir), customers(spark, data_dir), include_failed=False)


def daily_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend table: events of carts with totals, customer profile and totals."""
    return reports.enriched_events(activity(spark, data_dir), customers(spark, data_dir))


def enriched_events_with_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend table with an abandoned flag on every event."""
    return reports.enriched_events(activity(spark, data_dir), customers(spark, data_dir), with_flag=True)


def promotion_audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible customers per day with their discount percentage."""
    return reports.promotion_audience(daily_promotion_report(spark, data_dir))
