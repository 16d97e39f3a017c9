"""Promotion segmentation of cart totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cart_status(total_quantity: str = "total_quantity", min_quantity: int = 2) -> Column:
    """'Abandoned' when the cart holds at least min_quantity items, else 'Active'."""
    return F.when(F.col(total_quantity) >= min_quantity, F.lit("Abandoned")).otherwise(F.lit("Active"))


def price_bucket(
    total_quantity: str = "total_quantity",
    total_price: str = "total_cart_price",
    min_quantity: int = 2,
    min_value: int = 1,
    threshold: int = 100,
) -> Column:
    """Bucket5 for a value in [min_value, threshold], Bucket10 above it, else Not_Eligible.

    Only carts with at least min_quantity items are eligible at all.
    """
    qty = F.col(total_quantity)
    value = F.col(total_price)
    eligible = qty >= min_quantity
    return (
        F.when(eligible & (value >= min_value) & (value <= threshold), F.lit("Bucket5"))
        .when(eligible & (value > threshold), F.lit("Bucket10"))
        .otherwise(F.lit("Not_Eligible"))
    )


def discount_pct(bucket: str = "price_bucket") -> Column:
    """Discount in percent granted by a bucket; null for Not_Eligible."""
    return F.when(F.col(bucket) == "Bucket5", F.lit(5)).when(F.col(bucket) == "Bucket10", F.lit(10))
