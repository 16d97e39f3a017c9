"""Row predicates of the cart rules. Values match exactly as stored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity types that change a cart.
CART_TYPES = ("cart-add", "cart-update", "cart-remove")
# Cart changes that set a line's quantity rather than add to it.
RESET_TYPES = ("cart-update", "cart-remove")
# All activity types the shop emits, and all statuses.
ACTIVITY_TYPES = ("login", "logout", "cart-add", "cart-update", "cart-remove", "checkout")
STATUSES = ("success", "failed", "abandoned")


def is_cart_event() -> Column:
    """True for cart-add, cart-update and cart-remove rows; false (never null) otherwise."""
    return F.coalesce(F.col("activity_type").isin(*CART_TYPES), F.lit(False))


def is_add() -> Column:
    return F.coalesce(F.col("activity_type") == "cart-add", F.lit(False))


def is_reset() -> Column:
    return F.coalesce(F.col("activity_type").isin(*RESET_TYPES), F.lit(False))


def is_checkout() -> Column:
    return F.coalesce(F.col("activity_type") == "checkout", F.lit(False))


def is_successful_checkout() -> Column:
    """A checkout with status success: the only event that closes a cart."""
    return F.coalesce((F.col("activity_type") == "checkout") & (F.col("status") == "success"), F.lit(False))


def is_failed() -> Column:
    return F.coalesce(F.col("status") == "failed", F.lit(False))


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the date and clock fields, which never pass through the
    session time zone: a cast to an instant would make wall times in a
    daylight-saving gap collide and could reorder events.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * 86_400_000_000
        + F.hour(c).cast("bigint") * 3_600_000_000
        + F.minute(c).cast("bigint") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    )


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
