"""Reference SQL (DuckDB dialect) for the cart jobs, used by the tests as an independent check.

The SQL states each rule with joins and NOT EXISTS instead of the
aggregate-and-join plans of the operators, so the two do not share mistakes.
Tables are visible as views named after the Parquet tables.
"""

from __future__ import annotations

CART_TYPES_SQL = "('cart-add', 'cart-update', 'cart-remove')"
# Columns of the parsed activity table in published order.
ACTIVITY_COLS_SQL = (
    "landing_date, source_file, line_no, user_id, timestamp, session_id, activity_type, status, login_method, "
    "logout_reason, failure_reason, product_id, product_name, category, quantity, cart_price, order_id, "
    "cart_total_amount, item_count, payment_method"
)
RESET_TYPES_SQL = "('cart-update', 'cart-remove')"


def _on(keys: list[str], left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k} = {right}.{k}" for k in keys)


def cart_ctes(
    scope: str = "day", success_only: bool = False, rows: str = "abandoned", value: str = "unit", source: str = "cart_activity"
) -> str:
    """WITH-clause bodies defining last_checkout, flags, abandoned, flagged, resets, counting_rows,
    counting and totals for one variant of the cart rules."""
    k = ["landing_date", "user_id"] if scope == "day" else ["user_id"]
    kc = ", ".join(k)
    line = k + ["product_id"]
    status = " AND a.status = 'success'" if success_only else ""
    price = "cart_price" if value == "unit" else "quantity * cart_price"
    return f"""
last_checkout AS (
  SELECT {kc}, max(timestamp) AS l FROM {source}
  WHERE activity_type = 'checkout' AND status = 'success' AND user_id IS NOT NULL
  GROUP BY {kc}),
flags AS (
  SELECT a.*, coalesce(c.l IS NULL OR a.timestamp > c.l, false) AS ab
  FROM {source} a LEFT JOIN last_checkout c ON {_on(k, 'a', 'c')}
  WHERE a.activity_type IN {CART_TYPES_SQL}{status}),
abandoned AS (SELECT * EXCLUDE (ab) FROM flags WHERE ab),
flagged AS (
  SELECT f.* EXCLUDE (ab), f.ab AS abandoned FROM flags f
  WHERE f.ab OR NOT EXISTS (
    SELECT 1 FROM flags g WHERE g.ab AND {_on(k, 'g', 'f')} AND g.activity_type = f.activity_type)),
base AS (SELECT * FROM {rows} WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
resets AS (
  SELECT DISTINCT r.*
  FROM base r
  WHERE r.activity_type IN {RESET_TYPES_SQL} AND r.timestamp IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM base o
      WHERE {_on(line, 'o', 'r')} AND o.activity_type IN {RESET_TYPES_SQL} AND o.timestamp IS NOT NULL
        AND (o.timestamp > r.timestamp OR (o.timestamp = r.timestamp AND (o.source_file < r.source_file
             OR (o.source_file = r.source_file AND o.line_no < r.line_no)))))),
counting_rows AS (
  SELECT b.* FROM base b
  WHERE NOT EXISTS (SELECT 1 FROM resets r WHERE {_on(line, 'r', 'b')})
     OR (b.activity_type = 'cart-add' AND b.timestamp > (SELECT r.timestamp FROM resets r WHERE {_on(line, 'r', 'b')}))
  UNION ALL
  SELECT * FROM resets),
counting AS (SELECT {', '.join(line)}, quantity, {price} AS value FROM counting_rows),
totals AS (
  SELECT {kc}, coalesce(sum(quantity), 0) AS total_quantity, coalesce(sum(value), 0) AS total_cart_price
  FROM counting GROUP BY {kc}),
segments AS (
  SELECT *,
    CASE WHEN total_quantity > 1 THEN 'Abandoned' ELSE 'Active' END AS cart_status,
    CASE WHEN total_quantity > 1 AND total_cart_price >= 1 AND total_cart_price <= 100 THEN 'Bucket5'
         WHEN total_quantity > 1 AND total_cart_price > 100 THEN 'Bucket10'
         ELSE 'Not_Eligible' END AS price_bucket
  FROM totals)"""


def _with(body: str, **variant) -> str:
    return f"WITH {cart_ctes(**variant)}\n{body}"


_REPORT = """SELECT {k}s.user_id, c.name, c.user_email, c.phone_number, s.total_quantity, s.total_cart_price,
       s.cart_status, s.price_bucket
FROM segments s JOIN customer_master c ON s.user_id = c.user_id"""

LAST_SUCCESSFUL_CHECKOUT_SQL = """
SELECT landing_date, user_id, max(timestamp) AS last_checkout FROM cart_activity
WHERE activity_type = 'checkout' AND status = 'success' AND user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY landing_date, user_id"""

ABANDONED_CART_EVENTS_SQL = _with(f"SELECT {ACTIVITY_COLS_SQL} FROM abandoned")
ABANDONED_CART_EVENTS_ALL_DAYS_SQL = _with(f"SELECT {ACTIVITY_COLS_SQL} FROM abandoned", scope="all")
ABANDONED_CART_EVENTS_SUCCESS_ONLY_SQL = _with(f"SELECT {ACTIVITY_COLS_SQL} FROM abandoned", success_only=True)
FLAGGED_CART_EVENTS_SQL = _with(f"SELECT {ACTIVITY_COLS_SQL}, abandoned FROM flagged")
FLAGGED_CART_EVENTS_LOSSLESS_SQL = _with(f"SELECT {ACTIVITY_COLS_SQL}, ab AS abandoned FROM flags")
LATEST_CART_RESET_SQL = _with(
    "SELECT landing_date, user_id, product_id, timestamp AS reset_time, activity_type AS reset_action,"
    " quantity AS reset_quantity FROM resets"
)
OPEN_CART_LINES_SQL = _with(f"SELECT {ACTIVITY_COLS_SQL} FROM counting_rows")
PRODUCT_LINE_TOTALS_SQL = _with(
    "SELECT landing_date, user_id, product_id, coalesce(sum(quantity), 0) AS final_quantity,"
    " coalesce(sum(value), 0) AS product_cart_price FROM counting GROUP BY ALL"
)
ABANDONED_CART_TOTALS_SQL = _with("SELECT * FROM totals")
TREND_CART_TOTALS_SQL = _with("SELECT * FROM totals", rows="flagged")
CART_SEGMENTS_SQL = _with("SELECT * FROM segments")
DAILY_PROMOTION_REPORT_SQL = _with(_REPORT.format(k="s.landing_date, "))
PROMOTION_REPORT_ALL_DAYS_SQL = _with(_REPORT.format(k=""), scope="all")
PROMOTION_REPORT_LINE_VALUE_SQL = _with(_REPORT.format(k="s.landing_date, "), value="line")
PROMOTION_REPORT_SUCCESS_ONLY_SQL = _with(_REPORT.format(k="s.landing_date, "), success_only=True)

_ENRICHED = """SELECT a.landing_date, c.user_id, c.name, c.user_email, c.phone_number, c.address, c.device_type,
       c.region, c.ip_address, a.timestamp, a.session_id, a.activity_type, a.status, a.login_method,
       a.logout_reason, a.failure_reason, a.product_id, a.product_name, a.category, a.quantity, a.cart_price,
       a.order_id, a.cart_total_amount, a.item_count, a.payment_method, t.total_quantity, t.total_cart_price{flag}
FROM cart_activity a
JOIN totals t ON a.landing_date = t.landing_date AND a.user_id = t.user_id
JOIN customer_master c ON a.user_id = c.user_id
LEFT JOIN last_checkout lc ON a.landing_date = lc.landing_date AND a.user_id = lc.user_id"""

DAILY_ENRICHED_EVENTS_SQL = _with(_ENRICHED.format(flag=""), rows="flagged")
ENRICHED_EVENTS_WITH_FLAG_SQL = _with(
    _ENRICHED.format(
        flag=f",\n  coalesce(a.activity_type IN {CART_TYPES_SQL} AND (lc.l IS NULL OR a.timestamp > lc.l), false)"
        " AS abandoned"
    ),
    rows="flagged",
)

PROMOTION_AUDIENCE_EXPORT_SQL = _with(
    "SELECT DISTINCT s.landing_date, s.user_id, c.name, c.user_email,"
    " CASE s.price_bucket WHEN 'Bucket5' THEN 5 ELSE 10 END AS discount_pct"
    " FROM segments s JOIN customer_master c ON s.user_id = c.user_id"
    " WHERE s.price_bucket IN ('Bucket5', 'Bucket10')"
)

PURCHASED_ORDER_LINES_SQL = f"""
WITH orders AS (
  SELECT landing_date, user_id, timestamp AS ordered_at, min(order_id) AS order_id FROM cart_activity
  WHERE activity_type = 'checkout' AND status = 'success' AND user_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL),
bought AS (
  SELECT a.* EXCLUDE (order_id), o.ordered_at, o.order_id, a.activity_type IN {RESET_TYPES_SQL} AS is_reset
  FROM (SELECT * FROM cart_activity WHERE activity_type IN {CART_TYPES_SQL} AND product_id IS NOT NULL) a
  ASOF JOIN orders o
    ON a.landing_date = o.landing_date AND a.user_id = o.user_id AND a.timestamp <= o.ordered_at),
ranked AS (
  SELECT *,
    max(CASE WHEN is_reset THEN timestamp END) OVER (PARTITION BY landing_date, user_id, ordered_at, product_id) AS reset_time,
    row_number() OVER (PARTITION BY landing_date, user_id, ordered_at, product_id, is_reset
                       ORDER BY timestamp DESC, source_file, line_no) AS n
  FROM bought)
SELECT landing_date, user_id, ordered_at, product_id, order_id,
  coalesce(sum(quantity) FILTER (WHERE counts), 0) AS final_quantity,
  coalesce(sum(cart_price) FILTER (WHERE counts), 0) AS product_cart_price
FROM (SELECT *, reset_time IS NULL OR (is_reset AND n = 1) OR (NOT is_reset AND timestamp > reset_time) AS counts FROM ranked)
GROUP BY ALL"""
