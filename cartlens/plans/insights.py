"""Jobs of the insight reports, with reference SQL (DuckDB) for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import approx, customers as cust, daily, history, insights, quality, sessions
from cartlens.plans import cart_sql
from cartlens.plans.cart_sql import CART_TYPES_SQL, cart_ctes
from cartlens.sources.tables import activity, customers


def abandonment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned carts and value per current customer region, ranked by count."""
    return insights.abandonment_by_region(activity(spark, data_dir), customers(spark, data_dir))


def abandonment_by_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned carts and value per landing day and region."""
    return insights.abandonment_by_region_daily(activity(spark, data_dir), customers(spark, data_dir))


def abandonment_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts, abandoned carts, rate and rank per landing day."""
    return insights.abandonment_trend(activity(spark, data_dir))


def abandonment_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart abandonment rate per device type."""
    return insights.abandonment_by_device_type(activity(spark, data_dir), customers(spark, data_dir))


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent failures met in abandoned carts."""
    return insights.top_failure_reasons(activity(spark, data_dir), 10)


def failure_reasons_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of every failure type and reason."""
    return insights.failure_reasons_all_events(activity(spark, data_dir))


def failure_reason_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failures and users per failure type and reason."""
    return insights.failure_reason_trend_daily(activity(spark, data_dir))


def abandoned_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, quantity and value left per landing day and category."""
    return insights.abandoned_value_by_category(activity(spark, data_dir))


def top_abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products left in the most abandoned carts."""
    return insights.top_abandoned_products(activity(spark, data_dir), 20)


def checkout_outcomes_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts and amounts per payment method and outcome."""
    return insights.checkout_outcomes_by_payment_method(activity(spark, data_dir))


def login_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login attempts, failures and rate per login method."""
    return insights.login_failure_rates(activity(spark, data_dir))


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of activity types and statuses."""
    return insights.activity_profile(activity(spark, data_dir))


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users at each funnel step."""
    return insights.conversion_funnel_daily(activity(spark, data_dir))


def new_vs_returning_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users split into new and returning."""
    return insights.new_vs_returning_users_daily(activity(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per weekday, hour and activity type."""
    return insights.hourly_activity_profile(activity(spark, data_dir))


def high_volume_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least 2% of a landing day's rows."""
    return insights.high_volume_users(activity(spark, data_dir), 0.02)


def product_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension rebuilt from cart events."""
    return insights.product_catalog_snapshot(activity(spark, data_dir))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and events per landing day and landing lag."""
    return insights.late_landing_report(activity(spark, data_dir))


def customer_abandonment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user abandonment over all landing days."""
    return history.customer_abandonment_history(activity(spark, data_dir))


def repeat_abandoners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers abandoning carts on at least three days."""
    return history.repeat_abandoners(activity(spark, data_dir), customers(spark, data_dir), 3)


def scope_cleared_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts abandoned in their day but cleared by a later day's checkout."""
    return history.scope_cleared_carts(activity(spark, data_dir))


def promotion_bucket_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts and value per day, status and bucket."""
    return history.promotion_bucket_summary_daily(activity(spark, data_dir))


def promotion_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose bucket changed since their previous segmented day."""
    return history.promotion_tier_changes(activity(spark, data_dir))


def promotion_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted carts followed by a successful checkout within a week."""
    return history.promotion_recovery_rate(activity(spark, data_dir), 7)


def carts_recovered_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned carts recovered by a checkout in the next day's files."""
    return history.carts_recovered_next_day(activity(spark, data_dir))


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers on record who never appear in the activity log."""
    return cust.inactive_customers(customers(spark, data_dir), activity(spark, data_dir))


def unknown_customer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in the log without a customer record."""
    return cust.unknown_customer_events(activity(spark, data_dir), customers(spark, data_dir))


def duplicate_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers listed more than once."""
    return cust.duplicate_customer_records(customers(spark, data_dir))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per customer."""
    return cust.current_customers(customers(spark, data_dir))


def event_quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per data rule."""
    return quality.event_quality_violations(activity(spark, data_dir), customers(spark, data_dir))


def deduplicated_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity log without lines read twice and files landed twice, written by landing_date and read back."""
    import os

    from cartlens.schemas import ACTIVITY_SCHEMA
    from cartlens.sources.workspace import run_folder

    target = os.path.join(run_folder(spark, "deduplicated"), "cart_activity")
    deduplicated = quality.deduplicated_activity(activity(spark, data_dir))
    deduplicated.write.partitionBy("landing_date").parquet(target)
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(target).select(*deduplicated.columns)


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from the event order."""
    return sessions.sessionize(activity(spark, data_dir))


def session_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shopping sessions without a purchase, per day."""
    return sessions.session_abandonment(activity(spark, data_dir))


def recorded_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each recorded session id."""
    return sessions.recorded_session_summary(activity(spark, data_dir))


def checkout_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of first-add-to-checkout time per day."""
    return sessions.checkout_latency_quantiles(activity(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per landing day."""
    return approx.approx_daily_active_users(activity(spark, data_dir))


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of abandoned cart value per landing day."""
    return approx.approx_cart_value_quantiles(activity(spark, data_dir))


def approx_top_abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in at least one percent of abandoned cart lines."""
    return approx.frequent_abandoned_products(activity(spark, data_dir), 0.01)


# Reference SQL (DuckDB) for the exact reports above.

_CURRENT = """current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY landed_at DESC, source_file DESC,
      name DESC NULLS LAST, user_email DESC NULLS LAST, phone_number DESC NULLS LAST, address DESC NULLS LAST,
      device_type DESC NULLS LAST, region DESC NULLS LAST, ip_address DESC NULLS LAST) AS rn
    FROM customer_master WHERE user_id IS NOT NULL) WHERE rn = 1)"""

_ABANDONED_CARTS = """ab_carts AS (
  SELECT DISTINCT a.landing_date, a.user_id, coalesce(t.total_cart_price, 0) AS value
  FROM abandoned a LEFT JOIN totals t ON a.landing_date = t.landing_date AND a.user_id = t.user_id
  WHERE a.user_id IS NOT NULL)"""

ABANDONMENT_BY_REGION_SQL = f"""WITH {cart_ctes()}, {_CURRENT}, {_ABANDONED_CARTS}
SELECT region, count(*) AS abandoned_carts, sum(value) AS abandoned_value,
       dense_rank() OVER (ORDER BY count(*) DESC) AS rank
FROM ab_carts JOIN current USING (user_id) GROUP BY region"""

ABANDONMENT_BY_REGION_DAILY_SQL = f"""WITH {cart_ctes()}, {_CURRENT}, {_ABANDONED_CARTS}
SELECT landing_date, region, count(*) AS abandoned_carts, sum(value) AS abandoned_value
FROM ab_carts JOIN current USING (user_id) GROUP BY landing_date, region"""

ABANDONMENT_TREND_DAILY_SQL = f"""WITH {cart_ctes()},
carts AS (SELECT DISTINCT landing_date, user_id FROM cart_activity
          WHERE user_id IS NOT NULL AND activity_type IN {CART_TYPES_SQL}),
abc AS (SELECT DISTINCT landing_date, user_id FROM abandoned WHERE user_id IS NOT NULL),
per_day AS (SELECT c.landing_date, count(*) AS carts, count(b.user_id) AS abandoned_carts
            FROM carts c LEFT JOIN abc b USING (landing_date, user_id) GROUP BY c.landing_date)
SELECT landing_date, carts, abandoned_carts, abandoned_carts / carts AS rate,
       dense_rank() OVER (ORDER BY abandoned_carts DESC) AS rank FROM per_day"""

ABANDONMENT_BY_DEVICE_TYPE_SQL = f"""WITH {cart_ctes()}, {_CURRENT},
carts AS (SELECT DISTINCT landing_date, user_id FROM cart_activity
          WHERE user_id IS NOT NULL AND activity_type IN {CART_TYPES_SQL}),
abc AS (SELECT DISTINCT landing_date, user_id FROM abandoned WHERE user_id IS NOT NULL)
SELECT cu.device_type, count(*) AS carts, count(b.user_id) AS abandoned_carts,
       count(b.user_id) / count(*) AS rate
FROM carts c JOIN current cu USING (user_id) LEFT JOIN abc b USING (landing_date, user_id)
GROUP BY cu.device_type"""

TOP_FAILURE_REASONS_SQL = f"""WITH {cart_ctes()},
abc AS (SELECT DISTINCT landing_date, user_id FROM abandoned WHERE user_id IS NOT NULL),
counted AS (
  SELECT a.activity_type, a.failure_reason FROM cart_activity a
  JOIN abc USING (landing_date, user_id)
  LEFT JOIN last_checkout c USING (landing_date, user_id)
  WHERE a.status = 'failed' AND a.failure_reason IS NOT NULL AND (c.l IS NULL OR a.timestamp > c.l)),
g AS (SELECT activity_type, failure_reason, count(*) AS failures FROM counted GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY failures DESC, activity_type NULLS FIRST, failure_reason NULLS FIRST) AS INT) AS position
FROM g ORDER BY position LIMIT 10"""

FAILURE_REASONS_ALL_EVENTS_SQL = """
WITH g AS (SELECT activity_type, failure_reason, count(*) AS failures FROM cart_activity
           WHERE status = 'failed' GROUP BY ALL)
SELECT *, failures / sum(failures) OVER () AS share FROM g"""

FAILURE_REASON_TREND_DAILY_SQL = """
SELECT landing_date, activity_type, failure_reason, count(*) AS failures, count(DISTINCT user_id) AS users
FROM cart_activity WHERE status = 'failed' GROUP BY ALL"""

ABANDONED_VALUE_BY_CATEGORY_SQL = f"""WITH {cart_ctes()}
SELECT landing_date, category, count(DISTINCT (user_id, product_id)) AS lines,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(cart_price), 0) AS value
FROM counting_rows GROUP BY ALL"""

TOP_ABANDONED_PRODUCTS_SQL = f"""WITH {cart_ctes()},
g AS (SELECT product_id, count(DISTINCT (landing_date, user_id)) AS carts, sum(quantity) AS quantity,
             sum(cart_price) AS value FROM counting_rows GROUP BY product_id)
SELECT *, CAST(row_number() OVER (ORDER BY carts DESC, product_id) AS INT) AS position
FROM g ORDER BY position LIMIT 20"""

CHECKOUT_OUTCOMES_BY_PAYMENT_METHOD_SQL = """
WITH g AS (SELECT payment_method, status, count(*) AS checkouts, coalesce(sum(cart_total_amount), 0) AS amount
           FROM cart_activity WHERE activity_type = 'checkout' GROUP BY ALL)
SELECT *, checkouts / sum(checkouts) OVER (PARTITION BY payment_method) AS share FROM g"""

LOGIN_FAILURE_RATES_SQL = """
SELECT login_method, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'failed') / count(*) AS rate
FROM cart_activity WHERE activity_type = 'login' GROUP BY ALL"""

ACTIVITY_PROFILE_SQL = """
WITH g AS (SELECT activity_type, status, count(*) AS events FROM cart_activity GROUP BY ALL)
SELECT *, events / sum(events) OVER (PARTITION BY activity_type) AS share_of_type,
       events / sum(events) OVER () AS share_of_all FROM g"""

CONVERSION_FUNNEL_DAILY_SQL = """
SELECT landing_date,
  count(DISTINCT user_id) FILTER (WHERE activity_type = 'login' AND status = 'success') AS logged_in,
  count(DISTINCT user_id) FILTER (WHERE activity_type = 'cart-add') AS added,
  count(DISTINCT user_id) FILTER (WHERE activity_type = 'checkout') AS attempted,
  count(DISTINCT user_id) FILTER (WHERE activity_type = 'checkout' AND status = 'success') AS purchased
FROM cart_activity GROUP BY landing_date"""

NEW_VS_RETURNING_USERS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT landing_date, user_id FROM cart_activity WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(landing_date) AS first_day FROM d GROUP BY user_id)
SELECT landing_date, count(*) AS active, count(*) FILTER (WHERE landing_date = first_day) AS new_users,
       count(*) FILTER (WHERE landing_date > first_day) AS returning_users
FROM d JOIN f USING (user_id) GROUP BY landing_date"""

HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT CAST(isodow(timestamp) AS INT) AS weekday, CAST(hour(timestamp) AS INT) AS hour, activity_type,
       count(*) AS events
FROM cart_activity WHERE timestamp IS NOT NULL GROUP BY ALL"""

HIGH_VOLUME_USERS_SQL = """
WITH u AS (SELECT landing_date, user_id, count(*) AS events,
                  count(*) FILTER (WHERE activity_type IN ('cart-add', 'cart-update', 'cart-remove')) AS cart_events,
                  count(*) FILTER (WHERE activity_type = 'checkout') AS checkouts
           FROM cart_activity GROUP BY ALL),
d AS (SELECT landing_date, count(*) AS n FROM cart_activity GROUP BY ALL)
SELECT landing_date, user_id, events, events / n AS share, cart_events, checkouts
FROM u JOIN d USING (landing_date) WHERE user_id IS NOT NULL AND events / n >= 0.02"""

PRODUCT_CATALOG_SNAPSHOT_SQL = """
WITH r AS (SELECT * FROM cart_activity WHERE activity_type IN ('cart-add', 'cart-update', 'cart-remove')
           AND product_id IS NOT NULL AND timestamp IS NOT NULL),
latest AS (SELECT * FROM (SELECT product_id, product_name, category, cart_price,
             row_number() OVER (PARTITION BY product_id ORDER BY timestamp DESC, source_file DESC, line_no DESC) AS rn
           FROM r) WHERE rn = 1),
stats AS (SELECT product_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS cart_events,
                 count(DISTINCT cart_price) AS prices FROM r GROUP BY product_id)
SELECT l.product_id, l.product_name, l.category, l.cart_price, s.first_seen, s.last_seen, s.cart_events, s.prices
FROM latest l JOIN stats s USING (product_id)"""

LATE_LANDING_REPORT_SQL = """
WITH f AS (SELECT source_file, landing_date, count(*) AS n, max(timestamp) AS last FROM cart_activity GROUP BY ALL)
SELECT landing_date, CAST(landing_date - CAST(last AS DATE) AS INT) AS lag_days, count(DISTINCT source_file) AS files,
       sum(n) AS events
FROM f GROUP BY ALL"""

CUSTOMER_ABANDONMENT_HISTORY_SQL = f"""WITH {cart_ctes()}, {_ABANDONED_CARTS}
SELECT c.user_id, count(*) AS abandoned_days, sum(c.value) AS abandoned_value, min(c.landing_date) AS first_day,
       max(c.landing_date) AS last_day,
       count(*) FILTER (WHERE s.price_bucket IN ('Bucket5', 'Bucket10')) AS promoted_days
FROM ab_carts c LEFT JOIN segments s USING (landing_date, user_id) GROUP BY c.user_id"""

REPEAT_ABANDONERS_SQL = f"""WITH {cart_ctes()}, {_CURRENT},
d AS (SELECT user_id, count(DISTINCT landing_date) AS abandoned_days FROM abandoned
      WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT landing_date) >= 3)
SELECT d.user_id, cu.name, cu.user_email, cu.region, d.abandoned_days FROM d JOIN current cu USING (user_id)"""

SCOPE_CLEARED_CARTS_SQL = f"""WITH {cart_ctes()},
overall AS (SELECT user_id, max(timestamp) AS cleared_by FROM cart_activity
            WHERE activity_type = 'checkout' AND status = 'success' AND user_id IS NOT NULL GROUP BY user_id)
SELECT DISTINCT a.landing_date, a.user_id, o.cleared_by FROM abandoned a JOIN overall o USING (user_id)
WHERE o.cleared_by IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM abandoned b WHERE b.landing_date = a.landing_date AND b.user_id = a.user_id
    AND b.timestamp > o.cleared_by)"""

PROMOTION_BUCKET_SUMMARY_DAILY_SQL = f"""WITH {cart_ctes()}
SELECT landing_date, cart_status, price_bucket, count(*) AS carts, sum(total_cart_price) AS value
FROM segments GROUP BY ALL"""

PROMOTION_TIER_CHANGES_SQL = f"""WITH {cart_ctes()},
l AS (SELECT user_id, landing_date, lag(landing_date) OVER w AS previous_date, lag(price_bucket) OVER w AS previous_bucket,
             price_bucket FROM segments WINDOW w AS (PARTITION BY user_id ORDER BY landing_date))
SELECT * FROM l WHERE previous_date IS NOT NULL AND previous_bucket <> price_bucket"""

PROMOTION_RECOVERY_RATE_SQL = f"""WITH {cart_ctes()},
p AS (SELECT landing_date, user_id FROM segments WHERE price_bucket IN ('Bucket5', 'Bucket10')),
r AS (SELECT p.landing_date, p.user_id, EXISTS (
        SELECT 1 FROM cart_activity a WHERE a.user_id = p.user_id AND a.activity_type = 'checkout'
          AND a.status = 'success' AND a.landing_date BETWEEN p.landing_date + 1 AND p.landing_date + 7) AS rec
      FROM p)
SELECT landing_date, count(*) AS promoted, count(*) FILTER (WHERE rec) AS recovered,
       count(*) FILTER (WHERE rec) / count(*) AS rate FROM r GROUP BY landing_date"""

CARTS_RECOVERED_NEXT_DAY_SQL = f"""WITH {cart_ctes()},
c AS (SELECT landing_date, user_id, max(timestamp) AS t FROM abandoned WHERE user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT c.*, EXISTS (
        SELECT 1 FROM cart_activity a WHERE a.user_id = c.user_id AND a.activity_type = 'checkout'
          AND a.status = 'success' AND a.landing_date = c.landing_date + 1 AND (c.t IS NULL OR a.timestamp > c.t)) AS rec
      FROM c)
SELECT landing_date, count(*) AS abandoned_carts, count(*) FILTER (WHERE rec) AS recovered_next_day
FROM r GROUP BY landing_date"""

INACTIVE_CUSTOMERS_SQL = """
SELECT user_id, count(*) AS records, max(landed_at) AS last_landed FROM customer_master c
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cart_activity a WHERE a.user_id = c.user_id)
GROUP BY user_id"""

UNKNOWN_CUSTOMER_EVENTS_SQL = """
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE activity_type IN ('cart-add', 'cart-update', 'cart-remove')) AS cart_events,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM cart_activity a
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.user_id = a.user_id)
GROUP BY user_id"""

DUPLICATE_CUSTOMER_RECORDS_SQL = """
SELECT user_id, count(*) AS records,
       count(DISTINCT (name, user_email, phone_number, address, device_type, region, ip_address)) AS versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM customer_master GROUP BY user_id HAVING count(*) > 1"""

CURRENT_CUSTOMERS_SQL = f"""WITH {_CURRENT}
SELECT user_id, name, user_email, phone_number, address, device_type, region, ip_address, source_file, landed_at
FROM current"""

EVENT_QUALITY_VIOLATIONS_SQL = """
WITH a AS (SELECT *, activity_type IN ('cart-add', 'cart-update', 'cart-remove') AS cart FROM cart_activity),
r AS (SELECT
  count(*) FILTER (WHERE activity_type IS NULL OR activity_type NOT IN
    ('login', 'logout', 'cart-add', 'cart-update', 'cart-remove', 'checkout')) AS bad_activity_type,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('success', 'failed', 'abandoned')) AS bad_status,
  count(*) FILTER (WHERE timestamp IS NULL) AS missing_timestamp,
  count(*) FILTER (WHERE user_id IS NULL) AS missing_user_id,
  count(*) FILTER (WHERE cart AND (product_id IS NULL OR quantity IS NULL OR cart_price IS NULL)) AS cart_missing_field,
  count(*) FILTER (WHERE cart AND (quantity > 5 OR quantity < CASE WHEN activity_type = 'cart-remove' THEN 0 ELSE 1 END))
    AS bad_quantity,
  count(*) FILTER (WHERE cart AND cart_price <= 0) AS bad_price,
  count(*) FILTER (WHERE status = 'failed' AND failure_reason IS NULL) AS failed_without_reason,
  count(*) FILTER (WHERE failure_reason IS NOT NULL AND status IS DISTINCT FROM 'failed') AS reason_without_failure,
  count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM customer_master
    WHERE user_id IS NOT NULL)) AS unknown_customer,
  count(*) - count(DISTINCT (source_file, line_no)) AS repeated_line,
  (SELECT count(*) - count(DISTINCT user_id) FROM customer_master) AS repeated_customer
  FROM a)
UNPIVOT r ON bad_activity_type, bad_status, missing_timestamp, missing_user_id,
  cart_missing_field, bad_quantity, bad_price, failed_without_reason, reason_without_failure, unknown_customer,
  repeated_line, repeated_customer INTO NAME rule VALUE violations"""

DEDUPLICATED_ACTIVITY_SQL = """
WITH b AS (SELECT *, regexp_replace(source_file, '\\.1$', '') AS base, source_file <> regexp_replace(source_file, '\\.1$', '') AS is_copy
           FROM cart_activity),
r AS (SELECT *, row_number() OVER (PARTITION BY base, line_no ORDER BY is_copy) AS rn FROM b)
SELECT landing_date, base AS source_file, line_no, user_id, timestamp, session_id, activity_type, status, login_method,
       logout_reason, failure_reason, product_id, product_name, category, quantity, cart_price, order_id,
       cart_total_amount, item_count, payment_method
FROM r WHERE rn = 1"""

_SESSION_ROWS = """s AS (
  SELECT *, lag(activity_type) OVER w AS prev_type, lag(status) OVER w AS prev_status,
         row_number() OVER w AS pos
  FROM cart_activity WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, source_file, line_no)),
n AS (
  SELECT *, sum(CASE WHEN pos = 1 OR activity_type = 'login' OR prev_type = 'logout'
                      OR (prev_type = 'checkout' AND prev_status = 'success') THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY timestamp, source_file, line_no, pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM s),
sessions AS (
  SELECT user_id, session_no, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
         count(*) FILTER (WHERE activity_type IN ('cart-add', 'cart-update', 'cart-remove')) AS cart_events,
         coalesce(bool_or(activity_type = 'checkout' AND status = 'success'), false) AS purchased
  FROM n GROUP BY user_id, session_no)"""

SESSIONIZE_EVENTS_SQL = f"WITH {_SESSION_ROWS} SELECT * FROM sessions"

SESSION_ABANDONMENT_SQL = f"""WITH {_SESSION_ROWS}
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS shopping_sessions,
       count(*) FILTER (WHERE NOT purchased) AS abandoned_sessions,
       count(*) FILTER (WHERE NOT purchased) / count(*) AS rate
FROM sessions WHERE cart_events > 0 GROUP BY ALL"""

RECORDED_SESSION_SUMMARY_SQL = """
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events, min(timestamp) AS session_start,
       max(timestamp) AS session_end, date_diff('microsecond', min(timestamp), max(timestamp)) / 1e6 AS duration_seconds,
       coalesce(bool_or(activity_type = 'checkout' AND status = 'success'), false) AS purchased
FROM cart_activity WHERE session_id IS NOT NULL GROUP BY session_id"""



def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each daily-job stage per landing day."""
    return daily.stage_row_counts(activity(spark, data_dir), customers(spark, data_dir))


def shared_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked by a shared e-mail or phone number."""
    return cust.shared_identity_groups(customers(spark, data_dir))


def _daily_count(sql: str, name: str) -> str:
    return f"(SELECT landing_date, count(*) AS {name} FROM ({sql}) GROUP BY landing_date)"


STAGE_ROW_COUNTS_SQL = f"""
SELECT ev.landing_date, ev.events, ev.cart_events,
       coalesce(ab.abandoned_events, 0) AS abandoned_events, coalesce(fl.flagged_events, 0) AS flagged_events,
       coalesce(oc.open_cart_lines, 0) AS open_cart_lines, coalesce(rp.report_rows, 0) AS report_rows,
       coalesce(en.enriched_rows, 0) AS enriched_rows
FROM (SELECT landing_date, count(*) AS events,
             count(*) FILTER (WHERE activity_type IN {CART_TYPES_SQL}) AS cart_events
      FROM cart_activity GROUP BY landing_date) ev
LEFT JOIN {_daily_count(cart_sql.ABANDONED_CART_EVENTS_SQL, "abandoned_events")} ab USING (landing_date)
LEFT JOIN {_daily_count(cart_sql.FLAGGED_CART_EVENTS_SQL, "flagged_events")} fl USING (landing_date)
LEFT JOIN {_daily_count(cart_sql.OPEN_CART_LINES_SQL, "open_cart_lines")} oc USING (landing_date)
LEFT JOIN {_daily_count(cart_sql.DAILY_PROMOTION_REPORT_SQL, "report_rows")} rp USING (landing_date)
LEFT JOIN {_daily_count(cart_sql.DAILY_ENRICHED_EVENTS_SQL, "enriched_rows")} en USING (landing_date)"""

SHARED_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT user_id, ident FROM (
    SELECT user_id, 'e:' || lower(trim(user_email)) AS ident FROM customer_master
    WHERE user_id IS NOT NULL AND length(lower(trim(user_email))) > 0
    UNION ALL
    SELECT user_id, 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM customer_master
    WHERE user_id IS NOT NULL AND length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7)),
edges AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM links a JOIN links b ON a.ident = b.ident),
reach(u, v) AS (SELECT u, v FROM edges UNION SELECT r.u, e.v FROM reach r JOIN edges e ON r.v = e.u)
SELECT u AS user_id, min(v) AS group_id, count(DISTINCT v) AS group_size FROM reach GROUP BY u
HAVING count(DISTINCT v) >= 2"""


def abandonment_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active customer, the modelled chance of abandoning the next cart."""
    from cartlens.operators.models import abandonment_propensity

    return abandonment_propensity(activity(spark, data_dir), customers(spark, data_dir))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments from cart and checkout behaviour."""
    from cartlens.operators.models import behaviour_clusters

    return behaviour_clusters(activity(spark, data_dir), customers(spark, data_dir))


def co_abandoned_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products left together in abandoned carts, with the number of carts holding both."""
    from cartlens.operators.pairs import co_abandoned_pairs

    return co_abandoned_pairs(activity(spark, data_dir))


CO_ABANDONED_PRODUCT_PAIRS_SQL = f"""WITH {cart_ctes()},
lines AS (SELECT DISTINCT landing_date, user_id, product_id FROM abandoned
          WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts
FROM lines a JOIN lines b ON a.landing_date = b.landing_date AND a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY ALL"""


def abandoned_value_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned carts and value by hour of the last cart event."""
    return insights.abandoned_value_by_hour(activity(spark, data_dir))


def checkout_failure_recovery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed checkouts per day and the share recovered by a later successful checkout."""
    return insights.checkout_failure_recovery(activity(spark, data_dir))


ABANDONED_VALUE_BY_HOUR_SQL = f"""WITH {cart_ctes()}, {_ABANDONED_CARTS},
last_event AS (SELECT landing_date, user_id, max(timestamp) AS t FROM cart_activity
               WHERE user_id IS NOT NULL AND activity_type IN {CART_TYPES_SQL} GROUP BY ALL)
SELECT CAST(hour(l.t) AS INT) AS hour, count(*) AS abandoned_carts, sum(c.value) AS abandoned_value
FROM ab_carts c JOIN last_event l USING (landing_date, user_id) GROUP BY ALL"""

CHECKOUT_FAILURE_RECOVERY_DAILY_SQL = """
WITH f AS (SELECT * FROM cart_activity WHERE activity_type = 'checkout' AND status = 'failed'
           AND user_id IS NOT NULL AND timestamp IS NOT NULL),
r AS (SELECT f.landing_date, EXISTS (SELECT 1 FROM cart_activity s WHERE s.landing_date = f.landing_date
        AND s.user_id = f.user_id AND s.activity_type = 'checkout' AND s.status = 'success'
        AND s.timestamp > f.timestamp) AS rec FROM f)
SELECT landing_date, count(*) AS failed_checkouts, count(*) FILTER (WHERE rec) AS recovered,
       count(*) FILTER (WHERE rec) / count(*) AS rate
FROM r GROUP BY landing_date"""
