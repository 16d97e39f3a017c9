"""A hand-built day of cart activity that pins every subtle rule of the cart jobs.

All ids, names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cartlens.schemas import ACTIVITY_SCHEMA, CUSTOMER_MASTER_SCHEMA

DAY = dt.date(2026, 6, 1)
FILE = "raw/20260601/cart_data_golden.json"

# line, HH:MM, user, activity_type, status, product, quantity, unit price, failure_reason
EVENTS = [
    (1, "00:01", "u01", "cart-add", "success", "p1", 2, "40.00", None),
    (2, "00:02", "u01", "cart-add", "success", "p2", 1, "60.00", None),
    (3, "00:03", "u02", "cart-add", "success", "p1", 1, "40.00", None),
    (4, "00:04", "u02", "cart-add", "success", "p3", 1, "60.01", None),
    (5, "00:05", "u03", "cart-add", "success", "p1", 3, "40.00", None),
    (6, "00:06", "u03", "checkout", "success", None, None, None, None),
    (7, "00:07", "u04", "cart-add", "success", "p1", 5, "40.00", None),
    (8, "00:08", "u04", "cart-update", "success", "p2", 2, "60.00", None),
    (9, "00:09", "u04", "checkout", "success", None, None, None, None),
    (10, "00:10", "u04", "cart-add", "success", "p3", 2, "60.01", None),
    (11, "00:11", "u05", "cart-add", "success", "p1", 4, "40.00", None),
    (12, "00:12", "u05", "cart-update", "success", "p1", 2, "40.00", None),
    (13, "00:13", "u05", "cart-add", "success", "p1", 1, "40.00", None),
    (14, "00:14", "u06", "cart-add", "success", "p4", 3, "250.00", None),
    (15, "00:15", "u06", "cart-remove", "success", "p4", 0, "250.00", None),
    (16, "00:16", "u07", "cart-add", "failed", "p4", 2, "250.00", "out_of_stock"),
    (17, "00:17", "u07", "checkout", "failed", None, None, None, "card_declined"),
    (18, "00:18", "u07", "checkout", "abandoned", None, None, None, None),
    (19, "00:19", "u08", "cart-update", "success", "p1", 4, "40.00", None),
    (20, "00:19", "u08", "cart-remove", "success", "p1", 1, "40.00", None),
    (21, "00:19", "u08", "cart-add", "success", "p1", 5, "40.00", None),
    (22, "00:20", "u09", "checkout", "success", None, None, None, None),
    (23, "00:20", "u09", "cart-add", "success", "p1", 2, "40.00", None),
    (24, "00:21", "u10", "login", "failed", None, None, None, "mfa_failed"),
    (25, "00:22", "u10", "login", "success", None, None, None, None),
    (26, "00:23", "u10", "logout", "success", None, None, None, None),
    (27, "00:24", "u11", "cart-add", "success", "p1", 2, "40.00", None),
    (28, "00:25", "u12", "cart-add", "success", "p5", 2, "0.50", None),
    (29, "00:26", "u13", "cart-add", "success", "p4", 1, "250.00", None),
]

REGIONS = {
    "u01": "US", "u02": "US", "u03": "US", "u04": "US",
    "u05": "EU", "u06": "EU", "u07": "EU", "u08": "EU",
    "u09": "APAC", "u10": "APAC", "u12": "APAC", "u13": "LATAM", "u14": "LATAM",
}


def golden_events(spark: SparkSession, rows=EVENTS, day: dt.date = DAY, file: str = FILE) -> DataFrame:
    return spark.createDataFrame(event_tuples(rows, day, file), ACTIVITY_SCHEMA)


def busy_events(spark: SparkSession, count: int = 900) -> DataFrame:
    """A day on which one account has half of the events; they go through all steps from login to logout."""
    steps = ["login", "cart-add", "cart-add", "cart-update", "checkout", "cart-add", "cart-remove", "cart-add", "logout"]
    rows = []
    for i in range(count):
        user = "busy" if i % 2 else f"u{i % 14}"
        kind = steps[i // 14 % 9]
        product = f"p{i % 3}" if kind.startswith("cart") else None
        rows.append((i, f"{i // 60:02d}:{i % 60:02d}", user, kind, "success", product, product and i % 4, product and "1.50", None))
    return golden_events(spark, rows)


def event_tuples(rows, day: dt.date = DAY, file: str = FILE) -> list[tuple]:
    """Activity-table tuples of (line, HH:MM, user, type, status, product, quantity, price, reason) rows."""
    data = []
    for line, hhmm, user, kind, status, product, qty, price, reason in rows:
        h, m = map(int, hhmm.split(":"))
        ts = dt.datetime.combine(day, dt.time(h, m))
        data.append(
            (day, file, line, user, ts, "s-" + (user or "none"), kind, status, None, None, reason, product,
             None if product is None else "Item " + product, None if product is None else "Books", qty,
             None if price is None else Decimal(price), None, None, None, None)
        )
    return data


def golden_customers(spark: SparkSession) -> DataFrame:
    landed = dt.datetime(2026, 5, 1, 8, 0)
    data = [
        (u, "Name " + u, u + "@example.com", "555-010-00" + u[1:], "1 Main St", "Desktop", r, "192.0.2.1",
         "prod/customer_master_golden.json", landed)
        for u, r in REGIONS.items()
    ]
    return spark.createDataFrame(data, CUSTOMER_MASTER_SCHEMA)
