"""Declared schemas and column lists of the activity log and customer master."""

from pyspark.sql import types as T

# The seventeen keys an activity event can carry, in landing order.
EVENT_FIELDS = [
    "timestamp", "user_id", "session_id", "activity_type", "status",
    "login_method", "logout_reason", "failure_reason",
    "product_id", "product_name", "category", "quantity", "cart_price",
    "order_id", "cart_total_amount", "item_count", "payment_method",
]

MONEY = T.DecimalType(12, 2)
TOTAL_MONEY = T.DecimalType(22, 2)

EVENT_TYPES = {
    "timestamp": T.TimestampNTZType(),
    "quantity": T.LongType(),
    "cart_price": MONEY,
    "cart_total_amount": MONEY,
    "item_count": T.LongType(),
}

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, EVENT_TYPES.get(name, T.StringType()), True) for name in EVENT_FIELDS]
)

# Column order of the parsed activity table.
ACTIVITY_COLUMNS = [
    "landing_date", "source_file", "line_no", "user_id", "timestamp", "session_id",
    "activity_type", "status", "login_method", "logout_reason", "failure_reason",
    "product_id", "product_name", "category", "quantity", "cart_price", "order_id",
    "cart_total_amount", "item_count", "payment_method",
]

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("landing_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
    + [EVENT_SCHEMA[name] for name in ACTIVITY_COLUMNS[3:]]
)

# The eight fields of a customer record.
CUSTOMER_FIELDS = [
    "user_id", "name", "user_email", "phone_number", "address",
    "device_type", "region", "ip_address",
]

CUSTOMER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CUSTOMER_FIELDS])

CUSTOMER_MASTER_SCHEMA = T.StructType(
    list(CUSTOMER_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

# Columns of the enriched (trend) table, in published order.
ENRICHED_COLUMNS = (
    ["landing_date"]
    + CUSTOMER_FIELDS
    + [c for c in EVENT_FIELDS if c != "user_id"]
    + ["total_quantity", "total_cart_price"]
)

#: The published promotion report.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("landing_date", T.DateType(), True),
        *[T.StructField(c, T.StringType(), True) for c in ("user_id", "name", "user_email", "phone_number")],
        T.StructField("total_quantity", T.LongType(), True),
        T.StructField("total_cart_price", TOTAL_MONEY, True),
        *[T.StructField(c, T.StringType(), True) for c in ("cart_status", "price_bucket")],
    ]
)
