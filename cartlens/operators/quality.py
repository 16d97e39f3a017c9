"""Data-quality checks of the activity log and the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.predicates import ACTIVITY_TYPES, STATUSES, is_cart_event


def event_quality_violations(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Violations per data rule; every rule is reported, with 0 when clean.

    Row rules are counted in one pass. The unknown-customer rule compares
    per-user row counts (one row per user) with the distinct customer ids.
    """
    cart = is_cart_event()
    at, st, qty = F.col("activity_type"), F.col("status"), F.col("quantity")
    low = F.when(at == "cart-remove", F.lit(0)).otherwise(F.lit(1))
    row_rules = events.agg(
        F.count_if(at.isNull() | ~at.isin(*ACTIVITY_TYPES)).alias("bad_activity_type"),
        F.count_if(st.isNull() | ~st.isin(*STATUSES)).alias("bad_status"),
        F.count_if(F.col("timestamp").isNull()).alias("missing_timestamp"),
        F.count_if(F.col("user_id").isNull()).alias("missing_user_id"),
        F.count_if(cart & (F.col("product_id").isNull() | qty.isNull() | F.col("cart_price").isNull())).alias(
            "cart_missing_field"
        ),
        F.count_if(cart & ((qty < low) | (qty > 5))).alias("bad_quantity"),
        F.count_if(cart & (F.col("cart_price") <= 0)).alias("bad_price"),
        F.count_if((st == "failed") & F.col("failure_reason").isNull()).alias("failed_without_reason"),
        F.count_if(F.col("failure_reason").isNotNull() & ~st.eqNullSafe("failed")).alias("reason_without_failure"),
        (F.count(F.lit(1)) - F.count_distinct("source_file", "line_no")).alias("repeated_line"),
    )
    known = customers.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    unknown = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(known, "user_id", "left_anti")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("unknown_customer"))
    )
    repeated = customers.agg((F.count(F.lit(1)) - F.count_distinct("user_id")).alias("repeated_customer"))
    by_rule = [f.unpivot([], f.columns, "rule", "violations") for f in (row_rules, unknown, repeated)]
    return by_rule[0].unionByName(by_rule[1]).unionByName(by_rule[2])


def deduplicated_activity(events: DataFrame) -> DataFrame:
    """One row per line identity (source_file without a trailing '.1', line_no).

    Lines read twice are copies; a file landed twice as '<file>.1' repeats the
    original's lines. The copy from the original file is preferred; the
    suffix is removed from source_file. Rows are dealt out once, in the order
    of their files, before they are compared. The result keeps that order, so
    each part of it holds few landing days and can be written as it is.
    """
    base = F.regexp_replace("source_file", r"\.1$", "")
    cols = events.columns
    rest = [c for c in cols if c not in ("source_file", "line_no")]
    ranked = events.withColumn("_base", base).withColumn("_is_copy", F.col("source_file") != F.col("_base"))
    return (
        ranked.repartitionByRange("_base", "line_no")
        .groupBy("_base", "line_no")
        .agg(F.min(F.struct("_is_copy", *rest)).alias("_r"))
        .select(F.col("_base").alias("source_file"), "line_no", *[F.col("_r." + c).alias(c) for c in rest])
        .select(*cols)
    )
