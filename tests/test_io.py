"""Round trips through the raw layouts, idempotent publishing and ingest."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from cartlens.operators import carts
from cartlens.schemas import ACTIVITY_SCHEMA
from tests.compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def _made_up_events(spark, count):
    made = spark.range(1, count + 1).select(
        F.lit("2026-05-01").cast("date").alias("landing_date"), F.lit("raw/20260501/a.json").alias("source_file"),
        F.col("id").alias("line_no"), F.concat(F.lit("user "), F.col("id") % 50).alias("user_id"), F.lit("cart-add").alias("activity_type"),
    )
    return spark.createDataFrame([], ACTIVITY_SCHEMA).unionByName(made, allowMissingColumns=True)


def test_events_are_deduplicated_in_one_shuffle(spark):
    from cartlens.operators import quality

    events = _made_up_events(spark, 100)
    again = events.withColumn("source_file", F.concat("source_file", F.lit(".1")))
    once = quality.deduplicated_activity(events.unionByName(events).unionByName(again))
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    assert _rows(once) == _rows(events)
