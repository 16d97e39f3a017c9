"""Results do not depend on the session time zone: event times are zone-less wall times."""

from __future__ import annotations

import datetime as dt

from cartlens.functions.predicates import epoch_micros
from cartlens.operators import carts, sessions
from cartlens.sources.tables import activity
from tests.compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_epoch_micros_is_exact(spark):
    values = [dt.datetime(1969, 12, 31, 23, 59, 59, 1), dt.datetime(2026, 3, 8, 2, 30, 0, 123456), dt.datetime(2026, 11, 1, 1, 30)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    epoch = dt.datetime(1970, 1, 1)
    expected = [(v - epoch) // dt.timedelta(microseconds=1) for v in values]
    assert [r[0] for r in df.select(epoch_micros("t")).collect()] == expected


def test_results_equal_across_session_zones(spark, odd_dir):
    events = activity(spark, odd_dir)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = (_rows(carts.cart_totals(carts.abandoned_rows(events))), _rows(sessions.recorded_session_summary(events)))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = (_rows(carts.cart_totals(carts.abandoned_rows(events))), _rows(sessions.recorded_session_summary(events)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == ny
