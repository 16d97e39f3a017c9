"""Plan shape: built-in expressions only, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from cartlens.plans import carts, insights

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        carts.abandoned_cart_events,
        carts.flagged_cart_events,
        carts.trend_cart_totals,
        carts.daily_promotion_report,
        carts.daily_enriched_events,
        insights.abandonment_by_region,
        insights.top_failure_reasons,
        insights.sessionize_events,
        insights.event_quality_violations,
    ],
)
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(carts.last_successful_checkout(spark, small_dir))
    assert "ReadSchema: struct<landing_date:date,timestamp:timestamp_ntz,user_id:string,activity_type:string,status:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(timestamp)" in plan


def test_scans_skip_unused_text_columns(spark, small_dir):
    import re

    for job in (insights.abandonment_trend_daily, insights.top_failure_reasons, carts.flagged_cart_events):
        schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(job(spark, small_dir)))
        assert schemas
        for schema in schemas:
            for col in ("product_name", "session_id", "order_id"):
                assert col not in schema or job is carts.flagged_cart_events, (job.__name__, schema)


def test_no_unpartitioned_window_over_events(spark, small_dir):
    # Unpartitioned windows are only allowed on small aggregated results (ranks of days or regions).
    plan = _plan(carts.daily_promotion_report(spark, small_dir))
    assert "Window" not in plan


def test_cart_joins_are_salted(spark, small_dir):
    # The joins of events with per-cart and per-line state carry the salt column as a join key.
    for job in (carts.flagged_cart_events, carts.daily_enriched_events, insights.top_failure_reasons):
        plan = _plan(job(spark, small_dir))
        assert "_salt" in plan, job.__name__


def test_data_rules_and_cart_rules_scan_the_log_twice(spark, small_dir):
    # Besides the stored cart summary, the cart rules read the log once; the data rules read it for rows and for users.
    assert _plan(insights.event_quality_violations(spark, small_dir)).count("FileScan parquet") == 4
    assert _plan(carts.abandoned_cart_events(spark, small_dir)).count("FileScan parquet") == 1
