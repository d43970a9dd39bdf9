"""Plan checks: every batch job stays in the JVM (no Python UDF), uses no
cartesian product or nested-loop join, and prunes its scans."""

import pytest

from cartwheel.plans import daily, reports, wire

JOBS = {
    "flat_table": lambda s, d: daily.build_flat_events(s, d, daily.recent_events(s, d)),
    "flat_table_as_of": daily.flat_customer_events_as_of,
    "product_hierarchy": daily.product_hierarchy,
    "live_activity": reports.live_activity,
    "live_activity_sliding": reports.live_activity_sliding,
    "active_users_approx": reports.active_users_approx,
    "campaign_revenue": reports.campaign_revenue,
    "payment_method_mix": reports.payment_method_mix,
    "category_daily_revenue": reports.category_daily_revenue,
    "region_revenue": reports.region_revenue,
    "profile_events": reports.profile_events,
    "session_facts": reports.session_facts,
    "journey_state": reports.journey_state,
    "purchase_path": reports.purchase_path,
    "event_gaps": reports.event_gaps,
    "audit_sessions": reports.audit_sessions,
    "funnel": reports.funnel,
    "funnel_by_campaign": reports.funnel_by_campaign,
    "funnel_by_device": reports.funnel_by_device,
    "segment_users": reports.segment_users,
    "retention_cohorts": reports.retention_cohorts,
    "retention_weekly_visits": reports.retention_weekly_visits,
    "churn_features": reports.churn_features,
    "duplicate_events": reports.duplicate_events,
    "malformed_ids": reports.malformed_ids,
    "unmatched_dimension_keys": reports.unmatched_dimension_keys,
    "purchase_price_check": reports.purchase_price_check,
    "stamp_event_categories": reports.stamp_event_categories,
    "decode_events": wire.decode_events,
    "to_points": wire.to_points,
    "export_line_protocol": wire.export_line_protocol,
    "arrival_lag_hourly": wire.arrival_lag_hourly,
    "upsert_points": wire.upsert_points,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_jvm(spark, small_tables_dir, name):
    plan = plan_text(JOBS[name](spark, small_tables_dir))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_event_scan_reads_only_needed_columns(spark, small_tables_dir):
    plan = plan_text(reports.payment_method_mix(spark, small_tables_dir))
    assert "ReadSchema: struct<event_type:string,payment_method_id:string,total_price:decimal(12,2)>" in plan
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
