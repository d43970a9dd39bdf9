"""Every report whose result can be stated in SQL is compared with that
statement, run by DuckDB over the same Parquet tables."""

import pytest

from cartwheel.plans import daily, reports
from tests.oracle import assert_same, duck

CASES = [
    ("flat_customer_events", daily.flat_customer_events, daily.FLAT_CUSTOMER_EVENTS_SQL),
    ("flat_customer_events_with_region", daily.flat_customer_events_with_region,
     daily.FLAT_CUSTOMER_EVENTS_WITH_REGION_SQL),
    ("backfill_flat_events", daily.backfill_flat_events, daily.BACKFILL_FLAT_EVENTS_SQL),
    ("flat_customer_events_as_of", daily.flat_customer_events_as_of,
     daily.FLAT_CUSTOMER_EVENTS_AS_OF_SQL),
    ("scan_recent_events", daily.recent_events, daily.SCAN_RECENT_EVENTS_SQL),
    ("session_totals", daily.recent_session_totals, daily.SESSION_TOTALS_SQL),
    ("latest_user", daily.current_users, daily.LATEST_USER_SQL),
    ("latest_product", daily.current_products, daily.LATEST_PRODUCT_SQL),
    ("latest_session", daily.current_sessions, daily.LATEST_SESSION_SQL),
    ("product_hierarchy", daily.product_hierarchy, daily.PRODUCT_HIERARCHY_SQL),
    ("read_warehouse_table", daily.warehouse_products, daily.WAREHOUSE_PRODUCTS_SQL),
    ("live_activity", reports.live_activity, reports.LIVE_ACTIVITY_SQL),
    ("live_activity_sliding", reports.live_activity_sliding, reports.LIVE_ACTIVITY_SLIDING_SQL),
    ("campaign_revenue", reports.campaign_revenue, reports.CAMPAIGN_REVENUE_SQL),
    ("payment_method_mix", reports.payment_method_mix, reports.PAYMENT_METHOD_MIX_SQL),
    ("category_daily_revenue", reports.category_daily_revenue, reports.CATEGORY_DAILY_REVENUE_SQL),
    ("category_tree_revenue", reports.category_tree_revenue, reports.CATEGORY_TREE_REVENUE_SQL),
    ("region_revenue", reports.region_revenue, reports.REGION_REVENUE_SQL),
    ("profile_events", reports.profile_events, reports.PROFILE_EVENTS_SQL),
    ("session_conversion_by_hour", reports.session_conversion_by_hour,
     reports.SESSION_CONVERSION_BY_HOUR_SQL),
    ("session_facts", reports.session_facts, reports.SESSION_FACTS_SQL),
    ("journey_state", reports.journey_state, reports.JOURNEY_STATE_SQL),
    ("purchase_path", reports.purchase_path, reports.PURCHASE_PATH_SQL),
    ("purchase_path_counts", reports.purchase_path_counts, reports.PURCHASE_PATH_COUNTS_SQL),
    ("event_gaps", reports.event_gaps, reports.EVENT_GAPS_SQL),
    ("audit_sessions", reports.audit_sessions, reports.AUDIT_SESSIONS_SQL),
    ("funnel", reports.funnel, reports.FUNNEL_SQL),
    ("funnel_by_campaign", reports.funnel_by_campaign, reports.FUNNEL_BY_CAMPAIGN_SQL),
    ("funnel_by_device", reports.funnel_by_device, reports.FUNNEL_BY_DEVICE_SQL),
    ("segment_users", reports.segment_users, reports.SEGMENT_USERS_SQL),
    ("retention_cohorts", reports.retention_cohorts, reports.RETENTION_COHORTS_SQL),
    ("retention_weekly_visits", reports.retention_weekly_visits,
     reports.RETENTION_WEEKLY_VISITS_SQL),
    ("churn_features", reports.churn_features, reports.CHURN_FEATURES_SQL),
    ("duplicate_events", reports.duplicate_events, reports.DUPLICATE_EVENTS_SQL),
    ("malformed_ids", reports.malformed_ids, reports.MALFORMED_IDS_SQL),
    ("unmatched_dimension_keys", reports.unmatched_dimension_keys,
     reports.UNMATCHED_DIMENSION_KEYS_SQL),
    ("purchase_price_check", reports.purchase_price_check, reports.PURCHASE_PRICE_CHECK_SQL),
    ("read_warehouse_query", daily.warehouse_query, daily.CUSTOMERS_PER_REGION.replace("REGION_ID", "region_id")
     .replace("COUNTRY", "country").replace("STATE", "state").replace("CITY", "city").replace("USERS", "users")),
    ("daily_kpis", reports.daily_kpis, reports.DAILY_KPIS_SQL),
    ("abandoned_carts", reports.abandoned_carts, reports.ABANDONED_CARTS_SQL),
    ("attribute_purchases", reports.attribute_purchases, reports.ATTRIBUTE_PURCHASES_SQL),
    ("bought_together", reports.bought_together, reports.BOUGHT_TOGETHER_SQL),
    ("stamp_event_categories", reports.stamp_event_categories, reports.STAMP_EVENT_CATEGORIES_SQL),
]


_CONNECTIONS = {}


@pytest.fixture(params=[("sf0.01", "UTC"), ("odd", "UTC"), ("sf0.001", "America/New_York")],
                ids=["sf0.01", "odd", "sf0.001-new-york"])
def tables_and_con(request):
    import os
    name, zone = request.param
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if (folder, zone) not in _CONNECTIONS:
        _CONNECTIONS[(folder, zone)] = duck(folder, zone)
    return folder, _CONNECTIONS[(folder, zone)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_and_con, name, job, sql):
    folder, con = tables_and_con
    assert_same(job(spark, folder), con, sql)
