"""Reports over the stored event table and the warehouse dimensions.

Each job reads the tables below ``tables_dir`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); the tests compare the jobs with
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import config
from cartwheel.operators import (accounts, activity, customers, drift, funnels, journeys, next_purchase, purchases, quality,
                                 returning, sessions)
from cartwheel.plans import daily
from cartwheel.sources import tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.customer_events(spark, tables_dir)


# --- activity -------------------------------------------------------------

def live_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, active users and revenue per UTC hour and event type."""
    return activity.live_activity(_events(spark, tables_dir), "1 hour")


LIVE_ACTIVITY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (time_bucket(INTERVAL 1 HOUR, event_timestamp AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       event_type, count(*) AS events, count(DISTINCT user_id) AS active_users,
       sum(total_price) AS revenue
FROM customer_events GROUP BY 1, 2, 3
"""


def live_activity_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per one-hour window starting every 15 minutes."""
    return activity.live_activity(_events(spark, tables_dir), "1 hour", "15 minutes")


LIVE_ACTIVITY_SLIDING_SQL = """
WITH w AS (
  SELECT e.*, (time_bucket(INTERVAL 15 MINUTE, event_timestamp AT TIME ZONE 'UTC')
               - INTERVAL 15 MINUTE * k) AT TIME ZONE 'UTC' AS window_start
  FROM customer_events e, range(4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS events, count(DISTINCT user_id) AS active_users, sum(total_price) AS revenue
FROM w GROUP BY 1, 2, 3
"""


def active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct users per UTC hour."""
    return activity.active_users_approx(_events(spark, tables_dir), "1 hour")


def campaign_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, purchases and revenue per campaign code."""
    return activity.campaign_revenue(_events(spark, tables_dir))


CAMPAIGN_REVENUE_SQL = """
SELECT campaign_code, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       sum(total_price) FILTER (WHERE event_type = 'purchase') AS revenue
FROM customer_events GROUP BY campaign_code
"""


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per payment method label."""
    return activity.payment_method_mix(_events(spark, tables_dir))


PAYMENT_METHOD_MIX_SQL = """
SELECT CASE payment_method_id WHEN '1' THEN 'Credit Card' WHEN '2' THEN 'PayPal'
            WHEN '3' THEN 'Bank Transfer' ELSE 'Unknown' END AS payment_method,
       count(*) AS purchases, sum(total_price) AS revenue
FROM customer_events WHERE event_type = 'purchase' GROUP BY 1
"""

_LATEST = """
latest_user AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY updated_at DESC NULLS LAST, version_id DESC) AS rn FROM dim_user) WHERE rn = 1),
latest_product AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id
    ORDER BY updated_at DESC NULLS LAST, version_id DESC) AS rn FROM dim_product) WHERE rn = 1),
latest_session AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id
    ORDER BY updated_at DESC NULLS LAST, version_id DESC) AS rn FROM dim_session) WHERE rn = 1),
product_hierarchy AS (
  SELECT p.product_id, p.product_name, p.category_id, c.category_name, c.parent_category_id,
         pc.category_name AS parent_category_name, p.price, p.brand
  FROM latest_product p LEFT JOIN dim_category c ON c.category_id = p.category_id
  LEFT JOIN dim_category pc ON pc.category_id = c.parent_category_id)
"""


def category_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily purchases, units and revenue per category of the current product."""
    return activity.category_daily_revenue(_events(spark, tables_dir),
                                           daily.product_hierarchy(spark, tables_dir).transform(config.stored))


CATEGORY_DAILY_REVENUE_SQL = f"""
WITH {_LATEST}
SELECT CAST(e.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, h.category_name, h.parent_category_name,
       count(*) AS purchases, CAST(sum(e.quantity) AS BIGINT) AS units,
       sum(e.total_price) AS revenue
FROM customer_events e LEFT JOIN product_hierarchy h ON h.product_id = e.product_id
WHERE e.event_type = 'purchase' GROUP BY 1, 2, 3
"""


def category_tree_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue of every category with all categories below it."""
    return purchases.category_tree_revenue(_events(spark, tables_dir), daily.current_products(spark, tables_dir),
                                           tables.dim(spark, tables_dir, "category"))


CATEGORY_TREE_REVENUE_SQL = f"""
WITH RECURSIVE latest AS ({daily.LATEST_PRODUCT_SQL}),
names AS (SELECT category_id, min(category_name) AS category_name FROM dim_category GROUP BY 1),
above(category_id, above) AS (
  SELECT category_id, category_id FROM names
  UNION
  SELECT a.category_id, d.parent_category_id FROM above a
  JOIN dim_category d ON d.category_id = a.above JOIN names n ON n.category_id = d.parent_category_id),
sold AS (SELECT n.category_id AS own, e.total_price FROM customer_events e
  LEFT JOIN latest p ON p.product_id = e.product_id LEFT JOIN names n ON n.category_id = p.category_id
  WHERE e.event_type = 'purchase')
SELECT n.category_id, n.category_name, count(*) FILTER (WHERE s.own = n.category_id) AS own_purchases,
       count(s.own) AS purchases, sum(s.total_price) AS revenue
FROM names n JOIN above a ON a.above = n.category_id LEFT JOIN sold s ON s.own = a.category_id GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, count(*), count(*), sum(total_price) FROM sold WHERE own IS NULL HAVING count(*) > 0
"""


def region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per region of the buyer's current row."""
    return activity.region_revenue(_events(spark, tables_dir),
                                   daily.current_users(spark, tables_dir).transform(config.stored),
                                   tables.dim(spark, tables_dir, "region"))


REGION_REVENUE_SQL = f"""
WITH {_LATEST}
SELECT u.region_id, r.country, r.state, count(*) AS purchases,
       count(DISTINCT e.user_id) AS buyers, sum(e.total_price) AS revenue
FROM customer_events e LEFT JOIN latest_user u ON u.user_id = e.user_id
LEFT JOIN dim_region r ON r.region_id = u.region_id
WHERE e.event_type = 'purchase' GROUP BY 1, 2, 3
"""


def profile_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, shares and value ranges per event type."""
    return activity.profile_events(_events(spark, tables_dir))


PROFILE_EVENTS_SQL = """
SELECT event_type, count(*) AS events,
       count(*) / (SELECT count(*) FROM customer_events) AS share,
       count(campaign_code) / count(*) AS campaign_share,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       min(CASE WHEN total_price IS NOT NULL AND quantity > 0
                THEN CAST(total_price AS DOUBLE) / quantity END) AS min_unit_price,
       max(CASE WHEN total_price IS NOT NULL AND quantity > 0
                THEN CAST(total_price AS DOUBLE) / quantity END) AS max_unit_price
FROM customer_events GROUP BY event_type
"""


def session_conversion_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and purchase conversion by UTC hour of day of session start."""
    return activity.session_conversion_by_hour(_events(spark, tables_dir))


SESSION_CONVERSION_BY_HOUR_SQL = """
WITH s AS (SELECT session_id, min(event_timestamp) AS st, bool_or(event_type = 'purchase') AS conv
           FROM customer_events WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT CAST(hour(st AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS sessions,
       count(*) FILTER (WHERE conv) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS conversion
FROM s GROUP BY 1
"""


# --- sessions -------------------------------------------------------------

def session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per session."""
    return sessions.session_facts(_events(spark, tables_dir),
                                  daily.current_sessions(spark, tables_dir))


SESSION_FACTS_SQL = f"""
WITH {_LATEST}, per AS (
  SELECT session_id, arg_min_null(user_id, (event_timestamp, event_id)) AS user_id,
         min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
         count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         sum(total_price) AS revenue
  FROM customer_events WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT per.*, CAST(epoch(last_event) - epoch(first_event) AS BIGINT) AS duration_seconds,
       s.device_type
FROM per LEFT JOIN latest_session s ON s.session_id = per.session_id
"""


def journey_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products viewed and carted earlier in each event's session."""
    return sessions.journey_state(_events(spark, tables_dir))


JOURNEY_STATE_SQL = """
SELECT a.event_id, a.session_id,
  coalesce(list_sort(list_distinct(list(b.product_id) FILTER (WHERE b.event_type = 'view'))), []) AS viewed_before,
  coalesce(list_sort(list_distinct(list(b.product_id) FILTER (WHERE b.event_type = 'add_to_cart'))), []) AS carted_before
FROM customer_events a LEFT JOIN customer_events b
  ON b.session_id = a.session_id
 AND (b.event_timestamp, b.event_id) < (a.event_timestamp, a.event_id)
WHERE a.session_id IS NOT NULL
GROUP BY a.event_id, a.session_id
"""


def purchase_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase labelled via_cart, direct or unattributed."""
    return sessions.purchase_path(_events(spark, tables_dir)).drop("total_price")


PURCHASE_PATH_SQL = """
SELECT p.event_id, p.session_id, p.product_id,
  CASE WHEN EXISTS (SELECT 1 FROM customer_events c WHERE c.session_id = p.session_id
                      AND c.product_id = p.product_id AND c.event_type = 'add_to_cart'
                      AND (c.event_timestamp, c.event_id) < (p.event_timestamp, p.event_id))
       THEN 'via_cart'
       WHEN EXISTS (SELECT 1 FROM customer_events c WHERE c.session_id = p.session_id
                      AND c.product_id = p.product_id AND c.event_type = 'view'
                      AND (c.event_timestamp, c.event_id) < (p.event_timestamp, p.event_id))
       THEN 'direct' ELSE 'unattributed' END AS path,
  p.total_price
FROM customer_events p WHERE p.event_type = 'purchase' AND p.session_id IS NOT NULL
"""


def purchase_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and value of purchases per purchase path."""
    return sessions.purchase_path_counts(sessions.purchase_path(_events(spark, tables_dir)))


PURCHASE_PATH_COUNTS_SQL = f"""
SELECT path, count(*) AS purchases, sum(total_price) AS revenue
FROM ({PURCHASE_PATH_SQL}) GROUP BY path
"""


def event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step number and seconds since the previous event in the session."""
    return sessions.event_gaps(_events(spark, tables_dir))


EVENT_GAPS_SQL = """
SELECT event_id, session_id,
  CAST(row_number() OVER w AS INTEGER) AS step,
  CAST(epoch(event_timestamp) - epoch(lag(event_timestamp) OVER w) AS BIGINT) AS gap_seconds
FROM customer_events WHERE session_id IS NOT NULL
WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id)
"""


def audit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-session counts of journeys that break the session rules."""
    return sessions.audit_sessions(_events(spark, tables_dir))


AUDIT_SESSIONS_SQL = f"""
WITH st AS ({JOURNEY_STATE_SQL}),
r AS (SELECT e.*, st.viewed_before, st.carted_before,
        row_number() OVER (PARTITION BY e.session_id ORDER BY e.event_timestamp, e.event_id) AS rn
      FROM customer_events e JOIN st ON st.event_id = e.event_id)
SELECT session_id, count(*) AS events,
  bool_or(rn = 1 AND event_type IS DISTINCT FROM 'view') AS first_not_view,
  count(*) FILTER (WHERE event_type = 'add_to_cart'
                   AND NOT coalesce(list_contains(viewed_before, product_id), false)) AS cart_without_view,
  count(*) FILTER (WHERE event_type = 'purchase' AND CASE WHEN len(carted_before) > 0
        THEN NOT coalesce(list_contains(carted_before, product_id), false)
        ELSE NOT coalesce(list_contains(viewed_before, product_id), false) END) AS purchase_outside,
  count(DISTINCT user_id) AS distinct_users,
  count(DISTINCT coalesce('V' || campaign_code, 'N')) AS distinct_campaigns
FROM r GROUP BY session_id
"""


# --- funnels --------------------------------------------------------------

def funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching view, cart and purchase in order."""
    return funnels.funnel(_events(spark, tables_dir))


_FUNNEL_STEPS = """
e AS (SELECT session_id, event_type, (event_timestamp, event_id) AS pos
      FROM customer_events WHERE session_id IS NOT NULL),
fv AS (SELECT session_id, min(pos) AS fv FROM e WHERE event_type = 'view' GROUP BY 1),
fc AS (SELECT e.session_id, min(pos) AS fc FROM e JOIN fv USING (session_id)
       WHERE event_type = 'add_to_cart' AND pos > fv GROUP BY 1),
fp AS (SELECT DISTINCT e.session_id FROM e JOIN fc USING (session_id)
       WHERE event_type = 'purchase' AND pos > fc),
steps AS (SELECT s.session_id, fv.session_id IS NOT NULL AS r1, fc.session_id IS NOT NULL AS r2,
                 fp.session_id IS NOT NULL AS r3
          FROM (SELECT DISTINCT session_id FROM e) s
          LEFT JOIN fv USING (session_id) LEFT JOIN fc USING (session_id)
          LEFT JOIN fp USING (session_id))
"""


def _funnel_sql(group_cte: str, group: str) -> str:
    g = f"{group}, " if group else ""
    gsel = f"g.{group}, " if group else ""
    join = f"LEFT JOIN grp g USING (session_id)" if group else ""
    return f"""
WITH {_FUNNEL_STEPS} {group_cte},
c AS (SELECT {gsel}count(*) FILTER (WHERE r1) AS s1, count(*) FILTER (WHERE r2) AS s2,
             count(*) FILTER (WHERE r3) AS s3
      FROM steps {join} {"GROUP BY " + gsel.rstrip(", ") if group else ""})
SELECT {g}1 AS step, 'view' AS step_name, s1 AS sessions,
       CASE WHEN s1 > 0 THEN 1.0 END AS conversion, 0 AS drop_off FROM c
UNION ALL
SELECT {g}2, 'add_to_cart', s2, CASE WHEN s1 > 0 THEN s2 / s1 END, s1 - s2 FROM c
UNION ALL
SELECT {g}3, 'purchase', s3, CASE WHEN s2 > 0 THEN s3 / s2 END, s2 - s3 FROM c
"""


FUNNEL_SQL = _funnel_sql("", "")


def funnel_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel per campaign of each session's first row."""
    events = _events(spark, tables_dir)
    return funnels.funnel_by(events, funnels.first_campaign(events), "campaign_code")


FUNNEL_BY_CAMPAIGN_SQL = _funnel_sql(
    """, grp AS (SELECT session_id,
                        arg_min_null(campaign_code, (event_timestamp, event_id)) AS campaign_code
                 FROM customer_events WHERE session_id IS NOT NULL GROUP BY session_id)""",
    "campaign_code")


def funnel_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel per current device type of each session."""
    return funnels.funnel_by(_events(spark, tables_dir),
                             daily.current_sessions(spark, tables_dir), "device_type")


FUNNEL_BY_DEVICE_SQL = _funnel_sql(
    f""", {_LATEST}, grp AS (SELECT session_id, device_type FROM latest_session)""",
    "device_type")


# --- customers ------------------------------------------------------------

def segment_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, purchases, spend, engagement and segment over the last week."""
    return customers.segment_users(_events(spark, tables_dir), config.DEFAULT_AS_OF,
                                   config.SEGMENT_LOOKBACK)


SEGMENT_USERS_SQL = """
SELECT user_id,
  CAST(epoch(TIMESTAMPTZ '2024-10-31 00:00:00+00') - epoch(max(event_timestamp)) AS BIGINT) AS recency_seconds,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(coalesce(sum(total_price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS spend,
  CAST(sum(CASE event_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 0 END) AS BIGINT) AS engagement,
  CASE WHEN count(*) FILTER (WHERE event_type = 'purchase') > 0 THEN 'buyer'
       WHEN count(*) FILTER (WHERE event_type = 'add_to_cart') > 0 THEN 'cart_abandoner'
       WHEN count(*) FILTER (WHERE event_type = 'view') > 0 THEN 'browser' ELSE 'other' END AS segment
FROM customer_events
WHERE event_timestamp > TIMESTAMPTZ '2024-10-24 00:00:00+00'
  AND event_timestamp <= TIMESTAMPTZ '2024-10-31 00:00:00+00' AND user_id IS NOT NULL
GROUP BY user_id
"""


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily first-purchase cohorts and repeat-purchase share per day offset."""
    return customers.retention(_events(spark, tables_dir), "purchase", "day")


RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM customer_events
           WHERE event_type = 'purchase' AND user_id IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort FROM a GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT c.cohort AS cohort_date, CAST(a.d - c.cohort AS INTEGER) AS day_offset,
       n.cohort_users, count(*) AS active_users, count(*) / n.cohort_users AS retention
FROM a JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY 1, 2, 3
"""


def retention_weekly_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly first-view cohorts and repeat-view share per week offset."""
    return customers.retention(_events(spark, tables_dir), "view", "week")


RETENTION_WEEKLY_VISITS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp AT TIME ZONE 'UTC') AS DATE) AS d
           FROM customer_events WHERE event_type = 'view' AND user_id IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort FROM a GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT c.cohort AS cohort_week, CAST((a.d - c.cohort) / 7 AS INTEGER) AS week_offset,
       n.cohort_users, count(*) AS active_users, count(*) / n.cohort_users AS retention
FROM a JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY 1, 2, 3
"""


def returning_users(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Users who come back between any two dates, about, from one stored
    summary per date; the events are added to those in ``folder``."""
    folder = folder or f"{config.new_run_dir(spark, 'returning_users')}/users_by_date"
    returning.add_events(_events(spark, tables_dir), folder)
    return returning.returning_users(returning.stored_summaries(spark, folder))


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour before the cutoff and the next week's churn label per user."""
    return customers.churn_features(_events(spark, tables_dir), config.CHURN_CUTOFF,
                                    config.CHURN_HORIZON)


CHURN_FEATURES_SQL = """
WITH b AS (SELECT * FROM customer_events
           WHERE event_timestamp < TIMESTAMPTZ '2024-10-24 00:00:00+00' AND user_id IS NOT NULL),
later AS (SELECT DISTINCT user_id FROM customer_events WHERE event_type = 'purchase'
          AND event_timestamp >= TIMESTAMPTZ '2024-10-24 00:00:00+00'
          AND event_timestamp < TIMESTAMPTZ '2024-10-31 00:00:00+00')
SELECT b.user_id, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(coalesce(sum(total_price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS spend,
  CAST(sum(CASE event_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 0 END) AS BIGINT) AS engagement,
  CAST(epoch(TIMESTAMPTZ '2024-10-24 00:00:00+00') - epoch(max(event_timestamp)) AS BIGINT) AS recency_seconds,
  CASE WHEN bool_or(l.user_id IS NOT NULL) THEN 0 ELSE 1 END AS churned
FROM b LEFT JOIN later l ON l.user_id = b.user_id GROUP BY b.user_id
"""


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability per user at the cutoff, from a model trained on the
    week before."""
    return customers.churn_scores(_events(spark, tables_dir), config.CHURN_TRAIN_CUTOFF,
                                  config.CHURN_CUTOFF, config.CHURN_HORIZON
                                  ).select("user_id", "churn_probability")


def churn_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking and calibration metrics of the churn model on later labels."""
    scored = customers.churn_scores(_events(spark, tables_dir), config.CHURN_TRAIN_CUTOFF,
                                    config.CHURN_CUTOFF, config.CHURN_HORIZON)
    return customers.evaluate_churn(scored)


# --- quality --------------------------------------------------------------

def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events written more than once."""
    return quality.duplicate_events(_events(spark, tables_dir))


DUPLICATE_EVENTS_SQL = """
SELECT min(event_id) AS first_event_id, max(event_id) AS last_event_id, count(*) AS copies,
       user_id, session_id, event_type, event_timestamp
FROM customer_events
GROUP BY user_id, session_id, product_id, category, event_type, event_timestamp,
         campaign_code, payment_method_id, quantity, total_price
HAVING count(*) >= 2
"""


def malformed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose user or session ids break the zero-padded formats."""
    return quality.malformed_ids(_events(spark, tables_dir))


MALFORMED_IDS_SQL = """
WITH f AS (
  SELECT event_id, user_id, session_id,
    coalesce(regexp_full_match(user_id, 'u[0-9]{6,}'), false) AS user_ok,
    CASE WHEN session_id IS NOT NULL
         THEN coalesce(regexp_full_match(session_id, 'session_[0-9]{6,}_[1-9][0-9]{3}'), false) END AS session_ok
  FROM customer_events)
SELECT *, CASE WHEN user_ok AND coalesce(session_ok, false)
               THEN regexp_extract(session_id, 'session_([0-9]+)_', 1) = substr(user_id, 2) END AS session_user_ok
FROM f
WHERE NOT user_ok OR NOT coalesce(session_ok, true) OR NOT coalesce(session_user_ok, true)
"""


def unmatched_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose user, session or product has no dimension row."""
    return quality.unmatched_dimension_keys(_events(spark, tables_dir),
                                            tables.dim(spark, tables_dir, "user"),
                                            tables.dim(spark, tables_dir, "session"),
                                            tables.dim(spark, tables_dir, "product"))


UNMATCHED_DIMENSION_KEYS_SQL = """
SELECT 'user' AS dimension, count(*) AS events, count(DISTINCT user_id) AS distinct_keys
FROM customer_events e WHERE NOT EXISTS (SELECT 1 FROM dim_user d WHERE d.user_id = e.user_id)
UNION ALL
SELECT 'session', count(*), count(DISTINCT session_id)
FROM customer_events e WHERE NOT EXISTS (SELECT 1 FROM dim_session d WHERE d.session_id = e.session_id)
UNION ALL
SELECT 'product', count(*), count(DISTINCT product_id)
FROM customer_events e WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = e.product_id)
"""


def purchase_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid totals against quantity x current catalogue price."""
    return quality.purchase_price_check(_events(spark, tables_dir),
                                        daily.current_products(spark, tables_dir).transform(config.stored))


PURCHASE_PRICE_CHECK_SQL = f"""
WITH {_LATEST}
SELECT e.event_id, e.product_id, e.quantity, e.total_price,
       CAST(round(e.total_price / e.quantity, 2) AS DECIMAL(12,2)) AS unit_price,
       p.price AS catalogue_price,
       CAST(e.quantity * p.price AS DECIMAL(23,2)) AS catalogue_total,
       CAST(e.total_price - e.quantity * p.price AS DECIMAL(24,2)) AS price_gap
FROM customer_events e LEFT JOIN latest_product p ON p.product_id = e.product_id
WHERE e.event_type = 'purchase' AND e.quantity > 0 AND e.total_price IS NOT NULL
"""


def stamp_event_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stamped with their current product's category name."""
    return quality.stamp_event_categories(_events(spark, tables_dir),
                                          daily.current_products(spark, tables_dir).transform(config.stored),
                                          tables.dim(spark, tables_dir, "category"))


STAMP_EVENT_CATEGORIES_SQL = f"""
WITH {_LATEST}
SELECT e.event_id, e.product_id, e.category, c.category_name AS stamped_category,
       coalesce(e.category = c.category_name, false) AS category_matches
FROM customer_events e LEFT JOIN latest_product p ON p.product_id = e.product_id
LEFT JOIN dim_category c ON c.category_id = p.category_id
"""


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, sessions, buyers and revenue per UTC day."""
    return activity.daily_kpis(_events(spark, tables_dir))


DAILY_KPIS_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (event_id), CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM customer_events),
days AS (SELECT DISTINCT d FROM e),
firsts AS (SELECT min(d) AS d, user_id FROM e WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT days.d AS event_date, count(DISTINCT user_id) AS active_users,
  (SELECT count(DISTINCT w.user_id) FROM e w WHERE w.d BETWEEN days.d - 6 AND days.d) AS weekly_users,
  (SELECT count(*) FROM firsts f WHERE f.d = days.d) AS new_users,
  count(DISTINCT session_id) AS sessions,
  count(*) FILTER (event_type = 'purchase') AS purchases,
  count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
  CAST(sum(total_price) FILTER (event_type = 'purchase') AS DECIMAL(22,2)) AS revenue
FROM days JOIN e ON e.d = days.d GROUP BY days.d
"""


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in carts, with the customer's address and the product's name and price."""
    return purchases.abandoned_carts(_events(spark, tables_dir),
                                     daily.current_users(spark, tables_dir).transform(config.stored),
                                     daily.current_products(spark, tables_dir).transform(config.stored))


ABANDONED_CARTS_SQL = f"""
WITH {_LATEST},
carts AS (SELECT user_id, product_id, event_timestamp AS carted_at, session_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM customer_events WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1)
SELECT c.user_id, c.product_id, c.carted_at, c.session_id, u.email, p.product_name, p.price
FROM carts c LEFT JOIN latest_user u ON u.user_id = c.user_id LEFT JOIN latest_product p ON p.product_id = c.product_id
WHERE NOT EXISTS (SELECT 1 FROM customer_events b WHERE b.event_type = 'purchase' AND b.user_id = c.user_id
                  AND b.product_id = c.product_id AND b.event_timestamp >= c.carted_at)
"""


def attribute_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with the last campaign that brought their buyer."""
    return purchases.attribute_purchases(_events(spark, tables_dir))


ATTRIBUTE_PURCHASES_SQL = """
WITH t AS (SELECT *, CASE WHEN campaign_code <> '' THEN
             struct_pack(campaign := campaign_code, id := event_id, at := event_timestamp) END AS touch FROM customer_events),
c AS (SELECT *, CASE WHEN user_id IS NULL THEN touch ELSE last_value(touch IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) END AS credit FROM t)
SELECT event_id, user_id, campaign_code, total_price, credit.campaign AS credited_campaign,
       credit.id AS touch_event_id, credit.at AS touched_at
FROM c WHERE event_type = 'purchase'
"""


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products with common buyers, and how alike their buyers are."""
    return purchases.bought_together(_events(spark, tables_dir))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM customer_events
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
s AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, shared_buyers, i.buyers AS buyers_a, j.buyers AS buyers_b,
       shared_buyers / (i.buyers + j.buyers - shared_buyers) AS similarity
FROM s JOIN n i ON i.product_id = product_a JOIN n j ON j.product_id = product_b
"""


def watch_data_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each date's event mix and prices differ from the week before."""
    return drift.event_drift(_events(spark, tables_dir))


def merge_customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that belong to the same customer, by like ids and emails."""
    return accounts.merge_accounts(tables.dim(spark, tables_dir, "user"))


def purchase_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ways through the categories that at least 1% of buying sessions take before they buy."""
    return journeys.frequent_paths(journeys.buying_journeys(
        _events(spark, tables_dir), daily.current_products(spark, tables_dir).transform(config.stored)))


def predict_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each customer buys again within 1 to 7 days."""
    return next_purchase.predict_next_purchase(_events(spark, tables_dir), config.CHURN_CUTOFF)
