"""The daily flat-table job and the dimension views it is built from."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.times import ts_lit, unix_day
from cartwheel.operators import dimensions as dims
from cartwheel.operators import flat
from cartwheel.sources import sinks, tables

FLAT_TABLE = "flat_customer_events"


def current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user dimension: one newest version per ``user_id``."""
    return dims.latest_user(tables.dim(spark, tables_dir, "user"))


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current product dimension: one newest version per ``product_id``."""
    return dims.latest_product(tables.dim(spark, tables_dir, "product"))


def current_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current session dimension: one newest version per ``session_id``."""
    return dims.latest_session(tables.dim(spark, tables_dir, "session"))


def product_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products with category name and parent category name."""
    return dims.product_hierarchy(current_products(spark, tables_dir),
                                  tables.dim(spark, tables_dir, "category"))


def warehouse_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension read whole as a warehouse table, column names
    lower-cased."""
    return tables.read_warehouse_table(spark, tables.table_path(tables_dir, "dim_product"))


CUSTOMERS_PER_REGION = """
SELECT r.region_id AS REGION_ID, r.country AS COUNTRY, r.state AS STATE, r.city AS CITY, count(u.user_id) AS USERS
FROM dim_region r LEFT JOIN (
  SELECT user_id, region_id, row_number() OVER (
    PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, version_id DESC) AS newest FROM dim_user) u
ON u.region_id = r.region_id AND u.newest = 1
GROUP BY r.region_id, r.country, r.state, r.city
"""


def warehouse_query(spark: SparkSession, tables_dir: str, query: str = CUSTOMERS_PER_REGION) -> DataFrame:
    """The result of any query over the warehouse's tables, column names
    lower-cased; by default the number of current customers per region."""
    for name in ("user", "product", "session", "category", "region"):
        tables.load_table(spark, tables_dir, f"dim_{name}").createOrReplaceTempView(f"dim_{name}")
    return tables.read_warehouse_query(spark, query)


def recent_events(spark: SparkSession, tables_dir: str,
                  as_of: datetime = config.DEFAULT_AS_OF,
                  lookback: timedelta = config.DEFAULT_LOOKBACK) -> DataFrame:
    """Event columns of the trailing day (strict lower bound, no upper bound)."""
    return flat.scan_recent_events(tables.customer_events(spark, tables_dir), as_of, lookback)


def recent_session_totals(spark: SparkSession, tables_dir: str,
                          as_of: datetime = config.DEFAULT_AS_OF,
                          lookback: timedelta = config.DEFAULT_LOOKBACK) -> DataFrame:
    """Total value and cart items per session of the trailing day."""
    return flat.session_totals(recent_events(spark, tables_dir, as_of, lookback))


def build_flat_events(spark: SparkSession, tables_dir: str, events: DataFrame,
                      id_columns: list[str] | None = None,
                      run_columns: list[str] | None = None) -> DataFrame:
    """Join prepared events to the current dimension rows of ``tables_dir``.

    The current rows are stored first.  A join to a stored table shuffles both
    sides by itself, which lets Spark split the tasks of a hot product or user;
    it can't if one side comes straight from the window that picks the rows.
    """
    return flat.flat_events(events,
                            current_users(spark, tables_dir).transform(config.stored),
                            current_sessions(spark, tables_dir).transform(config.stored),
                            product_hierarchy(spark, tables_dir).transform(config.stored),
                            id_columns=id_columns, run_columns=run_columns)


def flat_customer_events(spark: SparkSession, tables_dir: str,
                         as_of: datetime = config.DEFAULT_AS_OF,
                         lookback: timedelta = config.DEFAULT_LOOKBACK,
                         out_dir: str | None = None,
                         table: str | None = FLAT_TABLE) -> DataFrame:
    """Daily flat table for the run at ``as_of``.

    Writes ``<out_dir>/flat_events/run_date=<date>`` (replacing an earlier run
    of that date) and appends the same rows, read back from that folder, to
    the warehouse table, so the joins run once for both sinks.  Returns the
    written rows.
    """
    out_dir = out_dir or config.job_dir(spark, "flat_customer_events", tables_dir)
    run_date = config.utc(as_of).date()
    events = flat.within_lookback(tables.customer_events(spark, tables_dir), as_of, lookback)
    result = build_flat_events(spark, tables_dir, events)
    folder = sinks.write_run_folder(result, f"{out_dir}/flat_events", run_date)
    written = spark.read.parquet(folder)
    if table:
        sinks.append_table(written, table, path=config.warehouse_table_dir(spark, table))
    return written.select("event_id", *flat.FLAT_COLUMNS)


def flat_customer_events_with_region(spark: SparkSession, tables_dir: str,
                                     as_of: datetime = config.DEFAULT_AS_OF,
                                     lookback: timedelta = config.DEFAULT_LOOKBACK,
                                     out_dir: str | None = None) -> DataFrame:
    """The daily flat table with the user's country, state, city and postal
    code, written to its own run-date folder."""
    out_dir = out_dir or config.job_dir(spark, "flat_customer_events_with_region", tables_dir)
    run_date = config.utc(as_of).date()
    events = flat.within_lookback(tables.customer_events(spark, tables_dir), as_of, lookback)
    result = flat.with_region(build_flat_events(spark, tables_dir, events),
                              tables.dim(spark, tables_dir, "region"))
    folder = sinks.write_run_folder(result, f"{out_dir}/flat_events", run_date)
    return spark.read.parquet(folder).select("event_id", *flat.FLAT_COLUMNS, *flat.REGION_EXTRA)


def flat_customer_events_as_of(spark: SparkSession, tables_dir: str,
                               as_of: datetime = config.DEFAULT_AS_OF,
                               lookback: timedelta = config.DEFAULT_LOOKBACK,
                               out_dir: str | None = None) -> DataFrame:
    """The daily flat table with the dimension versions valid at each
    event's time, written to its own run-date folder."""
    out_dir = out_dir or config.job_dir(spark, "flat_customer_events_as_of", tables_dir)
    run_date = config.utc(as_of).date()
    events = flat.within_lookback(tables.customer_events(spark, tables_dir), as_of, lookback)
    result = flat.flat_events_as_of(events, tables.dim(spark, tables_dir, "user"),
                                    tables.dim(spark, tables_dir, "session"),
                                    tables.dim(spark, tables_dir, "product"),
                                    tables.dim(spark, tables_dir, "category"))
    folder = sinks.write_run_folder(result, f"{out_dir}/flat_events", run_date)
    return spark.read.parquet(folder).select("event_id", *flat.FLAT_COLUMNS)


def run_date_of(ts) -> F.Column:
    """The daily run that takes an event: the first midnight at or after it
    (a run at ``d`` takes ``d - 1 day < event_timestamp <= d``)."""
    day = unix_day(ts)
    at_midnight = F.unix_seconds(ts) % 86400 == 0
    return F.date_from_unix_date(F.when(at_midnight, day).otherwise(day + 1))


def backfill_flat_events(spark: SparkSession, tables_dir: str,
                         first_run=config.BACKFILL_FIRST_RUN,
                         last_run=config.BACKFILL_LAST_RUN,
                         out_dir: str | None = None) -> DataFrame:
    """Rebuild the daily flat table for every run date in one pass.

    Each event is assigned to the one run whose window holds it, session
    totals are scoped to (run date, session), and the result is written
    with one folder per run date.  Rerunning replaces the folders of the
    requested dates, also of those without events by now, and leaves other
    dates alone.  Returns the requested dates.
    """
    out_dir = out_dir or config.job_dir(spark, "backfill_flat_events", tables_dir)
    lo = config.utc(first_run) - timedelta(days=1)
    hi = config.utc(last_run)
    stored = tables.customer_events(spark, tables_dir)
    events = stored.where((F.col("event_timestamp") > ts_lit(lo)) & (F.col("event_timestamp") <= ts_lit(hi)))
    if "event_date" in stored.columns:
        events = events.where(F.col("event_date").between(F.lit(lo.date()), F.lit(hi.date())))
    events = events.withColumn("run_date", run_date_of(F.col("event_timestamp")))
    result = build_flat_events(spark, tables_dir, events, run_columns=["run_date"])
    dates = [(lo + timedelta(days=n)).date() for n in range(1, (hi - lo).days + 1)]
    filled = {row.run_date for row in events.select("run_date").distinct().collect()}
    sinks.write_flat_parquet(result, f"{out_dir}/flat_events")
    for date in dates:
        if date not in filled:
            sinks.write_run_folder(result.drop("run_date").limit(0), f"{out_dir}/flat_events", date)
    written = spark.read.schema(result.schema).parquet(f"{out_dir}/flat_events")
    return written.where(F.col("run_date").between(F.lit(dates[0]), F.lit(dates[-1]))).select("run_date", "event_id", *flat.FLAT_COLUMNS)


# Plain-SQL statements of the same results over the tables (registered as
# views under their names), used by the tests as an independent check.

def _latest_sql(table: str, key: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
                               ORDER BY updated_at DESC NULLS LAST, version_id DESC) AS rn
  FROM {table}) WHERE rn = 1
"""


LATEST_USER_SQL = _latest_sql("dim_user", "user_id")
LATEST_PRODUCT_SQL = _latest_sql("dim_product", "product_id")
LATEST_SESSION_SQL = _latest_sql("dim_session", "session_id")

PRODUCT_HIERARCHY_SQL = f"""
SELECT p.product_id, p.product_name, p.category_id, c.category_name, c.parent_category_id,
       pc.category_name AS parent_category_name, p.price, p.brand
FROM ({LATEST_PRODUCT_SQL}) p
LEFT JOIN dim_category c ON c.category_id = p.category_id
LEFT JOIN dim_category pc ON pc.category_id = c.parent_category_id
"""

SCAN_RECENT_EVENTS_SQL = """
SELECT event_id, user_id, session_id, product_id, event_type, event_timestamp, campaign_code,
       payment_method_id, quantity, total_price
FROM customer_events WHERE event_timestamp > TIMESTAMPTZ '2024-10-30 00:00:00+00'
"""

SESSION_TOTALS_SQL = f"""
SELECT session_id, sum(total_price) AS total_session_value,
       CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE 0 END) AS BIGINT) AS total_cart_items
FROM ({SCAN_RECENT_EVENTS_SQL}) WHERE session_id IS NOT NULL GROUP BY session_id
"""


def _flat_sql(events_sql: str, ids: str, run: str = "") -> str:
    run_key = f"st.{run} = e.{run} AND " if run else ""
    run_sel = f"e.{run}, " if run else ""
    run_grp = f"{run}, " if run else ""
    return f"""
WITH e AS ({events_sql}),
u AS ({LATEST_USER_SQL}), s AS ({LATEST_SESSION_SQL}), ph AS ({PRODUCT_HIERARCHY_SQL}),
st AS (SELECT {run_grp}session_id, sum(total_price) AS total_session_value,
         CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE 0 END) AS BIGINT) AS total_cart_items
       FROM e WHERE session_id IS NOT NULL GROUP BY {run_grp}session_id)
SELECT {run_sel}{ids}, e.session_id, e.user_id, u.user_name, u.email, u.region_id, e.product_id,
  ph.product_name, ph.category_name, ph.parent_category_name, ph.price, ph.brand,
  s.start_time, s.device_type, e.campaign_code, e.payment_method_id,
  CAST(CASE WHEN e.campaign_code IS NOT NULL THEN ph.price * 0.9 ELSE ph.price END AS DECIMAL(15,3)) AS discounted_price,
  CASE e.event_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 0 END AS engagement_score,
  CASE e.payment_method_id WHEN '1' THEN 'Credit Card' WHEN '2' THEN 'PayPal'
       WHEN '3' THEN 'Bank Transfer' ELSE 'Unknown' END AS payment_method,
  st.total_session_value, st.total_cart_items, e.event_type, e.event_timestamp, e.quantity, e.total_price
FROM e LEFT JOIN u ON u.user_id = e.user_id
LEFT JOIN s ON s.session_id = e.session_id
LEFT JOIN ph ON ph.product_id = e.product_id
LEFT JOIN st ON {run_key}st.session_id = e.session_id
"""


FLAT_CUSTOMER_EVENTS_SQL = _flat_sql(
    "SELECT * FROM customer_events WHERE event_timestamp > TIMESTAMPTZ '2024-10-30 00:00:00+00'",
    "e.event_id")

FLAT_CUSTOMER_EVENTS_WITH_REGION_SQL = f"""
SELECT f.*, r.country, r.state, r.city, r.postal_code
FROM ({FLAT_CUSTOMER_EVENTS_SQL}) f LEFT JOIN dim_region r ON r.region_id = f.region_id
"""

BACKFILL_FLAT_EVENTS_SQL = _flat_sql(
    """SELECT *, CAST(CASE WHEN event_timestamp AT TIME ZONE 'UTC'
                                 = date_trunc('day', event_timestamp AT TIME ZONE 'UTC')
                       THEN date_trunc('day', event_timestamp AT TIME ZONE 'UTC')
                       ELSE date_trunc('day', event_timestamp AT TIME ZONE 'UTC') + INTERVAL 1 DAY
                  END AS DATE) AS run_date
       FROM customer_events
       WHERE event_timestamp > TIMESTAMPTZ '2024-10-01 00:00:00+00'
         AND event_timestamp <= TIMESTAMPTZ '2024-11-02 00:00:00+00'""",
    "e.event_id", "run_date")

WAREHOUSE_PRODUCTS_SQL = "SELECT * FROM dim_product"


def _as_of_sql(table: str, key: str, columns: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT e.event_id, {columns},
         row_number() OVER (PARTITION BY e.event_id
                            ORDER BY d.updated_at DESC NULLS LAST, d.version_id DESC) AS rn
  FROM e JOIN {table} d ON d.{key} = e.{key}
  WHERE d.updated_at IS NULL OR d.updated_at <= e.event_timestamp) WHERE rn = 1
"""


FLAT_CUSTOMER_EVENTS_AS_OF_SQL = f"""
WITH e AS (SELECT * FROM customer_events
           WHERE event_timestamp > TIMESTAMPTZ '2024-10-30 00:00:00+00'),
u AS ({_as_of_sql("dim_user", "user_id", "d.user_name, d.email, d.region_id")}),
s AS ({_as_of_sql("dim_session", "session_id", "d.start_time, d.device_type")}),
p AS ({_as_of_sql("dim_product", "product_id", "d.product_name, d.category_id, d.price, d.brand")}),
cp AS (SELECT c.category_id, c.category_name, pc.category_name AS parent_category_name
       FROM dim_category c LEFT JOIN dim_category pc ON pc.category_id = c.parent_category_id),
st AS (SELECT session_id, sum(total_price) AS total_session_value,
         CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE 0 END) AS BIGINT) AS total_cart_items
       FROM e WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT e.event_id, e.session_id, e.user_id, u.user_name, u.email, u.region_id, e.product_id,
  p.product_name, cp.category_name, cp.parent_category_name, p.price, p.brand,
  s.start_time, s.device_type, e.campaign_code, e.payment_method_id,
  CAST(CASE WHEN e.campaign_code IS NOT NULL THEN p.price * 0.9 ELSE p.price END AS DECIMAL(15,3)) AS discounted_price,
  CASE e.event_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 0 END AS engagement_score,
  CASE e.payment_method_id WHEN '1' THEN 'Credit Card' WHEN '2' THEN 'PayPal'
       WHEN '3' THEN 'Bank Transfer' ELSE 'Unknown' END AS payment_method,
  st.total_session_value, st.total_cart_items, e.event_type, e.event_timestamp, e.quantity, e.total_price
FROM e LEFT JOIN u ON u.event_id = e.event_id
LEFT JOIN s ON s.event_id = e.event_id
LEFT JOIN p ON p.event_id = e.event_id
LEFT JOIN cp ON cp.category_id = p.category_id
LEFT JOIN st ON st.session_id = e.session_id
"""
