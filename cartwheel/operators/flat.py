"""The daily flat table: recent events joined to the current user, session
and product rows, with derived columns and per-session totals.

Plan shape (per run):

1. the time filter is a comparison of the bare ``event_timestamp`` column
   with a literal, so it reaches the Parquet scan as a pushed filter;
2. events join the current users, then the product hierarchy (shuffled or,
   when adaptive execution measures a small side, broadcast; a hot product is
   split by the adaptive skew-join rule);
3. events are hash-partitioned once by ``session_id``; the session dimension
   and the per-session totals (aggregated with map-side partial sums) join on
   that same partitioning, so rows of one session end in one output
   partition without another exchange.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.derived import (discounted_price, engagement_score, is_type,
                                         payment_method)
from cartwheel.config import utc
from cartwheel.functions.times import ts_lit

SCAN_COLUMNS = ["event_id", "user_id", "session_id", "product_id", "event_type",
                "event_timestamp", "campaign_code", "payment_method_id", "quantity",
                "total_price"]

FLAT_COLUMNS = ["session_id", "user_id", "user_name", "email", "region_id", "product_id",
                "product_name", "category_name", "parent_category_name", "price", "brand",
                "start_time", "device_type", "campaign_code", "payment_method_id",
                "discounted_price", "engagement_score", "payment_method",
                "total_session_value", "total_cart_items", "event_type", "event_timestamp",
                "quantity", "total_price"]

REGION_EXTRA = ["country", "state", "city", "postal_code"]


def within_lookback(events: DataFrame, as_of: datetime, lookback: timedelta,
                    upper_bound: bool = False) -> DataFrame:
    """Events with ``event_timestamp > as_of - lookback``.

    The lower bound is strict.  Without ``upper_bound`` later (even future)
    events stay; with it, events after ``as_of`` are left out.  The bounds
    compare the bare column with literals so they reach the Parquet reader;
    on a store partitioned by ``event_date`` a date predicate prunes folders.
    """
    df = events.where(F.col("event_timestamp") > ts_lit(as_of - lookback))
    if upper_bound:
        df = df.where(F.col("event_timestamp") <= ts_lit(as_of))
    if "event_date" in events.columns:
        # A store partitioned by UTC event date: prune whole date folders too.
        df = df.where(F.col("event_date") >= F.lit(utc(as_of - lookback).date()))
        if upper_bound:
            df = df.where(F.col("event_date") <= F.lit(utc(as_of).date()))
    return df


def scan_recent_events(events: DataFrame, as_of: datetime, lookback: timedelta,
                       upper_bound: bool = False) -> DataFrame:
    """The event columns of the trailing window, values unchanged."""
    return within_lookback(events, as_of, lookback, upper_bound).select(*SCAN_COLUMNS)


def session_totals(events: DataFrame, run_columns: list[str] | None = None) -> DataFrame:
    """Per non-null session: total value and total cart items.

    ``total_session_value`` is null when no row carries a price.
    ``total_cart_items`` sums quantity on ``add_to_cart`` rows and 0 on every
    other row, so it is null only when every row is a cart row without
    quantity.  Partial sums run before the shuffle, so a hot session costs
    one row per map task in the exchange.
    """
    cart_qty = F.when(is_type("event_type", "add_to_cart"), F.col("quantity")).otherwise(F.lit(0))
    return (events.where(F.col("session_id").isNotNull())
            .groupBy(*(run_columns or []), "session_id")
            .agg(F.sum("total_price").alias("total_session_value"),
                 F.sum(cart_qty.cast("bigint")).alias("total_cart_items")))


def cluster_by_session(df: DataFrame, partitions: int | None = None,
                       run_columns: list[str] | None = None) -> DataFrame:
    """Hash-partition rows by ``session_id`` so that a session's rows share
    one partition (and one output file when written), those of each run when
    ``run_columns`` tell several apart."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *(run_columns or []), "session_id")


def flat_events(events: DataFrame, users: DataFrame, sessions: DataFrame,
                products: DataFrame, id_columns: list[str] | None = None,
                partitions: int | None = None,
                run_columns: list[str] | None = None) -> DataFrame:
    """Join prepared events to current dimension rows and add derived columns.

    ``events`` are already restricted to the run's window; ``users`` and
    ``sessions`` are current rows, ``products`` the product hierarchy.
    Left joins on exact key text; null keys match nothing.  The event keeps
    its own ``user_id`` (the session row's is not used).  Repeated category
    ids repeat rows.  ``partitions`` sets the number of output partitions,
    hashed by ``session_id`` (default: ``spark.sql.shuffle.partitions``).
    ``run_columns`` (such as a run date) are carried through and scope the
    session totals, so one pass can build many runs.
    """
    id_columns = id_columns or ["event_id"]
    run_columns = run_columns or []
    ev = events.select(*run_columns, *id_columns, "user_id", "session_id", "product_id", "event_type",
                       "event_timestamp", "campaign_code", "payment_method_id", "quantity",
                       "total_price")
    totals = session_totals(ev, run_columns)
    u = users.select("user_id", "user_name", "email", "region_id")
    p = products.select("product_id", "product_name", "category_name", "parent_category_name",
                        "price", "brand")
    s = sessions.select("session_id", "start_time", "device_type")
    # Every session of the events has totals, so the session's own columns
    # travel with them and events are shuffled by session only once.
    facts = totals.join(s, "session_id", "left")
    joined = (ev.join(u, "user_id", "left")
                .join(p, "product_id", "left")
                .transform(lambda df: cluster_by_session(df, partitions, run_columns))
                .join(facts, [*run_columns, "session_id"], "left"))
    return joined.select(
        *run_columns, *id_columns, "session_id", "user_id", "user_name", "email", "region_id",
        "product_id", "product_name", "category_name", "parent_category_name", "price",
        "brand", "start_time", "device_type", "campaign_code", "payment_method_id",
        discounted_price("price", "campaign_code").alias("discounted_price"),
        engagement_score("event_type").alias("engagement_score"),
        payment_method("payment_method_id").alias("payment_method"),
        "total_session_value", "total_cart_items", "event_type", "event_timestamp",
        "quantity", "total_price")


def with_region(flat: DataFrame, region: DataFrame) -> DataFrame:
    """Add the user's geography from the region dimension (left join on
    ``region_id``; one row per id, so the row count is unchanged)."""
    r = region.select("region_id", *REGION_EXTRA)
    cols = flat.columns
    return flat.join(r, "region_id", "left").select(*cols, *REGION_EXTRA)


def flat_events_as_of(events: DataFrame, users: DataFrame, sessions: DataFrame,
                      products: DataFrame, category: DataFrame) -> DataFrame:
    """The flat table with each event joined to the user, session and
    product versions that were current at the event's time (instead of
    today's rows), so a restated day shows the names, devices and prices
    its shoppers saw.  ``users``, ``sessions`` and ``products`` are the
    versioned dimensions; totals and derived columns follow the daily table.
    """
    from cartwheel.operators.dimensions import category_parent, versions_as_of
    ev = events.select("event_id", "user_id", "session_id", "product_id", "event_type",
                       "event_timestamp", "campaign_code", "payment_method_id", "quantity",
                       "total_price")
    u = versions_as_of(ev, users, "user_id", ["user_name", "email", "region_id"])
    s = versions_as_of(ev, sessions, "session_id", ["start_time", "device_type"])
    p = versions_as_of(ev, products, "product_id", ["product_name", "category_id", "price", "brand"])
    cats = category_parent(category).select(
        "category_id", "category_name", "parent_category_name")
    p = p.join(cats, "category_id", "left").drop("category_id")
    joined = (ev.join(u, "event_id", "left").join(p, "event_id", "left")
                .join(s, "event_id", "left")
                .transform(cluster_by_session)
                .join(session_totals(ev), "session_id", "left"))
    return joined.select(
        "event_id", "session_id", "user_id", "user_name", "email", "region_id",
        "product_id", "product_name", "category_name", "parent_category_name", "price",
        "brand", "start_time", "device_type", "campaign_code", "payment_method_id",
        discounted_price("price", "campaign_code").alias("discounted_price"),
        engagement_score("event_type").alias("engagement_score"),
        payment_method("payment_method_id").alias("payment_method"),
        "total_session_value", "total_cart_items", "event_type", "event_timestamp",
        "quantity", "total_price")
