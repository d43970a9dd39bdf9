"""Activity and revenue reports over stored events.

All of them are single aggregations: Spark computes partial aggregates in
each map task (so a hot product, user or session collapses to one row per
task before the shuffle) and merges them after one exchange.  Distinct
counts are planned as a two-level aggregation that de-duplicates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.derived import is_type, payment_method
from cartwheel.functions.times import utc_date


def _activity_aggs() -> list:
    return [F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("active_users"),
            F.sum("total_price").alias("revenue")]


def live_activity(events: DataFrame, size: str = "1 hour", slide: str | None = None,
                  watermark: str | None = None) -> DataFrame:
    """Events, distinct active users and revenue per time window and event type.

    Windows are aligned to the epoch (so to the UTC hour); a sliding window
    counts a row in every window that holds it.  On a stream pass
    ``watermark`` so old windows are finalised and dropped; a stream then
    counts users with a HyperLogLog sketch (exact distinct counts are not
    supported on streams; the sketch is exact on small windows).
    """
    ts = F.col("event_timestamp")
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    df = events
    aggs = _activity_aggs()
    if watermark:
        df = df.withWatermark("event_timestamp", watermark)
        aggs[1] = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 12)).alias("active_users")
    return (df.groupBy(window.alias("w"), "event_type").agg(*aggs)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "events", "active_users", "revenue"))


def active_users_approx(events: DataFrame, size: str = "1 hour", lg_config_k: int = 12) -> DataFrame:
    """Row count and a HyperLogLog sketch estimate of distinct users per window.

    Sketches (DataSketches HLL, ``2**lg_config_k`` buckets, about 1.6% relative
    error at the default) are built in each map task and merged after the
    shuffle, so memory per window stays a few kilobytes whatever the number of
    users.  Small windows stay in the sketch's exact list mode, so hours with
    only a handful of users are not distorted by bucket collisions.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return (events.groupBy(F.window("event_timestamp", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(sketch).alias("approx_users"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "approx_users"))


def campaign_revenue(events: DataFrame) -> DataFrame:
    """Sessions, purchases and revenue per campaign code ('' and null are
    separate groups)."""
    buy = is_type("event_type", "purchase")
    return (events.groupBy("campaign_code")
            .agg(F.countDistinct("session_id").alias("sessions"),
                 F.count_if(buy).alias("purchases"),
                 F.sum(F.when(buy, F.col("total_price"))).alias("revenue")))


def purchases(events: DataFrame) -> DataFrame:
    return events.where(is_type("event_type", "purchase"))


def payment_method_mix(events: DataFrame) -> DataFrame:
    """Purchases and revenue per payment method label."""
    return (purchases(events)
            .groupBy(payment_method("payment_method_id").alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_price").alias("revenue")))


def category_daily_revenue(events: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Daily purchases, units and revenue per category and parent category of
    the current product (both null without a current product row).

    Purchases are first summed per (day, product) - map-side, so a
    flash-sale product is one row per task - and only those sums are joined
    to the hierarchy; a product with two category rows adds its sums to both.
    """
    cats = hierarchy.select("product_id", "category_name", "parent_category_name")
    per_product = (purchases(events)
                   .groupBy(utc_date(F.col("event_timestamp")).alias("day"), "product_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"),
                        F.sum("total_price").alias("_v")))
    return (per_product.join(cats, "product_id", "left")
            .groupBy("day", "category_name", "parent_category_name")
            .agg(F.sum("_n").alias("purchases"),
                 F.sum("_q").cast("bigint").alias("units"),
                 F.sum("_v").cast("decimal(22,2)").alias("revenue")))


def region_revenue(events: DataFrame, users: DataFrame, region: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per region of the buyer's current user row.

    Purchases are first reduced to one row per user (map-side partial sums),
    so the join to the user dimension carries one row per buyer, not one per
    purchase.
    """
    per_user = (purchases(events).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("v")))
    with_region = per_user.join(users.select("user_id", "region_id"), "user_id", "left")
    totals = (with_region.groupBy("region_id")
              .agg(F.sum("n").alias("purchases"),
                   F.count("user_id").alias("buyers"),
                   F.sum("v").alias("revenue")))
    r = region.select("region_id", "country", "state")
    return (totals.join(r, "region_id", "left")
            .select("region_id", "country", "state", "purchases", "buyers",
                    F.col("revenue").cast("decimal(22,2)").alias("revenue")))


def profile_events(events: DataFrame) -> DataFrame:
    """Per event type: count, share of all rows, campaign share and quantity
    and unit-price ranges (unit price = total_price / quantity where both are
    present and quantity > 0)."""
    unit = F.when(F.col("total_price").isNotNull() & (F.col("quantity") > 0),
                  F.col("total_price").cast("double") / F.col("quantity"))
    per_type = (events.groupBy("event_type")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("campaign_code").isNotNull()).alias("_with_campaign"),
                     F.min("quantity").alias("min_quantity"),
                     F.max("quantity").alias("max_quantity"),
                     F.min(unit).alias("min_unit_price"),
                     F.max(unit).alias("max_unit_price")))
    # One row per event type: the grand total is a window over that small
    # aggregated result, not over the events.
    everything = Window.partitionBy()
    return (per_type.withColumn("_all", F.sum("events").over(everything))
            .select("event_type", "events",
                    (F.col("events") / F.col("_all")).alias("share"),
                    (F.col("_with_campaign") / F.col("events")).alias("campaign_share"),
                    "min_quantity", "max_quantity", "min_unit_price", "max_unit_price"))


def session_conversion_by_hour(events: DataFrame) -> DataFrame:
    """Sessions by the UTC hour of day of their first event, and the share
    that contain a purchase - the expected conversion per hour that a live
    dashboard compares against.  One aggregation per session (partial
    aggregates map-side), then 24 groups."""
    per_session = (events.where(F.col("session_id").isNotNull())
                   .groupBy("session_id")
                   .agg(F.min("event_timestamp").alias("_start"),
                        (F.count_if(is_type("event_type", "purchase")) > 0).alias("_converted")))
    hour = (F.pmod(F.unix_seconds("_start"), F.lit(86400)) / 3600).cast("int")
    return (per_session.groupBy(hour.alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("_converted").alias("converted"))
            .withColumn("conversion", F.col("converted") / F.col("sessions")))


def daily_kpis(events: DataFrame) -> DataFrame:
    """Key figures per UTC date with an event.

    Events that differ in ``event_id`` only are copies and count once.
    ``weekly_users`` are those of the date and the six days before it.
    """
    dated = events.withColumn("event_date", utc_date(F.col("event_timestamp")))
    days = dated.groupBy("event_date").agg(F.count_distinct("session_id").alias("sessions"))
    seen = dated.where("user_id is not null").select("user_id", "event_date").distinct()
    active = seen.groupBy("event_date").agg(F.count("*").alias("active_users"))
    new = (seen.groupBy("user_id").agg(F.min("event_date").alias("event_date"))
           .groupBy("event_date").agg(F.count("*").alias("new_users")))
    # A user counts for the week that begins with each day of theirs.
    week = F.explode(F.sequence("event_date", F.date_add("event_date", 6)))
    weekly = (seen.select("user_id", week.alias("event_date")).distinct()
              .groupBy("event_date").agg(F.count("*").alias("weekly_users")))
    bought = (dated.where("event_type = 'purchase'").drop("event_id").distinct().groupBy("event_date")
              .agg(F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"),
                   F.sum("total_price").cast("decimal(22,2)").alias("revenue")))
    for part in (active, weekly, new, bought):
        days = days.join(part, "event_date", "left")
    counts = ["active_users", "weekly_users", "new_users", "sessions", "purchases", "buyers"]
    return days.select("event_date", *(F.coalesce(name, F.lit(0)).alias(name) for name in counts), "revenue")
