"""Journeys inside a session.

Order within a session is ``event_timestamp`` then ``event_id`` (the store's
arrival sequence breaks ties).  Rows with a null ``session_id`` belong to no
session and are left out.  Event types compare as exact text.

Running state (what was viewed or carted earlier, step numbers, gaps) needs a
session's rows in order.  A single window partitioned by session would hold
a hot session (a crawler that browses all month) in one task, so these
operators split each session into time chunks (an hour by default):
windows run per (session, chunk), and a small per-chunk summary - row
counts, last time, products first seen in the chunk - carries state across
chunk boundaries.  Everything that only needs per-session totals is a
grouped aggregation, which reduces hot sessions map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.derived import is_type
from cartwheel.functions.times import seconds_between

VIA_CART = "via_cart"
DIRECT = "direct"
UNATTRIBUTED = "unattributed"


def in_sessions(events: DataFrame) -> DataFrame:
    return events.where(F.col("session_id").isNotNull())


def session_order(*partition: str) -> Window:
    """Window over a session's rows in session order."""
    return Window.partitionBy(*(partition or ("session_id",))).orderBy("event_timestamp", "event_id")


def position() -> F.Column:
    """A row's place in session order, comparable across rows of a session."""
    return F.struct(F.col("event_timestamp").alias("ts"), F.col("event_id").alias("id"))


CHUNK_SECONDS = 3600


def _chunked(events: DataFrame, chunk_seconds: int) -> DataFrame:
    return in_sessions(events).withColumn(
        "_chunk", F.floor(F.unix_seconds("event_timestamp") / chunk_seconds))


def _chunk_order() -> Window:
    return Window.partitionBy("session_id", "_chunk").orderBy("event_timestamp", "event_id")


def _products_before_chunk(rows: DataFrame) -> DataFrame:
    """Per (session, chunk): products whose first view (``_pv``) and first
    cart row (``_pc``) lie in an earlier chunk of the session.

    Each product enters at its first chunk; one range window over the
    session's chunk markers and first appearances (at most chunks + distinct
    products rows per session) accumulates both sets.
    """
    viewed, carted = is_type("event_type", "view"), is_type("event_type", "add_to_cart")
    firsts = (rows.where((viewed | carted) & F.col("product_id").isNotNull())
              .groupBy("session_id", "product_id")
              .agg(F.min(F.when(viewed, F.col("_chunk"))).alias("_fv"),
                   F.min(F.when(carted, F.col("_chunk"))).alias("_fc")))
    none = F.lit(None).cast("string")
    entries = firsts.select("session_id", F.explode(F.array(
        F.struct(F.col("_fv").alias("_chunk"), F.col("product_id").alias("_v"), none.alias("_c")),
        F.struct(F.col("_fc").alias("_chunk"), none.alias("_v"), F.col("product_id").alias("_c"))
    )).alias("e")).select("session_id", "e.*").where(F.col("_chunk").isNotNull())
    markers = (rows.select("session_id", "_chunk").distinct()
               .select("session_id", "_chunk", none.alias("_v"), none.alias("_c")))
    stacked = entries.withColumn("_marker", F.lit(False)).unionByName(
        markers.withColumn("_marker", F.lit(True)))
    earlier = (Window.partitionBy("session_id").orderBy("_chunk")
               .rangeBetween(Window.unboundedPreceding, -1))
    return (stacked.withColumn("_pv", F.collect_set("_v").over(earlier))
            .withColumn("_pc", F.collect_set("_c").over(earlier))
            .where("_marker").select("session_id", "_chunk", "_pv", "_pc"))


def with_journey_state(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Session rows with ``viewed_before`` and ``carted_before`` added."""
    rows = _chunked(events, chunk_seconds)
    before = _chunk_order().rowsBetween(Window.unboundedPreceding, -1)
    pid = F.col("product_id")
    local = (rows
             .withColumn("_lv", F.collect_set(F.when(is_type("event_type", "view"), pid)).over(before))
             .withColumn("_lc", F.collect_set(F.when(is_type("event_type", "add_to_cart"), pid))
                         .over(before)))
    empty = F.array().cast("array<string>")
    joined = local.join(_products_before_chunk(rows), ["session_id", "_chunk"], "left")

    def merged(prefix: str, running: str):
        return F.array_sort(F.array_union(F.coalesce(F.col(prefix), empty),
                                          F.coalesce(F.col(running), empty)))

    return (joined.withColumn("viewed_before", merged("_pv", "_lv"))
            .withColumn("carted_before", merged("_pc", "_lc"))
            .drop("_lv", "_lc", "_pv", "_pc", "_chunk"))


def journey_state(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Products viewed and carted strictly earlier in the session, as sorted
    distinct arrays (empty, never null, on a session's first row).  A
    purchase empties neither list; null product ids are left out.

    Windows run per (session, time chunk); products first seen in earlier
    chunks come from a per-chunk summary, so no task holds a whole session
    and the state is bounded by the distinct products a session touches.
    """
    return with_journey_state(events, chunk_seconds).select("event_id", "session_id",
                                                            "viewed_before", "carted_before")


def purchase_path(events: DataFrame) -> DataFrame:
    """Label each purchase ``via_cart`` (the same product was carted earlier
    in the session), else ``direct`` (viewed earlier), else ``unattributed``.

    First cart and first view positions are aggregated per (session,
    product) and joined back to the purchases, so no row needs a running
    window and a hot session is reduced map-side.
    """
    ev = in_sessions(events).select("event_id", "session_id", "product_id", "event_type",
                                    "event_timestamp", "total_price")
    firsts = (ev.where(is_type("event_type", "add_to_cart") | is_type("event_type", "view"))
              .where(F.col("product_id").isNotNull())
              .groupBy("session_id", "product_id")
              .agg(F.min(F.when(is_type("event_type", "add_to_cart"), position())).alias("first_cart"),
                   F.min(F.when(is_type("event_type", "view"), position())).alias("first_view")))
    buys = ev.where(is_type("event_type", "purchase")).withColumn("pos", position())
    joined = buys.join(firsts, ["session_id", "product_id"], "left")
    path = (F.when(F.coalesce(F.col("first_cart") < F.col("pos"), F.lit(False)), F.lit(VIA_CART))
            .when(F.coalesce(F.col("first_view") < F.col("pos"), F.lit(False)), F.lit(DIRECT))
            .otherwise(F.lit(UNATTRIBUTED)))
    return joined.select("event_id", "session_id", "product_id", path.alias("path"), "total_price")


def purchase_path_counts(paths: DataFrame) -> DataFrame:
    """Number and value of purchases per path label."""
    return (paths.groupBy("path")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_price").alias("revenue")))


def event_gaps(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Step number (1-based) and whole seconds since the previous event of
    the session (null on step 1).

    Steps and gaps are computed per (session, time chunk); each chunk's row
    offset and the last time of the chunk before it come from per-chunk
    counts, so a long session is spread over many tasks.
    """
    rows = _chunked(events, chunk_seconds).select("event_id", "session_id", "event_timestamp",
                                                  "_chunk")
    w = _chunk_order()
    local = (rows.withColumn("_rn", F.row_number().over(w))
             .withColumn("_prev", F.lag("event_timestamp").over(w)))
    chunk_order = Window.partitionBy("session_id").orderBy("_chunk")
    stats = (rows.groupBy("session_id", "_chunk")
             .agg(F.count(F.lit(1)).alias("_n"), F.max("event_timestamp").alias("_last"))
             .withColumn("_offset", F.coalesce(
                 F.sum("_n").over(chunk_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_prev_chunk_last", F.lag("_last").over(chunk_order)))
    joined = local.join(stats.select("session_id", "_chunk", "_offset", "_prev_chunk_last"),
                        ["session_id", "_chunk"])
    prev = F.when(F.col("_rn") == 1, F.col("_prev_chunk_last")).otherwise(F.col("_prev"))
    return joined.select("event_id", "session_id",
                         (F.col("_offset") + F.col("_rn")).cast("int").alias("step"),
                         seconds_between(F.col("event_timestamp"), prev).alias("gap_seconds"))


def session_facts(events: DataFrame, current_sessions: DataFrame) -> DataFrame:
    """One summary row per session: first user, time span, event counts,
    revenue and the current device type."""
    per = (in_sessions(events)
           .groupBy("session_id")
           .agg(F.min_by("user_id", position()).alias("user_id"),
                F.min("event_timestamp").alias("first_event"),
                F.max("event_timestamp").alias("last_event"),
                F.count(F.lit(1)).alias("events"),
                F.count_if(is_type("event_type", "view")).alias("views"),
                F.count_if(is_type("event_type", "add_to_cart")).alias("carts"),
                F.count_if(is_type("event_type", "purchase")).alias("purchases"),
                F.sum("total_price").alias("revenue")))
    dev = current_sessions.select("session_id", "device_type")
    return (per.join(dev, "session_id", "left")
            .select("session_id", "user_id", "first_event", "last_event",
                    seconds_between(F.col("last_event"), F.col("first_event")).alias("duration_seconds"),
                    "events", "views", "carts", "purchases", "revenue", "device_type"))


def audit_sessions(events: DataFrame) -> DataFrame:
    """Per-session counts of journeys that break the shop's session rules.

    * ``first_not_view``: the first row is not a view (null counts as not);
    * ``cart_without_view``: cart rows whose product has no earlier view;
    * ``purchase_outside``: purchases of a product not carted earlier when
      anything was carted earlier, or not viewed earlier when nothing was;
    * ``distinct_users`` / ``distinct_campaigns``: distinct values (for
      campaigns null counts as one value and '' as another).
    """
    rows = in_sessions(events).select("session_id", "user_id", "event_type", "product_id", "campaign_code",
                                      position().alias("pos"))
    campaign_key = F.when(F.col("campaign_code").isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.col("campaign_code")))
    whole = (rows.groupBy("session_id")
             .agg(F.count(F.lit(1)).alias("events"),
                  F.min_by(F.coalesce(F.col("event_type") != "view", F.lit(True)), "pos").alias("first_not_view"),
                  F.countDistinct("user_id").alias("distinct_users"),
                  F.countDistinct(campaign_key).alias("distinct_campaigns")))
    # Each cart and purchase row is held against the first view and the first cart row of its product.
    cart = is_type("event_type", "add_to_cart")
    firsts = (rows.where(F.col("product_id").isNotNull()).groupBy("session_id", "product_id")
              .agg(F.min(F.when(is_type("event_type", "view"), F.col("pos"))).alias("viewed"),
                   F.min(F.when(cart, F.col("pos"))).alias("carted")))
    any_cart = firsts.groupBy("session_id").agg(F.min("carted").alias("any_carted"))
    earlier = lambda name: F.coalesce(F.col(name) < F.col("pos"), F.lit(False))
    outside = is_type("event_type", "purchase") & F.when(earlier("any_carted"), ~earlier("carted")).otherwise(~earlier("viewed"))
    broken = (rows.where(cart | is_type("event_type", "purchase")).drop("user_id", "campaign_code")
              .join(firsts, ["session_id", "product_id"], "left").join(any_cart, "session_id", "left")
              .groupBy("session_id").agg(F.count_if(cart & ~earlier("viewed")).alias("cart_without_view"),
                                         F.count_if(outside).alias("purchase_outside")))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("cart_without_view", "purchase_outside")]
    return whole.join(broken, "session_id", "left").select(
        "session_id", "events", "first_not_view", *counts, "distinct_users", "distinct_campaigns")
