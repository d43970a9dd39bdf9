"""Data-quality checks over stored events and their dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.derived import is_type

PAYLOAD_COLUMNS = ["user_id", "session_id", "product_id", "category", "event_type",
                   "event_timestamp", "campaign_code", "payment_method_id", "quantity",
                   "total_price"]

# Zero-padded id formats: user 'u' + at least six digits; session 'session_',
# at least six digits, '_', four digits from 1000 to 9999.
USER_ID_RE = r"^u([0-9]{6,})\z"
SESSION_ID_RE = r"^session_([0-9]{6,})_[1-9][0-9]{3}\z"


def duplicate_events(events: DataFrame) -> DataFrame:
    """Events stored more than once: rows equal in every column but
    ``event_id`` (nulls equal each other), one row per group of copies."""
    return (events.groupBy(*PAYLOAD_COLUMNS)
            .agg(F.min("event_id").alias("first_event_id"),
                 F.max("event_id").alias("last_event_id"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_event_id", "last_event_id", "copies", "user_id", "session_id",
                    "event_type", "event_timestamp"))


def malformed_ids(events: DataFrame) -> DataFrame:
    """Events whose user or session id breaks the zero-padded formats, or
    whose session id names another user's digits."""
    uid, sid = F.col("user_id"), F.col("session_id")
    user_ok = F.coalesce(uid.rlike(USER_ID_RE), F.lit(False))
    session_ok = F.when(sid.isNotNull(), F.coalesce(sid.rlike(SESSION_ID_RE), F.lit(False)))
    same_user = F.when(user_ok & F.coalesce(session_ok, F.lit(False)),
                       F.regexp_extract(sid, SESSION_ID_RE, 1) == F.regexp_extract(uid, USER_ID_RE, 1))
    flagged = events.select("event_id", "user_id", "session_id",
                            user_ok.alias("user_ok"), session_ok.alias("session_ok"),
                            same_user.alias("session_user_ok"))
    return flagged.where(~F.col("user_ok") | ~F.coalesce("session_ok", F.lit(True))
                         | ~F.coalesce("session_user_ok", F.lit(True)))


def unmatched_keys(events: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Events whose ``key`` is null or has no row in ``dimension``: row count
    and distinct non-null keys.  Events are counted per key first, so a hot key
    is one row in the join; a left anti join keeps the null key, which matches
    nothing."""
    counted = events.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = counted.join(dimension.select(key).distinct(), key, "left_anti")
    return missing.agg(F.lit(name).alias("dimension"),
                       F.coalesce(F.sum("n"), F.lit(0)).alias("events"),
                       F.count(key).alias("distinct_keys"))


def unmatched_dimension_keys(events: DataFrame, users: DataFrame, sessions: DataFrame,
                             products: DataFrame) -> DataFrame:
    parts = [unmatched_keys(events, users, "user_id", "user"),
             unmatched_keys(events, sessions, "session_id", "session"),
             unmatched_keys(events, products, "product_id", "product")]
    return reduce(DataFrame.unionByName, parts)


def purchase_price_check(events: DataFrame, current_products: DataFrame) -> DataFrame:
    """Each priced purchase with its unit price, the current catalogue price
    and the gap between paid total and quantity x catalogue price."""
    buys = events.where(is_type("event_type", "purchase") & (F.col("quantity") > 0)
                        & F.col("total_price").isNotNull())
    cat = current_products.select("product_id", F.col("price").alias("catalogue_price"))
    qty = F.col("quantity").cast("decimal(10,0)")
    total = qty * F.col("catalogue_price")
    return (buys.select("event_id", "product_id", "quantity", "total_price")
            .join(cat, "product_id", "left")
            .select("event_id", "product_id", "quantity", "total_price",
                    F.round(F.col("total_price") / F.col("quantity"), 2)
                    .cast("decimal(12,2)").alias("unit_price"),
                    "catalogue_price",
                    total.cast("decimal(23,2)").alias("catalogue_total"),
                    (F.col("total_price") - total).cast("decimal(24,2)").alias("price_gap")))


def stamp_event_categories(events: DataFrame, current_products: DataFrame,
                           category: DataFrame) -> DataFrame:
    """Each event with the category name of its current product (one row per
    matching category row, null when none) and whether it equals the
    category carried on the event."""
    cats = category.select("category_id",
                                             F.col("category_name").alias("stamped_category"))
    prod = current_products.select("product_id", "category_id").join(cats, "category_id", "left")
    stamped = events.select("event_id", "product_id", "category").join(
        prod.select("product_id", "stamped_category"), "product_id", "left")
    matches = F.coalesce(F.col("category") == F.col("stamped_category"), F.lit(False))
    return stamped.select("event_id", "product_id", "category", "stamped_category",
                          matches.alias("category_matches"))


def late_arrivals_by_run(events: DataFrame, run_delay_seconds: int = 3600) -> DataFrame:
    """What each daily run misses because events arrive after it ran.

    ``events`` are decoded events with their arrival time (``arrival``).  A
    run for date ``d`` takes events with ``d - 1 day < event_timestamp <= d``
    and runs ``run_delay_seconds`` after midnight; an event of that window
    that arrives later is missing from the run's flat table.  Per run date:
    records in its window, late records, distinct sessions with a late
    record, and the purchase value that arrived late.
    """
    from cartwheel.plans.daily import run_date_of
    runs_at = F.unix_date(F.col("run_date")).cast("bigint") * 86400 + run_delay_seconds
    late = F.unix_micros("arrival") > runs_at * 1_000_000
    dated = events.withColumn("run_date", run_date_of(F.col("event_timestamp")))
    return (dated.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(late).alias("late_records"),
                 F.countDistinct(F.when(late, F.col("session_id"))).alias("late_sessions"),
                 F.sum(F.when(late & is_type("event_type", "purchase"), F.col("total_price")))
                 .cast("decimal(22,2)").alias("late_revenue"))
            .withColumn("late_share", F.col("late_records") / F.col("records")))


EVENT_IDENTITY = ["user_id", "session_id", "product_id", "event_type", "event_timestamp"]


def missing_events(arrived: DataFrame, events: DataFrame) -> DataFrame:
    """Arrived events that the store doesn't hold, ready to be stored.

    ``arrived`` are decoded topic events with their broker time ``arrived_at``.
    An event is known by ``EVENT_IDENTITY``, where nulls equal each other, so
    retried records are one event: it has its first record's columns and the
    number of its records (``copies``).
    """
    order = ["arrived_at", "partition", "offset"]
    rest = [name for name in arrived.columns if name not in {*order, *EVENT_IDENTITY}]
    first = (arrived.groupBy(*EVENT_IDENTITY)
             .agg(F.min(F.struct(*order, *rest)).alias("first"), F.count("*").alias("copies"))
             .select(*EVENT_IDENTITY, "copies", "first.*"))
    kept = events.select(*(F.col(name).alias(f"_{name}") for name in EVENT_IDENTITY)).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in EVENT_IDENTITY]
    return first.join(kept, reduce(lambda a, b: a & b, same), "left_anti")
