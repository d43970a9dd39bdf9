"""The daily flat table on a hand-built case with every null, tie and
boundary rule, plus laws of the dimension views."""

import inspect
from datetime import datetime, timedelta, timezone
from pathlib import Path
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.operators import dimensions, flat
from cartwheel.plans import daily
from cartwheel.sources import tables

UTC = timezone.utc


def ts(day, hh=0, mm=0):
    return datetime(2024, 10, day, hh, mm, tzinfo=UTC)


def build_case(spark):
    # Hand-made shop data for the test.
    events = spark.createDataFrame([
        (1, "u000001", "sA", "CAM001", "view", "p001", None, None, None, ts(29, 9, 3)),
        (2, "u000001", "sA", "CAM001", "add_to_cart", "p001", None, None, None, ts(29, 9, 8)),
        (3, "u000001", "sA", "CAM001", "purchase", "p001", 2, Decimal("199.98"), "pm_visa", ts(29, 9, 17)),
        (4, "u000002", "sB", None, "view", "p002", None, None, None, ts(29, 9, 20)),
        (5, "u000002", "sB", None, "purchase", "p002", 1, Decimal("20.00"), "2", ts(29, 9, 30)),
        (6, "u000003", "sC", None, "add_to_cart", "p003", 3, None, None, ts(29, 9, 35)),
        (7, "u000003", "sC", None, "signup", "p999", None, None, None, ts(29, 9, 36)),
        (8, "u000004", "sD", None, "add_to_cart", "p001", None, None, None, ts(29, 9, 40)),
        (9, "u000002", None, "", "purchase", "p002", 1, Decimal("5.00"), "9", ts(29, 9, 45)),
        (10, "u000001", "sA", "CAM001", "purchase", "p001", 1, Decimal("50.00"), "1", ts(29, 0, 0)),
    ], "event_id long, user_id string, session_id string, campaign_code string, "
       "event_type string, product_id string, quantity int, total_price decimal(12,2), "
       "payment_method_id string, event_timestamp timestamp")
    users = spark.createDataFrame([
        ("u000001", "old", ts(1), 1), ("u000001", "new", ts(15), 2),
        ("u000002", "tie_low", ts(10), 1), ("u000002", "tie_high", ts(10), 2),
        ("u000003", "dated", ts(5), 1), ("u000003", "undated", None, 2),
    ], "user_id string, user_name string, updated_at timestamp, version_id long")
    users = users.select("user_id", "user_name", F.lit(None).cast("string").alias("email"),
                         F.lit(None).cast("int").alias("region_id"), "updated_at", "version_id")
    products = spark.createDataFrame([
        ("p001", 1, Decimal("120.00"), ts(1), 1), ("p001", 1, Decimal("100.00"), ts(20), 2),
        ("p002", 102, Decimal("20.00"), ts(1), 1), ("p003", 6, Decimal("15.55"), ts(1), 1),
    ], "product_id string, category_id int, price decimal(12,2), updated_at timestamp, version_id long")
    products = products.select("product_id", F.lit("name").alias("product_name"), "category_id",
                               "price", F.lit("brand").alias("brand"), "updated_at", "version_id")
    sessions = spark.createDataFrame([
        ("sA", "u000001", "desktop", ts(28), 1), ("sA", "u000001", "mobile", ts(29), 2),
        ("sB", "u000099", "tablet", ts(29), 1),
    ], "session_id string, user_id string, device_type string, updated_at timestamp, version_id long")
    sessions = sessions.select("session_id", "user_id", F.lit(None).cast("timestamp").alias("start_time"),
                               "device_type", "updated_at", "version_id")
    category = spark.createDataFrame([
        (1, "Lanterns", 101), (2, "Maps", 102), (3, "Raincoats", 102), (4, "Teapots", 101),
        (5, "Skates", 102), (6, "Kites", 999), (101, "Durables", None), (102, "Leisure", None),
    ], "category_id int, category_name string, parent_category_id int")
    return events, users, products, sessions, category


EXPECTED = {
    1: ("new", "mobile", "Lanterns", "Durables", Decimal("90.000"), 1, "Unknown", Decimal("199.98"), 0),
    2: ("new", "mobile", "Lanterns", "Durables", Decimal("90.000"), 2, "Unknown", Decimal("199.98"), 0),
    3: ("new", "mobile", "Lanterns", "Durables", Decimal("90.000"), 3, "Unknown", Decimal("199.98"), 0),
    4: ("tie_high", "tablet", "Leisure", None, Decimal("20.000"), 1, "Unknown", Decimal("20.00"), 0),
    5: ("tie_high", "tablet", "Leisure", None, Decimal("20.000"), 3, "PayPal", Decimal("20.00"), 0),
    6: ("dated", None, "Kites", None, Decimal("15.550"), 2, "Unknown", None, 3),
    7: ("dated", None, None, None, None, 0, "Unknown", None, 3),
    8: (None, None, "Lanterns", "Durables", Decimal("100.000"), 2, "Unknown", None, None),
    9: ("tie_high", None, "Leisure", None, Decimal("18.000"), 3, "Unknown", None, None),
}


def test_golden_case(spark):
    events, users, products, sessions, category = build_case(spark)
    recent = flat.within_lookback(events, ts(30), timedelta(days=1))
    out = flat.flat_events(recent, dimensions.latest_user(users), dimensions.latest_session(sessions),
                           dimensions.product_hierarchy(dimensions.latest_product(products), category))
    rows = {r.event_id: r for r in out.collect()}
    assert set(rows) == set(EXPECTED)
    cols = ["user_name", "device_type", "category_name", "parent_category_name", "discounted_price",
            "engagement_score", "payment_method", "total_session_value", "total_cart_items"]
    for event_id, want in EXPECTED.items():
        got = tuple(rows[event_id][c] for c in cols)
        assert got == want, (event_id, got, want)
    assert rows[4].user_id == "u000002"
    assert out.columns == ["event_id", *flat.FLAT_COLUMNS]


def test_latest_laws(spark, tables_dir):
    dim = tables.dim(spark, tables_dir, "user")
    once = dimensions.latest_user(dim)
    assert once.count() == dim.select("user_id").distinct().count()
    twice = dimensions.latest_user(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    shuffled = dimensions.latest_user(dim.orderBy(F.rand(7)).repartition(5))
    assert shuffled.exceptAll(once).count() == 0


def test_flat_row_count_law(spark, tables_dir):
    out = daily.flat_customer_events(spark, tables_dir, table=None)
    recent = daily.recent_events(spark, tables_dir)
    repeated_ids = (tables.dim(spark, tables_dir, "category").groupBy("category_id").count()
                    .where("count > 1").count())
    if repeated_ids == 0:
        assert out.count() == recent.count()
    assert out.select("event_id").distinct().count() == recent.count()


def test_rerun_replaces_run_date(spark, tables_dir, scratch):
    first = daily.flat_customer_events(spark, tables_dir, out_dir=scratch, table=None).count()
    again = daily.flat_customer_events(spark, tables_dir, out_dir=scratch, table=None).count()
    assert first == again
    assert spark.read.parquet(f"{scratch}/flat_events").count() == first


def test_sessions_land_in_one_partition(spark, tables_dir):
    events = flat.within_lookback(tables.customer_events(spark, tables_dir),
                                  datetime(2024, 10, 31, tzinfo=UTC), timedelta(days=1))
    out = daily.build_flat_events(spark, tables_dir, events)
    per = (out.select("session_id", F.spark_partition_id().alias("p"))
           .where("session_id IS NOT NULL").groupBy("session_id")
           .agg(F.countDistinct("p").alias("parts")))
    assert per.where("parts > 1").count() == 0


def test_time_filter_reaches_scan(spark, tables_dir):
    df = daily.recent_events(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThan(event_timestamp" in plan


def test_warehouse_read_lowercases_and_refuses_collisions(spark, scratch):
    import pytest
    df = spark.createDataFrame([(1, "a")], "Product_ID int, NAME string")
    df.write.parquet(f"{scratch}/t")
    got = tables.read_warehouse_table(spark, f"{scratch}/t")
    assert got.columns == ["product_id", "name"]
    clash = spark.createDataFrame([(1, 2)], "a int, B int").toDF("a", "A")
    with pytest.raises(ValueError):
        tables.lowercase_columns(clash)


def test_date_partitioned_store_prunes_and_agrees(spark, small_tables_dir, scratch):
    from cartwheel.sources import sinks
    events = tables.customer_events(spark, small_tables_dir)
    sinks.store_events(events, f"{scratch}/events")
    stored = spark.read.parquet(f"{scratch}/events")
    as_of = datetime(2024, 10, 31, tzinfo=UTC)
    got = flat.scan_recent_events(stored, as_of, timedelta(days=1))
    want = flat.scan_recent_events(events, as_of, timedelta(days=1))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_backfill_rerun_of_one_date_leaves_others(spark, small_tables_dir, scratch):
    from datetime import date
    full = daily.backfill_flat_events(spark, small_tables_dir, out_dir=scratch)
    before = {r.run_date: r["count"] for r in full.groupBy("run_date").count().collect()}
    again = daily.backfill_flat_events(spark, small_tables_dir, first_run=date(2024, 10, 15),
                                       last_run=date(2024, 10, 15), out_dir=scratch)
    after = {r.run_date: r["count"] for r in again.groupBy("run_date").count().collect()}
    assert after == {date(2024, 10, 15): before[date(2024, 10, 15)]}
    total = spark.read.parquet(f"{scratch}/flat_events").count()
    assert total == sum(before.values())


def test_backfill_clears_a_date_whose_events_were_withdrawn(spark, small_tables_dir, tmp_path):
    from datetime import date
    for source in Path(small_tables_dir).glob("dim_*.parquet"):
        (tmp_path / source.name).symlink_to(source)
    events = spark.read.parquet(f"{small_tables_dir}/customer_events.parquet").where("event_timestamp > '2024-10-13'")
    events.write.parquet(f"{tmp_path}/customer_events.parquet")
    rebuild = lambda first, last: {r.run_date for r in daily.backfill_flat_events(
        spark, str(tmp_path), first_run=date(2024, 10, first), last_run=date(2024, 10, last)).collect()}
    assert rebuild(15, 17) == {date(2024, 10, 15), date(2024, 10, 16), date(2024, 10, 17)}
    events.where("event_timestamp <= '2024-10-15' or event_timestamp > '2024-10-16'").write.mode("overwrite").parquet(
        f"{tmp_path}/customer_events.parquet")
    assert rebuild(16, 16) == set()
    assert rebuild(15, 17) == {date(2024, 10, 15), date(2024, 10, 17)}


def test_append_keeps_rows_that_an_earlier_session_stored(spark, tmp_path):
    from cartwheel.sources.sinks import append_table
    rows = spark.range(3)
    append_table(rows, "kept_rows", path=f"{tmp_path}/kept_rows")
    # A new session with an in-memory catalog doesn't know the table; its folder stays.
    spark.sql("DROP TABLE kept_rows")
    append_table(rows, "kept_rows", path=f"{tmp_path}/kept_rows")
    assert spark.table("kept_rows").count() == 6
    spark.sql("DROP TABLE kept_rows")


def test_hot_product_join_can_be_split(spark, small_tables_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        events = spark.read.parquet(f"{small_tables_dir}/customer_events.parquet").repartition(16)
        result = daily.build_flat_events(spark, small_tables_dir, events)
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_command_line_runner_knows_every_job():
    from cartwheel.__main__ import JOBS
    from cartwheel.plans import daily, reports, streams, wire
    for module in (daily, reports, streams, wire):
        jobs = {name: f for name, f in vars(module).items()
                if not name.startswith("_") and name != "topic_records" and getattr(f, "__module__", None) == module.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
                and not inspect.signature(f).parameters.keys() & {"events", "connect"}}
        assert {name: JOBS.get(name) for name in jobs} == jobs


def test_warehouse_append_gets_the_same_rows(spark, small_tables_dir, scratch):
    import uuid
    table = f"flat_events_append_check_{uuid.uuid4().hex[:8]}"
    out = daily.flat_customer_events(spark, small_tables_dir, out_dir=scratch, table=table)
    n = out.count()
    assert spark.table(table).count() == n
    daily.flat_customer_events(spark, small_tables_dir, out_dir=scratch, table=table)
    assert spark.table(table).count() == 2 * n
    assert spark.read.parquet(f"{scratch}/flat_events").count() == n


def test_as_of_versions_brute_force(spark, tables_dir):
    out = daily.flat_customer_events_as_of(spark, tables_dir)
    got = {(r.event_id, r.user_name, r.device_type, r.price, r.product_name)
           for r in out.select("event_id", "user_name", "device_type", "price", "product_name").collect()}
    events = daily.recent_events(spark, tables_dir).collect()

    def versions(name, key):
        by_key = {}
        for r in tables.dim(spark, tables_dir, name).collect():
            by_key.setdefault(r[key], []).append(r)
        return by_key

    def pick(by_key, key_value, at):
        valid = [v for v in by_key.get(key_value, []) if v.updated_at is None or v.updated_at <= at]
        if not valid:
            return None
        return max(valid, key=lambda v: (v.updated_at is not None, v.updated_at or at, v.version_id))

    users, sessions, products = versions("user", "user_id"), versions("session", "session_id"), \
        versions("product", "product_id")
    want = set()
    for e in events:
        u = pick(users, e.user_id, e.event_timestamp)
        s = pick(sessions, e.session_id, e.event_timestamp)
        p = pick(products, e.product_id, e.event_timestamp)
        want.add((e.event_id, u.user_name if u else None, s.device_type if s else None,
                  p.price if p else None, p.product_name if p else None))
    assert got == want
