"""Streaming jobs: stream results equal the batch form, run-once ingest
stops and a rerun adds nothing, a replayed flush replaces its own output."""

import os

from pyspark.sql import functions as F

from cartwheel.operators import points
from cartwheel.plans import streams, wire
from cartwheel.sources import tables
from cartwheel.streaming import ingest, relay

POINT = ["measurement", "tags", "fields", "time"]


def as_rows(df):
    return df.select(F.col("measurement"), F.to_json("tags").alias("t"),
                     F.to_json("fields").alias("f"), "time")


def sorted_tags(df):
    return df.withColumn("tags", F.map_from_entries(F.array_sort(F.map_entries("tags"))))


def same_multiset(a, b):
    a, b = as_rows(sorted_tags(a)), as_rows(sorted_tags(b))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_drain_equals_batch_and_rerun_adds_nothing(spark, small_tables_dir, scratch):
    source = tables.table_path(small_tables_dir, "topic_records")
    paths = ingest.IngestPaths(scratch)
    ingest.run_until_drained(spark, source, paths)
    first = ingest.stored_points(spark, paths)
    batch = wire.to_points(spark, small_tables_dir).select(*POINT)
    assert same_multiset(first, batch)
    n = first.count()
    ingest.run_until_drained(spark, source, paths)
    assert ingest.stored_points(spark, paths).count() == n
    log = ingest.flush_log(spark, paths)
    assert log.agg(F.sum("points")).collect()[0][0] == n
    nos = sorted(r.batch_no for r in log.collect())
    assert nos == list(range(1, len(nos) + 1))
    quarantined = ingest.stored_quarantine(spark, paths)
    rejected = wire.validate_topic_records(spark, small_tables_dir).where("reason IS NOT NULL")
    assert quarantined.count() == rejected.count()


def test_replayed_flush_replaces_its_output(spark, small_tables_dir, scratch):
    source = tables.table_path(small_tables_dir, "topic_records")
    paths = ingest.IngestPaths(scratch)
    ingest.run_until_drained(spark, source, paths)
    n = ingest.stored_points(spark, paths).count()
    # Forget the last commit, as if the driver died after writing the flush.
    commits = os.path.join(paths.checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ingest.run_until_drained(spark, source, paths)
    assert ingest.stored_points(spark, paths).count() == n


def test_backfill_points_equals_ingest(spark, small_tables_dir, scratch):
    back = streams.backfill_points(spark, small_tables_dir, out_dir=scratch)
    assert same_multiset(back.drop("event_date"), streams.drain_ingest(spark, small_tables_dir))
    assert back.where(F.col("event_date") != F.to_date("time")).count() == 0


def test_relay_keeps_payloads(spark, small_tables_dir):
    out = streams.relay_events(spark, small_tables_dir)
    lines = spark.read.parquet(tables.table_path(small_tables_dir, "feed_lines"))
    assert out.count() == relay.drop_blank_lines(lines).count()
    joined = out.join(lines.withColumnRenamed("value", "line"), ["feed_file", "line_no"])
    changed = joined.where(F.decode("value", "UTF-8") != F.regexp_replace("line", r"\r\z", ""))
    assert changed.count() == 0
    assert out.where(F.decode("key", "UTF-8") != "data").count() == 0


def test_feed_to_points_labels(spark, small_tables_dir):
    out = streams.feed_to_points(spark, small_tables_dir)
    relayed = relay.to_records(spark.read.parquet(tables.table_path(small_tables_dir, "feed_lines")))
    valid = points.validate_records(relayed, relay.FEED_LABELS).where("reason IS NULL")
    assert out.count() == valid.count()


def test_enrich_stream_matches_batch(spark, small_tables_dir):
    from cartwheel.plans import daily
    from cartwheel.streaming import live
    got = streams.enrich_stream(spark, small_tables_dir)
    batch = live.enrich(wire.decode_events(spark, small_tables_dir),
                        daily.current_users(spark, small_tables_dir),
                        daily.current_sessions(spark, small_tables_dir),
                        daily.product_hierarchy(spark, small_tables_dir))
    assert got.exceptAll(batch.select(*got.columns)).count() == 0
    assert batch.count() == got.count()


def test_live_activity_stream_closed_windows_match_batch(spark, small_tables_dir):
    from cartwheel.operators import activity
    got = streams.live_activity_stream(spark, small_tables_dir)
    assert got.count() > 0
    batch = activity.live_activity(wire.decode_events(spark, small_tables_dir), "1 hour")
    # Windows closed in the stream hold no more rows than the batch form.
    joined = got.alias("s").join(batch.alias("b"), ["window_start", "event_type"])
    assert joined.where(F.col("s.events") > F.col("b.events")).count() == 0


def test_bounded_flushes_keep_the_log_laws(spark, small_tables_dir, scratch):
    records = spark.read.parquet(tables.table_path(small_tables_dir, "topic_records"))
    records.repartition(4).write.parquet(f"{scratch}/topic")
    paths = ingest.IngestPaths(f"{scratch}/ingest")
    ingest.run_until_drained(spark, f"{scratch}/topic", paths, max_files_per_trigger=1)
    log = ingest.flush_log(spark, paths).collect()
    assert sorted(r.batch_no for r in log) == list(range(1, len(log) + 1))
    assert len(log) >= 2
    accepted = wire.validate_topic_records(spark, small_tables_dir).where("reason IS NULL").count()
    assert sum(r.points for r in log) == accepted
    assert ingest.stored_points(spark, paths).count() == accepted


def test_backfill_points_rerun_replaces_dates(spark, small_tables_dir, scratch):
    first = streams.backfill_points(spark, small_tables_dir, out_dir=scratch).count()
    again = streams.backfill_points(spark, small_tables_dir, out_dir=scratch).count()
    assert first == again


def test_backfill_points_returns_the_dates_of_its_run(spark, small_tables_dir, tmp_path):
    records = spark.read.parquet(f"{small_tables_dir}/topic_records.parquet")
    counts = []
    for name, kept in (("all", "true"), ("few", "timestamp < '2024-10-10'")):
        records.where(kept).write.parquet(f"{tmp_path}/{name}/topic_records.parquet")
        accepted = wire.validate_topic_records(spark, f"{tmp_path}/{name}").where("reason is null").count()
        assert streams.backfill_points(spark, f"{tmp_path}/{name}", out_dir=f"{tmp_path}/out").count() == accepted
        counts.append(accepted)
    assert counts[0] > counts[1]


def test_repair_replaces_only_dates_with_late_events(spark, small_tables_dir, tmp_path):
    import uuid
    from collections import Counter
    from datetime import datetime, timedelta, timezone

    from cartwheel import config
    from cartwheel.plans import daily
    from cartwheel.sources import sinks
    table = f"repaired_{uuid.uuid4().hex[:8]}"
    out = str(tmp_path)
    rows = lambda df: Counter(map(str, df.collect()))
    repair = lambda: streams.repair_flat_dates(spark, small_tables_dir, out_dir=out, table=table)
    first = repair()
    before = rows(first)

    # Which run each event belongs to, and whether its record came after it.
    arrivals = {(r.partition, r.offset): r.timestamp for r in wire.topic_records(spark, small_tables_dir).collect()}
    runs = {}
    for r in wire.decode_events(spark, small_tables_dir).collect():
        midnight = r.event_timestamp.replace(hour=0, minute=0, second=0)
        midnight += timedelta(days=r.event_timestamp != midnight)
        runs.setdefault(midnight.date(), {})[r.partition, r.offset] = arrivals[r.partition, r.offset] > midnight
    expected = {(day, *key): late for day, events in runs.items() if any(events.values()) for key, late in events.items()}
    assert {(r.run_date, r.partition, r.offset): r.late for r in first.collect()} == expected
    assert 0 < len({day for day, *_ in expected}) < len(runs)

    # One repaired date equals the daily job over its events.
    day = max(day for day, *_ in expected)
    as_of = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    events = wire.points_to_events(spark, small_tables_dir).where(
        (F.col("event_timestamp") > F.lit(as_of - timedelta(days=1))) & (F.col("event_timestamp") <= F.lit(as_of)))
    daily_rows = daily.build_flat_events(spark, small_tables_dir, events, id_columns=points.RECORD_ID)
    assert rows(first.where(F.col("run_date") == F.lit(day)).drop("run_date", "late")) == rows(daily_rows)

    # Rows of another date, made up for the test, stay in both outputs, and repairing again changes nothing.
    other = min(runs) - timedelta(days=30)
    kept = first.limit(3).withColumn("run_date", F.lit(other)).checkpoint()
    sinks.write_flat_parquet(kept, f"{out}/flat_events")
    sinks.replace_run_dates(kept, table, config.warehouse_table_dir(spark, table))
    assert rows(repair()) == before
    for stored in (spark.read.parquet(f"{out}/flat_events"), spark.table(table)):
        assert rows(stored.select(*first.columns)) == before + rows(kept)
    spark.sql(f"DROP TABLE {table}")
