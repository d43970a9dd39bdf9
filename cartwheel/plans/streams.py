"""Streaming jobs run to completion over the stored topic and feed tables.

Each job runs its Structured Streaming query on a fresh folder below the
shared work folder (``spark.checkpoint.dir``) and returns what the query
wrote.  Against a live topic the same functions in
:mod:`cartwheel.streaming` run continuously with the 60-second flush.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.operators import flat, points
from cartwheel.plans import daily
from cartwheel.sources import sinks, tables, topic
from cartwheel.streaming import ingest, live, relay


REPAIRED_TABLE = "flat_customer_events_by_run"


def _topic_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, "topic_records")


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest with a 60-second flush, shut down after writing
    every pending record; returns the stored points."""
    paths = ingest.IngestPaths(config.new_run_dir(spark, "ingest_events"))
    source = _topic_path(tables_dir)
    query = ingest.start_ingest(spark, source, paths)
    ingest.finish_ingest(spark, query, source, paths)
    return ingest.stored_points(spark, paths)


def drain_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-once ingest over every record available at start."""
    paths = ingest.IngestPaths(config.new_run_dir(spark, "drain_ingest"))
    ingest.run_until_drained(spark, _topic_path(tables_dir), paths)
    return ingest.stored_points(spark, paths)


def ingest_batch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered log of the flushes of a run-once ingest."""
    paths = ingest.IngestPaths(config.new_run_dir(spark, "ingest_batch_log"))
    ingest.run_until_drained(spark, _topic_path(tables_dir), paths)
    return ingest.flush_log(spark, paths)


def backfill_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch reprocessing of the whole topic into points, one folder per
    event date (a rerun replaces only the dates it writes), rejected records
    to a quarantine."""
    out_dir = out_dir or config.job_dir(spark, "backfill_points", tables_dir)
    judged = points.judged_records(topic.read_topic(spark, _topic_path(tables_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pts, bad = ingest.shape_judged(judged, points.RECORD_ID)
        sinks.write_partitioned(pts, f"{out_dir}/points", ["event_date"], gather=True)
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        dates = [row.event_date for row in pts.select("event_date").distinct().collect()]
    finally:
        judged.unpersist()
    # The folder may hold more dates, from an earlier run over other records.
    stored = spark.read.schema(pts.schema).parquet(f"{out_dir}/points").where(F.col("event_date").isin(dates))
    return stored.select("event_date", *ingest.POINT_OUTPUT)


def relay_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay landed feed lines to the event topic; returns the records."""
    run = config.new_run_dir(spark, "relay_events")
    q = relay.start_relay(spark, tables.table_path(tables_dir, "feed_lines"), f"{run}/topic",
                          f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/topic").select(*relay.FEED_LABELS, "key", "value")


def relay_files(spark: SparkSession, landing: str) -> DataFrame:
    """Relay a folder of landed text files to the topic; returns the records."""
    run = config.new_run_dir(spark, "relay_files")
    relay.start_relay(spark, landing, f"{run}/topic", f"{run}/checkpoint", source_fmt="text", labels=[]).awaitTermination()
    return spark.read.schema("key binary, value binary").parquet(f"{run}/topic")


def feed_to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed files relayed through the topic and ingested into points,
    each labelled with its feed file and line."""
    run = config.new_run_dir(spark, "feed_to_points")
    q = relay.start_relay(spark, tables.table_path(tables_dir, "feed_lines"), f"{run}/topic",
                          f"{run}/relay-checkpoint")
    q.awaitTermination()
    paths = ingest.IngestPaths(f"{run}/ingest")
    ingest.run_until_drained(spark, f"{run}/topic", paths, labels=relay.FEED_LABELS,
                             schema=topic.RELAYED_SCHEMA)
    return ingest.stored_points(spark, paths, relay.FEED_LABELS)


def topic_to_flat_events(spark: SparkSession, tables_dir: str,
                         as_of: datetime = config.DEFAULT_AS_OF,
                         lookback: timedelta = config.DEFAULT_LOOKBACK) -> DataFrame:
    """Ingest the topic to points, flatten them and build the daily flat
    table from the stored points (partition and offset replace event_id)."""
    run = config.new_run_dir(spark, "topic_to_flat_events")
    paths = ingest.IngestPaths(f"{run}/ingest")
    ingest.run_until_drained(spark, _topic_path(tables_dir), paths)
    first_day = (config.utc(as_of) - lookback).date()
    stored = (ingest.stored_points(spark, paths, points.RECORD_ID, dated=True)
              .where(F.col("event_date") >= F.lit(first_day)))
    events = flat.within_lookback(points.points_to_events(stored), as_of, lookback)
    run_date = config.utc(as_of).date()
    result = daily.build_flat_events(spark, tables_dir, events, id_columns=points.RECORD_ID)
    folder = sinks.write_run_folder(result, f"{run}/flat_events", run_date)
    return spark.read.parquet(folder).select(*points.RECORD_ID, *flat.FLAT_COLUMNS)


def repair_flat_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      table: str | None = REPAIRED_TABLE) -> DataFrame:
    """Rebuild the daily flat table of every run date that misses late events.

    A run takes the events of the day up to its midnight, and an event is late
    if its record arrived after that.  Run dates with a late event are built
    again from all their events, and replace their folder in
    ``<out_dir>/flat_events`` and their partition in the warehouse table; other
    dates stay as they are.  Returns the repaired dates' rows.
    """
    out_dir = out_dir or config.job_dir(spark, "repair_flat_dates", tables_dir)
    labels = [*points.RECORD_ID, "timestamp"]
    judged = points.judged_records(topic.read_topic(spark, _topic_path(tables_dir)))
    sent = points.to_points(points.decode_valid(judged, keep=["timestamp"]), labels)
    run_date = daily.run_date_of(F.col("event_timestamp"))
    late = F.unix_micros("timestamp") > F.unix_date("run_date").cast("bigint") * 86_400_000_000
    events = (points.points_to_events(sent, labels).withColumn("run_date", run_date)
              .withColumn("late", F.coalesce(late, F.lit(False))).drop("timestamp").transform(config.stored))
    dates = [row.run_date for row in events.where("late").select("run_date").distinct().collect()]
    result = daily.build_flat_events(spark, tables_dir, events.where(F.col("run_date").isin(dates)),
                                     id_columns=[*points.RECORD_ID, "late"], run_columns=["run_date"])
    sinks.write_flat_parquet(result, f"{out_dir}/flat_events")
    repaired = spark.read.schema(result.schema).parquet(f"{out_dir}/flat_events").where(F.col("run_date").isin(dates))
    repaired = repaired.select("run_date", *points.RECORD_ID, "late", *flat.FLAT_COLUMNS)
    if table and dates:
        sinks.replace_run_dates(repaired, table, config.warehouse_table_dir(spark, table))
    return repaired


def enrich_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live topic events enriched with snapshots of the current dimensions."""
    run = config.new_run_dir(spark, "enrich_stream")
    users = live.snapshot(daily.current_users(spark, tables_dir), f"{run}/dims/users")
    sessions = live.snapshot(daily.current_sessions(spark, tables_dir), f"{run}/dims/sessions")
    products = live.snapshot(daily.product_hierarchy(spark, tables_dir), f"{run}/dims/products")
    records = topic.read_topic(spark, _topic_path(tables_dir), streaming=True,
                               max_files_per_trigger=ingest.MAX_FILES_PER_FLUSH,
                               max_records_per_trigger=ingest.MAX_RECORDS_PER_FLUSH)
    q = live.start_enrich(spark, records, users, sessions, products, f"{run}/out",
                          f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out").select(*live.ENRICHED_COLUMNS)


def live_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity per event type over the topic as a stream with a
    10-minute watermark; returns the windows closed so far."""
    run = config.new_run_dir(spark, "live_activity_stream")
    records = topic.read_topic(spark, _topic_path(tables_dir), streaming=True,
                               max_files_per_trigger=ingest.MAX_FILES_PER_FLUSH,
                               max_records_per_trigger=ingest.MAX_RECORDS_PER_FLUSH)
    q = live.start_live_activity(spark, records, f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out")
