"""Jobs over raw topic records: validation, decoding, points and exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.operators import points
from cartwheel.sources import sinks, store, tables, topic


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_topic(spark, tables.table_path(tables_dir, "topic_records"))


def validate_topic_records(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Every record with the first reason it would break the consumer (null
    when valid).

    Records are parsed once: the outcomes are written below ``out_dir`` in
    two folders, ``outcome=valid`` and ``outcome=quarantine`` (the latter
    keeps the raw value for inspection), and the result is read back.
    """
    out_dir = out_dir or config.new_run_dir(spark, "validate_topic_records")
    judged = points.judged_records(topic_records(spark, tables_dir))
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    outcomes = judged.select("partition", "offset", "reason",
                             F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
                             outcome.alias("outcome"))
    sinks.write_partitioned(outcomes, f"{out_dir}/records", ["outcome"])
    return spark.read.parquet(f"{out_dir}/records").select("partition", "offset", "reason")


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records and distinct keys per rejection reason."""
    return points.rejection_summary(points.judged_records(topic_records(spark, tables_dir)))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event rows of the valid topic records."""
    return points.decode_events(topic_records(spark, tables_dir))


def to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic events shaped into time-series points."""
    return points.to_points(points.decode_events(topic_records(spark, tables_dir)))


def points_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points flattened back into the batch job's event columns."""
    return points.points_to_events(to_points(spark, tables_dir))


def export_line_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points as the time-series store's text lines."""
    return points.line_protocol(to_points(spark, tables_dir))


def arrival_lag_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per event hour against a 10-minute streaming delay."""
    return points.arrival_lag_hourly(points.judged_records(topic_records(spark, tables_dir)))


def upsert_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events collapsed by the time-series store's overwrite rule."""
    return points.upsert_points(tables.customer_events(spark, tables_dir))


def publish_events(spark: SparkSession, tables_dir: str, sink: str | None = None,
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Encode stored events as keyed wire records and publish them to the
    event topic (``fmt="kafka"`` with broker options, else landed files)."""
    records = points.encode_records(tables.customer_events(spark, tables_dir))
    sink = sink or f"{config.new_run_dir(spark, 'publish_events')}/topic"
    sinks.publish_records(records, sink, fmt, options)
    if fmt == "kafka":
        return records
    return spark.read.format(fmt).load(sink)


def send_points(spark: SparkSession, tables_dir: str, connect: Callable[[], store.PointWriter]) -> int:
    """Send the latest values of the topic's points to a store; returns the
    number of points sent.  Later means a later broker time, then a larger
    partition and offset."""
    arrival = ["timestamp", *points.RECORD_ID]
    events = points.decode_valid(points.judged_records(topic_records(spark, tables_dir)), keep=["timestamp"])
    return store.deliver(points.latest_points(points.to_points(events, arrival), arrival), connect)


def deliver_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the topic's points to a store of files in the shared folder;
    returns what the store holds then."""
    folder = f"{config.new_run_dir(spark, 'deliver_points')}/store"
    store.FolderWriter(folder).close()
    send_points(spark, tables_dir, lambda: store.FolderWriter(folder))
    return store.held_points(spark, folder)


UPSERT_POINTS_SQL = """
WITH e AS (SELECT nullif(user_id, '') AS user_id, nullif(campaign_code, '') AS campaign_code,
                  nullif(event_type, '') AS event_type, nullif(category, '') AS category,
                  nullif(payment_method_id, '') AS payment_method_id, event_timestamp, event_id,
                  session_id, product_id, quantity, total_price FROM customer_events)
SELECT user_id, campaign_code, event_type, category, payment_method_id, event_timestamp,
  arg_max(session_id, event_id) FILTER (WHERE session_id IS NOT NULL) AS session_id,
  arg_max(product_id, event_id) FILTER (WHERE product_id IS NOT NULL) AS product_id,
  arg_max(quantity, event_id) FILTER (WHERE quantity IS NOT NULL) AS quantity,
  arg_max(total_price, event_id) FILTER (WHERE total_price IS NOT NULL) AS total_price
FROM e GROUP BY user_id, campaign_code, event_type, category, payment_method_id, event_timestamp
"""


def late_arrivals_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run date, the valid topic records (and their sessions and
    purchase value) that arrive after the run, one hour past midnight."""
    from cartwheel.operators import quality
    judged = points.judged_records(topic_records(spark, tables_dir))
    events = points.decode_valid(judged, keep=["timestamp"]).withColumnRenamed("timestamp", "arrival")
    return quality.late_arrivals_by_run(events)


def reconcile_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic events that never reached the event store, each with its
    first record's columns and the number of its records."""
    from cartwheel.operators import quality
    judged = points.judged_records(topic_records(spark, tables_dir))
    arrived = points.decode_valid(judged, keep=["timestamp"]).withColumnRenamed("timestamp", "arrived_at")
    missing = quality.missing_events(arrived, tables.customer_events(spark, tables_dir))
    return missing.select("partition", "offset", "arrived_at", "copies", "user_id", "session_id", "campaign_code", "event_type",
                          "product_id", "category", "event_timestamp", "quantity", "total_price", "payment_method_id")
