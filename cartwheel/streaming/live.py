"""Live views over the topic: enrichment with current dimension rows and
per-window activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.derived import discounted_price, engagement_score, payment_method
from cartwheel.operators import activity, points
from cartwheel.sources import sinks, topic

ENRICHED_COLUMNS = ["partition", "offset", "user_id", "session_id", "product_id", "event_type",
                    "event_timestamp", "campaign_code", "payment_method_id", "quantity",
                    "total_price", "user_name", "email", "region_id", "product_name",
                    "category_name", "parent_category_name", "price", "brand", "start_time",
                    "device_type", "discounted_price", "engagement_score", "payment_method"]


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a dimension snapshot to the shared folder and read it back.

    Streaming micro-batches then join the stored files, not the dimension's
    whole lineage (window, joins, source scans) each time.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def enrich(events: DataFrame, users: DataFrame, sessions: DataFrame,
           products: DataFrame) -> DataFrame:
    """Decoded events with the flat table's dimension columns and derived
    columns, no time filter and no session totals.  Left joins to the
    dimension snapshots; applied to each micro-batch of the live stream (or
    to a stream directly as stream-static joins), it keeps no state."""
    u = users.select("user_id", "user_name", "email", "region_id")
    s = sessions.select("session_id", "start_time", "device_type")
    p = products.select("product_id", "product_name", "category_name", "parent_category_name",
                        "price", "brand")
    joined = (events.join(u, "user_id", "left").join(s, "session_id", "left")
              .join(p, "product_id", "left"))
    return joined.select(
        *ENRICHED_COLUMNS[:-3],
        discounted_price("price", "campaign_code").alias("discounted_price"),
        engagement_score("event_type").alias("engagement_score"),
        payment_method("payment_method_id").alias("payment_method"))


def start_enrich(spark: SparkSession, records: DataFrame, users: DataFrame,
                 sessions: DataFrame, products: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Enrich a stream of topic records into a Parquet sink.

    Each micro-batch is spread over the cluster when it arrives coarse,
    decoded, joined to the dimension snapshots and written to its own
    ``batch_id`` folder (dynamic overwrite), so a replayed batch replaces
    its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = points.decode_events(topic.spread_for_parsing(batch))
        out = enrich(decoded, users, sessions, products).withColumn("batch_id", F.lit(batch_id))
        sinks.write_partitioned(out, sink, ["batch_id"])

    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def start_live_activity(spark: SparkSession, records: DataFrame, sink: str, checkpoint: str,
                        size: str = "1 hour", delay: str = "10 minutes",
                        available_now: bool = True) -> StreamingQuery:
    """Per-window events, active users and revenue per event type over the
    topic, with a watermark of ``delay``: a window is written once the
    watermark passes its end, and its state is dropped then; events later
    than the watermark are left out."""
    decoded = points.decode_events(records)
    agg = activity.live_activity(decoded, size, watermark=delay)
    writer = (agg.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
