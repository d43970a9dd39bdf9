"""Relay landed feed lines to the event topic.

Each landed line becomes one keyed record; empty keep-alive lines (empty
after removing one trailing carriage return) are dropped.  Payloads pass
unchanged: nothing is trimmed, parsed or validated here - the ingest judges
them.  The relay is a stateless streaming query; its checkpoint remembers
which landed files were read, so a restart continues with unread files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.sources import topic

RELAY_KEY = "data"
FEED_LABELS = ["feed_file", "line_no"]

# Landed files of one micro-batch when a start finds a backlog.
MAX_FILES = 1_000


def strip_one_cr(value: F.Column) -> F.Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(value, r"\r\z", "")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty once one trailing carriage return is removed."""
    return lines.where(F.length(strip_one_cr(F.col("value"))) > 0)


def to_records(lines: DataFrame, key: str = RELAY_KEY, labels: list[str] = FEED_LABELS) -> DataFrame:
    """Feed lines as topic records with their labels, by default file and line."""
    return drop_blank_lines(lines).select(
        *labels,
        F.encode(F.lit(key), "UTF-8").alias("key"),
        F.encode(strip_one_cr(F.col("value")), "UTF-8").alias("value"))


def start_relay(spark: SparkSession, source: str, sink: str, checkpoint: str,
                available_now: bool = True, sink_fmt: str = "parquet",
                sink_options: dict | None = None, source_fmt: str = "parquet",
                labels: list[str] | None = None, max_files_per_trigger: int | None = MAX_FILES) -> StreamingQuery:
    """Start relaying landed feed files to the topic.

    ``source_fmt="text"`` reads a folder of text files line by line; lines then
    have the label ``feed_file`` only.  ``labels`` chooses those to keep.  A
    micro-batch takes at most ``max_files_per_trigger`` files.

    ``sink_fmt="kafka"`` publishes to the topic named by ``sink`` (labels
    are dropped, as a Kafka record carries only key and value); otherwise
    records are landed as files with an exactly-once file sink.
    """
    if source_fmt == "text":
        lines = topic.read_event_lines(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
        records = lines.where(F.length("value") > 0).select(
            *(["feed_file"] if labels is None else labels), F.encode(F.lit(RELAY_KEY), "UTF-8").alias("key"), "value")
    else:
        lines = topic.read_feed_lines(spark, source, streaming=True, fmt=source_fmt, max_files_per_trigger=max_files_per_trigger)
        records = to_records(lines, labels=FEED_LABELS if labels is None else labels)
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if sink_fmt == "kafka":
        writer = (records.select("key", "value").writeStream.format("kafka")
                  .options(**(sink_options or {})).option("topic", sink)
                  .option("checkpointLocation", checkpoint))
    else:
        writer = writer.format(sink_fmt).option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
