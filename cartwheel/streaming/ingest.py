"""Streaming ingest: topic records -> validation -> points, written in timed
flushes.

Each micro-batch (one flush) is handled by ``foreachBatch``:

* accepted records become points, stored below ``points/`` partitioned by
  ``event_date`` and ``batch_id``;
* rejected records go to ``quarantine/`` with partition, offset, reason and
  raw value;
* one log row (``batch_no`` = batch id + 1, ``points``) goes to ``log/``.

Every folder a batch writes is keyed by its batch id and written with
dynamic partition overwrite, so a flush replayed after a crash replaces its
own output instead of doubling it.  Offsets are committed to the checkpoint
only after the batch's writes succeed, which makes the sink exactly-once on
top of Spark's at-least-once ``foreachBatch``.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.times import utc_date
from cartwheel.operators import points
from cartwheel.sources import sinks, topic

FLUSH_INTERVAL = "60 seconds"
# Upper bounds of one flush when a start finds a backlog.
MAX_RECORDS_PER_FLUSH = 20_000_000
MAX_FILES_PER_FLUSH = 1_000
POINT_OUTPUT = ["measurement", "tags", "fields", "time"]


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest deployment (all below a shared folder)."""
    root: str

    @property
    def points(self) -> str:
        return f"{self.root}/points"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def shape_judged(judged: DataFrame, labels: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split judged records into points (with labels and ``event_date``) and
    quarantine rows."""
    pts = points.to_points(points.decode_valid(judged, labels), labels)
    pts = pts.withColumn("event_date", utc_date(F.col("time")))
    return pts, points.quarantine(judged, labels)


def batch_writer(paths: IngestPaths, labels: list[str]):
    """The ``foreachBatch`` function writing one flush.

    The batch is judged once and kept (memory, spilling to disk) for its
    three writes; if an executor is lost the cached blocks are recomputed
    from the replayable source range of this batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spread = topic.spread_for_parsing(batch)
        judged = points.judged_records(spread).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pts, bad = shape_judged(judged, labels)
            written = pts.count()
            sinks.write_partitioned(pts.withColumn("batch_id", F.lit(batch_id)),
                                    paths.points, ["event_date", "batch_id"], gather=True)
            sinks.write_partitioned(bad.withColumn("batch_id", F.lit(batch_id)),
                                    paths.quarantine, ["batch_id"])
            log = batch.sparkSession.createDataFrame(
                [(batch_id + 1, written, batch_id)], "batch_no long, points long, batch_id long")
            sinks.write_partitioned(log, paths.log, ["batch_id"])
        finally:
            judged.unpersist()

    return write


def start_ingest(spark: SparkSession, source: str, paths: IngestPaths,
                 fmt: str = "parquet", options: dict | None = None,
                 trigger: str | None = FLUSH_INTERVAL, available_now: bool = False,
                 labels: list[str] | None = None,
                 max_files_per_trigger: int | None = MAX_FILES_PER_FLUSH,
                 schema=None,
                 max_records_per_trigger: int | None = MAX_RECORDS_PER_FLUSH) -> StreamingQuery:
    """Start the ingest on its checkpoint.

    The first start reads the topic from the earliest offset; later starts on
    the same checkpoint continue after the last committed flush.  Each flush
    takes at most ``max_records_per_trigger`` records (Kafka) or
    ``max_files_per_trigger`` landed files, so a backlog is worked off in
    bounded batches.  Flushes run
    every ``trigger`` of processing time, or once over everything available
    at start when ``available_now``.
    """
    labels = labels or points.RECORD_ID
    stream = topic.read_topic(spark, source, streaming=True, fmt=fmt, options=options,
                              max_files_per_trigger=max_files_per_trigger, schema=schema,
                              max_records_per_trigger=max_records_per_trigger)
    writer = (stream.writeStream
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(batch_writer(paths, labels)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def stop_ingest(query: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Stop gracefully: let the flush in progress (or the first one, right
    after start) write everything it read, then stop before the next one."""
    while query.isActive and (query.status["isTriggerActive"] or not query.recentProgress):
        time.sleep(poll_seconds)
    query.stop()
    if query.exception():
        raise query.exception()


def finish_ingest(spark: SparkSession, query: StreamingQuery, source: str, paths: IngestPaths,
                  **kwargs) -> None:
    """Shut the ingest down without leaving records behind: stop after the
    flush in progress, then drain every record still pending on the same
    checkpoint (in bounded flushes) and stop."""
    stop_ingest(query)
    run_until_drained(spark, source, paths, **kwargs)


def run_until_drained(spark: SparkSession, source: str, paths: IngestPaths, **kwargs) -> None:
    """Run-once ingest: write every record available at start, commit the
    checkpoint and stop."""
    query = start_ingest(spark, source, paths, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stored_points(spark: SparkSession, paths: IngestPaths, labels: list[str] | None = None,
                  dated: bool = False) -> DataFrame:
    """Points written so far (``labels`` adds label columns kept in storage,
    ``dated`` the ``event_date`` of their folder, which filters can prune)."""
    return _stored(spark, paths.points, 0, labels).select(*(labels or []), *POINT_OUTPUT, *(["event_date"] if dated else []))


def stored_quarantine(spark: SparkSession, paths: IngestPaths, labels: list[str] | None = None) -> DataFrame:
    """Rejected records written so far."""
    return _stored(spark, paths.quarantine, 1, labels)


def _stored(spark: SparkSession, path: str, side: int, labels: list[str] | None) -> DataFrame:
    """Points (side 0) or quarantine (1), empty if no flush has written any."""
    known = topic.RELAYED_SCHEMA if set(labels or []) - set(topic.TOPIC_SCHEMA.names) else topic.TOPIC_SCHEMA
    schema = shape_judged(points.judged_records(spark.createDataFrame([], known)), labels or points.RECORD_ID)[side].schema
    return spark.read.schema(schema.add("batch_id", "long")).parquet(path)


def flush_log(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.log).select("batch_no", "points")
