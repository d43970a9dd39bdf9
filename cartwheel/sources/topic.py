"""Topic records and landed feed lines, batch or streaming.

A topic record has the columns Spark's Kafka source produces: ``key``,
``value`` (both binary), ``topic``, ``partition``, ``offset``, ``timestamp``
and ``timestampType``.  The same functions read a live topic
(``fmt="kafka"`` with broker options) or records landed as Parquet files, so
every job downstream is written once for both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RELAYED_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Landed text files up to this size are read whole, by one task each.
WHOLE_FILE_BYTES = 32 << 20


def _stream_path(path: str) -> str:
    """Spark's file stream source wants a folder or a glob; a single landed
    file is turned into a glob that matches only itself."""
    if os.path.isfile(path) and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def spread_for_parsing(records: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread records evenly over the cluster before CPU-heavy parsing.

    Partitions don't tell how they are spread: a large Parquet file is cut into
    many, of which only those where a row group starts hold records, and a hot
    topic partition holds most records.  Landings of as many files as the
    cluster runs tasks are returned unchanged, so they pay no extra shuffle."""
    target = min_partitions or records.sparkSession.sparkContext.defaultParallelism
    if len(records.inputFiles()) >= target:
        return records
    return records.repartition(max(target, records.rdd.getNumPartitions()))


def read_topic(spark: SparkSession, source: str, streaming: bool = False,
               fmt: str = "parquet", options: dict | None = None,
               max_files_per_trigger: int | None = None,
               schema: T.StructType | None = None,
               max_records_per_trigger: int | None = None) -> DataFrame:
    """Read topic records from the earliest available offset.

    On a stream, ``max_records_per_trigger`` (Kafka) or
    ``max_files_per_trigger`` (landed files) bounds each micro-batch, so a
    first start over a large backlog works through it in bounded flushes
    instead of one batch holding the whole topic.

    ``fmt="kafka"``: ``source`` is the topic name, ``options`` carries
    ``kafka.bootstrap.servers``; ``startingOffsets`` defaults to earliest.
    Otherwise ``source`` is a folder (or file) of landed records, read with
    ``schema`` (the topic schema unless landed records carry extra labels).
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        # Split large offset ranges over several tasks: a hot key (or a
        # producer with a constant key) can put most records in one topic
        # partition, which would otherwise be read by a single task.
        opts.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        if streaming and max_records_per_trigger:
            opts.setdefault("maxOffsetsPerTrigger", str(max_records_per_trigger))
        reader = (spark.readStream if streaming else spark.read).format("kafka").options(**opts)
        return reader.load() if streaming else spread_for_parsing(reader.load())
    if streaming:
        reader = spark.readStream.schema(schema or TOPIC_SCHEMA).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.format(fmt).load(_stream_path(source))
    return spread_for_parsing(spark.read.format(fmt).options(**opts).load(source))


def read_feed_lines(spark: SparkSession, source: str, streaming: bool = False,
                    fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed event-feed lines (``feed_file``, ``line_no``, ``value``).

    Streaming reads pick up new landed files as they arrive; the checkpoint of
    the consuming query remembers which files were read.
    """
    if streaming:
        reader = spark.readStream.schema(FEED_SCHEMA).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(_stream_path(source))
    return spark.read.format(fmt).load(source)


def read_event_lines(spark: SparkSession, path: str, streaming: bool = False,
                     max_files_per_trigger: int | None = None,
                     whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Lines of landed text files: their file (``feed_file``) and their bytes
    without the line ending (``value``), empty lines included.

    Files of up to ``whole_file_bytes`` are read whole, so that their bytes
    pass unchanged.  Larger ones are split over tasks by Spark's text reader,
    which drops a byte-order mark at the start of a file; all other bytes pass
    unchanged too.  Streaming reads pick up new files.
    """
    def reader(fmt: str):
        source = (spark.readStream if streaming else spark.read).format(fmt)
        if streaming and max_files_per_trigger:
            source = source.option("maxFilesPerTrigger", max_files_per_trigger)
        return source

    files = reader("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary").load(path)
    # In Latin-1 every byte is one character, so any bytes survive the split.
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), "(\r\n|\r|\n)\\z", "")
    small = (files.where(F.col("length") <= whole_file_bytes)
             .select(F.col("path").alias("feed_file"), F.explode(F.split(text, "\r\n|\r|\n")).alias("value"))
             .select("feed_file", F.encode("value", "ISO-8859-1").alias("value")))
    # This path is percent-encoded, and a plus sign in it is one.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    large = (reader("text").schema("value string").load(path).where(F.col("_metadata.file_size") > whole_file_bytes)
             .select(name.alias("feed_file"), F.col("value").cast("binary").alias("value")))
    return small.unionByName(large)
