"""Compaction of ingested points: the many small files of each flush are
rewritten into a few large ones, once an event date has settled.

Large files go to a new folder.  They count from the moment that one small file
in ``compactions/`` names them, together with the last flush whose points they
hold.  Readers take a date's newest large files and the flushes after that one.
So a run that breaks off at any moment changes nothing, flushes may go on
meanwhile, and points that arrive later for a compacted date are read from
their flush until the next run.

Replaced flush files stay where they are: :func:`replaced_flushes` lists them
for the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwheel.config import utc
from cartwheel.streaming import ingest

LATE_ARRIVALS = timedelta(days=2)

_COMPACTIONS = "event_date date, folder string, last_batch bigint, number bigint"


def _point_schema(spark: SparkSession, paths: ingest.IngestPaths) -> str:
    columns = ingest.stored_points(spark, paths, dated=True).schema
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in columns)


def _newest(spark: SparkSession, paths: ingest.IngestPaths) -> dict[date, Row]:
    """The newest compaction of each event date that has one."""
    try:
        every = spark.read.schema(_COMPACTIONS).parquet(f"{paths.root}/compactions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = every.groupBy("event_date").agg(F.max_by(F.struct("folder", "last_batch", "number"), "number").alias("newest"))
    return {row.event_date: row.newest for row in newest.collect()}


def current_points(spark: SparkSession, paths: ingest.IngestPaths) -> DataFrame:
    """Every stored point with its ``event_date`` and whether it is read from
    large files (``compacted``)."""
    newest = _newest(spark, paths)
    # Both filters look at folder names only, so replaced files are never opened.
    flushed = _flushes(spark, paths).where(_after(newest)).select("event_date", F.lit(False).alias("compacted"), *ingest.POINT_OUTPUT)
    for folder in sorted({row.folder for row in newest.values()}):
        dates = [day for day, row in newest.items() if row.folder == folder]
        large = spark.read.schema(_point_schema(spark, paths)).parquet(f"{paths.root}/{folder}").where(F.col("event_date").isin(dates))
        flushed = flushed.unionByName(large.withColumn("compacted", F.lit(True)))
    return flushed


def _flushes(spark: SparkSession, paths: ingest.IngestPaths) -> DataFrame:
    return spark.read.schema(_point_schema(spark, paths) + ", batch_id bigint").parquet(paths.points)


def _after(newest: dict) -> F.Column:
    """Whether a flush came after the newest compaction of its event date."""
    if not newest:
        return F.lit(True)
    last = F.create_map(*(F.lit(x) for day, row in newest.items() for x in (day, row.last_batch)))
    return F.col("batch_id") > F.coalesce(F.try_element_at(last, F.col("event_date")), F.lit(-1))


def replaced_flushes(spark: SparkSession, paths: ingest.IngestPaths) -> DataFrame:
    """Event dates and flushes (``batch_id``) whose files :func:`current_points`
    no longer reads."""
    newest = _newest(spark, paths)
    return _flushes(spark, paths).where(~_after(newest)).select("event_date", "batch_id").distinct()


def compact(spark: SparkSession, paths: ingest.IngestPaths, as_of: datetime,
            late_arrivals: timedelta = LATE_ARRIVALS) -> list[date]:
    """Rewrite the settled event dates that have points in flush files; return
    these dates.

    A date has settled once ``late_arrivals`` have passed since its end.  The
    size of files follows ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    One compaction may run at a time.
    """
    last_settled = (utc(as_of) - late_arrivals - timedelta(days=1)).date()
    # A flush is logged after its points are written, so all up to the last one are whole.
    last = ingest.flush_log(spark, paths).agg(F.max("batch_no")).first()[0]
    if last is None:
        return []
    newest = _newest(spark, paths)
    new = _flushes(spark, paths).where((F.col("event_date") <= F.lit(last_settled)) & (F.col("batch_id") < last) & _after(newest))
    dates = sorted(row.event_date for row in new.select("event_date").distinct().collect())
    if not dates:
        return []
    points = new.select("event_date", *ingest.POINT_OUTPUT)
    for folder in sorted({newest[day].folder for day in dates if day in newest}):
        held = [day for day in dates if day in newest and newest[day].folder == folder]
        points = points.unionByName(spark.read.schema(points.schema).parquet(f"{paths.root}/{folder}").where(F.col("event_date").isin(held)))
    number = max((row.number for row in newest.values()), default=0) + 1
    folder = f"compacted/{number}-{uuid.uuid4().hex[:8]}"
    points.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(f"{paths.root}/{folder}")
    _announce(spark, paths, [(day, folder, last - 1, number) for day in dates])
    return dates


def _announce(spark: SparkSession, paths: ingest.IngestPaths, rows: list[tuple]) -> None:
    """Make the new large files count: all at once, as they are named in one file."""
    spark.createDataFrame(rows, _COMPACTIONS).coalesce(1).write.mode("append").parquet(f"{paths.root}/compactions")
