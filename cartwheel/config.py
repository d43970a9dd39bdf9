"""Job settings shared by every plan: the reporting dates, the shared work
folder and helpers for time literals.

All time arithmetic is done on instants, never on the session time zone, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

UTC = timezone.utc

# Reporting dates of the daily jobs when a caller gives none.
DEFAULT_AS_OF = datetime(2024, 10, 31, tzinfo=UTC)
DEFAULT_LOOKBACK = timedelta(days=1)
SEGMENT_LOOKBACK = timedelta(days=7)
CHURN_CUTOFF = datetime(2024, 10, 24, tzinfo=UTC)
CHURN_TRAIN_CUTOFF = datetime(2024, 10, 17, tzinfo=UTC)
CHURN_HORIZON = timedelta(days=7)
BACKFILL_FIRST_RUN = date(2024, 10, 2)
BACKFILL_LAST_RUN = date(2024, 11, 2)


def utc(dt: datetime | date) -> datetime:
    """Return an aware UTC datetime (a date means its midnight)."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=UTC)
    return dt.astimezone(UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, taken from ``spark.checkpoint.dir``.

    Streaming checkpoints, sink folders and lineage cuts all live below it so
    that every executor (and a restarted driver) sees them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the whole cluster before running cartwheel jobs"
        )
    return path.rstrip("/")


def stored(df):
    """The rows of ``df``, kept in the shared work folder.

    Later steps read them there instead of computing them again, also after
    executors are lost.  Use it as ``df.transform(stored)``.
    """
    spark = df.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared work folder for one run of ``job``."""
    stamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/cartwheel/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """The stable output folder of ``job`` below the shared work folder;
    reruns write into it and replace only their own partitions.  With a
    ``source`` (the input tables' folder) each source gets its own folder, so
    runs over different inputs never replace each other's dates."""
    base = f"{shared_dir(spark)}/cartwheel/{job}"
    if source is None:
        return base
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/source={digest}"


def warehouse_table_dir(spark: SparkSession, table: str) -> str:
    """Storage folder of a warehouse table created by the jobs."""
    return f"{shared_dir(spark)}/cartwheel/warehouse/{table}"


def scale_settings(shuffle_partitions: int) -> dict[str, str]:
    """Session settings the jobs are planned for on a large cluster.

    Adaptive execution re-plans joins at runtime (broadcasting a side it
    measures as small, splitting skewed partitions such as a flash-sale
    product's) and coalesces small shuffle partitions; ``shuffle_partitions``
    should give partitions of a few hundred MB at the job's input size.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int) -> None:
    for key, value in scale_settings(shuffle_partitions).items():
        spark.conf.set(key, value)
