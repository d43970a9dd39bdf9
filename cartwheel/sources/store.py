"""Delivery of points to a time-series store outside Spark.

The store is reached through a writer that the caller supplies.  A store keeps
one point per measurement, tags and time, and a write replaces the fields it
carries, so sending a point again does no harm.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import points

BATCH_POINTS = 5_000
ATTEMPTS = 5
FIRST_PAUSE_SECONDS = 0.5


class PointWriter(Protocol):
    """An open connection to a store, used by one task."""

    def write(self, batch: list[dict]) -> None:
        """Store the points (``measurement``, ``tags``, ``fields`` and
        ``time``; absent tags and fields are left out).  Return once they are
        stored, raise if they may not be."""

    def close(self) -> None:
        """Close the connection."""


def _sendable(row: dict) -> dict:
    fields = {name: value for name, value in row["fields"].items() if value is not None}
    return {**row, "tags": dict(row["tags"]), "fields": fields}


def _write_surely(connect: Callable[[], PointWriter], writer: PointWriter | None, batch: list[dict],
                  attempts: int, pause: float) -> PointWriter:
    """Write the batch, over a new connection after each failure; return the
    connection that is open then.  The last failure is raised, so that Spark
    runs the task again, or the job fails."""
    for attempt in range(1, attempts + 1):
        try:
            writer = writer or connect()
            writer.write(batch)
            return writer
        except Exception:
            if writer is not None:
                _close_broken(writer)
            writer = None
            if attempt == attempts:
                raise
            time.sleep(pause * 2 ** (attempt - 1))
    raise ValueError("attempts must be at least 1")


def _close_broken(writer: PointWriter) -> None:
    """Close a connection whose write has failed; that failure is the one to report."""
    try:
        writer.close()
    except Exception:
        pass


def deliver(pts: DataFrame, connect: Callable[[], PointWriter], batch_points: int = BATCH_POINTS,
            attempts: int = ATTEMPTS, pause: float = FIRST_PAUSE_SECONDS) -> int:
    """Send every point to the store and return how many were sent.

    Each task opens one connection with ``connect``, hands it batches of at
    most ``batch_points`` and waits for each write.  A failed write is
    repeated over a new connection, at longer and longer intervals; after
    ``attempts`` failures the task fails, and Spark runs it again from its first
    point.  ``pts`` must hold one point per identity (see
    ``points.latest_points``): then neither the order of tasks nor a repeated
    write can leave an old value in the store.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, sent = None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, batch_points):
                rows = [_sendable(row) for row in batch.slice(start, batch_points).to_pylist()]
                writer = _write_surely(connect, writer, rows, attempts, pause)
                sent += len(rows)
        if writer is not None:
            writer.close()
        yield pa.RecordBatch.from_arrays([pa.array([sent], pa.int64())], names=["sent"])

    counted = pts.select(*points.POINT_COLUMNS).mapInArrow(send, "sent bigint")
    return counted.agg(F.sum("sent")).first()[0] or 0


_STORED = pa.schema([
    ("measurement", pa.string()), ("tags", pa.map_(pa.string(), pa.string())),
    ("fields", pa.struct([("session_id", pa.string()), ("product_id", pa.string()),
                          ("quantity", pa.int32()), ("total_price", pa.decimal128(12, 2))])),
    ("time", pa.timestamp("us", "UTC")), ("delivery", pa.int64())])


class FolderWriter:
    """A store made of files in a shared folder: each write adds one file.

    ``delivery`` numbers the deliveries; of two values for one point, that of
    the later delivery counts.
    """

    def __init__(self, folder: str, delivery: int = 0):
        self._files, self._folder = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))
        self._delivery = delivery
        self._files.create_dir(self._folder)

    def write(self, batch: list[dict]) -> None:
        rows = [{**point, "tags": list(point["tags"].items()), "delivery": self._delivery} for point in batch]
        name = uuid.uuid4().hex
        # Readers skip names with a leading dot, so they never see half a file.
        pq.write_table(pa.Table.from_pylist(rows, _STORED), f"{self._folder}/.{name}", filesystem=self._files)
        self._files.move(f"{self._folder}/.{name}", f"{self._folder}/{name}.parquet")

    def close(self) -> None:
        pass


def held_points(spark: SparkSession, folder: str) -> DataFrame:
    """What the store in a folder holds: one row per tags and time, each field
    with its latest value."""
    schema = f"measurement string, tags map<string, string>, fields {points.FIELDS_TYPE.simpleString()}, time timestamp, delivery bigint"
    written = spark.read.schema(schema).parquet(folder)
    return points.upsert_points(points.points_to_events(written, ["delivery"]), order="delivery")
