"""Delivery of points to a store that fails now and then."""

import json
import os
import uuid
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import points
from cartwheel.plans import wire
from cartwheel.sources import store


class FailingWriter(store.FolderWriter):
    """Fails on every third write of a task: before it stores the points, or after."""

    calls = 0

    def write(self, batch):
        FailingWriter.calls += 1
        if FailingWriter.calls % 3 == 1:
            raise ConnectionError("refused")
        super().write(batch)
        if FailingWriter.calls % 3 == 2:
            raise TimeoutError("stored, but the answer was lost")


def rows(df):
    return sorted((str(tuple(r)) for r in df.collect()))


def expected(spark, tables_dir):
    """Writes the points one by one, in order of arrival, to a dictionary."""
    records = wire.topic_records(spark, tables_dir).select(*points.RECORD_ID, "timestamp")
    sent = wire.points_to_events(spark, tables_dir).join(records, points.RECORD_ID).collect()
    held = {}
    for r in sorted(sent, key=lambda r: (r.timestamp, r.partition, r.offset)):
        values = {c: r[c] for c in points.VALUE_COLUMNS if r[c] is not None}
        if values:
            held.setdefault((*(r[c] for c in points.IDENTITY), r.event_timestamp), {}).update(values)
    return sorted(str((*key, *(values.get(c) for c in points.VALUE_COLUMNS))) for key, values in held.items())


def test_store_ends_up_with_the_latest_values(spark, tables_dir):
    assert rows(wire.deliver_points(spark, tables_dir)) == expected(spark, tables_dir)


def test_no_point_is_lost_when_writes_fail(spark, small_tables_dir, scratch):
    sent = wire.send_points(spark, small_tables_dir, lambda: FailingWriter(scratch))
    held = rows(store.held_points(spark, scratch))
    assert held == expected(spark, small_tables_dir) and len(held) == sent
    # Sending everything again changes nothing.
    wire.send_points(spark, small_tables_dir, lambda: store.FolderWriter(scratch, delivery=1))
    assert rows(store.held_points(spark, scratch)) == held


def made_points(spark, values):
    noon = datetime(2024, 10, 1, 12, tzinfo=timezone.utc)
    made = [("m", {"user_id": user}, (session, None, quantity, price), noon, n) for n, (user, session, quantity, price) in enumerate(values)]
    return spark.createDataFrame(made, f"measurement string, tags map<string, string>, fields {points.FIELDS_TYPE.simpleString()}, time timestamp, n int")


def test_latest_value_of_each_field(spark):
    made = made_points(spark, [("a", "s1", 1, Decimal("2.50")), ("a", "s2", None, None), ("b", None, None, None), ("a", None, 3, None)])
    latest = points.latest_points(made, ["n"]).collect()
    assert [(r.tags, tuple(r.fields)) for r in latest] == [({"user_id": "a"}, ("s2", None, 3, Decimal("2.50")))]


def test_batches_connections_and_absent_fields(spark, scratch):
    class Recorder:
        def __init__(self):
            self.batches = []

        def write(self, batch):
            self.batches.append([(p["tags"]["user_id"], sorted(p["fields"])) for p in batch])

        def close(self):
            with open(os.path.join(scratch, uuid.uuid4().hex), "w") as file:
                json.dump(self.batches, file)

    made = made_points(spark, [(str(i), "s", None, None) for i in range(25)]).coalesce(1)
    assert store.deliver(made, Recorder, batch_points=10) == 25
    closed = [json.load(open(os.path.join(scratch, name))) for name in os.listdir(scratch)]
    assert [[len(b) for b in batches] for batches in closed] == [[10, 10, 5]]
    assert {tuple(fields) for b in closed[0] for _, fields in b} == {("session_id",)}


def test_a_store_that_stays_down_fails_the_job(spark):
    class Down:
        def write(self, batch):
            raise ConnectionError("no answer from the store")

        def close(self):
            pass

    with pytest.raises(Exception, match="no answer from the store"):
        store.deliver(made_points(spark, [("a", "s", 1, None)]), Down, attempts=2, pause=0)
    assert store.deliver(made_points(spark, []).where(F.lit(False)), Down) == 0
