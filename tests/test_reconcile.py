"""Topic events that the store lacks."""

import os

import pytest

from cartwheel.operators.quality import EVENT_IDENTITY, missing_events
from cartwheel.plans import wire


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_missing_events(spark, tables_dir, name):
    folder = f"{os.path.dirname(tables_dir)}/{name}"
    stored = spark.read.parquet(f"{folder}/customer_events.parquet").select(*EVENT_IDENTITY)
    held = {tuple(r) for r in stored.collect()}
    sent = {(r.partition, r.offset): r.timestamp for r in spark.read.parquet(f"{folder}/topic_records.parquet").select("partition", "offset", "timestamp").collect()}
    groups = {}
    for r in wire.decode_events(spark, folder).collect():
        event = tuple(r[name] for name in EVENT_IDENTITY)
        if event not in held:
            groups.setdefault(event, []).append((sent[r.partition, r.offset], r.partition, r.offset, r))
    want = {}
    for rows in groups.values():
        at, partition, offset, first = min(rows, key=lambda x: x[:3])
        want[partition, offset] = {**first.asDict(), "arrived_at": at, "copies": len(rows)}
    result = wire.reconcile_event_store(spark, folder)
    assert want and {(r.partition, r.offset): r.asDict() for r in result.collect()} == want
    # Once they are stored, nothing is missing.
    arrived = result.drop("copies")
    assert missing_events(arrived, stored.unionByName(result.select(*EVENT_IDENTITY))).count() == 0
