"""Returning users from daily summaries, compared with exact sets of users."""

import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import returning
from cartwheel.plans import reports


def check(spark, rows, events):
    """All pairs of dates are there, and no estimate is off by more than 5%."""
    users = defaultdict(set)
    for r in events.where("user_id is not null").select(F.to_date("event_timestamp").alias("day"), "user_id").distinct().collect():
        users[r.day].add(r.user_id)
    found = {(r.first_date, r.later_date): r for r in rows.collect()}
    assert set(found) == set(combinations(sorted(users), 2))
    for (a, b), r in found.items():
        assert abs(r.first_users - len(users[a])) <= 0.05 * len(users[a])
        assert abs(r.later_users - len(users[b])) <= 0.05 * len(users[b])
        assert abs(r.returning_users - len(users[a] & users[b])) <= 0.05 * len(users[a] | users[b])


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_error_on_stored_events(spark, tables_dir, name):
    folder = os.path.join(os.path.dirname(tables_dir), name)
    check(spark, reports.returning_users(spark, folder), spark.read.parquet(f"{folder}/customer_events.parquet"))


def test_late_events_join_their_date(spark, tables_dir, scratch):
    events = spark.read.parquet(f"{tables_dir}/customer_events.parquet")
    for part in ("event_id % 3 = 0", "event_id % 3 > 0", "event_id % 3 = 0"):
        returning.add_events(events.where(part), f"{scratch}/users")
    check(spark, returning.returning_users(returning.stored_summaries(spark, f"{scratch}/users")), events)


def test_many_users_empty_ids_and_no_events(spark, scratch):
    schema = "user_id string, event_timestamp timestamp"
    made = spark.range(200_000).selectExpr("cast(id % 150000 as string) as user_id", "timestamp'2024-10-01 12:00:00' + make_interval(0, 0, 0, cast(id div 100000 as int)) as event_timestamp")
    odd = spark.createDataFrame([("", None), (None, None)], schema).withColumn("event_timestamp", F.lit("2024-10-05").cast("timestamp"))
    events = made.unionByName(odd)
    check(spark, returning.returning_users(returning.summarize_users(events)), events)
    assert returning.returning_users(returning.stored_summaries(spark, f"{scratch}/none")).count() == 0
