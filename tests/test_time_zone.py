"""Results do not depend on the session time zone: days, hours, weeks and
wire times are all UTC."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import points
from cartwheel.plans import daily, reports, wire
from tests.oracle import assert_same, duck

TIME_JOBS = [
    (reports.live_activity, reports.LIVE_ACTIVITY_SQL),
    (reports.category_daily_revenue, reports.CATEGORY_DAILY_REVENUE_SQL),
    (reports.retention_weekly_visits, reports.RETENTION_WEEKLY_VISITS_SQL),
    (reports.segment_users, reports.SEGMENT_USERS_SQL),
    (daily.backfill_flat_events, daily.BACKFILL_FLAT_EVENTS_SQL),
]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", TIME_JOBS, ids=[j.__name__ for j, _ in TIME_JOBS])
def test_jobs_ignore_session_zone(new_york, small_tables_dir, job, sql):
    assert_same(job(new_york, small_tables_dir), duck(small_tables_dir), sql)


def test_wire_times_ignore_session_zone(new_york, small_tables_dir):
    events = new_york.read.parquet(f"{small_tables_dir}/customer_events.parquet")
    recs = points.encode_records(events).withColumnRenamed("event_id", "offset")
    recs = recs.withColumn("partition", F.lit(0))
    back = points.decode_events(recs).select("offset", "event_timestamp")
    want = events.select(events.event_id.alias("offset"), "event_timestamp")
    assert back.exceptAll(want).count() == 0
    first = wire.decode_events(new_york, small_tables_dir).select("event_timestamp").limit(1)
    assert first.count() == 1
