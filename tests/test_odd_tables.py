"""Jobs without a SQL statement run on the odd tables (nulls, repeated rows
and keys) and keep their laws there."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import daily, reports, streams, wire


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


JOBS = [wire.validate_topic_records, wire.rejection_summary, wire.decode_events, wire.to_points,
        wire.points_to_events, wire.export_line_protocol, wire.arrival_lag_hourly,
        wire.late_arrivals_by_run, wire.publish_events, reports.active_users_approx,
        reports.churn_scores, reports.churn_model_evaluation, streams.drain_ingest,
        streams.ingest_batch_log, streams.backfill_points, streams.relay_events,
        streams.feed_to_points, streams.topic_to_flat_events, streams.enrich_stream,
        streams.live_activity_stream, daily.flat_customer_events_as_of]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_odd_tables(spark, odd_dir, job):
    assert job(spark, odd_dir).count() >= 0


def test_ingest_laws_on_odd_tables(spark, odd_dir):
    points = streams.drain_ingest(spark, odd_dir).count()
    verdicts = wire.validate_topic_records(spark, odd_dir)
    assert points == verdicts.where("reason IS NULL").count()
    log = streams.ingest_batch_log(spark, odd_dir)
    assert log.agg(F.sum("points")).collect()[0][0] == points
    assert verdicts.count() == spark.read.parquet(f"{odd_dir}/topic_records.parquet").count()
