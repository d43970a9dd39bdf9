"""Session operators give the same rows whatever the time-chunk size that
splits long sessions across tasks."""

import pytest

from cartwheel.operators import sessions
from cartwheel.plans import reports
from cartwheel.sources import tables
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_tables_dir):
    return duck(small_tables_dir)


@pytest.mark.parametrize("chunk_seconds", [1, 600, 10**10])
def test_journey_state_any_chunk(spark, small_tables_dir, con, chunk_seconds):
    events = tables.customer_events(spark, small_tables_dir)
    assert_same(sessions.journey_state(events, chunk_seconds), con, reports.JOURNEY_STATE_SQL)


@pytest.mark.parametrize("chunk_seconds", [1, 600, 10**10])
def test_event_gaps_any_chunk(spark, small_tables_dir, con, chunk_seconds):
    events = tables.customer_events(spark, small_tables_dir)
    assert_same(sessions.event_gaps(events, chunk_seconds), con, reports.EVENT_GAPS_SQL)


def test_audit_small_chunks(spark, small_tables_dir, con):
    events = tables.customer_events(spark, small_tables_dir)
    assert_same(sessions.audit_sessions(events), con, reports.AUDIT_SESSIONS_SQL)
