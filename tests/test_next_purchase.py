"""Chances of a next purchase: their laws, and their error on the week that follows."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cartwheel.config import CHURN_CUTOFF
from cartwheel.operators.next_purchase import predict_next_purchase

SCHEMA = "user_id string, event_type string, event_timestamp timestamp, total_price decimal(12,2)"


def laws(rows, users):
    by_user = {}
    for r in sorted(rows):
        by_user.setdefault(r.user_id, []).append((r.day, r.buy_probability))
    assert set(by_user) == users
    for days in by_user.values():
        assert [day for day, _ in days] == list(range(1, 8))
        chances = [0.0, *(p for _, p in days), 1.0]
        assert chances == sorted(chances)


def test_better_than_the_base_rate_a_week_later(spark, tables_dir):
    events = spark.read.parquet(f"{os.path.dirname(tables_dir)}/sf0.1/customer_events.parquet")
    buys = events.where("event_type = 'purchase' and user_id is not null")
    found = predict_next_purchase(events, CHURN_CUTOFF).collect()
    laws(found, {r.user_id for r in buys.where(F.col("event_timestamp") < F.lit(CHURN_CUTOFF)).select("user_id").distinct().collect()})
    week = F.col("event_timestamp").between(F.lit(CHURN_CUTOFF), F.lit(datetime(2024, 10, 30, 23, 59, 59, tzinfo=timezone.utc)))
    back = {r.user_id for r in buys.where(week).select("user_id").distinct().collect()}
    scored = [(r.buy_probability, r.user_id in back) for r in found if r.day == 7]
    share = sum(came for _, came in scored) / len(scored)
    assert sum((p - came) ** 2 for p, came in scored) / len(scored) <= 0.97 * share * (1 - share)


def test_later_events_change_nothing_and_few_customers(spark, tables_dir):
    events = spark.read.parquet(f"{os.path.dirname(tables_dir)}/odd/customer_events.parquet")
    known = events.where(F.col("event_timestamp") < F.lit(CHURN_CUTOFF))
    one, other = ({(r.user_id, r.day): round(r.buy_probability, 6) for r in predict_next_purchase(x, CHURN_CUTOFF).collect()} for x in (events, known))
    assert one == other
    single = [("u", "purchase", datetime(2024, 10, 23, 5), None), (None, "purchase", datetime(2024, 10, 2), None), ("v", None, datetime(2024, 10, 2), None)]
    laws(predict_next_purchase(spark.createDataFrame(single, SCHEMA), CHURN_CUTOFF).collect(), {"u"})
    assert predict_next_purchase(spark.createDataFrame([], SCHEMA), CHURN_CUTOFF).count() == 0
