"""Approximate and learned reports: accuracy bounds rather than exact SQL."""

from pyspark.sql import functions as F

from cartwheel.operators import activity, customers
from cartwheel.plans import reports
from cartwheel.sources import tables


def test_approx_users_within_bounds(spark, tables_dir):
    approx = reports.active_users_approx(spark, tables_dir)
    exact = (tables.customer_events(spark, tables_dir)
             .groupBy(F.window("event_timestamp", "1 hour").start.alias("window_start"))
             .agg(F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("rows")))
    joined = approx.join(exact, "window_start", "full")
    assert joined.where(F.col("approx_users").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.where(F.col("events") != F.col("rows")).count() == 0
    err = joined.select((F.abs(F.col("approx_users") - F.col("exact")) /
                         F.greatest(F.col("exact"), F.lit(1))).alias("e"))
    worst, mean = err.agg(F.max("e"), F.avg("e")).collect()[0]
    assert worst <= 0.20 and mean <= 0.08


def test_segments_are_exclusive(spark, tables_dir):
    seg = reports.segment_users(spark, tables_dir)
    assert seg.where(~F.col("segment").isin("buyer", "cart_abandoner", "browser", "other")).count() == 0
    assert seg.where((F.col("segment") == "buyer") != (F.col("purchases") > 0)).count() == 0


def test_churn_model_separates_on_held_out_week(spark):
    # Made-up users: frequent buyers keep buying, idle users stop.
    rows = []
    for u in range(400):
        active = u % 2 == 0
        for d in range(1, 24 if active else 5):
            rows.append((f"u{u:09d}", "purchase" if d % 3 == 0 else "view", f"2024-10-{d:02d} 10:00:00"))
        if active:
            rows.append((f"u{u:09d}", "purchase", "2024-10-20 11:00:00"))
            rows.append((f"u{u:09d}", "purchase", "2024-10-27 11:00:00"))
    df = (spark.createDataFrame(rows, "user_id string, event_type string, ts string")
          .select("user_id", "event_type",
                  F.to_timestamp(F.concat("ts", F.lit("+00:00"))).alias("event_timestamp"),
                  F.lit(10).cast("decimal(12,2)").alias("total_price")))
    from datetime import datetime, timedelta, timezone
    scored = customers.churn_scores(df, datetime(2024, 10, 17, tzinfo=timezone.utc),
                                    datetime(2024, 10, 24, tzinfo=timezone.utc), timedelta(days=7))
    report = {r.metric: r.value for r in customers.evaluate_churn(scored).collect()}
    assert report["auc_roc"] > 0.9
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_churn_scores_one_row_per_user(spark, tables_dir):
    scores = reports.churn_scores(spark, tables_dir)
    feats = reports.churn_features(spark, tables_dir)
    assert scores.count() == feats.count() == scores.select("user_id").distinct().count()


def test_live_activity_law(spark, tables_dir):
    events = tables.customer_events(spark, tables_dir)
    hourly = activity.live_activity(events, "1 hour")
    assert hourly.agg(F.sum("events")).collect()[0][0] == events.count()
    sliding = activity.live_activity(events, "1 hour", "15 minutes")
    assert sliding.agg(F.sum("events")).collect()[0][0] == 4 * events.count()


def test_churn_auc_on_later_week(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    report = {r.metric: r.value for r in reports.churn_model_evaluation(spark, folder).collect()}
    assert report["scored_users"] >= 5000
    assert report["auc_roc"] >= 0.58
    assert 0.0 <= report["brier_score"] <= 0.25


def test_funnel_steps_never_rise(spark, tables_dir):
    from cartwheel.operators import funnels
    events = tables.customer_events(spark, tables_dir)
    rows = funnels.funnel(events, ["view", "add_to_cart", "add_to_cart", "purchase"]).orderBy("step").collect()
    assert [r.step for r in rows] == [1, 2, 3, 4]
    counts = [r.sessions for r in rows]
    assert counts == sorted(counts, reverse=True)
    default = {r.step: r.sessions for r in funnels.funnel(events).collect()}
    assert rows[0].sessions == default[1] and rows[1].sessions == default[2]
