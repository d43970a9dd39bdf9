"""Run one job from the command line.

    python -m cartwheel <job> <tables_dir> [--out PATH] [--partitions N] [--show N]

The job's result is written as Parquet to ``--out`` (replacing it), or its
first rows are printed.  ``spark.checkpoint.dir`` must name a folder shared by
the cluster (pass it with ``spark-submit --conf`` or in spark-defaults).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cartwheel import config
from cartwheel.plans import daily, reports, streams, wire

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (daily, ["flat_customer_events", "flat_customer_events_with_region",
                 "backfill_flat_events", "flat_customer_events_as_of", "recent_events", "recent_session_totals",
                 "current_users", "current_products", "current_sessions", "product_hierarchy",
                 "warehouse_products", "warehouse_query"]),
        (reports, ["live_activity", "live_activity_sliding", "active_users_approx",
                   "campaign_revenue", "payment_method_mix", "category_daily_revenue",
                   "region_revenue", "category_tree_revenue", "profile_events", "session_conversion_by_hour",
                   "session_facts", "journey_state",
                   "purchase_path", "purchase_path_counts", "event_gaps", "audit_sessions",
                   "funnel", "funnel_by_campaign", "funnel_by_device", "segment_users",
                   "retention_cohorts", "retention_weekly_visits", "returning_users", "churn_features",
                   "churn_scores", "churn_model_evaluation", "duplicate_events",
                   "malformed_ids", "unmatched_dimension_keys", "purchase_price_check",
                   "stamp_event_categories", "daily_kpis", "abandoned_carts", "attribute_purchases",
                   "bought_together", "watch_data_drift", "merge_customer_accounts", "purchase_journeys",
                   "predict_next_purchase"]),
        (wire, ["validate_topic_records", "rejection_summary", "decode_events", "to_points",
                "points_to_events", "export_line_protocol", "arrival_lag_hourly",
                "late_arrivals_by_run", "upsert_points", "deliver_points", "publish_events",
                "reconcile_event_store"]),
        (streams, ["ingest_events", "drain_ingest", "ingest_batch_log", "backfill_points",
                   "relay_events", "feed_to_points", "topic_to_flat_events", "repair_flat_dates",
                   "enrich_stream", "live_activity_stream"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--partitions", type=int, default=None,
                        help="shuffle partitions (default: leave the session's setting)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cartwheel-{args.job}").getOrCreate()
    if args.partitions:
        config.apply_scale_settings(spark, args.partitions)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
