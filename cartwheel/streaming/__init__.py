"""Structured Streaming jobs: topic ingest into stored points, feed relay to
the topic, live enrichment and live activity windows."""
