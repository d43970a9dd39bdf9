"""cartwheel: clickstream analytics on Spark.

Shoppers view, cart and buy products in sessions.  Raw events arrive as JSON
records on a message topic (or as landed feed files); they are validated,
shaped into tagged time-series points and stored.  A daily batch job joins the
stored events to the current rows of versioned warehouse dimensions and writes
a flat table.  On the same events the library offers activity, funnel,
segment, retention and churn reports.

Layout:

* ``sources``   - readers and writers (tables, topic records, feed lines, sinks)
* ``functions`` - Column-level rules (discount, engagement, payment label,
  event-time parsing, JSON checks, line format)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``streaming`` - Structured Streaming jobs (ingest, relay, live views)
* ``plans``     - runnable jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
