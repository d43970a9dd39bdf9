"""Writers.

Every file sink is idempotent per unit of work: a run date, an event date or
a micro-batch owns its folder and a rerun replaces only that folder (dynamic
partition overwrite), so a retried job never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      fmt: str = "parquet", gather: bool = False) -> None:
    """Write ``df`` below ``path``, one folder per value of ``partition_by``,
    replacing only the folders present in ``df``.

    ``gather`` first brings the rows of a folder together, so the number of
    files follows the folders and their sizes instead of the number of tasks;
    Spark splits the rows of a large folder over several tasks.
    """
    if gather:
        df = df.hint("rebalance", *(F.col(name) for name in partition_by))
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .format(fmt)
       .save(path))


def write_flat_parquet(df: DataFrame, path: str) -> None:
    """Write the flat table, one folder per ``run_date``; rerunning a date
    replaces that date's folder and leaves the others alone."""
    write_partitioned(df, path, ["run_date"])


def write_run_folder(df: DataFrame, path: str, run_date) -> str:
    """Write one run's rows to ``<path>/run_date=<date>``, replacing that
    folder whole (also when the run has no rows); other dates stay."""
    folder = f"{path}/run_date={run_date.isoformat()}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def append_table(df: DataFrame, table: str, fmt: str = "parquet",
                 options: dict | None = None, path: str | None = None) -> None:
    """Append rows to a warehouse table.

    ``fmt="jdbc"`` appends through JDBC (``options`` name the database and
    the table is ``dbtable``); any other format appends to a catalog table,
    created on first use.  With a ``path``, the table is registered over what
    that folder already holds, so a new session whose catalog doesn't know the
    table appends to the rows of earlier ones.
    """
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        writer.option("dbtable", table).save()
        return
    catalog = df.sparkSession.catalog
    if path and not catalog.tableExists(table):
        catalog.createTable(table, path=path, source=fmt, schema=df.schema)
    writer.saveAsTable(table)


def replace_run_dates(df: DataFrame, table: str, path: str, fmt: str = "parquet") -> None:
    """Replace the run dates of ``df`` in the warehouse table stored at
    ``path``, which keeps each ``run_date`` in a folder of its own; other dates
    stay.  A table that the catalog doesn't know is registered over its folder.
    """
    write_partitioned(df, path, ["run_date"], fmt)
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({df.schema.toDDL()}) USING {fmt} PARTITIONED BY (run_date) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def publish_records(df: DataFrame, sink: str, fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Publish keyed records (``key``, ``value`` binary columns plus any
    labels) to the event topic.

    ``fmt="kafka"``: ``sink`` is the topic name and ``options`` carry
    ``kafka.bootstrap.servers``.  Otherwise records are landed as files.
    """
    if fmt == "kafka":
        (df.select("key", "value").write.format("kafka").options(**(options or {}))
           .option("topic", sink).save())
        return
    df.write.mode("append").format(fmt).options(**(options or {})).save(sink)


def write_all(df: DataFrame, first_path: str, then) -> DataFrame:
    """Send one result to several sinks while computing it once.

    The result is written to Parquet at ``first_path``; each callable in
    ``then`` receives the written rows read back from there.  Unlike caching,
    the stored copy survives lost executors and is not recomputed.
    """
    df.write.mode("overwrite").parquet(first_path)
    written = df.sparkSession.read.parquet(first_path)
    for sink in then:
        sink(written)
    return written


def store_events(events: DataFrame, path: str) -> None:
    """Store events partitioned by UTC ``event_date``, rows of a date sorted
    by time so row-group statistics prune the time filter too; a rerun
    replaces only the dates it writes."""
    from cartwheel.functions.times import utc_date
    dated = events.withColumn("event_date", utc_date(F.col("event_timestamp")))
    gathered = dated.hint("rebalance", F.col("event_date"))
    write_partitioned(gathered.sortWithinPartitions("event_date", "event_timestamp"),
                      path, ["event_date"])
