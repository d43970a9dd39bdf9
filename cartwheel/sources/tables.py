"""Stored tables.

The event store and the warehouse dimensions are Parquet tables named after
their contents below one folder (``<tables_dir>/<name>.parquet``).  Columns are
selected by the callers so that Catalyst prunes the scan; filters on bare
columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_COLUMNS = [
    "event_id", "user_id", "session_id", "product_id", "category", "event_type",
    "event_timestamp", "campaign_code", "payment_method_id", "quantity", "total_price",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def customer_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "customer_events")


def dim(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A warehouse dimension (``user``, ``product``, ``session``, ``category``
    or ``region``), read like any warehouse table: column names lower-cased."""
    return lowercase_columns(load_table(spark, tables_dir, f"dim_{name}"))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name in one projection, keeping the order.

    Two names that collide after lower-casing would make the result ambiguous,
    so the read fails instead of returning rows.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(
                f"columns {seen[low]!r} and {original!r} collide after lower-casing"
            )
        seen[low] = original
    return df.toDF(*lowered)


def read_warehouse_table(spark: SparkSession, table: str, fmt: str = "parquet",
                         options: dict | None = None) -> DataFrame:
    """Load a whole warehouse table and lower-case its column names.

    ``fmt`` and ``options`` are handed to ``spark.read``: ``jdbc`` with a
    ``dbtable`` option for a remote warehouse, ``parquet`` with a path for
    landed tables, or ``table`` for a catalog table.
    """
    if fmt == "table":
        df = spark.table(table)
    else:
        reader = spark.read.format(fmt).options(**(options or {}))
        df = reader.option("dbtable", table).load() if fmt == "jdbc" else reader.load(table)
    return lowercase_columns(df)


def read_warehouse_query(spark: SparkSession, query: str, fmt: str = "sql",
                         options: dict | None = None) -> DataFrame:
    """Run a query in the warehouse and load its result with lower-cased names.

    ``fmt="sql"`` runs it through Spark's own catalog; ``fmt="jdbc"`` sends it
    to the database named in ``options``.
    """
    if fmt == "sql":
        df = spark.sql(query)
    else:
        df = spark.read.format(fmt).options(**(options or {})).option("query", query).load()
    return lowercase_columns(df)
