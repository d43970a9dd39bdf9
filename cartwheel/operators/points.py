"""Topic records -> validated events -> tagged time-series points.

A point has a measurement name, string tags, typed fields and the event's
own time.  Tags are ``user_id``, ``campaign_code``, ``action_type`` and
``category`` (plus ``payment_method_id`` on purchases); a null or empty tag is
left out.  Fields are ``session_id`` and ``product_id`` (plus ``quantity``
and ``total_price`` on purchases).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions import wire
from cartwheel.functions.times import seconds_between

MEASUREMENT = "ecommerce_transactions"
TAG_KEYS = ["user_id", "campaign_code", "action_type", "category"]
PURCHASE_TAG = "payment_method_id"

FIELDS_TYPE = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_price", T.DecimalType(12, 2)),
])
POINT_COLUMNS = ["measurement", "tags", "fields", "time"]
RECORD_ID = ["partition", "offset"]


def _with_once(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """``rows`` with a column that is computed exactly once for each row.

    It comes from a generator (``inline`` of a one-row array): Catalyst may
    otherwise copy the column into every expression and filter that uses it,
    and so parse the same record many times.
    """
    return rows.select("*", F.inline(F.array(F.struct(column.alias(name)))))


def parsed_records(records: DataFrame) -> DataFrame:
    """Records with their text (``_text``) and parsed JSON (``_doc``) added.

    Of a key that an object repeats, the last value counts; the session is set
    to parse such objects instead of rejecting them.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = _with_once(records, "_text", wire.record_text(F.col("value")))
    wrapped = _with_once(texts, "_wrapped", wire.parse_wrapped(F.col("_text")))
    return _with_once(wrapped, "_doc", wire.single_object(F.col("_text"), F.col("_wrapped"))).drop("_wrapped")


def judged_records(records: DataFrame) -> DataFrame:
    """Every record with its rejection ``reason`` (null when valid) and the
    parsed JSON kept for decoding."""
    checked = _with_once(parsed_records(records), "_keys", wire.checked_keys(F.col("_doc")))
    return checked.withColumn("reason", wire.rejection_reason(F.col("_text"), F.col("_doc"), F.col("_keys"))).drop("_keys")


def validate_records(records: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One row per record: its labels (partition and offset by default) and
    the first rejection reason, null when valid."""
    labels = labels or RECORD_ID
    return judged_records(records).select(*labels, "reason")


def quarantine(judged: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Rejected records with their labels, reason and raw value."""
    labels = labels or RECORD_ID
    return judged.where(F.col("reason").isNotNull()).select(*labels, "reason", "value")


def decode_valid(judged: DataFrame, labels: list[str] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Typed event rows of the accepted records."""
    labels = labels or RECORD_ID
    return (judged.where(F.col("reason").isNull())
            .select(*labels, *(keep or []), *wire.decoded_columns(F.col("_doc"))))


def decode_events(records: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Typed event rows from the valid topic records, purchase-only columns
    kept on purchases only."""
    labels = labels or RECORD_ID
    return decode_valid(judged_records(records), labels).select(
        *labels, "user_id", "session_id", "campaign_code", "event_type", "product_id",
        "category", "event_timestamp", "quantity", "total_price", "payment_method_id")


def point_tags(event_type: Column | None = None) -> Column:
    """Tag map of an event; null and empty values are left out."""
    et = F.col("event_type") if event_type is None else event_type
    purchase = F.coalesce(et == "purchase", F.lit(False))
    pairs = [F.lit("user_id"), F.col("user_id"),
             F.lit("campaign_code"), F.col("campaign_code"),
             F.lit("action_type"), et,
             F.lit("category"), F.col("category"),
             F.lit(PURCHASE_TAG), F.when(purchase, F.col("payment_method_id"))]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull() & (v != F.lit("")))


def point_fields() -> Column:
    return F.struct(F.col("session_id"), F.col("product_id"),
                    F.col("quantity").cast("int").alias("quantity"),
                    F.col("total_price").cast("decimal(12,2)").alias("total_price"))


def to_points(events: DataFrame, labels: list[str] | None = None,
              measurement: str = MEASUREMENT) -> DataFrame:
    """Shape decoded events into points (``time`` is the event's time, not
    the broker's)."""
    labels = RECORD_ID if labels is None else labels
    return events.select(*labels, F.lit(measurement).alias("measurement"),
                         point_tags().alias("tags"), point_fields().alias("fields"),
                         F.col("event_timestamp").alias("time"))


def points_to_events(points: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Flatten points into the batch job's event columns; an absent tag
    (including an empty campaign, which was never stored) comes back null."""
    labels = RECORD_ID if labels is None else labels
    def tag(key: str) -> Column:
        return F.try_element_at(F.col("tags"), F.lit(key))

    return points.select(*labels, tag("user_id").alias("user_id"),
                         F.col("fields.session_id").alias("session_id"),
                         F.col("fields.product_id").alias("product_id"),
                         tag("action_type").alias("event_type"),
                         F.col("time").alias("event_timestamp"),
                         tag("campaign_code").alias("campaign_code"),
                         tag("payment_method_id").alias("payment_method_id"),
                         F.col("fields.quantity").alias("quantity"),
                         F.col("fields.total_price").alias("total_price"),
                         tag("category").alias("category"))


IDENTITY = ["user_id", "campaign_code", "event_type", "category", "payment_method_id"]
VALUE_COLUMNS = ["session_id", "product_id", "quantity", "total_price"]


def upsert_points(events: DataFrame, order: str = "event_id") -> DataFrame:
    """The time-series store's overwrite rule applied to stored events.

    Identity is the tag set (null and '' both mean absent) plus the time.
    Each value column takes the value of the latest arrival (largest
    ``order``) among the identity's rows where that column is set.  A grouped
    aggregation with map-side partial ``max_by``.
    """
    ident = [F.nullif(F.col(c), F.lit("")).alias(c) for c in IDENTITY]
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
            for c in VALUE_COLUMNS]
    return (events.select(*ident, "event_timestamp", order, *VALUE_COLUMNS)
            .groupBy(*IDENTITY, "event_timestamp").agg(*aggs))


def latest_points(pts: DataFrame, order: list[str]) -> DataFrame:
    """One point per tags and time, each field with its latest non-null value
    by the ``order`` columns; points without any field are left out.

    Sending these leaves a store as if every point had been sent in order.
    """
    events = points_to_events(pts, order).withColumn("_order", F.struct(*order))
    latest = upsert_points(events, order="_order")
    return to_points(latest.where(F.coalesce(*(F.col(c).cast("string") for c in VALUE_COLUMNS)).isNotNull()), [])


def _escape(c: Column, chars: str) -> Column:
    return F.regexp_replace(c, f"([{chars}])", r"\\$1")


def line_protocol(points: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Points as the time-series store's text lines:
    ``measurement[,tag=value...] field=value[,...] nanoseconds``.

    Tags and fields are sorted by key; comma and space in the measurement and
    comma, '=' and space in tag keys and values are backslash-escaped; string
    fields are quoted with '"' and '\\' escaped; integers end in ``i``; the
    price keeps two fraction digits; null fields are left out.
    """
    labels = RECORD_ID if labels is None else labels
    tags = F.array_join(F.transform(
        F.array_sort(F.map_entries(F.col("tags"))),
        lambda e: F.concat(F.lit(","), _escape(e["key"], ",= "), F.lit("="),
                           _escape(e["value"], ",= "))), "")

    def quoted(c: Column) -> Column:
        return F.concat(F.lit('"'), F.regexp_replace(c, r'(["\\])', r"\\$1"), F.lit('"'))

    # Field keys in sorted order: product_id, quantity, session_id, total_price.
    fields = F.concat_ws(",",
                         F.concat(F.lit("product_id="), quoted(F.col("fields.product_id"))),
                         F.concat(F.lit("quantity="), F.col("fields.quantity").cast("string"), F.lit("i")),
                         F.concat(F.lit("session_id="), quoted(F.col("fields.session_id"))),
                         F.concat(F.lit("total_price="),
                                  F.col("fields.total_price").cast("decimal(38,2)").cast("string")))
    nanos = (F.unix_micros(F.col("time")) * F.lit(1000)).cast("string")
    line = F.concat(_escape(F.col("measurement"), ", "), tags, F.lit(" "), fields, F.lit(" "), nanos)
    return points.select(*labels, line.alias("line"))


def encode_records(events: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Stored events as keyed topic records: key is the UTF-8 session id,
    value the UTF-8 wire JSON."""
    labels = ["event_id"] if labels is None else labels
    c = F.col
    value = wire.encode_event(c("user_id"), c("session_id"), c("campaign_code"), c("event_type"),
                              c("product_id"), c("category"), c("event_timestamp"),
                              c("quantity"), c("total_price"), c("payment_method_id"))
    return events.select(*labels, F.encode(c("session_id"), "UTF-8").alias("key"),
                         F.encode(value, "UTF-8").alias("value"))


def rejection_summary(judged: DataFrame) -> DataFrame:
    """Rejected records and distinct non-null keys per reason."""
    return (judged.where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("key").alias("keys")))


def arrival_lag_hourly(judged: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per UTC hour of event time: valid records, records whose broker time is
    more than ``delay_seconds`` after the event time, and the largest lag in
    whole seconds."""
    ev = decode_valid(judged, keep=["timestamp"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_timestamp") / 3600) * 3600)
    late = (F.unix_micros("timestamp") - F.unix_micros("event_timestamp")) > delay_seconds * 1_000_000
    return (ev.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(late).alias("late_records"),
                 F.max(seconds_between(F.col("timestamp"), F.col("event_timestamp")))
                 .alias("max_lag_seconds")))
