"""The wire format of shop events: JSON objects carried as UTF-8 record values.

Checks and decoding run on Spark's VARIANT type: the record text is parsed
once with ``try_parse_json`` and every key is read from the parsed value, so
the whole check stays in the JVM.

Rejection reasons, in the order they are tested:

* ``bad_json``      - value null, empty, not UTF-8, or not exactly one JSON object
* ``missing_key``   - a required key absent (a JSON null counts as present)
* ``bad_timestamp`` - timestamp not a string ``yyyy-MM-ddTHH:mm:ssZ`` naming a real second
* ``bad_type``      - a key read by the consumer has the wrong JSON type
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.times import format_event_time, parse_event_time

# Keys every event carries, as strings or null.
TEXT_KEYS = ["user_id", "session_id", "campaign_code", "action_type", "product_id", "category"]
# Keys every event must have.
REQUIRED_KEYS = TEXT_KEYS + ["timestamp"]
# Extra keys a purchase must have.
PURCHASE_KEYS = ["quantity", "total_price", "payment_method_id"]

BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TYPE = "bad_type"
REASONS = [BAD_JSON, MISSING_KEY, BAD_TIMESTAMP, BAD_TYPE]

_OBJECT_START = r"^[ \t\n\r]*\{"
_OBJECT_END = r"\}[ \t\n\r]*$"


def record_text(value: Column) -> Column:
    """Record value as text; null when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_wrapped(text: Column) -> Column:
    """The text parsed inside a one-element array, so that garbage after an
    object makes the parse fail and a second value shows."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def single_object(text: Column, wrapped: Column) -> Column:
    """The record's JSON object as a VARIANT, or null when the text is not
    exactly one JSON object.  ``wrapped`` is its :func:`parse_wrapped`."""
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    shaped = text.rlike(_OBJECT_START) & text.rlike(_OBJECT_END)
    return F.when(shaped & single, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_key(doc: Column, key: str) -> Column:
    """The VARIANT under ``key``: SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(doc, f"$.{key}", "variant")


def json_type(doc: Column, key: str) -> Column:
    """JSON type of a key as Spark names it (STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID for null, OBJECT<...>, ARRAY<...>); null when absent."""
    return F.schema_of_variant(json_key(doc, key))


def json_string(doc: Column, key: str) -> Column:
    return F.try_variant_get(doc, f"$.{key}", "string")


def _is_text_or_null(t: Column) -> Column:
    return t.isin("STRING", "VOID")


def _is_integer_or_null(text: Column, t: Column, key: str) -> Column:
    # Whole numbers written with a fraction (2.0) parse as DECIMAL(p,0);
    # only the raw digits tell them apart from integers.
    integral_decimal = t.rlike(r"^DECIMAL\([0-9]+,0\)$")
    raw = F.get_json_object(text, f"$.{key}")
    return (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "VOID")
            | (integral_decimal & F.coalesce(raw.rlike(r"^-?[0-9]+$"), F.lit(False))))


def _is_number_or_null(t: Column) -> Column:
    return (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "VOID")
            | t.startswith("DECIMAL"))


def checked_keys(doc: Column) -> Column:
    """What the checks need to know of a record: the JSON type of every key
    they look at (null when absent), its action and its event time."""
    return F.struct(*(json_type(doc, key).alias(key) for key in REQUIRED_KEYS + PURCHASE_KEYS),
                    json_string(doc, "action_type").alias("action"),
                    parse_event_time(json_string(doc, "timestamp")).alias("time"))


def rejection_reason(text: Column, doc: Column, keys: Column) -> Column:
    """First reason a record would break the consumer, else null.

    ``text`` is :func:`record_text` of the value, ``doc`` its
    :func:`single_object` and ``keys`` the :func:`checked_keys` of that;
    callers project each once, so no key is looked up again for every check.
    """
    # action_type must be the JSON string "purchase" exactly.
    purchase = F.coalesce((keys["action_type"] == "STRING") & (keys["action"] == "purchase"),
                          F.lit(False))
    missing = None
    for key in REQUIRED_KEYS:
        absent = keys[key].isNull()
        missing = absent if missing is None else missing | absent
    purchase_missing = None
    for key in PURCHASE_KEYS:
        absent = keys[key].isNull()
        purchase_missing = absent if purchase_missing is None else purchase_missing | absent
    missing = missing | (purchase & purchase_missing)

    ts_ok = (keys["timestamp"] == "STRING") & keys["time"].isNotNull()

    type_ok = None
    for key in TEXT_KEYS:
        ok = _is_text_or_null(keys[key])
        type_ok = ok if type_ok is None else type_ok & ok
    purchase_ok = (_is_text_or_null(keys["payment_method_id"])
                   & _is_integer_or_null(text, keys["quantity"], "quantity")
                   & _is_number_or_null(keys["total_price"]))
    type_ok = type_ok & (~purchase | purchase_ok)

    return (F.when(doc.isNull(), F.lit(BAD_JSON))
            .when(missing, F.lit(MISSING_KEY))
            .when(~F.coalesce(ts_ok, F.lit(False)), F.lit(BAD_TIMESTAMP))
            .when(~F.coalesce(type_ok, F.lit(False)), F.lit(BAD_TYPE)))


def decoded_columns(doc: Column) -> list[Column]:
    """Typed event columns of a valid record.

    Purchase-only values (quantity, total_price, payment_method_id) are kept
    when action_type is exactly ``purchase`` and are null on other rows.
    total_price is the JSON number as DECIMAL(12,2), rounded half-up.
    """
    action = json_string(doc, "action_type")
    purchase = F.coalesce(action == "purchase", F.lit(False))
    return [
        json_string(doc, "user_id").alias("user_id"),
        json_string(doc, "session_id").alias("session_id"),
        json_string(doc, "campaign_code").alias("campaign_code"),
        action.alias("event_type"),
        json_string(doc, "product_id").alias("product_id"),
        json_string(doc, "category").alias("category"),
        parse_event_time(json_string(doc, "timestamp")).alias("event_timestamp"),
        F.when(purchase, F.try_variant_get(doc, "$.quantity", "int")).alias("quantity"),
        F.when(purchase, F.try_variant_get(doc, "$.total_price", "decimal(12,2)")).alias("total_price"),
        F.when(purchase, json_string(doc, "payment_method_id")).alias("payment_method_id"),
    ]


def encode_event(user_id: Column, session_id: Column, campaign_code: Column,
                 event_type: Column, product_id: Column, category: Column,
                 event_timestamp: Column, quantity: Column, total_price: Column,
                 payment_method_id: Column) -> Column:
    """Event as wire JSON text.

    Nulls are written as JSON null; the three purchase keys appear only when
    the event type is exactly ``purchase``.
    """
    opts = {"ignoreNullFields": "false"}
    common = [user_id.alias("user_id"), session_id.alias("session_id"),
              campaign_code.alias("campaign_code"), event_type.alias("action_type"),
              product_id.alias("product_id"), category.alias("category")]
    when_ = format_event_time(event_timestamp).alias("timestamp")
    short = F.to_json(F.struct(*common, when_), opts)
    long = F.to_json(F.struct(*common, quantity.alias("quantity"),
                              total_price.alias("total_price"),
                              payment_method_id.alias("payment_method_id"), when_), opts)
    return F.when(F.coalesce(event_type == "purchase", F.lit(False)), long).otherwise(short)
