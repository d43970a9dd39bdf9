"""A plain-Python statement of the record rules, record by record, used to
check the Spark implementation on real and hand-made records."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

TEXT_KEYS = ["user_id", "session_id", "campaign_code", "action_type", "product_id", "category"]
REQUIRED = TEXT_KEYS + ["timestamp"]
PURCHASE = ["quantity", "total_price", "payment_method_id"]
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    if value is None or len(value) == 0:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant, parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def event_time(ts):
    if not isinstance(ts, str) or not TS_RE.fullmatch(ts):
        return None
    try:
        return datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def reason(value):
    obj = parse(value)
    if obj is None:
        return "bad_json"
    if any(k not in obj for k in REQUIRED):
        return "missing_key"
    purchase = obj.get("action_type") == "purchase"
    if purchase and any(k not in obj for k in PURCHASE):
        return "missing_key"
    if event_time(obj["timestamp"]) is None:
        return "bad_timestamp"
    if any(not (obj[k] is None or isinstance(obj[k], str)) for k in TEXT_KEYS):
        return "bad_type"
    if purchase:
        q, p, m = obj["quantity"], obj["total_price"], obj["payment_method_id"]
        if not (m is None or isinstance(m, str)):
            return "bad_type"
        if not (q is None or (isinstance(q, int) and not isinstance(q, bool))):
            return "bad_type"
        if not (p is None or (isinstance(p, (int, Decimal)) and not isinstance(p, bool))):
            return "bad_type"
    return None


def decode(value):
    obj = parse(value)
    purchase = obj.get("action_type") == "purchase"
    price = obj.get("total_price") if purchase else None
    if price is not None:
        price = Decimal(price).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return {
        "user_id": obj["user_id"], "session_id": obj["session_id"],
        "campaign_code": obj["campaign_code"], "event_type": obj["action_type"],
        "product_id": obj["product_id"], "category": obj["category"],
        "event_timestamp": event_time(obj["timestamp"]),
        "quantity": obj.get("quantity") if purchase else None,
        "total_price": price,
        "payment_method_id": obj.get("payment_method_id") if purchase else None,
    }
