"""Derived columns of the daily flat table and the reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement weight of each event type; any other type (or null) scores 0.
ENGAGEMENT_WEIGHTS = {"view": 1, "add_to_cart": 2, "purchase": 3}

# Label of each payment method code; any other code (or null) is "Unknown".
PAYMENT_METHODS = {"1": "Credit Card", "2": "PayPal", "3": "Bank Transfer"}
UNKNOWN_PAYMENT = "Unknown"

CAMPAIGN_DISCOUNT = Decimal("0.9")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_type(event_type: Column | str, name: str) -> Column:
    """Exact, case-sensitive event-type test.

    A null type gives null, which filters, ``when`` and ``count_if`` treat as
    false; keeping the plain equality lets Parquet scans push it down.
    Negate it only after ``coalesce``.
    """
    return _col(event_type) == F.lit(name)


def discounted_price(price: Column | str = "price", campaign: Column | str = "campaign_code",
                     factor: Decimal = CAMPAIGN_DISCOUNT) -> Column:
    """Catalogue price less the campaign discount.

    Any non-null campaign code (the empty string too) earns the discount; the
    product is kept unrounded as DECIMAL(15,3).
    """
    price = _col(price)
    return (F.when(_col(campaign).isNotNull(), price * F.lit(factor))
            .otherwise(price).cast("decimal(15,3)"))


def engagement_score(event_type: Column | str = "event_type",
                     weights: dict[str, int] | None = None) -> Column:
    """Weight of the event type, 0 for any other or null type."""
    weights = weights or ENGAGEMENT_WEIGHTS
    et = _col(event_type)
    expr = None
    for name, weight in weights.items():
        expr = (F.when(et == name, F.lit(weight)) if expr is None
                else expr.when(et == name, F.lit(weight)))
    return expr.otherwise(F.lit(0)).cast("int")


def payment_method(method_id: Column | str = "payment_method_id",
                   mapping: dict[str, str] | None = None,
                   default: str = UNKNOWN_PAYMENT) -> Column:
    """Readable payment method label from its code, compared as exact text."""
    mapping = mapping or PAYMENT_METHODS
    mid = _col(method_id).cast("string")
    expr = None
    for code, label in mapping.items():
        expr = (F.when(mid == code, F.lit(label)) if expr is None
                else expr.when(mid == code, F.lit(label)))
    return expr.otherwise(F.lit(default))


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, two decimal places."""
    return F.round(_col(quantity).cast("decimal(10,0)") * _col(unit_price).cast("decimal(12,2)"), 2)



def format_user_id(user_no: Column | str, width: int = 6) -> Column:
    """Zero-padded user id: ``u`` + the number on ``width`` digits (longer
    numbers keep all their digits)."""
    return F.format_string(f"u%0{width}d", _col(user_no).cast("long"))


def format_session_id(user_no: Column | str, suffix: Column | str, width: int = 6) -> Column:
    """Session id ``session_<zero-padded user number>_<4-digit suffix>``."""
    return F.format_string(f"session_%0{width}d_%04d", _col(user_no).cast("long"),
                           _col(suffix).cast("int"))
