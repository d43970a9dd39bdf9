"""Drift of event mix and prices, compared with exact distributions."""

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartwheel.operators.drift import event_drift

SCHEMA = "event_type string, event_timestamp timestamp, quantity int, total_price decimal(12,2)"


def exact(rows):
    types, prices = defaultdict(Counter), defaultdict(list)
    for r in rows:
        day = r.event_timestamp.date()
        types[day][r.event_type] += 1
        if r.event_type == "purchase" and (r.quantity or 0) > 0 and r.total_price is not None:
            prices[day].append((r.total_price / r.quantity).quantize(Decimal("0.01"), ROUND_HALF_UP))
    found = {}
    for day in types:
        week = [day - timedelta(days=k) for k in range(1, 8)]
        before = sum((types[w] for w in week if w in types), Counter())
        if before:
            mix = sum(abs(types[day][t] / types[day].total() - before[t] / before.total()) for t in {*types[day], *before}) / 2
            a, b = sorted(prices.get(day, [])), sorted(x for w in week for x in prices.get(w, []))
            gap = max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b}) if a and b else None
            found[day] = types[day].total(), mix, gap
    return found


def check(events):
    want, rows = exact(events.collect()), event_drift(events).collect()
    assert {r.event_date for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        events_, mix, gap = want[r.event_date]
        assert r.events == events_ and r.mix_drift == pytest.approx(mix, abs=1e-9)
        assert (r.price_drift is None) == (gap is None)
        assert gap is None or abs(r.price_drift - gap) <= 0.01
    return {r.event_date.day: r for r in rows}


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_stored_events(spark, tables_dir, name):
    check(spark.read.parquet(f"{os.path.dirname(tables_dir)}/{name}/customer_events.parquet"))


def test_finds_a_shift_made_for_the_test(spark):
    start = datetime(2024, 10, 1, 12, tzinfo=timezone.utc)
    rows = [("purchase" if i % 3 else None, start + timedelta(days=day), 1 + i % 2, Decimal((1 + i % 2) * (i % 90 + (40 if day == 8 else 1))))
            for day in (0, 1, 2, 8, 20) for i in range(600)]
    rows += [("view", start + timedelta(days=9), None, None)] * 5
    found = check(spark.createDataFrame(rows, SCHEMA))
    assert found[2].price_drift < 0.01 and found[9].price_drift > 0.4 and found[10].mix_drift == 1
    assert event_drift(spark.createDataFrame([], SCHEMA)).count() == 0
