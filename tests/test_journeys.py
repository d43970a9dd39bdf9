"""Frequent paths to a purchase, compared with a count in every session."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from cartwheel.operators.journeys import buying_journeys, frequent_paths
from cartwheel.plans import daily


def contains(steps, path):
    ahead = iter(steps)
    return all(step in ahead for step in path)


def frequent(sessions, least):
    """Paths grow by one step as long as enough sessions contain them."""
    found, ahead = {}, [()]
    every = sorted({step for steps in sessions for step in steps})
    while ahead:
        begin = ahead.pop()
        for step in every:
            path = (*begin, step)
            n = sum(contains(steps, path) for steps in sessions)
            if n >= least:
                found[" > ".join(path)] = (len(path), n)
                ahead.append(path)
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_a_count_in_every_session(spark, tables_dir, name):
    folder = f"{os.path.dirname(tables_dir)}/{name}"
    events = spark.read.parquet(f"{folder}/customer_events.parquet")
    category = {r.product_id: r.category_id for r in daily.current_products(spark, folder).collect()}
    sessions = defaultdict(list)
    for r in sorted(events.where("session_id is not null").collect(), key=lambda r: (r.event_timestamp, r.event_id)):
        sessions[r.session_id].append(r)
    journeys = []
    for rows in sessions.values():
        types = [r.event_type for r in rows]
        if "purchase" in types:
            journeys.append([f"{r.event_type} {category[r.product_id]}" for r in rows[: types.index("purchase")]
                             if r.event_type in ("view", "add_to_cart") and category.get(r.product_id) is not None])
    made = buying_journeys(events, daily.current_products(spark, folder))
    assert Counter(tuple(r.steps) for r in made.collect()) == Counter(map(tuple, journeys))
    for share in (0.02, 0.05):
        rows = frequent_paths(made, share).collect()
        assert {r.path: (r.steps, r.sessions) for r in rows} == frequent(journeys, len(journeys) * share - 1e-9)
        assert all(r.share == r.sessions / len(journeys) for r in rows)


def test_repeated_steps_ties_and_no_sessions(spark):
    at = datetime(2024, 10, 1)
    products = spark.createDataFrame([("p", 1), ("q", 2), ("r", None)], "product_id string, category_id int")
    rows = [(i, "s", kind, product, at) for i, (kind, product) in enumerate(
        [("view", "p"), ("view", "r"), ("view", "p"), ("add_to_cart", "q"), ("purchase", "q"), ("view", "q"), ("purchase", "p")])]
    rows += [(9, "t", "purchase", "p", at), (10, None, "purchase", "p", at), (11, "u", "view", "p", at)]
    schema = "event_id bigint, session_id string, event_type string, product_id string, event_timestamp timestamp"
    made = buying_journeys(spark.createDataFrame(rows, schema), products)
    assert {r.session_id: r.steps for r in made.collect()} == {"s": ["view 1", "view 1", "add_to_cart 2"], "t": []}
    found = frequent_paths(made, 0.5).collect()
    assert {r.path for r in found} == {"view 1", "view 1 > view 1", "view 1 > add_to_cart 2", "view 1 > view 1 > add_to_cart 2", "add_to_cart 2"}
    assert frequent_paths(made.where("false")).count() == 0
