from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.mixing import mix_sources, one_period, whole_parts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(0.001, 1000), min_size=1, max_size=12))
def test_always_less_than_one_block_from_the_weights(weights):
    period = 200
    parts = whole_parts(weights, period)
    assert sum(parts) == period and min(parts) >= 1
    owner = {slot: source for source, own in enumerate(one_period(parts)) for slot in own}
    had = Counter()
    for slot in range(period):
        had[owner[slot]] += 1
        assert all(abs(had[s] - n * (slot + 1) / period) < 1 for s, n in enumerate(parts))


def test_mix_keeps_every_document_and_the_weights(spark):
    rows = [(i, f"text {i}", "big" if i % 4 else ("small" if i % 8 else None)) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = {"big": 2, "small": 1, None: 1}
    mixed = mix_sources(documents, weights, block=4, period=100).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(4000))
    assert [r.mix_position for r in mixed] == sorted({r.mix_position for r in mixed})
    balanced = [r.source for r in mixed if r.mix_balanced]
    assert len(balanced) >= 1900
    share = Counter()
    for place, source in enumerate(balanced, 1):
        share[source] += 1
        if place % 4 == 0:
            assert all(abs(share[s] - w * place / 4) < 5 for s, w in weights.items())


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, source string"
    repeated = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, None)], schema)
    mixed = mix_sources(repeated).collect()
    assert len(mixed) == len({r.mix_position for r in mixed}) == 3
    assert mix_sources(repeated.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(repeated, {"x": 1})
