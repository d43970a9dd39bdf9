import random

import pytest

from cartwheel.operators import components
from cartwheel.operators.components import connected_components


def expected(links):
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((top(a), top(b)))
            root[b] = a
    return sorted((x, top(x)) for x in root)


def found(spark, links, kind="bigint"):
    return sorted(map(tuple, connected_components(spark.createDataFrame(links, f"a {kind}, b {kind}")).collect()))


@pytest.fixture
def rounds(monkeypatch):
    """Tables stored in turn: the links, then one for each round."""
    made = []
    monkeypatch.setattr(components, "stored", lambda df, store=components.stored: made.append(1) or store(df))
    return made


def test_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 1990 + i) for i in range(30)] + [(5, 5), (None, 5), (7, None), (999, 999)]
    links += links[:50] + [(b, a) for a, b in links[50:80]]
    assert found(spark, links) == expected(links)


def test_text_ids(spark):
    links = [("b", "c"), ("c", "a"), ("x", "y")]
    assert found(spark, links, "string") == expected(links)


def test_no_links(spark):
    assert found(spark, []) == []


def test_known_components_need_no_round(spark, rounds):
    links = [(i, 100 * (i // 100)) for i in range(300)]
    assert found(spark, links) == expected(links)
    assert len(rounds) == 1
