"""Categories above a category, on made-up trees with cycles, gaps and repeated ids."""

import itertools

from cartwheel.operators.dimensions import categories_above


def walk(parents):
    """Follows every parent from each category, one step after another."""
    known, pairs = {child for child, _ in parents}, set()
    for start in known:
        seen, ahead = set(), [start]
        while ahead:
            now = ahead.pop()
            if now in known and now not in seen:
                seen.add(now)
                ahead += [parent for child, parent in parents if child == now]
        pairs |= set(itertools.product([start], seen))
    return pairs


def test_equals_a_walk_up_the_tree(spark):
    parents = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 999), (8, 9), (9, 10), (10, 8), (11, 8), (12, 12), (13, 2), (13, 7), (13, 2)]
    rows = categories_above(spark.createDataFrame(parents, "category_id int, parent_category_id int")).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == walk(parents)
    assert categories_above(spark.createDataFrame([], "category_id int, parent_category_id int")).count() == 0
