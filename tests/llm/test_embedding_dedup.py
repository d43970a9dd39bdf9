import numpy as np
import pytest

from cartwheel.llm.embedding_dedup import linked_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(rows, cosine=0.93):
    """Links and components from comparing all pairs."""
    parent, links = {key: key for key, _, _ in rows}, dict.fromkeys((key for key, _, _ in rows), 0)

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    good = [(key, np.array(v, float), label) for key, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    for i, (a, x, p) in enumerate(good):
        for b, y, q in good[:i]:
            if p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: (n, root(key)) for key, n in links.items()}


def found(spark, rows, **options):
    result = linked_embeddings(spark.createDataFrame(rows, SCHEMA), **options).collect()
    assert len(result) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in result}


@pytest.mark.parametrize("options", [{}, {"block": 16}, {"hashes": 2, "tables": 8, "probes": 24}])
def test_clusters_and_odd_vectors(spark, options):
    rng = np.random.default_rng(1)
    rows = []
    for cluster in range(40):
        centre = rng.normal(size=32)
        for _ in range(int(rng.choice([1, 2, 60]))):
            vector = centre + rng.normal(size=32) * rng.choice([0, 0.1, 0.25, 0.3])
            rows.append((int(rng.integers(10**6)) * 10_000 + len(rows), np.float32(vector * rng.choice([1, 50])).tolist(), cluster % 3))
    same = rows[0][1]
    rows += [(1, None, 1), (2, [], 1), (3, [0.0] * 32, 1), (4, [*same[:-1], None], 0), (5, [*same[:-1], float("nan")], 0),
             (6, same, None), (7, same, None), (8, [float("inf"), 1.0], 0), (9, [1.0, 0.0], 0), (10, [1.0, 0.1], 0), (11, [2.0], 0), (12, [3.0], 0)]
    assert found(spark, rows, **options) == expected(rows)


def test_stored_vectors(spark, tables_dir):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()]
    assert found(spark, rows) == expected(rows)


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 3), (1, [1.0, 2.0], 3), (None, [1.0, 2.1], 3)], SCHEMA)
    assert sorted(map(tuple, linked_embeddings(df).collect()), key=str) == [(1, 2, 1), (1, 2, 1), (None, 2, 1)]
    assert linked_embeddings(df.limit(0)).count() == 0
