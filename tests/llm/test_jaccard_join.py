import random

import numpy as np
import pytest

from cartwheel.llm import jaccard_join
from cartwheel.llm.jaccard_join import similar_documents


def shingles(text):
    w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\u00a0", "_").split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def expected(documents):
    """Components from comparing all pairs."""
    sets = [(key, shingles(text)) for key, text in documents]
    parent = {key: key for key, _ in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)) and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: (len(x), root(key)) for key, x in sets}


def found(spark, documents):
    df = similar_documents(spark.createDataFrame(documents, "doc_id bigint, text string"))
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited(rng, words, share):
    return [f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


@pytest.mark.parametrize("frequent", [3, 64])
def test_edited_copies(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rng = random.Random(frequent)
    documents = []
    passage = [f"p{i}" for i in range(40)]
    for base in range(12):
        words = [f"b{base}_{i}" for i in range(rng.choice([3, 6, 12, 60, 200, 400]))]
        for _ in range(rng.choice([1, 2, 15])):
            copy = edited(rng, words, rng.choice([0, 0.01, 0.03, 0.06]))
            copy = copy[: rng.choice([len(copy), len(copy) * 4 // 5])] + rng.choice([[], passage])
            documents.append((rng.randrange(10**6) * 1000 + len(documents), " ".join(copy)))
    documents += [(-1, None), (-2, ""), (-3, " \t"), (5, "One two"), (6, "one  TWO"), (7, "one two three"), (8, "word " * 500), (9, "word " * 9)]
    assert found(spark, documents) == expected(documents)


def test_stored_tables(spark, small_tables_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert found(spark, documents) == expected(documents)


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    df = spark.createDataFrame([(3, text, 1), (3, text, 1), (None, text, 1), (3, "else", 1), (None, None, 1)], "doc_id bigint, text string, entries int")
    rows = sorted((tuple(r) for r in similar_documents(df).collect()), key=str)
    assert rows == sorted([(3, 46, 3), (3, 46, 3), (None, 46, 3), (3, 1, 3), (None, 0, None)], key=str)
    assert similar_documents(df.limit(0)).count() == 0


def test_groups_are_told_apart_by_sketches(spark, monkeypatch):
    """Documents around a common half are unlike each other, so their whole sets must not be compared pair by pair."""
    rng = random.Random(5)
    common = [f"c{i}" for i in range(150)]
    documents = [(i, " ".join(common + [f"w{i % 60}_{k}" for k in range(150 + i // 60)])) for i in range(120)]
    documents += [(1000 + i, " ".join(edited(rng, [f"n{k}" for k in range(300)], 0.02))) for i in range(60)]
    compared, similar = [], jaccard_join._similar
    monkeypatch.setattr(jaccard_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    assert found(spark, documents) == expected(documents)
    assert sum(compared) < 5 * len(documents)


def test_sketches_differ_no_more_than_sets():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 64, 65, 700):
        a = rng.integers(0, 2**63, n).astype(np.uint64)
        b = np.concatenate((a[n // 5 :], rng.integers(0, 2**63, n // 5).astype(np.uint64)))
        x, y = (np.frombuffer(jaccard_join.sketch(v), np.uint8) for v in (a, b))
        assert np.unpackbits(x ^ y).sum() <= 2 * (n // 5)


def test_exact_copies_are_not_indexed(spark, monkeypatch):
    """Texts that only their own copies share shingles with are alike by name, so their sets need not be shuffled."""
    documents = [(i, " ".join(f"t{i % 20}_{k}" for k in range(40))) for i in range(100)]
    indexed, linked = [], jaccard_join._linked_sets
    monkeypatch.setattr(jaccard_join, "_linked_sets", lambda sets, percent: indexed.append(sets.count()) or linked(sets, percent))
    assert found(spark, documents) == expected(documents)
    assert indexed == [0]
