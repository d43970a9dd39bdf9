import math
import re
from collections import Counter

import pytest

from cartwheel.llm import lexical_search
from cartwheel.llm.lexical_search import best_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def expected(documents, items, best=10):
    """Scores every document for every item."""
    counts = [(key, Counter(terms(text))) for key, text in documents]
    counts = [(key, c) for key, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(term for _, c in counts for term in c)
    rows = set()
    for item, text in items:
        scored = []
        for key, c in counts:
            m = 25 + 75 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, key is None, key))
        rows |= {(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:best], 1)}
    return rows


def found(spark, documents, items, parts=3, **options):
    documents = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(parts)
    items = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [tuple(r) for r in best_documents(documents, items, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


DOCUMENTS = [(1, "Red fox, red hen."), (2, "red"), (3, "the fox the hen the dog " * 40), (4, None), (5, ""), (6, " .,; "), (None, "fox fox fox"),
             (7, "Ärger Über ärger"), (8, "fox hen"), (9, "x" * 5000 + " fox")] + [(i, "the same copy of a fox") for i in range(40, 20, -1)]
ITEMS = [(1, "fox"), (2, "RED hen hen"), (3, None), (4, ""), (5, "unknown"), (6, "ärger"), (7, "the a of same dog"), (None, "hen"), (8, "über Über")]


@pytest.mark.parametrize("short", [1, 3, 10**9])
def test_odd_rows_and_ties(spark, monkeypatch, short):
    monkeypatch.setattr(lexical_search, "SHORT", short)
    assert found(spark, DOCUMENTS, ITEMS) == expected(DOCUMENTS, ITEMS)


def test_batches_of_items(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", 4)
    assert found(spark, DOCUMENTS, ITEMS, best=3) == expected(DOCUMENTS, ITEMS, best=3)


def test_no_rows(spark):
    assert found(spark, [], ITEMS) == set()
    assert found(spark, DOCUMENTS, []) == set()


def test_other_columns_with_the_same_names(spark):
    documents = spark.createDataFrame([(1, "a fox", 0, 0, 0)], "doc_id bigint, text string, query int, score int, item_id int")
    items = spark.createDataFrame([("x", "fox", 0, 0)], "item_id string, text string, terms int, rank int")
    assert [r[:3] for r in best_documents(documents, items).collect()] == [("x", 1, 1)]


def test_stored_tables(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 100_000)
    documents, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    result = {tuple(r) for r in best_documents(documents, items).collect()}
    assert result == expected(documents.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
