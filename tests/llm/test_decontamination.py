import re

from pyspark.sql import functions as F

from cartwheel.llm.decontamination import benchmark_overlaps, hit_words

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, items, window=10):
    """Hit words and items of each document, by looking up every run of words."""
    runs = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            runs.setdefault(tuple(w[i:i + size]), set()).add(item)
    result = {}
    for key, text in documents:
        w, hit, found = words(text), set(), set()
        for size in {len(run) for run in runs}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in runs:
                    hit.update(range(i, i + size))
                    found |= runs[tuple(w[i:i + size])]
        result[key] = (len(w), len(hit), found)
    return result


def found(spark, documents, items):
    df = benchmark_overlaps(spark.createDataFrame(documents, "doc_id bigint, text string"),
                            spark.createDataFrame(items, "item_id bigint, text string"))
    rows = df.select("doc_id", "n_words", hit_words().alias("hit"), F.transform("spans", lambda x: x["item"]).alias("items"))
    return {r.doc_id: (r.n_words, r.hit, set(r["items"])) for r in rows.collect()}


def test_every_shared_window(spark):
    line = " ".join(f"w{i}" for i in range(30))
    items = [(1, line), (2, "Alpha beta"), (3, None), (4, ""), (5, "same same same same same same same same same same same"),
             (6, "one two three four five six"), (7, "w3, w4! w5"), (8, line)]
    documents = [
        (1, line), (2, "w0 w1 w2 w3 w4 w5 w6 w7 w8"), (3, "x " + " ".join(f"W{i}." for i in range(10)) + " y"),
        (4, "w0 w1 w2 w3 w4 w5 w6 w7 w8 other"), (5, "ALPHA-beta"), (6, None), (7, ""), (8, "same " * 25),
        (9, "w20 w21 w22 w23 w24 w25 w26 w27 w28 w29"), (10, "w21 w22 w23 w24 w25 w26 w27 w28 w29 é"),
        (11, "zero one two three four five six seven"), (12, " .. -- "), (13, "alpha beta"),
        (14, "w9 w10 w11 w12 w13 w14 w15 w16 w17 w18 w20 w21 w22 w23 w24 w25 w26 w27 w28 w29 w3"),
    ]
    assert found(spark, documents, items) == expected(documents, items)


def test_empty_benchmark_and_no_documents(spark):
    assert found(spark, [(1, "a b c")], []) == {1: (3, 0, set())}
    assert found(spark, [], [(1, "a b c")]) == {}


def test_stored_tables(spark, small_tables_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small_tables_dir}/benchmark.parquet").select("item_id", "text").collect()]
    result = found(spark, documents, items)
    assert result == expected(documents, items)
    assert any(hit for _, hit, _ in result.values())
