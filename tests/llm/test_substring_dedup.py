import random
from collections import Counter

import numpy as np

from cartwheel.llm.substring_dedup import around, remove_repeated_strings, repeated


def expected(documents, length=200):
    """Kept bytes, removed bytes and runs of each document, from a count of all strings of the length."""
    texts = [(key, (text or "").encode()) for key, text in documents]
    counts = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    result = []
    for key, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        result.append((key, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(result, key=str)


def found(spark, documents):
    df = remove_repeated_strings(spark.createDataFrame(documents, "doc_id bigint, text string"))
    return sorted(((*r[:4], bytes(r.kept)) for r in df.collect()), key=str)


def test_every_repeated_string(spark):
    rng = random.Random(5)
    letters = "abcdefgh éß\n"
    noise = lambda n: "".join(rng.choice(letters) for _ in range(n))
    base = noise(1500)
    documents = [(0, base), (1, base), (2, None), (3, ""), (4, "x" * 199), (5, "x" * 200), (6, "x" * 201), (7, "ab" * 300), (8, noise(5000))]
    for i in range(60):
        text = noise(rng.randrange(300))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(1300)
            text += base[start:start + rng.choice([150, 170, 190, 199, 200, 201, 230, 290, 400])] + noise(rng.randrange(3))
        documents.append((10 + i, text))
    documents += [(1, base), (1, noise(400)), (None, base[:300])]
    assert found(spark, documents) == expected(documents)


def test_stored_tables(spark, small_tables_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    result = found(spark, documents)
    assert result == expected(documents)
    assert any(r[2] for r in result)


def test_no_documents(spark):
    assert found(spark, []) == []


def test_other_columns_with_the_same_names(spark):
    rows = spark.createDataFrame([(1, "ab" * 200, 0, 0, 0)], "doc_id bigint, text string, spans int, name int, kept int")
    assert [(r.doc_id, r.n_removed) for r in remove_repeated_strings(rows).collect()] == [(1, 400)]


def test_grams_stay_behind():
    data = np.frombuffer(b"..abGRAMcd...eGRAMfgh", np.uint8)
    text, bounds = around(data, np.array([2, 13]), np.array([4, 14]), np.array([10, 21]), 4)
    assert (text.tobytes(), bounds.tolist()) == (b"abcdefgh", [0, 4, 8])


def test_bytes_around_a_gram_at_another_distance(spark):
    """The same 100 bytes, parted by the same gram at different places, are different strings."""
    rng = random.Random(7)
    gram, rest = ("".join(rng.choice("abcdefgh") for _ in range(100)) for _ in range(2))
    documents = [(i, rest[:cut] + gram + rest[cut:]) for i, cut in enumerate([0, 20, 50, 50, 99, 100])]
    assert found(spark, documents) == expected(documents)
    assert [r[2] for r in found(spark, documents)] == [0, 0, 200, 200, 0, 0]


def test_groups_of_suffixes():
    data = np.frombuffer(b"abcdefghijabcdefghik", np.uint8)
    assert repeated(data, np.array([0, 10]), np.array([1, 1]), 9).tolist() == [True, True]
    assert repeated(data, np.array([0, 10]), np.array([1, 1]), 10).tolist() == [False, False]
    assert repeated(data, np.array([0, 10]), np.array([1, 2]), 9).tolist() == [False, False]
    assert repeated(data, np.array([0, 11]), np.array([1, 1]), 0).tolist() == [True, True]
