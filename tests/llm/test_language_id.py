import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartwheel.llm import language_id
from cartwheel.llm.language_id import identify, train


def testmarginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, transitions = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first, size = np.array([3, 0]), np.array([4, 3])
    expected, pairs = np.zeros((7, 3)), np.zeros((3, 3))
    for begin, n in zip(first, size):
        ways = list(itertools.product(range(3), repeat=int(n)))
        weights = np.exp([sum(scores[begin + i, x] for i, x in enumerate(way)) + sum(transitions[a, b] for a, b in zip(way, way[1:])) for way in ways])
        for way, p in zip(ways, weights / weights.sum()):
            expected[begin + np.arange(n), way] += p
            for a, b in zip(way, way[1:]):
                pairs[a, b] += p
    gradient = np.zeros((3, 3))
    assert np.allclose(language_id.marginals(scores, transitions, first, size, gradient), expected)
    assert np.allclose(gradient, pairs)


def test_held_out_accuracy(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    model = train(documents.where(~held_out))
    rows = identify(documents.where(held_out), model, ["lang"]).collect()
    assert len(rows) == documents.where(held_out).count()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_switched_text_and_odd_rows(spark):
    # Texts made up for the test.
    german = "der Hund und die Katze schlafen nicht auf dem Sofa. " * 5
    english = "the dog and the cat do not sleep on this couch. " * 5
    schema = "doc_id bigint, text string, lang string, lang_pred string"
    labelled = spark.createDataFrame([(1, german, "de", "x"), (2, english, "en", "x"), (3, english, None, "x"), (4, None, "fr", "x")], schema)
    model = train(labelled)
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([(1, german), (2, english), (3, english + german[:52]), (4, None), (5, ""), (6, " 12 | !"), (None, "die Katze")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in identify(texts, model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5, 6, None)] == ["de", "en", "en", "und", "und", "und", "de"]
    assert 0.7 < found[3].score < found[2].score
    nothing = train(labelled.limit(0))
    assert {r.lang_pred for r in identify(texts, nothing, ["doc_id"]).collect()} == {"und"}
    assert identify(texts.limit(0), model, ["doc_id"]).count() == 0


def test_memory_does_not_follow_the_size_of_a_batch():
    model = language_id.Model(["de", "en"], np.zeros((language_id.SLOTS, 2), np.float32), np.zeros((2, 2)))
    texts = pa.array(["some words of a text. " * 100] * 1500)
    language_id.languages_of(model, texts[:1])
    tracemalloc.start()
    names, _ = language_id.languages_of(model, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(names) == 1500 and peak < 60_000_000
