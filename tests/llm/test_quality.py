import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.quality import fit, score_quality


def auc(scores, labels):
    good, bad = scores[labels == 1], scores[labels == 0]
    return (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2


def test_network_learns_what_no_line_separates_and_is_calibrated():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 2))
    y = (rng.random(6000) < np.where(x[:, 0] * x[:, 1] > 0, 0.9, 0.2)).astype(int)
    p = fit(x[:4000], y[:4000]).probabilities(x[4000:])
    assert auc(p, y[4000:]) > 0.8
    assert abs(p.mean() - y[4000:].mean()) < 0.05 and abs(p[p > 0.8].mean() - y[4000:][p > 0.8].mean()) < 0.05


def test_held_out_documents(spark, tables_dir):
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(documents, labels.where("doc_id % 5 != 0"), ["doc_id"])
    assert scored.count() == documents.count()
    rows = scored.join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert auc(np.array([r.score for r in rows]), np.array([r.quality for r in rows])) > 0.9


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, "a b", 1), (1, "a b", 1), (None, None, 2), (2, "", 3), (3, "#", None)], "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 1), (9, 0), (3, None)], "doc_id bigint, quality int")
    assert [r.score for r in score_quality(documents, labels, ["doc_id"]).collect()] == [1.0] * 5
    assert {r.score for r in score_quality(documents, labels.limit(0), ["doc_id"]).collect()} == {0.5}
    assert score_quality(documents.limit(0), labels, ["doc_id"]).count() == 0
    both = labels.withColumn("quality", F.col("doc_id").cast("int") % 2)
    assert all(0 <= r.score <= 1 for r in score_quality(documents, both, ["doc_id"]).collect())
