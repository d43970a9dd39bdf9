import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import gru, language_model
from cartwheel.llm.language_model import score_texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, training):
    """Tokens, known tokens, training tokens and the score by counts alone."""
    counts = Counter(w for _, text in training for w in [*words(text), None])
    total, base = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    return {key: (len(t), sum(counts[w] > 0 for w in t), total, pytest.approx(sum(log10((counts[w] + 0.1) / base) for w in t)))
            for key, text in documents for t in [[*words(text), None]]}


def test_slopes_equal_differences():
    rng = np.random.default_rng(0)
    weights = {k: rng.normal(0, 0.3, x.shape) for k, x in gru.fresh(gru.CLASSES * gru.WIDTH).items()}
    tokens, bounds = rng.integers(0, 200, 24), np.array([0, 9, 16, 24])
    trainer = gru.Trainer(weights, 0.0)
    trainer.learn(tokens, bounds)
    # One window covers these texts; the first moments hold a tenth of the mean slopes.
    slopes = {k: m * 10 * len(tokens) for k, (m, _) in trainer.moments.items()}
    for name, at in [("state", (3, 5)), ("state", (2, 40)), ("class", (1, 2)), ("word_bias", (0, 7)), ("token", (int(tokens[2]), 20)), ("token", (0, 3))]:
        ahead, behind = ({k: x.copy() for k, x in weights.items()} for _ in range(2))
        ahead[name][at] += 1e-3
        behind[name][at] -= 1e-3
        change = (gru.log_likelihoods(ahead, tokens, bounds).sum() - gru.log_likelihoods(behind, tokens, bounds).sum()) / 2e-3
        assert slopes[name][at] == pytest.approx(change, rel=0.02, abs=1e-3)


def test_held_out_documents_beat_the_counts(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN", 20_000)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.col("doc_id") % 10 == 0
    rows = score_texts(documents, documents.where(~held_out), ["doc_id"]).collect()
    everything = [tuple(r) for r in documents.collect()]
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == expected(everything, [r for r in everything if r[0] % 10])
    apart = [r for r in rows if r.doc_id % 10 == 0]
    assert sum(r.score for r in apart) > 0.95 * sum(r.base_score for r in apart)
    assert np.mean([r.score > r.base_score for r in apart]) > 0.8


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, word int"
    documents = [(1, "A b a", 0), (1, "A b a", 0), (2, None, 0), (3, "", 0), (None, "new", 0)]
    df = spark.createDataFrame(documents, schema)
    for training in (df.where("doc_id < 3"), df.limit(0)):
        rows = score_texts(df, training, ["doc_id"]).collect()
        assert len(rows) == 5
        result = expected([r[:2] for r in documents], [(r.doc_id, r.text) for r in training.collect()])
        assert all((r.n_tokens, r.n_known, r.train_tokens, r.base_score) == result[r.doc_id] for r in rows)
        assert all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_texts(df.limit(0), df, ["doc_id"]).count() == 0
