"""All passwords, tokens and keys in this file are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import jobs, secret_scan
from cartwheel.llm.secret_scan import BEGIN, INSIDE, OUTSIDE, Tagger, find_secrets, train

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def expected(text):
    """Matches of the three patterns, in order."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


ODD = [
    None, "", " ", "\n", "token", "token = ", 'token = "abc"', "token=abcdef", "TOKEN : 'AbC+/_.=-9'", "é ü ñ api_key: ключ apikey=12345é",
    "ſecret = abcdefgh toKen = abcdefgh", "secret:token:abcdefg", "passwordpasswd==secret=x", "AKIA" + "A" * 15, "xAKIA" + "B7" * 8 + "é",
    "AKIAAKIA" + "0" * 11 + "a", "0123456789abcdef01234567", "0123456789abcdef0123456", "ü" * 9 + "token = " + "0f" * 20 + "\ntoken\n= abcdefgh",
    "token = " + "0f" * 20, "token = " + "0f" * 20, "word " * 30_000 + "secret = endofthetext",
]


def spans(df):
    return {r.doc_id: [tuple(x) for x in r.spans] for r in df.collect()}


def test_patterns_on_odd_rows(spark):
    rows = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(ODD)], "doc_id bigint, text string, spans int, secret int").repartition(3)
    assert spans(find_secrets(rows, None, ["doc_id"])) == {i: expected(t) for i, t in enumerate(ODD)}
    # A tagger adds to the matches and takes none away.
    tagged = spans(find_secrets(rows, train(rows), ["doc_id"]))
    assert {i: [x for x in found if x[0] != "tagged"] for i, found in tagged.items()} == {i: expected(t) for i, t in enumerate(ODD)}


def test_no_secrets_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "nothing here"), (2, None)], "doc_id bigint, text string")
    assert train(rows) is None and train(rows.limit(0)) is None
    assert spans(find_secrets(rows, None, ["doc_id"])) == {1: [], 2: []}
    assert spans(find_secrets(rows.limit(0), None, ["doc_id"])) == {}


def test_viterbi_finds_the_best_of_all_taggings():
    rng = np.random.default_rng(0)
    scores, transitions = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    first, size = np.array([4, 0, 3]), np.array([5, 3, 1])
    tags = secret_scan.viterbi(scores, transitions, first, size)
    for begin, n in zip(first, size):
        ways = [way for way in itertools.product(range(3), repeat=int(n))
                if way[0] != INSIDE and (OUTSIDE, INSIDE) not in zip(way, way[1:])]
        best = max(ways, key=lambda way: sum(scores[begin + i, x] for i, x in enumerate(way)) + sum(transitions[a, b] for a, b in zip(way, way[1:])))
        assert tuple(tags[begin : begin + n]) == best
    assert {BEGIN, INSIDE, OUTSIDE} == {0, 1, 2}


def test_finds_secrets_that_no_pattern_does(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/../sf0.1/documents.parquet").select("doc_id", "text")
    tagger = train(documents, sample=300)
    assert isinstance(tagger, Tagger)
    new = 'Some words before. It says auth = "9f86d081884c7d659a2fea" here.'
    assert spans(find_secrets(spark.createDataFrame([(1, new)], "doc_id bigint, text string"), tagger, ["doc_id"])) == {1: [("tagged", 27, 57)]}
    # Texts without a match are prose, and so are left alone.
    found = spans(find_secrets(documents.where("doc_id % 5 = 1"), tagger, ["doc_id"]))
    assert sum(any(x[0] == "tagged" for x in s) for s in found.values()) <= 0.002 * len(found)


def test_digests_of_the_job(spark, tmp_path):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.document_secrets(spark, str(tmp_path)).collect():
        base = expected(ODD[row.doc_id])
        places = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(x[0] == kind for x in base) for kind in ("assign", "access", "hex"))
        assert row.base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()
        assert [x for x in row.spans.split(",") if x and not x.startswith("tagged")] == places


def test_patterns_on_stored_texts(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").where(F.col("text").isNotNull())
    assert spans(find_secrets(documents, None, ["doc_id"])) == {r.doc_id: expected(r.text) for r in documents.collect()}
