import corpus_pipeline


def test_stages_on_stored_tables(spark, small_tables_dir):
    documents = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, small_tables_dir)
    assert kept.columns == [*documents.columns, "mix_position", "mix_balanced"]
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.7 * documents.count() < len(ids) < documents.count()


def test_what_each_stage_drops(spark, tmp_path):
    # Texts made up for the test.
    spark.createDataFrame([(1, "which of these ten words of the test are secret ones now"), (2, "the"), (3, "Own text"), (4, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    body = " ".join(f"word{i}" for i in range(80))
    passage = "A passage that comes again and again. It has more than two sentences. This is the third of them. "
    rows = [(1, body + " end."), (2, body + " end!"), (3, passage + "Own text of three" + " goes on here" * 9), (4, passage + "Own text of four" + " has other words" * 9), (5, passage),
            (6, "So which of these ten words of the test are secret ones now?"), (7, " 12 | 34"), (8, None), (9, ""), (10, "A short clean text.")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, lang_pred int, spans int, _gone int"
    documents = spark.createDataFrame([(i, t, "en", "a" if i % 2 else None, len(t or ""), 0, 0, 0, 0) for i, t in rows], schema)
    left = []
    for _, stage in corpus_pipeline.STAGES:
        documents = stage(spark, documents, str(tmp_path)).cache()
        left.append(sorted(r.doc_id for r in documents.collect()))
    assert left == [[1, 2, 3, 4, 5, 6, 10], [1, 3, 4, 5, 6, 10], [1, 3, 4, 6, 10], [1, 3, 4, 10], [1, 3, 4, 10]]
    assert {r.doc_id: (r.text, r.n_chars) for r in documents.collect()}[4] == ("Own text of four" + " has other words" * 9, 160)


def test_no_documents(spark, small_tables_dir):
    documents = spark.read.parquet(f"{small_tables_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, small_tables_dir).count() == 0
