"""The corpus pipeline on small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_lose_what_they_should(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert 0.5 * before < docs.count() < before


def test_run_returns_tokens(spark, small_tables):
    tokens = corpus_pipeline.run(spark, small_tables)
    assert tokens.filter("n_tokens != size(token_ids)").count() == 0 < tokens.count()


def test_odd_documents_in_every_stage(spark, small_tables):
    rows = [(-1, None), (-2, ""), (-3, " \n"), (-4, "long " * 60_000), (-5, "one two three"), (-5, "one two three"), (-6, "Mr Smith")]
    rows = [(i, text, None, None, len(text or ""), 0.5, {"a": 1}, "kept") for i, text in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity double, "
                                       "replaced map<string,int>, node string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, small_tables)
        assert made.columns == docs.columns and stage(spark, docs.limit(0), small_tables).count() == 0, name
        got = sorted((r.doc_id, r.toxicity, r.node, dict(r.replaced)) for r in made.collect())
        assert got == sorted((r[0], 0.5, "kept", {"a": 1}) for r in rows), name
    tokens = corpus_pipeline.encode(spark, docs, small_tables)
    assert {r.doc_id: r.n_tokens > 0 for r in tokens.collect()} == {-1: False, -2: False, -3: True, -4: True, -5: True, -6: True}
    assert corpus_pipeline.encode(spark, docs.limit(0), small_tables).count() == 0
