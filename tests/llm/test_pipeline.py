import corpus_pipeline
from keelson.llm.exact_copies import exact_copies
from keelson.llm.leaks import document_leaks


def test_documents_pass_all_stages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    result = corpus_pipeline.run(spark, sf01)
    left = {r.doc_id for r in result.select("doc_id").collect()}
    assert result.count() == len(left) and set(result.columns) == {*docs.columns, "token_ids", "n_tokens"} - {"text"}
    texts = {r.text_sha256 for r in exact_copies(docs).filter("kept").collect()}
    assert 0.5 * len(texts) < len(left) < len(texts)
    assert not left & {r.doc_id for r in document_leaks(spark, sf01).collect()}


def test_stages_keep_columns_of_an_odd_table(spark, data_root, sf01):
    docs = spark.createDataFrame(
        [(1, None, None, "s", 0), (None, "a b c", "en", None, None), (2, "", "en", "s", 0), (2, "", "en", "s", 0)],
        spark.read.parquet(f"{sf01}/documents.parquet").schema)
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, sf01)
            assert out.columns == docs.columns and out.count() <= table.count()
        encoded = corpus_pipeline.STAGES[-1][1](spark, table, sf01)
        assert {(r.n_tokens, len(r.token_ids)) for r in encoded.filter("coalesce(lang, '') = '' or doc_id = 2").collect()} <= {(0, 0)}


def test_columns_of_any_name_pass_the_stages(spark, sf01):
    docs = spark.sql("""
        select id as doc_id, 'en' as lang, concat('a plain text number ', id div 2) as text, 1 as `no text`, 2 as `a.b`,
               map('k', id) as notes, 3 as `Toxicity`, 4 as leaks, 5 as `earlier leaks`, 6 as hash from range(6)""")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf01)
        assert out.columns == docs.columns
        assert {str(r[3:]) for r in out.collect()} <= {str(r[3:]) for r in docs.collect()}
