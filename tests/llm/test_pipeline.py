import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf001).cache()
        assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()
    packed = {i for r in corpus_pipeline.run(spark, sf001).collect() for i in r.doc_ids}
    assert packed == ids


def test_documents_without_text_are_not_packed(spark, odd_docs, sf001):
    left = corpus_pipeline.drop_boilerplate_lines(spark, odd_docs, sf001)
    assert left.columns == odd_docs.columns and left.count() == 8


def test_empty_documents_pass_all_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0
