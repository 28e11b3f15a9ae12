import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet") if os.path.exists(f"{data_root}/odd") else spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    folder = f"{data_root}/sf0.001"
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0.9 * docs.count() < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    got = corpus_pipeline.run(spark, folder)
    assert 150 < got.count() <= 200 and got.where("NOT lossless").count() == 0
