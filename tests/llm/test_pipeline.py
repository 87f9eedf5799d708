"""The corpus pipeline from documents to token ids."""

import corpus_pipeline


def test_pipeline_round_trip(spark, medium_dir):
    result = corpus_pipeline.run(spark, medium_dir)
    assert result.where("NOT round_trip").isEmpty()
    assert result.select("doc_id").distinct().count() > 500


def test_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_dir).columns == docs.columns
