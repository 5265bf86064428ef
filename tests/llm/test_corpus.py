"""All stages of corpus preparation on the small documents table."""

import corpus_pipeline


def test_stages_keep_columns_and_encode(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    encoded = corpus_pipeline.run(spark, small_tables)
    assert 0.6 * docs.count() < encoded.select("doc_id").distinct().count() <= docs.count()
    assert encoded.where("length(ids) <> 4 * n_tokens").count() == 0
