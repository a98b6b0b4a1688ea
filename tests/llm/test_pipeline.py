"""The corpus pipeline on the smallest tables."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_documents_become_token_ids(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf0001)
    kept, total = found.count(), docs.count()
    assert 0.8 * total < kept <= total and found.where("n_tokens <> size(ids)").count() == 0
    # apart from hidden personal data, texts come back as they were
    same = found.join(docs.select("doc_id", F.col("text").alias("before")), "doc_id").where("text = before").count()
    assert same > 0.8 * kept
