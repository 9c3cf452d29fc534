"""The corpus pipeline over a small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_run_through(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    first = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == first.columns, name
    encoded = corpus_pipeline.run(spark, small)
    assert encoded.columns == ["doc_id", "ids"]
    assert 0 < encoded.count() < 3 * first.count()
    assert encoded.where("size(ids) > 0").count() > 0
