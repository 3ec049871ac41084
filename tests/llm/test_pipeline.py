"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    total, result = docs.count(), corpus_pipeline.run(spark, root)
    assert 0.8 * total <= result.count() <= total
    assert result.select("doc_id").distinct().count() == result.count()
