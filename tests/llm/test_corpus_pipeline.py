"""The whole pipeline over the smallest tables."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_clean_single_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small).collect()
    ids = {r["doc_id"] for r in out}
    assert len(ids) == len(out) and 0.5 * docs.count() < len(out) < docs.count()
    assert all(r["n_tokens"] == len(np.frombuffer(r["ids"], "<u4")) > 50 for r in out)


def test_stages_keep_columns_and_accept_empty_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns
    assert corpus_pipeline.encode_texts(spark, docs, small).count() == 0
