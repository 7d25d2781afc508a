"""The corpus pipeline from raw documents to token ids."""

from __future__ import annotations

import hashlib
import os

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.materialise(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] >= counts[1] >= counts[2] == counts[3] and counts[4] == counts[5] > 0
    assert docs.filter("n_tokens = 0").count() == 0
    texts = {hashlib.sha256(r.text.encode()).hexdigest() for r in before.select("text").collect()}
    assert {r.text_sha256 for r in docs.select("text_sha256").collect()} == texts


def test_no_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialise(stage(spark, docs, data_root), "stage")
    assert docs.count() == 0


def test_encoder_and_decoder_never_share_a_task(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plan = corpus_pipeline.token_ids(spark, docs, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
