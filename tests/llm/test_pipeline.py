from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_on_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    blank = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", "s", 0)], docs.schema)
    now = docs.unionByName(docs.limit(5)).unionByName(blank).persist()
    left = [now.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, sf01).persist()
        assert now.columns == COLUMNS
        left.append(now.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4]
    assert now.where(F.col("text").rlike('(?i)token = "[0-9a-f]{40}"')).count() == 0
    assert now.select("doc_id").distinct().count() == left[-1]
    good = spark.read.parquet(os.path.join(sf01, "labels.parquet")).where("quality = 1").join(docs, "doc_id").where("size(split(text, ' ')) > 120")
    kept = corpus_pipeline.keep_prose(spark, docs, sf01).join(good.select("doc_id"), "doc_id").count()
    assert kept >= 0.97 * good.count()


def test_run(spark, sf001):
    done = corpus_pipeline.run(spark, sf001)
    assert done.count() > 0 and done.where("not intact or n_tokens != size(ids)").count() == 0
