from __future__ import annotations

import os
import zlib

from pyspark.sql import functions as F

from plandelta.llm.rules import train_rules
from plandelta.llm.scoring import STATISTICS, held_out, quality_scores, text_statistics


def test_statistics(spark):
    docs = spark.createDataFrame([(1, "Go go go\n#1! É", "x"), (2, None, "x"), (3, " ", "x"), (4, "a b " * 50_000, "x")], "doc_id long, text string, digits string")
    got = {r.doc_id: r for r in text_statistics(docs).collect()}
    one = got[1]
    assert (one.n_words, one.symbols, one.capitals, one.digits, one.stops, one.distinct_words, one.echoes) == (5, 1 / 14, 2 / 14, 1 / 14, 1 / 14, 0.8, 0.2)
    assert [got[2][c] for c in STATISTICS] == [0.0] * len(STATISTICS)
    assert got[3].n_words == 0 and got[4].n_words == 100_000


def test_rules_find_a_conjunction(spark):
    rows = [(float(a), float(b), int(a > 4 and b <= 3)) for a in range(10) for b in range(10)] * 5
    table = spark.createDataFrame(rows, "a double, b double, label int")
    model = train_rules(table, ["a", "b"], penalty=0.001)
    wrong = table.where((model.score() >= 0.5).cast("int") != F.col("label")).count()
    assert wrong == 0 and model.weights
    assert train_rules(table.where("label = 1"), ["a", "b"]).score() is not None
    assert train_rules(table.where("false"), ["a", "b"]).intercept == 0


def test_held_out_accuracy(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    odd = spark.createDataFrame([(None, "text without id"), (10**9, ""), (10**9 + 1, None)], "doc_id long, text string")
    scores, _ = quality_scores(docs.select("doc_id", "text").unionByName(odd), labels)
    assert scores.count() == docs.count() + 3 and scores.where("score is null or score not between 0 and 1").count() == 0
    tested = scores.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select("doc_id", "score", "quality").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in tested)
    assert sum((r.score >= 0.3) == r.quality for r in tested) >= 0.9 * len(tested)


def test_a_small_share_of_many_labels_still_trains(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'good plain words', '#### $$$$') as text", "int(id % 2 = 0) as quality")
    scores, model = quality_scores(docs, docs, max_rows=20)
    assert model.weights or model.intercept
    tested = scores.join(docs, "doc_id")
    assert tested.where((F.col("score") >= 0.5).cast("int") != F.col("quality")).count() == 0
