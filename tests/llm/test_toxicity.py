from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from plandelta.llm.toxicity import held_out, toxicity_scores


def test_held_out_labels(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = toxicity_scores(docs, labels).join(labels, "doc_id").where(held_out(F.col("doc_id")))
    rows = scored.select("score", "toxic").collect()
    toxic, clean = [r.score for r in rows if r.toxic == 1], [r.score for r in rows if r.toxic == 0]
    assert sum(s >= 0.7 for s in toxic) >= 0.8 * len(toxic) > 10
    assert sum(s < 0.7 for s in clean) >= 0.97 * len(clean) > 50


def made_up_rows(n: int = 240) -> list[tuple]:
    """Made-up documents; every sixth holds an invented insult with a new ending each time."""
    r = random.Random(2)
    plain = ["".join(r.choice("aeioklmnrst") for _ in range(r.randint(3, 8))) for _ in range(300)]
    return [(i, " ".join([*r.choices(plain, k=40), *(["grumbl" + r.choice(plain) for _ in range(3)] if i % 6 == 0 else [])]), int(i % 6 == 0)) for i in range(n)]


def test_new_endings_of_a_known_beginning(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string").repartition(3)
    labels = spark.createDataFrame([(i, x, 1) for i, _, x in rows], "doc_id long, toxic int, text int")
    got = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert all((got[i] >= 0.7) == bool(x) for i, _, x in rows)


@pytest.mark.parametrize("labels,want", [([], 0.5), ([(1, 0), (4, 0)], 0.01)])
def test_odd_tables(spark, labels, want):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, "words"), (3, None), (4, ""), (5, "?!")], "doc_id long, text string")
    got = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(got) == 6 and all(abs(r.score - want) < 0.01 for r in got)
    assert toxicity_scores(docs.where("false"), spark.createDataFrame(labels, "doc_id long, toxic int")).count() == 0
