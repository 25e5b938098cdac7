from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from plandelta.llm.sharding import cut_points, shard_by_bytes


def smallest_capacity(sizes: list[int], n_shards: int) -> int:
    """Smallest largest part over all ways to cut the row, by dynamic programming."""
    best = [0] + [10**18] * len(sizes)
    for _ in range(n_shards):
        new = [0] * (len(sizes) + 1)
        for i in range(1, len(sizes) + 1):
            load, new[i] = 0, best[i]
            for j in range(i, 0, -1):
                load += sizes[j - 1]
                new[i] = min(new[i], max(load, best[j - 1]))
        best = new
    return best[-1]


@pytest.mark.parametrize("seed", range(4))
def test_cuts_are_the_best_there_are(spark, seed):
    r = random.Random(seed)
    sizes = [r.choice([1, 5, 30, 400 * (seed == 3) + 7]) for _ in range(40)]
    n = r.randint(2, 7)
    rows = spark.createDataFrame([([(i, s) for i, s in enumerate(sizes)],)], "cells array<struct<cell int, bytes long>>")
    cuts = rows.select(cut_points(F.col("cells"), n)).first()[0]
    ends = [0, *cuts, len(sizes)]
    parts = [sum(sizes[a:b]) for a, b in zip(ends, ends[1:])]
    assert len(parts) <= n and max(parts) == smallest_capacity(sizes, n)


def test_a_hot_text_leaves_no_shard_empty(spark):
    for place in (0, 700, 1999):
        sizes = [1000 if i == place else 1 for i in range(2000)]
        rows = spark.createDataFrame([(list(enumerate(sizes)),)], "cells array<struct<cell int, bytes long>>")
        ends = [0, *rows.select(cut_points(F.col("cells"), 24)).first()[0], len(sizes)]
        parts = sorted(sum(sizes[a:b]) for a, b in zip(ends, ends[1:]))
        assert len(parts) == 24 and parts[-1] == 1000 and parts[0] > 0 and parts[1] >= 80 and parts[-2] <= 95


def test_shards_keep_equal_texts_together_and_number_rows(spark):
    rows = [(i, f"text number {i} " + "x" * (i % 50)) for i in range(900)] + [(i, "copied text") for i in range(900, 1300)]
    rows += [(1300, None), (1301, ""), (None, "no id"), (7, "text number 7 " + "x" * 7), (1400, "é" * 30_000)]
    docs = spark.createDataFrame([(i, t, 99, "s") for i, t in rows], "doc_id long, text string, slot int, shard string")
    got = shard_by_bytes(docs, 6).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in got) == sorted((i is None, i or 0, t or "") for i, t in rows)
    assert all(r["size"] == len((r.text or "").encode()) + 8 for r in got)
    shards, where = {}, {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
        assert where.setdefault(r.text or "", r.shard) == r.shard
    assert set(shards) <= set(range(6))
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())
    assert shard_by_bytes(docs.where("false"), 6).count() == 0
