"""Graph jobs against brute force; streaming jobs against the batch answer."""

from __future__ import annotations

import os
import tempfile

from plandelta.plans import catalogue, graphs
from plandelta.sources.exports import ExportSet


def test_title_clusters_brute_force(spark, sf01):
    import pandas as pd

    from plandelta.functions.text import course_key_loose

    x = ExportSet(spark, sf01)
    got = {r.title: (r.cluster, r.cluster_size) for r in graphs.course_title_clusters_job(spark, sf01).collect()}
    titles = set()
    for t, c in (("delivery_export", "course_title"), ("subject_tags", "university_course"), ("plan_courses", "course")):
        for v in pd.read_parquet(f"{sf01}/{t}.parquet")[c]:
            if v is not None and v.strip(" ") != "":
                titles.add(v.strip(" "))
    keys = {r.t: r.k for r in spark.createDataFrame([(t,) for t in titles], "t string")
            .select("t", course_key_loose("t").alias("k")).collect()}
    parent = {t: t for t in titles}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    items = sorted(titles)
    for i, a in enumerate(items):
        for b in items[i + 1:]:
            ka, kb = keys[a], keys[b]
            if not ka or not kb:
                continue
            short, long_ = sorted((ka, kb), key=len)
            if ka == kb or (long_.startswith(short) and len(short) >= 6):
                parent[find(a)] = find(b)
    comp: dict[str, list[str]] = {}
    for t in titles:
        comp.setdefault(find(t), []).append(t)
    want = {t: (min(m), len(m)) for m in comp.values() for t in m}
    assert got == want
    del x


def test_prerequisite_depth_brute_force(spark, sf01):
    cat = catalogue.course_catalogue_build_job(spark, sf01).collect()
    ids = {r.row_no: {i.strip() for i in r.course_ids.split(";") if i.strip()} for r in cat}
    needs = {r.row_no: {i.strip() for i in r.prereq_course_ids.split(";") if i.strip()} for r in cat}
    req = {b: {a for a in ids if a != b and needs[b] & ids[a]} for b in ids}
    memo: dict[int, object] = {}

    def depth(n, stack=()):
        if n in stack:
            return None
        if n in memo:
            return memo[n]
        if not req[n]:
            memo[n] = 0
            return 0
        ds = [depth(m, stack + (n,)) for m in req[n]]
        memo[n] = None if any(d is None for d in ds) else 1 + max(ds)
        return memo[n]

    got = {r.row_no: (r.direct, r.depth) for r in graphs.prerequisite_depth_job(spark, sf01).collect()}
    assert got == {n: (len(req[n]), depth(n)) for n in ids}
