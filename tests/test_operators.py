"""Operators: prefix and containment pairs, null-safe joins, materialisation."""

from __future__ import annotations

from pyspark.sql import functions as F

from plandelta.operators.joins import contained_pairs, containment_pairs, join_null_safe, prefix_pairs, sequences
from plandelta.session import materialise, saved_view


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_containment_pairs_brute_force(spark):
    keys_a = ["data", "structures", "webapp2", "x", "mathematics", "theory"]
    keys_b = ["datastructures", "web", "webapp", "math", "mathematics", "graph theory"]
    a, b = spark.createDataFrame([(k,) for k in keys_a], "ka string"), spark.createDataFrame([(k,) for k in keys_b], "kb string")
    pairs = containment_pairs(a, b, "ka", "kb", min_shorter=4)
    assert {(r.ka, r.kb) for r in pairs.collect()} == {(x, y) for x in keys_a for y in keys_b if min(len(x), len(y)) >= 4 and (x in y or y in x)}
    assert "NestedLoop" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_containment_with_a_very_long_title(spark):
    long_title = " ".join(f"part {i} of {i * 7919 % 1000}" for i in range(400))[:5000]
    assert spark.range(1).select(F.size(sequences(F.lit(long_title), 4))).first()[0] <= len(long_title)
    titles = [long_title, "part 1", "part 12 of ", "(data) [x]", "(data", "data", "dat", "dada", "aaaaaa", "aaaa", "naïve 🙂🙂 title", "🙂🙂 t", "a\nb\nc"]
    a = spark.createDataFrame([(t, "_") for t in [*titles, "part 1", None]], "title string, _seq string")
    parts = a.select(F.col("title").alias("part"))
    got = [(r.title, r.part) for r in contained_pairs(a, parts, "title", "part", 4).collect()]
    assert sorted(got) == sorted((x, y) for x in titles for y in titles if len(y) >= 4 and y in x)


def test_saved_view_follows_its_inputs(spark, tmp_path):
    source, built = str(tmp_path / "numbers.parquet"), []

    def build():
        built.append(1)
        return spark.read.parquet(source).selectExpr("id * 2 as twice")

    for n, want in ((3, 1), (3, 1), (5, 2)):
        if want > len(built):
            spark.range(n).write.mode("overwrite").parquet(source)
        assert saved_view(spark, "twice", [source], build).count() == n and len(built) == want
    folder = tmp_path.__class__(saved_view(spark, "twice", [source], build).inputFiles()[0].removeprefix("file://")).parent
    assert len([p for p in folder.parent.iterdir() if p.name.startswith("table-")]) == 1  # the outdated one is gone


def test_prefix_pairs_brute_force(spark):
    keys_a = ["data", "datastruct", "web", "webapp2", "x", "mathematics"]
    keys_b = ["datastructures", "web", "webapp", "math", "mathematics", "y"]
    a = spark.createDataFrame([("g", k) for k in keys_a], "g string, ka string")
    b = spark.createDataFrame([("g", k) for k in keys_b] + [("h", "data")], "g string, kb string")
    got = {(r.ka, r.kb) for r in prefix_pairs(a, b, ["g"], "ka", "kb").collect()}
    want = {(x, y) for x in keys_a for y in keys_b if x.startswith(y) or y.startswith(x)}
    assert got == want
    got6 = {(r.ka, r.kb) for r in prefix_pairs(a, b, ["g"], "ka", "kb", min_shorter=6).collect()}
    assert got6 == {(x, y) for x, y in want if min(len(x), len(y)) >= 6}


def test_join_null_safe_matches_null_groups(spark):
    left = spark.createDataFrame([("a", None, 1), ("a", "s1", 2)], "i string, s string, v int")
    right = spark.createDataFrame([("a", None, 10), ("a", "s1", 20)], "i string, s string, w int")
    got = sorted(((r.s, r.v, r.w) for r in join_null_safe(left, right, ["i", "s"]).collect()),
                 key=lambda t: (t[0] is not None, t[0] or ""))
    assert got == [(None, 1, 10), ("s1", 2, 20)]


def test_materialise_keeps_rows(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    back = materialise(df, "unit_test_rows")
    assert sorted(r.x for r in back.collect()) == [i * 2 for i in range(100)]
    assert "Range" not in _plan(back)
