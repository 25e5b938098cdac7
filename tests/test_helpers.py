"""Small operators: folder registration, header renaming, malformed-line report,
readability sweep, column pickers, one-pass rollups and sheet merging."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F


def test_register_folder_and_sweep(spark, odd):
    from plandelta.plans.quality import readability_sweep
    from plandelta.sources.exports import register_folder

    listing = {r.name: r.format for r in register_folder(spark, odd).collect()}
    assert listing["delivery_export"] == "parquet"
    assert spark.table("campuses").count() == spark.read.parquet(f"{odd}/campuses.parquet").count()
    folder = tempfile.mkdtemp(prefix="sweep-")
    with open(os.path.join(folder, "broken.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    with open(os.path.join(folder, "ok.csv"), "w") as fh:
        fh.write("a,b\n1,2\n3,4\n")
    got = {os.path.basename(r.path): (r.rows, r.error is None) for r in readability_sweep(spark, folder).collect()}
    assert got == {"broken.parquet": (None, False), "ok.csv": (2, True)}


def test_snake_case_and_malformed(spark):
    from plandelta.sources.exports import malformed_line_count, snake_case_columns

    df = spark.createDataFrame([(1, 2, 3)], "`Institute Name` int, `Session Start DateTime` int, `Course Name` int")
    assert snake_case_columns(df, drop=("course_name",)).columns == ["institute_name", "session_start_datetime"]
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("a,b\n1,2\n3,4,5\n6,7\n")
    r = malformed_line_count(spark, folder, ["a", "b"]).first()
    assert (r.lines, r.malformed) == (3, 1)


def test_column_pickers(spark):
    from plandelta.functions.text import first_filled, join_filled, name_suffix_strip

    df = spark.createDataFrame([("  ", "x", "Page one", "", "Page three", "Python Course Contents")],
                               "Title string, TITLE2 string, page_1 string, page_2 string, page_3 string, t string")
    r = df.select(first_filled(df.columns, "title", "title2").alias("f"),
                  join_filled(["page_1", "page_2", "page_3"]).alias("j"), name_suffix_strip("t").alias("s")).first()
    assert (r.f, r.j, r.s) == ("x", "Page one\n\nPage three", "Python")


def test_one_pass_rollups_equal_single_grains(spark, sf01):
    from plandelta.plans.performance import perf_rollup, perf_rollups
    from plandelta.sources.exports import ExportSet

    perf = ExportSet(spark, sf01).performance
    allg = perf_rollups(perf)
    for grain, keys in (("college", ["institute_name", "semester"]), ("section", ["institute_name", "semester", "section"])):
        one = perf_rollup(perf, grain)
        part = allg.where(F.col("grain") == grain).select(*one.columns)
        assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0


def test_sheet_with_supplement(spark, sf01):
    from plandelta.plans.catalogue import subject_tags_supplement_build_job, subject_tags_with_supplement
    from plandelta.sources.exports import ExportSet

    x = ExportSet(spark, sf01)
    sup = subject_tags_supplement_build_job(spark, sf01)
    merged = subject_tags_with_supplement(x.subject_tags, sup)
    assert merged.count() == x.subject_tags.distinct().count() + sup.where("status = 'tagged'").select(
        *x.subject_tags.columns).distinct().exceptAll(x.subject_tags.distinct()).count()


def test_fill_down_across_ranges(spark):
    import random

    from plandelta.operators.ordered import fill_down

    random.seed(7)
    rows, last, want = [], None, {}
    for pos in range(1, 400):
        v = f"h{pos}" if random.random() < 0.05 else None
        last = v if v is not None else last
        rows.append((pos, v))
        want[pos] = last
    df = spark.createDataFrame(rows, "pos long, v string")
    got = {r.pos: r.f for r in fill_down(df, "pos", "v", "f", range_width=16).collect()}
    assert got == want
