"""Catalogue and content jobs against their reference SQL, plus key laws."""

from __future__ import annotations

import pytest

from plandelta.plans import catalogue
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("content_build", catalogue.content_build_job, catalogue.CONTENT_BUILD_SQL),
    ("content_all", catalogue.content_all_job, catalogue.CONTENT_ALL_SQL),
    ("content_inventory", catalogue.content_inventory_job, catalogue.CONTENT_INVENTORY_SQL),
    ("course_catalogue_build", catalogue.course_catalogue_build_job, catalogue.COURSE_CATALOGUE_SQL),
    ("content_by_course", catalogue.content_by_course_job, catalogue.CONTENT_BY_COURSE_SQL),
    ("course_keys", catalogue.course_keys_job, catalogue.COURSE_KEYS_SQL),
    ("noise_title_filter", catalogue.noise_title_filter_job, catalogue.NOISE_TITLE_FILTER_SQL),
    ("subject_content", catalogue.subject_content_job, catalogue.SUBJECT_CONTENT_SQL),
    ("content_gap", catalogue.content_gap_job, catalogue.CONTENT_GAP_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    rows = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(df, rows)


def test_course_key_laws(spark):
    from pyspark.sql import functions as F

    from plandelta.functions.text import course_key, course_key_loose

    titles = ["Mathematics for Data Science", "Mathematics for Data Science - I", "mathematics_for data science 1",
              "Web Application Development 1", "Web Application Development 2", "  DBMS : II ", "dbms 2", ""]
    df = spark.createDataFrame([(t,) for t in titles], "t string").select(
        "t", course_key("t").alias("k"), course_key_loose("t").alias("kl"))
    k = {r.t: r.k for r in df.collect()}
    assert k[titles[0]] == k[titles[1]] == k[titles[2]]
    assert k[titles[3]] != k[titles[4]]
    assert k[titles[5]] == k[titles[6]] == "dbms2"
    assert k[""] == ""
    assert df.where(F.col("kl").rlike("[^a-z0-9]")).count() == 0


def test_options_never_raw_json(spark, sf01):
    content = catalogue.content_build_job(spark, sf01)
    assert catalogue.raw_json_leaks(content).count() == 0


def test_noise_filter_keeps_curriculum(spark):
    from plandelta.functions.text import is_curriculum

    rows = spark.createDataFrame([("Database Management Systems",), ("Mid Term ASSESSMENT",), ("Orientation Week",),
                                  (None,), ("Foreign Language - German",)], "t string")
    got = [r[0] for r in rows.select(is_curriculum("t")).collect()]
    assert got == [True, False, False, False, False]


def test_supplement_skips_listed_names(spark, sf01):
    from pyspark.sql import functions as F

    from plandelta.functions.text import course_key, crosswalk_key
    from plandelta.sources.exports import ExportSet

    x = ExportSet(spark, sf01)
    sup = catalogue.subject_tags_supplement_build_job(spark, sf01)
    listed = x.subject_tags.select("institute_name", crosswalk_key("university_course").alias("k")).distinct()
    listed_ck = x.subject_tags.select("institute_name", course_key("university_course").alias("ck")).distinct()
    s = sup.withColumn("k", crosswalk_key("university_course")).withColumn("ck", course_key("university_course"))
    assert s.join(listed, ["institute_name", "k"]).count() == 0
    assert s.join(listed_ck, ["institute_name", "ck"]).count() == 0
    tags = {r[0] for r in x.subject_tags.select("subject_tag").distinct().collect()}
    assert {r[0] for r in sup.where("status = 'tagged'").select("subject_tag").distinct().collect()} <= tags
    assert sup.where((F.col("status") == "tagged") != F.col("subject_tag").isNotNull()).count() == 0
    assert s.groupBy("institute_name", "semester", "k").count().where("count > 1").count() == 0


def test_alias_patch(spark, sf01):
    from plandelta.sources.exports import ExportSet

    x = ExportSet(spark, sf01)
    xw = catalogue.course_crosswalk_build(x.catalogue, x.delivery_export, x.content_items)
    aliases = spark.createDataFrame([("Totally Unknown Course", "Data Structures and Algorithms"),
                                     ("Backend Services using Node", "Backend Services with Node"),
                                     ("Nothing", "Not A Catalogue Course")],
                                    "raw_title string, catalogue_course_title string")
    patched = catalogue.crosswalk_alias_patch(xw, x.catalogue, aliases)
    inserted = patched.where("layer = 'alias'").collect()
    assert [r.raw_title for r in inserted] == ["Totally Unknown Course"]
    assert patched.where("layer != 'alias'").count() == xw.count()
    keep = {(r.layer, r.course_key): r.match_status for r in xw.collect()}
    for r in patched.where("layer != 'alias'").collect():
        assert r.match_status == keep[(r.layer, r.course_key)] or (
            keep[(r.layer, r.course_key)] == "unmapped" and r.match_status == "alias")


def test_course_content_from_workbooks(spark):
    # made-up workbook rows
    head = ["Unit ID ", "READING MATERIAL CONTENT 1 (PAGE 1)", "Topic Name", "Reading Material Content 2 (Page 2)", "Reading Material Name"]
    quiz = ["Available_options", " content", "Correct_answer", "Course Title", "Module Name"]
    rows = [(3, "a/Optics Course Content.xlsx", "Repository", ["", " two ", "Light", "", "R2"]), (1, "a/Optics Course Content.xlsx", "Repository", head),
            (2, "a/Optics Course Content.xlsx", "Repository", ["u1", "one", None, "more"]), (4, "a/Optics Course Content.xlsx", "Repository", []),
            (5, "b/Heat.xlsx", "Classroom Quiz JSON", quiz), (6, "b/Heat.xlsx", "Classroom Quiz JSON", ['[{"content": " A "}, {"content": "B"}]', "<p>Why?</p>", '[{"content": "A"}]']),
            (7, "b/Heat.xlsx", "Classroom Quiz JSON", ['[{"content": "A', "How?", " B ", "Thermal physics", "M"]), (8, "b/Heat.xlsx", "Change log", quiz), (9, "b/Heat.xlsx", "Change log", ["", "no"])]
    sheets = spark.createDataFrame(rows, "row_id long, workbook string, sheet string, cells array<string>")
    assert sorted(map(tuple, catalogue.course_content_build(sheets).collect())) == [
        (2, "reading", "Optics", "", "u1", "one\n\nmore", "", ""), (3, "reading", "Optics", "Light", "R2", "two", "", ""),
        (6, "classroom_quiz", "Thermal physics", "", "", "Why?", "A | B", "A"), (7, "classroom_quiz", "Thermal physics", "M", "", "How?", "", "B")]
