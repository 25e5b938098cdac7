"""Cleaners against their reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from plandelta.plans import cleaners
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("clean_course_delivery", cleaners.clean_course_delivery_job, cleaners.CLEAN_COURSE_DELIVERY_SQL),
    ("clean_unit_schedule", cleaners.clean_unit_schedule_job, cleaners.CLEAN_UNIT_SCHEDULE_SQL),
    ("session_feedback_build", cleaners.session_feedback_build_job, cleaners.SESSION_FEEDBACK_SQL),
    ("instructor_sessions", cleaners.instructor_sessions_job, cleaners.INSTRUCTOR_SESSIONS_SQL),
    ("issues_build", cleaners.issues_build_job, cleaners.ISSUES_BUILD_SQL),
    ("designed_course_plan_build", cleaners.designed_course_plan_build_job, cleaners.DESIGNED_COURSE_PLAN_SQL),
    ("designed_sequence_build", cleaners.designed_sequence_build_job, cleaners.DESIGNED_SEQUENCE_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_cleaner_matches_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    rows = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(df, rows)


def test_mixed_dates(spark):

    from plandelta.functions.dates import mixed_ts

    rows = spark.createDataFrame(
        [("46046.395833",), ("23 Sept 2025, 15:30:00",), ("-",), ("",), (None,), ("45978",), ("31 Foo 2025, 10:00:00",)],
        "s string").select(mixed_ts("s").alias("t")).collect()
    got = [r.t for r in rows]
    assert got[0] == dt.datetime(2026, 1, 24, 9, 30, 0)
    assert got[1] == dt.datetime(2025, 9, 23, 15, 30)
    assert got[2] is None and got[3] is None and got[4] is None and got[6] is None
    assert got[5] == dt.datetime(1899, 12, 30) + dt.timedelta(days=45978)


def test_feedback_halves_meet_across_id_forms(spark):
    # made-up feedback rows for the test: one session written in three id forms
    scores = spark.createDataFrame(
        [("Campus A", "AB12-CD34", "T1", None, "10", "4.5", "4.0"),
         ("Campus A", "ef56", "T2", "u1", "5", "NA", "3")],
        "institute_name string, session_id string, session_title string, unit_ids string, total_feedbacks string,"
        " session_understanding_rating string, teaching_quality_rating string")
    comments = spark.createDataFrame(
        [("Campus A", "ab12cd34", "T1 (c)", None, "good", "", None),
         ("Campus A", "gh78", "T3", "u2", "ok", None, None)],
        "institute_name string, session_id string, session_title string, unit_ids string,"
        " positive_feedbacks string, neutral_feedbacks string, negative_feedbacks string")
    blank_q = spark.createDataFrame([("Campus A", "", "T9", None, "1", "5", "5")], scores.schema)
    blank_l = spark.createDataFrame([("Campus A", "", "T9 (c)", None, "x", None, None)], comments.schema)
    both = cleaners.session_feedback_build(scores.unionByName(blank_q), comments.unionByName(blank_l)).collect()
    out = {(r.session_id, r.session_title): r for r in both}
    assert len(both) == 5
    assert (None, "T9") in out and (None, "T9 (c)") in out
    assert out[(None, "T9")].positive_feedbacks is None and out[(None, "T9 (c)")].total_feedbacks is None
    del out[(None, "T9")], out[(None, "T9 (c)")]
    assert set(out) == {("ab12cd34", "T1"), ("ef56", "T2"), ("gh78", "T3")}
    assert out[("ab12cd34", "T1")].positive_feedbacks == "good"
    assert out[("ab12cd34", "T1")].neutral_feedbacks is None
    assert out[("gh78", "T3")].total_feedbacks is None


def test_section_list_explodes_trimmed(spark):
    schedule = spark.createDataFrame(
        [("C", "A, B,, C ", "Semester 1", "s1", "u1", "LECTURE", None), ("C", None, "Semester 1", "s2", "u2", "LAB", None)],
        "institute_name string, batch_section_name string, semester string, session_id string, unit_id string,"
        " session_type string, start_ts timestamp_ntz")
    got = sorted(r.section for r in cleaners.delivered_sections(schedule).collect())
    assert got == ["A", "B", "C"]
