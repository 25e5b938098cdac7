"""Delivery products against their reference SQL, plus grain laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plandelta.plans import delivery
from plandelta.sources.exports import ExportSet
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("session_link", lambda s, d: ExportSet(s, d).link, delivery.SESSION_LINK_SQL),
    ("college_summary", delivery.college_summary_job, delivery.COLLEGE_SUMMARY_SQL),
    ("academic_plan_derived", delivery.academic_plan_derived_job, delivery.ACADEMIC_PLAN_DERIVED_SQL),
    ("feedback_summary", delivery.feedback_summary_job, delivery.FEEDBACK_SUMMARY_SQL),
    ("link_precision_mix", delivery.link_precision_mix_job, delivery.LINK_PRECISION_MIX_SQL),
    ("link_rate_check", delivery.link_rate_check_job, delivery.LINK_RATE_CHECK_SQL),
    ("unlinked_diagnosis", delivery.unlinked_diagnosis_job, delivery.UNLINKED_DIAGNOSIS_SQL),
    ("instructor_delivery", delivery.instructor_delivery_job, delivery.INSTRUCTOR_DELIVERY_SQL),
    ("instructor_weekly_load", delivery.instructor_weekly_load_job, delivery.INSTRUCTOR_WEEKLY_LOAD_SQL),
    ("unmapped_courses_report", delivery.unmapped_courses_report_job, delivery.UNMAPPED_COURSES_SQL),
    ("alignment_scorecard", delivery.alignment_scorecard_job, delivery.ALIGNMENT_SCORECARD_SQL),
    ("lowest_rated_sessions", delivery.lowest_rated_sessions_job, delivery.LOWEST_RATED_SESSIONS_SQL),
    ("course_sessions", delivery.course_sessions_job, delivery.COURSE_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_product_matches_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    rows = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(df, rows)


def test_session_link_keeps_grain(spark, sf01):
    x = ExportSet(spark, sf01)
    assert x.link.count() == x.delivery.count()
    bad = x.link.where((F.col("link_precision") == "none") == F.col("linked")).count()
    assert bad == 0


def test_lowest_rated_are_lowest(spark, sf01):
    x = ExportSet(spark, sf01)
    low = delivery.lowest_rated_sessions(x.link, x.feedback)
    counts = low.groupBy("institute_name", "semester").count().collect()
    assert all(r["count"] <= 10 for r in counts)
    summary = {(r.institute_name, r.semester): r.rated_rows for r in delivery.feedback_summary(x.link, x.feedback).collect()}
    assert {k for k in [(r.institute_name, r.semester) for r in counts]} <= set(summary)


@pytest.fixture
def without_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def small_bridge(spark):
    """Bridge of a few made-up rows: exact minute, same day, other day, unscheduled, untitled."""
    delivery_rows = spark.sql("""
        SELECT 'A' institute_name, semester, 'C' course_title, title session_title, 'LECTURE' session_type, 'I' instructor_name, 'TECH' instructor_category,
               'PENDING' session_status, section section_name, CAST(start AS timestamp_ntz) start_ts, CAST(start AS timestamp_ntz) end_ts, start IS NOT NULL is_scheduled
        FROM VALUES ('S1', ' Loops ', 'minute', '2025-01-06 10:00:30'), ('S1', 'loops', 'day', '2025-01-06 15:00:00'), (NULL, 'Loops', 'minute2', '2025-01-06 10:00:00'),
                    ('S1', 'Loops', 'other day', '2025-01-07 10:00:00'), ('S1', 'Loops', 'unscheduled', NULL), ('S1', 'Loops', 'unscheduled', NULL),
                    ('S1', NULL, 'untitled', '2025-01-06 10:00:00') AS t(semester, title, section, start)""")
    schedule = spark.sql("""
        SELECT 'A' institute_name, 'Loops' session_title, id session_id, 'u' unit_id, 'VIDEO' resource_type, CAST(start AS timestamp_ntz) start_ts
        FROM VALUES ('s3', '2025-01-06 10:00:00'), ('s2', '2025-01-06 10:00:10'), ('s1', '2025-01-06 12:00:00'), ('s0', NULL) AS t(id, start)""")
    return delivery.session_link(delivery_rows, schedule)


def test_session_link_shuffles_each_input_once(spark, without_broadcast):
    link = small_bridge(spark)
    assert shuffles(link) == 2
    found = sorted((r.section_name, r.session_id, r.linked, r.link_precision) for r in link.collect())
    assert found == [("day", "s1", True, "day"), ("minute", "s2", True, "minute"), ("minute2", "s2", True, "minute"), ("other day", None, False, "none"),
                     ("unscheduled", None, False, "none"), ("unscheduled", None, False, "none"), ("untitled", None, False, "none")]


def test_feedback_meets_the_linked_sessions_in_one_shuffle_each(spark, without_broadcast):
    link = spark.createDataFrame([("A", "S1", "s1"), ("A", "S1", "s1"), ("A", None, "s1"), ("A", "S2", "s2"), ("A", "S1", None)],
                                 "institute_name string, semester string, session_id string")
    feedback = spark.createDataFrame([("A", "s1", "4"), ("A", "s1", "4"), ("A", "s3", "1")], "institute_name string, session_id string, rating string")
    placed = delivery._semester_feedback(link, feedback)
    assert shuffles(placed) == 2
    assert sorted((r.semester or "", r.session_id) for r in placed.collect()) == [("", "s1"), ("", "s1"), ("S1", "s1"), ("S1", "s1")]
