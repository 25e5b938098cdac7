"""Reviews that set several products side by side: campuses against the scheduling rules, and courses across all layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandelta.functions.numbers import num
from plandelta.functions.text import course_key
from plandelta.operators.joins import join_null_safe
from plandelta.plans import catalogue, delivery as dv, performance, rules
from plandelta.session import materialise
from plandelta.sources.exports import ExportSet

COURSE = ["institute_name", "semester", "course_title"]


def rule_audit(delivery: DataFrame, catalogue_table: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every campus against every scheduling rule: violations, sections affected and whether the rule is kept.

    A campus is one with scheduled sessions that name a section. The export is parsed once, for all rules.
    """
    scheduled = materialise(delivery.where("is_scheduled").select("is_scheduled", "institute_name", "semester", "section_name", "course_title",
                                                                  "session_type", "start_ts"), "scheduled_sessions")
    in_a_row = rules.rule_consecutive_lectures(scheduled)
    found = {
        "Avoid Consecutive Video Sessions": in_a_row.where("session_type = 'LECTURE'"),
        "Avoid Consecutive Module Quizzes": in_a_row.where("session_type = 'QUIZ'"),
        "Lecture-to-Practice Gap": rules.rule_lecture_practice_gap(scheduled).where("not within_30h"),
        "Ensure Sufficient Revision Before Major Exams": rules.rule_exam_revision(scheduled),
        "Maintain Uniform Curriculum Pacing": rules.rule_uniform_pacing(scheduled).where("collapse"),
        "Preserve Prerequisite Learning Order": rules.rule_prerequisite_order(scheduled, catalogue_table, crosswalk),
    }
    counts = None
    for rule, rows in found.items():
        # one row for each section, so that a hot campus is counted in parts
        part = rows.groupBy("institute_name", "section_name").agg(F.count(F.lit(1)).alias("n")).withColumn("rule", F.lit(rule))
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("institute_name", "rule").agg(F.sum("n").alias("violations"), F.count("section_name").alias("sections_affected"))
    campuses = (scheduled.where("section_name is not null").select("institute_name", "section_name").distinct()
                .groupBy("institute_name").agg(F.count(F.lit(1)).alias("sections")))
    every = campuses.withColumn("rule", F.explode(F.array(*map(F.lit, found))))
    none = F.lit(0).cast("bigint")
    return every.join(counts, ["institute_name", "rule"], "left").select(
        "institute_name", "rule", "sections", F.coalesce("violations", none).alias("violations"),
        F.coalesce("sections_affected", none).alias("sections_affected"), F.col("violations").isNull().alias("kept"))


def course_review(delivery: DataFrame, link: DataFrame, feedback: DataFrame, subject_tags: DataFrame, content_items: DataFrame,
                  performance_table: DataFrame) -> DataFrame:
    """Each delivered course with its completion, late start, ratings, content behind its sessions and practice results.

    A feedback row counts once for a course, however many delivered sessions share its session id. Ratings are
    summed up per session before they meet the courses.
    """
    plan = dv.academic_plan_derived(delivery).select(*COURSE, "scheduled_sessions", "start_slip_days", "pct_completed")
    ratings = {"understanding": num("session_understanding_rating"), "teaching": num("teaching_quality_rating")}
    by_session = feedback.groupBy("institute_name", "session_id").agg(
        *[f(c).alias(f"{name}_{k}") for name, c in ratings.items() for k, f in (("sum", F.sum), ("n", F.count))])
    rated = link.where("session_id is not null").select(*COURSE, "session_id").distinct().join(by_session, ["institute_name", "session_id"])
    rated = rated.groupBy(*COURSE).agg(F.count(F.lit(1)).alias("rated_sessions"), *[
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(f"avg_{name}") for name in ratings])
    units = content_items.where("unit_id is not null").select("unit_id").distinct()
    content = link.where("is_scheduled").join(units, "unit_id", "left_semi").groupBy(*COURSE).agg(F.count(F.lit(1)).alias("content_sessions"))
    tags = (subject_tags.where("subject_tag is not null").groupBy("institute_name", "semester", course_key("university_course").alias("_key"))
            .agg(F.min("subject_tag").alias("subject_tag")))
    practice = performance.perf_rollup(performance_table, "subject").select(
        "institute_name", "semester", F.col("subject").alias("subject_tag"), "mcq_accuracy_pct", "coding_completion_pct")

    out = join_null_safe(join_null_safe(plan, rated, COURSE, "left"), content, COURSE, "left")
    out = out.withColumn("_key", course_key("course_title")).join(tags, ["institute_name", "semester", "_key"], "left")
    out = out.join(practice, ["institute_name", "semester", "subject_tag"], "left")
    none = F.lit(0).cast("bigint")
    return out.select(*COURSE, "scheduled_sessions", "start_slip_days", "pct_completed", F.coalesce("rated_sessions", none).alias("rated_sessions"),
                      "avg_understanding", "avg_teaching", F.coalesce("content_sessions", none).alias("content_sessions"), "subject_tag",
                      "mcq_accuracy_pct", "coding_completion_pct")


def rule_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return rule_audit(x.delivery, x.catalogue, catalogue.course_crosswalk_build(x.catalogue, x.delivery_export, x.content_items))


def course_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return course_review(x.delivery, x.link, x.feedback, x.subject_tags, x.content_items, x.performance)


# What the reviews return, in SQL over the raw tables (DuckDB dialect); the tests compare.

_VIOLATIONS = {
    "Avoid Consecutive Video Sessions": f"({rules.RULE_CONSECUTIVE_LECTURES_SQL}) WHERE session_type = 'LECTURE'",
    "Avoid Consecutive Module Quizzes": f"({rules.RULE_CONSECUTIVE_LECTURES_SQL}) WHERE session_type = 'QUIZ'",
    "Lecture-to-Practice Gap": f"({rules.RULE_LECTURE_PRACTICE_GAP_SQL}) WHERE NOT within_30h",
    "Ensure Sufficient Revision Before Major Exams": f"({rules.RULE_EXAM_REVISION_SQL})",
    "Maintain Uniform Curriculum Pacing": f"({rules.RULE_UNIFORM_PACING_SQL}) WHERE collapse",
    "Preserve Prerequisite Learning Order": f"({rules.RULE_PREREQUISITE_ORDER_SQL})",
}
_ALL_VIOLATIONS = " UNION ALL ".join(f"SELECT '{rule}' AS rule, institute_name, section_name FROM {rows}" for rule, rows in _VIOLATIONS.items())
_RULES = ", ".join(f"('{rule}')" for rule in _VIOLATIONS)

RULE_AUDIT_SQL = f"""
WITH {dv._base_ctes()}, v AS ({_ALL_VIOLATIONS}),
c AS (SELECT institute_name, count(DISTINCT section_name) AS sections FROM D WHERE is_scheduled AND section_name IS NOT NULL GROUP BY ALL)
SELECT c.institute_name, r.rule, any_value(c.sections) AS sections, count(v.rule) AS violations,
       count(DISTINCT v.section_name) AS sections_affected, count(v.rule) = 0 AS kept
FROM c CROSS JOIN (VALUES {_RULES}) AS r(rule) LEFT JOIN v ON v.institute_name = c.institute_name AND v.rule = r.rule
GROUP BY c.institute_name, r.rule
"""

COURSE_REVIEW_SQL = f"""
WITH {dv._base_ctes()}, P AS ({dv.ACADEMIC_PLAN_DERIVED_SQL}), L AS ({dv.SESSION_LINK_SQL}), R AS ({performance.PERF_BY_SUBJECT_SQL}),
T AS (SELECT DISTINCT title, course_key FROM ({catalogue.COURSE_KEYS_SQL})),
g AS (SELECT s.institute_name, s.semester, s.course_title, count(DISTINCT s.session_id) AS rated,
             avg(TRY_CAST(F.session_understanding_rating AS DOUBLE)) AS understanding, avg(TRY_CAST(F.teaching_quality_rating AS DOUBLE)) AS teaching
      FROM (SELECT DISTINCT institute_name, semester, course_title, session_id FROM L) s
      JOIN F ON F.institute_name = s.institute_name AND F.session_id = s.session_id GROUP BY ALL),
k AS (SELECT institute_name, semester, course_title, count(*) AS n FROM L
      WHERE is_scheduled AND unit_id IN (SELECT unit_id FROM content_items WHERE unit_id IS NOT NULL) GROUP BY ALL),
tag AS (SELECT s.institute_name, s.semester, T.course_key, min(s.subject_tag) AS tag
      FROM subject_tags s JOIN T ON T.title = s.university_course WHERE s.subject_tag IS NOT NULL GROUP BY ALL)
SELECT P.institute_name, P.semester, P.course_title, P.scheduled_sessions, P.start_slip_days, P.pct_completed, coalesce(g.rated, 0) AS rated_sessions,
       g.understanding AS avg_understanding, g.teaching AS avg_teaching, coalesce(k.n, 0) AS content_sessions, tag.tag AS subject_tag,
       R.mcq_accuracy_pct, R.coding_completion_pct
FROM P LEFT JOIN g ON g.institute_name = P.institute_name AND g.semester IS NOT DISTINCT FROM P.semester AND g.course_title = P.course_title
LEFT JOIN k ON k.institute_name = P.institute_name AND k.semester IS NOT DISTINCT FROM P.semester AND k.course_title = P.course_title
LEFT JOIN T AS own ON own.title = P.course_title
LEFT JOIN tag ON tag.institute_name = P.institute_name AND tag.semester = P.semester AND tag.course_key = own.course_key
LEFT JOIN R ON R.institute_name = P.institute_name AND R.semester = P.semester AND R.subject = tag.tag
"""
