"""Further jobs against their reference SQL, and properties of the top-k and approximate jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plandelta.plans import cleaners, delivery, performance, planning
from plandelta.sources.exports import ExportSet
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("session_catalogue", cleaners.session_catalogue_job, cleaners.SESSION_CATALOGUE_SQL),
    ("delivered_sections", cleaners.delivered_sections_job, cleaners.DELIVERED_SECTIONS_SQL),
    ("student_performance_build", cleaners.student_performance_build_job, cleaners.STUDENT_PERFORMANCE_SQL),
    ("unknown_code_report", cleaners.unknown_code_report_job, cleaners.UNKNOWN_CODE_REPORT_SQL),
    ("fuzzy_title_match", planning.fuzzy_title_match_job, planning.FUZZY_TITLE_MATCH_SQL),
    ("planning_or_delivery", planning.planning_or_delivery_job, planning.PLANNING_OR_DELIVERY_SQL),
    ("course_id_resolution_rate", performance.course_id_resolution_rate_job, performance.COURSE_ID_RESOLUTION_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    rows = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(df, rows)


def test_course_sessions_are_first_200(spark, sf01):
    x = ExportSet(spark, sf01)
    got = delivery.course_sessions(x.link, x.feedback)
    sched = x.link.where("is_scheduled")
    per = sched.groupBy("institute_name", "course_title").agg(F.count(F.lit(1)).alias("n"))
    kept = got.groupBy("institute_name", "course_title").agg(F.count(F.lit(1)).alias("k"), F.max("start_ts").alias("last"))
    j = per.join(kept, ["institute_name", "course_title"], "left")
    assert j.where(F.coalesce("k", F.lit(0)) != F.least("n", F.lit(200))).count() == 0
    later = (sched.join(kept, ["institute_name", "course_title"]).where(F.col("start_ts") < F.col("last"))
             .groupBy("institute_name", "course_title").count())
    assert later.where(F.col("count") > 200).count() == 0


def test_approx_distinct_within_bounds(spark, sf01):
    d = ExportSet(spark, sf01).delivery
    approx = delivery.approx_distinct_sections(d)
    exact = d.groupBy("institute_name", "semester").agg(
        F.count(F.lit(1)).alias("r"), F.countDistinct("section_name").alias("s"),
        F.countDistinct("course_title").alias("c"), F.countDistinct("instructor_name").alias("i"))
    for r in approx.join(exact, ["institute_name", "semester"]).collect():
        assert r.rows == r.r
        for est, true in ((r.sections, r.s), (r.courses, r.c), (r.instructors, r.i)):
            assert est == true if true < 10 else abs(est - true) <= 0.05 * true


def test_rating_quantiles_rank_bound(spark, sf01):
    import math

    f = ExportSet(spark, sf01).feedback
    got = {r.institute_name: r for r in delivery.rating_quantiles(f).collect()}
    vals: dict[str, list[float]] = {}
    for r in f.select("institute_name", F.col("teaching_quality_rating").try_cast("double").alias("v")).collect():
        if r.v is not None:
            vals.setdefault(r.institute_name, []).append(r.v)
    for inst, vs in vals.items():
        vs.sort()
        n = len(vs)
        g = got[inst]
        assert g.n == n
        for q, value in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_crosswalk_matches_sql(spark, sf01, odd):
    from plandelta.plans import catalogue

    for folder in (sf01, odd):
        df = catalogue.course_crosswalk_build_job(spark, folder)
        rows = duck_for(folder).execute(catalogue.COURSE_CROSSWALK_SQL).fetchall()
        assert_same_rows(df, rows)


def test_prerequisite_order_matches_sql(spark, sf01, odd):
    from plandelta.plans import rules

    for folder in (sf01, odd):
        df = rules.rule_prerequisite_order_job(spark, folder)
        rows = duck_for(folder).execute(rules.RULE_PREREQUISITE_ORDER_SQL).fetchall()
        assert_same_rows(df, rows)
