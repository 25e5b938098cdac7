"""Plan products and performance rollups against their reference SQL."""

from __future__ import annotations

import pytest

from plandelta.plans import performance, planning
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("perf_by_section", performance.perf_by_section_job, performance.PERF_BY_SECTION_SQL),
    ("perf_by_college", performance.perf_by_college_job, performance.PERF_BY_COLLEGE_SQL),
    ("perf_by_subject", performance.perf_by_subject_job, performance.PERF_BY_SUBJECT_SQL),
    ("perf_by_course", performance.perf_by_course_job, performance.PERF_BY_COURSE_SQL),
    ("deviation", planning.deviation_job, planning.DEVIATION_SQL),
    ("course_plan_vs_actual", planning.course_plan_vs_actual_job, planning.COURSE_PLAN_VS_ACTUAL_SQL),
    ("budget_utilisation", planning.budget_utilisation_job, planning.BUDGET_UTILISATION_SQL),
    ("submodule_rollup_check", planning.submodule_rollup_check_job, planning.SUBMODULE_ROLLUP_SQL),
    ("planning_calendar", planning.planning_calendar_job, planning.PLANNING_CALENDAR_SQL),
    ("plan_id_coverage", planning.plan_id_coverage_job, planning.PLAN_ID_COVERAGE_SQL),
    ("revised_hours", planning.revised_hours_job, planning.REVISED_HOURS_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    rows = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(df, rows)


def test_rates_recomputed_from_sums(spark):
    from plandelta.plans.cleaners import PERF_TEXT_COLUMNS

    cols = ["institute_name", "semester", "section"] + PERF_TEXT_COLUMNS
    base = {c: None for c in cols}

    def row(**kw):
        r = dict(base, institute_name="C", semester="Semester 1", section="S1", **kw)
        return tuple(r[c] for c in cols)

    rows = [
        row(students="40", mcq_attempts="30", mcq_expected_attempts="60", mcq_correct="15",
            scheduled_mcq_practices="2", mcq_attendance_pct="50"),
        row(students="42.6", mcq_attempts="10", mcq_expected_attempts="40", mcq_correct="5",
            scheduled_mcq_practices="6", mcq_attendance_pct="-"),
        row(students="", mcq_attempts="-", mcq_expected_attempts="", mcq_correct=None,
            scheduled_mcq_practices="2", mcq_attendance_pct="100"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    r = performance.perf_rollup(df, "section").first()
    assert r.students == 43
    assert (r.mcq_attempts, r.mcq_expected) == (40, 100)
    assert r.mcq_attempt_pct == 40.0
    assert r.mcq_accuracy_pct == 50.0
    # attendance weighted by scheduled practices over rows having both, divided by all practices
    assert r.mcq_attendance_pct == round((50 * 2 + 100 * 2) / 10, 1)
    assert r.coding_attempt_pct is None and r.scheduled_coding is None


def test_jaro_winkler_known_values():
    from plandelta.functions.similarity import jaro_winkler

    assert jaro_winkler("", "") == 0.0
    assert abs(jaro_winkler("martha", "marhta") - 0.9611111111) < 1e-9
    assert abs(jaro_winkler("dixon", "dicksonx") - 0.8133333333) < 1e-9
    assert jaro_winkler("abc", "abc") == 1.0


def test_fuzzy_match_against_duckdb(spark, sf01):
    x = planning.fuzzy_title_match_job(spark, sf01)
    con = duck_for(sf01)
    for r in x.where("score IS NOT NULL").limit(40).collect():
        want = con.execute("SELECT jaro_winkler_similarity(lower(trim(?)), lower(trim(?)))", [r.course, r.best_title]).fetchone()[0]
        assert abs(want - r.score) < 1e-9


def test_plan_explained_consistent(spark, sf01):
    from pyspark.sql import functions as F

    from plandelta.sources.exports import ExportSet

    x = ExportSet(spark, sf01)
    pe = planning.plan_explained_job(spark, sf01)
    cpa = planning.course_plan_vs_actual(x.course_plan, x.delivery, x.campuses)
    planned = cpa.where("coverage != 'delivered_not_planned'").select("university", "course").distinct()
    assert pe.count() == planned.count() == pe.select("university", "course").distinct().count()
    both = cpa.where("coverage = 'both'").select("university", "course").distinct()
    delivered = pe.where("explanation = 'delivered'").select("university", "course")
    assert delivered.exceptAll(both).count() == 0 and both.exceptAll(delivered).count() == 0
    assert pe.where((F.col("explanation") == "delivered_as_similar") & (F.col("similarity") < 0.9)).count() == 0
    assert set(r[0] for r in pe.select("explanation").distinct().collect()) <= {
        "delivered", "delivered_as_tagged", "delivered_as_similar", "not_delivered"}
