"""Rules and data-quality jobs against reference SQL or brute force."""

from __future__ import annotations

import pytest

from plandelta.plans import cleaners, quality, rules
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("rule_consecutive_lectures", rules.rule_consecutive_lectures_job, rules.RULE_CONSECUTIVE_LECTURES_SQL),
    ("rule_lecture_practice_gap", rules.rule_lecture_practice_gap_job, rules.RULE_LECTURE_PRACTICE_GAP_SQL),
    ("rule_exam_revision", rules.rule_exam_revision_job, rules.RULE_EXAM_REVISION_SQL),
    ("rule_uniform_pacing", rules.rule_uniform_pacing_job, rules.RULE_UNIFORM_PACING_SQL),
    ("exam_cadence", rules.exam_cadence_job, rules.EXAM_CADENCE_SQL),
    ("duplicate_row_report", quality.duplicate_row_report_job, quality.DUPLICATE_ROW_REPORT_SQL),
    ("range_checks", quality.range_checks_job, quality.RANGE_CHECKS_SQL),
    ("reconcile_lossless", quality.reconcile_lossless_job, quality.RECONCILE_LOSSLESS_SQL),
    ("issue_heatmap", quality.issue_heatmap_job, quality.ISSUE_HEATMAP_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    df = job(spark, folder)
    cols = [c for c in df.columns if c not in ("ok", "equal")]
    rows = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(df.select(*cols), rows)


def test_completeness_profile_brute_force(spark, odd):
    import pandas as pd

    got = {(r.table_name, r.column_name): r for r in quality.completeness_profile_job(spark, odd).collect()}
    for table in ("issue_log", "campuses", "plan_courses"):
        pdf = pd.read_parquet(f"{odd}/{table}.parquet")
        for col in pdf.columns:
            vals = pdf[col]
            if vals.dtype == object:
                filled = [v for v in vals if v is not None and isinstance(v, str) and v.strip(" ") != ""]
                lens = [len(v) for v in filled]
            else:
                filled = [v for v in vals if pd.notna(v)]
                lens = None
            r = got[(table, col)]
            assert r.rows == len(pdf)
            assert r.present == len(filled)
            if lens is not None:
                assert r.min_len == (min(lens) if lens else None)
                assert r.max_len == (max(lens) if lens else None)


def test_store_profile_types(spark, sf01):
    rows = quality.store_profile_job(spark, sf01).collect()
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("issue_log", "logged_at")] == "timestamp_ntz"
    assert types[("issue_log", "issue_id")] == "bigint"
    assert types[("delivery_export", "session_start")] == "string"
    positions = sorted(r.position for r in rows if r.table_name == "campuses")
    assert positions == list(range(1, len(positions) + 1))


def test_unknown_codes_brute_force(spark, odd):
    import pandas as pd

    issues = pd.read_parquet(f"{odd}/issue_log.parquet")
    codes = {c.upper() for c in pd.read_parquet(f"{odd}/campuses.parquet")["code"]}
    want: dict[str, set] = {}
    for iid, raw in zip(issues["issue_id"], issues["universities_raw"]):
        for piece in (raw or "").split(","):
            p = piece.strip(" ")
            if p and p.upper() not in codes:
                want.setdefault(p, set()).add(iid)
    got = {r.code: r.issues for r in cleaners.unknown_code_report_job(spark, odd).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_expectation_suite(spark, sf01):
    rows = {r.check_name: r for r in quality.expectations_job(spark, sf01).collect()}
    assert rows["link_rate"].ok and rows["link_rate"].value >= 0.7
    assert rows["safe_feedback_comment_columns"].value == 0 and rows["course_key_laws_broken"].ok
    for r in rows.values():
        lo_ok = r.min_value is None or r.value >= r.min_value
        hi_ok = r.max_value is None or r.value <= r.max_value
        assert r.ok == (lo_ok and hi_ok)
