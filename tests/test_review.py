"""Campus and course reviews against their SQL."""

from __future__ import annotations

import pytest

from plandelta.plans import review
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(review.rule_audit_job, review.RULE_AUDIT_SQL), (review.course_review_job, review.COURSE_REVIEW_SQL)],
                         ids=["rule_audit", "course_review"])
def test_matches_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_for(folder).execute(sql).fetchall())
