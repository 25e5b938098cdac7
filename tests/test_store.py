"""The store: every table and view listed with its row count; rebuilt only on change."""

from __future__ import annotations

import tempfile

from plandelta.plans import store
from plandelta.plans.cleaners import clean_course_delivery_job, session_feedback_build_job


def test_store_build_and_reuse(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    first = {r.name: (r.kind, r.rows, r.rebuilt) for r in store.store_rebuild_on_change(spark, sf001, root).collect()}
    assert set(first) == set(store.STORE_TABLES) | set(store.STORE_VIEWS)
    assert all(rebuilt for _, _, rebuilt in first.values())
    assert first["clean_course_delivery"][1] == clean_course_delivery_job(spark, sf001).count()
    assert first["session_feedback_build"][1] == session_feedback_build_job(spark, sf001).count()
    assert first["session_link"][1] == first["clean_course_delivery"][1]
    assert {k for k, v in first.items() if v[0] == "view"} == set(store.STORE_VIEWS)
    second = store.store_rebuild_on_change(spark, sf001, root).collect()
    assert not any(r.rebuilt for r in second)
    version, _ = store.current_version(spark, root)
    exports = {r.name: r.rows for r in spark.read.parquet(f"{version}/_exports").collect()}
    assert exports["instructor_sessions"] > 0 and "content_reading" in exports
