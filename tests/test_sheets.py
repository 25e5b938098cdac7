from __future__ import annotations

from plandelta.plans.sheets import course_plan_from_sheets, designed_sequence_from_sheets

UNIT = "0a1b2c3d-0000-4000-8000-00000000%04d"


def sheet(spark, *rows: list[str], name: str = "Plan"):
    return spark.createDataFrame([("x/ABC-plan.xlsx", name, i, list(r)) for i, r in enumerate(rows)],
                                 "file string, sheet string, row_idx int, cells array<string>")


def test_late_header_and_late_weeks(spark):
    notes = [["note", str(i)] for i in range(30)]
    body = [["Algebra", UNIT % i, "2025-08-04", "" if i < 500 else f"Week {i % 15 + 1}", "3" if i < 3 else ""] for i in range(600)]
    got = designed_sequence_from_sheets(sheet(spark, *notes, ["Course", "Unit ID", "Start Date", "Week", "Seats"], *body)).orderBy("seq").collect()
    assert len(got) == 600 and got[0].university == "ABC"
    assert [r.week for r in got[498:503]] == [None, None, 6, 7, 8] and str(got[0].planned_start) == "2025-08-04"


def test_only_the_first_table_of_courses(spark):
    head = ["Courses", "Sessions Count", "Session hours"]
    got = course_plan_from_sheets(sheet(spark, ["draft"], [], head, ["Algebra", "75.0", "80"], [], [], [], ["", "9"], ["Logic Part 2 Module", "", "x"],
                                        head, ["Old", "1", "1"])).collect()
    assert [(r.course, r.sessions_count, r.session_hours, r.is_submodule) for r in got] == [("Algebra", 75, 80, False), ("Logic Part 2 Module", None, None, True)]
