"""Cleaners: raw exports to typed tables.

Each cleaner keeps the grain of its input (one output row per kept input row,
repeats included) and only types, trims and normalises columns. They are
narrow transformations (no shuffle) except where a small lookup is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandelta.functions.dates import iso_date, mixed_ts, serial_or_iso_date, serial_text_to_ts, week_number
from plandelta.functions.numbers import number_clean, num
from plandelta.functions.text import (
    blank_to_null,
    first_line,
    id_normalise,
    is_blank,
    split_list,
    squeeze,
    uuid_or_null,
)
from plandelta.sources.exports import ExportSet

PLACEHOLDER = "-"

DELIVERY_COLUMNS = [
    "institute_name", "batch_name", "section_name", "semester", "course_title", "session_title",
    "session_type", "session_status", "instructor_name", "instructor_category", "week_count",
    "week_status", "start_ts", "end_ts", "is_scheduled",
]


def _blank_to_null_all(df: DataFrame) -> DataFrame:
    """'' -> NULL in every text column, other columns unchanged."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select([blank_to_null(c).alias(c) if c in text else F.col(c) for c in df.columns])


def clean_course_delivery(raw: DataFrame) -> DataFrame:
    """Typed course-level delivery (one row per export row with an institute).

    Dates arrive as spreadsheet serials or as 'd MMM yyyy, HH:mm:ss' text;
    '-' marks a session that was never scheduled. ``is_scheduled`` flags rows
    with a start time. No row is dropped for a bad date.
    """
    df = _blank_to_null_all(raw.where(~is_blank("institute_name")))

    def dash_null(c: str):
        return F.when(F.col(c) != PLACEHOLDER, F.col(c))

    start = mixed_ts("session_start")
    return df.select(
        "institute_name", "batch_name", "section_name",
        F.col("semester_title").alias("semester"),
        "course_title", "session_title", "session_type",
        dash_null("session_status").alias("session_status"),
        dash_null("instructor_name").alias("instructor_name"),
        dash_null("instructor_category").alias("instructor_category"),
        num("week_count").alias("week_count"),
        dash_null("week_status").alias("week_status"),
        start.alias("start_ts"),
        mixed_ts("session_end").alias("end_ts"),
        start.isNotNull().alias("is_scheduled"),
    )


def clean_unit_schedule(raw: DataFrame) -> DataFrame:
    """Typed unit-level schedule: rows with a session id, serial times as timestamps."""
    df = _blank_to_null_all(raw.where(~is_blank("session_id")))
    return df.select(
        "institute_name", "batch_section_name",
        F.col("derived_semester_title").alias("semester"),
        "session_id", "session_title", "session_type", "unit_id", "resource_type",
        serial_text_to_ts("session_start_datetime").alias("start_ts"),
        serial_text_to_ts("session_end_datetime").alias("end_ts"),
    )


def session_catalogue(raw_unit_export: DataFrame) -> DataFrame:
    """Distinct session -> (title, type, unit, resource type) lookup."""
    s = _blank_to_null_all(raw_unit_export.where(~is_blank("session_id")))
    return s.select("session_id", "session_title", "session_type", "unit_id", "resource_type").distinct()


def delivered_sections(schedule: DataFrame) -> DataFrame:
    """One row per (schedule row, named section): the comma list exploded."""
    return schedule.select(
        "institute_name", "semester", "session_id", "unit_id", "session_type", "start_ts",
        F.explode(split_list("batch_section_name", ",")).alias("section"),
    )


FEEDBACK_KEY = ["institute_name", "session_id", "unit_ids"]
FEEDBACK_COLUMNS = [
    "institute_name", "session_id", "session_title", "unit_ids", "total_feedbacks",
    "session_understanding_rating", "teaching_quality_rating",
    "positive_feedbacks", "neutral_feedbacks", "negative_feedbacks",
]
SAFE_FEEDBACK_COLUMNS = FEEDBACK_COLUMNS[:7]


def session_feedback_build(scores: DataFrame, comments: DataFrame) -> DataFrame:
    """Ratings (scores) full-outer-joined with comments per campus, session and unit list.

    Session ids are normalised (lower case, no dashes) *before* the join so
    the differently formatted halves meet; two NULL unit lists count as equal.
    """
    q = _blank_to_null_all(scores).select(
        F.col("institute_name").alias("q_inst"), id_normalise("session_id").alias("q_sid"),
        F.col("session_title").alias("q_title"), F.col("unit_ids").alias("q_units"),
        "total_feedbacks", "session_understanding_rating", "teaching_quality_rating",
        F.lit(True).alias("q_present"))
    c = _blank_to_null_all(comments).select(
        F.col("institute_name").alias("l_inst"), id_normalise("session_id").alias("l_sid"),
        F.col("session_title").alias("l_title"), F.col("unit_ids").alias("l_units"),
        "positive_feedbacks", "neutral_feedbacks", "negative_feedbacks")
    # A row without campus or session id matches nothing. Its join key becomes a
    # hash of the row, tagged per side so the two sides never meet: such rows
    # spread over all tasks (a full outer join cannot split a hot NULL key) and
    # come out unmatched, with one scan of each input.
    def spread(side: str, cols: list[str]):
        return F.concat(F.lit(f"\u0000{side}"), F.xxhash64(*cols).cast("string"))

    q = q.withColumn("_k", F.when(F.col("q_inst").isNotNull() & F.col("q_sid").isNotNull(), F.col("q_sid"))
                     .otherwise(spread("q", q.columns)))
    c = c.withColumn("_k", F.when(F.col("l_inst").isNotNull() & F.col("l_sid").isNotNull(), F.col("l_sid"))
                     .otherwise(spread("l", c.columns)))
    cond = ((F.coalesce(F.col("q_inst"), F.lit("")) == F.coalesce(F.col("l_inst"), F.lit("")))
            & (q["_k"] == c["_k"]) & F.col("q_units").eqNullSafe(F.col("l_units")))
    j = q.join(c, cond, "full_outer").where(F.col("q_inst").isNotNull() | F.col("l_inst").isNotNull())
    has_q = F.col("q_present").isNotNull()

    def pick(a: str, b: str):
        return F.when(has_q, F.col(a)).otherwise(F.col(b))

    return j.select(
        pick("q_inst", "l_inst").alias("institute_name"),
        pick("q_sid", "l_sid").alias("session_id"),
        pick("q_title", "l_title").alias("session_title"),
        pick("q_units", "l_units").alias("unit_ids"),
        "total_feedbacks", "session_understanding_rating", "teaching_quality_rating",
        "positive_feedbacks", "neutral_feedbacks", "negative_feedbacks",
    )


def session_feedback_safe(feedback: DataFrame) -> DataFrame:
    """Feedback without the free-text comment columns (shareable)."""
    return feedback.select(*SAFE_FEEDBACK_COLUMNS)


def instructor_sessions(raw_delivery: DataFrame) -> DataFrame:
    """Per instructor and category (as exported): totals, completion and reach."""
    d = raw_delivery.where(~is_blank("instructor_name") & (F.col("instructor_name") != PLACEHOLDER))
    total = F.count(F.lit(1))
    completed = F.count_if(F.col("session_status") == "COMPLETED")
    return (d.groupBy("instructor_name", "instructor_category")
            .agg(total.alias("total_sessions"), completed.alias("completed"),
                 F.count_if(F.col("session_status") == "PENDING").alias("pending"),
                 F.round(completed / total, 3).alias("completion_rate"),
                 F.countDistinct("institute_name").alias("institutes"),
                 F.countDistinct("course_title").alias("courses")))


PERF_TEXT_COLUMNS = [
    "course_id", "num_sections", "students", "scheduled_mcq_practices", "mcq_attendance",
    "mcq_attendance_pct", "total_mcq_questions", "mcq_attempts", "mcq_expected_attempts",
    "mcq_attempt_pct", "mcq_correct", "mcq_accuracy_pct", "scheduled_coding_practices",
    "coding_attendance", "coding_attendance_pct", "total_coding_problems", "coding_attempts",
    "coding_expected_attempts", "coding_attempt_pct", "coding_completions", "coding_completion_pct",
]


def campus_spellings(campuses: DataFrame) -> DataFrame:
    """(spelling, institute_name): every '|'-separated spelling of a campus
    used by the performance export, white space squeezed, de-duplicated."""
    return (campuses.select("institute_name", F.explode(F.split(F.coalesce("perf_names", F.lit("")), r"\|")).alias("s"))
            .select(squeeze("s").alias("spelling"), "institute_name")
            .where(F.col("spelling") != "").distinct())


def _perf_squeezed(perf: DataFrame) -> DataFrame:
    return perf.withColumn("university", squeeze("university"))


def student_performance_build(perf: DataFrame, campuses: DataFrame) -> DataFrame:
    """Performance rows renamed and normalised, mapped to their campus.

    Rows whose university spelling matches no campus are left out here and
    reported by ``unmapped_performance_spellings``.
    """
    spellings = campus_spellings(campuses)
    p = _perf_squeezed(perf)
    j = p.join(spellings, p["university"] == spellings["spelling"], "inner")
    return j.select(
        "institute_name", "university",
        squeeze("semester").alias("semester"), squeeze("subject").alias("subject"),
        blank_to_null("course_id").alias("course_id"),
        squeeze("batch").alias("batch"), squeeze("section").alias("section"),
        *[blank_to_null(c).alias(c) for c in PERF_TEXT_COLUMNS[1:]],
    )


def unmapped_performance_spellings(perf: DataFrame, campuses: DataFrame) -> DataFrame:
    """Quarantine report: university spellings with no campus, with row counts."""
    spellings = campus_spellings(campuses)
    p = _perf_squeezed(perf)
    return (p.join(spellings, p["university"] == spellings["spelling"], "left_anti")
            .groupBy("university").agg(F.count(F.lit(1)).alias("rows")))


def issues_build(issue_log: DataFrame, campuses: DataFrame) -> DataFrame:
    """One row per issue and named campus code; unknown codes pass through."""
    codes = campuses.select(F.upper("code").alias("_code_uc"), F.col("code").alias("_code"),
                             F.col("institute_name").alias("_inst"))
    pieces = issue_log.select("*", F.explode_outer(split_list("universities_raw", ",")).alias("_piece"))
    j = pieces.join(codes, F.upper(F.col("_piece")) == F.col("_code_uc"), "left")
    out = j.select(
        "issue_id",
        F.coalesce("_code", "_piece", F.lit("(unspecified)")).alias("university_code"),
        F.col("_inst").alias("institute_name"),
        "universities_raw", "primary_layer", "category", "rca_group_category",
        first_line("issue_title").alias("issue_title"),
        squeeze("rca_description").alias("rca_description"),
        squeeze("solutioning_direction").alias("solutioning_direction"),
        "status", "logged_at",
    )
    return out.distinct()


def unknown_code_report(issue_log: DataFrame, campuses: DataFrame) -> DataFrame:
    """Campus codes named by issues that match no campus, with issue counts."""
    codes = campuses.select(F.upper("code").alias("_code_uc")).distinct()
    pieces = issue_log.select("issue_id", F.explode(split_list("universities_raw", ",")).alias("code"))
    unknown = pieces.join(codes, F.upper(F.col("code")) == F.col("_code_uc"), "left_anti")
    return unknown.groupBy("code").agg(F.countDistinct("issue_id").alias("issues"))


def designed_sequence_build(plan_units: DataFrame) -> DataFrame:
    """Planned unit sequence with valid unit ids, week numbers and planned dates.

    A missing planned date is derived from the university's semester start
    (its earliest parsed date) plus (week - 1) weeks and flagged as derived.
    """
    df = plan_units.select(
        "university", "course", "topic",
        uuid_or_null("unit_id").alias("unit_id"),
        week_number("week").alias("week"),
        serial_or_iso_date("planned_start").alias("_parsed"),
        "session_name", "type", "sheet", "seq",
    )
    starts = df.groupBy("university").agg(F.min("_parsed").alias("_sem_start"))
    j = df.join(starts, "university", "left")
    derived = F.date_add(F.col("_sem_start"), (F.col("week") - 1) * 7)
    can_derive = F.col("_parsed").isNull() & F.col("week").isNotNull() & F.col("_sem_start").isNotNull()
    return j.select(
        "university", "course", "topic", "unit_id", "week",
        F.when(F.col("_parsed").isNotNull(), F.col("_parsed")).when(can_derive, derived).alias("planned_start"),
        can_derive.alias("planned_start_derived"),
        "session_name", "type", "sheet", "seq",
    )


PLAN_NUMBER_COLUMNS = ["sessions_count", "session_hours", "practice_hours", "micro_assessment_hours", "weeks_required"]


def designed_course_plan_build(plan_courses: DataFrame) -> DataFrame:
    """Typed course-level plan with total hours and the sub-module flag."""
    n = {c: number_clean(c) for c in PLAN_NUMBER_COLUMNS}
    total = sum((F.coalesce(n[c], F.lit(0.0)) for c in ["session_hours", "practice_hours", "micro_assessment_hours"]),
                F.lit(0.0))
    return plan_courses.select(
        F.trim("university").alias("university"), F.trim("course").alias("course"),
        n["sessions_count"].alias("sessions_count"), n["session_hours"].alias("session_hours"),
        n["practice_hours"].alias("practice_hours"), n["micro_assessment_hours"].alias("micro_assessment_hours"),
        total.alias("planned_total_hours"),
        iso_date("start_timeline").alias("start_timeline"), iso_date("end_timeline").alias("end_timeline"),
        n["weeks_required"].alias("weeks_required"),
        F.coalesce(F.lower(F.trim("is_submodule")) == "true", F.lit(False)).alias("is_submodule"),
    )


# Entry points --------------------------------------------------------------

def clean_course_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).delivery


def clean_unit_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).schedule


def session_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_catalogue(ExportSet(spark, data_dir).unit_export)


def delivered_sections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_sections(ExportSet(spark, data_dir).schedule)


def session_feedback_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).feedback


def session_feedback_safe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_feedback_safe(ExportSet(spark, data_dir).feedback)


def instructor_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return instructor_sessions(ExportSet(spark, data_dir).delivery_export)


def student_performance_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).performance


def performance_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return unmapped_performance_spellings(x.perf_export, x.campuses)


def issues_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).issues


def unknown_code_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return unknown_code_report(x.issue_log, x.campuses)


def designed_sequence_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).sequence


def designed_course_plan_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).course_plan


# Reference SQL (DuckDB dialect, raw tables as views) stating what the
# cleaners return; the test suite compares the Spark jobs against it.

def _serial_ts_sql(x: str) -> str:
    return (f"(TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round(TRY_CAST({x} AS DOUBLE) * 86400) AS BIGINT)"
            " * 1000000))")


def _mixed_ts_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[0-9]+(\\.[0-9]*)?\\s*') THEN {_serial_ts_sql(x)} "
            f"ELSE CAST(try_strptime(replace({x}, 'Sept', 'Sep'), '%d %b %Y, %H:%M:%S') AS TIMESTAMP) END")


CLEAN_COURSE_DELIVERY_SQL = f"""
SELECT institute_name, nullif(batch_name, '') AS batch_name, nullif(section_name, '') AS section_name,
       nullif(semester_title, '') AS semester, nullif(course_title, '') AS course_title,
       nullif(session_title, '') AS session_title, nullif(session_type, '') AS session_type,
       CASE WHEN session_status IN ('', '-') THEN NULL ELSE session_status END AS session_status,
       CASE WHEN instructor_name IN ('', '-') THEN NULL ELSE instructor_name END AS instructor_name,
       CASE WHEN instructor_category IN ('', '-') THEN NULL ELSE instructor_category END AS instructor_category,
       TRY_CAST(week_count AS DOUBLE) AS week_count,
       CASE WHEN week_status IN ('', '-') THEN NULL ELSE week_status END AS week_status,
       {_mixed_ts_sql('session_start')} AS start_ts,
       {_mixed_ts_sql('session_end')} AS end_ts,
       ({_mixed_ts_sql('session_start')}) IS NOT NULL AS is_scheduled
FROM delivery_export
WHERE coalesce(trim(institute_name), '') <> ''
"""

CLEAN_UNIT_SCHEDULE_SQL = f"""
SELECT nullif(institute_name, '') AS institute_name, nullif(batch_section_name, '') AS batch_section_name,
       nullif(derived_semester_title, '') AS semester, session_id, nullif(session_title, '') AS session_title,
       nullif(session_type, '') AS session_type, nullif(unit_id, '') AS unit_id,
       nullif(resource_type, '') AS resource_type,
       {_serial_ts_sql('session_start_datetime')} AS start_ts, {_serial_ts_sql('session_end_datetime')} AS end_ts
FROM unit_export
WHERE coalesce(trim(session_id), '') <> ''
"""

SESSION_FEEDBACK_SQL = """
WITH q AS (
  SELECT nullif(institute_name, '') AS inst, replace(lower(nullif(session_id, '')), '-', '') AS sid,
         nullif(session_title, '') AS title, nullif(unit_ids, '') AS units,
         nullif(total_feedbacks, '') AS total_feedbacks,
         nullif(session_understanding_rating, '') AS session_understanding_rating,
         nullif(teaching_quality_rating, '') AS teaching_quality_rating, true AS present
  FROM feedback_scores),
l AS (
  SELECT nullif(institute_name, '') AS inst, replace(lower(nullif(session_id, '')), '-', '') AS sid,
         nullif(session_title, '') AS title, nullif(unit_ids, '') AS units,
         nullif(positive_feedbacks, '') AS positive_feedbacks, nullif(neutral_feedbacks, '') AS neutral_feedbacks,
         nullif(negative_feedbacks, '') AS negative_feedbacks
  FROM feedback_comments)
SELECT CASE WHEN q.present THEN q.inst ELSE l.inst END AS institute_name,
       CASE WHEN q.present THEN q.sid ELSE l.sid END AS session_id,
       CASE WHEN q.present THEN q.title ELSE l.title END AS session_title,
       CASE WHEN q.present THEN q.units ELSE l.units END AS unit_ids,
       q.total_feedbacks, q.session_understanding_rating, q.teaching_quality_rating,
       l.positive_feedbacks, l.neutral_feedbacks, l.negative_feedbacks
FROM q FULL OUTER JOIN l ON q.inst = l.inst AND q.sid = l.sid AND q.units IS NOT DISTINCT FROM l.units
WHERE q.inst IS NOT NULL OR l.inst IS NOT NULL
"""

INSTRUCTOR_SESSIONS_SQL = """
SELECT instructor_name, instructor_category, count(*) AS total_sessions,
       count(*) FILTER (WHERE session_status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE session_status = 'PENDING') AS pending,
       round(count(*) FILTER (WHERE session_status = 'COMPLETED') / count(*), 3) AS completion_rate,
       count(DISTINCT institute_name) AS institutes, count(DISTINCT course_title) AS courses
FROM delivery_export
WHERE instructor_name IS NOT NULL AND trim(instructor_name) <> '' AND instructor_name <> '-'
GROUP BY ALL
"""

ISSUES_BUILD_SQL = """
WITH p AS (
  SELECT i.*, trim(u.piece) AS piece
  FROM issue_log i LEFT JOIN LATERAL (SELECT unnest(string_split(coalesce(i.universities_raw, ''), ',')) AS piece) u ON true),
m AS (
  SELECT p.*, c.code, c.institute_name AS inst
  FROM p LEFT JOIN campuses c ON upper(p.piece) = upper(c.code)
  WHERE p.piece <> ''),
named AS (SELECT issue_id, coalesce(code, piece) AS university_code, inst AS institute_name FROM m),
none AS (SELECT issue_id, '(unspecified)' AS university_code, NULL AS institute_name FROM issue_log
         WHERE issue_id NOT IN (SELECT issue_id FROM named)),
k AS (SELECT DISTINCT * FROM (SELECT * FROM named UNION ALL SELECT * FROM none))
SELECT k.issue_id, k.university_code, k.institute_name, i.universities_raw, i.primary_layer, i.category,
       i.rca_group_category,
       trim(regexp_replace(split_part(i.issue_title, chr(10), 1), '\\s+', ' ', 'g')) AS issue_title,
       trim(regexp_replace(i.rca_description, '\\s+', ' ', 'g')) AS rca_description,
       trim(regexp_replace(i.solutioning_direction, '\\s+', ' ', 'g')) AS solutioning_direction,
       i.status, i.logged_at
FROM k JOIN issue_log i USING (issue_id)
"""

DESIGNED_COURSE_PLAN_SQL = """
SELECT trim(university) AS university, trim(course) AS course,
       TRY_CAST(replace(trim(sessions_count), ',', '') AS DOUBLE) AS sessions_count,
       TRY_CAST(replace(trim(session_hours), ',', '') AS DOUBLE) AS session_hours,
       TRY_CAST(replace(trim(practice_hours), ',', '') AS DOUBLE) AS practice_hours,
       TRY_CAST(replace(trim(micro_assessment_hours), ',', '') AS DOUBLE) AS micro_assessment_hours,
       coalesce(TRY_CAST(replace(trim(session_hours), ',', '') AS DOUBLE), 0)
         + coalesce(TRY_CAST(replace(trim(practice_hours), ',', '') AS DOUBLE), 0)
         + coalesce(TRY_CAST(replace(trim(micro_assessment_hours), ',', '') AS DOUBLE), 0) AS planned_total_hours,
       CASE WHEN regexp_full_match(trim(start_timeline), '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(trim(start_timeline) AS DATE) END AS start_timeline,
       CASE WHEN regexp_full_match(trim(end_timeline), '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(trim(end_timeline) AS DATE) END AS end_timeline,
       TRY_CAST(replace(trim(weeks_required), ',', '') AS DOUBLE) AS weeks_required,
       coalesce(lower(trim(is_submodule)) = 'true', false) AS is_submodule
FROM plan_courses
"""

DESIGNED_SEQUENCE_SQL = """
WITH p AS (
  SELECT university, course, topic,
         CASE WHEN regexp_full_match(lower(trim(unit_id)), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
              THEN lower(trim(unit_id)) END AS unit_id,
         CASE WHEN TRY_CAST(regexp_extract(week, '(\\d+)', 1) AS INTEGER) BETWEEN 1 AND 60
              THEN TRY_CAST(regexp_extract(week, '(\\d+)', 1) AS INTEGER) END AS week,
         CASE WHEN TRY_CAST(trim(planned_start) AS DOUBLE) > 30000 AND TRY_CAST(trim(planned_start) AS DOUBLE) < 60000
              THEN CAST(DATE '1899-12-30' + CAST(floor(TRY_CAST(trim(planned_start) AS DOUBLE)) AS INTEGER) AS DATE)
              WHEN regexp_full_match(trim(planned_start), '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(trim(planned_start) AS DATE)
         END AS parsed,
         session_name, type, sheet, seq
  FROM plan_units),
s AS (SELECT university, min(parsed) AS sem_start FROM p GROUP BY university)
SELECT p.university, course, topic, unit_id, week,
       CASE WHEN parsed IS NOT NULL THEN parsed
            WHEN week IS NOT NULL AND sem_start IS NOT NULL THEN CAST(sem_start + (week - 1) * 7 AS DATE) END AS planned_start,
       (parsed IS NULL AND week IS NOT NULL AND sem_start IS NOT NULL) AS planned_start_derived,
       session_name, type, sheet, seq
FROM p LEFT JOIN s ON p.university = s.university
"""

SESSION_CATALOGUE_SQL = """
SELECT DISTINCT session_id, nullif(session_title, '') AS session_title, nullif(session_type, '') AS session_type,
       nullif(unit_id, '') AS unit_id, nullif(resource_type, '') AS resource_type
FROM unit_export WHERE coalesce(trim(session_id), '') <> ''
"""

DELIVERED_SECTIONS_SQL = f"""
WITH S AS ({CLEAN_UNIT_SCHEDULE_SQL})
SELECT institute_name, semester, session_id, unit_id, session_type, start_ts, trim(p.piece) AS section
FROM S, unnest(string_split(coalesce(batch_section_name, ''), ',')) AS p(piece)
WHERE trim(p.piece) <> ''
"""

STUDENT_PERFORMANCE_SQL = """
WITH sp AS (SELECT DISTINCT c.institute_name, trim(regexp_replace(t.s, '\\s+', ' ', 'g')) AS spelling
            FROM campuses c, unnest(string_split(coalesce(c.perf_names, ''), '|')) AS t(s))
SELECT sp.institute_name, trim(regexp_replace(p.university, '\\s+', ' ', 'g')) AS university,
       trim(regexp_replace(p.semester, '\\s+', ' ', 'g')) AS semester,
       trim(regexp_replace(p.subject, '\\s+', ' ', 'g')) AS subject, nullif(p.course_id, '') AS course_id,
       trim(regexp_replace(p.batch, '\\s+', ' ', 'g')) AS batch, trim(regexp_replace(p.section, '\\s+', ' ', 'g')) AS section,
       nullif(num_sections, '') AS num_sections, nullif(students, '') AS students,
       nullif(scheduled_mcq_practices, '') AS scheduled_mcq_practices, nullif(mcq_attendance, '') AS mcq_attendance,
       nullif(mcq_attendance_pct, '') AS mcq_attendance_pct, nullif(total_mcq_questions, '') AS total_mcq_questions,
       nullif(mcq_attempts, '') AS mcq_attempts, nullif(mcq_expected_attempts, '') AS mcq_expected_attempts,
       nullif(mcq_attempt_pct, '') AS mcq_attempt_pct, nullif(mcq_correct, '') AS mcq_correct,
       nullif(mcq_accuracy_pct, '') AS mcq_accuracy_pct, nullif(scheduled_coding_practices, '') AS scheduled_coding_practices,
       nullif(coding_attendance, '') AS coding_attendance, nullif(coding_attendance_pct, '') AS coding_attendance_pct,
       nullif(total_coding_problems, '') AS total_coding_problems, nullif(coding_attempts, '') AS coding_attempts,
       nullif(coding_expected_attempts, '') AS coding_expected_attempts, nullif(coding_attempt_pct, '') AS coding_attempt_pct,
       nullif(coding_completions, '') AS coding_completions, nullif(coding_completion_pct, '') AS coding_completion_pct
FROM perf_export p JOIN sp ON sp.spelling = trim(regexp_replace(p.university, '\\s+', ' ', 'g')) AND sp.spelling <> ''
"""

UNKNOWN_CODE_REPORT_SQL = """
SELECT trim(p.piece) AS code, count(DISTINCT issue_id) AS issues
FROM issue_log, unnest(string_split(coalesce(universities_raw, ''), ',')) AS p(piece)
WHERE trim(p.piece) <> '' AND upper(trim(p.piece)) NOT IN (SELECT upper(code) FROM campuses)
GROUP BY 1
"""
