"""Scheduling rules checked against delivery.

Rules compare sessions of one section in time order: back-to-back
lectures, lecture-to-practice gaps, revision before exams, pacing and
prerequisite order. Windows are partitioned by section (a section's
timetable is bounded by the calendar); time-range pairings use day buckets
so that only sessions within the window are ever paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plandelta.functions.dates import hours_between, week_start
from plandelta.functions.text import crosswalk_key, split_list
from plandelta.operators.joins import join_null_safe
from plandelta.plans.catalogue import catalogue_ids, course_crosswalk_build
from plandelta.session import materialise
from plandelta.sources.exports import ExportSet

# Assessment hours reserved per section and semester: skill assessments plus module quizzes.
RESERVED_ASSESSMENT_HOURS = 30.0 + 45.0
ENTRY_COLUMNS = ["institute_name", "section_name", "course_title", "session_type", "start_ts"]


def section_entries(delivery: DataFrame) -> DataFrame:
    """Distinct (campus, section, course, type, start) of scheduled rows with a section.

    Rows are hash-partitioned by section once; the de-duplication and every
    later window over the section's timetable reuse that partitioning, so each
    rule costs a single shuffle.
    """
    return (delivery.where(F.col("is_scheduled") & F.col("section_name").isNotNull())
            .select(*ENTRY_COLUMNS).repartition("institute_name", "section_name").distinct())


def rule_consecutive_lectures(delivery: DataFrame) -> DataFrame:
    """Back-to-back lectures (or quizzes) of one course in a section on one day.

    One pass over the section timetable: ``dense_rank`` numbers the distinct
    start times of a section; within (section, course, type) the next entry is
    back-to-back when its start rank is the very next one (nothing of the
    section starts in between). Both windows share the section partitioning.
    """
    e = section_entries(delivery)
    by_section = Window.partitionBy("institute_name", "section_name").orderBy("start_ts")
    by_course = Window.partitionBy("institute_name", "section_name", "course_title", "session_type").orderBy("start_ts")
    ranked = e.withColumn("_r", F.dense_rank().over(by_section))
    nxt = (ranked.withColumn("_next", F.lead("start_ts").over(by_course))
           .withColumn("_next_r", F.lead("_r").over(by_course)))
    hit = (F.col("session_type").isin("LECTURE", "QUIZ") & F.col("course_title").isNotNull()
           & (F.col("_next_r") == F.col("_r") + 1) & (F.to_date("start_ts") == F.to_date("_next")))
    return nxt.where(hit).select("institute_name", "section_name", "course_title", "session_type",
                                 F.col("start_ts").alias("first_start"), F.col("_next").alias("second_start"))


def rule_lecture_practice_gap(delivery: DataFrame, max_gap_hours: float = 30.0) -> DataFrame:
    """For each lecture, the next practice of the same course and section at or after it.

    A forward as-of lookup: rows of one (campus, section, course) sorted by
    descending time with practices before lectures at equal times, and a
    running minimum of practice starts (linear, no pairwise comparison).
    """
    e = section_entries(delivery).where(F.col("session_type").isin("LECTURE", "PRACTICE"))
    is_practice = (F.col("session_type") == "PRACTICE").cast("int")
    w = (Window.partitionBy("institute_name", "section_name", "course_title")
         .orderBy(F.col("start_ts").desc(), F.col("_p").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # a practice of an unknown (NULL) course is the same course as nothing
    practice_ts = F.when((F.col("_p") == 1) & F.col("course_title").isNotNull(), F.col("start_ts"))
    t = e.withColumn("_p", is_practice).withColumn("next_practice", F.min(practice_ts).over(w))
    lec = t.where(F.col("_p") == 0)
    gap = hours_between("start_ts", "next_practice")
    return lec.select("institute_name", "section_name", "course_title", F.col("start_ts").alias("lecture_start"),
                      "next_practice", gap.alias("gap_hours"),
                      F.coalesce(gap <= max_gap_hours, F.lit(False)).alias("within_30h"))


def rule_uniform_pacing(delivery: DataFrame, collapse_ratio: float = 0.5) -> DataFrame:
    """Weekly load per section and semester over every calendar week of its span.

    Weekly counts are aggregated first; each section's weeks (bounded by its
    calendar span) are gathered into one week -> count map with the span
    statistics, then the full calendar is generated and looked up: a single
    pass, empty weeks included as 0.
    """
    keys = ["institute_name", "section_name", "semester"]
    weekly = (delivery.where(F.col("is_scheduled") & F.col("section_name").isNotNull())
              .groupBy(*keys, week_start("start_ts").alias("week_start")).agg(F.count(F.lit(1)).alias("sessions")))
    span = (weekly.groupBy(*keys)
            .agg(F.min("week_start").alias("_first"), F.max("week_start").alias("_last"),
                 F.sum("sessions").alias("_total"), F.max("sessions").alias("_peak"),
                 F.map_from_entries(F.collect_list(F.struct("week_start", "sessions"))).alias("_weeks")))
    mean = F.col("_total") / (F.datediff("_last", "_first") / 7 + 1)
    cal = span.select(*keys, mean.alias("mean_sessions"), (F.col("_peak") / mean).alias("peak_ratio"), "_weeks",
                      F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    sessions = F.coalesce(F.try_element_at("_weeks", F.col("week_start")), F.lit(0)).cast("bigint")
    return cal.select(*keys, "week_start", sessions.alias("sessions"), "mean_sessions", "peak_ratio",
                      (sessions < F.lit(collapse_ratio) * F.col("mean_sessions")).alias("collapse"))


def rule_exam_revision(delivery: DataFrame, revision_days: int = 2) -> DataFrame:
    """Lectures or practices in the ``revision_days`` before an exam of the same course and section.

    For every session, a range window over its (campus, section, course)
    timetable gathers the exams starting within the next ``revision_days``
    (exclusive of the session's own start): only actual matches are produced,
    never all pairs of the course.
    """
    e = section_entries(delivery).where(F.col("course_title").isNotNull())
    secs = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("start_ts"))
    w = (Window.partitionBy("institute_name", "section_name", "course_title").orderBy("_secs")
         .rangeBetween(1, revision_days * 86400))
    exams_ahead = F.collect_list(F.when(F.col("session_type") == "EXAM", F.col("start_ts"))).over(w)
    t = e.withColumn("_secs", secs).withColumn("_exams", exams_ahead)
    s = t.where(F.col("session_type").isin("LECTURE", "PRACTICE"))
    return s.select("institute_name", "section_name", "course_title", F.explode("_exams").alias("exam_start"),
                    "session_type", F.col("start_ts").alias("session_start"))


def exam_cadence(delivery: DataFrame, reserve_hours: float = RESERVED_ASSESSMENT_HOURS) -> DataFrame:
    """Exam sessions, exam weeks and exam hours per section and semester against the reserve."""
    x = delivery.where(F.col("is_scheduled") & (F.col("session_type") == "EXAM") & F.col("section_name").isNotNull())
    g = (x.groupBy("institute_name", "section_name", "semester")
         .agg(F.count(F.lit(1)).alias("exam_sessions"), F.countDistinct(week_start("start_ts")).alias("exam_weeks"),
              F.sum(hours_between("start_ts", "end_ts")).alias("exam_hours")))
    return g.select("*", (F.col("exam_hours") <= reserve_hours).alias("within_reserve"))


def prerequisite_pairs(catalogue: DataFrame) -> DataFrame:
    """(course, prerequisite) catalogue titles: some prerequisite id of the
    course is listed among the prerequisite's course ids."""
    needs = catalogue.select(F.col("course_title").alias("course"),
                             F.explode(split_list("prereq_course_ids", ";")).alias("id"))
    owners = catalogue_ids(catalogue).select("id", F.col("course_title").alias("prerequisite"))
    return (needs.join(owners, "id").where(F.col("course") != F.col("prerequisite"))
            .select("course", "prerequisite").distinct())


def rule_prerequisite_order(delivery: DataFrame, catalogue: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sections where a course starts before its prerequisite course has finished."""
    mapped = (F.col("layer") == "delivered") & F.col("match_status").isin("exact", "partial")
    xw = crosswalk.where(mapped).select(F.col("course_key").alias("_k"), F.col("catalogue_course_title").alias("title"))
    d = (delivery.where("is_scheduled")
         .groupBy("institute_name", "section_name", crosswalk_key("course_title").alias("_k"))
         .agg(F.min("start_ts").alias("_first"), F.max("start_ts").alias("_last")))
    per_title = (d.join(xw, "_k").groupBy("institute_name", "section_name", "title")
                 .agg(F.min("_first").alias("course_start"), F.max("_last").alias("prerequisite_end")))
    # both sides of the requirement pair read this aggregate: write it once
    per_title = materialise(per_title, "prerequisite_order_titles")
    pairs = prerequisite_pairs(catalogue)
    b = per_title.select("institute_name", "section_name", F.col("title").alias("course"), "course_start").join(pairs, "course")
    a = per_title.select("institute_name", "section_name", F.col("title").alias("prerequisite"), "prerequisite_end")
    j = join_null_safe(b, a, ["institute_name", "section_name", "prerequisite"])
    return j.where(F.col("course_start") < F.col("prerequisite_end")).select(
        "institute_name", "section_name", "course", "prerequisite", "course_start", "prerequisite_end")


# Entry points --------------------------------------------------------------

def rule_consecutive_lectures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_consecutive_lectures(ExportSet(spark, data_dir).delivery)


def rule_lecture_practice_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_lecture_practice_gap(ExportSet(spark, data_dir).delivery)


def rule_uniform_pacing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_uniform_pacing(ExportSet(spark, data_dir).delivery)


def rule_exam_revision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_exam_revision(ExportSet(spark, data_dir).delivery)


def exam_cadence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam_cadence(ExportSet(spark, data_dir).delivery)


def rule_prerequisite_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    crosswalk = course_crosswalk_build(x.catalogue, x.delivery_export, x.content_items)
    return rule_prerequisite_order(x.delivery, x.catalogue, crosswalk)


# Reference SQL (DuckDB dialect, raw tables as views) for the rules.

def _entries_cte() -> str:
    from plandelta.plans.cleaners import CLEAN_COURSE_DELIVERY_SQL
    return (f"D AS ({CLEAN_COURSE_DELIVERY_SQL}), E AS (SELECT DISTINCT institute_name, section_name, course_title, "
            "session_type, start_ts FROM D WHERE is_scheduled AND section_name IS NOT NULL)")


RULE_CONSECUTIVE_LECTURES_SQL = f"""
WITH {_entries_cte()},
nx AS (SELECT *, lead(start_ts) OVER (PARTITION BY institute_name, section_name ORDER BY start_ts) AS nxt
       FROM (SELECT DISTINCT institute_name, section_name, start_ts FROM E))
SELECT a.institute_name, a.section_name, a.course_title, a.session_type, a.start_ts AS first_start, b.start_ts AS second_start
FROM E a JOIN nx ON nx.institute_name = a.institute_name AND nx.section_name = a.section_name AND nx.start_ts = a.start_ts
JOIN E b ON b.institute_name = a.institute_name AND b.section_name = a.section_name AND b.start_ts = nx.nxt
        AND b.course_title = a.course_title AND b.session_type = a.session_type
WHERE a.session_type IN ('LECTURE', 'QUIZ') AND CAST(a.start_ts AS DATE) = CAST(b.start_ts AS DATE)
"""

RULE_LECTURE_PRACTICE_GAP_SQL = f"""
WITH {_entries_cte()},
g AS (SELECT l.institute_name, l.section_name, l.course_title, l.start_ts AS lecture_start, min(p.start_ts) AS next_practice
      FROM E l LEFT JOIN E p ON p.session_type = 'PRACTICE' AND p.institute_name = l.institute_name
           AND p.section_name = l.section_name AND p.course_title = l.course_title AND p.start_ts >= l.start_ts
      WHERE l.session_type = 'LECTURE' GROUP BY ALL)
SELECT *, epoch(next_practice - lecture_start) / 3600.0 AS gap_hours,
       coalesce(epoch(next_practice - lecture_start) / 3600.0 <= 30, false) AS within_30h
FROM g
"""

RULE_EXAM_REVISION_SQL = f"""
WITH {_entries_cte()}
SELECT x.institute_name, x.section_name, x.course_title, x.start_ts AS exam_start, s.session_type, s.start_ts AS session_start
FROM E x JOIN E s ON s.institute_name = x.institute_name AND s.section_name = x.section_name AND s.course_title = x.course_title
WHERE x.session_type = 'EXAM' AND s.session_type IN ('LECTURE', 'PRACTICE')
  AND s.start_ts < x.start_ts AND s.start_ts >= x.start_ts - INTERVAL 2 DAY
"""

RULE_UNIFORM_PACING_SQL = f"""
WITH {_entries_cte()},
wk AS (SELECT institute_name, section_name, semester, CAST(date_trunc('week', start_ts) AS DATE) AS week_start, count(*) AS n
       FROM D WHERE is_scheduled AND section_name IS NOT NULL GROUP BY ALL),
sp AS (SELECT institute_name, section_name, semester, min(week_start) AS f, max(week_start) AS l, sum(n) AS total,
              max(n) AS peak FROM wk GROUP BY ALL),
cal AS (SELECT sp.*, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS week_start FROM sp)
SELECT cal.institute_name, cal.section_name, cal.semester, cal.week_start, coalesce(wk.n, 0) AS sessions,
       total / ((l - f) // 7 + 1) AS mean_sessions, peak / (total / ((l - f) // 7 + 1)) AS peak_ratio,
       coalesce(wk.n, 0) < 0.5 * (total / ((l - f) // 7 + 1)) AS collapse
FROM cal LEFT JOIN wk ON wk.institute_name = cal.institute_name AND wk.section_name = cal.section_name
     AND wk.semester IS NOT DISTINCT FROM cal.semester AND wk.week_start = cal.week_start
"""

EXAM_CADENCE_SQL = f"""
WITH {_entries_cte()}
SELECT institute_name, section_name, semester, count(*) AS exam_sessions,
       count(DISTINCT date_trunc('week', start_ts)) AS exam_weeks,
       sum(epoch(end_ts - start_ts) / 3600.0) FILTER (WHERE end_ts IS NOT NULL) AS exam_hours,
       sum(epoch(end_ts - start_ts) / 3600.0) FILTER (WHERE end_ts IS NOT NULL) <= 75 AS within_reserve
FROM D WHERE is_scheduled AND session_type = 'EXAM' AND section_name IS NOT NULL GROUP BY ALL
"""


def _crosswalk_sql() -> str:
    from plandelta.plans.catalogue import COURSE_CATALOGUE_SQL, COURSE_CROSSWALK_SQL
    return f"CAT AS ({COURSE_CATALOGUE_SQL}), X AS ({COURSE_CROSSWALK_SQL})"


RULE_PREREQUISITE_ORDER_SQL = f"""
WITH {_entries_cte()}, {_crosswalk_sql()},
ids AS (SELECT DISTINCT course_title, trim(u.id) AS id FROM CAT, unnest(string_split(course_ids, ';')) AS u(id)
        WHERE trim(u.id) <> ''),
needs AS (SELECT DISTINCT course_title, trim(u.id) AS id FROM CAT, unnest(string_split(prereq_course_ids, ';')) AS u(id)
          WHERE trim(u.id) <> ''),
pairs AS (SELECT DISTINCT n.course_title AS course, i.course_title AS prerequisite FROM needs n JOIN ids i ON i.id = n.id
          WHERE n.course_title <> i.course_title),
dt AS (SELECT D.institute_name, D.section_name, X.catalogue_course_title AS title, min(D.start_ts) AS f, max(D.start_ts) AS l
       FROM D JOIN X ON X.layer = 'delivered' AND X.match_status IN ('exact', 'partial')
            AND X.course_key = regexp_replace(trim(regexp_replace(trim(lower(trim(D.course_title))), '[^a-z0-9]+', ' ', 'g')),
                                              '\\badvance\\b', 'advanced', 'g')
       WHERE D.is_scheduled GROUP BY ALL)
SELECT b.institute_name, b.section_name, p.course, p.prerequisite, b.f AS course_start, a.l AS prerequisite_end
FROM pairs p JOIN dt b ON b.title = p.course
JOIN dt a ON a.title = p.prerequisite AND a.institute_name = b.institute_name
     AND a.section_name IS NOT DISTINCT FROM b.section_name
WHERE b.f < a.l
"""
