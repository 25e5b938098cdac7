"""Delivery products: the session bridge and the campus/semester health views.

Most products here aggregate the cleaned delivery table ``D`` (one row per
section and planned session) or the bridged table ``L`` (``D`` plus a unit
session id). Aggregations rely on Spark's partial (map-side) aggregation, so
a campus holding a large share of rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plandelta.functions.dates import hours_between, week_start
from plandelta.functions.numbers import num, pct, ratio
from plandelta.functions.text import course_key, id_normalise, is_blank, is_curriculum, title_join_key
from plandelta.operators.joins import join_null_safe
from plandelta.session import materialise
from plandelta.sources.exports import ExportSet

MAIN_SEMESTERS = ("Semester 1", "Semester 2")
# Internal (non-campus) delivery entities left out of campus health views.
INTERNAL_ENTITIES = ("Central Training Institute", "Programme Ops")

LINK_DELIVERY_COLUMNS = [
    "institute_name", "semester", "course_title", "session_title", "session_type", "instructor_name",
    "instructor_category", "session_status", "section_name", "start_ts", "end_ts", "is_scheduled",
]


def session_link(delivery: DataFrame, schedule: DataFrame) -> DataFrame:
    """Bridge every delivery row to a unit-level session (same row count as ``delivery``).

    Delivery rows carry no session id. A row is matched on (campus,
    lower(trim(title)), start minute); failing that, on the same day. Each
    key's session is the smallest (session_id, unit_id, resource_type).

    Plan: the schedule is dealt out once by (campus, title, day) and reduced there
    to one row per key, holding the day's smallest triple and a map minute ->
    smallest triple (at most 1,440 entries). Delivery rows meet it in one join.
    Rows that cannot match (unscheduled: a third of the export, or untitled) are
    neither shuffled nor sorted; they are added as they are, unlinked.
    """
    day = ["institute_name", "_tkey", "_day"]
    trip = F.struct("session_id", "unit_id", "resource_type")
    s = (schedule.where(F.col("session_title").isNotNull() & F.col("start_ts").isNotNull())
         .select("institute_name", title_join_key("session_title").alias("_tkey"), F.to_date("start_ts").alias("_day"),
                 F.date_trunc("minute", "start_ts").alias("_minute"), trip.alias("_trip"))
         .repartition(*day))
    per_minute = s.groupBy(*day, "_minute").agg(F.min("_trip").alias("_trip"))
    per_day = (per_minute.groupBy(*day)
               .agg(F.min("_trip").alias("_day_trip"),
                    F.map_from_entries(F.collect_list(F.struct("_minute", "_trip"))).alias("_minutes")))

    d = delivery.select(*LINK_DELIVERY_COLUMNS)
    matchable = F.col("start_ts").isNotNull() & F.col("session_title").isNotNull() & F.col("institute_name").isNotNull()
    keyed = d.where(matchable).select("*", title_join_key("session_title").alias("_tkey"), F.to_date("start_ts").alias("_day"))
    j = keyed.join(per_day, day, "left")
    minute_trip = F.try_element_at("_minutes", F.date_trunc("minute", "start_ts"))
    j = j.select(*LINK_DELIVERY_COLUMNS, minute_trip.alias("_m"), F.col("_day_trip").alias("_d"))
    chosen = F.coalesce("_m", "_d")
    precision = F.when(F.col("_m").isNotNull(), "minute").when(F.col("_d").isNotNull(), "day").otherwise("none")
    matched = j.select(*LINK_DELIVERY_COLUMNS,
                       chosen["session_id"].alias("session_id"), chosen["unit_id"].alias("unit_id"),
                       chosen["resource_type"].alias("resource_type"),
                       chosen.isNotNull().alias("linked"), precision.alias("link_precision"))
    none = F.lit(None).cast("string")
    rest = d.where(~matchable).select(*LINK_DELIVERY_COLUMNS, none.alias("session_id"), none.alias("unit_id"), none.alias("resource_type"),
                                      F.lit(False).alias("linked"), F.lit("none").alias("link_precision"))
    return matched.unionByName(rest)


def _round_avg(c, digits: int = 2):
    return F.round(F.avg(c), digits)


def weekly_digest(delivery: DataFrame) -> DataFrame:
    """Delivery counted per campus, semester, course, section and week.

    Products with several distinct counts read this table: Spark copies its input once for each of them, and
    so copies these few rows instead of every delivery row.
    """
    return (delivery.groupBy("institute_name", "semester", "course_title", "section_name", week_start("start_ts").alias("week"))
            .agg(F.count_if("is_scheduled").alias("scheduled"), F.count_if(F.col("session_status") == "COMPLETED").alias("completed"),
                 F.count_if(F.col("is_scheduled") & (F.col("session_type") == "LECTURE")).alias("lectures"),
                 F.min("start_ts").alias("first_ts"), F.max("start_ts").alias("last_ts")))


def college_summary(delivery: DataFrame, schedule: DataFrame, feedback: DataFrame, issues: DataFrame,
                    campuses: DataFrame, min_sessions: int = 100) -> DataFrame:
    """Health per campus and semester (Semesters 1 and 2, real campuses with
    more than ``min_sessions`` scheduled sessions)."""
    d = weekly_digest(delivery.where(F.col("semester").isin(*MAIN_SEMESTERS)))
    g = (d.groupBy("institute_name", "semester")
         .agg(F.countDistinct("section_name").alias("sections"),
              F.countDistinct("course_title").alias("courses"),
              F.sum("scheduled").alias("scheduled_sessions"),
              F.sum("completed").alias("_completed"),
              F.countDistinct("week").alias("teaching_weeks"),
              F.to_date(F.min("first_ts")).alias("first_session"),
              F.to_date(F.max("last_ts")).alias("last_session")))
    g = g.where((F.col("scheduled_sessions") > min_sessions)
                & ~F.lower("institute_name").endswith("dc")
                & ~F.col("institute_name").isin(*INTERNAL_ENTITIES))

    sem_of_session = schedule.select("session_id", "semester").distinct()
    ratings = (feedback.join(sem_of_session, "session_id")
               .groupBy("institute_name", "semester")
               .agg(_round_avg(num("session_understanding_rating")).alias("avg_understanding"),
                    _round_avg(num("teaching_quality_rating")).alias("avg_teaching"),
                    F.countDistinct("session_id").alias("rated_sessions")))
    issue_counts = (issues.where(F.col("institute_name").isNotNull()).groupBy("institute_name")
                    .agg(F.countDistinct("issue_id").alias("recorded_issues")))
    designed = campuses.where(F.col("designed_data_available") == "yes").select("institute_name", F.lit(True).alias("_designed")).distinct()

    out = (g.join(ratings, ["institute_name", "semester"], "left")
           .join(issue_counts, "institute_name", "left")
           .join(designed, "institute_name", "left"))
    return out.select(
        "institute_name", "semester", "sections", "courses", "scheduled_sessions",
        pct("_completed", "scheduled_sessions", 0).alias("pct_completed"),
        "teaching_weeks", "first_session", "last_session", "avg_understanding", "avg_teaching",
        F.coalesce("rated_sessions", F.lit(0)).alias("rated_sessions"),
        F.coalesce("recorded_issues", F.lit(0)).alias("recorded_issues"),
        (F.coalesce("_designed", F.lit(False)) & (F.col("semester") == "Semester 1")).alias("has_designed_plan"),
    )


def academic_plan_derived(delivery: DataFrame) -> DataFrame:
    """Plan-like metrics derived from delivery per campus, semester and curriculum course.

    Over the weekly digest, grouping sets compute the course level and the
    campus-semester level (distinct sections, cohort start) together; a window
    over each campus-semester's course rows (bounded by its course list) hands
    the cohort values to its courses.
    """
    keys = ["institute_name", "semester", "course_title"]
    g = (weekly_digest(delivery).groupingSets([keys, keys[:2]], *keys)
         .agg(F.grouping_id().alias("_gid"),
              F.countDistinct("section_name").alias("_sections"),
              F.min("first_ts").alias("_min"), F.max("last_ts").alias("_max"),
              F.sum("lectures").alias("_lectures"),
              F.sum("scheduled").alias("scheduled_sessions"),
              F.sum("completed").alias("_completed"),
              F.countDistinct("week").alias("teaching_weeks")))
    cohort = Window.partitionBy("institute_name", "semester")
    g = (g.withColumn("_cohort_sections", F.max(F.when(F.col("_gid") == 1, F.col("_sections"))).over(cohort))
         .withColumn("_cohort_start", F.to_date(F.max(F.when(F.col("_gid") == 1, F.col("_min"))).over(cohort))))
    courses = g.where((F.col("_gid") == 0) & is_curriculum("course_title") & F.col("_cohort_start").isNotNull())
    return courses.select(
        "institute_name", "semester", "course_title",
        ratio("_lectures", "_cohort_sections", 1.0, 1).alias("sessions_per_section"),
        "scheduled_sessions", "teaching_weeks",
        F.to_date("_min").alias("first_session"), F.to_date("_max").alias("last_session"),
        F.datediff(F.to_date("_min"), "_cohort_start").cast("bigint").alias("start_slip_days"),
        pct("_completed", "scheduled_sessions", 0).alias("pct_completed"),
    )


def _semester_feedback(link: DataFrame, feedback: DataFrame) -> DataFrame:
    """Feedback rows placed in a (campus, semester) through the semester's linked sessions.
    Each feedback row counts once per semester however many delivery rows share its session.

    The sessions are dealt out by the keys of the join, so that one shuffle serves both it and the distinct rows.
    """
    sessions = (link.where(F.col("session_id").isNotNull()).select("institute_name", "semester", "session_id")
                .repartition("institute_name", "session_id").distinct())
    return feedback.join(sessions, ["institute_name", "session_id"])


def feedback_summary(link: DataFrame, feedback: DataFrame) -> DataFrame:
    f = _semester_feedback(link, feedback)
    return (f.groupBy("institute_name", "semester")
            .agg(F.count(F.lit(1)).alias("rated_rows"),
                 _round_avg(num("session_understanding_rating")).alias("avg_understanding"),
                 _round_avg(num("teaching_quality_rating")).alias("avg_teaching")))


def lowest_rated_sessions(link: DataFrame, feedback: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest teaching-rated feedback rows per campus and semester.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so only k rows per group and partition move, however hot a group is.
    """
    f = (_semester_feedback(link, feedback)
         .select("institute_name", "semester", "session_id", "session_title",
                 num("teaching_quality_rating").alias("teaching_quality_rating"), "total_feedbacks")
         .where(F.col("teaching_quality_rating").isNotNull()))
    w = Window.partitionBy("institute_name", "semester").orderBy(
        "teaching_quality_rating", "session_id", "session_title", "total_feedbacks")
    return f.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def link_precision_mix(link: DataFrame) -> DataFrame:
    return (link.where("is_scheduled").groupBy("institute_name", "semester", "link_precision")
            .agg(F.count(F.lit(1)).alias("rows")))


def link_rate_check(link: DataFrame, threshold: float = 0.70) -> DataFrame:
    """One row: scheduled rows, linked rows, their ratio and whether it meets ``threshold``."""
    a = link.where("is_scheduled").agg(F.count(F.lit(1)).alias("scheduled"), F.count_if("linked").alias("linked"))
    rate = F.col("linked") / F.when(F.col("scheduled") != 0, F.col("scheduled"))
    return a.select("scheduled", "linked", rate.alias("link_rate"), (rate >= threshold).alias("ok"))


def unlinked_diagnosis(link: DataFrame, schedule: DataFrame) -> DataFrame:
    """Unlinked scheduled rows: title known in the schedule at another time, or unknown."""
    known = (schedule.select("institute_name", title_join_key("session_title").alias("_tkey"))
             .where(F.col("_tkey").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    u = (link.where(F.col("is_scheduled") & ~F.col("linked"))
         .select("institute_name", "semester", title_join_key("session_title").alias("_tkey")))
    j = u.join(known, ["institute_name", "_tkey"], "left")
    g = (j.groupBy("institute_name", "semester")
         .agg(F.count(F.lit(1)).alias("unlinked"), F.count_if(F.col("_known").isNotNull()).alias("time_mismatch")))
    return g.select("institute_name", "semester", "unlinked", "time_mismatch",
                    (F.col("unlinked") - F.col("time_mismatch")).alias("title_unknown"),
                    F.round(100.0 * F.col("time_mismatch") / F.col("unlinked"), 0).cast("bigint").alias("time_mismatch_pct"))


def course_sessions(link: DataFrame, feedback: DataFrame, k: int = 200) -> DataFrame:
    """First ``k`` scheduled sessions per campus and course, with link and mean ratings."""
    # ties at the cut are broken by the remaining columns, so reruns keep the same rows
    w = Window.partitionBy("institute_name", "course_title").orderBy(
        "start_ts", "section_name", "session_title", "session_type", "link_precision", "session_id", "unit_id")
    first = (link.where("is_scheduled")
             .select("institute_name", "course_title", "session_title", "section_name", "start_ts",
                     "session_type", "link_precision", "session_id", "unit_id")
             .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn"))
    ratings = (feedback.groupBy("institute_name", "session_id")
               .agg(_round_avg(num("session_understanding_rating")).alias("avg_understanding"),
                    _round_avg(num("teaching_quality_rating")).alias("avg_teaching")))
    return first.join(ratings, ["institute_name", "session_id"], "left").select(
        "institute_name", "course_title", "session_title", "section_name", "start_ts", "session_type",
        "link_precision", "session_id", "unit_id", "avg_understanding", "avg_teaching")


def instructor_delivery(delivery: DataFrame) -> DataFrame:
    """Per campus, semester and instructor, with the campus's volume-weighted completion."""
    d = delivery.where(F.col("instructor_name").isNotNull())
    done = F.col("is_scheduled") & (F.col("session_status") == "COMPLETED")
    per = (d.groupBy("institute_name", "semester", "instructor_name")
           .agg(F.min("instructor_category").alias("instructor_category"),
                F.count_if("is_scheduled").alias("scheduled"),
                F.countDistinct(F.when(F.col("is_scheduled"), F.col("course_title"))).alias("courses"),
                F.count_if(done).alias("completed")))
    # campus totals over the instructors of a campus and semester (a bounded list)
    campus = Window.partitionBy("institute_name", "semester")
    return per.select("institute_name", "semester", "instructor_name", "instructor_category",
                      "scheduled", "courses", "completed", pct("completed", "scheduled", 0).alias("pct_completed"),
                      pct(F.sum("completed").over(campus), F.sum("scheduled").over(campus), 1)
                      .alias("campus_pct_completed"))


def sessions_with_feedback(*tables: DataFrame) -> DataFrame:
    """Distinct (campus, session) keys of raw feedback tables: which sessions have any feedback, without joining ratings to comments."""
    keys = None
    for t in tables:
        k = t.where(~is_blank("institute_name") & ~is_blank("session_id")).select("institute_name", id_normalise("session_id").alias("session_id"))
        keys = k if keys is None else keys.unionByName(k)
    return keys.distinct()


def _band(p):
    return F.when(p >= 80, "green").when(p >= 50, "amber").otherwise("red")


def alignment_scorecard(link: DataFrame, subject_tags: DataFrame, feedback: DataFrame) -> DataFrame:
    """Share of each link of the data chain that holds, per campus and semester (four rows each).

    The bridged table is reduced once to one row per (campus, semester, course,
    linked session) with its counts; that digest (far smaller than the bridged
    rows) is written once and feeds all four measures.
    """
    keys = ["institute_name", "semester"]
    sid = F.when(F.col("is_scheduled") & F.col("linked"), F.col("session_id"))
    digest = materialise(
        link.groupBy(*keys, "course_title", sid.alias("_sid"))
        .agg(F.count_if("is_scheduled").alias("_sched"),
             F.count_if(F.col("is_scheduled") & F.col("linked")).alias("_linked"),
             F.count_if(F.col("is_scheduled") & F.col("instructor_name").isNotNull()).alias("_instr")),
        "scorecard_digest")
    base = digest.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("_sched", "_linked", "_instr")])
    tags = (subject_tags.select("institute_name", "semester", course_key("university_course").alias("_ck"))
            .where(F.col("_ck").isNotNull()).distinct().withColumn("_tagged", F.lit(True)))
    titles = (digest.where(is_curriculum("course_title")).select(*keys, "course_title").distinct()
              .withColumn("_ck", course_key("course_title")))
    tag_share = (titles.join(tags, ["institute_name", "semester", "_ck"], "left").groupBy(*keys)
                 .agg(F.count_if(F.col("_tagged").isNotNull()).alias("_tag_num"), F.count(F.lit(1)).alias("_tag_den")))
    fb = feedback.select("institute_name", "session_id").distinct().withColumn("_fb", F.lit(True))
    sessions = (digest.where(F.col("_sid").isNotNull()).select(*keys, F.col("_sid").alias("session_id")).distinct()
                .join(fb, ["institute_name", "session_id"], "left").groupBy(*keys)
                .agg(F.count_if(F.col("_fb").isNotNull()).alias("_fb_num"), F.count(F.lit(1)).alias("_fb_den")))

    wide = join_null_safe(join_null_safe(base, tag_share, keys, "left"), sessions, keys, "left")
    z = F.lit(0).cast("bigint")
    rows = F.array(
        F.struct(F.lit("course_tag").alias("link"), F.coalesce("_tag_num", z).alias("numerator"),
                 F.coalesce("_tag_den", z).alias("denominator")),
        F.struct(F.lit("session_schedule").alias("link"), F.col("_linked").alias("numerator"),
                 F.col("_sched").alias("denominator")),
        F.struct(F.lit("session_instructor").alias("link"), F.col("_instr").alias("numerator"),
                 F.col("_sched").alias("denominator")),
        F.struct(F.lit("session_feedback").alias("link"), F.coalesce("_fb_num", z).alias("numerator"),
                 F.coalesce("_fb_den", z).alias("denominator")),
    )
    long = wide.select(*keys, F.inline(rows))
    p = F.coalesce(F.round(100.0 * F.col("numerator") / F.when(F.col("denominator") != 0, F.col("denominator")), 0),
                   F.lit(0.0)).cast("bigint")
    return long.select(*keys, "link", "numerator", "denominator", p.alias("pct"), _band(p).alias("band"))


def unmapped_courses_report(delivery: DataFrame, subject_tags: DataFrame) -> DataFrame:
    """Delivered curriculum courses (Semesters 1-2) with no subject tag, with session volume."""
    d = delivery.where(F.col("semester").isin(*MAIN_SEMESTERS) & is_curriculum("course_title"))
    volume = d.groupBy("institute_name", "semester", "course_title").agg(F.count(F.lit(1)).alias("sessions"))
    tags = (subject_tags.where(F.col("subject_tag").isNotNull())
            .select("institute_name", "semester", course_key("university_course").alias("_ck")).distinct())
    untagged = volume.withColumn("_ck", course_key("course_title")).join(
        tags, ["institute_name", "semester", "_ck"], "left_anti")
    return untagged.select("institute_name", F.col("course_title").alias("university_course"), "semester",
                           "sessions", F.lit(None).cast("string").alias("subject_tag"))


def approx_distinct_sections(delivery: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct sections, courses and instructors per campus and semester, by HLL sketches.

    Sketches are mergeable and of fixed size (2^lg_k registers, ~0.8% error at
    14), exact in their list mode for small counts; ``rows`` is exact.
    """
    def est(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))

    return (delivery.groupBy("institute_name", "semester")
            .agg(F.count(F.lit(1)).alias("rows"), est("section_name").alias("sections"),
                 est("course_title").alias("courses"), est("instructor_name").alias("instructors")))


def rating_quantiles(feedback: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th teaching-rating percentiles per campus (mergeable summaries)."""
    v = feedback.select("institute_name", num("teaching_quality_rating").alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy)
    return (v.groupBy("institute_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("institute_name", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def instructor_weekly_load(delivery: DataFrame) -> DataFrame:
    """Per instructor and week: distinct sessions, campuses and teaching hours.

    Sessions are first reduced to distinct (start, section, course) with
    their campuses (a set bounded by the campus list); exploding that set
    once per session lets one aggregation count sessions and hours on the
    first element and distinct campuses over all of them.
    """
    d = (delivery.where(F.col("is_scheduled") & F.col("instructor_name").isNotNull())
         .withColumn("week_start", week_start("start_ts")))
    sessions = (d.groupBy("instructor_name", "week_start", "start_ts", "section_name", "course_title")
                .agg(F.max(F.coalesce(hours_between("start_ts", "end_ts"), F.lit(0.0))).alias("_h"),
                     F.collect_set("institute_name").alias("_campuses")))
    spread = sessions.select("instructor_name", "week_start", "_h", F.posexplode("_campuses").alias("_pos", "_campus"))
    first = F.col("_pos") == 0
    return (spread.groupBy("instructor_name", "week_start")
            .agg(F.count_if(first).alias("sessions"), F.countDistinct("_campus").alias("campuses"),
                 F.sum(F.when(first, F.col("_h"))).alias("hours")))


# Entry points --------------------------------------------------------------

def session_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridged delivery table, saved in the shared folder, where later jobs on the same exports find it."""
    return ExportSet(spark, data_dir).link


def college_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return college_summary(x.delivery, x.schedule, x.feedback, x.issues, x.campuses)


def academic_plan_derived_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return academic_plan_derived(ExportSet(spark, data_dir).delivery)


def feedback_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return feedback_summary(x.link, x.feedback)


def lowest_rated_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return lowest_rated_sessions(x.link, x.feedback)


def link_precision_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_precision_mix(ExportSet(spark, data_dir).link)


def link_rate_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_rate_check(ExportSet(spark, data_dir).link)


def unlinked_diagnosis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return unlinked_diagnosis(x.link, x.schedule)


def course_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return course_sessions(x.link, x.feedback)


def instructor_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return instructor_delivery(ExportSet(spark, data_dir).delivery)


def alignment_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return alignment_scorecard(x.link, x.subject_tags, sessions_with_feedback(x.feedback_scores, x.feedback_comments))


def unmapped_courses_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return unmapped_courses_report(x.delivery, x.subject_tags)


def approx_distinct_sections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_sections(ExportSet(spark, data_dir).delivery)


def rating_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_quantiles(ExportSet(spark, data_dir).feedback)


def instructor_weekly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return instructor_weekly_load(ExportSet(spark, data_dir).delivery)


# Reference SQL (DuckDB dialect, raw tables as views) stating what the
# products return; the test suite compares the Spark jobs against it.

def _base_ctes() -> str:
    from plandelta.plans.cleaners import CLEAN_COURSE_DELIVERY_SQL, CLEAN_UNIT_SCHEDULE_SQL, SESSION_FEEDBACK_SQL
    return f"D AS ({CLEAN_COURSE_DELIVERY_SQL}), S AS ({CLEAN_UNIT_SCHEDULE_SQL}), F AS ({SESSION_FEEDBACK_SQL})"


SESSION_LINK_SQL = f"""
WITH {_base_ctes()},
s0 AS (SELECT institute_name, lower(trim(session_title)) AS tk, start_ts, session_id, unit_id, resource_type
       FROM S WHERE session_title IS NOT NULL AND start_ts IS NOT NULL),
sm AS (SELECT * FROM (SELECT institute_name, tk, date_trunc('minute', start_ts) AS m, session_id, unit_id, resource_type,
         row_number() OVER (PARTITION BY institute_name, tk, date_trunc('minute', start_ts)
                            ORDER BY session_id NULLS FIRST, unit_id NULLS FIRST, resource_type NULLS FIRST) AS rn
       FROM s0) WHERE rn = 1),
sd AS (SELECT * FROM (SELECT institute_name, tk, CAST(start_ts AS DATE) AS d, session_id, unit_id, resource_type,
         row_number() OVER (PARTITION BY institute_name, tk, CAST(start_ts AS DATE)
                            ORDER BY session_id NULLS FIRST, unit_id NULLS FIRST, resource_type NULLS FIRST) AS rn
       FROM s0) WHERE rn = 1)
SELECT D.institute_name, D.semester, D.course_title, D.session_title, D.session_type, D.instructor_name,
       D.instructor_category, D.session_status, D.section_name, D.start_ts, D.end_ts, D.is_scheduled,
       CASE WHEN sm.tk IS NOT NULL THEN sm.session_id ELSE sd.session_id END AS session_id,
       CASE WHEN sm.tk IS NOT NULL THEN sm.unit_id ELSE sd.unit_id END AS unit_id,
       CASE WHEN sm.tk IS NOT NULL THEN sm.resource_type ELSE sd.resource_type END AS resource_type,
       (sm.tk IS NOT NULL OR sd.tk IS NOT NULL) AS linked,
       CASE WHEN sm.tk IS NOT NULL THEN 'minute' WHEN sd.tk IS NOT NULL THEN 'day' ELSE 'none' END AS link_precision
FROM D
LEFT JOIN sm ON sm.institute_name = D.institute_name AND sm.tk = lower(trim(D.session_title))
            AND sm.m = date_trunc('minute', D.start_ts)
LEFT JOIN sd ON sd.institute_name = D.institute_name AND sd.tk = lower(trim(D.session_title))
            AND sd.d = CAST(D.start_ts AS DATE)
"""

_LINK_CTE = f"L AS ({SESSION_LINK_SQL})"

COLLEGE_SUMMARY_SQL = f"""
WITH {_base_ctes()},
g AS (SELECT institute_name, semester, count(DISTINCT section_name) AS sections, count(DISTINCT course_title) AS courses,
             count(*) FILTER (WHERE is_scheduled) AS scheduled_sessions,
             count(*) FILTER (WHERE session_status = 'COMPLETED') AS completed,
             count(DISTINCT date_trunc('week', start_ts)) AS teaching_weeks,
             CAST(min(start_ts) AS DATE) AS first_session, CAST(max(start_ts) AS DATE) AS last_session
      FROM D WHERE semester IN ('Semester 1', 'Semester 2') GROUP BY ALL),
r AS (SELECT F.institute_name, s.semester,
             round(avg(TRY_CAST(F.session_understanding_rating AS DOUBLE)), 2) AS avg_understanding,
             round(avg(TRY_CAST(F.teaching_quality_rating AS DOUBLE)), 2) AS avg_teaching,
             count(DISTINCT F.session_id) AS rated_sessions
      FROM F JOIN (SELECT DISTINCT session_id, semester FROM S) s ON s.session_id = F.session_id GROUP BY ALL),
i AS (SELECT u.institute_name, count(DISTINCT u.issue_id) AS recorded_issues
      FROM (SELECT i.issue_id, c.institute_name FROM issue_log i,
                   unnest(string_split(coalesce(i.universities_raw, ''), ',')) AS t(piece)
            JOIN campuses c ON upper(trim(t.piece)) = upper(c.code)) u GROUP BY ALL)
SELECT g.institute_name, g.semester, sections, courses, scheduled_sessions,
       round(100.0 * completed / nullif(scheduled_sessions, 0), 0) AS pct_completed,
       teaching_weeks, first_session, last_session, avg_understanding, avg_teaching,
       coalesce(rated_sessions, 0) AS rated_sessions, coalesce(recorded_issues, 0) AS recorded_issues,
       (g.semester = 'Semester 1' AND g.institute_name IN
          (SELECT institute_name FROM campuses WHERE designed_data_available = 'yes')) AS has_designed_plan
FROM g LEFT JOIN r ON r.institute_name = g.institute_name AND r.semester = g.semester
LEFT JOIN i ON i.institute_name = g.institute_name
WHERE scheduled_sessions > 100 AND NOT lower(g.institute_name) LIKE '%dc'
  AND g.institute_name NOT IN ('Central Training Institute', 'Programme Ops')
"""

ACADEMIC_PLAN_DERIVED_SQL = f"""
WITH {_base_ctes()},
c AS (SELECT institute_name, semester, count(DISTINCT section_name) AS sections,
             CAST(min(start_ts) AS DATE) AS cohort_start FROM D GROUP BY ALL HAVING min(start_ts) IS NOT NULL)
SELECT D.institute_name, D.semester, D.course_title,
       round(count(*) FILTER (WHERE is_scheduled AND session_type = 'LECTURE') / nullif(any_value(c.sections), 0), 1)
         AS sessions_per_section,
       count(*) FILTER (WHERE is_scheduled) AS scheduled_sessions,
       count(DISTINCT date_trunc('week', start_ts)) AS teaching_weeks,
       CAST(min(start_ts) AS DATE) AS first_session, CAST(max(start_ts) AS DATE) AS last_session,
       date_diff('day', any_value(c.cohort_start), CAST(min(start_ts) AS DATE)) AS start_slip_days,
       round(100.0 * count(*) FILTER (WHERE session_status = 'COMPLETED')
             / nullif(count(*) FILTER (WHERE is_scheduled), 0), 0) AS pct_completed
FROM D JOIN c ON c.institute_name IS NOT DISTINCT FROM D.institute_name AND c.semester IS NOT DISTINCT FROM D.semester
WHERE D.course_title IS NOT NULL
  AND NOT (lower(D.course_title) LIKE '%assessment%' OR lower(D.course_title) LIKE '%test your%'
           OR lower(D.course_title) LIKE '%test based%' OR lower(D.course_title) LIKE '%induction%'
           OR lower(D.course_title) LIKE '%orientation%' OR lower(D.course_title) LIKE '%foreign language%')
GROUP BY D.institute_name, D.semester, D.course_title
"""

FEEDBACK_SUMMARY_SQL = f"""
WITH {_base_ctes()}, {_LINK_CTE},
ls AS (SELECT DISTINCT institute_name, semester, session_id FROM L WHERE session_id IS NOT NULL)
SELECT ls.institute_name, ls.semester, count(*) AS rated_rows,
       round(avg(TRY_CAST(F.session_understanding_rating AS DOUBLE)), 2) AS avg_understanding,
       round(avg(TRY_CAST(F.teaching_quality_rating AS DOUBLE)), 2) AS avg_teaching
FROM F JOIN ls ON ls.institute_name = F.institute_name AND ls.session_id = F.session_id
GROUP BY ALL
"""

LINK_PRECISION_MIX_SQL = f"""
WITH {_base_ctes()}, {_LINK_CTE}
SELECT institute_name, semester, link_precision, count(*) AS rows FROM L WHERE is_scheduled GROUP BY ALL
"""

LINK_RATE_CHECK_SQL = f"""
WITH {_base_ctes()}, {_LINK_CTE}
SELECT count(*) AS scheduled, count(*) FILTER (WHERE linked) AS linked,
       count(*) FILTER (WHERE linked) / nullif(count(*), 0) AS link_rate,
       count(*) FILTER (WHERE linked) / nullif(count(*), 0) >= 0.70 AS ok
FROM L WHERE is_scheduled
"""

UNLINKED_DIAGNOSIS_SQL = f"""
WITH {_base_ctes()}, {_LINK_CTE},
k AS (SELECT DISTINCT institute_name, lower(trim(session_title)) AS tk FROM S WHERE session_title IS NOT NULL),
u AS (SELECT L.institute_name, L.semester, k.tk IS NOT NULL AS known FROM L
      LEFT JOIN k ON k.institute_name = L.institute_name AND k.tk = lower(trim(L.session_title))
      WHERE L.is_scheduled AND NOT L.linked)
SELECT institute_name, semester, count(*) AS unlinked, count(*) FILTER (WHERE known) AS time_mismatch,
       count(*) - count(*) FILTER (WHERE known) AS title_unknown,
       CAST(round(100.0 * count(*) FILTER (WHERE known) / count(*), 0) AS BIGINT) AS time_mismatch_pct
FROM u GROUP BY ALL
"""

INSTRUCTOR_DELIVERY_SQL = f"""
WITH {_base_ctes()},
p AS (SELECT institute_name, semester, instructor_name, min(instructor_category) AS instructor_category,
             count(*) FILTER (WHERE is_scheduled) AS scheduled,
             count(DISTINCT course_title) FILTER (WHERE is_scheduled) AS courses,
             count(*) FILTER (WHERE is_scheduled AND session_status = 'COMPLETED') AS completed
      FROM D WHERE instructor_name IS NOT NULL GROUP BY ALL),
c AS (SELECT institute_name, semester, round(100.0 * sum(completed) / nullif(sum(scheduled), 0), 1) AS campus_pct_completed
      FROM p GROUP BY ALL)
SELECT p.institute_name, p.semester, instructor_name, instructor_category, scheduled, courses, completed,
       round(100.0 * completed / nullif(scheduled, 0), 0) AS pct_completed, campus_pct_completed
FROM p JOIN c ON c.institute_name IS NOT DISTINCT FROM p.institute_name AND c.semester IS NOT DISTINCT FROM p.semester
"""

INSTRUCTOR_WEEKLY_LOAD_SQL = f"""
WITH {_base_ctes()},
x AS (SELECT * FROM D WHERE is_scheduled AND instructor_name IS NOT NULL),
ws AS (SELECT instructor_name, CAST(date_trunc('week', start_ts) AS DATE) AS week_start, start_ts, section_name, course_title,
             max(coalesce(epoch(end_ts - start_ts) / 3600.0, 0)) AS h
      FROM x GROUP BY ALL)
SELECT ws.instructor_name, ws.week_start, count(*) AS sessions, any_value(c.campuses) AS campuses, sum(h) AS hours
FROM ws JOIN (SELECT instructor_name, CAST(date_trunc('week', start_ts) AS DATE) AS week_start,
                    count(DISTINCT institute_name) AS campuses FROM x GROUP BY ALL) c
     ON c.instructor_name = ws.instructor_name AND c.week_start = ws.week_start
GROUP BY ws.instructor_name, ws.week_start
"""

_CK_SQL = ("regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
           "lower(trim({0})), '[-:_]', ' ', 'g'), '\\s+iv$', '4'), '\\s+iii$', '3'), '\\s+ii$', '2'), "
           "'\\s+i$', '1'), '[^a-z0-9]', '', 'g'), '1$', '')")
_CURRICULUM_SQL = ("({0} IS NOT NULL AND NOT (lower({0}) LIKE '%assessment%' OR lower({0}) LIKE '%test your%' "
                   "OR lower({0}) LIKE '%test based%' OR lower({0}) LIKE '%induction%' "
                   "OR lower({0}) LIKE '%orientation%' OR lower({0}) LIKE '%foreign language%'))")

UNMAPPED_COURSES_SQL = f"""
WITH {_base_ctes()},
t AS (SELECT DISTINCT institute_name, semester, {_CK_SQL.format('university_course')} AS ck FROM subject_tags
      WHERE subject_tag IS NOT NULL)
SELECT D.institute_name, D.course_title AS university_course, D.semester, count(*) AS sessions, NULL AS subject_tag
FROM D WHERE D.semester IN ('Semester 1', 'Semester 2') AND {_CURRICULUM_SQL.format('D.course_title')}
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.institute_name = D.institute_name AND t.semester = D.semester
                  AND t.ck = {_CK_SQL.format('D.course_title')})
GROUP BY ALL
"""

ALIGNMENT_SCORECARD_SQL = f"""
WITH {_base_ctes()}, {_LINK_CTE},
g AS (SELECT DISTINCT institute_name, semester FROM L),
b AS (SELECT institute_name, semester, count(*) FILTER (WHERE is_scheduled) AS sched,
             count(*) FILTER (WHERE is_scheduled AND linked) AS lnk,
             count(*) FILTER (WHERE is_scheduled AND instructor_name IS NOT NULL) AS ins FROM L GROUP BY ALL),
tg AS (SELECT DISTINCT institute_name, semester, {_CK_SQL.format('university_course')} AS ck FROM subject_tags),
ti AS (SELECT DISTINCT institute_name, semester, course_title FROM L WHERE {_CURRICULUM_SQL.format('course_title')}),
tc AS (SELECT ti.institute_name, ti.semester, count(*) AS den,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tg WHERE tg.institute_name = ti.institute_name
                   AND tg.semester = ti.semester AND tg.ck = {_CK_SQL.format('ti.course_title')})) AS num
       FROM ti GROUP BY ALL),
ss AS (SELECT DISTINCT institute_name, semester, session_id FROM L WHERE is_scheduled AND linked),
sf AS (SELECT ss.institute_name, ss.semester, count(*) AS den,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM F WHERE F.institute_name = ss.institute_name
                   AND F.session_id = ss.session_id)) AS num FROM ss GROUP BY ALL),
u AS (
  SELECT g.institute_name, g.semester, 'course_tag' AS link, coalesce(tc.num, 0) AS numerator, coalesce(tc.den, 0) AS denominator
  FROM g LEFT JOIN tc ON tc.institute_name IS NOT DISTINCT FROM g.institute_name AND tc.semester IS NOT DISTINCT FROM g.semester
  UNION ALL
  SELECT institute_name, semester, 'session_schedule', lnk, sched FROM b
  UNION ALL
  SELECT institute_name, semester, 'session_instructor', ins, sched FROM b
  UNION ALL
  SELECT g.institute_name, g.semester, 'session_feedback', coalesce(sf.num, 0), coalesce(sf.den, 0)
  FROM g LEFT JOIN sf ON sf.institute_name IS NOT DISTINCT FROM g.institute_name AND sf.semester IS NOT DISTINCT FROM g.semester)
SELECT institute_name, semester, link, numerator, denominator,
       CAST(coalesce(round(100.0 * numerator / nullif(denominator, 0)), 0) AS BIGINT) AS pct,
       CASE WHEN coalesce(round(100.0 * numerator / nullif(denominator, 0)), 0) >= 80 THEN 'green'
            WHEN coalesce(round(100.0 * numerator / nullif(denominator, 0)), 0) >= 50 THEN 'amber' ELSE 'red' END AS band
FROM u
"""

LOWEST_RATED_SESSIONS_SQL = f"""
WITH {_base_ctes()}, {_LINK_CTE},
ls AS (SELECT DISTINCT institute_name, semester, session_id FROM L WHERE session_id IS NOT NULL),
r AS (SELECT ls.institute_name, ls.semester, F.session_id, F.session_title,
             TRY_CAST(F.teaching_quality_rating AS DOUBLE) AS teaching_quality_rating, F.total_feedbacks
      FROM F JOIN ls ON ls.institute_name = F.institute_name AND ls.session_id = F.session_id
      WHERE TRY_CAST(F.teaching_quality_rating AS DOUBLE) IS NOT NULL)
SELECT institute_name, semester, session_id, session_title, teaching_quality_rating, total_feedbacks
FROM (SELECT *, row_number() OVER (PARTITION BY institute_name, semester
                                   ORDER BY teaching_quality_rating, session_id NULLS FIRST, session_title NULLS FIRST,
                                            total_feedbacks NULLS FIRST) AS rn FROM r)
WHERE rn <= 10
"""

COURSE_SESSIONS_SQL = f"""
WITH {_base_ctes()}, {_LINK_CTE},
k AS (SELECT * FROM (SELECT institute_name, course_title, session_title, section_name, start_ts, session_type,
                            link_precision, session_id, unit_id,
                            row_number() OVER (PARTITION BY institute_name, course_title
                                               ORDER BY start_ts, section_name NULLS FIRST, session_title NULLS FIRST,
                                                        session_type NULLS FIRST, link_precision NULLS FIRST,
                                                        session_id NULLS FIRST, unit_id NULLS FIRST) AS rn
                     FROM L WHERE is_scheduled) WHERE rn <= 200),
r AS (SELECT institute_name, session_id, round(avg(TRY_CAST(session_understanding_rating AS DOUBLE)), 2) AS u,
             round(avg(TRY_CAST(teaching_quality_rating AS DOUBLE)), 2) AS t FROM F GROUP BY ALL)
SELECT k.institute_name, course_title, session_title, section_name, start_ts, session_type, link_precision,
       k.session_id, unit_id, r.u AS avg_understanding, r.t AS avg_teaching
FROM k LEFT JOIN r ON r.institute_name = k.institute_name AND r.session_id = k.session_id
"""
