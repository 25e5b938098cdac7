"""Plan-versus-actual products and planning standards.

The designed plan (course level and unit level) is a bounded reference
table per campus; delivery grows. Delivery is always aggregated to the plan's
grain before it meets the plan, so joins never fan out over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandelta.functions.dates import days_between, week_start
from plandelta.functions.numbers import num, pct, ratio
from plandelta.functions.similarity import jaro_winkler_udf, letter_counts, similarity_bound
from plandelta.functions.text import course_key, course_key_loose, title_join_key
from plandelta.operators.joins import prefix_pairs
from plandelta.session import materialise
from plandelta.sources.exports import ExportSet

# Planning standards: semester hour budget, minimum instructional weeks and
# weekly hour ceiling.
SEMESTER_HOUR_BUDGET = 495.0
MIN_INSTRUCTIONAL_WEEKS = 15
WEEKLY_HOUR_CEILING = 33.0
PLAN_SEMESTER = "Semester 1"


def _campus_codes(campuses: DataFrame) -> DataFrame:
    return campuses.select("code", "institute_name", "designed_data_available")


def deviation(sequence: DataFrame, schedule: DataFrame, campuses: DataFrame) -> DataFrame:
    """Planned vs actual start per campus and unit: drift and delivered/dropped/added."""
    codes = _campus_codes(campuses)
    d = (sequence.where(F.col("unit_id").isNotNull())
         .join(codes.select(F.col("code").alias("university"), "institute_name"), "university")
         .groupBy("university", "institute_name", "unit_id")
         .agg(F.min("course").alias("course"), F.min("planned_start").alias("planned_start")))
    designed = codes.where(F.col("designed_data_available") == "yes").select("institute_name", F.col("code").alias("_v_code"))
    v = (schedule.where(F.col("semester") == PLAN_SEMESTER).join(designed, "institute_name")
         .groupBy("institute_name", "unit_id")
         .agg(F.min("_v_code").alias("_v_code"), F.min("start_ts").alias("actual_start")))
    d = d.withColumn("_d", F.lit(True))
    v = v.withColumnRenamed("institute_name", "_v_inst").withColumnRenamed("unit_id", "_v_unit").withColumn("_v", F.lit(True))
    j = d.join(v, (d["institute_name"] == v["_v_inst"]) & (d["unit_id"] == v["_v_unit"]), "full_outer")
    status = (F.when(F.col("_d").isNotNull() & F.col("_v").isNotNull(), "delivered")
              .when(F.col("_d").isNotNull(), "dropped").otherwise("added"))
    return j.select(
        F.coalesce("university", "_v_code").alias("university"),
        F.when(F.col("_d").isNotNull(), F.col("institute_name")).otherwise(F.col("_v_inst")).alias("institute_name"),
        "course",
        F.when(F.col("_d").isNotNull(), F.col("unit_id")).otherwise(F.col("_v_unit")).alias("unit_id"),
        "planned_start", "actual_start",
        days_between("planned_start", "actual_start").alias("drift_days"),
        status.alias("status"),
    )


PLAN_COLUMNS = ["planned_sessions", "planned_session_hours", "planned_practice_hours", "planned_micro_hours",
                "planned_total_hours", "planned_start", "planned_end", "planned_weeks"]
ACT_COLUMNS = ["actual_lectures_per_section", "actual_practice_per_section", "actual_exam_per_section",
               "actual_start", "actual_end", "actual_weeks", "pct_completed", "n_sections"]


def course_plan_vs_actual(course_plan: DataFrame, delivery: DataFrame, campuses: DataFrame) -> DataFrame:
    """Per campus and course: plan against per-section actuals (Semester 1).

    Plan and delivered titles match when their loose keys are equal or one
    is a prefix of the other; the prefix condition runs as two equi-joins on
    exploded prefixes (``prefix_pairs``), never as a nested-loop join.
    """
    codes = _campus_codes(campuses)
    plan = (course_plan.where(~F.col("is_submodule"))
            .join(codes.select(F.col("code").alias("university"), "institute_name"), "university")
            .select("university", "institute_name", "course", course_key_loose("course").alias("_pk"),
                    F.col("sessions_count").alias("planned_sessions"),
                    F.col("session_hours").alias("planned_session_hours"),
                    F.col("practice_hours").alias("planned_practice_hours"),
                    F.col("micro_assessment_hours").alias("planned_micro_hours"),
                    "planned_total_hours",
                    F.col("start_timeline").alias("planned_start"), F.col("end_timeline").alias("planned_end"),
                    F.col("weeks_required").alias("planned_weeks")))
    sem1 = delivery.where(F.col("semester") == PLAN_SEMESTER)
    secs = sem1.groupBy("institute_name").agg(F.countDistinct("section_name").alias("n_sections"))
    designed = codes.where(F.col("designed_data_available") == "yes").select("institute_name", F.col("code").alias("_a_code"))
    per_type = {t: F.count_if(F.col("session_type") == t) for t in ("LECTURE", "PRACTICE", "EXAM")}
    act = (sem1.where("is_scheduled").join(designed, "institute_name")
           .groupBy("institute_name", "course_title")
           .agg(F.min("_a_code").alias("_a_code"),
                per_type["LECTURE"].alias("_lec"), per_type["PRACTICE"].alias("_pra"), per_type["EXAM"].alias("_exa"),
                F.to_date(F.min("start_ts")).alias("actual_start"), F.to_date(F.max("start_ts")).alias("actual_end"),
                F.countDistinct(week_start("start_ts")).alias("actual_weeks"),
                pct(F.count_if(F.col("session_status") == "COMPLETED"), F.count(F.lit(1)), 0).alias("pct_completed"))
           .join(secs, "institute_name", "left")
           .select("institute_name", "course_title", "_a_code", course_key_loose("course_title").alias("_ak"),
                   course_key_loose("course_title").alias("_ak_act"),
                   ratio("_lec", "n_sections", 1.0, 1).alias("actual_lectures_per_section"),
                   ratio("_pra", "n_sections", 1.0, 1).alias("actual_practice_per_section"),
                   ratio("_exa", "n_sections", 1.0, 1).alias("actual_exam_per_section"),
                   "actual_start", "actual_end", "actual_weeks", "pct_completed", "n_sections"))

    # the delivery aggregate is read by the pair search and by the join: write it once
    act = materialise(act, "plan_vs_actual_act")
    pairs = prefix_pairs(plan.where(F.col("_pk") != ""), act.where(F.col("_ak") != ""),
                         ["institute_name"], "_pk", "_ak")
    # plan rows with their matching keys (or none), then a full outer join to the
    # delivery rows on the matched key: matched pairs, plan-only and delivery-only rows
    j = (plan.join(pairs, ["institute_name", "_pk"], "left")
         .withColumn("_p", F.lit(True))
         .join(act.drop("_ak").withColumnRenamed("institute_name", "_a_inst").withColumn("_a", F.lit(True)),
               (F.col("institute_name") == F.col("_a_inst")) & (F.col("_ak") == F.col("_ak_act")), "full_outer"))
    has_p, has_a = F.col("_p").isNotNull(), F.col("_a").isNotNull()
    coverage = F.when(has_p & has_a, "both").when(has_p, "planned_not_delivered").otherwise("delivered_not_planned")
    out = j.select(
        F.when(has_p, F.col("university")).otherwise(F.col("_a_code")).alias("university"),
        F.when(has_p, F.col("institute_name")).otherwise(F.col("_a_inst")).alias("institute_name"),
        F.when(has_p, F.col("course")).otherwise(F.col("course_title")).alias("course"),
        coverage.alias("coverage"), *PLAN_COLUMNS, *ACT_COLUMNS,
    ).where(F.col("university").isNotNull())
    return out.select("*", days_between("planned_start", "actual_start").alias("start_slip_days"),
                      (F.col("actual_lectures_per_section") - F.col("planned_sessions")).alias("session_gap"))


def semester_titles(delivery: DataFrame) -> DataFrame:
    """Distinct (campus, course_title, scheduled) of Semester-1 delivery: the title
    digest the fuzzy and tagged matches read instead of the delivery rows."""
    return (delivery.where((F.col("semester") == PLAN_SEMESTER) & F.col("course_title").isNotNull())
            .groupBy("institute_name", "course_title").agg(F.max("is_scheduled").alias("scheduled")))


def similarity_pairs(plan: DataFrame, titles: DataFrame) -> DataFrame:
    """Planned courses beside the titles of their campus that may be the most similar one, others left out.

    ``titles`` are distinct (institute_name, course_title).
    """
    a, b = title_join_key("course"), title_join_key("course_title")
    pairs = (plan.withColumn("_a", letter_counts(a)).join(titles.withColumn("_b", letter_counts(b)), "institute_name")
             .select("university", "course", "course_title", similarity_bound(a, b, F.col("_a"), F.col("_b")).alias("_bound")))
    promising = (pairs.groupBy("university", "course").agg(F.max_by("course_title", F.struct("_bound", "course_title")).alias("_title"))
                 .select("university", "course", jaro_winkler_udf(a, title_join_key("_title")).alias("_reached")))
    # the bound and the score round differently
    return pairs.join(promising, ["university", "course"]).where(F.col("_bound") >= F.col("_reached") - 1e-9).select("university", "course", "course_title")


def best_scores(pairs: DataFrame) -> DataFrame:
    """Highest score of each planned course; ties go to the smallest title."""
    scored = pairs.withColumn("_score", jaro_winkler_udf(title_join_key("course"), title_join_key("course_title")))
    return (scored.groupBy("university", "course")
            .agg(F.min_by("course_title", F.struct(-F.col("_score"), F.col("course_title"))).alias("best_title"), F.max("_score").alias("score")))


def fuzzy_title_match(course_plan: DataFrame, delivery: DataFrame, campuses: DataFrame,
                      accept: float = 0.90, titles: DataFrame | None = None) -> DataFrame:
    """Most similar Semester-1 delivered title at the same campus for each planned course.

    Candidates are distinct titles per campus (bounded by the campus's course
    vocabulary, not by delivery volume). Each course is first scored against its most promising title by
    ``similarity_bound``; only titles whose bound reaches that score are scored as well.
    """
    codes = _campus_codes(campuses)
    plan = (course_plan.where(~F.col("is_submodule"))
            .join(codes.select(F.col("code").alias("university"), "institute_name"), "university")
            .select("university", "course", "institute_name").distinct())
    cands = (titles if titles is not None else semester_titles(delivery)).select("institute_name", "course_title")
    best = best_scores(similarity_pairs(plan, cands))
    out = plan.select("university", "course").distinct().join(best, ["university", "course"], "left")
    return out.select("university", "course", "best_title", "score",
                      F.coalesce(F.col("score") >= accept, F.lit(False)).alias("accepted"))


def plan_explained(course_plan: DataFrame, delivery: DataFrame, campuses: DataFrame,
                   subject_tags: DataFrame) -> DataFrame:
    """Explain each planned course: delivered, delivered under a tagged name,
    delivered under a similar name (Jaro-Winkler >= 0.90) or not delivered.

    One row per planned (university, course); repeated plan rows count once. The actual
    lectures per section are those of all matching delivered titles, or of the title
    that a renamed course is delivered as; ``session_gap`` = actual - planned sessions.
    """
    names = ["university", "course", "is_submodule"]
    rest = [c for c in course_plan.columns if c not in names]
    course_plan = course_plan.groupBy(*names).agg(F.max(F.struct(*rest)).alias("_one")).select(*names, "_one.*")
    cpa = course_plan_vs_actual(course_plan, delivery, campuses)
    planned = cpa.where(F.col("coverage") != "delivered_not_planned")
    direct = (planned.groupBy("university", "institute_name", "course")
              .agg(F.first("planned_sessions").alias("planned_sessions"),
                   F.count_if(F.col("coverage") == "both").alias("_matches"),
                   F.sum("actual_lectures_per_section").alias("_actual")))
    # tagged: a subject-sheet row of the campus whose tag has the planned course's key,
    # and whose local course name was delivered in Semester 1
    titles = materialise(semester_titles(delivery), "semester_titles")
    delivered_keys = (titles.where("scheduled")
                      .select("institute_name", "course_title", course_key("course_title").alias("_lk")))
    tags = (subject_tags.where(F.col("subject_tag").isNotNull() & (F.col("semester") == PLAN_SEMESTER))
            .select("institute_name", course_key("subject_tag").alias("_tk"), course_key("university_course").alias("_lk"))
            .distinct())
    by_name = direct.select("university", "institute_name", "course", course_key("course").alias("_tk"))
    by_local_name = (by_name.withColumnRenamed("_tk", "_lk").join(tags, ["institute_name", "_lk"])
                     .select("university", "institute_name", "course", "_tk"))
    tagged = (by_name.unionByName(by_local_name).distinct().join(tags, ["institute_name", "_tk"]).join(delivered_keys, ["institute_name", "_lk"])
              .groupBy("university", "course").agg(F.min("course_title").alias("_tagged_as")))
    fuzzy = fuzzy_title_match(course_plan, delivery, campuses, titles=titles).where("accepted").select(
        "university", "course", F.col("best_title").alias("_similar_as"), F.col("score").alias("similarity"))
    j = direct.join(tagged, ["university", "course"], "left").join(fuzzy, ["university", "course"], "left")
    explanation = (F.when(F.col("_matches") > 0, "delivered")
                   .when(F.col("_tagged_as").isNotNull(), "delivered_as_tagged")
                   .when(F.col("_similar_as").isNotNull(), "delivered_as_similar")
                   .otherwise("not_delivered"))
    delivered_as = (F.when(F.col("_matches") > 0, F.lit(None).cast("string"))
                    .when(F.col("_tagged_as").isNotNull(), F.col("_tagged_as"))
                    .otherwise(F.col("_similar_as")))
    sem1 = delivery.where(F.col("semester") == PLAN_SEMESTER)
    sections = sem1.groupBy("institute_name").agg(F.countDistinct("section_name").alias("_sections"))
    counterpart = (sem1.where("is_scheduled").groupBy("institute_name", F.col("course_title").alias("_as"))
                   .agg(F.count_if(F.col("session_type") == "LECTURE").alias("_lectures")).join(sections, "institute_name")
                   .select("institute_name", "_as", ratio("_lectures", "_sections", 1.0, 1).alias("_as_actual")))
    j = j.withColumn("_as", delivered_as).join(counterpart, ["institute_name", "_as"], "left")
    actual = F.when(F.col("_matches") > 0, F.col("_actual")).otherwise(F.col("_as_actual"))
    return j.select("university", "institute_name", "course", explanation.alias("explanation"),
                    F.col("_as").alias("delivered_as"),
                    F.when(explanation == "delivered_as_similar", F.col("similarity")).alias("similarity"),
                    "planned_sessions",
                    actual.alias("actual_lectures_per_section"), (actual - F.col("planned_sessions")).alias("session_gap"))


def budget_utilisation(course_plan: DataFrame) -> DataFrame:
    """Planned hours per campus against the semester budget, week floor and weekly ceiling."""
    c = course_plan.where(~F.col("is_submodule"))
    g = c.groupBy("university").agg(F.sum("planned_total_hours").alias("planned_hours"),
                                    F.max("weeks_required").alias("max_weeks"))
    load = F.col("planned_hours") / F.lit(float(MIN_INSTRUCTIONAL_WEEKS))
    return g.select(
        "university", "planned_hours",
        F.round(100.0 * F.col("planned_hours") / F.lit(SEMESTER_HOUR_BUDGET), 1).alias("utilisation_pct"),
        "max_weeks", (F.col("max_weeks") < MIN_INSTRUCTIONAL_WEEKS).alias("under_planned_weeks"),
        load.alias("weekly_load"), (load > WEEKLY_HOUR_CEILING).alias("over_weekly_ceiling"),
        (F.col("planned_hours") > SEMESTER_HOUR_BUDGET).alias("over_budget"))


def submodule_rollup_check(course_plan: DataFrame) -> DataFrame:
    """Planned hours without sub-modules against the double-counted total."""
    top = ~F.col("is_submodule")
    return course_plan.groupBy("university").agg(
        F.count_if(top).alias("courses"), F.count_if(F.col("is_submodule")).alias("submodule_rows"),
        F.sum(F.when(top, F.col("planned_total_hours"))).alias("planned_hours"),
        F.sum("planned_total_hours").alias("hours_with_submodules"),
        F.sum(F.when(top, F.coalesce("sessions_count", F.lit(0.0)))).alias("planned_sessions"))


def revised_hours(plan_vs_actual: DataFrame) -> DataFrame:
    """Revised-plan hours: actual per-section sessions x the course's own
    planned hours-per-session (1 h per session for unplanned courses)."""
    c = plan_vs_actual.where(F.col("coverage").isin("both", "delivered_not_planned"))
    unplanned = F.col("coverage") == "delivered_not_planned"

    def scaled(actual: str, hours: str):
        r = F.when(unplanned, F.lit(1.0)).otherwise(ratio(hours, "planned_sessions"))
        return F.round(F.col(actual) * r, 0)

    return c.select("university", "institute_name", "course", "coverage",
                    scaled("actual_lectures_per_section", "planned_session_hours").alias("revised_session_hours"),
                    scaled("actual_practice_per_section", "planned_practice_hours").alias("revised_practice_hours"),
                    scaled("actual_exam_per_section", "planned_micro_hours").alias("revised_micro_hours"),
                    unplanned.alias("assumed"))


def planning_or_delivery(sequence: DataFrame, feedback: DataFrame, campuses: DataFrame,
                         plan_vs_actual: DataFrame, slip_days: int = 7, min_rated: int = 3) -> DataFrame:
    """Label designed courses with enough rated sessions as a planning or a delivery problem."""
    codes = _campus_codes(campuses).select(F.col("code").alias("university"), "institute_name")
    p = sequence.where(F.col("unit_id").isNotNull()).join(codes, "university").select(
        "university", "course", "institute_name", F.col("unit_id").alias("unit_ids"))
    j = feedback.join(p, ["institute_name", "unit_ids"])
    g = (j.groupBy("university", "course")
         .agg(F.countDistinct("session_id").alias("rated"),
              F.round(F.avg(num("session_understanding_rating")), 2).alias("understanding"),
              F.round(F.avg(num("teaching_quality_rating")), 2).alias("teaching"))
         .where(F.col("rated") >= min_rated))
    slip = plan_vs_actual.groupBy("university", "course").agg(F.max("start_slip_days").alias("slip"))
    out = g.join(slip, ["university", "course"], "left")
    low = (F.coalesce(F.col("understanding") < 4, F.lit(False)) | F.coalesce(F.col("teaching") < 4, F.lit(False)))
    label = F.when(low, "delivery").when(F.coalesce(F.col("slip") > slip_days, F.lit(False)), "planning").otherwise("neither")
    return out.select("university", "course", "rated", "understanding", "teaching", "slip", label.alias("label"))


def plan_id_coverage(deviation_rows: DataFrame) -> DataFrame:
    """Per campus: share of delivered Semester-1 units found in the plan."""
    s = F.col("status")
    g = deviation_rows.groupBy("university").agg(
        F.count_if(s == "delivered").alias("delivered"), F.count_if(s == "dropped").alias("dropped"),
        F.count_if((s == "added") & F.col("unit_id").isNotNull()).alias("added"))
    return g.select("*", pct("delivered", F.col("delivered") + F.col("added"), 1).alias("coverage_pct"))


def planning_calendar(delivery: DataFrame, min_weeks: int = MIN_INSTRUCTIONAL_WEEKS) -> DataFrame:
    """Per campus and semester: calendar weeks in the delivery span, weeks with
    no session (breaks) and instructional weeks. Pure aggregation arithmetic:
    no calendar is materialised."""
    g = (delivery.where("is_scheduled").groupBy("institute_name", "semester")
         .agg(week_start(F.min("start_ts")).alias("first_week"), week_start(F.max("start_ts")).alias("last_week"),
              F.countDistinct(week_start("start_ts")).alias("instructional_weeks")))
    available = (F.datediff("last_week", "first_week") / 7 + 1).cast("bigint")
    return g.select("institute_name", "semester", "first_week", "last_week", available.alias("available_weeks"),
                    (available - F.col("instructional_weeks")).alias("break_weeks"), "instructional_weeks",
                    (F.col("instructional_weeks") >= min_weeks).alias("meets_minimum"))


# Entry points --------------------------------------------------------------

def deviation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return deviation(x.sequence, x.schedule, x.campuses)


def course_plan_vs_actual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return course_plan_vs_actual(x.course_plan, x.delivery, x.campuses)


def fuzzy_title_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return fuzzy_title_match(x.course_plan, x.delivery, x.campuses)


def plan_explained_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return plan_explained(x.course_plan, x.delivery, x.campuses, x.subject_tags)


def budget_utilisation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_utilisation(ExportSet(spark, data_dir).course_plan)


def submodule_rollup_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return submodule_rollup_check(ExportSet(spark, data_dir).course_plan)


def revised_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return revised_hours(course_plan_vs_actual(x.course_plan, x.delivery, x.campuses))


def planning_or_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return planning_or_delivery(x.sequence, x.feedback, x.campuses,
                                course_plan_vs_actual(x.course_plan, x.delivery, x.campuses))


def plan_id_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return plan_id_coverage(deviation(x.sequence, x.schedule, x.campuses))


def planning_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning_calendar(ExportSet(spark, data_dir).delivery)


# Reference SQL (DuckDB dialect, raw tables as views) for the plan products.

def _plan_ctes() -> str:
    from plandelta.plans.cleaners import (
        CLEAN_COURSE_DELIVERY_SQL,
        CLEAN_UNIT_SCHEDULE_SQL,
        DESIGNED_COURSE_PLAN_SQL,
        DESIGNED_SEQUENCE_SQL,
    )
    return (f"D AS ({CLEAN_COURSE_DELIVERY_SQL}), S AS ({CLEAN_UNIT_SCHEDULE_SQL}), "
            f"C AS ({DESIGNED_COURSE_PLAN_SQL}), P AS ({DESIGNED_SEQUENCE_SQL})")


_KEY_LOOSE_SQL = ("regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
                  "lower(trim({0})), '[-:_]', ' ', 'g'), '\\s+iv$', '4'), '\\s+iii$', '3'), '\\s+ii$', '2'), "
                  "'\\s+i$', '1'), '[^a-z0-9]', '', 'g')")

DEVIATION_SQL = f"""
WITH {_plan_ctes()},
dp AS (SELECT P.university, c.institute_name, P.unit_id, min(P.course) AS course, min(P.planned_start) AS planned_start
      FROM P JOIN campuses c ON c.code = P.university WHERE P.unit_id IS NOT NULL GROUP BY ALL),
va AS (SELECT S.institute_name, S.unit_id, min(c.code) AS code, min(S.start_ts) AS actual_start
      FROM S JOIN campuses c ON c.institute_name = S.institute_name AND c.designed_data_available = 'yes'
      WHERE S.semester = 'Semester 1' GROUP BY ALL)
SELECT coalesce(dp.university, va.code) AS university,
       CASE WHEN dp.university IS NOT NULL THEN dp.institute_name ELSE va.institute_name END AS institute_name,
       dp.course, CASE WHEN dp.university IS NOT NULL THEN dp.unit_id ELSE va.unit_id END AS unit_id,
       dp.planned_start, va.actual_start, date_diff('day', dp.planned_start, CAST(va.actual_start AS DATE)) AS drift_days,
       CASE WHEN dp.university IS NOT NULL AND va.institute_name IS NOT NULL THEN 'delivered'
            WHEN dp.university IS NOT NULL THEN 'dropped' ELSE 'added' END AS status
FROM dp FULL OUTER JOIN va ON dp.institute_name = va.institute_name AND dp.unit_id = va.unit_id
"""

COURSE_PLAN_VS_ACTUAL_SQL = f"""
WITH {_plan_ctes()},
plan AS (SELECT C.university, c.institute_name, C.course, {_KEY_LOOSE_SQL.format('C.course')} AS k,
                C.sessions_count AS planned_sessions, C.session_hours AS planned_session_hours,
                C.practice_hours AS planned_practice_hours, C.micro_assessment_hours AS planned_micro_hours,
                C.planned_total_hours, C.start_timeline AS planned_start, C.end_timeline AS planned_end,
                C.weeks_required AS planned_weeks
         FROM C JOIN campuses c ON c.code = C.university WHERE NOT C.is_submodule),
secs AS (SELECT institute_name, count(DISTINCT section_name) AS n_sections FROM D WHERE semester = 'Semester 1' GROUP BY 1),
act AS (SELECT D.institute_name, D.course_title, min(c.code) AS code, {_KEY_LOOSE_SQL.format('D.course_title')} AS k,
               any_value(s.n_sections) AS n_sections,
               round(count(*) FILTER (WHERE session_type = 'LECTURE') / nullif(any_value(s.n_sections), 0), 1) AS lpp,
               round(count(*) FILTER (WHERE session_type = 'PRACTICE') / nullif(any_value(s.n_sections), 0), 1) AS ppp,
               round(count(*) FILTER (WHERE session_type = 'EXAM') / nullif(any_value(s.n_sections), 0), 1) AS epp,
               CAST(min(start_ts) AS DATE) AS actual_start, CAST(max(start_ts) AS DATE) AS actual_end,
               count(DISTINCT date_trunc('week', start_ts)) AS actual_weeks,
               round(100.0 * count(*) FILTER (WHERE session_status = 'COMPLETED') / count(*), 0) AS pct_completed
        FROM D JOIN campuses c ON c.institute_name = D.institute_name AND c.designed_data_available = 'yes'
        LEFT JOIN secs s ON s.institute_name = D.institute_name
        WHERE D.semester = 'Semester 1' AND D.is_scheduled GROUP BY D.institute_name, D.course_title)
SELECT coalesce(plan.university, act.code) AS university, coalesce(plan.institute_name, act.institute_name) AS institute_name,
       coalesce(plan.course, act.course_title) AS course,
       CASE WHEN plan.university IS NULL THEN 'delivered_not_planned' WHEN act.institute_name IS NULL THEN 'planned_not_delivered'
            ELSE 'both' END AS coverage,
       planned_sessions, planned_session_hours, planned_practice_hours, planned_micro_hours, planned_total_hours,
       planned_start, planned_end, planned_weeks, lpp AS actual_lectures_per_section, ppp AS actual_practice_per_section,
       epp AS actual_exam_per_section, actual_start, actual_end, actual_weeks, pct_completed, n_sections,
       date_diff('day', planned_start, actual_start) AS start_slip_days, lpp - planned_sessions AS session_gap
FROM plan FULL OUTER JOIN act ON plan.institute_name = act.institute_name AND plan.k <> '' AND act.k <> ''
     AND (starts_with(plan.k, act.k) OR starts_with(act.k, plan.k))
WHERE coalesce(plan.university, act.code) IS NOT NULL
"""

BUDGET_UTILISATION_SQL = f"""
WITH {_plan_ctes()}
SELECT university, sum(planned_total_hours) AS planned_hours, round(100.0 * sum(planned_total_hours) / 495, 1) AS utilisation_pct,
       max(weeks_required) AS max_weeks, max(weeks_required) < 15 AS under_planned_weeks,
       sum(planned_total_hours) / 15 AS weekly_load, sum(planned_total_hours) / 15 > 33 AS over_weekly_ceiling,
       sum(planned_total_hours) > 495 AS over_budget
FROM C WHERE NOT is_submodule GROUP BY university
"""

SUBMODULE_ROLLUP_SQL = f"""
WITH {_plan_ctes()}
SELECT university, count(*) FILTER (WHERE NOT is_submodule) AS courses, count(*) FILTER (WHERE is_submodule) AS submodule_rows,
       sum(planned_total_hours) FILTER (WHERE NOT is_submodule) AS planned_hours,
       sum(planned_total_hours) AS hours_with_submodules,
       sum(coalesce(sessions_count, 0)) FILTER (WHERE NOT is_submodule) AS planned_sessions
FROM C GROUP BY university
"""

PLANNING_CALENDAR_SQL = f"""
WITH {_plan_ctes()},
g AS (SELECT institute_name, semester, CAST(date_trunc('week', min(start_ts)) AS DATE) AS first_week,
             CAST(date_trunc('week', max(start_ts)) AS DATE) AS last_week,
             count(DISTINCT date_trunc('week', start_ts)) AS instructional_weeks
      FROM D WHERE is_scheduled GROUP BY ALL)
SELECT institute_name, semester, first_week, last_week, date_diff('day', first_week, last_week) // 7 + 1 AS available_weeks,
       date_diff('day', first_week, last_week) // 7 + 1 - instructional_weeks AS break_weeks, instructional_weeks,
       instructional_weeks >= 15 AS meets_minimum
FROM g
"""

PLAN_ID_COVERAGE_SQL = f"""
WITH dev AS ({DEVIATION_SQL})
SELECT university, count(*) FILTER (WHERE status = 'delivered') AS delivered, count(*) FILTER (WHERE status = 'dropped') AS dropped,
       count(*) FILTER (WHERE status = 'added' AND unit_id IS NOT NULL) AS added,
       round(100.0 * count(*) FILTER (WHERE status = 'delivered')
             / nullif(count(*) FILTER (WHERE status = 'delivered') + count(*) FILTER (WHERE status = 'added' AND unit_id IS NOT NULL), 0), 1)
         AS coverage_pct
FROM dev GROUP BY university
"""

REVISED_HOURS_SQL = f"""
WITH cpa AS ({COURSE_PLAN_VS_ACTUAL_SQL})
SELECT university, institute_name, course, coverage,
       round(actual_lectures_per_section * CASE WHEN coverage = 'delivered_not_planned' THEN 1.0
             ELSE planned_session_hours / nullif(planned_sessions, 0) END) AS revised_session_hours,
       round(actual_practice_per_section * CASE WHEN coverage = 'delivered_not_planned' THEN 1.0
             ELSE planned_practice_hours / nullif(planned_sessions, 0) END) AS revised_practice_hours,
       round(actual_exam_per_section * CASE WHEN coverage = 'delivered_not_planned' THEN 1.0
             ELSE planned_micro_hours / nullif(planned_sessions, 0) END) AS revised_micro_hours,
       coverage = 'delivered_not_planned' AS assumed
FROM cpa WHERE coverage IN ('both', 'delivered_not_planned')
"""

def _feedback_sql() -> str:
    from plandelta.plans.cleaners import SESSION_FEEDBACK_SQL
    return SESSION_FEEDBACK_SQL


FUZZY_TITLE_MATCH_SQL = f"""
WITH {_plan_ctes()},
plan AS (SELECT DISTINCT C.university, C.course, c.institute_name FROM C JOIN campuses c ON c.code = C.university
         WHERE NOT C.is_submodule),
cand AS (SELECT DISTINCT institute_name, course_title FROM D WHERE semester = 'Semester 1' AND course_title IS NOT NULL),
sc AS (SELECT plan.university, plan.course, cand.course_title,
              jaro_winkler_similarity(lower(trim(plan.course)), lower(trim(cand.course_title))) AS s
       FROM plan JOIN cand ON cand.institute_name = plan.institute_name),
best AS (SELECT university, course, arg_min(course_title, (-s, course_title)) AS best_title, max(s) AS score
         FROM sc GROUP BY ALL)
SELECT plan.university, plan.course, best.best_title, best.score, coalesce(best.score >= 0.90, false) AS accepted
FROM (SELECT DISTINCT university, course FROM plan) plan LEFT JOIN best USING (university, course)
"""

PLANNING_OR_DELIVERY_SQL = f"""
WITH {_plan_ctes()}, F AS ({_feedback_sql()}), cpa AS ({COURSE_PLAN_VS_ACTUAL_SQL}),
j AS (SELECT P.university, P.course, F.session_id, F.session_understanding_rating, F.teaching_quality_rating
      FROM F JOIN P ON P.unit_id = F.unit_ids JOIN campuses c ON c.code = P.university AND c.institute_name = F.institute_name
      WHERE P.unit_id IS NOT NULL),
g AS (SELECT university, course, count(DISTINCT session_id) AS rated,
             round(avg(TRY_CAST(session_understanding_rating AS DOUBLE)), 2) AS understanding,
             round(avg(TRY_CAST(teaching_quality_rating AS DOUBLE)), 2) AS teaching
      FROM j GROUP BY ALL HAVING count(DISTINCT session_id) >= 3),
sl AS (SELECT university, course, max(start_slip_days) AS slip FROM cpa GROUP BY ALL)
SELECT g.university, g.course, rated, understanding, teaching, slip,
       CASE WHEN coalesce(understanding < 4, false) OR coalesce(teaching < 4, false) THEN 'delivery'
            WHEN coalesce(slip > 7, false) THEN 'planning' ELSE 'neither' END AS label
FROM g LEFT JOIN sl ON sl.university = g.university AND sl.course = g.course
"""
