"""Student practice performance rollups.

Performance rows are un-keyed within a section, so every grain sums the
additive counts and recomputes each rate from those sums (a mean of row-level
percentages would be wrong). Attendance percentages are weighted by the
number of scheduled practices. All four grains are plain partial/final
aggregations: map-side combine keeps the shuffle to one row per group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandelta.functions.numbers import num, pct, ratio, whole
from plandelta.functions.text import id_normalise
from plandelta.plans.catalogue import catalogue_ids
from plandelta.sources.exports import ExportSet

GRAINS = {
    "section": ["institute_name", "semester", "section"],
    "college": ["institute_name", "semester"],
    "subject": ["institute_name", "semester", "subject"],
    "course": ["institute_name", "semester", "subject", "course_id"],
}


def perf_measures() -> list:
    """Aggregate expressions shared by every grain (intermediate sums included)."""
    def s(c: str):
        return F.sum(whole(c))

    def weighted(rate: str, weight: str):
        both = num(rate).isNotNull() & num(weight).isNotNull()
        return F.sum(F.when(both, num(rate) * num(weight)))

    return [
        F.max(whole("students")).alias("students"),
        s("scheduled_mcq_practices").alias("scheduled_mcq"),
        s("mcq_attempts").alias("mcq_attempts"),
        s("mcq_expected_attempts").alias("mcq_expected"),
        s("mcq_correct").alias("_mcq_correct"),
        weighted("mcq_attendance_pct", "scheduled_mcq_practices").alias("_mcq_att_num"),
        F.sum(num("scheduled_mcq_practices")).alias("_mcq_att_den"),
        s("scheduled_coding_practices").alias("scheduled_coding"),
        s("coding_attempts").alias("coding_attempts"),
        s("coding_expected_attempts").alias("coding_expected"),
        s("coding_completions").alias("coding_completions"),
        weighted("coding_attendance_pct", "scheduled_coding_practices").alias("_cod_att_num"),
        F.sum(num("scheduled_coding_practices")).alias("_cod_att_den"),
    ]


def perf_rollup(performance: DataFrame, grain: str) -> DataFrame:
    """Counts summed and rates recomputed at ``grain`` (section, college, subject or course)."""
    keys = GRAINS[grain]
    g = performance.groupBy(*keys).agg(*perf_measures())
    return g.select(
        *keys, "students", "scheduled_mcq", "mcq_attempts", "mcq_expected",
        pct("mcq_attempts", "mcq_expected", 1).alias("mcq_attempt_pct"),
        pct("_mcq_correct", "mcq_attempts", 1).alias("mcq_accuracy_pct"),
        ratio("_mcq_att_num", "_mcq_att_den", 1.0, 1).alias("mcq_attendance_pct"),
        "scheduled_coding", "coding_attempts", "coding_expected",
        pct("coding_attempts", "coding_expected", 1).alias("coding_attempt_pct"),
        "coding_completions",
        pct("coding_completions", "coding_attempts", 1).alias("coding_completion_pct"),
        ratio("_cod_att_num", "_cod_att_den", 1.0, 1).alias("coding_attendance_pct"),
    )


def course_id_resolution_rate(performance: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Share of distinct performance course ids (dash- and case-insensitive)
    that appear among the catalogue's listed ids."""
    ids = performance.where(F.col("course_id").isNotNull()).select(id_normalise("course_id").alias("id")).distinct()
    cat = catalogue_ids(catalogue).select(id_normalise("id").alias("id")).distinct().withColumn("_hit", F.lit(True))
    j = ids.join(cat, "id", "left")
    a = j.agg(F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("_hit").isNotNull()).alias("resolved"))
    return a.select("distinct_ids", "resolved", pct("resolved", "distinct_ids", 1).alias("pct_resolved"))


# Entry points --------------------------------------------------------------

def perf_by_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf_rollup(ExportSet(spark, data_dir).performance, "section")


def perf_by_college_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf_rollup(ExportSet(spark, data_dir).performance, "college")


def perf_by_subject_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf_rollup(ExportSet(spark, data_dir).performance, "subject")


def perf_by_course_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf_rollup(ExportSet(spark, data_dir).performance, "course")


def course_id_resolution_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return course_id_resolution_rate(x.performance, x.catalogue)


# Reference SQL (DuckDB dialect, raw tables as views) for the rollups.

def _perf_base_sql() -> str:
    num = "TRY_CAST({} AS DOUBLE)"
    cols = ", ".join(f"nullif(p.{c}, '') AS {c}" for c in [
        "course_id", "num_sections", "students", "scheduled_mcq_practices", "mcq_attendance", "mcq_attendance_pct",
        "total_mcq_questions", "mcq_attempts", "mcq_expected_attempts", "mcq_attempt_pct", "mcq_correct",
        "mcq_accuracy_pct", "scheduled_coding_practices", "coding_attendance", "coding_attendance_pct",
        "total_coding_problems", "coding_attempts", "coding_expected_attempts", "coding_attempt_pct",
        "coding_completions", "coding_completion_pct"])
    del num
    return f"""
    sp AS (SELECT DISTINCT c.institute_name, trim(regexp_replace(t.s, '\\s+', ' ', 'g')) AS spelling
           FROM campuses c, unnest(string_split(coalesce(c.perf_names, ''), '|')) AS t(s)),
    R AS (SELECT sp.institute_name, trim(regexp_replace(p.university, '\\s+', ' ', 'g')) AS university,
                 trim(regexp_replace(p.semester, '\\s+', ' ', 'g')) AS semester,
                 trim(regexp_replace(p.subject, '\\s+', ' ', 'g')) AS subject,
                 trim(regexp_replace(p.section, '\\s+', ' ', 'g')) AS section, {cols}
          FROM perf_export p JOIN sp ON sp.spelling = trim(regexp_replace(p.university, '\\s+', ' ', 'g'))
          WHERE sp.spelling <> '')"""


def _perf_sql(keys: list[str]) -> str:
    k = ", ".join(keys)

    def i(c: str) -> str:
        return f"CAST(round(TRY_CAST({c} AS DOUBLE)) AS BIGINT)"

    def d(c: str) -> str:
        return f"TRY_CAST({c} AS DOUBLE)"

    return f"""WITH {_perf_base_sql()}
    SELECT {k}, max({i('students')}) AS students,
           sum({i('scheduled_mcq_practices')}) AS scheduled_mcq, sum({i('mcq_attempts')}) AS mcq_attempts,
           sum({i('mcq_expected_attempts')}) AS mcq_expected,
           round(100.0 * sum({i('mcq_attempts')}) / nullif(sum({i('mcq_expected_attempts')}), 0), 1) AS mcq_attempt_pct,
           round(100.0 * sum({i('mcq_correct')}) / nullif(sum({i('mcq_attempts')}), 0), 1) AS mcq_accuracy_pct,
           round(sum({d('mcq_attendance_pct')} * {d('scheduled_mcq_practices')})
                 / nullif(sum({d('scheduled_mcq_practices')}), 0), 1) AS mcq_attendance_pct,
           sum({i('scheduled_coding_practices')}) AS scheduled_coding, sum({i('coding_attempts')}) AS coding_attempts,
           sum({i('coding_expected_attempts')}) AS coding_expected,
           round(100.0 * sum({i('coding_attempts')}) / nullif(sum({i('coding_expected_attempts')}), 0), 1) AS coding_attempt_pct,
           sum({i('coding_completions')}) AS coding_completions,
           round(100.0 * sum({i('coding_completions')}) / nullif(sum({i('coding_attempts')}), 0), 1) AS coding_completion_pct,
           round(sum({d('coding_attendance_pct')} * {d('scheduled_coding_practices')})
                 / nullif(sum({d('scheduled_coding_practices')}), 0), 1) AS coding_attendance_pct
    FROM R GROUP BY {k}"""


PERF_BY_SECTION_SQL = _perf_sql(GRAINS["section"])
PERF_BY_COLLEGE_SQL = _perf_sql(GRAINS["college"])
PERF_BY_SUBJECT_SQL = _perf_sql(GRAINS["subject"])
PERF_BY_COURSE_SQL = _perf_sql(GRAINS["course"])

COURSE_ID_RESOLUTION_SQL = f"""
WITH {_perf_base_sql()},
cat AS (SELECT DISTINCT replace(lower(trim(u.id)), '-', '') AS id
        FROM catalogue_rows, unnest(regexp_split_to_array(coalesce(course_ids, ''), '[;\\r\\n]')) AS u(id)
        WHERE trim(u.id) <> '' AND coalesce(trim(course_title), '') <> ''),
ids AS (SELECT DISTINCT replace(lower(course_id), '-', '') AS id FROM R WHERE course_id IS NOT NULL)
SELECT count(*) AS distinct_ids, count(*) FILTER (WHERE id IN (SELECT id FROM cat)) AS resolved,
       round(100.0 * count(*) FILTER (WHERE id IN (SELECT id FROM cat)) / nullif(count(*), 0), 1) AS pct_resolved
FROM ids
"""


def perf_rollups(performance: DataFrame) -> DataFrame:
    """All four grains in one pass (grouping sets): one scan and one shuffle,
    with a ``grain`` column naming each row's level and the rates recomputed
    from that level's sums."""
    keys = ["institute_name", "semester", "section", "subject", "course_id"]
    sets = [GRAINS[g] for g in ("section", "college", "subject", "course")]
    g = performance.groupingSets(sets, *keys).agg(F.grouping_id().alias("_gid"), *perf_measures())
    # grouping_id bits follow ``keys`` order; a set leaves its missing keys' bits on
    gid_of = {}
    for name in ("section", "college", "subject", "course"):
        bits = 0
        for i, k in enumerate(keys):
            if k not in GRAINS[name]:
                bits |= 1 << (len(keys) - 1 - i)
        gid_of[bits] = name
    grain = None
    for bits, name in gid_of.items():
        grain = F.when(F.col("_gid") == bits, name) if grain is None else grain.when(F.col("_gid") == bits, name)
    return g.select(
        grain.alias("grain"), *keys, "students", "scheduled_mcq", "mcq_attempts", "mcq_expected",
        pct("mcq_attempts", "mcq_expected", 1).alias("mcq_attempt_pct"),
        pct("_mcq_correct", "mcq_attempts", 1).alias("mcq_accuracy_pct"),
        ratio("_mcq_att_num", "_mcq_att_den", 1.0, 1).alias("mcq_attendance_pct"),
        "scheduled_coding", "coding_attempts", "coding_expected",
        pct("coding_attempts", "coding_expected", 1).alias("coding_attempt_pct"),
        "coding_completions",
        pct("coding_completions", "coding_attempts", 1).alias("coding_completion_pct"),
        ratio("_cod_att_num", "_cod_att_den", 1.0, 1).alias("coding_attendance_pct"),
    )


def perf_rollups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return perf_rollups(ExportSet(spark, data_dir).performance)
