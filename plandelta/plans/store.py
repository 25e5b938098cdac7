"""The analytics store: cleaned tables plus reconciliation views, built as a whole.

A build writes every table into a fresh version folder, then publishes a
one-row commit record. Readers take the newest committed version, so a
build that stops half-way is never seen (no mix of old and new tables) and
a rerun simply writes a new complete version.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandelta.plans import catalogue as cat
from plandelta.plans import cleaners as cl
from plandelta.plans import delivery as dv
from plandelta.plans import performance as pf
from plandelta.plans import planning as pl
from plandelta.session import checkpoint_dir, files_state
from plandelta.sources.exports import RAW_TABLES, ExportSet, read_text_csv

STORE_TABLES = [
    "clean_course_delivery", "clean_unit_schedule", "session_catalogue", "session_feedback_build",
    "instructor_sessions", "student_performance_build", "course_catalogue_build", "issues_build",
    "designed_sequence_build", "designed_course_plan_build", "content_build", "course_crosswalk_build",
    "campuses", "subject_tags",
]
STORE_VIEWS = [
    "delivered_sections", "deviation", "course_plan_vs_actual", "content_all", "college_summary", "session_link",
    "academic_plan_derived", "perf_by_section", "perf_by_college", "perf_by_subject", "perf_by_course",
]


def _tables(x: ExportSet) -> dict[str, DataFrame]:
    return {
        "clean_course_delivery": x.delivery,
        "clean_unit_schedule": x.schedule,
        "session_catalogue": cl.session_catalogue(x.unit_export),
        "session_feedback_build": x.feedback,
        "instructor_sessions": cl.instructor_sessions(x.delivery_export),
        "student_performance_build": x.performance,
        "course_catalogue_build": x.catalogue,
        "issues_build": x.issues,
        "designed_sequence_build": x.sequence,
        "designed_course_plan_build": x.course_plan,
        "content_build": x.content,
        "course_crosswalk_build": cat.course_crosswalk_build(x.catalogue, x.delivery_export, x.content_items),
        "campuses": x.campuses,
        "subject_tags": x.subject_tags,
    }


def _views(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    d, s, f = t["clean_course_delivery"], t["clean_unit_schedule"], t["session_feedback_build"]
    perf = t["student_performance_build"]
    return {
        "delivered_sections": cl.delivered_sections(s),
        "deviation": pl.deviation(t["designed_sequence_build"], s, t["campuses"]),
        "course_plan_vs_actual": pl.course_plan_vs_actual(t["designed_course_plan_build"], d, t["campuses"]),
        "content_all": cat.content_all(t["content_build"]),
        "college_summary": dv.college_summary(d, s, f, t["issues_build"], t["campuses"]),
        "academic_plan_derived": dv.academic_plan_derived(d),
        "perf_by_section": pf.perf_rollup(perf, "section"),
        "perf_by_college": pf.perf_rollup(perf, "college"),
        "perf_by_subject": pf.perf_rollup(perf, "subject"),
        "perf_by_course": pf.perf_rollup(perf, "course"),
    }


def write_exports(x: ExportSet, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """CSV exports and build reports of the cleaners, as their consumers expect them.

    CSVs carry a header; ordered exports are range-partitioned by the sort key
    so the part files read in order (no single-task funnel). Returns one row
    per written item with its row count. Fails when rendered content options
    still hold raw JSON.
    """
    leaks = cat.raw_json_leaks(tables["content_build"]).limit(1).count()
    if leaks:
        raise RuntimeError("content options still hold raw JSON after rendering")
    d, s, p = tables["clean_course_delivery"], tables["clean_unit_schedule"], tables["designed_sequence_build"]
    lo, hi = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), F.lit("2027-01-01 00:00:00").cast("timestamp_ntz")
    csv = {
        "session_catalogue": tables["session_catalogue"],
        "session_feedback": tables["session_feedback_build"],
        "session_feedback_safe": cl.session_feedback_safe(tables["session_feedback_build"]),
        "instructor_sessions": tables["instructor_sessions"].orderBy(F.col("total_sessions").desc(), "instructor_name"),
        "student_performance": tables["student_performance_build"],
        "courses": tables["course_catalogue_build"],
        "issues": tables["issues_build"],
        "designed_sequence": tables["designed_sequence_build"],
        "designed_course_plan": tables["designed_course_plan_build"],
        "course_crosswalk": tables["course_crosswalk_build"],
        "unmapped_courses": dv.unmapped_courses_report(d, tables["subject_tags"])
        .orderBy(F.col("sessions").desc(), "institute_name", "university_course"),
    }
    reports = {
        "delivery_schedule_counts": d.agg(F.count_if("is_scheduled").alias("scheduled"),
                                          F.count_if(~F.col("is_scheduled")).alias("never_scheduled")),
        "unit_schedule_out_of_window": s.where((F.col("start_ts") < lo) | (F.col("start_ts") >= hi)),
        "designed_sequence_out_of_range": p.where((F.col("planned_start") < F.lit("2024-01-01").cast("date"))
                                                  | (F.col("planned_start") > F.lit("2027-12-31").cast("date"))),
        "performance_quarantine": cl.unmapped_performance_spellings(x.perf_export, x.campuses),
        "unknown_campus_codes": cl.unknown_code_report(x.issue_log, x.campuses),
    }
    written = []
    for name, df in csv.items():
        df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(f"{out_dir}/csv/{name}")
        written.append((name, "csv"))
    content = tables["content_build"]
    for kind in ("reading", "objective", "coding", "editorial"):
        content.where(F.col("kind") == kind).write.mode("errorifexists").parquet(f"{out_dir}/content/{kind}")
        written.append((f"content_{kind}", "content"))
    for name, df in reports.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/reports/{name}")
        written.append((name, "report"))
    spark = x.spark
    counts = None
    for name, kind in written:
        folder = {"csv": "csv", "content": "content", "report": "reports"}[kind]
        leaf = name.removeprefix("content_") if kind == "content" else name
        path = f"{out_dir}/{folder}/{leaf}"
        c = (read_text_csv(spark, path) if kind == "csv" else spark.read.parquet(path)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def committed_builds(spark: SparkSession, store_root: str) -> DataFrame | None:
    try:
        return spark.read.option("recursiveFileLookup", "true").json(f"{store_root}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, store_root: str):
    """(version folder, fingerprint) of the newest committed build, or (None, None)."""
    commits = committed_builds(spark, store_root)
    if commits is None:
        return None, None
    row = commits.orderBy(F.col("committed_at").desc()).select("version", "fingerprint").first()
    return (row.version, row.fingerprint) if row else (None, None)


def store_build(spark: SparkSession, data_dir: str, store_root: str, fingerprint: str | None = None) -> DataFrame:
    """Rebuild the store from the raw exports; list its tables and views with row counts.

    Cleaners are written first and the views are defined over the written
    tables (re-read from the store), so views never recompute raw parsing.
    ``session_link`` is materialised as the bridged table later views reuse.
    """
    x = ExportSet(spark, data_dir)
    version = f"{store_root.rstrip('/')}/v-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    written: dict[str, DataFrame] = {}
    for name, df in _tables(x).items():
        writer = df.write.mode("errorifexists")
        if name == "clean_course_delivery":
            writer = writer.partitionBy("semester")
        writer.parquet(f"{version}/{name}")
        back = spark.read.schema(df.schema).parquet(f"{version}/{name}")
        written[name] = back.select(*df.columns)
    missing = [n for n in STORE_TABLES if n not in written]
    if missing:
        raise RuntimeError(f"store build is missing tables: {missing}")
    dv.session_link(written["clean_course_delivery"], written["clean_unit_schedule"]).write.parquet(f"{version}/session_link")
    views = _views(written)
    views["session_link"] = spark.read.parquet(f"{version}/session_link")
    for name, df in {**written, **views}.items():
        df.createOrReplaceTempView(name)
    listing = [(n, "table", written[n]) for n in STORE_TABLES] + [(n, "view", views[n]) for n in STORE_VIEWS]
    counts = None
    for name, kind, df in listing:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    counts.write.parquet(f"{version}/_listing")
    write_exports(x, written, f"{version}/exports").write.parquet(f"{version}/_exports")
    commit = spark.createDataFrame(
        [(version, fingerprint or "", _dt.datetime.now(_dt.timezone.utc).isoformat())],
        "version string, fingerprint string, committed_at string")
    commit.coalesce(1).write.json(f"{store_root.rstrip('/')}/_commits/{uuid.uuid4().hex}")
    return spark.read.parquet(f"{version}/_listing")


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """State of the raw export files: names, sizes and times of change."""
    return files_state(spark, [f"{data_dir.rstrip('/')}/{t}.parquet" for t in RAW_TABLES])


def store_rebuild_on_change(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Rebuild only when the raw inputs changed since the last committed build.

    Returns the store listing with ``rebuilt`` telling whether this call built it.
    """
    fp = input_fingerprint(spark, data_dir)
    version, previous = current_version(spark, store_root)
    if version is not None and previous == fp:
        return spark.read.parquet(f"{version}/_listing").withColumn("rebuilt", F.lit(False))
    return store_build(spark, data_dir, store_root, fingerprint=fp).withColumn("rebuilt", F.lit(True))


def default_store_root(spark: SparkSession, data_dir: str) -> str:
    import hashlib

    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/store/{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"


def store_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_build(spark, data_dir, default_store_root(spark, data_dir), input_fingerprint(spark, data_dir))


def store_rebuild_on_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_rebuild_on_change(spark, data_dir, default_store_root(spark, data_dir))
