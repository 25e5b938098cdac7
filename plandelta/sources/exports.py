"""Access to the raw export tables of one data folder.

A folder holds one Parquet file (or directory) per export, named after the
table. ``ExportSet`` reads them lazily; nothing is scanned until a job runs,
so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plandelta.session import saved_view

# The twelve raw exports of the teaching network, in load order.
RAW_TABLES = (
    "campuses",
    "catalogue_rows",
    "subject_tags",
    "plan_courses",
    "plan_units",
    "content_items",
    "delivery_export",
    "unit_export",
    "feedback_scores",
    "feedback_comments",
    "perf_export",
    "issue_log",
)


def _text(*names: str) -> list[tuple[str, str]]:
    return [(n, "string") for n in names]


# Declared layouts of the raw exports: text as exported, typed only where the
# export itself is typed. Declaring them skips schema inference on every read.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "campuses": _text("code", "institute_name", "designed_data_available", "prod_unit_id_coverage", "perf_names"),
    "catalogue_rows": [("row_no", "bigint")] + _text(
        "stack", "course_title", "course_outcome", "course_ids", "prereq_course_ids", "course_contents",
        "session_mastery_taxonomy"),
    "subject_tags": _text("semester", "institute_id", "university_short", "institute_name", "university_course",
                          "subject_tag", "course_id", "credits"),
    "plan_courses": _text("university", "course", "sessions_count", "session_hours", "practice_hours",
                          "micro_assessment_hours", "start_timeline", "end_timeline", "weeks_required", "is_submodule"),
    "plan_units": _text("university", "course", "topic", "unit_id", "week", "planned_start", "session_name", "type",
                        "sheet") + [("seq", "bigint")],
    "content_items": _text("course_id", "course_title", "topic_name", "unit_id", "unit_name", "object_type",
                           "question_id", "question_type", "difficulty", "content", "short_text", "answer",
                           "answer_explanation", "options", "test_cases"),
    "delivery_export": _text("institute_name", "batch_name", "section_name", "semester_title", "course_title",
                             "session_title", "session_type", "session_status", "instructor_name",
                             "instructor_category", "week_count", "week_status", "session_start", "session_end"),
    "unit_export": _text("institute_name", "batch_section_name", "derived_semester_title", "session_id",
                         "session_title", "session_type", "unit_id", "resource_type", "session_start_datetime",
                         "session_end_datetime"),
    "feedback_scores": _text("institute_name", "session_id", "session_title", "unit_ids", "total_feedbacks",
                             "session_understanding_rating", "teaching_quality_rating"),
    "feedback_comments": _text("institute_name", "session_id", "session_title", "unit_ids", "positive_feedbacks",
                               "neutral_feedbacks", "negative_feedbacks"),
    "perf_export": _text("university", "semester", "subject", "course_id", "course_name", "batch", "section",
                         "num_sections", "students", "scheduled_mcq_practices", "mcq_attendance", "mcq_attendance_pct",
                         "total_mcq_questions", "mcq_attempts", "mcq_expected_attempts", "mcq_attempt_pct",
                         "mcq_correct", "mcq_accuracy_pct", "scheduled_coding_practices", "coding_attendance",
                         "coding_attendance_pct", "total_coding_problems", "coding_attempts",
                         "coding_expected_attempts", "coding_attempt_pct", "coding_completions",
                         "coding_completion_pct"),
    "issue_log": [("issue_id", "bigint")] + _text(
        "universities_raw", "primary_layer", "category", "rca_group_category", "issue_title", "rca_description",
        "solutioning_direction", "status") + [("logged_at", "timestamp_ntz")],
}


def raw_schema_ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One export table by name from a folder of Parquet files (declared layout
    for the known exports, the file's own schema otherwise)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(raw_schema_ddl(name))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_text_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                  tolerant: bool = False) -> DataFrame:
    """CSV with a header, every column read as text and empty cells as NULL.

    Cells may hold quoted newlines. With ``tolerant`` malformed lines are
    skipped instead of failing the read.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("mode", "DROPMALFORMED" if tolerant else "FAILFAST"))
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path)
    return df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])


def write_text_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV sink with a header; NULL and '' both written as empty cells."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


class ExportSet:
    """The raw exports of one folder, plus the cleaned tables derived from them.

    Cleaned tables are DataFrame definitions (not data): each job composes
    them and Spark plans the whole chain at once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """One raw table; the same DataFrame is returned for repeated reads in a job."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name)
        return self._raw[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.raw(name)
        raise AttributeError(name)

    # Cleaned tables -----------------------------------------------------
    @cached_property
    def delivery(self) -> DataFrame:
        from plandelta.plans.cleaners import clean_course_delivery
        return clean_course_delivery(self.raw("delivery_export"))

    @cached_property
    def schedule(self) -> DataFrame:
        from plandelta.plans.cleaners import clean_unit_schedule
        return clean_unit_schedule(self.raw("unit_export"))

    @cached_property
    def feedback(self) -> DataFrame:
        from plandelta.plans.cleaners import session_feedback_build
        return session_feedback_build(self.raw("feedback_scores"), self.raw("feedback_comments"))

    @cached_property
    def performance(self) -> DataFrame:
        from plandelta.plans.cleaners import student_performance_build
        return student_performance_build(self.raw("perf_export"), self.raw("campuses"))

    @cached_property
    def issues(self) -> DataFrame:
        from plandelta.plans.cleaners import issues_build
        return issues_build(self.raw("issue_log"), self.raw("campuses"))

    @cached_property
    def sequence(self) -> DataFrame:
        from plandelta.plans.cleaners import designed_sequence_build
        return designed_sequence_build(self.raw("plan_units"))

    @cached_property
    def course_plan(self) -> DataFrame:
        from plandelta.plans.cleaners import designed_course_plan_build
        return designed_course_plan_build(self.raw("plan_courses"))

    @cached_property
    def catalogue(self) -> DataFrame:
        from plandelta.plans.catalogue import course_catalogue_build
        return course_catalogue_build(self.raw("catalogue_rows"), self.raw("content_items"))

    @cached_property
    def content(self) -> DataFrame:
        from plandelta.plans.catalogue import content_build
        return content_build(self.raw("content_items"))

    @cached_property
    def link(self) -> DataFrame:
        """Delivery bridged to the unit schedule, bridged once for each state of the two exports."""
        from plandelta.plans.delivery import session_link
        inputs = [f"{self.data_dir.rstrip('/')}/{name}.parquet" for name in ("delivery_export", "unit_export")]
        return saved_view(self.spark, "session_link", inputs, lambda: session_link(self.delivery, self.schedule))


def snake_case(name: str) -> str:
    """'Session Start DateTime' -> 'session_start_datetime' (export headers to column names)."""
    import re

    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    return s or "column"


def snake_case_columns(df: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Rename every column to snake_case keeping order; drop redundant ones by new name."""
    renamed = [(c, snake_case(c)) for c in df.columns]
    return df.select([F.col(f"`{old}`").alias(new) for old, new in renamed if new not in drop])


def malformed_line_count(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Lines of a CSV export that do not fit the expected columns (PERMISSIVE read
    with a corrupt-record column), to report what a tolerant read skipped, with
    the longest parsed line in characters."""
    schema = StructType([StructField(c, StringType()) for c in columns] + [StructField("_corrupt", StringType())])
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt").schema(schema).csv(path))
    # Spark refuses scans that read only the corrupt-record column, so the data
    # columns are read alongside it (every line is parsed against the layout)
    return df.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_corrupt").isNotNull()).alias("malformed"),
                  F.max(F.length(F.concat_ws(",", *[F.col(c) for c in columns]))).alias("longest_line"))


def register_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet and CSV file under ``folder`` registered as a temporary view
    named by its file stem (CSV read as text). Returns (name, path, format).

    The listing is file metadata from the ``binaryFile`` source (content not read).
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{parquet,csv}").load(folder).select("path"))
    listing = files.select(
        F.regexp_extract("path", r"([^/]+)\.(parquet|csv)$", 1).alias("name"), "path",
        F.regexp_extract("path", r"\.(parquet|csv)$", 1).alias("format"))
    for row in listing.collect():
        df = spark.read.parquet(row.path) if row.format == "parquet" else read_text_csv(spark, row.path)
        df.createOrReplaceTempView(row.name)
    return listing
