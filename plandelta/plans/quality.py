"""Data-quality jobs: duplicates, schema profile, completeness, ranges,
lossless-cleaning proof, the expectation suite and the issue heatmap.

Each profile is one aggregation pass per table with one expression per
column, unpivoted afterwards; no per-column jobs and no driver loops over data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandelta.functions.text import course_key, is_curriculum
from plandelta.plans.cleaners import SAFE_FEEDBACK_COLUMNS, session_feedback_safe
from plandelta.plans.delivery import college_summary, link_rate_check, unmapped_courses_report
from plandelta.plans.performance import perf_rollup
from plandelta.sources.exports import RAW_TABLES, ExportSet


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and exact repeats."""
    parts = []
    for name, df in tables.items():
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(g.agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                             "distinct_rows"))
    u = _union_all(parts)
    return u.select("table_name", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def store_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, Spark SQL type name and the table's row count.
    The schema rows are metadata; row counts are one count aggregation per table."""
    meta = [(name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = spark.createDataFrame(meta, "table_name string, column_name string, position int, data_type string")
    counts = _union_all([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                         for name, df in tables.items()])
    return schema.join(counts, "table_name").select("table_name", "column_name", "position", "data_type", "rows")


def completeness_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, filled cells, % filled and min/max filled length."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        cols = []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            if f.dataType.simpleString() == "string":
                filled = c.isNotNull() & (F.trim(c) != "")
                text = c
            else:
                filled = c.isNotNull()
                text = c.cast("string")
            ln = F.when(filled, F.length(text))
            aggs += [F.count_if(filled).alias(f"_p{i}"), F.min(ln).alias(f"_a{i}"), F.max(ln).alias(f"_b{i}")]
            cols.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"_p{i}").alias("present"),
                                 F.col(f"_a{i}").cast("int").alias("min_len"), F.col(f"_b{i}").cast("int").alias("max_len")))
        wide = df.agg(*aggs)
        parts.append(wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                 F.inline(F.array(*cols))))
    u = _union_all(parts)
    share = F.round(100.0 * F.col("present") / F.when(F.col("rows") != 0, F.col("rows")), 1)
    return u.select("table_name", "column_name", "rows", "present", share.alias("present_pct"), "min_len", "max_len")


def range_checks(delivery: DataFrame, schedule: DataFrame, sequence: DataFrame) -> DataFrame:
    """Out-of-window timestamps and planned dates, and end-before-start rows, per check."""
    lo, hi = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), F.lit("2027-01-01 00:00:00").cast("timestamp_ntz")

    def check(name: str, df: DataFrame, scope, bad) -> DataFrame:
        return (df.where(scope).agg(F.count(F.lit(1)).alias("checked"), F.count_if(bad).alias("bad"))
                .select(F.lit(name).alias("check_name"), "checked", "bad"))

    s_start, d_start = F.col("start_ts"), F.col("start_ts")
    parts = [
        check("unit_start_window", schedule, s_start.isNotNull(), (s_start < lo) | (s_start >= hi)),
        check("delivery_start_window", delivery, F.col("is_scheduled"), (d_start < lo) | (d_start >= hi)),
        check("planned_start_window", sequence, F.col("planned_start").isNotNull(),
              (F.col("planned_start") < F.lit("2024-01-01").cast("date"))
              | (F.col("planned_start") > F.lit("2027-12-31").cast("date"))),
        check("delivery_end_before_start", delivery, F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull(),
              F.col("end_ts") < F.col("start_ts")),
        check("unit_end_before_start", schedule, F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull(),
              F.col("end_ts") < F.col("start_ts")),
    ]
    return _union_all(parts).select("*", (F.col("bad") == 0).alias("ok"))


COPIED_DELIVERY_COLUMNS = ["institute_name", "batch_name", "section_name", "course_title", "session_title", "session_type"]


def reconcile_lossless(raw_delivery: DataFrame, delivery: DataFrame) -> DataFrame:
    """Filled cells and characters per copied column, raw against cleaned."""
    def profile(df: DataFrame, prefix: str) -> DataFrame:
        aggs = []
        for c in COPIED_DELIVERY_COLUMNS:
            filled = F.col(c).isNotNull() & (F.col(c) != "")
            aggs += [F.count_if(filled).alias(f"{c}__cells"),
                     F.coalesce(F.sum(F.when(filled, F.length(c))), F.lit(0)).cast("bigint").alias(f"{c}__chars")]
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__cells").alias(f"{prefix}_cells"),
                         F.col(f"{c}__chars").alias(f"{prefix}_chars")) for c in COPIED_DELIVERY_COLUMNS]
        return wide.select(F.inline(F.array(*rows)))

    src = profile(raw_delivery.where(F.coalesce(F.trim("institute_name"), F.lit("")) != ""), "source")
    tgt = profile(delivery, "target")
    j = src.join(tgt, "column_name")
    equal = (F.col("source_cells") == F.col("target_cells")) & (F.col("source_chars") == F.col("target_chars"))
    return j.select("column_name", "source_cells", "target_cells", "source_chars", "target_chars", equal.alias("equal"))


def issue_heatmap(issue_log: DataFrame) -> DataFrame:
    """Distinct and open issues per layer, category and month of logging."""
    open_ = F.coalesce(F.lower(F.trim("status")) != "closed", F.lit(True))
    return (issue_log.groupBy("primary_layer", "category", F.trunc("logged_at", "month").alias("month"))
            .agg(F.countDistinct("issue_id").alias("issues"),
                 F.countDistinct(F.when(open_, F.col("issue_id"))).alias("open_issues")))


def _checks(df: DataFrame, checks: list[tuple[str, object, float | None, float | None]]) -> DataFrame:
    """Several checks over one input in a single aggregation, one output row each:
    (check_name, value, min_value, max_value, ok)."""
    wide = df.agg(*[F.lit(value).cast("double").alias(f"_v{i}") if not hasattr(value, "alias")
                    else value.cast("double").alias(f"_v{i}") for i, (_, value, _, _) in enumerate(checks)])
    rows = []
    for i, (name, _, lo, hi) in enumerate(checks):
        v = F.col(f"_v{i}")
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (v >= lo)
        if hi is not None:
            ok = ok & (v <= hi)
        rows.append(F.struct(F.lit(name).alias("check_name"), v.alias("value"),
                             F.lit(lo).cast("double").alias("min_value"), F.lit(hi).cast("double").alias("max_value"),
                             F.coalesce(ok, F.lit(False)).alias("ok")))
    return wide.select(F.inline(F.array(*rows)))


def expectations(x: ExportSet) -> DataFrame:
    """The data suite as one table: (check_name, value, min_value, max_value, ok).

    Counts, rate ranges of every performance grain, distinct campus counts,
    no comment text in the safe feedback view, bridge coverage, key algebra
    and noise-free reports; each input is aggregated once for all its checks.
    """
    spark = x.spark
    summary = college_summary(x.delivery, x.schedule, x.feedback, x.issues, x.campuses)
    parts = [
        _checks(x.delivery, [("delivery_rows", F.count(F.lit(1)), 1, None),
                             ("scheduled_share_pct", 100.0 * F.avg(F.col("is_scheduled").cast("double")), 1, 100)]),
        _checks(x.schedule, [("schedule_rows", F.count(F.lit(1)), 1, None)]),
        _checks(x.catalogue, [("catalogue_courses", F.count(F.lit(1)), 1, None)]),
        _checks(summary, [("college_summary_campuses", F.countDistinct("institute_name"), 1, None),
                          ("college_summary_semesters", F.countDistinct("semester"), 1, 2)]),
        _checks(link_rate_check(x.link), [("link_rate", F.max("link_rate"), 0.70, 1.0)]),
        _checks(unmapped_courses_report(x.delivery, x.subject_tags),
                [("unmapped_report_noise_rows", F.count_if(~is_curriculum("university_course")), 0, 0)]),
    ]
    for grain in ("section", "college", "subject", "course"):
        p = perf_rollup(x.performance, grain)
        rates = [c for c in p.columns if c.endswith("_pct")]
        bad = sum((F.count_if((F.col(c) < 0) | (F.col(c) > 100)) for c in rates), F.lit(0))
        parts.append(_checks(p, [(f"perf_{grain}_rates_out_of_range", bad, 0, 0)]))
    safe = session_feedback_safe(x.feedback)
    leaked = [c for c in safe.columns if c.endswith("_feedbacks") and c != "total_feedbacks"]
    comments = [F.col(c) for c in ("positive_feedbacks", "neutral_feedbacks", "negative_feedbacks")]
    texts = x.feedback.select(F.explode(F.array(*comments)).alias("_text")).where("length(trim(_text)) > 0").distinct()
    published = safe.select(F.explode(F.array(*[F.col(c).cast("string") for c in safe.columns])).alias("_text")).distinct()
    parts.append(_checks(published.join(texts, "_text", "left_semi"), [("safe_feedback_comment_texts", F.count(F.lit(1)), 0, 0),
                                         ("safe_feedback_comment_columns", F.lit(len(leaked)), 0, 0),
                                         ("safe_feedback_columns", F.lit(len(safe.columns)),
                                          len(SAFE_FEEDBACK_COLUMNS), len(SAFE_FEEDBACK_COLUMNS))]))
    law = spark.createDataFrame([("Mathematics for Data Science", "Mathematics for Data Science - I", True),
                                 ("Web Application Development 1", "Web Application Development 2", False)],
                                "a string, b string, same boolean")
    parts.append(_checks(law, [("course_key_laws_broken",
                                F.count_if((course_key("a") == course_key("b")) != F.col("same")), 0, 0)]))
    return _union_all(parts)


# Entry points --------------------------------------------------------------

def _raw_tables(x: ExportSet) -> dict[str, DataFrame]:
    return {name: x.raw(name) for name in RAW_TABLES}


def duplicate_row_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_row_report(_raw_tables(ExportSet(spark, data_dir)))


def store_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_profile(spark, _raw_tables(ExportSet(spark, data_dir)))


def completeness_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness_profile(_raw_tables(ExportSet(spark, data_dir)))


def range_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return range_checks(x.delivery, x.schedule, x.sequence)


def reconcile_lossless_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return reconcile_lossless(x.delivery_export, x.delivery)


def issue_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return issue_heatmap(ExportSet(spark, data_dir).issue_log)


def expectations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expectations(ExportSet(spark, data_dir))


# Reference SQL (DuckDB dialect, raw tables as views) for the checks.

def _dss_ctes() -> str:
    from plandelta.plans.cleaners import CLEAN_COURSE_DELIVERY_SQL, CLEAN_UNIT_SCHEDULE_SQL, DESIGNED_SEQUENCE_SQL
    return f"D AS ({CLEAN_COURSE_DELIVERY_SQL}), S AS ({CLEAN_UNIT_SCHEDULE_SQL}), P AS ({DESIGNED_SEQUENCE_SQL})"


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in RAW_TABLES)

RANGE_CHECKS_SQL = f"""
WITH {_dss_ctes()}
SELECT 'unit_start_window' AS check_name, count(*) AS checked,
       count(*) FILTER (WHERE start_ts < TIMESTAMP '2024-01-01' OR start_ts >= TIMESTAMP '2027-01-01') AS bad
FROM S WHERE start_ts IS NOT NULL
UNION ALL
SELECT 'delivery_start_window', count(*),
       count(*) FILTER (WHERE start_ts < TIMESTAMP '2024-01-01' OR start_ts >= TIMESTAMP '2027-01-01') FROM D WHERE is_scheduled
UNION ALL
SELECT 'planned_start_window', count(*),
       count(*) FILTER (WHERE planned_start < DATE '2024-01-01' OR planned_start > DATE '2027-12-31')
FROM P WHERE planned_start IS NOT NULL
UNION ALL
SELECT 'delivery_end_before_start', count(*), count(*) FILTER (WHERE end_ts < start_ts)
FROM D WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
UNION ALL
SELECT 'unit_end_before_start', count(*), count(*) FILTER (WHERE end_ts < start_ts)
FROM S WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
"""

RECONCILE_LOSSLESS_SQL = f"""
WITH {_dss_ctes()},
src AS (SELECT * FROM delivery_export WHERE coalesce(trim(institute_name), '') <> '')
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM src WHERE coalesce({c}, '') <> '') AS source_cells, "
    f"(SELECT count(*) FROM D WHERE coalesce({c}, '') <> '') AS target_cells, "
    f"(SELECT coalesce(sum(length({c})), 0) FROM src WHERE coalesce({c}, '') <> '') AS source_chars, "
    f"(SELECT coalesce(sum(length({c})), 0) FROM D WHERE coalesce({c}, '') <> '') AS target_chars"
    for c in COPIED_DELIVERY_COLUMNS)

ISSUE_HEATMAP_SQL = """
SELECT primary_layer, category, CAST(date_trunc('month', logged_at) AS DATE) AS month, count(DISTINCT issue_id) AS issues,
       count(DISTINCT issue_id) FILTER (WHERE status IS NULL OR lower(trim(status)) <> 'closed') AS open_issues
FROM issue_log GROUP BY ALL
"""


READABILITY_SCHEMA = "path string, format string, bytes long, rows long, error string"


def _sweep_batches(batches):
    import pandas as pd
    import pyarrow.csv as pacsv
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        out = []
        for path, length in zip(batch["path"], batch["length"]):
            fmt = "parquet" if path.endswith(".parquet") else "csv"
            try:
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as fh:
                    if fmt == "parquet":
                        rows = pq.ParquetFile(fh).metadata.num_rows  # footer only
                    else:
                        rows = sum(b.num_rows for b in pacsv.open_csv(fh))  # streamed in blocks
                out.append((path, fmt, int(length), int(rows), None))
            except Exception as exc:
                out.append((path, fmt, int(length), None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["path", "format", "bytes", "rows", "error"])


def readability_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet/CSV file under ``folder``: readable or not, with its row count
    or the error. Files are listed by the ``binaryFile`` source without reading
    their bytes; each task opens its files itself and reads only the Parquet
    footer, or streams a CSV in blocks, so no file is held whole in memory."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{parquet,csv}").load(folder).select("path", "length"))
    return files.mapInPandas(_sweep_batches, READABILITY_SCHEMA)


def readability_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readability_sweep(spark, data_dir)
