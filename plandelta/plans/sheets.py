"""Tables inside free-form workbook sheets.

A sheet may hold notes, several tables and spacer rows. A table is found by its
labels: the first row that carries all labels asked for starts it, wherever that
row stands, and the same labels further down start the next one. Cells are then read by
label. Where a label says little, as with weeks, the column is chosen by the values of
all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from plandelta.functions.dates import serial_or_iso_date, week_number
from plandelta.functions.numbers import number_clean
from plandelta.functions.text import UUID_PATTERN, uuid_extract
from plandelta.sources.workbook import workbook_name

SHEET = ["file", "sheet"]
# Title pattern of a sub-module row (a part of the course above it).
SUBMODULE_TITLE = r"(?i)\bpart\s*\d+\s*module\b"


def plain_label(cell: Column) -> Column:
    """A header cell in lower case, words in the singular, one space between them."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(cell, F.lit(""))), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, r"s\b", "")


def labelled_rows(rows: DataFrame, *labels: str) -> DataFrame:
    """Rows below a header that has all ``labels`` (in plain form), from every sheet that has one.

    Adds ``labels``, the plain labels of the sheet's first such header, and ``block``, which counts headers from 1.
    """
    plain = F.transform("cells", plain_label)
    is_header = F.forall(F.array(*map(F.lit, labels)), lambda label: F.array_contains("_plain", label))
    marked = rows.withColumn("_plain", plain).withColumn("_header", is_header)
    first = marked.where("_header").groupBy(*SHEET).agg(F.min_by("_plain", "row_idx").alias("labels"))
    so_far = Window.partitionBy(*SHEET).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.join(first, SHEET).withColumn("block", F.count_if("_header").over(so_far))
            .where("block > 0 and not _header").drop("_plain", "_header"))


def value_under(label: str) -> Column:
    """Trimmed cell below a label; '' where the row or the label is missing."""
    return cell_at(F.array_position("labels", label))


def cell_at(place: Column) -> Column:
    return F.coalesce(F.trim(F.when(place > 0, F.try_element_at("cells", place.cast("int")))), F.lit(""))


def best_column(table: DataFrame, fits, hint: str) -> DataFrame:
    """Per sheet the column with the most fitting values; one labelled with ``hint`` counts double."""
    cells = table.select(*SHEET, F.posexplode("cells").alias("i", "value"), "labels")
    weight = F.when(F.try_element_at("labels", F.col("i") + 1).contains(hint), 2).otherwise(1)
    counts = cells.where(fits(F.trim("value"))).groupBy(*SHEET, "i").agg(F.sum(weight).alias("n"))
    return counts.groupBy(*SHEET).agg((F.min_by("i", F.struct(-F.col("n"), "i")) + 1).alias("place"))


def campus_of(file: Column) -> Column:
    """Campus code from a workbook named '<CODE>-<kind>.xlsx'."""
    return F.substring_index(workbook_name(file), "-", 1)


def designed_sequence_from_sheets(rows: DataFrame) -> DataFrame:
    """Planned units: every row with a valid id below a 'Unit ID' label."""
    table = labelled_rows(rows, "unit id").withColumn("unit_id", value_under("unit id")).where(F.col("unit_id").rlike(f"^{UUID_PATTERN}$"))
    weeks = best_column(table, lambda v: week_number(v).isNotNull(), "week").withColumnRenamed("place", "week_at")
    days = best_column(table, lambda v: serial_or_iso_date(v).isNotNull(), "start").withColumnRenamed("place", "day_at")
    table = table.join(weeks, SHEET, "left").join(days, SHEET, "left")
    return table.select(
        campus_of(F.col("file")).alias("university"), F.coalesce(F.nullif(value_under("course"), F.lit("")), "sheet").alias("course"),
        value_under("topic").alias("topic"), "unit_id", week_number(cell_at(F.col("week_at"))).alias("week"),
        serial_or_iso_date(cell_at(F.col("day_at"))).alias("planned_start"), value_under("session name").alias("session_name"),
        value_under("type").alias("type"), "sheet", F.col("row_idx").cast("bigint").alias("seq"))


def course_plan_from_sheets(rows: DataFrame) -> DataFrame:
    """Planned courses: the first table of a sheet that gives courses a session count; later ones are drafts."""
    table = labelled_rows(rows, "course", "session count").where("block = 1").withColumn("course", value_under("course"))
    numbers = {"sessions_count": "session count", "session_hours": "session hour", "practice_hours": "practice hour",
               "micro_assessment_hours": "micro assessment hour", "weeks_required": "week required"}
    days = {"start_timeline": "start date", "end_timeline": "end date"}
    return table.where("course != ''").select(
        campus_of(F.col("file")).alias("university"), "course", *[number_clean(value_under(v)).alias(k) for k, v in numbers.items()],
        *[serial_or_iso_date(value_under(v)).alias(k) for k, v in days.items()], F.col("course").rlike(SUBMODULE_TITLE).alias("is_submodule"))


def designed_plan_from_sheets(rows: DataFrame) -> DataFrame:
    """Planned units (part 'sequence') and courses (part 'course_plan') in one table."""
    units = designed_sequence_from_sheets(rows).withColumn("part", F.lit("sequence"))
    return units.unionByName(course_plan_from_sheets(rows).withColumn("part", F.lit("course_plan")), allowMissingColumns=True)


def subject_tags_from_sheets(rows: DataFrame, campuses: DataFrame) -> DataFrame:
    """Local course names with their catalogue subject, from every sheet that tags courses of a university.

    The semester is the number behind 'sem' in the sheet's name. An unknown campus code stands for
    its own name (``campus_known`` false). Rows without campus, course or tag are skipped.
    """
    number = F.regexp_extract("sheet", r"(?i)sem[a-z]*\W*(\d+)", 1)
    found = labelled_rows(rows, "university name", "course name", "tag").select(
        F.when(number != "", F.concat(F.lit("Semester "), number)).otherwise(F.col("sheet")).alias("semester"),
        value_under("institute id").alias("institute_id"), value_under("university name").alias("university_short"),
        value_under("course name").alias("university_course"), value_under("tag").alias("subject_tag"),
        F.coalesce(uuid_extract(value_under("course link")), F.lit("")).alias("course_id"), value_under("credit").alias("credits"))
    names = campuses.select(F.upper("code").alias("_code"), F.col("institute_name").alias("_name"))
    named = found.where("university_short != '' and university_course != '' and subject_tag != ''").join(
        names, F.upper("university_short") == F.col("_code"), "left")
    return named.select("semester", "institute_id", "university_short", F.coalesce("_name", "university_short").alias("institute_name"),
                        "university_course", "subject_tag", "course_id", "credits", F.col("_name").isNotNull().alias("campus_known"))
