"""Nested content exports: course -> topics -> units -> questions.

Each course document nests its topics, units and questions. The reader
declares the schema (no inference pass over the files) and flattens with
chained ``explode_outer``: one row per question, and one row with NULL
question fields for a unit, topic or course without any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUESTION_FIELDS = ["question_text", "content", "short_text", "question_type", "difficulty_label", "toughness",
                   "default_code"]
NESTED_CONTENT_SCHEMA = (
    "course_title string, topics array<struct<topic_title: string, units: array<struct<unit_id: string, "
    "unit_title: string, questions: array<struct<" + ", ".join(f"{f}: string" for f in QUESTION_FIELDS) + ">>>>>>"
)


def read_nested_content(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    return spark.read.schema(NESTED_CONTENT_SCHEMA).option("multiLine", multi_line).json(path)


def flatten_nested_content(nested: DataFrame) -> DataFrame:
    """One row per question with its course, topic and unit."""
    t = nested.select("course_title", F.explode_outer("topics").alias("t"))
    u = t.select("course_title", F.col("t.topic_title").alias("topic_title"), F.explode_outer("t.units").alias("u"))
    q = u.select("course_title", "topic_title", F.col("u.unit_id").alias("unit_id"),
                 F.col("u.unit_title").alias("unit_title"), F.explode_outer("u.questions").alias("q"))
    return q.select("course_title", "topic_title", "unit_id", "unit_title",
                    *[F.col(f"q.{f}").alias(f) for f in QUESTION_FIELDS])


def json_nested_flatten(spark: SparkSession, path: str) -> DataFrame:
    return flatten_nested_content(read_nested_content(spark, path))
