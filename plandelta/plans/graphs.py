"""Graph products: course-title clusters and prerequisite depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandelta.functions.text import course_key_loose, split_list
from plandelta.operators.graph import dag_depth
from plandelta.operators.joins import prefixes
from plandelta.plans.catalogue import catalogue_ids
from plandelta.session import materialise
from plandelta.sources.exports import ExportSet


def course_title_clusters(*title_columns: DataFrame, min_prefix: int = 6) -> DataFrame:
    """Cluster title variants of one course by transitive key links.

    Titles sharing a non-empty loose key are one node of the key graph; keys
    are linked when one is a prefix of the other and the shorter has at least
    ``min_prefix`` characters, matched by one equi-join on exploded prefixes. A
    title with an empty key stands alone.
    """
    titles = None
    for df in title_columns:
        t = df.select(F.trim(F.col(df.columns[0])).alias("title")).where(F.col("title") != "")
        titles = t if titles is None else titles.unionByName(t)
    # the title vocabulary is read by every later step: write it once
    titles = materialise(titles.distinct().withColumn("_k", course_key_loose("title")), "title_vocabulary")
    keyed = titles.where(F.col("_k") != "")
    keys = keyed.select("_k").distinct()
    # keys linked by prefixes all start with the shortest key among them
    roots = (keys.select("_k", F.explode(prefixes(F.col("_k"), min_prefix)).alias("_p"))
             .join(keys.withColumnRenamed("_k", "_p"), "_p").groupBy("_k").agg(F.min_by("_p", F.length("_p")).alias("_root")))
    rooted = keyed.join(roots, "_k", "left").withColumn("_root", F.coalesce("_root", "_k"))
    names = rooted.groupBy("_root").agg(F.min("title").alias("cluster"))
    clustered = rooted.join(names, "_root").select("title", "cluster")
    alone = titles.where(F.col("_k") == "").select("title", F.col("title").alias("cluster"))
    allrows = clustered.unionByName(alone)
    sizes = allrows.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return allrows.join(sizes, "cluster").select("title", "cluster", "cluster_size")


def prerequisite_depth(catalogue: DataFrame) -> DataFrame:
    """Layers of prerequisites before each catalogue row (NULL on cycles)."""
    needs = catalogue.select(F.col("row_no").alias("node"), F.explode(split_list("prereq_course_ids", ";")).alias("id"))
    owners = catalogue_ids(catalogue).select("id", F.col("row_no").alias("required"))
    edges = needs.join(owners, "id").where(F.col("node") != F.col("required")).select("node", "required").distinct()
    d = dag_depth(catalogue.select(F.col("row_no").alias("node")), edges)
    return (catalogue.select("row_no", "course_title")
            .join(d.withColumnRenamed("node", "row_no"), "row_no")
            .select("row_no", "course_title", "direct", "depth"))


def course_title_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return course_title_clusters(x.delivery_export.select("course_title"), x.subject_tags.select("university_course"),
                                 x.plan_courses.select("course"))


def prerequisite_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prerequisite_depth(ExportSet(spark, data_dir).catalogue)
