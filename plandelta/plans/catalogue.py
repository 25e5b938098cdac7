"""Catalogue and content products.

The catalogue checklist, the flat content export and the subject sheet are
reference tables of bounded size; they are joined against growing delivery
tables by key, with the small side broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plandelta.functions.jsontext import json_array_field_text, json_array_length, literal_dict_field
from plandelta.functions.text import (
    course_key,
    course_key_loose,
    crosswalk_key,
    html_strip,
    is_blank,
    is_curriculum,
    split_list,
)
from plandelta.operators.joins import contained_pairs, containment_pairs
from plandelta.operators.ordered import fill_down
from plandelta.sources.exports import ExportSet

# Content export object types and the kind each becomes.
CONTENT_KINDS = {"READING": "reading", "QUESTION": "objective", "CODING": "coding", "EDITORIAL": "editorial"}
# Workbook sheets that hold questions and the kind of each.
QUESTION_SHEETS = {"Objective Content JSON": "objective", "Classroom Quiz JSON": "classroom_quiz", "Coding Practice JSON": "coding"}


def course_catalogue_build(catalogue_rows: DataFrame, content_items: DataFrame) -> DataFrame:
    """Course list from the checklist sheet: stack headings carried down, id
    lists normalised to '; ', content and ingest status derived.

    The fill-down runs over ranges of sheet lines (``fill_down``), so no
    single task has to hold the whole sheet.
    """
    t = catalogue_rows.select(
        "row_no",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in
          ("stack", "course_title", "course_outcome", "course_ids", "prereq_course_ids",
           "course_contents", "session_mastery_taxonomy")])
    t = fill_down(t.withColumn("_heading", F.when(F.trim("stack") != "", F.trim("stack"))),
                  "row_no", "_heading", "_stack")
    t = t.withColumn("_stack", F.coalesce("_stack", F.lit("")))
    rows = t.where(F.trim("course_title") != "")
    ids = split_list("course_ids", r"[;\r\n]")
    rows = rows.select(
        "row_no", F.col("_stack").alias("stack"),
        F.trim("course_title").alias("course_title"), F.trim("course_outcome").alias("course_outcome"),
        F.array_join(ids, "; ").alias("course_ids"), ids.alias("_ids"),
        F.regexp_replace(F.trim("prereq_course_ids"), r"\r?\n", "; ").alias("prereq_course_ids"),
        F.when(F.trim("course_contents") != "", "yes").otherwise("no").alias("content_in_catalogue"),
        F.when(F.trim("session_mastery_taxonomy") != "", "yes").otherwise("no").alias("has_taxonomy"),
    )
    content_ids = content_items.where(F.col("course_id").isNotNull()).select(F.col("course_id").alias("_id")).distinct()
    loaded = (rows.select("row_no", F.explode("_ids").alias("_id"))
              .join(content_ids, "_id", "left_semi").select("row_no").distinct()
              .withColumn("_loaded", F.lit(True)))
    j = rows.join(loaded, "row_no", "left")
    status = (F.when(F.col("_loaded").isNotNull(), "loaded")
              .when(F.col("content_in_catalogue") == "yes", "not-ingested").otherwise("no-content"))
    return j.select("row_no", "stack", "course_title", "course_outcome", "course_ids", "prereq_course_ids",
                    "content_in_catalogue", "has_taxonomy", status.alias("ingest_status"))


def catalogue_ids(catalogue: DataFrame) -> DataFrame:
    """(row_no, course_title, id): one row per id listed by a catalogue row."""
    return catalogue.select("row_no", "course_title",
                            F.explode(F.array_distinct(split_list("course_ids", ";"))).alias("id"))


def answer_text(answer: Column) -> Column:
    """Answers of a JSON array as plain text, other text as it is."""
    return F.when(answer.startswith("["), json_array_field_text(answer, "content")).otherwise(F.coalesce(answer, F.lit("")))


def content_build(content_items: DataFrame) -> DataFrame:
    """Typed content rows by kind with HTML stripped and JSON fields as plain text."""
    kind = None
    for obj, k in CONTENT_KINDS.items():
        kind = (F.when(F.col("object_type") == obj, k) if kind is None
                else kind.when(F.col("object_type") == obj, k))
    expl = literal_dict_field("answer_explanation", "content")
    return content_items.where(F.col("object_type").isin(*CONTENT_KINDS)).select(
        "course_id", "course_title", "topic_name", "unit_id", "unit_name", kind.alias("kind"),
        "question_id", "question_type", "difficulty",
        html_strip("content").alias("text"),
        json_array_field_text(F.trim("options"), "content").alias("options_text"),
        answer_text(F.trim("answer")).alias("answer_text"),
        F.when(expl.isNotNull(), html_strip(expl)).otherwise(html_strip("answer_explanation")).alias("explanation"),
        json_array_length("test_cases").alias("test_case_count"),
    )


def course_content_build(content_sheets: DataFrame) -> DataFrame:
    """Readings and questions from the rows of the content teams' workbooks.

    The lowest row of a sheet is its header, and cells are read by its labels. The pages of a reading are joined by a
    blank line. A workbook without a course name in its cells has that of its file. Fails if options still hold raw JSON.
    """
    sheet = Window.partitionBy("workbook", "sheet")
    rows = (content_sheets.withColumn("header", F.min_by("cells", "row_id").over(sheet)).withColumn("top", F.min("row_id").over(sheet))
            .where("row_id > top"))
    cells = F.transform(F.arrays_zip("header", "cells"), lambda c: F.struct(F.lower(F.trim(c["header"])).alias("label"), F.trim(c["cells"]).alias("value")))
    rows = rows.select("row_id", "workbook", "sheet", F.filter(cells, lambda c: c["value"] != "").alias("filled"))

    def first_under(label: str) -> Column:
        return F.get(F.filter("filled", lambda c: c["label"] == label), F.lit(0))["value"]

    def under(*labels: str) -> Column:
        return F.coalesce(*map(first_under, labels), F.lit(""))

    named = under("course name", "course title")
    courses = rows.where(named != "").groupBy("workbook").agg(F.min_by(named, "row_id").alias("named"))
    file = F.regexp_replace(F.substring_index("workbook", "/", -1), r"\.[^.]*$", "")
    course = F.coalesce("named", F.trim(F.regexp_replace(file, r"(?i)\s*(course\s*)?contents?$", "")), F.lit(""))

    pages = F.transform(F.filter("filled", lambda c: c["label"].startswith("reading material content")), lambda c: c["value"])
    kind = F.create_map(*[F.lit(x) for pair in QUESTION_SHEETS.items() for x in pair])[F.col("sheet")]
    options = json_array_field_text(under("available_options"), "content")
    options = F.when(options.rlike(r'^\s*\[\s*\{\s*"'), F.raise_error(F.lit("options hold raw JSON"))).otherwise(options)

    def item(kind: Column, content: Column, options: Column, answer: Column) -> Column:
        return F.struct(kind.alias("kind"), content.alias("content"), options.alias("options"), answer.alias("correct_answer"))

    none = F.lit("")
    items = F.array(F.when(F.size(pages) > 0, item(F.lit("reading"), F.array_join(pages, "\n\n"), none, none)),
                    F.when(kind.isNotNull() & (under("content") != ""), item(kind, html_strip(under("content")), options, answer_text(under("correct_answer")))))
    found = rows.select("row_id", "workbook", under("module name", "topic name").alias("module"), under("unit id", "reading material name").alias("unit_id"),
                        F.explode(F.filter(items, lambda i: i.isNotNull())).alias("item"))
    return found.join(courses, "workbook", "left").select(
        "row_id", "item.kind", course.alias("course"), "module", "unit_id", "item.content", "item.options", "item.correct_answer")


def raw_json_leaks(content: DataFrame) -> DataFrame:
    """Rows whose rendered options still look like raw JSON (should be none)."""
    return content.where(F.col("options_text").rlike(r"^\s*[\[{]") | F.col("options_text").contains('"content"'))


def content_all(content: DataFrame) -> DataFrame:
    """One inventory of content items; editorials take the course and unit of
    the coding question they explain."""
    main = (content.where(F.col("kind").isin("reading", "objective", "coding"))
            .select(F.col("course_title").alias("course"), "kind", "unit_id"))
    coding = content.where(F.col("kind") == "coding").select("question_id", F.col("course_title").alias("course"),
                                                               "unit_id")
    editorial = (content.where(F.col("kind") == "editorial").select("question_id")
                 .join(coding, "question_id").select("course", F.lit("editorial").alias("kind"), "unit_id"))
    return main.unionByName(editorial).withColumn("source", F.lit("catalogue"))


def content_inventory(inventory: DataFrame) -> DataFrame:
    """Per course: items of each kind and the total."""
    kinds = ["reading", "objective", "coding", "editorial"]
    agg = inventory.groupBy("course").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    return agg.select("course", *kinds, sum((F.col(k) for k in kinds), F.lit(0)).alias("total"))


def content_by_course(catalogue: DataFrame, content: DataFrame) -> DataFrame:
    """Reading, objective and coding counts per catalogue row, through its id list."""
    ids = catalogue_ids(catalogue)
    k = content.select(F.col("course_id").alias("id"), "kind")
    return (ids.join(k, "id").groupBy("row_no", "course_title")
            .agg(*[F.count_if(F.col("kind") == x).alias(x) for x in ("reading", "objective", "coding")]))


def course_crosswalk_build(catalogue: DataFrame, delivery_export: DataFrame, content_items: DataFrame) -> DataFrame:
    """Every course title of the catalogue, delivery and content layers mapped to a catalogue course.

    Exact key matches are an equi-join. The remaining distinct keys are matched with
    catalogue keys that they contain, or that contain them.
    """
    cat = catalogue.select("row_no", crosswalk_key("course_title").alias("course_key"), "course_title", "stack")
    first = Window.partitionBy("course_key").orderBy("row_no")
    key_map = (cat.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn"))

    def layer(df: DataFrame, col: str, name: str) -> DataFrame:
        t = df.select(F.trim(col).alias("t")).where(F.col("t") != "")
        return (t.groupBy(crosswalk_key("t").alias("course_key")).agg(F.min("t").alias("raw_title"))
                .withColumn("layer", F.lit(name)))

    cat_layer = layer(catalogue, "course_title", "catalogue")
    others = layer(delivery_export, "course_title", "delivered").unionByName(layer(content_items, "course_title", "content"))

    self_rows = cat_layer.join(key_map, "course_key", "left").select(
        "layer", "raw_title", "course_key", F.lit("self").alias("match_status"),
        F.col("course_title").alias("catalogue_course_title"), "stack")
    small_map = key_map.select(F.col("course_key").alias("_ck"), F.col("row_no").alias("_row"),
                               F.col("course_title").alias("_title"), F.col("stack").alias("_stack"))
    exact = others.join(small_map, others["course_key"] == small_map["_ck"], "left")
    matched = exact.where(F.col("_ck").isNotNull()).select(
        "layer", "raw_title", "course_key", F.lit("exact").alias("match_status"),
        F.col("_title").alias("catalogue_course_title"), F.col("_stack").alias("stack"))
    rest = exact.where(F.col("_ck").isNull()).select("layer", "raw_title", "course_key")
    pairs = containment_pairs(rest, small_map, "course_key", "_ck", min_shorter=6)
    partial = (rest.join(pairs.join(small_map, "_ck"), "course_key", "left")
               .groupBy("layer", "raw_title", "course_key")
               .agg(F.min(F.when(F.col("_row").isNotNull(), F.struct("_row", "_title", "_stack"))).alias("_m")))
    partial = partial.select(
        "layer", "raw_title", "course_key",
        F.when(F.col("_m").isNotNull(), "partial").otherwise("unmapped").alias("match_status"),
        F.coalesce(F.col("_m._title"), F.lit("")).alias("catalogue_course_title"),
        F.coalesce(F.col("_m._stack"), F.lit("")).alias("stack"))
    return self_rows.unionByName(matched).unionByName(partial)


def subject_sheet_aliases(subject_tags: DataFrame) -> DataFrame:
    """Curated aliases from the subject sheet: each campus's local course name
    (raw_title) mapped by hand to a catalogue subject (catalogue_course_title)."""
    return (subject_tags.where(F.col("subject_tag").isNotNull() & ~is_blank("university_course"))
            .select(F.col("university_course").alias("raw_title"), F.col("subject_tag").alias("catalogue_course_title"))
            .distinct())


def crosswalk_alias_patch(crosswalk: DataFrame, catalogue: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply curated aliases (raw_title, catalogue_course_title) to the crosswalk.

    Unmapped rows whose key equals an alias key are re-pointed to the alias's
    catalogue course ('alias'); alias titles absent from the crosswalk are
    inserted as layer 'alias'. Aliases naming no catalogue course are ignored.
    """
    cat = (catalogue.groupBy(F.col("course_title").alias("catalogue_course_title"))
           .agg(F.min_by("stack", "row_no").alias("_stack")))
    a = (aliases.select(crosswalk_key("raw_title").alias("course_key"), F.trim("raw_title").alias("_alias_title"),
                        F.trim("catalogue_course_title").alias("catalogue_course_title"))
         .join(cat, "catalogue_course_title")
         .groupBy("course_key").agg(F.min(F.struct("catalogue_course_title", "_stack", "_alias_title")).alias("_a")))
    j = crosswalk.join(a, "course_key", "left")
    hit = (F.col("match_status") == "unmapped") & F.col("_a").isNotNull()
    patched = j.select(
        "layer", "raw_title", "course_key",
        F.when(hit, "alias").otherwise(F.col("match_status")).alias("match_status"),
        F.when(hit, F.col("_a.catalogue_course_title")).otherwise(F.col("catalogue_course_title")).alias("catalogue_course_title"),
        F.when(hit, F.col("_a._stack")).otherwise(F.col("stack")).alias("stack"))
    missing = a.join(crosswalk.select("course_key").distinct(), "course_key", "left_anti").select(
        F.lit("alias").alias("layer"), F.col("_a._alias_title").alias("raw_title"), "course_key",
        F.lit("alias").alias("match_status"), F.col("_a.catalogue_course_title").alias("catalogue_course_title"),
        F.col("_a._stack").alias("stack"))
    return patched.unionByName(missing)


def course_keys(*title_columns: DataFrame) -> DataFrame:
    """Loose and strict key of every distinct title (single-column inputs)."""
    titles = None
    for df in title_columns:
        t = df.select(F.col(df.columns[0]).alias("title")).where(F.col("title").isNotNull())
        titles = t if titles is None else titles.unionByName(t)
    titles = titles.distinct()
    return titles.select("title", course_key_loose("title").alias("course_key_loose"),
                         course_key("title").alias("course_key"))


def noise_title_filter(delivery_export: DataFrame) -> DataFrame:
    """Each distinct delivered course title flagged curriculum or noise."""
    t = delivery_export.select("course_title").where(F.col("course_title").isNotNull()).distinct()
    return t.select("course_title", is_curriculum("course_title").alias("is_curriculum"))


def subject_content(subject_tags: DataFrame, content: DataFrame) -> DataFrame:
    """Per campus, semester and subject tag: chosen local course and its content counts."""
    st = subject_tags.where(F.col("subject_tag").isNotNull())
    has_id = F.when(is_blank("course_id"), 1).otherwise(0)
    chosen = (st.groupBy("institute_name", "semester", "subject_tag")
              .agg(F.min(F.struct(has_id.alias("_o"), F.col("university_course").alias("local_name"),
                                  F.col("credits").alias("credits"),
                                  F.when(~is_blank("course_id"), F.col("course_id")).alias("course_id"))).alias("_c")))
    counts = (content.where(F.col("course_id").isNotNull()).groupBy("course_id")
              .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("reading", "objective", "coding")]))
    c = chosen.select("institute_name", "semester", "subject_tag", F.col("_c.local_name").alias("local_name"),
                      F.col("_c.course_id").alias("course_id"), F.col("_c.credits").alias("credits"))
    j = c.join(counts, "course_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select("institute_name", "semester", "subject_tag", "local_name", "course_id", "credits",
                    *[F.coalesce(k, z).alias(k) for k in ("reading", "objective", "coding")])


def content_gap(content: DataFrame, schedule: DataFrame, subject_tags: DataFrame) -> DataFrame:
    """Content units never scheduled, scheduled units without content, subject tags without content."""
    k_units = content.where(F.col("unit_id").isNotNull()).select("unit_id").distinct()
    s_units = schedule.where(F.col("unit_id").isNotNull()).select("unit_id").distinct()
    never = k_units.join(s_units, "unit_id", "left_anti").select(
        F.lit("unit_never_scheduled").alias("gap_type"), F.col("unit_id").alias("item"))
    without = s_units.join(k_units, "unit_id", "left_anti").select(
        F.lit("unit_without_content").alias("gap_type"), F.col("unit_id").alias("item"))
    k_keys = content.select(course_key("course_title").alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    tags = subject_tags.where(F.col("subject_tag").isNotNull()).select("subject_tag").distinct()
    subj = (tags.withColumn("_ck", course_key("subject_tag")).join(k_keys, "_ck", "left_anti")
            .select(F.lit("subject_without_content").alias("gap_type"), F.col("subject_tag").alias("item")))
    return never.unionByName(without).unionByName(subj)


# Entry points --------------------------------------------------------------

def course_catalogue_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).catalogue


def content_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportSet(spark, data_dir).content


def course_content_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_content_build(spark.read.parquet(f"{data_dir}/content_sheets.parquet"))


def content_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_all(ExportSet(spark, data_dir).content)


def content_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_inventory(content_all(ExportSet(spark, data_dir).content))


def content_by_course_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return content_by_course(x.catalogue, x.content)


def course_crosswalk_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return course_crosswalk_build(x.catalogue, x.delivery_export, x.content_items)


def crosswalk_alias_patch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    aliases = subject_sheet_aliases(x.subject_tags)
    return crosswalk_alias_patch(course_crosswalk_build(x.catalogue, x.delivery_export, x.content_items),
                                 x.catalogue, aliases)


def course_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return course_keys(x.delivery_export.select("course_title"), x.subject_tags.select("university_course"),
                       x.plan_courses.select("course"), x.catalogue_rows.select("course_title"))


def noise_title_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return noise_title_filter(ExportSet(spark, data_dir).delivery_export)


def subject_content_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return subject_content(x.subject_tags, x.content)


def content_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return content_gap(x.content, x.schedule, x.subject_tags)


def tag_rules_from_sheet(subject_tags: DataFrame) -> DataFrame:
    """Ordered name rules (priority, pattern, tag) derived from the subject sheet:
    a title whose spaced key contains a subject's key gets that subject.
    Longer (more specific) patterns come first: priority = (-length, pattern)."""
    tags = (subject_tags.where(F.col("subject_tag").isNotNull())
            .select(crosswalk_key("subject_tag").alias("pattern"), F.col("subject_tag").alias("tag"))
            .where("pattern != ''")
            .groupBy("pattern").agg(F.min("tag").alias("tag")))
    return tags.select(F.struct((-F.length("pattern")).alias("len"), F.col("pattern").alias("p")).alias("priority"),
                       "pattern", "tag")


def apply_tag_rules(titles: DataFrame, title_col: str, rules: DataFrame) -> DataFrame:
    """First matching rule (smallest priority) per title; NULL tag when none matches.

    A pattern may stand anywhere in the title's key; one of fewer than 4 characters only as whole
    words.
    """
    keys = titles.select(crosswalk_key(title_col).alias("_key")).distinct()
    whole = F.when(F.length("pattern") < 4, F.concat(F.lit(" "), "pattern", F.lit(" "))).otherwise(F.col("pattern"))
    spaced = keys.select("_key", F.concat(F.lit(" "), "_key", F.lit(" ")).alias("_spaced"))
    patterns = rules.select("priority", whole.alias("_part"), "tag")
    hits = (spaced.join(contained_pairs(spaced, patterns, "_spaced", "_part", 3), "_spaced").join(patterns, "_part")
            .groupBy("_key").agg(F.min_by("tag", "priority").alias("_tag")))
    return titles.withColumn("_key", crosswalk_key(title_col)).join(hits, "_key", "left").drop("_key")


def subject_tags_supplement_build(subject_tags: DataFrame, delivery: DataFrame, course_plan: DataFrame,
                                  campuses: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Tag delivered and planned course names the subject sheet misses.

    Candidates are curriculum course titles delivered at campuses present in
    the sheet plus planned course names (as Semester 1). Names the sheet
    already lists (same spaced key, or same strict course key) are skipped;
    the rest get the first matching name rule. One row per (campus, semester,
    name): ``status`` 'tagged' with the tag, or 'unmapped' (a leftover to report).
    """
    rules = rules if rules is not None else tag_rules_from_sheet(subject_tags)
    sheet = subject_tags.select("institute_name", "institute_id", "university_short").groupBy("institute_name").agg(
        F.min("institute_id").alias("institute_id"), F.min("university_short").alias("university_short"))
    delivered = (delivery.where(is_curriculum("course_title"))
                 .select("institute_name", "semester", F.col("course_title").alias("university_course")))
    codes = campuses.select(F.col("code").alias("university"), "institute_name")
    planned = (course_plan.where(~F.col("is_submodule")).join(codes, "university")
               .select("institute_name", F.lit("Semester 1").alias("semester"), F.col("course").alias("university_course")))
    cand = (delivered.unionByName(planned).groupBy("institute_name", "semester", "university_course")
            .agg(F.count(F.lit(1)).alias("sessions"))
            .join(sheet, "institute_name"))
    listed = subject_tags.select("institute_name", crosswalk_key("university_course").alias("_norm")).distinct()
    listed_keys = subject_tags.select("institute_name", course_key("university_course").alias("_ck")).distinct()
    cand = (cand.withColumn("_norm", crosswalk_key("university_course"))
            .join(listed, ["institute_name", "_norm"], "left_anti")
            .withColumn("_ck", course_key("university_course"))
            .join(listed_keys, ["institute_name", "_ck"], "left_anti"))
    first = Window.partitionBy("institute_name", "semester", "_norm").orderBy("university_course")
    cand = cand.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    tagged = apply_tag_rules(cand, "university_course", rules)
    return tagged.select(
        "semester", "institute_id", "university_short", "institute_name", "university_course",
        F.col("_tag").alias("subject_tag"), F.lit("").alias("course_id"), F.lit("").alias("credits"), "sessions",
        F.when(F.col("_tag").isNotNull(), "tagged").otherwise("unmapped").alias("status"))


def subject_tags_supplement_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    return subject_tags_supplement_build(x.subject_tags, x.delivery, x.course_plan, x.campuses)


# Reference SQL (DuckDB dialect, raw tables as views) for the catalogue and content jobs.

_STRIP_SQL = "trim(replace(regexp_replace(coalesce({0}, ''), '<[^>]*>', ' ', 'g'), '&nbsp;', ' '))"
_JSON_TEXT_SQL = ("CASE WHEN starts_with(trim({0}), '[') AND json_valid(trim({0})) AND json_type(trim({0})) = 'ARRAY' "
                  "THEN array_to_string(list_transform(json_extract_string(trim({0}), '$[*].content'), lambda e: trim(e)), ' | ') "
                  "ELSE '' END")

CONTENT_BUILD_SQL = f"""
SELECT course_id, course_title, topic_name, unit_id, unit_name,
       CASE object_type WHEN 'READING' THEN 'reading' WHEN 'QUESTION' THEN 'objective' WHEN 'CODING' THEN 'coding'
                        ELSE 'editorial' END AS kind,
       question_id, question_type, difficulty, {_STRIP_SQL.format('content')} AS text,
       {_JSON_TEXT_SQL.format('options')} AS options_text,
       CASE WHEN starts_with(trim(answer), '[') THEN {_JSON_TEXT_SQL.format('answer')} ELSE coalesce(trim(answer), '') END
         AS answer_text,
       CASE WHEN starts_with(trim(answer_explanation), '{{''')
                 AND regexp_matches(trim(answer_explanation), '^\\{{''content'': ''(.*?)''[,}}]')
            THEN {_STRIP_SQL.format("regexp_extract(trim(answer_explanation), '^\\{''content'': ''(.*?)''[,}]', 1)")}
            ELSE {_STRIP_SQL.format('answer_explanation')} END AS explanation,
       CASE WHEN starts_with(trim(test_cases), '[') AND json_valid(trim(test_cases)) AND json_type(trim(test_cases)) = 'ARRAY'
            THEN CAST(json_array_length(trim(test_cases)) AS INTEGER) END AS test_case_count
FROM content_items WHERE object_type IN ('READING', 'QUESTION', 'CODING', 'EDITORIAL')
"""

CONTENT_ALL_SQL = f"""
WITH K AS ({CONTENT_BUILD_SQL})
SELECT course_title AS course, kind, unit_id, 'catalogue' AS source FROM K WHERE kind IN ('reading', 'objective', 'coding')
UNION ALL
SELECT c.course_title, 'editorial', c.unit_id, 'catalogue' FROM K e JOIN K c ON c.question_id = e.question_id
WHERE e.kind = 'editorial' AND c.kind = 'coding'
"""

CONTENT_INVENTORY_SQL = f"""
WITH A AS ({CONTENT_ALL_SQL})
SELECT course, count(*) FILTER (WHERE kind = 'reading') AS reading, count(*) FILTER (WHERE kind = 'objective') AS objective,
       count(*) FILTER (WHERE kind = 'coding') AS coding, count(*) FILTER (WHERE kind = 'editorial') AS editorial,
       count(*) AS total
FROM A GROUP BY course
"""

COURSE_CATALOGUE_SQL = """
WITH t AS (
  SELECT row_no, coalesce(stack, '') AS stack, coalesce(course_title, '') AS course_title,
         coalesce(course_outcome, '') AS course_outcome, coalesce(course_ids, '') AS course_ids,
         coalesce(prereq_course_ids, '') AS prereq_course_ids, coalesce(course_contents, '') AS course_contents,
         coalesce(session_mastery_taxonomy, '') AS session_mastery_taxonomy
  FROM catalogue_rows),
f AS (
  SELECT *, coalesce(last_value(CASE WHEN trim(stack) <> '' THEN trim(stack) END IGNORE NULLS)
                     OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS fstack,
         list_filter(list_transform(regexp_split_to_array(course_ids, '[;\\r\\n]'), lambda e: trim(e)), lambda e: e <> '') AS ids
  FROM t),
loaded AS (
  SELECT DISTINCT f.row_no FROM f, unnest(f.ids) AS u(id) JOIN (SELECT DISTINCT course_id FROM content_items) c
  ON c.course_id = u.id)
SELECT f.row_no, fstack AS stack, trim(course_title) AS course_title, trim(course_outcome) AS course_outcome,
       array_to_string(ids, '; ') AS course_ids, regexp_replace(trim(prereq_course_ids), '\\r?\\n', '; ', 'g') AS prereq_course_ids,
       CASE WHEN trim(course_contents) <> '' THEN 'yes' ELSE 'no' END AS content_in_catalogue,
       CASE WHEN trim(session_mastery_taxonomy) <> '' THEN 'yes' ELSE 'no' END AS has_taxonomy,
       CASE WHEN loaded.row_no IS NOT NULL THEN 'loaded' WHEN trim(course_contents) <> '' THEN 'not-ingested'
            ELSE 'no-content' END AS ingest_status
FROM f LEFT JOIN loaded ON loaded.row_no = f.row_no
WHERE trim(course_title) <> ''
"""

CONTENT_BY_COURSE_SQL = f"""
WITH CAT AS ({COURSE_CATALOGUE_SQL}), K AS ({CONTENT_BUILD_SQL}),
ids AS (SELECT DISTINCT row_no, course_title, trim(u.id) AS id FROM CAT, unnest(string_split(course_ids, ';')) AS u(id)
        WHERE trim(u.id) <> '')
SELECT ids.row_no, ids.course_title, count(*) FILTER (WHERE kind = 'reading') AS reading,
       count(*) FILTER (WHERE kind = 'objective') AS objective, count(*) FILTER (WHERE kind = 'coding') AS coding
FROM ids JOIN K ON K.course_id = ids.id GROUP BY ids.row_no, ids.course_title
"""

_LOOSE = ("regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
          "lower(trim({0})), '[-:_]', ' ', 'g'), '\\s+iv$', '4'), '\\s+iii$', '3'), '\\s+ii$', '2'), "
          "'\\s+i$', '1'), '[^a-z0-9]', '', 'g')")
_STRICT = "regexp_replace(" + _LOOSE + ", '1$', '')"

COURSE_KEYS_SQL = f"""
WITH t AS (SELECT course_title AS title FROM delivery_export UNION SELECT university_course FROM subject_tags
           UNION SELECT course FROM plan_courses UNION SELECT course_title FROM catalogue_rows)
SELECT title, {_LOOSE.format('title')} AS course_key_loose, {_STRICT.format('title')} AS course_key
FROM t WHERE title IS NOT NULL
"""

NOISE_TITLE_FILTER_SQL = """
SELECT DISTINCT course_title,
       NOT (lower(course_title) LIKE '%assessment%' OR lower(course_title) LIKE '%test your%'
            OR lower(course_title) LIKE '%test based%' OR lower(course_title) LIKE '%induction%'
            OR lower(course_title) LIKE '%orientation%' OR lower(course_title) LIKE '%foreign language%') AS is_curriculum
FROM delivery_export WHERE course_title IS NOT NULL
"""

SUBJECT_CONTENT_SQL = f"""
WITH K AS ({CONTENT_BUILD_SQL}),
ch AS (SELECT * FROM (
         SELECT institute_name, semester, subject_tag, university_course AS local_name, credits,
                CASE WHEN coalesce(trim(course_id), '') <> '' THEN course_id END AS course_id,
                row_number() OVER (PARTITION BY institute_name, semester, subject_tag
                                   ORDER BY CASE WHEN coalesce(trim(course_id), '') <> '' THEN 0 ELSE 1 END,
                                            university_course NULLS FIRST, credits NULLS FIRST,
                                            course_id NULLS FIRST) AS rn
         FROM subject_tags WHERE subject_tag IS NOT NULL) WHERE rn = 1),
cnt AS (SELECT course_id, count(*) FILTER (WHERE kind = 'reading') AS reading,
               count(*) FILTER (WHERE kind = 'objective') AS objective, count(*) FILTER (WHERE kind = 'coding') AS coding
        FROM K WHERE course_id IS NOT NULL GROUP BY course_id)
SELECT institute_name, semester, subject_tag, local_name, ch.course_id, credits,
       coalesce(reading, 0) AS reading, coalesce(objective, 0) AS objective, coalesce(coding, 0) AS coding
FROM ch LEFT JOIN cnt ON cnt.course_id = ch.course_id
"""

CONTENT_GAP_SQL = f"""
WITH K AS ({CONTENT_BUILD_SQL}),
S AS (SELECT nullif(unit_id, '') AS unit_id FROM unit_export WHERE coalesce(trim(session_id), '') <> ''),
ku AS (SELECT DISTINCT unit_id FROM K WHERE unit_id IS NOT NULL),
su AS (SELECT DISTINCT unit_id FROM S WHERE unit_id IS NOT NULL),
kk AS (SELECT DISTINCT {_STRICT.format('course_title')} AS ck FROM K WHERE course_title IS NOT NULL)
SELECT 'unit_never_scheduled' AS gap_type, unit_id AS item FROM ku WHERE unit_id NOT IN (SELECT unit_id FROM su)
UNION ALL
SELECT 'unit_without_content', unit_id FROM su WHERE unit_id NOT IN (SELECT unit_id FROM ku)
UNION ALL
SELECT DISTINCT 'subject_without_content', subject_tag FROM subject_tags
WHERE subject_tag IS NOT NULL AND {_STRICT.format('subject_tag')} NOT IN (SELECT ck FROM kk)
"""

_CKEY_SQL = ("regexp_replace(trim(regexp_replace(trim(lower(trim({0}))), '[^a-z0-9]+', ' ', 'g')), "
             "'\\badvance\\b', 'advanced', 'g')")

COURSE_CROSSWALK_SQL = f"""
WITH CAT AS ({COURSE_CATALOGUE_SQL}),
km AS (SELECT * FROM (SELECT {_CKEY_SQL.format('course_title')} AS k, row_no, course_title, stack,
                             row_number() OVER (PARTITION BY {_CKEY_SQL.format('course_title')} ORDER BY row_no) AS rn
                      FROM CAT) WHERE rn = 1),
lay AS (SELECT 'catalogue' AS layer, trim(course_title) AS t FROM CAT
        UNION ALL SELECT 'delivered', trim(course_title) FROM delivery_export
        UNION ALL SELECT 'content', trim(course_title) FROM content_items),
keyed AS (SELECT layer, {_CKEY_SQL.format('t')} AS k, min(t) AS raw_title FROM lay WHERE t <> '' GROUP BY ALL),
part AS (SELECT keyed.layer, keyed.k, arg_min(km.course_title, km.row_no) AS title, arg_min(km.stack, km.row_no) AS stack
         FROM keyed JOIN km ON length(keyed.k) >= 6 AND length(km.k) >= 6
              AND (contains(km.k, keyed.k) OR contains(keyed.k, km.k))
         WHERE keyed.layer <> 'catalogue' AND keyed.k NOT IN (SELECT k FROM km) GROUP BY ALL)
SELECT keyed.layer, keyed.raw_title, keyed.k AS course_key,
       CASE WHEN keyed.layer = 'catalogue' THEN 'self' WHEN km.k IS NOT NULL THEN 'exact'
            WHEN part.k IS NOT NULL THEN 'partial' ELSE 'unmapped' END AS match_status,
       CASE WHEN km.k IS NOT NULL THEN km.course_title WHEN keyed.layer = 'catalogue' THEN NULL
            ELSE coalesce(part.title, '') END AS catalogue_course_title,
       CASE WHEN km.k IS NOT NULL THEN km.stack WHEN keyed.layer = 'catalogue' THEN NULL
            ELSE coalesce(part.stack, '') END AS stack
FROM keyed LEFT JOIN km ON km.k = keyed.k
LEFT JOIN part ON part.layer = keyed.layer AND part.k = keyed.k
"""


def subject_tags_with_supplement(subject_tags: DataFrame, supplement: DataFrame) -> DataFrame:
    """The subject sheet extended by the tagged supplement rows: appended, then
    exact repeats removed (the sheet itself repeats some rows)."""
    extra = supplement.where(F.col("status") == "tagged").select(*subject_tags.columns)
    return subject_tags.unionByName(extra).distinct()


def subject_tags_extended_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = ExportSet(spark, data_dir)
    supplement = subject_tags_supplement_build(x.subject_tags, x.delivery, x.course_plan, x.campuses)
    return subject_tags_with_supplement(x.subject_tags, supplement)
