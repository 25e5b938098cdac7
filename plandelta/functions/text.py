"""Text normalisation and title keys.

Course titles arrive in many spellings ('Maths - I', 'maths 1', 'MATHS_1').
The keys below fold those variants together while keeping numbered parts of
a course apart. All are built-in regular-expression expressions, so they run
JVM-side and can also be registered as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Lower-case fragments that mark a delivered course title as not curriculum
# (assessments, onboarding, language electives).
NOISE_TITLE_FRAGMENTS = (
    "assessment",
    "test your",
    "test based",
    "induction",
    "orientation",
    "foreign language",
)

# Trailing roman numerals folded to digits by the loose course key, tried in
# this order so that 'iv' and 'iii' win over 'i'.
ROMAN_SUFFIXES = (("iv", "4"), ("iii", "3"), ("ii", "2"), ("i", "1"))


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Trim space characters at both ends (tabs and newlines are kept)."""
    return F.trim(col_of(c))


def blank_to_null(c) -> Column:
    """'' becomes NULL, everything else unchanged."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c) -> Column:
    """NULL or empty after trimming spaces."""
    return F.coalesce(trim_spaces(c), F.lit("")) == ""


def squeeze(c) -> Column:
    """Every run of white space to one space, then trimmed."""
    return F.trim(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def first_line(c) -> Column:
    """The first line of a multi-line cell, white space squeezed."""
    return squeeze(F.substring_index(col_of(c), "\n", 1))


def title_join_key(c) -> Column:
    """lower(trim(x)): the key that bridges delivery and schedule titles."""
    return F.lower(trim_spaces(c))


def course_key_loose(c) -> Column:
    """Loose course key: case, spacing and separators ignored, trailing
    roman numerals I-IV read as digits, then only [a-z0-9] kept."""
    s = F.lower(trim_spaces(c))
    s = F.regexp_replace(s, r"[-:_]", " ")
    for roman, digit in ROMAN_SUFFIXES:
        s = F.regexp_replace(s, rf"\s+{roman}$", digit)
    return F.regexp_replace(s, r"[^a-z0-9]", "")


def course_key(c) -> Column:
    """Strict course key: the loose key without one trailing '1', so that
    'X', 'X 1' and 'X - I' agree while 'X 2' stays apart."""
    return F.regexp_replace(course_key_loose(c), r"1$", "")


def crosswalk_key(c) -> Column:
    """Spaced title key used by the catalogue crosswalk: lower case, runs of
    characters outside [a-z0-9] to one space, and 'advance' read as 'advanced'."""
    s = F.trim(F.lower(trim_spaces(c)))
    s = F.trim(F.regexp_replace(s, r"[^a-z0-9]+", " "))
    return F.regexp_replace(s, r"\badvance\b", "advanced")


def is_curriculum(c) -> Column:
    """True when a title is curriculum, i.e. none of the noise fragments
    occurs in its lower-case form. NULL titles are never curriculum."""
    c = col_of(c)
    low = F.lower(c)
    cond = c.isNotNull()
    for fragment in NOISE_TITLE_FRAGMENTS:
        cond = cond & ~low.contains(fragment)
    return F.coalesce(cond, F.lit(False))


def id_normalise(c) -> Column:
    """Lower case with every '-' removed: dashed, undashed and upper-case
    forms of one id compare equal."""
    return F.lower(F.regexp_replace(col_of(c), "-", ""))


UUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def uuid_or_null(c) -> Column:
    """Trimmed, lower-cased value if it is a dashed UUID, else NULL."""
    v = F.lower(F.trim(col_of(c)))
    return F.when(v.rlike(rf"^{UUID_PATTERN}$"), v)


def uuid_extract(c) -> Column:
    """First dashed UUID inside a text, NULL when there is none."""
    v = F.regexp_extract(F.lower(col_of(c)), UUID_PATTERN, 0)
    return F.when(v != "", v)


def html_strip(c) -> Column:
    """Tags and '&nbsp;' to spaces, trimmed (inner spacing kept); NULL -> ''."""
    s = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), r"<[^>]*>", " ")
    s = F.regexp_replace(s, "&nbsp;", " ")
    return F.trim(s)


def split_list(c, pattern: str = ",") -> Column:
    """Split a delimited cell into trimmed, non-blank pieces (NULL -> [])."""
    parts = F.split(F.coalesce(col_of(c), F.lit("")), pattern)
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")


def slug(c) -> Column:
    """File-safe slug: lower case, runs of other characters to '-'."""
    s = F.regexp_replace(F.lower(F.trim(col_of(c))), r"[^a-z0-9]+", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")


def register_sql_functions(spark: SparkSession) -> None:
    """Expose the title keys to SQL users as temporary SQL functions."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION course_key_loose(t STRING) RETURNS STRING RETURN "
        "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
        "regexp_replace(lower(trim(t)), '[-:_]', ' '), '\\\\s+iv$', '4'), '\\\\s+iii$', '3'), "
        "'\\\\s+ii$', '2'), '\\\\s+i$', '1'), '[^a-z0-9]', '')"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION course_key(t STRING) RETURNS STRING RETURN "
        "regexp_replace(course_key_loose(t), '1$', '')"
    )
    fragments = " AND ".join(f"NOT contains(lower(t), '{f}')" for f in NOISE_TITLE_FRAGMENTS)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_curriculum(t STRING) RETURNS BOOLEAN RETURN "
        f"coalesce(t IS NOT NULL AND {fragments}, false)"
    )


def name_suffix_strip(c, suffix: str = "course contents") -> Column:
    """Drop a trailing suffix (any case) and the spaces before it: 'Python Course Contents' -> 'Python'."""
    return F.trim(F.regexp_replace(col_of(c), rf"(?i)\s*{suffix}\s*$", ""))


def first_filled(df_columns: list[str], *wanted: str) -> Column:
    """First non-blank value among columns whose names match ``wanted`` ignoring
    case (resolved once from the schema), NULL when none is filled."""
    lower = {c.lower(): c for c in df_columns}
    picked = [lower[w.lower()] for w in wanted if w.lower() in lower]
    if not picked:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.trim(F.col(f"`{c}`")) != "", F.trim(F.col(f"`{c}`"))) for c in picked])


def join_filled(columns: list[str], sep: str = "\n\n") -> Column:
    """Non-blank values of the given columns, in order, joined by ``sep`` (page text)."""
    parts = [F.when(F.trim(F.col(f"`{c}`")) != "", F.col(f"`{c}`")) for c in columns]
    return F.concat_ws(sep, *parts)
