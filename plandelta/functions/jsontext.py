"""JSON and literal-dict text rendered as plain text, JVM-side.

Parsing is strict JSON (no single quotes) for arrays; invalid or truncated
text renders as '' instead of leaking raw JSON into reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plandelta.functions.text import col_of

_STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false"}


def json_array(c) -> Column:
    """Elements of a JSON array as raw JSON text, NULL when not a valid array."""
    t = F.trim(col_of(c))
    return F.when(t.startswith("[") & t.endswith("]"), F.from_json(t, "array<string>", _STRICT))


def json_array_field_text(c, field: str, sep: str = " | ") -> Column:
    """Trimmed ``field`` of each object element joined by ``sep``; '' when not a valid array."""
    arr = json_array(c)
    vals = F.transform(arr, lambda e: F.trim(F.get_json_object(e, f"$.{field}")))
    return F.coalesce(F.array_join(vals, sep), F.lit(""))


def json_array_length(c) -> Column:
    """Number of elements of a JSON array, NULL when not a valid array."""
    arr = json_array(c)
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def literal_dict_field(c, field: str) -> Column:
    """Value of ``field`` in a Python-literal dict written with single quotes
    ("{'content': '<p>..</p>', 'content_type': 'HTML'}"), else NULL. No eval."""
    t = F.trim(col_of(c))
    t = F.regexp_replace(t, r"':\s*None\s*(?=[,}])", "': null")
    parsed = F.from_json(t, f"struct<{field}:string>", {"allowSingleQuotes": "true"})
    return F.when(t.startswith("{'"), parsed[field])
