"""Property checks of the column functions: many generated values per Spark call."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from plandelta.functions.dates import mixed_ts, serial_text_to_ts
from plandelta.functions.text import course_key, split_list

# a title whose last word is itself a roman numeral is outside the key's laws
ROMAN_WORDS = {"i", "ii", "iii", "iv"}
words = st.lists(st.text(alphabet="abcdefghijklmnopqrstuvwxyz", min_size=1, max_size=8).filter(
    lambda w: w not in ROMAN_WORDS), min_size=1, max_size=4)
SEPARATORS = [" ", "  ", "-", " - ", "_", ":", " : "]


@settings(max_examples=20, deadline=None)
@given(st.lists(words, min_size=1, max_size=20))
def test_course_key_ignores_case_spacing_and_separators(spark, titles):
    rows = []
    for parts in titles:
        base = " ".join(parts)
        rows.append((base, base.upper(), "_".join(p.title() for p in parts), f"  {base}  ",
                     f"{base} - I", f"{base}{SEPARATORS[len(parts) % len(SEPARATORS)]}1", f"{base} 2"))
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    keys = df.select(*[course_key(c).alias(c) for c in df.columns]).collect()
    for r in keys:
        assert r.a == r.b == r.c == r.d == r.e == r.f
        assert r.g != r.a


@settings(max_examples=20, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 12, 31)),
                min_size=1, max_size=30))
def test_serial_and_text_forms_agree(spark, stamps):
    epoch = dt.datetime(1899, 12, 30)
    rows = []
    for ts in stamps:
        ts = ts.replace(microsecond=0)
        serial = f"{(ts - epoch).total_seconds() / 86400:.6f}"
        month = ts.strftime("%b").replace("Sep", "Sept")
        text = f"{ts.day} {month} {ts.year}, {ts:%H:%M:%S}"
        rows.append((ts, serial, text))
    df = spark.createDataFrame(rows, "ts timestamp_ntz, serial string, text string")
    out = df.select("ts", serial_text_to_ts("serial").alias("s"), mixed_ts("serial").alias("m"),
                    mixed_ts("text").alias("t")).collect()
    for r in out:
        assert r.t == r.ts
        assert r.s == r.m
        assert abs((r.s - r.ts).total_seconds()) <= 1


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["A-S-1", " B-S-2 ", "", "  ", "C"]), max_size=6), min_size=1, max_size=20))
def test_split_list_trims_and_drops_blanks(spark, lists):
    rows = [(",".join(items),) for items in lists]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(split_list("s", ",")).collect()]
    want = [[p.strip(" ") for p in items if p.strip(" ")] for items in lists]
    assert got == want
