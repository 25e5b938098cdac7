"""Date and time parsing for spreadsheet exports.

Exports mix spreadsheet serial days ('45978.541667', days since 1899-12-30,
fraction = time of day) with formatted text ('23 Sept 2025, 15:30:00'). All
results are TIMESTAMP_NTZ wall-clock times, independent of session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plandelta.functions.text import col_of

# English month abbreviations in calendar order, as the exports spell them
# (the export writes September as 'Sept').
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

SERIAL_EPOCH = "1899-12-30 00:00:00"
_DECIMAL = r"^\s*[0-9]+(\.[0-9]*)?\s*$"
_TEXT_TS = r"^\s*(\d{1,2}) ([A-Za-z]{3,4}) (\d{4}), (\d{1,2}):(\d{2}):(\d{2})\s*$"


# Serial-day bounds of the years 0001-9999: outside them a value is not a date.
SERIAL_MIN, SERIAL_MAX = -693593.0, 2958465.0


def serial_to_ts(serial: Column) -> Column:
    """Spreadsheet serial days (double) to a timestamp rounded to the second;
    NULL for NaN, infinities and values outside the calendar."""
    seconds = F.round(serial * F.lit(86400.0), 0).try_cast("bigint")
    ts = F.timestamp_add("SECOND", seconds, F.expr(f"TIMESTAMP_NTZ '{SERIAL_EPOCH}'"))
    return F.when(serial.between(SERIAL_MIN, SERIAL_MAX), ts)


def serial_text_to_ts(c) -> Column:
    """Text holding a serial number to a timestamp; NULL when not a number."""
    return serial_to_ts(col_of(c).try_cast("double"))


def is_decimal_text(c) -> Column:
    """Digits with at most one '.', spaces around allowed (cheap character test, no regex)."""
    t = F.trim(col_of(c))
    only_digits_dots = F.translate(t, "0123456789.", "") == ""
    return (t != "") & only_digits_dots & t.try_cast("double").isNotNull()


def text_ts(c) -> Column:
    """'d MMM yyyy, HH:mm:ss' with English abbreviations ('Sept' read as 'Sep')."""
    c = col_of(c)
    parts = F.split(F.trim(c), r"[ ,:]+")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i + 1))

    mon = F.lower(part(1))
    mon = F.when(mon == "sept", F.lit("sep")).otherwise(mon)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), mon)
    ts = F.try_make_timestamp_ntz(
        part(2).try_cast("int"), month.cast("int"), part(0).try_cast("int"),
        part(3).try_cast("int"), part(4).try_cast("int"), part(5).try_cast("decimal(16,6)"))
    return F.when(c.rlike(_TEXT_TS) & (month > 0), ts)


def mixed_ts(c) -> Column:
    """Serial number or formatted text to a timestamp; anything else ('-') NULL."""
    c = col_of(c)
    return F.when(is_decimal_text(c), serial_text_to_ts(c)).otherwise(text_ts(c))


def serial_or_iso_date(c, low: float = 30000.0, high: float = 60000.0) -> Column:
    """Planned dates: a serial strictly inside (low, high) gives epoch + whole
    days; a 'yyyy-mm-dd' text gives that date; anything else NULL."""
    t = F.trim(col_of(c))
    n = t.try_cast("double")
    serial_date = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(n).cast("int"))
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    return F.when((n > low) & (n < high), serial_date).otherwise(iso)


def iso_date(c) -> Column:
    """'yyyy-mm-dd' text (trimmed) as a date, else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def week_number(c, low: int = 1, high: int = 60) -> Column:
    """First run of digits as an integer, kept only within [low, high]."""
    digits = F.regexp_extract(col_of(c), r"(\d+)", 1)
    w = F.when(digits != "", digits).try_cast("int")
    return F.when(w.between(low, high), w)


def week_start(ts) -> Column:
    """Monday date of the week holding ``ts``."""
    return F.to_date(F.date_trunc("week", col_of(ts)))


def hours_between(start, end) -> Column:
    """(end - start) in hours as a fraction."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(3.6e9)


def days_between(start, end) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (bigint)."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start))).cast("bigint")
