"""Day-first date parsing and date arithmetic. Timestamps are timezone-naive, so the session time zone has no effect."""

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    floor,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    trunc,
    when,
)

from foliopost.functions.text import ColumnOrName, as_column, is_blank

SECONDS_PER_DAY = 24 * 3600
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# Date formats used in portal exports.
DATE_FORMATS = ("d-M-yyyy", "d/M/yyyy", "d-MMM-yyyy")

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_FIELD_PATTERNS = {
    "d": "([0-9][0-9]?)",
    "dd": "([0-9][0-9])",
    "M": "([0-9][0-9]?)",
    "MM": "([0-9][0-9])",
    "MMM": f"((?i:{'|'.join(_MONTHS)}))",
    "yy": "([0-9][0-9])",
    "yyyy": "(?!0000)([0-9]{4})",
}
_TIME_PATTERN = "( (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
_YEAR_AND_TIME_PATTERN = _FIELD_PATTERNS["yyyy"] + _TIME_PATTERN
_DEFAULT_DATE_PATTERN = rf"\A[0-9][0-9]-[0-9][0-9]-{_YEAR_AND_TIME_PATTERN}\z"
# Capture groups: day, month, year, time.
_NUMERIC_DATE_PATTERN = rf"\A *([0-9][0-9]?)(?=-[0-9]+-|/[0-9]+/).([0-9][0-9]?)[-/]{_YEAR_AND_TIME_PATTERN} *\z"
_MONTH_NAME_DATE_PATTERN = (
    rf"\A *([0-9][0-9]?)-(?i)({'|'.join(_MONTHS)})-{_YEAR_AND_TIME_PATTERN} *\z"
)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` days."""
    return make_dt_interval(lit(count))


def parse_dayfirst(cell: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a timestamp using the first format that yields a valid date, with an optional ``H:mm`` or ``H:mm:ss``.

    A format combines a day (``d``, ``dd``), month (``M``, ``MM``, ``MMM``) and year (``yyyy``, or ``yy`` for 20yy) with
    any separators. Non-matching values return null; formats are never inferred.
    """
    return coalesce(
        *(
            text.try_cast("timestamp_ntz")
            for text in _iso_date_candidates(cell, formats)
        )
    )


def parse_day(cell: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a cell to a date using the same rules as ``parse_dayfirst``; null if unparseable."""
    return coalesce(
        *(text.try_cast("date") for text in _iso_date_candidates(cell, formats))
    )


def split_date_format(date_format: str) -> list[str]:
    """Validate a date format and return its three fields in order of appearance."""
    fields = re.findall("[A-Za-z]+", date_format)
    if not set(fields) <= set(_FIELD_PATTERNS) or sorted(
        field[0] for field in fields
    ) != ["M", "d", "y"]:
        raise ValueError(
            f"a date format needs a separate day, month and year, like d.M.yy; not {date_format!r}"
        )
    return fields


def may_fall_between(cell: ColumnOrName, start: date, end: date) -> Column:
    """Build a cheap date range prefilter with no false negatives, matching month and year (year only for long ranges).

    Unlike a predicate on the parsed date, it is pushed down to the Parquet scan, which can then skip row groups of old
    data. Only valid for ``DATE_FORMATS``.
    """
    months = [
        divmod(index, 12)
        for index in range(12 * start.year + start.month - 1, 12 * end.year + end.month)
    ]
    substrings = set()
    for year, month in months:
        letter = _MONTHS[month][-1]
        prefixes = (
            (f"{month + 1}-", f"{month + 1}/", f"{letter}-", f"{letter.upper()}-")
            if len(months) <= 3
            else ("",)
        )
        substrings.update(f"{prefix}{year:04}" for prefix in prefixes)
    return reduce(
        or_, (as_column(cell).contains(substring) for substring in sorted(substrings))
    )


def date_shape(cell: ColumnOrName) -> Column:
    """Classify a date cell as blank, unreadable, month_name, slash or dash. Valid dates with a time add ``_time``."""
    text = as_column(cell)
    style = (
        when(text.contains("/"), "slash")
        .when(text.rlike("[A-Za-z]"), "month_name")
        .otherwise("dash")
    )
    return (
        when(is_blank(text), "blank")
        .when(parse_day(text).isNull(), "unreadable")
        .otherwise(concat(style, when(text.contains(":"), "_time").otherwise("")))
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((as_column(end) - as_column(start)).cast("decimal(20,6)")).cast("long")


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor(
        seconds_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp) / seconds
    )


def window_bounds(as_of: ColumnOrName, lookback_days: int) -> list[Column]:
    """Return the lookback's ``window_start``, ``window_end`` and ``from_date`` (start date in report form format)."""
    start = as_column(as_of) - days(lookback_days)
    return [
        start.alias("window_start"),
        as_column(as_of).alias("window_end"),
        F.date_format(start.cast("date"), "dd-MM-yyyy").alias("from_date"),
    ]


def _iso_date_candidates(cell: ColumnOrName, formats: Sequence[str]) -> list[Column]:
    """Return a castable ISO-style string, or null, per format. The portal's three formats share one expression."""
    has_defaults = tuple(formats[: len(DATE_FORMATS)]) == DATE_FORMATS
    custom_formats = formats[len(DATE_FORMATS) :] if has_defaults else formats
    return [_portal_date_to_iso(cell)] * has_defaults + [
        _to_iso_date(cell, fmt) for fmt in custom_formats
    ]


def _to_iso_date(cell: ColumnOrName, date_format: str) -> Column:
    date_pattern = re.sub(
        "[A-Za-z]+", lambda match: _FIELD_PATTERNS[match[0]], re.escape(date_format)
    )
    pattern = rf"\A *{date_pattern}{_TIME_PATTERN} *\z"
    fields = split_date_format(date_format)
    parts = {
        field[0]: regexp_extract(cell, pattern, group)
        for group, field in enumerate(fields, 1)
    }
    year = concat(lit("20"), parts["y"]) if "yy" in fields else parts["y"]
    month = _month_number(parts["M"]) if "MMM" in fields else parts["M"]
    iso_date = concat_ws("-", year, month, parts["d"])
    return when(
        as_column(cell).rlike(pattern),
        concat(iso_date, regexp_extract(cell, pattern, 4)),
    )


def _month_number(name: Column) -> Column:
    return find_in_set(lower(name), lit(",".join(_MONTHS))).cast("string")


def _portal_date_to_iso(cell: ColumnOrName) -> Column:
    """Convert a date cell to a castable ISO-style string, or null if it matches none of the portal's formats.

    Trying Spark's date patterns in turn would cost a JVM exception per mismatch. Most cells are ``dd-MM-yyyy``, which
    has a fast path using fixed offsets.
    """
    text = as_column(cell)
    default_iso = concat(
        text.substr(7, 4), text.substr(3, 4), text.substr(1, 2), text.substr(11, 9)
    )
    numeric_iso = regexp_replace(text, _NUMERIC_DATE_PATTERN, "$3-$2-$1$4")
    month = _month_number(regexp_extract(text, _MONTH_NAME_DATE_PATTERN, 2))
    month_name_iso = replace(
        regexp_replace(text, _MONTH_NAME_DATE_PATTERN, "$3-M-$1$4"), lit("M"), month
    )
    return (
        when(text.rlike(_DEFAULT_DATE_PATTERN), default_iso)
        .when(text.rlike(_NUMERIC_DATE_PATTERN), numeric_iso)
        .when(text.rlike(_MONTH_NAME_DATE_PATTERN), month_name_iso)
    )
