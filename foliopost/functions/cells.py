"""Format numeric spreadsheet cells as they would appear in a text export."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    concat,
    date_add,
    date_format,
    floor,
    format_string,
    get,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substring_index,
    transform,
    when,
)

from foliopost.functions.dates import SECONDS_PER_DAY
from foliopost.functions.text import ColumnOrName, as_column

# Upper bound on serial dates that keeps the year below 10000 for either spreadsheet epoch.
_MAX_SERIAL = 2_957_000


def is_date_format(number_format: ColumnOrName) -> Column:
    """Return whether a number format contains a date or time token outside quoted text, brackets and escapes."""
    return regexp_replace(number_format, r'(?s)"[^"]*"|\[[^\]]*\]|\\.', "").rlike(
        "(?i)[dmyhs]"
    )


def format_serial_date(days: ColumnOrName, epoch: ColumnOrName) -> Column:
    """Format days since ``epoch`` as ``dd-MM-yyyy HH:mm:ss``, to the nearest second, omitting the time at midnight.

    Returns null if the epoch is null or the serial date is out of range.
    """
    seconds = when(
        as_column(days).between(0, _MAX_SERIAL),
        floor(as_column(days) * SECONDS_PER_DAY + 0.5),
    )
    day = date_add(epoch, floor(seconds / SECONDS_PER_DAY).cast("int"))
    time = seconds % SECONDS_PER_DAY
    time_suffix = format_string(
        " %02d:%02d:%02d", floor(time / 3600), floor(time / 60) % 60, time % 60
    )
    return concat(
        date_format(day, "dd-MM-yyyy"), when(time > 0, time_suffix).otherwise("")
    )


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip decimal, with no exponent or trailing ``.0``; null if not finite."""
    number, magnitude = as_column(number), F.abs(number)
    integer = when(rint(magnitude) == magnitude, magnitude.try_cast("long"))
    # Before Java 19, a string cast isn't always the shortest form, so increase precision until the value round-trips.
    rounded = [
        bround(integer.cast("decimal(19)"), -n_zeros).cast("string")
        for n_zeros in range(4, -1, -1)
    ]
    scientific = array(
        *(format_string(f"%.{n_digits - 1}e", magnitude) for n_digits in (15, 16, 17))
    )
    candidates = concat(
        array(*rounded), transform(scientific, _expand_scientific_notation)
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == magnitude), 0
    )
    digits = when(integer < 10**15, integer.cast("string")).when(
        magnitude < float("inf"), shortest
    )
    return concat(when(number < 0, "-").otherwise(""), digits)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    zero = lit("0")
    return (
        when(decimal_pos <= 0, concat(lit("0."), repeat(zero, -decimal_pos), digits))
        .when(
            decimal_pos < length(digits),
            overlay(digits, lit("."), decimal_pos + 1, lit(0)),
        )
        .otherwise(rpad(digits, decimal_pos, zero))
    )
