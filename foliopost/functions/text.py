"""String normalization and validation for blank cells, client codes, names and email addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnotnull,
    length,
    lit,
    lower,
    ltrim,
    max_by,
    octet_length,
    regexp_replace,
    translate,
    trim,
    typeof,
    upper,
    when,
)

ColumnOrName = Column | str

_EMAIL_PATTERN = r"\A[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_filled(text: ColumnOrName) -> Column:
    """Return whether the value contains any non-space character; never null."""
    return isnotnull(text) & (trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the value is null, empty or only spaces."""
    return ~is_filled(text)


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace blank values with null so that aggregates ignore them."""
    return when(is_filled(text), as_column(text))


def last_non_blank(text: ColumnOrName, position: ColumnOrName) -> Column:
    """Aggregate function: return the non-blank value with the highest position, or null if there is none."""
    return max_by(text, when(is_filled(text), as_column(position)))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return when(_is_ascii(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return when(_is_ascii(text), upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def normalize_key(code: ColumnOrName) -> Column:
    """Normalize a client code to a string, whether the spreadsheet stored it as text or as a number.

    ``1001.0`` becomes ``1001``. Whitespace, case and leading zeros are preserved.
    """
    text = as_column(code).cast("string")
    integer = text.try_cast("decimal(38,0)")
    is_integral_float = typeof(code).isin("double", "float") & (
        integer == text.try_cast("double")
    )
    return (
        when(is_integral_float, integer.cast("string"))
        .when(text.endswith(".0"), regexp_replace(text, r"\A([0-9]+)\.0\z", "$1"))
        .otherwise(text)
    )


def loose_code(code: ColumnOrName) -> Column:
    """Trim a code, uppercase it and strip leading zeros, so that it matches despite manual data entry differences."""
    return ltrim(ascii_upper(trim(code)), lit("0"))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    text = as_column(name)
    return lower(
        trim(when(text.contains("  "), regexp_replace(text, " +", " ")).otherwise(text))
    )


def mailbox(email: ColumnOrName) -> Column:
    """Normalize an email address for comparison by trimming it and lowercasing ASCII letters."""
    return ascii_lower(trim(email))


def is_well_formed_email(email: ColumnOrName) -> Column:
    """Return whether the trimmed value is a single bare email address with a dotted domain; never null."""
    return isnotnull(email) & trim(email).rlike(_EMAIL_PATTERN)


def _is_ascii(text: ColumnOrName) -> Column:
    """Check for ASCII-only text, where ``lower``/``upper`` are safe and several times faster than ``translate``."""
    return octet_length(text) == length(text)
