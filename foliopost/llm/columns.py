"""Column expressions for text and URLs, and helpers for column names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_extract, translate

from foliopost.functions.text import ColumnOrName

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so the length of the text never changes."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("long")


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if null or without ``://``."""
    return fold_case(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def url_query(url: ColumnOrName) -> Column:
    """Extract the query string, between the ``?`` after the path and ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 3)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to ``name`` until it doesn't collide with an existing one."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(df: DataFrame) -> list[str]:
    """Return all column names quoted with backticks, so that names containing dots can be selected."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
