"""CSV parsing and formatting that supports ragged rows and preserves empty lines.

Spark's CSV reader expects a fixed column count and drops empty lines, but headers and footers are found by line number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from foliopost.functions.text import ColumnOrName, as_column

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_lines(content: ColumnOrName) -> Column:
    """Strip the byte-order mark and split text on LF or CRLF. A trailing newline does not add an empty line."""
    text = replace(regexp_replace(content, "\\A\ufeff", ""), lit("\r\n"), lit("\n"))
    return when(text != "", split(regexp_replace(text, r"\n\z", ""), "\n")).otherwise(
        array()
    )


def split_cells(line: ColumnOrName) -> Column:
    """Split a CSV line into cells. Empty cells become null, and trailing empty cells are dropped.

    Quoted cells may contain commas and escape quotes by doubling them. Cells with malformed quoting are kept as is.
    """
    text = reverse(
        regexp_replace(reverse(as_column(line)), r'\A(?:(?:"")?(?:,|\z))++', "")
    )
    fields = (
        when(text == "", array())
        .when(
            text.contains('"'),
            regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN)),
        )
        .otherwise(split(text, ","))
    )
    return transform(fields, _unquote_field)


def join_cells(cells: ColumnOrName) -> Column:
    """Join cells into a CSV line, quoting any that contain a comma, quote or line break. Inverse of ``split_cells``."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    return array_join(transform(cells, quote_if_needed), ",", "")


def split_records(content: ColumnOrName) -> Column:
    """Split text into LF-terminated ``join_cells`` records, preserving newlines inside quoted cells."""
    return regexp_extract_all(content, lit(r'((?:"[^"]*+"|[^"\n]++)*+)\n'))


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
