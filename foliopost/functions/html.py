"""Render HTML templates from column values."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace

from foliopost.functions.text import ColumnOrName, as_column

# Replace the ampersand first to avoid double-escaping the other entities.
_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape_html(value: ColumnOrName) -> Column:
    """Escape a value for use as HTML text; null becomes an empty string."""
    text = coalesce(as_column(value).cast("string"), lit(""))
    for character, entity in _ENTITIES:
        text = replace(text, lit(character), lit(entity))
    return text


def render_template(template: str, **values: ColumnOrName) -> Column:
    """Replace ``{name}`` placeholders with HTML-escaped values.

    The template is split before substitution, so other braces, whether in CSS or in a value, stay literal.
    """
    placeholders = {f"{{{name}}}": value for name, value in values.items()}
    tokens = re.split(r"(\{\w+\})", template)
    return concat(
        *(
            escape_html(placeholders[token]) if token in placeholders else lit(token)
            for token in tokens
        )
    )
