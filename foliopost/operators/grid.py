"""Convert positional sheet rows into tables with named columns.

A *grid* has one row per sheet row: ``path``, ``row_pos`` and ``cells``. File-level metadata (the header and last row
position) is aggregated into one *sheet* row per file and joined back, so no file is ever collected into a single
task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    struct,
    trim,
    when,
)

from foliopost.functions.text import ColumnOrName, as_column, normalize_key
from foliopost.layouts import LAYOUTS, Layout, get_layout_setting
from foliopost.operators.hot_keys import skew_join


def describe_sheets(
    exports: DataFrame, grid: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each export's ``header``, ``last_pos``, ``n_rows``, ``missing_headers`` and ``is_sound``.

    ``is_sound`` is true if the header row contains every required header. Empty exports and corrupt workbooks are kept
    but marked invalid. A corrupt workbook's ``error`` is copied from the grid.
    """
    if "error" in grid.columns:
        exports = exports.join(grid.select("path", "error").dropna(), "path", "left")
    else:
        exports = exports.withColumn("error", lit(None).cast("string"))
    file_stats = grid.groupBy("path").agg(
        F.max("row_pos").alias("last_pos"), count("row_pos").alias("n_rows")
    )
    headers = grid.filter(
        col("row_pos").isin(*{layout.header_pos for layout in layouts})
    ).select("path", "row_pos", col("cells").alias("header"))
    with_headers = exports.withColumn("row_pos", header_pos(layouts)).join(
        headers, ["path", "row_pos"], "left"
    )
    header = coalesce("header", array())
    missing = array_except(
        get_layout_setting(layouts, lambda layout: sorted(layout.required.values())),
        header,
    )
    metadata_cols = {
        "header": header,
        "n_rows": coalesce("n_rows", lit(0)),
        "missing_headers": missing,
        "is_sound": size(missing) == 0,
    }
    return (
        with_headers.join(file_stats, "path", "left")
        .withColumns(metadata_cols)
        .drop("row_pos")
    )


def header_pos(layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return the header row position for each row's report."""
    return get_layout_setting(layouts, lambda layout: layout.header_pos)


def in_footer(layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return whether a row is in its file's footer. Gaps in ``row_pos`` count towards the footer's length."""
    return col("row_pos") > col("last_pos") - get_layout_setting(
        layouts, lambda layout: layout.footer_rows
    )


def get_sheet_rows(
    sheets: DataFrame, grid: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the rows of valid sheets with their sheet metadata and ``places``, the cell index of each column."""

    def get_cell_index(column: str) -> Column:
        header_text = get_layout_setting(
            layouts, lambda layout: layout.headers.get(column)
        )
        return (array_position("header", header_text) - 1).cast("int").alias(column)

    valid_sheets = sheets.filter("is_sound").withColumn(
        "places", struct(*map(get_cell_index, column_names(layouts)))
    )
    return skew_join(grid.select("path", "row_pos", "cells"), valid_sheets, ["path"])


def trim_footer(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Drop each report's footer rows (totals and notes)."""
    return df.filter(~in_footer(layouts))


def drop_skipped_rows(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Drop the rows at the positions listed in each layout's ``skipped_rows``."""
    for layout in layouts:
        if layout.skipped_rows:
            df = df.filter(
                (col("report") != layout.report)
                | ~col("row_pos").isin(*layout.skipped_rows)
            )
    return df


def promote_header(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add a string column for each header in the layouts, and drop the header row and the title rows above it.

    Columns may appear in any order. If a header is duplicated, the leftmost column is used.
    """

    def get_cell_value(column: str) -> Column:
        cell_index = col("places")[column]
        default = get_layout_setting(
            layouts, lambda layout: layout.when_absent.get(column)
        )
        return when(cell_index >= 0, get("cells", cell_index)).otherwise(default)

    data_rows = df.filter(col("row_pos") > header_pos(layouts))
    return data_rows.withColumns(
        {column: get_cell_value(column) for column in column_names(layouts)}
    )


def extract_data_rows(
    sheets: DataFrame, grid: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the data rows of valid sheets, with named string columns and client codes normalized as join keys."""
    trimmed = drop_skipped_rows(
        trim_footer(get_sheet_rows(sheets, grid, layouts), layouts), layouts
    )
    return promote_header(trimmed, layouts).withColumn("ucc", normalize_key("ucc"))


def conform_columns(
    df: DataFrame, keep: Sequence[str], aliases: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Select ``keep`` unchanged, plus ``aliases`` (new name to source), to align schemas for joins and unions."""
    return df.select(
        *keep, *(as_column(source).alias(name) for name, source in aliases.items())
    )


def unpivot_cells(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot non-null cells into ``header`` and ``value`` rows, so sheets with different columns share one schema."""
    cells = df.select(
        *keep,
        col("header").alias("headers"),
        posexplode("cells").alias("place", "value")
    )
    header = get("headers", col("place"))
    is_leftmost = array_position("headers", header) == col("place") + 1
    valid_cells = cells.filter(
        col("value").isNotNull() & (trim(header) != "") & is_leftmost
    )
    return valid_cells.select(*keep, header.alias("header"), "value")


def column_names(layouts: Sequence[Layout] = LAYOUTS) -> list[str]:
    """Return the distinct column names across all layouts."""
    return list(
        dict.fromkeys(column for layout in layouts for column in layout.headers)
    )
