"""Build merged spreadsheets that include every report column, whether or not a layout declares it.

Columns vary by account, so each sheet row is stored as an array of cells, with the headers in row 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from foliopost.book import ReportTables
from foliopost.functions.text import is_filled
from foliopost.layouts import CLIENTS, SIPS, TRANSACTIONS, get_layout_setting
from foliopost.operators.hot_keys import renumber_rows, skew_join
from foliopost.operators.joins import CLIENT, join_clients
from foliopost.operators.selection import (
    union_products,
    purchase_extract,
    trailing_window,
)
from foliopost.run import Run

SHEET_KEYS = ("account", "product")

# Header of the merged client code column, and the suffixes that disambiguate headers present in both reports.
CODE_HEADER = "UCC"
CLIENT_ENDING = "_x"
OTHER_ENDING = "_y"

# The one column per report that is exported as its parsed value instead of its raw text.
_TYPED_COLUMNS = {
    CLIENTS.report: "ucc",
    SIPS.report: "submission_date",
    TRANSACTIONS.report: "transaction_date",
}


def build_merged_sheets(sheets: DataFrame, tables: ReportTables, run: Run) -> DataFrame:
    """Return ``account``, ``product``, ``line_no`` and ``cells`` for two sheets per account, even if no rows match.

    ``sheets`` describes each account's three exports, and the rows in ``tables`` must include ``cells``. Each output
    row has the client's cells followed by those of the SIP or purchase, excluding its client code. Cells keep their
    raw values, except that the client code is the join key and the date used for filtering is formatted year first.
    """
    column_metadata = _describe_columns(sheets, run)
    purchases = purchase_extract(tables.transactions, run).filter(isnotnull("amount"))
    weekly_rows = union_products(
        trailing_window(tables.sips, run), purchases, keep=["cells"]
    )
    clients = tables.clients.select(
        *CLIENT, "client_pos", col("cells").alias("client_cells")
    )
    joined = skew_join(join_clients(clients, weekly_rows), column_metadata, SHEET_KEYS)

    date = coalesce(
        col("submitted_at").cast("string"), col("event_date").cast("string")
    )
    cells = concat(
        _select_cells("client_columns", "client_cells", col("ucc")),
        _select_cells("columns", "cells", date),
    )
    lines = joined.select(*SHEET_KEYS, "client_pos", "row_pos", cells.alias("cells"))
    numbered = renumber_rows(
        lines, SHEET_KEYS, ["client_pos", "row_pos"], name="line_no", start=1
    )
    return column_metadata.select(
        *SHEET_KEYS,
        lit(0).cast("long").alias("line_no"),
        _merged_headers().alias("cells")
    ).unionByName(numbered.drop("client_pos", "row_pos"))


def _describe_columns(sheets: DataFrame, run: Run) -> DataFrame:
    """Return each sheet's ``client_columns`` and other ``columns`` as structs of header, index and ``is_typed``."""
    is_client_report = col("report") == CLIENTS.report
    code_header = get_layout_setting(run.layouts, lambda layout: layout.required["ucc"])
    typed_header = get_layout_setting(
        run.layouts, lambda layout: layout.required[_TYPED_COLUMNS[layout.report]]
    )

    def describe_column(header: Column, index: Column) -> Column:
        return struct(
            header.alias("header"),
            index.alias("place"),
            (header == typed_header).alias("is_typed"),
        )

    def is_exported(column: Column) -> Column:
        is_first_occurrence = (
            array_position("header", column.header) == column.place + 1
        )
        return (
            is_filled(column.header)
            & is_first_occurrence
            & (is_client_report | (column.header != code_header))
        )

    metadata = sheets.withColumn(
        "columns", F.filter(transform("header", describe_column), is_exported)
    )
    product = (
        when(col("report") == SIPS.report, "sip").otherwise("lumpsum").alias("product")
    )
    client_metadata = metadata.filter(is_client_report).select(
        "account", col("columns").alias("client_columns")
    )
    return (
        metadata.filter(~is_client_report)
        .select("account", product, "columns")
        .join(client_metadata, "account")
    )


def _merged_headers() -> Column:
    shared_headers = array_intersect(
        F.filter("client_columns", lambda column: ~column.is_typed).header,
        "columns.header",
    )

    def add_suffix_if_shared(column: Column, suffix: str) -> Column:
        return concat(
            column.header,
            when(array_contains(shared_headers, column.header), suffix).otherwise(""),
        )

    def get_client_header(column: Column) -> Column:
        return when(column.is_typed, CODE_HEADER).otherwise(
            add_suffix_if_shared(column, CLIENT_ENDING)
        )

    other_headers = transform(
        "columns", lambda column: add_suffix_if_shared(column, OTHER_ENDING)
    )
    return concat(transform("client_columns", get_client_header), other_headers)


def _select_cells(metadata_col: str, cells_col: str, typed_value: Column) -> Column:
    def get_cell(column: Column) -> Column:
        cell = get(cells_col, column.place)
        return when(column.is_typed, typed_value).when(cell != "", cell)

    return transform(metadata_col, get_cell)
