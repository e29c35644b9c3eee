"""Read downloaded reports from the ``report_files``, ``report_rows`` and ``workbook_files`` tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from foliopost.book import ReportTables, parse_sips, parse_transactions
from foliopost.layouts import CLIENTS, LAYOUTS, SIPS, TRANSACTIONS, Layout
from foliopost.operators.grid import column_names, extract_data_rows, describe_sheets
from foliopost.operators.hot_keys import filter_by_keys
from foliopost.run import Run
from foliopost.session import session_defaults
from foliopost.sinks.scratch import Scratch
from foliopost.sources.catalog import (
    WORKBOOK_FORMATS,
    file_catalog,
    get_latest_export_per_report,
)
from foliopost.sources.landing import parse_csv_content
from foliopost.sources.tables import read_table
from foliopost.sources.workbooks import parse_workbook_grid

_GRID_COLUMNS = ("path", "row_pos", "cells")

# Whole-stage codegen would parse all cells, dates and amounts in one method, exceeding the JVM's 8,000-byte JIT limit.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class Archive(NamedTuple):
    """A file listing, including the content of ``.csv`` files, and the grid of workbook sheet rows.

    ``binary_files`` optionally adds files with binary content, which are also candidates for the latest exports.
    """

    files: DataFrame
    grid: DataFrame
    binary_files: DataFrame | None = None

    def all_sheets(self, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
        """Return ``describe_sheets`` metadata for every workbook of these reports in the grid, including old ones."""
        return describe_sheets(
            _filter_exports_by_report(
                file_catalog(self.files, WORKBOOK_FORMATS), layouts
            ),
            self.grid,
            layouts,
        )

    def open_current(
        self,
        scratch: Scratch,
        layouts: Sequence[Layout] = LAYOUTS,
        formats: Sequence[str] = WORKBOOK_FORMATS,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the sheet metadata and grid for each account's latest export of the given reports.

        ``path`` is null if an account has no export. The archive is scanned once, and old exports are dropped early.
        """
        listing = self.files.drop("content")
        if self.binary_files is not None:
            listing = listing.unionByName(self.binary_files.drop("content"))
        latest_exports = scratch.keep(
            _filter_exports_by_report(
                get_latest_export_per_report(listing, formats), layouts
            )
        )
        grid = scratch.keep(self.rows_of(latest_exports, scratch, formats))
        return describe_sheets(latest_exports, grid, layouts), grid

    def rows_of(
        self,
        exports: DataFrame,
        scratch: Scratch,
        formats: Sequence[str] = WORKBOOK_FORMATS,
    ) -> DataFrame:
        """Return the grid rows for each ``path`` in the materialized ``exports``. No other workbook is decoded."""
        paths = exports.select("path")
        is_csv = col("path").endswith(".csv")
        text_files = self.files
        grid = filter_by_keys(
            self.grid.select(*_GRID_COLUMNS), paths.filter(~is_csv), "path"
        )
        if self.binary_files is not None:
            decoded_grid = parse_workbook_grid(
                filter_by_keys(self.binary_files, paths.filter(~is_csv), "path"),
                scratch,
            )
            grid = grid.unionByName(
                decoded_grid.drop("account"), allowMissingColumns=True
            )
            text_files = text_files.unionByName(
                self.binary_files.withColumn("content", col("content").cast("string"))
            )
        if "csv" not in formats:
            return grid
        csv_grid = parse_csv_content(
            filter_by_keys(text_files, paths.filter(is_csv), "path")
        )
        return grid.unionByName(
            csv_grid.select(*_GRID_COLUMNS), allowMissingColumns=True
        )


def read_archive(
    spark: SparkSession, data_dir: str, include_binary_files: bool = False
) -> Archive:
    """Read the downloaded reports of all accounts, optionally including files stored as binary content."""
    files = read_table(spark, data_dir, "report_files")
    grid = read_table(spark, data_dir, "report_rows")
    return Archive(
        files,
        grid,
        read_table(spark, data_dir, "workbook_files") if include_binary_files else None,
    )


def validate_accounts(
    sheets: DataFrame, keys: Sequence[str] = ("account",)
) -> DataFrame:
    """Add each sheet's ``problem`` and its account's most severe one, ``account_problem`` (null for a valid account).

    ``sheets`` has one row per account and report. An invalid export never falls back to an older one.
    """
    problem = (
        when(isnull("path"), "missing_report")
        .when(isnotnull("error"), "damaged")
        .when(~col("is_sound"), "bad_header")
    )
    # Problem names sort in order of increasing severity, so max picks the most severe.
    return sheets.withColumns(
        {
            "problem": problem,
            "account_problem": F.max(problem).over(Window.partitionBy(*keys)),
        }
    )


def parse_valid_account_rows(
    validated_sheets: DataFrame, grid: DataFrame, run: Run, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse all three reports into typed rows for the valid accounts, in a single pass over the grid."""
    data_rows = extract_data_rows(
        validated_sheets.filter(col("account_problem").isNull()), grid, run.layouts
    )
    projected_df = data_rows.select(
        *keep, "account", "report", "row_pos", *column_names(run.layouts)
    )
    return parse_transactions(parse_sips(projected_df, run), run)


def materialize_typed_rows(
    df: DataFrame, scratch: Scratch, *partition_by: str
) -> DataFrame:
    """Materialize typed rows with ``Scratch.keep``, using codegen settings suited to their many expressions."""
    with session_defaults(df.sparkSession, _CODEGEN_SETTINGS):
        return scratch.keep(df, *partition_by)


def split_by_report(
    df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, keep: Sequence[str] = ()
) -> ReportTables:
    """Split typed rows into one DataFrame per report."""
    headers = {layout.report: layout.headers for layout in layouts}

    def select_report(report: str, *typed_columns: str) -> DataFrame:
        return df.filter(col("report") == report).select(
            *keep, "account", "row_pos", *headers[report], *typed_columns
        )

    clients = select_report(CLIENTS.report).withColumnRenamed("row_pos", "client_pos")
    return ReportTables(
        clients,
        select_report(SIPS.report, "submitted_at"),
        select_report(TRANSACTIONS.report, "amount", "txn_date"),
    )


def _filter_exports_by_report(
    exports: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    matching_exports = exports.filter(
        col("report").isin(*(layout.report for layout in layouts))
    )
    return matching_exports.select("account", "report", "path", "mtime")
