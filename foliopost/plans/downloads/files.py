"""Catalog the exports in the download folders by file name and modification time, and parse workbook rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    isnull,
    size,
    to_date,
    when,
)

from foliopost.functions import dates
from foliopost.layouts import REPORTS, TRANSACTIONS
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.partitioned import read_back, write_table
from foliopost.sinks.scratch import Scratch
from foliopost.sources import catalog
from foliopost.sources.landing import decode_workbooks, list_files
from foliopost.sources.tables import read_table
from foliopost.sources.workbooks import parse_workbook_grid


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every report export with its file format and report type."""
    return catalog.file_catalog(read_table(spark, data_dir, "report_files"))


def latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's three latest workbooks and flag whether they cover every report type."""
    workbooks = catalog.file_catalog(
        read_table(spark, data_dir, "report_files"), catalog.WORKBOOK_FORMATS
    )
    latest_workbooks = catalog.get_latest_files(workbooks, len(REPORTS))
    has_all_reports = size(
        collect_set("report").over(Window.partitionBy("account"))
    ) == len(REPORTS)
    return latest_workbooks.select(
        "account",
        "recency",
        "path",
        "mtime",
        "report",
        has_all_reports.alias("full_set"),
    )


def report_per_kind(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the latest export per account and report type, flagged if it is missing or predates the run date."""
    is_stale = col("mtime") < dates.timestamp_ntz_literal(run.day)
    status = (
        when(col("path").isNull(), "missing").when(is_stale, "stale").otherwise("fresh")
    )
    return catalog.get_latest_export_per_report(
        read_table(spark, data_dir, "report_files")
    ).withColumn("status", status)


def window_bounds(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each transaction export's lookback window and the coverage gap in days since the previous export."""
    exports = file_catalog(spark, data_dir).filter(col("report") == TRANSACTIONS.report)
    periods = catalog.with_adjacent_export(exports, ["mtime"], "previous").select(
        "path", "account", *dates.window_bounds("mtime", run.days), "previous"
    )
    gap_days = datediff(to_date("window_start"), to_date("previous.mtime")) - 1
    return periods.withColumn(
        "uncovered_days", when(gap_days < 0, 0).otherwise(gap_days).cast("long")
    ).drop("previous")


def stored_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the non-empty rows of the first sheet of each workbook stored as bytes; a corrupt one yields its error."""
    workbooks = read_table(spark, data_dir, "workbook_files").filter(
        col("path").endswith(".xls")
    )
    return parse_workbook_grid(workbooks, Scratch(spark))


def decode_folder(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Write the rows of every workbook in a landing folder to ``out/workbook_rows`` and return the written table.

    A corrupt file does not fail the job. It yields no rows and is logged with its ``error`` in ``out/damaged_workbooks``.
    """
    with Scratch(spark) as scratch:
        grid = decode_workbooks(
            landing, scratch.keep(list_files(spark, landing)), scratch
        )
        write_table(
            grid.select("account", "path", "error").dropna(),
            f"{out}/damaged_workbooks",
            partition_by=(),
        )
        valid_rows = grid.filter(isnull("error")).drop("error")
        write_table(valid_rows, f"{out}/workbook_rows", partition_by=())
    return read_back(spark, f"{out}/workbook_rows", valid_rows.schema)
