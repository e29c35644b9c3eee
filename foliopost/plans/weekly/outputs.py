"""Downstream outputs of the weekly job: spreadsheets for users and the spool for mail relays."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.plans.weekly.job import write_run_from_sheets, weekly_run
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.outbox import PAGED_OUTBOX_SCHEMA
from foliopost.sinks.partitioned import date_partition_path, read_committed_table
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sinks.spool import write_spool
from foliopost.sinks.spreadsheet import read_sheets
from foliopost.sources.catalog import ALL_FORMATS
from foliopost.sources.reports import read_archive


def reports_to_spool(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Run the weekly job on the latest exports of either format, then spool the stored outbox. Nothing is sent."""
    out = out or new_scratch_path(spark, "weekly")
    weekly_run(spark, data_dir, run, out, ALL_FORMATS)
    return spool_outbox(spark, out, run, out).select(
        *INVESTOR_KEYS, "kind", "to_address", "n_items", "mime_text"
    )


def spool_outbox(spark: SparkSession, run_folder: str, run: Run, out: str) -> DataFrame:
    """Write the run date's stored outbox to ``out/spool`` as MIME messages, and read them back.

    Messages with a malformed address go to ``out/undeliverable``. A rerun overwrites only that date's partition.
    """
    outbox = read_committed_table(
        spark, date_partition_path(f"{run_folder}/outbox", run.day), PAGED_OUTBOX_SCHEMA
    )
    return write_spool(outbox, out, run.as_of)


def merged_report_sheets(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Run the weekly job on exports of either format, with spreadsheets but no email, and read back the sheet rows."""
    out = out or new_scratch_path(spark, "weekly")
    archive = read_archive(spark, data_dir, run.stored_workbooks)
    with Scratch(spark) as scratch:
        sheets, grid = archive.open_current(scratch, run.layouts, ALL_FORMATS)
        write_run_from_sheets(sheets, grid, None, replace(run, spreadsheets=True), out)
    return read_sheets(spark, f"{out}/spreadsheets", run.day)
