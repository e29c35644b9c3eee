"""Build the merged tables, rejects and outbox from each account's latest reports.

A run writes these tables to its output folder, partitioned by ``as_of_date``. A rerun overwrites only its partition:

- ``sheets``: the export selected for each account and report, its metadata, and the run's settings
- ``skipped_accounts``: each missing, corrupt or invalid report that caused its account to be skipped
- ``merged_sips`` and ``merged_lumpsums``: the week's rows joined to clients, before the minimum purchase amount filter
- ``rejects``: rows that could not be used, with the reason
- ``outbox``: the rendered confirmations
- ``spreadsheets``, if enabled for the run: the merged tables as text, with every column of the reports
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from foliopost.book import ReportTables
from foliopost.operators.grid import describe_sheets
from foliopost.operators.joins import has_contact, merged_lumpsums, merged_sips
from foliopost.operators.merged_sheets import build_merged_sheets
from foliopost.operators.messages import compose_messages, message_keys
from foliopost.operators.rejects import (
    get_rejected_rows,
    get_missing_contact_rows,
    get_unparseable_rows,
)
from foliopost.operators.selection import union_products
from foliopost.plans.weekly.record import RunManifest
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.outbox import OUTBOX_SCHEMA, PAGED_OUTBOX_SCHEMA, to_dated_outbox
from foliopost.sinks.partitioned import (
    overwrite_date_partition,
    read_date_partitions,
    write_dated_tables,
)
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sinks.spreadsheet import write_sheets
from foliopost.sources.catalog import (
    ALL_FORMATS,
    WORKBOOK_FORMATS,
    get_latest_export_per_report,
)
from foliopost.sources.landing import list_files, read_exports
from foliopost.sources.reports import (
    split_by_report,
    validate_accounts,
    materialize_typed_rows,
    read_archive,
    parse_valid_account_rows,
)
from foliopost.sources.tables import read_templates
from foliopost.templates import Templates


def weekly_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    formats: Sequence[str] = WORKBOOK_FORMATS,
) -> DataFrame:
    """Run the weekly job for all accounts from their stored exports, and read back the outbox."""
    out = out or new_scratch_path(spark, "weekly")
    archive = read_archive(spark, data_dir, run.stored_workbooks)
    with Scratch(spark) as scratch:
        write_run_from_sheets(
            *archive.open_current(scratch, run.layouts, formats),
            read_templates(spark, data_dir),
            run,
            out,
        )
    return _read_outbox(spark, run, out)


def weekly_run_from_folder(
    spark: SparkSession,
    landing: str,
    templates: Templates,
    run: Run,
    out: str,
    formats: Sequence[str] = ALL_FORMATS,
) -> DataFrame:
    """Run the weekly job on the files in ``landing/account=<account>/``. Only each report's latest export is opened."""
    with Scratch(spark) as scratch:
        files = scratch.keep(list_files(spark, landing))
        latest_exports = scratch.keep(
            get_latest_export_per_report(files, formats).join(
                files.select("path", "size"), "path", "left"
            )
        )
        grid = read_exports(landing, latest_exports, scratch)
        write_run_from_sheets(
            describe_sheets(
                latest_exports.drop("n_exports", "size"), grid, run.layouts
            ),
            grid,
            templates,
            run,
            out,
        )
    return _read_outbox(spark, run, out)


def weekly_run_rejects(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Write only the run's rejects and read them back, so the reports can be reviewed before anything is sent."""
    out = out or new_scratch_path(spark, "weekly")
    with Scratch(spark) as scratch:
        sheets, grid = read_archive(spark, data_dir, run.stored_workbooks).open_current(
            scratch, run.layouts
        )
        reports = split_by_report(
            materialize_typed_rows(
                parse_valid_account_rows(validate_accounts(sheets), grid, run),
                scratch,
                "report",
            ),
            run.layouts,
        )
        return overwrite_date_partition(
            get_rejected_rows(reports, run), f"{out}/rejects", run.day
        ).drop("as_of_date")


def write_run_from_sheets(
    sheets: DataFrame, grid: DataFrame, templates: Templates | None, run: Run, out: str
) -> None:
    """Write all of a run's tables, given one row of sheet metadata per account and report.

    Without ``templates``, no messages are rendered and the date's existing outbox and run manifest are left unchanged.
    """
    manifest = RunManifest(grid.sparkSession, out, run.day)
    with Scratch(grid.sparkSession) as scratch:
        validated_sheets = (
            manifest.start(validate_accounts(sheets), run)
            if templates
            else scratch.keep(validate_accounts(sheets))
        )
        manifest.name_skipped(validated_sheets)
        typed_rows = materialize_typed_rows(
            parse_valid_account_rows(
                validated_sheets, grid, run, keep=["cells"] * run.spreadsheets
            ),
            scratch,
            "report",
        )
        write_dated_tables(
            build_run_tables(
                split_by_report(typed_rows, run.layouts), templates, run, scratch
            ),
            out,
            run.day,
        )
        if run.spreadsheets:
            write_spreadsheets(validated_sheets, typed_rows, run, out)
    if templates:
        manifest.finish()


def build_run_tables(
    reports: ReportTables, templates: Templates | None, run: Run, scratch: Scratch
) -> dict[str, DataFrame]:
    """Build the run's per-account output tables, keyed by name. The client join is materialized once and reused."""
    sips = merged_sips(reports, run)
    lumpsums = merged_lumpsums(reports, run)
    unioned = sips.withColumn("is_sip", lit(True)).unionByName(
        lumpsums, allowMissingColumns=True
    )
    merged = scratch.keep(unioned)
    is_sip = isnotnull("is_sip")
    sips = merged.filter(is_sip).select(*sips.columns)
    lumpsums = merged.filter(~is_sip).select(*lumpsums.columns)
    items = union_products(
        sips,
        lumpsums.filter(col("amount") >= run.minimum),
        ["client_pos", "investor", "email"],
    )
    rejects = get_unparseable_rows(reports).unionByName(get_missing_contact_rows(items))
    tables = {"merged_sips": sips, "merged_lumpsums": lumpsums, "rejects": rejects}
    if not templates:
        return tables
    messages = compose_messages(
        items.filter(has_contact()), templates, message_keys(run), run.max_items
    )
    return {"outbox": to_dated_outbox(messages, run), **tables}


def write_spreadsheets(
    validated_sheets: DataFrame, typed_rows: DataFrame, run: Run, out: str
) -> None:
    """Overwrite the run's ``out/spreadsheets`` partition from ``parse_valid_account_rows`` output with ``cells``."""
    reports = split_by_report(typed_rows, run.layouts, keep=["cells"])
    write_sheets(
        build_merged_sheets(
            validated_sheets.filter(isnull("account_problem")), reports, run
        ),
        f"{out}/spreadsheets",
        run.day,
    )


def _read_outbox(spark: SparkSession, run: Run, out: str) -> DataFrame:
    return read_date_partitions(
        spark,
        f"{out}/outbox",
        StructType.fromDDL(PAGED_OUTBOX_SCHEMA if run.max_items else OUTBOX_SCHEMA),
        run.day,
    )
