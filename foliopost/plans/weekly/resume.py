"""A checkpointed weekly run that can resume after an interruption at any point."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from foliopost.plans.weekly.job import build_run_tables, write_spreadsheets
from foliopost.plans.weekly.record import RunManifest
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.batches import BatchTable
from foliopost.sinks.partitioned import (
    date_partition_path,
    read_date_partitions,
    replace_partitions,
    run_writes_concurrently,
    write_dated_tables,
)
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sources.catalog import ALL_FORMATS
from foliopost.sources.reports import (
    Archive,
    split_by_report,
    validate_accounts,
    materialize_typed_rows,
    read_archive,
    parse_valid_account_rows,
)
from foliopost.sources.tables import read_templates
from foliopost.templates import Templates


def weekly_run_resume(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Stop the weekly run after the first of two waves, resume it, and return each account's outcome."""
    out = out or new_scratch_path(spark, "weekly")
    archive = read_archive(spark, data_dir, run.stored_workbooks)
    start = partial(
        run_in_waves, archive, read_templates(spark, data_dir), run, out, waves=2
    )
    start(stop_after=1)
    start()
    return account_outcomes(spark, run, out)


def run_in_waves(
    archive: Archive,
    templates: Templates,
    run: Run,
    out: str,
    waves: int = 8,
    stop_after: int | None = None,
) -> None:
    """Write the ``weekly_run`` tables in waves (hash buckets of accounts), resuming from the last checkpoint.

    The first attempt, which may be a plain ``weekly_run``, pins the selected exports, so late-arriving files are
    ignored. A wave's accounts are checkpointed in ``out/finished_accounts`` only after all their tables are written.
    Checkpointed accounts are skipped; the rest are reprocessed, overwriting any partial output.
    The first wave overwrites the entire date partition to remove stale data from previously selected exports.
    ``stop_after`` limits the number of waves processed by this call. Resuming with different settings raises
    ``ValueError``, as it would mix the output of two runs.
    """
    spark = archive.grid.sparkSession
    finished_table = _finished_accounts_table(spark, run, out)
    manifest = RunManifest(spark, out, run.day)
    if (saved_settings := manifest.settings()) not in (None, run):
        raise ValueError(
            f"this date was started as {saved_settings}; finish it so, or replace it with weekly_run"
        )
    status = coalesce("account_problem", lit("done")).alias("status")
    with Scratch(spark) as scratch:
        if (sheets := manifest.sheets()) is None:
            sheets, grid = archive.open_current(scratch, run.layouts)
            sheets = manifest.start(validate_accounts(sheets), run)
        else:
            grid = archive.rows_of(sheets, scratch, ALL_FORMATS)
        manifest.name_skipped(sheets)
        is_initial_write = finished_table.lookup(sheets, ["run_id"]).isEmpty()
        if is_initial_write and run.spreadsheets:
            write_spreadsheets(
                sheets,
                materialize_typed_rows(
                    parse_valid_account_rows(sheets, grid, run, keep=["cells"]), scratch
                ),
                run,
                out,
            )
        unfinished_sheets = sheets.join(
            finished_table.read(), ["run_id", "account"], "left_anti"
        )
        pending_sheets = scratch.keep(
            unfinished_sheets.withColumn("wave", pmod(xxhash64("account"), lit(waves)))
        )
        # If there are no accounts, run one empty wave so the tables are still created.
        pending_waves = sorted(
            row.wave for row in pending_sheets.select("wave").distinct().take(waves)
        ) or [0]
        waves_to_run = pending_waves[:stop_after]
        rows = parse_valid_account_rows(
            pending_sheets.filter(col("wave").isin(waves_to_run)),
            grid,
            run,
            keep=["wave"],
        )
        rows = materialize_typed_rows(rows, scratch, "wave", "report")
        for wave in waves_to_run:
            in_wave = col("wave") == wave
            tables = build_run_tables(
                split_by_report(rows.filter(in_wave), run.layouts),
                templates,
                run,
                scratch,
            )
            if is_initial_write and wave == waves_to_run[0]:
                write_dated_tables(tables, out, run.day)
            else:
                partition_paths = {
                    name: date_partition_path(f"{out}/{name}", run.day)
                    for name in tables
                }
                run_writes_concurrently(
                    spark,
                    *(
                        partial(replace_partitions, tables[name], partition_paths[name])
                        for name in tables
                    ),
                )
            grouped_by_account = pending_sheets.filter(in_wave).groupBy(
                "run_id", "account", status
            )
            finished_table.write(
                grouped_by_account.agg(count("path").alias("n_reports")),
                finished_table.next_batch(),
            )
    if waves_to_run == pending_waves:
        manifest.finish()


def account_outcomes(spark: SparkSession, run: Run, out: str) -> DataFrame:
    """Return the status and outbox message and item counts for each finished account that has a workbook."""
    outbox = read_date_partitions(
        spark,
        f"{out}/outbox",
        StructType.fromDDL("account string, n_items long"),
        run.day,
    )
    outbox_counts = outbox.groupBy("account").agg(
        count("*").alias("n_messages"), F.sum("n_items").alias("n_items")
    )
    selected_sheets = read_date_partitions(
        spark,
        f"{out}/sheets",
        StructType.fromDDL("run_id string, account string"),
        run.day,
    )
    finished_accounts = _finished_accounts_table(spark, run, out).lookup(
        selected_sheets, ["run_id", "account"]
    )
    accounts = finished_accounts.filter(col("n_reports") > 0).select(
        "account", "status"
    )
    return accounts.join(outbox_counts, "account", "left").fillna(0)


def _finished_accounts_table(spark: SparkSession, run: Run, out: str) -> BatchTable:
    partition_path = date_partition_path(f"{out}/finished_accounts", run.day)
    return BatchTable(
        spark,
        partition_path,
        "run_id string, account string, status string, n_reports long",
    )
