"""Replay past weekly runs to compute the messages they should have sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, to_date

from foliopost.functions.dates import days, timestamp_ntz_literal
from foliopost.operators.grid import describe_sheets
from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.operators.messages import count_messages
from foliopost.operators.selection import (
    filter_by_min_amount,
    union_products,
    add_columns_without_inlining,
    is_purchase,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.scratch import Scratch
from foliopost.sources.catalog import WORKBOOK_FORMATS, get_latest_export_per_report
from foliopost.sources.reports import (
    split_by_report,
    validate_accounts,
    materialize_typed_rows,
    read_archive,
    parse_valid_account_rows,
)


def archive_replay(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, weeks: int = 4
) -> DataFrame:
    """Return the messages of the last ``weeks`` weekly runs, each based on the exports available at its run time.

    All runs share a single pass over the archive by using ``as_of`` as a key column alongside the account.
    """
    archive = read_archive(spark, data_dir)
    scratch = Scratch(spark)
    as_of = col("as_of")
    run_times = array(
        *(
            timestamp_ntz_literal(run.shifted(-weeks_ago).as_of)
            for weeks_ago in range(weeks)
        )
    )
    available_files = archive.files.withColumn("as_of", explode(run_times)).filter(
        col("mtime") <= as_of
    )
    keys = ["as_of", "account"]
    latest_exports = scratch.keep(
        get_latest_export_per_report(available_files, WORKBOOK_FORMATS, keys)
    )
    grid = scratch.keep(archive.rows_of(latest_exports, scratch))
    validated_sheets = scratch.keep(
        validate_accounts(describe_sheets(latest_exports, grid, run.layouts), keys)
    )
    parsed_rows = parse_valid_account_rows(validated_sheets, grid, run, keep=["as_of"])
    reports = split_by_report(
        materialize_typed_rows(parsed_rows, scratch, "report"),
        run.layouts,
        keep=["as_of"],
    )

    window_start = as_of - days(run.days)
    sips = add_columns_without_inlining(reports.sips, "submitted_at").filter(
        col("submitted_at").between(window_start, as_of)
    )
    in_window = col("txn_date").between(to_date(window_start), to_date(as_of))
    purchases = add_columns_without_inlining(reports.transactions, "txn_date").filter(
        is_purchase(run) & in_window
    )
    due_rows = union_products(
        sips, filter_by_min_amount(purchases, run.minimum), keep=["as_of"]
    )
    messages = count_messages(reports.clients, due_rows, scope=["as_of"])
    return messages.select(
        to_date(as_of).alias("as_of_date"),
        *INVESTOR_KEYS,
        "kind",
        "to_address",
        "n_items"
    )
