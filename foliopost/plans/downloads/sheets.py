"""Data quality checks on workbook contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    lit,
    min_by,
    sort_array,
    when,
)

from foliopost.book import parse_sips, parse_transactions
from foliopost.functions.text import is_filled, normalize_key
from foliopost.layouts import (
    CLIENTS,
    LAYOUTS,
    SIPS,
    TOTAL_LABEL,
    TRANSACTIONS,
    get_layout_setting,
)
from foliopost.operators.grid import (
    unpivot_cells,
    extract_data_rows,
    header_pos,
    in_footer,
    promote_header,
    get_sheet_rows,
    trim_footer,
)
from foliopost.operators.joins import CLIENT, drop_missing_client_codes
from foliopost.operators.selection import (
    is_dated_in_lookback,
    is_purchase,
    is_submitted_in_lookback,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.scratch import Scratch
from foliopost.sources.catalog import with_adjacent_export
from foliopost.sources.reports import read_archive


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook's headers against its layout and flag schema drift since the previous export."""
    headers = sort_array(array_distinct(F.filter("header", is_filled)))
    sheets = Scratch(spark).keep(
        read_archive(spark, data_dir).all_sheets().withColumn("header", headers)
    )
    unknown_headers = array_except(
        "header",
        get_layout_setting(LAYOUTS, lambda layout: list(layout.headers.values())),
    )
    return with_adjacent_export(sheets, ["header"], "previous").select(
        "path",
        "account",
        "report",
        "n_rows",
        array_join("missing_headers", "|").alias("missing_headers"),
        array_join(unknown_headers, "|").alias("unknown_headers"),
        "is_sound",
        coalesce(col("header") != col("previous.header"), lit(False)).alias(
            "layout_changed"
        ),
    )


def footer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each valid workbook's row count with the total declared in its footer.

    A truncated download has no footer, so trimming one would discard data rows.
    """
    archive = read_archive(spark, data_dir)
    sheets = Scratch(spark).keep(archive.all_sheets().filter("is_sound"))
    is_total = in_footer() & (get("cells", 0) == TOTAL_LABEL)
    declared_count = when(
        is_total & get("cells", 1).rlike(r"\A[0-9]{1,18}\z"), get("cells", 1)
    ).cast("long")
    counts = (
        get_sheet_rows(sheets, archive.grid)
        .groupBy("path", "account", "report")
        .agg(
            count_if((col("row_pos") > header_pos()) & ~in_footer()).alias("n_body"),
            min_by(declared_count, when(is_total, col("row_pos"))).alias("n_declared"),
        )
    )
    status = (
        when(col("n_declared").isNull(), "no_total")
        .when(col("n_declared") == col("n_body"), "match")
        .otherwise("mismatch")
    )
    return counts.withColumn("status", status)


def union_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all accounts' current reports into one table of cells by header, preserving any extra columns."""
    sheets, grid = read_archive(spark, data_dir).open_current(Scratch(spark))
    return unpivot_cells(
        extract_data_rows(sheets, grid), keep=["account", "report", "row_pos"]
    )


def dropped_client_impact(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find real clients on the row that the client layout skips, and count their SIPs and purchases due this week."""
    sheets, grid = read_archive(spark, data_dir).open_current(scratch := Scratch(spark))
    sheets = scratch.keep(sheets)
    report = col("report")
    skipped_grid = grid.filter(col("row_pos").isin(*CLIENTS.skipped_rows))
    skipped_rows = promote_header(
        trim_footer(
            get_sheet_rows(sheets.filter(report == CLIENTS.report), skipped_grid)
        )
    )
    dropped_clients = drop_missing_client_codes(
        skipped_rows.select("account", normalize_key("ucc").alias("ucc"), "investor")
    )

    is_due_purchase = (
        is_purchase(run) & is_dated_in_lookback(run) & (col("amount") >= run.minimum)
    )
    metrics = (
        parse_transactions(parse_sips(extract_data_rows(sheets, grid), run), run)
        .groupBy(*CLIENT)
        .agg(
            bool_or(report == CLIENTS.report).alias("listed_again"),
            count_if((report == SIPS.report) & is_submitted_in_lookback(run)).alias(
                "n_sips"
            ),
            count_if((report == TRANSACTIONS.report) & is_due_purchase).alias(
                "n_purchases"
            ),
        )
    )
    return dropped_clients.join(metrics, list(CLIENT), "left").fillna(
        {"listed_again": False, "n_sips": 0, "n_purchases": 0}
    )
