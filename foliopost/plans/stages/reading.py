"""Stages that parse downloaded files into typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliopost.functions import amounts, dates, text
from foliopost.layouts import CLIENTS
from foliopost.operators import grid, hot_keys
from foliopost.operators.selection import union_products
from foliopost.sinks.scratch import Scratch
from foliopost.sources import catalog
from foliopost.sources.feed import read_feed
from foliopost.sources.reports import read_archive
from foliopost.sources.tables import read_table

_ROW_KEYS = ("account", "report", "row_pos")


def classify_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each downloaded file by report type, regardless of its extension."""
    files = catalog.classify_reports(read_table(spark, data_dir, "report_files"))
    return files.select("path", "account", "clean_path", "report")


def trim_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the footer rows from the current reports, keeping titles and headers."""
    return grid.trim_footer(_read_current_rows(spark, data_dir)).select(
        *_ROW_KEYS, "cells"
    )


def drop_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current client reports without the rows that their layout skips."""
    rows = _read_current_rows(spark, data_dir).filter(col("report") == CLIENTS.report)
    return grid.drop_skipped_rows(rows).select(*_ROW_KEYS, "cells")


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all rows below the current reports' headers to named columns, including footer rows."""
    return grid.promote_header(_read_current_rows(spark, data_dir)).select(
        *_ROW_KEYS, *grid.column_names()
    )


def renumber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each data row a zero-based index within its report after dropping titles, footers and skipped rows."""
    data_rows = grid.promote_header(
        grid.drop_skipped_rows(grid.trim_footer(_read_current_rows(spark, data_dir)))
    )
    return hot_keys.renumber_rows(
        data_rows.select(*_ROW_KEYS), ["account", "report"], ["row_pos"]
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw client code and normalized join key for each row of the current reports, excluding footers."""
    rows = grid.promote_header(grid.trim_footer(_read_current_rows(spark, data_dir)))
    return rows.select(
        *_ROW_KEYS, col("ucc").alias("cell"), text.normalize_key("ucc").alias("ucc")
    )


def parse_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SIP's raw and parsed submission and start dates."""
    return read_table(spark, data_dir, "sip_register").select(
        "row_pos",
        "submission_date",
        dates.parse_dayfirst("submission_date").alias("submitted_at"),
        "start_date",
        dates.parse_day("start_date").alias("start_day"),
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's raw and parsed amount."""
    transactions = read_table(spark, data_dir, "fund_transactions")
    return transactions.select(
        "row_pos",
        "investment_amt",
        amounts.parse_amount("investment_amt").alias("amount"),
    )


def format_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's parsed amount and its display text for messages."""
    amount_text = amounts.format_amount("amount").alias("amount_text")
    return parse_amount(spark, data_dir).select("row_pos", "amount", amount_text)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all SIPs and transactions into a common schema."""
    feed = read_feed(spark, data_dir)
    rows = union_products(feed.sips, feed.transactions)
    return rows.select(
        "product",
        "row_pos",
        "account",
        "ucc",
        "ref_no",
        "scheme",
        "event_date",
        "amount_text",
    )


def _read_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.get_sheet_rows(
        *read_archive(spark, data_dir).open_current(Scratch(spark))
    )
