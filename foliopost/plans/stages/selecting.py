"""Stages that filter and join typed rows into the week's merged tables."""

from pyspark.sql import DataFrame, SparkSession

from foliopost.operators import joins, selection
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sources.feed import read_clients, read_sips, read_transactions

_SIP_COLUMNS = ("row_pos", "account", "ucc", "reg_no", "submitted_at")
_PURCHASE_COLUMNS = ("row_pos", "account", "ucc", "order_no", "amount", "txn_date")


def trailing_window(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the SIPs submitted in the lookback window, before the client join."""
    return selection.trailing_window(read_sips(spark, data_dir, run), run).select(
        *_SIP_COLUMNS
    )


def purchase_extract(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the purchases dated in the lookback window, regardless of amount."""
    return selection.purchase_extract(
        read_transactions(spark, data_dir, run), run
    ).select(*_PURCHASE_COLUMNS)


def amount_threshold(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the transactions at or above the minimum amount, regardless of type or date."""
    return selection.filter_by_min_amount(
        read_transactions(spark, data_dir, run), run.minimum
    ).select(*_PURCHASE_COLUMNS)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null transaction amounts with 0. Names and codes stay null, since 0 is not a valid value for either."""
    filled = selection.fill_nulls(
        read_transactions(spark, data_dir), {"investment_amt": 0}
    )
    return filled.select("row_pos", "account", "ucc", "investor", "investment_amt")


def join_sip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all SIPs to their client details, regardless of date."""
    return joins.join_sip(read_clients(spark, data_dir), read_sips(spark, data_dir))


def join_lumpsum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all transactions to their client details, regardless of type or date."""
    return joins.join_lumpsum(
        read_clients(spark, data_dir), read_transactions(spark, data_dir)
    )
