"""Client, SIP and transaction tables with typed dates and amounts, in a common schema for feed and file sources."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from foliopost.functions.amounts import parse_amount
from foliopost.functions.dates import parse_day, parse_dayfirst
from foliopost.run import DEFAULT_RUN, Run


class ReportTables(NamedTuple):
    """The three input tables for confirmations. ``client_pos`` and ``row_pos`` record the source row order."""

    clients: DataFrame
    sips: DataFrame
    transactions: DataFrame


def parse_sips(df: DataFrame, run: Run = DEFAULT_RUN) -> DataFrame:
    """Add ``submitted_at`` (null if unparseable). Installments and start dates are display-only and remain strings."""
    return df.withColumn(
        "submitted_at", parse_dayfirst("submission_date", run.date_formats)
    )


def parse_transactions(df: DataFrame, run: Run = DEFAULT_RUN) -> DataFrame:
    """Add ``amount`` and ``txn_date``, each null if unparseable."""
    txn_date = parse_day("transaction_date", run.date_formats)
    return df.withColumns(
        {"amount": parse_amount("investment_amt"), "txn_date": txn_date}
    )
