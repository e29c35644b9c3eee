"""Feed readers for accounts whose data arrives as table rows instead of report files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliopost.book import ReportTables, parse_sips, parse_transactions
from foliopost.operators.selection import (
    deduplicate_deliveries,
    filter_positive_purchases,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sources.tables import read_table

Reader = Callable[[SparkSession, str, str], DataFrame]


def read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the client list."""
    return read_table(spark, data_dir, "client_list")


def read_sips(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    reader: Reader = read_table,
) -> DataFrame:
    """Read SIP registrations into typed columns, without deduplicating redelivered records."""
    return parse_sips(reader(spark, data_dir, "sip_register"), run)


def read_transactions(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    reader: Reader = read_table,
) -> DataFrame:
    """Read orders into typed columns, without deduplicating redelivered records."""
    return parse_transactions(reader(spark, data_dir, "fund_transactions"), run)


def read_settled_purchases(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Read the latest version of each order and keep purchases with a valid date and a positive amount."""
    orders = deduplicate_deliveries(read_transactions(spark, data_dir, run), "order_no")
    return filter_positive_purchases(orders, run).filter(col("txn_date").isNotNull())


def read_feed(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    reader: Reader = read_table,
) -> ReportTables:
    """Read all feed tables. With ``stream_table`` as the reader, SIPs and transactions stream; clients stay static."""
    sips, transactions = (
        read(spark, data_dir, run, reader) for read in (read_sips, read_transactions)
    )
    return ReportTables(read_clients(spark, data_dir), sips, transactions)
