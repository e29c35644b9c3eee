"""Join SIPs and transactions to the client list.

Client codes are matched exactly within each account. Blank codes never match, and a client listed twice produces two
output rows per matching row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from foliopost.book import ReportTables
from foliopost.functions.text import is_filled
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.selection import (
    get_last_row_per_key,
    purchase_extract,
    trailing_window,
)
from foliopost.run import Run

CLIENT = ("account", "ucc")
INVESTOR_KEYS = (*CLIENT, "investor")


def drop_missing_client_codes(df: DataFrame) -> DataFrame:
    """Drop rows without a client code. Filtering them early also prevents skew on the blank key."""
    return df.filter(is_filled("ucc"))


def has_contact() -> Column:
    """Return whether a client row has both an investor name and an email address."""
    return is_filled("investor") & is_filled("email")


def get_latest_contacts(clients: DataFrame) -> DataFrame:
    """Return each client's last row that has both a name and an email address."""
    return get_last_row_per_key(
        drop_missing_client_codes(clients).filter(has_contact()), CLIENT, ["client_pos"]
    )


def join_clients(
    clients: DataFrame, df: DataFrame, keys: Sequence[str] = CLIENT
) -> DataFrame:
    """Inner-join each row to every client row with the same code, dropping unmatched rows."""
    return skew_join(
        drop_missing_client_codes(df), drop_missing_client_codes(clients), keys
    )


def join_sip(clients: DataFrame, sips: DataFrame) -> DataFrame:
    """Join SIP registrations to client details."""
    order = (
        "reg_no",
        "scheme",
        "installment_amt",
        "submitted_at",
        "start_date",
        "status",
    )
    return _join_all_client_columns(
        clients, sips.drop("submission_date", "received_at"), "sip_", order
    )


def join_lumpsum(clients: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join transactions to client details. The transaction's own investor name is kept as ``txn_investor``."""
    typed_txns = transactions.drop(
        "investment_amt", "transaction_date", "txn_type", "received_at"
    )
    return _join_all_client_columns(
        clients,
        typed_txns,
        "txn_",
        ("order_no", "txn_investor", "scheme", "amount", "txn_date"),
    )


def merged_sips(tables: ReportTables, run: Run) -> DataFrame:
    """Return the SIPs in the run's trailing window, joined to client details."""
    return join_sip(tables.clients, trailing_window(tables.sips, run))


def merged_lumpsums(tables: ReportTables, run: Run) -> DataFrame:
    """Return the run's purchases with a parseable amount, joined to client details. No minimum amount is applied."""
    return join_lumpsum(
        tables.clients,
        purchase_extract(tables.transactions, run).filter(col("amount").isNotNull()),
    )


def filter_by_cohort(
    df: DataFrame, cohort: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys appear in ``cohort``, without introducing duplicates."""
    return skew_join(df, cohort.select(*keys).distinct(), keys, "left_semi").select(
        *df.columns
    )


def drop_placeholder(merged: DataFrame, column: str = "amount") -> DataFrame:
    """Drop each account's first merged row if its amount is 0, as some portal reports start with a placeholder row."""
    first_rows = merged.groupBy("account").agg(
        F.min(struct("client_pos", "row_pos", column)).alias("first")
    )
    placeholders = first_rows.filter(col("first")[column] == 0).select(
        "account", "first.client_pos", "first.row_pos"
    )
    return merged.join(
        placeholders, ["account", "client_pos", "row_pos"], "left_anti"
    ).select(*merged.columns)


def _join_all_client_columns(
    clients: DataFrame, df: DataFrame, prefix: str, order: Sequence[str]
) -> DataFrame:
    """Join and keep all columns. Columns from ``df`` get ``prefix`` on a name collision and are led by ``order``."""
    renames = {
        name: prefix + name
        for name in df.columns
        if name in clients.columns and name not in CLIENT
    }
    joined = join_clients(clients, df.withColumnsRenamed(renames))
    return joined.select(
        *dict.fromkeys([*CLIENT, *clients.columns, "row_pos", *order, *joined.columns])
    )
