"""Reject invalid rows with a reason instead of failing the run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, when

from foliopost.book import ReportTables
from foliopost.functions.text import is_blank
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import CLIENT, has_contact, drop_missing_client_codes
from foliopost.operators.selection import (
    union_products,
    add_columns_without_inlining,
    is_dated_in_lookback,
    is_purchase,
    is_submitted_in_lookback,
)
from foliopost.run import Run


def sip_reject_reason() -> Column:
    """Return the reject reason for a typed SIP row, or null. Instalments and start dates are not validated."""
    return when(col("submitted_at").isNull(), "bad_date")


def transaction_reject_reason() -> Column:
    """Return the reject reason for a typed transaction, or null."""
    return when(col("txn_date").isNull(), "bad_date").when(
        col("amount").isNull(), "bad_amount"
    )


def flag_ineligible_rows(tables: ReportTables, run: Run) -> DataFrame:
    """Return all rows as in ``union_products``, with ``obstacle`` set to the first reason a row isn't due, or null."""
    sip_reason = sip_reject_reason().when(
        ~is_submitted_in_lookback(run), "outside_week"
    )
    transaction_reason = (
        transaction_reject_reason()
        .when(~is_purchase(run), "other_type")
        .when(~is_dated_in_lookback(run), "outside_week")
        .when(col("amount") < run.minimum, "below_minimum")
    )
    return union_products(
        add_columns_without_inlining(tables.sips, "submitted_at").withColumn(
            "obstacle", sip_reason
        ),
        add_columns_without_inlining(
            tables.transactions, "txn_date", "amount"
        ).withColumn("obstacle", transaction_reason),
        keep=["obstacle"],
    )


def get_rejected_rows(tables: ReportTables, run: Run) -> DataFrame:
    """Return ``account``, ``report``, ``row_pos`` and ``reason`` for every row that the run can't fully confirm.

    Unparseable rows are rejected regardless of week or client. A due row is rejected if any matching client row is
    missing a name or email address. Having no matching client does not cause a rejection.
    """
    ineligible_reason = col("obstacle")
    candidates = flag_ineligible_rows(tables, run).filter(
        ineligible_reason.isNull() | ineligible_reason.isin("bad_date", "bad_amount")
    )
    incomplete_clients = (
        drop_missing_client_codes(tables.clients)
        .filter(~has_contact())
        .groupBy(*CLIENT)
        .agg(_missing_contact_reason().alias("gap"))
    )
    return (
        skew_join(candidates, incomplete_clients, CLIENT, "left")
        .select(
            "account",
            _report_for_product(),
            "row_pos",
            coalesce(ineligible_reason, "gap").alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def get_unparseable_rows(tables: ReportTables) -> DataFrame:
    """Return the subset of ``get_rejected_rows`` with an unparseable date or amount."""
    sips = tables.sips.withColumn("reason", sip_reject_reason())
    transactions = tables.transactions.withColumn("reason", transaction_reject_reason())
    return (
        union_products(sips, transactions, keep=["reason"])
        .select("account", _report_for_product(), "row_pos", "reason")
        .dropna()
    )


def get_missing_contact_rows(items: DataFrame) -> DataFrame:
    """Return the subset of ``get_rejected_rows`` with a missing name or email address.

    ``items`` must contain the due rows already joined to all their client rows.
    """
    return (
        items.filter(~has_contact())
        .groupBy("account", _report_for_product(), "row_pos")
        .agg(_missing_contact_reason().alias("reason"))
    )


def _missing_contact_reason() -> Column:
    return when(bool_or(is_blank("investor")), "missing_name").otherwise(
        "missing_email"
    )


def _report_for_product() -> Column:
    return (
        when(col("product") == "sip", "sips").otherwise("transactions").alias("report")
    )
