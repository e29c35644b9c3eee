"""The business rules that decide which SIPs and purchases are due a confirmation."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
)

from foliopost.book import ReportTables
from foliopost.functions.amounts import format_amount, parse_amount
from foliopost.functions.dates import (
    DATE_FORMATS,
    may_fall_between,
    timestamp_ntz_literal,
)
from foliopost.operators.grid import conform_columns
from foliopost.run import DEFAULT_RUN, Run

LEDGER_KEYS = ("account", "product", "ref_no")


def add_columns_without_inlining(df: DataFrame, *columns: str) -> DataFrame:
    """Add an optimizer barrier so that the given expensive columns are evaluated only once.

    Spark inlines a column's expression into every filter and branch that references it, so even a range check would
    parse each date twice. A generator prevents inlining, while filters on other columns are still pushed down.
    """
    for column in columns:
        df = df.withColumn(column, explode(array(column)))
    return df


def is_purchase(run: Run = DEFAULT_RUN) -> Column:
    """Check whether a transaction is a lump sum, i.e. has one of the run's purchase types. Never returns null."""
    return isnotnull("txn_type") & col("txn_type").isin(*run.purchase_types)


def is_submitted_in_lookback(run: Run) -> Column:
    """Check whether a SIP was submitted in the run's lookback window, with inclusive bounds and second precision."""
    return col("submitted_at").between(
        timestamp_ntz_literal(run.start), timestamp_ntz_literal(run.as_of)
    )


def is_dated_in_lookback(run: Run) -> Column:
    """Check whether a transaction falls on a calendar day that overlaps the run's lookback window."""
    # An IN list references the date once, so the filter parses it once and runs before any amount is parsed.
    return col("txn_date").isin(
        [run.day - timedelta(days=offset) for offset in range(run.days + 1)]
    )


def trailing_window(sips: DataFrame, run: Run) -> DataFrame:
    """Return the SIPs submitted in the run's lookback window. A date without a time is treated as midnight."""
    return add_columns_without_inlining(
        _prefilter_by_month(sips, "submission_date", run), "submitted_at"
    ).filter(is_submitted_in_lookback(run))


def purchase_extract(transactions: DataFrame, run: Run) -> DataFrame:
    """Return the purchases dated in the run's lookback window, regardless of amount."""
    return _prefilter_by_month(
        transactions.filter(is_purchase(run)), "transaction_date", run
    ).filter(is_dated_in_lookback(run))


def filter_by_min_amount(
    df: DataFrame, minimum: Decimal, column: str = "amount"
) -> DataFrame:
    """Keep rows where ``column`` is at least ``minimum``. The threshold applies to each row, not to a total."""
    return add_columns_without_inlining(df, column).filter(col(column) >= minimum)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with per-column defaults. Unlike ``fillna``, supports decimals and dates and preserves all types."""
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(df.schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order``. Spark keeps one row per key and task before the shuffle."""
    # Keys are listed from coarse to fine, and sorting is faster with the most selective key first.
    window = Window.partitionBy(*reversed(keys)).orderBy(*map(desc, order))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def deduplicate_deliveries(df: DataFrame, id_col: str) -> DataFrame:
    """Keep the most recently received record for each order or registration, identified by ``id_col``."""
    return get_last_row_per_key(df, ["account", id_col], ["received_at", "row_pos"])


def filter_positive_purchases(
    transactions: DataFrame, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the purchases with a positive amount."""
    return add_columns_without_inlining(transactions, "amount").filter(
        is_purchase(run) & (col("amount") > 0)
    )


def union_products(
    sips: DataFrame, transactions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union SIPs and transactions into a common schema, including any extra shared columns listed in ``keep``.

    ``product`` identifies the source, ``ref_no`` is the registration or order number and ``event_date`` the submission
    or transaction date. ``amount`` is the instalment or the investment, and ``amount_text`` is its display text in
    messages. Only SIPs have ``submitted_at``, ``start_date`` and ``status``.
    """
    shared_cols = ["account", "ucc", "row_pos", "scheme", *keep]
    sip_mapping = {
        "product": lit("sip"),
        "ref_no": "reg_no",
        "event_date": col("submitted_at").cast("date"),
        "submitted_at": "submitted_at",
        "start_date": "start_date",
        "status": "status",
        "amount": parse_amount("installment_amt"),
        "amount_text": "installment_amt",
    }
    transaction_mapping = {
        "product": lit("lumpsum"),
        "ref_no": "order_no",
        "event_date": "txn_date",
        "amount": "amount",
        "amount_text": format_amount("amount"),
    }
    sips = conform_columns(sips, shared_cols, sip_mapping)
    transactions = conform_columns(transactions, shared_cols, transaction_mapping)
    return sips.unionByName(transactions, allowMissingColumns=True)


def get_due_rows(tables: ReportTables, run: Run, keep: Sequence[str] = ()) -> DataFrame:
    """Return the SIPs and large purchases to confirm in one run, in the ``union_products`` schema."""
    purchases = filter_by_min_amount(
        purchase_extract(tables.transactions, run), run.minimum
    )
    return union_products(trailing_window(tables.sips, run), purchases, keep)


def get_due_candidates(tables: ReportTables, run: Run) -> DataFrame:
    """Return ``account``, ``ucc`` and ``product`` for a superset of ``get_due_rows``, without parsing any values."""
    sips = _prefilter_by_month(tables.sips, "submission_date", run).select(
        "account", "ucc", lit("sip").alias("product")
    )
    purchases = _prefilter_by_month(
        tables.transactions.filter(is_purchase(run)), "transaction_date", run
    )
    return sips.union(purchases.select("account", "ucc", lit("lumpsum")))


def get_all_time_due_rows(tables: ReportTables, run: Run) -> DataFrame:
    """Return all SIPs and large purchases with a valid date, in the ``union_products`` schema plus ``received_at``."""
    purchases = filter_by_min_amount(
        tables.transactions.filter(is_purchase(run)), run.minimum
    )
    sips = add_columns_without_inlining(tables.sips, "submitted_at")
    purchases = add_columns_without_inlining(purchases, "txn_date")
    return union_products(sips, purchases, keep=["received_at"]).filter(
        col("event_date").isNotNull()
    )


def get_feed_as_of_run(tables: ReportTables, run: Run) -> ReportTables:
    """Return a snapshot of the feed with only the SIPs and transactions received by ``run.as_of``."""
    is_received = col("received_at") <= timestamp_ntz_literal(run.as_of)
    return ReportTables(
        tables.clients,
        tables.sips.filter(is_received),
        tables.transactions.filter(is_received),
    )


def _prefilter_by_month(df: DataFrame, raw_date_col: str, run: Run) -> DataFrame:
    """Drop rows from other months before parsing, if the raw date column exists and the date formats are supported."""
    can_prefilter = raw_date_col in df.columns and set(run.date_formats) <= set(
        DATE_FORMATS
    )
    return (
        df.filter(may_fall_between(raw_date_col, run.start, run.as_of))
        if can_prefilter
        else df
    )
