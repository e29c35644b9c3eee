"""Track the latest version of each order and changes in SIP status."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, max_by, struct, when

from foliopost.book import parse_transactions
from foliopost.functions.dates import timestamp_ntz_literal
from foliopost.functions.text import is_blank, is_filled
from foliopost.layouts import SIPS, TRANSACTIONS
from foliopost.operators.grid import extract_data_rows
from foliopost.operators.rejects import transaction_reject_reason
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.batches import BatchTable, KeyedTable
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sources.reports import read_archive

_ORDER_KEYS = ("account", "order_no")
_ORDER_VERSION_COLUMNS = (
    "mtime",
    "path",
    "row_pos",
    "ucc",
    "scheme",
    "amount",
    "txn_date",
)
_ORDERS_SCHEMA = (
    "account string, order_no string, mtime timestamp_ntz, path string, row_pos long, ucc string, scheme string, "
    "amount decimal(18,2), txn_date date, least decimal(18,2), greatest decimal(18,2), n_exports long"
)
_QUARANTINE_SCHEMA = (
    "account string, path string, row_pos long, order_no string, investment_amt string, transaction_date string, "
    "reason string"
)


class TransactionHistory:
    """A table with one row per order, taken from the latest export that contains the order.

    A merge commits by marking its exports as processed, and processed exports are skipped. Merges are therefore
    order-independent, each export is counted once, and a partially failed merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._orders = KeyedTable(spark, f"{path}/orders", _ORDERS_SCHEMA, _ORDER_KEYS)
        self._exports = BatchTable(spark, f"{path}/merged_exports", "path string")
        self.quarantine = BatchTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)

    def merge(self, sheets: DataFrame, grid: DataFrame) -> None:
        """Upsert the orders from the transaction exports described by ``sheets`` and quarantine invalid rows."""
        batch_id = self._exports.next_batch()
        new_exports = sheets.filter("is_sound").join(
            self._exports.read(), "path", "left_anti"
        )
        reason = when(is_blank("order_no"), "no_order_no").otherwise(
            transaction_reject_reason()
        )
        rows = parse_transactions(
            extract_data_rows(new_exports, grid, [TRANSACTIONS])
        ).withColumn("reason", reason)
        with Scratch(self._spark) as scratch:
            rows = scratch.keep(
                rows.select(
                    *dict.fromkeys(
                        [*_ORDER_VERSION_COLUMNS, *self.quarantine.schema.names]
                    )
                )
            )
            amount_bounds = {"least": col("amount"), "greatest": col("amount")}
            valid_rows = rows.filter(col("reason").isNull()).withColumns(amount_bounds)
            updates = _get_latest_orders(valid_rows, count_distinct("path"))
            self.quarantine.write(rows.filter(col("reason").isNotNull()), batch_id)
            self._orders.merge(
                updates, batch_id, lambda df: _get_latest_orders(df, F.sum("n_exports"))
            )
        self._exports.write(new_exports, batch_id)

    def read(self) -> DataFrame:
        """Return all committed orders; ``restated`` flags those whose amount differs between versions."""
        return self._orders.read(before=self._exports.next_batch()).select(
            *_ORDER_KEYS,
            *("ucc", "scheme", "amount", "txn_date"),
            col("path").alias("source_path"),
            "n_exports",
            (col("least") != col("greatest")).alias("restated"),
        )


def transaction_history_merge(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Load exports predating the run date into ``out/transaction_history``, merge the rest, and return the table."""
    history = TransactionHistory(
        spark, f"{out or new_scratch_path(spark, 'history')}/transaction_history"
    )
    archive = read_archive(spark, data_dir)
    is_historical = col("mtime") < timestamp_ntz_literal(run.day)
    with Scratch(spark) as scratch:
        sheets = scratch.keep(archive.all_sheets([TRANSACTIONS]))
        history.merge(sheets.filter(is_historical), archive.grid)
        history.merge(sheets.filter(~is_historical), archive.grid)
    return history.read()


def sip_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of new SIPs and status transitions. Absence from an export does not count as a change."""
    archive = read_archive(spark, data_dir)
    snapshots = (
        extract_data_rows(
            Scratch(spark).keep(archive.all_sheets([SIPS])), archive.grid, [SIPS]
        )
        .filter(is_filled("reg_no") & is_filled("status"))
        .groupBy("account", "reg_no", "path", col("mtime").alias("seen_at"))
        .agg(max_by("status", "row_pos").alias("new_status"))
    )
    # Snapshots are already deduplicated to one row per SIP and export.
    old_status = lag("new_status").over(
        Window.partitionBy("account", "reg_no").orderBy("seen_at", "path")
    )
    status_log = snapshots.select(
        "account",
        "reg_no",
        "path",
        "seen_at",
        old_status.alias("old_status"),
        "new_status",
    )
    return status_log.filter(~col("old_status").eqNullSafe(col("new_status")))


def _get_latest_orders(rows: DataFrame, n_exports: Column) -> DataFrame:
    orders = rows.groupBy(*_ORDER_KEYS).agg(
        F.max(struct(*_ORDER_VERSION_COLUMNS)).alias("last"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        n_exports.alias("n_exports"),
    )
    return orders.select(*_ORDER_KEYS, "last.*", "least", "greatest", "n_exports")
