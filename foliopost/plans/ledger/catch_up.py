"""Backfill confirmations missed by the weekly runs, exactly once per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from foliopost.functions.dates import timestamp_ntz_literal
from foliopost.operators.messages import ITEM_FIELDS, get_deduplicated_items
from foliopost.operators.selection import LEDGER_KEYS, get_all_time_due_rows
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.batches import BatchTable, KeyedTable
from foliopost.sinks.outbox import PAGE_ITEMS, build_batch_outbox
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sources.feed import read_feed
from foliopost.sources.tables import read_table, read_templates

CATCH_UP_RUN = DEFAULT_RUN.shifted(1)

_LEDGER_SCHEMA = "account string, product string, ref_no long, first_sent_at timestamp_ntz, n_sends long, is_caught_up boolean"
_MAIL_ITEM_COLUMNS = (
    *LEDGER_KEYS,
    "ucc",
    "investor",
    "email",
    "client_pos",
    "row_pos",
    *ITEM_FIELDS,
)


def sent_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    run: Run = CATCH_UP_RUN,
    out: str | None = None,
    page_items: int | None = PAGE_ITEMS,
) -> DataFrame:
    """Generate confirmations for all due items missing from the ledger and return the merged ledger.

    ``out/ledger`` has one row per item. Each call upserts the changes from ``sent_ledger``, then adds the items missing
    from both tables. Their messages, each with at most ``page_items`` items, go to ``out/catch_up_outbox``.

    The outbox and ledger are written under the ledger's next batch ID. A failure between the writes leaves that ID
    uncommitted, so a retry overwrites the batch's messages. A rerun after a successful call finds nothing to confirm.
    """
    out = out or new_scratch_path(spark, "ledger")
    book = read_feed(spark, data_dir, run)
    keys = list(LEDGER_KEYS)
    ledger = KeyedTable(spark, f"{out}/ledger", _LEDGER_SCHEMA, keys)
    batch_id = ledger.next_batch()
    existing_items = ledger.read()
    send_log = read_table(spark, data_dir, "sent_ledger")
    sent_items = send_log.groupBy(*keys).agg(
        F.min("sent_at").alias("first_sent_at"),
        count("*").alias("n_sends"),
        lit(False).alias("is_caught_up"),
    )
    with Scratch(spark) as scratch:
        # Materialize the aggregate once for both uses. Joining a materialized table also lets Spark split skewed keys.
        sent_items = scratch.keep(sent_items)
        unconfirmed = _exclude_known_items(
            get_all_time_due_rows(book, run),
            sent_items.select(*keys).union(existing_items.select(*keys)),
        )
        new_items = scratch.keep(
            get_deduplicated_items(book.clients, unconfirmed).select(
                *_MAIL_ITEM_COLUMNS
            )
        )
        messages = build_batch_outbox(
            new_items,
            read_templates(spark, data_dir),
            f"catch-up-{batch_id}",
            page_items,
        )
        BatchTable(spark, f"{out}/catch_up_outbox", messages.schema).write(
            messages, batch_id
        )
        backfilled_items = new_items.select(
            *keys, timestamp_ntz_literal(run.as_of), lit(1), lit(True)
        )
        ledger.write(
            sent_items.join(existing_items, sent_items.columns, "left_anti").union(
                backfilled_items
            ),
            batch_id,
        )
    is_new = col("is_caught_up") & (
        col("first_sent_at") == timestamp_ntz_literal(run.as_of)
    )
    return ledger.read().select(
        *keys, "first_sent_at", "n_sends", is_new.alias("is_new")
    )


def _exclude_known_items(due_rows: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the due rows whose key is not in ``known_keys``. An item's deliveries are all kept or all dropped."""
    # Use a left join and filter: Spark would run an anti-join once per product, rescanning the known keys each time.
    joined = due_rows.join(
        known_keys.withColumn("is_known", lit(True)), list(LEDGER_KEYS), "left"
    )
    return joined.filter(isnull("is_known")).drop("is_known")
