"""Export and deliver the week's confirmations as MIME messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliopost.folders import qualify_path
from foliopost.functions.text import is_well_formed_email
from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.operators.messages import add_send_order, get_deduplicated_items
from foliopost.operators.selection import LEDGER_KEYS, get_due_rows
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.batches import BatchTable, KeyedTable
from foliopost.sinks.outbox import (
    BATCH_OUTBOX_SCHEMA,
    PAGE_ITEMS,
    build_batch_outbox,
    explode_outbox_items,
    build_run_outbox,
)
from foliopost.sinks.relay import (
    CONNECTIONS,
    RECEIPT_SCHEMA,
    PickupFolder,
    Relay,
    deliver,
)
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sinks.spool import to_mime_messages, write_spool
from foliopost.sources.feed import read_feed
from foliopost.sources.tables import read_table, read_templates


def mail_spool_export(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Write the week's emails to ``out/spool`` for relay pickup and return the stored rows. Nothing is sent.

    Messages with a malformed address go to ``out/undeliverable`` instead.
    """
    with Scratch(spark) as scratch:
        outbox = scratch.keep(
            build_run_outbox(
                read_feed(spark, data_dir, run), read_templates(spark, data_dir), run
            )
        )
        spool = write_spool(outbox, out or new_scratch_path(spark, "mail"), run.as_of)
    return spool.select(*INVESTOR_KEYS, "kind", "to_address", "mime_text")


def outbox_delivery(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    relay: Relay | None = None,
    connections: int = CONNECTIONS,
    page_items: int | None = PAGE_ITEMS,
) -> DataFrame:
    """Send the week's emails through a relay (by default the ``out/pickup`` folder) and return each message's status.

    Items already in the sent ledger or in ``out/delivery_outbox`` are skipped. Messages are stored before delivery and
    are immutable, so a rerun with the same ``out`` sends pending messages and creates new ones for late-arriving items.
    The status is either the relay's response from ``out/receipts`` or ``bad_address``. Messages with a bad address
    are not stored, so their items are sent once the address is corrected.
    """
    out = out or new_scratch_path(spark, "mail")
    templates = read_templates(spark, data_dir)
    outbox = BatchTable(spark, f"{out}/delivery_outbox", BATCH_OUTBOX_SCHEMA)
    receipts = KeyedTable(spark, f"{out}/receipts", RECEIPT_SCHEMA, ["message_id"])
    tables = read_feed(spark, data_dir, run)
    batch_id = outbox.next_batch()
    item_keys = list(LEDGER_KEYS)
    processed_items = (
        read_table(spark, data_dir, "sent_ledger")
        .select(*item_keys)
        .union(explode_outbox_items(outbox.read()).select(*item_keys))
    )
    due_items = get_deduplicated_items(
        tables.clients, get_due_rows(tables, run, keep=["received_at"])
    )
    with Scratch(spark) as scratch:
        new_items = scratch.keep(
            due_items.join(processed_items.distinct(), item_keys, "left_anti")
        )
        messages = Scratch(spark).keep(
            build_batch_outbox(
                new_items, templates, f"{run.day}-{batch_id}", page_items
            )
        )

    is_deliverable = is_well_formed_email("to_address")
    outbox.write(messages.filter(is_deliverable), batch_id)
    relay = relay or PickupFolder(qualify_path(spark, f"{out}/pickup"))
    deliver(
        to_mime_messages(add_send_order(outbox.read()), templates, run.as_of),
        relay,
        receipts,
        connections,
    )
    undeliverable = messages.filter(~is_deliverable).withColumn(
        "status", lit("bad_address")
    )
    relay_results = outbox.read().join(receipts.read().drop("to_address"), "message_id")
    outcomes = relay_results.unionByName(undeliverable, allowMissingColumns=True)
    return outcomes.select(
        "message_id", *INVESTOR_KEYS, "kind", "to_address", "ref_nos", "status", "reply"
    )
