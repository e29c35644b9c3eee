"""The end-to-end weekly job: deliver the spool to a mail server and record a receipt for every message.

Delivery adds these tables to the run's output, each partitioned by ``as_of_date``:

- ``attempts``: the server's response to each delivery attempt. This table is never overwritten.
- ``receipts``: the latest status of each spooled or undeliverable message for the date, by account
- ``handed_over``, when replaying recorded responses: the messages as accepted by the replay server
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, trim, when

from foliopost.folders import qualify_path
from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.plans.weekly.job import weekly_run
from foliopost.plans.weekly.outputs import spool_outbox
from foliopost.plans.weekly.record import RunManifest
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.answers import ReplayServer
from foliopost.sinks.batches import KeyedTable
from foliopost.sinks.partitioned import date_partition_path, overwrite_date_partition
from foliopost.sinks.relay import (
    CONNECTIONS,
    RECEIPT_SCHEMA,
    PickupFolder,
    Relay,
    deliver,
    text_hash,
)
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sinks.spool import read_spool
from foliopost.sources.catalog import ALL_FORMATS
from foliopost.sources.tables import read_table

END_TO_END_RUN = replace(DEFAULT_RUN, group_by="name", stored_workbooks=True)

_MESSAGE_COLUMNS = ("message_id", *INVESTOR_KEYS, "kind", "send_no", "n_items")


def reports_to_receipts(
    spark: SparkSession,
    data_dir: str,
    run: Run = END_TO_END_RUN,
    out: str | None = None,
    relay: Relay | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Run the weekly job on reports and workbooks, spool and deliver the messages in send order, and return receipts.

    Without a ``relay``, responses are replayed from ``mail_answers`` and nothing is sent. A rerun regenerates the
    messages but does not resend accepted ones. It can't change the grouping, as that would resend every confirmation.
    """
    out = out or new_scratch_path(spark, "weekly")
    previous_settings = RunManifest(spark, out, run.day).settings()
    if (
        previous_settings
        and previous_settings.group_by != run.group_by
        and _attempts_table(spark, run, out).batches()
    ):
        raise ValueError(
            f"the mail of {run.day} has already gone out grouped by {previous_settings.group_by}"
        )
    weekly_run(spark, data_dir, run, out, ALL_FORMATS)
    spool_outbox(spark, out, run, out)
    queue_path = date_partition_path(f"{out}/handed_over", run.day)
    server = relay or ReplayServer(
        read_table(spark, data_dir, "mail_answers"), run.as_of, queue_path
    )
    receipts = deliver_spool(spark, out, run, out, server, connections)
    return receipts.select(
        "account", "investor", "kind", "send_no", "to_address", "n_items", "status"
    )


def deliver_spool(
    spark: SparkSession,
    run_folder: str,
    run: Run,
    out: str,
    relay: Relay | ReplayServer | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Deliver a stored spool's pending messages to a relay (``out/pickup`` by default), and read back the receipts.

    ``status`` is ``accepted``, ``refused``, ``deferred`` or ``bad_address``. Calling again retries messages that were
    deferred or have a new address. ``is_outdated`` flags accepted messages that a rerun has since changed, for staff to
    follow up.
    """
    (spool, undeliverable), attempts = read_spool(
        spark, run_folder, run.day
    ), _attempts_table(spark, run, out)
    with Scratch(spark) as scratch:
        # Materialize the spool, since it is read three times and has one file per account.
        spool = scratch.keep(spool)
        deliver(
            spool,
            relay or PickupFolder(qualify_path(spark, f"{out}/pickup")),
            attempts,
            connections,
        )
        return overwrite_date_partition(
            _build_receipts(spool, undeliverable, attempts.read()),
            f"{out}/receipts",
            run.day,
        )


def _build_receipts(
    spool: DataFrame, undeliverable: DataFrame, attempts: DataFrame
) -> DataFrame:
    spooled = spool.select(
        *_MESSAGE_COLUMNS, "to_address", text_hash().alias("spooled_hash")
    )
    messages = spooled.union(
        undeliverable.select(*_MESSAGE_COLUMNS, trim("to_address"), lit(None))
    )
    is_accepted = col("status").eqNullSafe("accepted")
    status_cols = {
        "is_outdated": is_accepted & ~col("text_hash").eqNullSafe(col("spooled_hash")),
        "status": when(
            is_accepted | isnotnull("spooled_hash"), col("status")
        ).otherwise("bad_address"),
    }
    receipts = messages.join(
        attempts.drop("to_address"), "message_id", "left"
    ).withColumns(status_cols)
    return receipts.drop("spooled_hash", "text_hash")


def _attempts_table(spark: SparkSession, run: Run, out: str) -> KeyedTable:
    return KeyedTable(
        spark,
        date_partition_path(f"{out}/attempts", run.day),
        RECEIPT_SCHEMA,
        ["message_id"],
    )
