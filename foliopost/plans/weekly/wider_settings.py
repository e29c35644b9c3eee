"""Backfill confirmations for report rows that only qualify after a run's settings are extended."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit, struct, to_json, when

from foliopost.book import ReportTables
from foliopost.folders import qualify_path
from foliopost.functions.dates import DATE_FORMATS, parse_day
from foliopost.functions.text import null_if_blank
from foliopost.layouts import PURCHASE
from foliopost.operators.hot_keys import renumber_rows
from foliopost.operators.joins import get_latest_contacts, join_clients
from foliopost.operators.messages import compose_messages, message_keys
from foliopost.operators.rejects import get_rejected_rows
from foliopost.operators.selection import get_due_rows, is_purchase
from foliopost.plans.weekly.job import weekly_run
from foliopost.plans.weekly.receipts import deliver_spool
from foliopost.plans.weekly.record import RunManifest
from foliopost.plans.weekly.resume import run_in_waves
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.answers import ReplayServer
from foliopost.sinks.batches import BatchTable
from foliopost.sinks.outbox import PAGED_OUTBOX_SCHEMA, to_outbox_rows
from foliopost.sinks.partitioned import date_partition_path, read_back, write_dated
from foliopost.sinks.relay import CONNECTIONS, PickupFolder, Relay
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sinks.spool import write_spool
from foliopost.sources.catalog import ALL_FORMATS
from foliopost.sources.reports import (
    split_by_report,
    materialize_typed_rows,
    read_archive,
    parse_valid_account_rows,
)
from foliopost.sources.tables import read_templates
from foliopost.templates import Templates

WIDER_RUN = replace(
    DEFAULT_RUN,
    date_formats=(*DATE_FORMATS, "d.M.yyyy", "yyyy-M-d", "d-M-yy"),
    purchase_types=(PURCHASE, "purchase (pip)", "Switch In"),
)

_ITEM_KEYS = ("account", "ucc", "product", "item")


def settings_catch_up(
    spark: SparkSession, data_dir: str, run: Run = WIDER_RUN, out: str | None = None
) -> DataFrame:
    """Confirm the report rows made due by added date formats or purchase types, and return them with the cause.

    ``run`` supplies the date and the extended formats and types. The other settings and the exports come from the
    manifest of that date's run in ``out``, whose tables are not modified. If that run was interrupted it is completed
    first, and if it doesn't exist it is executed with the default formats and types.

    ``out/catch_up`` receives the ``outbox`` for the newly due rows, the remaining ``rejects``, the ``items`` list and
    the ``confirmed`` table. The latter identifies rows by content rather than position, so a catch-up can be restarted,
    repeated, extended further or run after a rerun on newer exports, and still confirms each item exactly once.
    Use ``deliver_catch_up`` to send its messages.
    """
    out = out or new_scratch_path(spark, "weekly")
    manifest = RunManifest(spark, out, run.day)
    templates = read_templates(spark, data_dir)
    previous_run = manifest.settings() or replace(
        run, date_formats=DATE_FORMATS, purchase_types=(PURCHASE,)
    )
    if run.date_formats[: len(previous_run.date_formats)] != previous_run.date_formats:
        raise ValueError(
            "new date formats must follow the earlier ones, or rows that were confirmed could change"
        )
    run = replace(
        previous_run, date_formats=run.date_formats, purchase_types=run.purchase_types
    )
    archive = read_archive(spark, data_dir, run.stored_workbooks)
    if manifest.sheets() is None:
        weekly_run(spark, data_dir, previous_run, out, ALL_FORMATS)
    elif not manifest.is_finished():
        run_in_waves(archive, templates, previous_run, out, waves=1)

    sheets, out = manifest.sheets(), f"{out}/catch_up"
    with Scratch(spark) as scratch:
        parsed_rows = parse_valid_account_rows(
            sheets, archive.rows_of(sheets, scratch, ALL_FORMATS), run
        )
        reports = split_by_report(
            materialize_typed_rows(parsed_rows, scratch, "report"), run.layouts
        )
        items = scratch.keep(
            join_clients(
                get_latest_contacts(reports.clients),
                _get_newly_due_rows(reports, run, previous_run),
            )
        )
        _confirm_new_items(items, manifest.caught_up(), templates, run, out, scratch)
        write_dated(get_rejected_rows(reports, run), f"{out}/rejects", run.day)
        output_df = items.select(
            "account",
            "product",
            "row_pos",
            "ucc",
            "investor",
            "email",
            "event_date",
            "cause",
        )
        output_df = output_df.withColumnsRenamed(
            {"email": "to_address", "event_date": "item_date"}
        )
        write_dated(output_df, f"{out}/items", run.day, partition_by=())
    return read_back(
        spark, date_partition_path(f"{out}/items", run.day), output_df.schema
    )


def deliver_catch_up(
    spark: SparkSession,
    run_folder: str,
    run: Run,
    out: str,
    relay: Relay | ReplayServer | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Send a date's pending catch-up messages through a relay (``out/pickup`` by default) and return the receipts.

    The spool, attempts and receipts are written under ``out/catch_up``, leaving those of the weekly run unchanged.
    Calling this again sends messages added by later catch-ups and retries deferred ones. Messages from an interrupted
    catch-up are excluded, because restarting it may change their items.
    """
    next_batch = RunManifest(spark, run_folder, run.day).caught_up().next_batch()
    if not next_batch:
        raise FileNotFoundError(f"{run_folder} has no finished catch-up of {run.day}")
    outbox = BatchTable(
        spark,
        date_partition_path(f"{run_folder}/catch_up/outbox", run.day),
        PAGED_OUTBOX_SCHEMA,
    )
    relay = relay or PickupFolder(qualify_path(spark, f"{out}/pickup"))
    out = f"{out}/catch_up"
    write_spool(outbox.read(before=next_batch), out, run.as_of)
    return deliver_spool(spark, out, run, out, relay, connections)


def _confirm_new_items(
    items: DataFrame,
    confirmed_table: BatchTable,
    templates: Templates,
    run: Run,
    out: str,
    scratch: Scratch,
) -> None:
    """Append a batch of messages for items not in any earlier batch. If interrupted, the batch number is reused.

    An item is keyed by its reference number (or its cell values if it has none) and its occurrence among duplicates.
    """
    spark = items.sparkSession
    keys = message_keys(run)
    content_key = to_json(
        struct("scheme", "amount_text", "event_date", "submitted_at", "start_date")
    )
    keyed_items = items.withColumn(
        "item", coalesce(null_if_blank("ref_no"), content_key)
    )
    numbered_items = renumber_rows(
        keyed_items, _ITEM_KEYS, ["row_pos"], name="occurrence"
    )
    new_items = scratch.keep(
        numbered_items.join(
            confirmed_table.read(), [*_ITEM_KEYS, "occurrence"], "left_anti"
        )
    )
    batch_id = confirmed_table.next_batch()
    messages = compose_messages(new_items, templates, keys, run.max_items)
    outbox = to_outbox_rows(
        messages.withColumn("occasion", lit(f"{run.day}-catch-up-{batch_id}")),
        "occasion",
        keys=keys,
    )
    BatchTable(
        spark, date_partition_path(f"{out}/outbox", run.day), outbox.schema
    ).write(outbox, batch_id)
    confirmed_table.write(new_items, batch_id)


def _get_newly_due_rows(
    reports: ReportTables, run: Run, previous_run: Run
) -> DataFrame:
    """Return the due rows that the previous settings excluded, with the reason in ``cause``."""
    sip_cause = when(
        parse_day("submission_date", previous_run.date_formats).isNull(), "date_format"
    )
    order_cause = when(
        parse_day("transaction_date", previous_run.date_formats).isNull(), "date_format"
    )
    orders = reports.transactions.withColumn(
        "cause", order_cause.when(~is_purchase(previous_run), "purchase_type")
    )
    reports_with_cause = ReportTables(
        reports.clients, reports.sips.withColumn("cause", sip_cause), orders
    )
    return get_due_rows(reports_with_cause, run, keep=["cause"]).filter(
        isnotnull("cause")
    )
