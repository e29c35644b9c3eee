"""Populate the outbox from the feed."""

from pyspark.sql import DataFrame, SparkSession

from foliopost.functions.dates import week_start
from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.operators.messages import (
    MESSAGE_KEYS,
    compose_messages,
    count_digest_items,
    join_mailable_clients,
)
from foliopost.operators.rejects import get_rejected_rows
from foliopost.operators.selection import get_all_time_due_rows, get_feed_as_of_run
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.outbox import to_outbox_rows, build_run_outbox
from foliopost.sinks.partitioned import (
    read_back,
    read_date_partitions,
    overwrite_period_partitions,
    write_dated,
    write_dated_tables,
)
from foliopost.sinks.scratch import new_scratch_path
from foliopost.sources.feed import read_feed
from foliopost.sources.tables import read_templates


def outbox_write(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Write the week's messages to ``out/outbox`` and rejected rows to ``out/rejects``, and return the messages."""
    out = out or new_scratch_path(spark, "outbox")
    tables = read_feed(spark, data_dir, run)
    outbox = build_run_outbox(tables, read_templates(spark, data_dir), run)
    write_dated_tables(
        {"outbox": outbox, "rejects": get_rejected_rows(tables, run)}, out, run.day
    )
    return read_date_partitions(spark, f"{out}/outbox", outbox.schema, run.day)


def outbox_rerun(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Run last week and this week on their point-in-time snapshots, then rerun this week with late-arriving rows.

    The rerun overwrites only its own date partition. Returns the final list of messages in ``out/outbox``.
    """
    path = f"{out or new_scratch_path(spark, 'outbox')}/outbox"
    tables = read_feed(spark, data_dir, run)
    templates = read_templates(spark, data_dir)
    previous_run = run.shifted(-1)
    for weekly_run, snapshot in (
        (previous_run, get_feed_as_of_run(tables, previous_run)),
        (run, get_feed_as_of_run(tables, run)),
        (run, tables),
    ):
        outbox = build_run_outbox(snapshot, templates, weekly_run)
        write_dated(outbox, path, weekly_run.day)
    return read_date_partitions(spark, path, outbox.schema).select(
        "as_of_date", *INVESTOR_KEYS, "kind", "n_items", "message_id"
    )


def weekly_backfill(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Write confirmations for every calendar week in the feed to ``out/backfill``, in one pass.

    Calendar weeks neither overlap nor leave gaps, so each item is in exactly one message. A rerun overwrites the
    partitions of the weeks it covers.
    """
    path = f"{out or new_scratch_path(spark, 'outbox')}/backfill"
    tables = read_feed(spark, data_dir, run)
    due_rows = get_all_time_due_rows(tables, run).withColumn(
        "week_start", week_start("event_date")
    )
    keys = ["week_start", *MESSAGE_KEYS]
    templates = read_templates(spark, data_dir)
    sizes = count_digest_items(tables.clients, due_rows, keys)
    messages = compose_messages(
        join_mailable_clients(tables.clients, due_rows),
        templates,
        keys,
        run.max_items,
        sizes=sizes,
    )
    outbox = to_outbox_rows(messages, "week_start")
    overwrite_period_partitions(outbox, path, "week_start")
    stored = read_back(spark, path, outbox.schema)
    return stored.select(
        "week_start", *INVESTOR_KEYS, "kind", "to_address", "n_items", "body_html"
    )
