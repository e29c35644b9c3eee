"""Streaming jobs that confirm items as they arrive and detect overdue confirmations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from foliopost.functions.dates import (
    SECONDS_PER_DAY,
    days,
    timestamp_ntz_literal,
    time_bucket,
    week_start,
)
from foliopost.operators.digests import collect_items, concat_items
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import (
    CLIENT,
    get_latest_contacts,
    join_clients,
    drop_missing_client_codes,
)
from foliopost.operators.messages import (
    ITEM_FIELDS,
    MESSAGE_KEYS,
    count_digest_items,
    join_mailable_clients,
    message_kind,
)
from foliopost.operators.selection import (
    LEDGER_KEYS,
    get_all_time_due_rows,
    get_last_row_per_key,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.batches import BatchTable, KeyedTable, number_bucket
from foliopost.sinks.outbox import PAGE_ITEMS, build_batch_outbox, explode_outbox_items
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sources.feed import read_feed
from foliopost.sources.tables import read_templates, stream_table
from foliopost.streaming.runner import process_available_batches

_CLIENT_ITEM_KEYS = (*CLIENT, "product", "ref_no")
_CONFIRMED_SCHEMA = "account string, ucc string, product string, ref_no long, investor string, to_address string, message_id string"

_CLIENT_WEEK_KEYS = ("week_start", *CLIENT, "product")
_DIGESTS_SCHEMA = (
    "week_start date, account string, ucc string, investor string, product string, kind string, n_items long, "
    "row_list string"
)

_SENDS_SCHEMA = "account string, product string, ref_no long, slot long, first_at timestamp_ntz, last_at timestamp_ntz"
_UNCONFIRMED_SCHEMA = "product string, row_pos long, account string, ref_no long, deadline timestamp_ntz, is_open boolean"


def stream_incremental_outbox(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    page_items: int | None = PAGE_ITEMS,
) -> DataFrame:
    """Confirm each due item exactly once, even if late or duplicated, and return the items with their message IDs.

    Each batch's new items are grouped by client and product into messages of at most ``page_items`` items, which are
    appended to ``out/incremental_outbox/outbox``.
    """
    out = f"{out or new_scratch_path(spark, 'stream')}/incremental_outbox"
    feed = read_feed(spark, data_dir, run, stream_table)
    templates = read_templates(spark, data_dir)
    confirmed_table = BatchTable(
        spark, f"{out}/confirmed", _CONFIRMED_SCHEMA, number_bucket("ref_no")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            latest_items = get_last_row_per_key(
                batch_df, _CLIENT_ITEM_KEYS, ["received_at", "row_pos"]
            )
            new_items = scratch.keep(
                join_clients(get_latest_contacts(feed.clients), latest_items)
            )
            if batch_id:
                already_confirmed = confirmed_table.lookup(
                    new_items, _CLIENT_ITEM_KEYS, before=batch_id
                )
                new_items = scratch.keep(
                    new_items.join(
                        already_confirmed, list(_CLIENT_ITEM_KEYS), "left_anti"
                    )
                )
            messages = build_batch_outbox(
                new_items, templates, f"batch-{batch_id}", page_items
            )
            messages = BatchTable(spark, f"{out}/outbox", messages.schema).write(
                messages, batch_id
            )
        confirmed_table.write(explode_outbox_items(messages), batch_id)

    stream_df = drop_missing_client_codes(get_all_time_due_rows(feed, run)).select(
        *_CLIENT_ITEM_KEYS, "received_at", "row_pos", *ITEM_FIELDS
    )
    process_available_batches(stream_df, out, process_batch)
    return confirmed_table.read()


def stream_weekly_digests(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Maintain a digest listing the row positions for each investor, calendar week and product.

    Due rows are persisted on arrival. Each batch recomputes only the affected digests, including those of past weeks.
    """
    out = f"{out or new_scratch_path(spark, 'stream')}/weekly_digests"
    feed = read_feed(spark, data_dir, run, stream_table)
    digest_keys = ["week_start", *MESSAGE_KEYS]
    due_rows = drop_missing_client_codes(get_all_time_due_rows(feed, run)).withColumn(
        "week_start", week_start("event_date")
    )
    stream_df = due_rows.select(*_CLIENT_WEEK_KEYS, "row_pos")
    rows_table = BatchTable(spark, f"{out}/rows", stream_df.schema, col("week_start"))
    digests_table = KeyedTable(
        spark, f"{out}/digests", _DIGESTS_SCHEMA, _CLIENT_WEEK_KEYS, col("week_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = rows_table.write(batch_df, batch_id)
        affected_rows = new_rows.unionByName(
            rows_table.lookup(new_rows, _CLIENT_WEEK_KEYS, before=batch_id)
        )
        chunks = collect_items(
            join_mailable_clients(feed.clients, affected_rows),
            digest_keys,
            [],
            count_digest_items(feed.clients, affected_rows, digest_keys),
        )
        row_lists = concat_items(
            chunks,
            digest_keys,
            lambda item, _: item["row_pos"].cast("string"),
            separator=",",
        )
        digests_table.write(
            row_lists.withColumns({"kind": message_kind(), "row_list": col("text")}),
            batch_id,
        )

    process_available_batches(stream_df, out, process_batch)
    return digests_table.read().drop("product")


def stream_overdue_confirmations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Return the unconfirmed due rows whose deadline is at or before ``run.as_of``.

    A confirmation matches a row if it was sent within the lookback period before or after the row arrived. Unconfirmed
    rows are stored as alerts in ``out/overdue/alerts``, and a matching ledger row in any later batch closes them.
    """
    out = f"{out or new_scratch_path(spark, 'stream')}/overdue"
    due_rows = get_all_time_due_rows(read_feed(spark, data_dir, run, stream_table), run)
    pending_rows = due_rows.select(
        *LEDGER_KEYS, "row_pos", (col("received_at") + days(run.days)).alias("deadline")
    )
    sends_table = BatchTable(
        spark, f"{out}/sends", _SENDS_SCHEMA, number_bucket("ref_no")
    )
    alerts_table = KeyedTable(
        spark,
        f"{out}/alerts",
        _UNCONFIRMED_SCHEMA,
        [*LEDGER_KEYS, "row_pos"],
        number_bucket("ref_no"),
    )
    window_days = 2 * run.days

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            batch_df = scratch.keep(batch_df)
            new_sends = sends_table.write(
                _aggregate_sends_by_slot(
                    batch_df.filter(col("sent_at").isNotNull()), window_days
                ),
                batch_id,
            )
            new_rows = batch_df.filter(col("sent_at").isNull()).drop("sent_at")
            all_sends = new_sends.unionByName(
                sends_table.lookup(new_rows, LEDGER_KEYS, before=batch_id)
            )
            new_alerts = _mark_open(new_rows, all_sends, window_days).filter("is_open")
            open_alerts = (
                alerts_table.lookup(new_sends, LEDGER_KEYS, before=batch_id)
                .filter("is_open")
                .drop("is_open")
            )
            closed_alerts = _mark_open(open_alerts, new_sends, window_days).filter(
                ~col("is_open")
            )
            alerts_table.write(new_alerts.unionByName(closed_alerts), batch_id)

    process_available_batches(
        pending_rows.unionByName(
            stream_table(spark, data_dir, "sent_ledger"), allowMissingColumns=True
        ),
        out,
        process_batch,
    )
    return (
        alerts_table.read()
        .filter(col("is_open") & (col("deadline") <= timestamp_ntz_literal(run.as_of)))
        .drop("is_open")
    )


def _aggregate_sends_by_slot(ledger: DataFrame, window_days: int) -> DataFrame:
    """Return each item's first and last send time per time bucket (``slot``) of ``window_days`` days."""
    grouped = ledger.groupBy(
        *LEDGER_KEYS,
        time_bucket("sent_at", window_days * SECONDS_PER_DAY).alias("slot"),
    )
    return grouped.agg(
        F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at")
    )


def _mark_open(df: DataFrame, sends: DataFrame, window_days: int) -> DataFrame:
    """Add ``is_open``, which is true if no confirmation was sent in the ``window_days`` up to the row's deadline.

    The window covers the start of the deadline's bucket and the end of the previous one, so two timestamps suffice.
    Each row therefore joins at most one aggregate row, however often its item was received or sent.
    """
    shifted_sends = sends.select(
        *LEDGER_KEYS, (col("slot") + 1).alias("slot"), "last_at"
    )
    boundary_sends = (
        sends.drop("last_at")
        .unionByName(shifted_sends, allowMissingColumns=True)
        .groupBy(*LEDGER_KEYS, "slot")
        .agg(
            F.min("first_at").alias("first_in_slot"),
            F.max("last_at").alias("last_before_slot"),
        )
    )
    deadline = col("deadline")
    is_confirmed = (col("first_in_slot") <= deadline) | (
        col("last_before_slot") >= deadline - days(window_days)
    )
    bucketed_df = df.withColumn(
        "slot", time_bucket(deadline, window_days * SECONDS_PER_DAY)
    )
    joined_df = skew_join(bucketed_df, boundary_sends, [*LEDGER_KEYS, "slot"], "left")
    return joined_df.select(
        *df.columns, (~coalesce(is_confirmed, lit(False))).alias("is_open")
    )
