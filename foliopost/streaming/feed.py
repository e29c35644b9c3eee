"""Streaming jobs that build contact records, daily data quality metrics and purchase sessions from the feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)

from foliopost.functions.amounts import TOTAL_TYPE, total
from foliopost.functions.dates import time_bucket
from foliopost.functions.text import is_blank, is_filled
from foliopost.operators.joins import CLIENT, drop_missing_client_codes
from foliopost.operators.selection import (
    filter_by_min_amount,
    union_products,
    is_purchase,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.batches import BatchTable, KeyedTable
from foliopost.sinks.scratch import new_scratch_path
from foliopost.sources.feed import read_feed, read_transactions
from foliopost.sources.tables import stream_table
from foliopost.streaming.runner import process_available_batches

LATE_DAYS = 2
SESSION_GAP_SECONDS = 30 * 60

_CONTACT_COLUMNS = ("investor", "email", "mobile")
_FEED_DAY_KEYS = ("account", "product", "received_date")


def stream_client_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert one contact record per client, keeping the latest non-blank value of each field.

    Each value is stored with its row position, so the result is independent of arrival order. Rows with a blank client
    code go to ``out/client_contacts/quarantine``.
    """
    out = f"{out or new_scratch_path(spark, 'stream')}/client_contacts"
    stream_df = stream_table(spark, data_dir, "client_list")
    contacts_table = KeyedTable(
        spark, f"{out}/contacts", _to_contact_records(stream_df).schema, CLIENT
    )
    quarantine_table = BatchTable(spark, f"{out}/quarantine", stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write(batch_df.filter(is_blank("ucc")), batch_id)
        contacts_table.merge(_to_contact_records(batch_df), batch_id, _merge_contacts)

    process_available_batches(stream_df, out, process_batch)
    return contacts_table.read().withColumns(
        {name: col(f"{name}.value") for name in _CONTACT_COLUMNS}
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count total, unparseable, unmatched and late rows per account, product and received date."""
    out = f"{out or new_scratch_path(spark, 'stream')}/feed_health"
    feed = read_feed(spark, data_dir, reader=stream_table)
    stream_df = union_products(
        feed.sips, feed.transactions, keep=["received_at"]
    ).select(
        *CLIENT,
        "product",
        to_date("received_at").alias("received_date"),
        "event_date",
        "amount",
    )
    known_clients = (
        drop_missing_client_codes(feed.clients)
        .select(*CLIENT, lit(True).alias("is_listed"))
        .distinct()
    )
    metrics = ("n_rows", "n_bad_date", "n_bad_amount", "n_no_client", "n_late")
    schema = "account string, product string, received_date date, " + ", ".join(
        f"{name} long" for name in metrics
    )
    health_table = KeyedTable(spark, f"{out}/days", schema, _FEED_DAY_KEYS)

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*_FEED_DAY_KEYS).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        client_counts = batch_df.groupBy(*_FEED_DAY_KEYS, "ucc").agg(
            count("*").alias("n_rows"),
            count_if(col("event_date").isNull()).alias("n_bad_date"),
            count_if(col("amount").isNull()).alias("n_bad_amount"),
            count_if(datediff("received_date", "event_date") >= LATE_DAYS).alias(
                "n_late"
            ),
        )
        unmatched_count = when(col("is_listed").isNull(), col("n_rows")).otherwise(0)
        client_metrics = client_counts.join(
            known_clients, list(CLIENT), "left"
        ).withColumn("n_no_client", unmatched_count)
        health_table.merge(sum_metrics(client_metrics), batch_id, sum_metrics)

    process_available_batches(stream_df, out, process_batch)
    return health_table.read()


def stream_purchase_sessions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Sessionize each client's large purchases, starting a new session after a gap of more than 30 minutes.

    A late-arriving purchase can extend an existing session or merge two sessions.
    """
    out = f"{out or new_scratch_path(spark, 'stream')}/purchase_sessions"
    purchases = drop_missing_client_codes(
        read_transactions(spark, data_dir, run, stream_table)
    ).filter(is_purchase(run))
    initial_sessions = filter_by_min_amount(purchases, run.minimum).select(
        *CLIENT,
        col("received_at").alias("first_at"),
        col("received_at").alias("last_at"),
        lit(1).cast("long").alias("n_items"),
        col("amount").cast(TOTAL_TYPE).alias("total"),
    )
    sessions_table = KeyedTable(
        spark, f"{out}/sessions", initial_sessions.schema, CLIENT
    )
    process_available_batches(
        initial_sessions,
        out,
        lambda batch_df, batch_id: sessions_table.merge(
            batch_df, batch_id, merge_sessions
        ),
    )
    return sessions_table.read()


def merge_sessions(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each client's time intervals that are at most ``gap_seconds`` apart.

    Intervals starting in the same ``gap_seconds`` time bucket always share a session. They are pre-aggregated, so the
    window sees at most one row per client and bucket, regardless of the number of purchases.
    """
    aggregations = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_items").alias("n_items"),
        total("total").alias("total"),
    )
    bucketed_df = spans.groupBy(
        *CLIENT, time_bucket("first_at", gap_seconds).alias("slot")
    ).agg(*aggregations)
    client_window = Window.partitionBy(*CLIENT).orderBy("slot")
    previous_end = F.max("last_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") > previous_end + make_dt_interval(
        secs=lit(gap_seconds)
    )
    sessionized_df = bucketed_df.withColumn("is_break", is_new_session).withColumn(
        "session", count_if("is_break").over(client_window)
    )
    return sessionized_df.groupBy(*CLIENT, "session").agg(*aggregations).drop("session")


def _to_contact_records(df: DataFrame) -> DataFrame:
    fields = (
        when(is_filled(name), struct("client_pos", col(name).alias("value")))
        for name in _CONTACT_COLUMNS
    )
    return drop_missing_client_codes(df).select(
        *CLIENT,
        *(field.alias(name) for name, field in zip(_CONTACT_COLUMNS, fields)),
        col("client_pos").alias("last_pos"),
        lit(1).cast("long").alias("n_rows"),
    )


def _merge_contacts(records: DataFrame) -> DataFrame:
    latest_values = (
        F.max(name).alias(name) for name in (*_CONTACT_COLUMNS, "last_pos")
    )
    return records.groupBy(*CLIENT).agg(*latest_values, F.sum("n_rows").alias("n_rows"))
