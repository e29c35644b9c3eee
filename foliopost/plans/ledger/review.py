"""Reconcile the sent ledger with the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from foliopost.functions.dates import SECONDS_PER_WEEK, seconds_between
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.percentiles import compute_cumulative_counts, percentile
from foliopost.operators.selection import LEDGER_KEYS, union_products, is_purchase
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sources.feed import read_feed
from foliopost.sources.tables import read_table


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the items confirmed once, repeatedly, never, or despite being ineligible or absent from the feed."""
    book = read_feed(spark, data_dir, run)
    is_qualifying_purchase = (
        is_purchase(run) & (col("amount") >= run.minimum) & col("txn_date").isNotNull()
    )
    deliveries = union_products(
        book.sips.withColumn("is_due", col("submitted_at").isNotNull()),
        book.transactions.withColumn(
            "is_due", coalesce(is_qualifying_purchase, lit(False))
        ),
        keep=["is_due"],
    )
    # Union instead of joining, so the feed and ledger are aggregated per item in a single shuffle.
    items = (
        deliveries.unionByName(
            read_table(spark, data_dir, "sent_ledger"), allowMissingColumns=True
        )
        .groupBy(*LEDGER_KEYS)
        .agg(bool_or("is_due").alias("is_due"), count("sent_at").alias("n_sends"))
    )
    is_due = col("is_due")
    n_sends = col("n_sends")
    state = (
        when(is_due.isNull(), "unknown")
        .when(~is_due, "not_due")
        .when(n_sends == 0, "unsent")
        .when(n_sends == 1, "once")
        .otherwise("repeated")
    )
    return (
        items.filter(is_due | (n_sends > 0))
        .groupBy("account", "product", state.alias("state"))
        .agg(count("*").alias("n_items"), F.sum(n_sends).alias("n_sends"))
    )


def confirmation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency from an item's first arrival to its first confirmation, with exact percentiles."""
    book = read_feed(spark, data_dir)
    delays = (
        union_products(book.sips, book.transactions, keep=["received_at"])
        .unionByName(
            read_table(spark, data_dir, "sent_ledger"), allowMissingColumns=True
        )
        .groupBy(*LEDGER_KEYS)
        .agg(seconds_between(F.min("received_at"), F.min("sent_at")).alias("delay"))
        .filter(col("delay").isNotNull())
    )
    n_over_week = when(col("value") > SECONDS_PER_WEEK, col("n_rows")).otherwise(0)
    return (
        compute_cumulative_counts(delays, ["account", "product"], col("delay"))
        .groupBy("account", "product")
        .agg(
            F.sum("n_rows").alias("n_items"),
            percentile(50).alias("p50_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max("value").alias("max_seconds"),
            F.sum(n_over_week).alias("n_over_week"),
        )
    )


def confirmation_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that need a correction because their amount or status changed after their last confirmation.

    ``told_*`` holds the latest delivery as of the confirmation's send time, ``current_*`` the latest delivery overall.
    """
    book = read_feed(spark, data_dir)
    deliveries = union_products(book.sips, book.transactions, keep=["received_at"])
    latest_sends = (
        read_table(spark, data_dir, "sent_ledger")
        .groupBy(*LEDGER_KEYS)
        .agg(F.max("sent_at").alias("sent_at"))
    )
    delivery = struct(
        "received_at", "row_pos", "ucc", struct("amount", "status").alias("terms")
    )
    items = (
        skew_join(deliveries, latest_sends, LEDGER_KEYS)
        .groupBy(*LEDGER_KEYS, "sent_at")
        .agg(
            F.max(when(col("received_at") <= col("sent_at"), delivery)).alias("told"),
            F.max(delivery).alias("current"),
        )
    )
    return items.filter(col("told.terms") != col("current.terms")).select(
        *LEDGER_KEYS,
        "told.ucc",
        "sent_at",
        col("current.received_at").alias("changed_at"),
        col("told.terms.amount").alias("told_amount"),
        col("current.terms.amount").alias("current_amount"),
        col("told.terms.status").alias("told_status"),
        col("current.terms.status").alias("current_status"),
    )
