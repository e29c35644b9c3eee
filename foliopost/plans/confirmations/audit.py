"""Audit reports on the week's recipients and items, computed without rendering messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from foliopost.functions.amounts import total
from foliopost.operators import digests, messages
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import (
    CLIENT,
    INVESTOR_KEYS,
    filter_by_cohort,
    merged_sips,
    drop_missing_client_codes,
)
from foliopost.operators.selection import (
    filter_by_min_amount,
    get_due_rows,
    fill_nulls,
    purchase_extract,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.scratch import checkpoint
from foliopost.sources.feed import read_clients, read_feed, read_transactions
from foliopost.sources.tables import read_table
from foliopost.templates import KINDS


def number_items(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Map each due report row to its confirmation and item number."""
    items = messages.get_run_items(read_feed(spark, data_dir, run), run)
    numbered_items = digests.number_items(
        items, messages.MESSAGE_KEYS, ["scheme", "amount_text"]
    )
    kind = messages.message_kind().alias("kind")
    return numbered_items.select(
        *INVESTOR_KEYS,
        kind,
        "item_no",
        "client_pos",
        "row_pos",
        "scheme",
        "amount_text",
    )


def dispatch_order(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the send order of each account's messages: single SIPs, then SIP digests, then lump sums."""
    tables = read_feed(spark, data_dir, run)
    ordered = messages.add_send_order(
        messages.count_messages(tables.clients, get_due_rows(tables, run))
    )
    return ordered.select(
        "account", "send_no", "ucc", "investor", "kind", "n_items", "client_pos"
    )


def sip_cohort_rows(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the week's merged SIP rows, labelled by whether the investor has one row or several."""
    merged = merged_sips(read_feed(spark, data_dir, run), run)
    sip_rows = checkpoint(
        merged.select(*INVESTOR_KEYS, "client_pos", "row_pos", "scheme")
    )
    return skew_join(
        sip_rows,
        digests.assign_investor_cohorts(digests.count_items_per_investor(sip_rows)),
        INVESTOR_KEYS,
    )


def distinct_investors(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return every investor with a large purchase this week, including those who can't be emailed."""
    purchases = filter_by_min_amount(
        purchase_extract(read_transactions(spark, data_dir, run), run), run.minimum
    )
    return digests.distinct_investors(
        filter_by_cohort(
            drop_missing_client_codes(read_clients(spark, data_dir)), purchases, CLIENT
        )
    )


def account_run_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the week's metrics for every configured account, including those with no messages."""
    tables = read_feed(spark, data_dir, run)
    count_cols = [f"n_{kind}" for kind in KINDS]
    per_investor = (
        messages.count_messages(tables.clients, get_due_rows(tables, run))
        .groupBy(*INVESTOR_KEYS)
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in zip(KINDS, count_cols)
            ),
            (count("*") > 1).alias("has_both"),
            total(when(col("product") == "lumpsum", col("total"))).alias("total"),
        )
    )
    per_account = per_investor.groupBy("account").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count_if("has_both").alias("n_both"),
        total("total").alias("lumpsum_total"),
    )
    client_counts = (
        drop_missing_client_codes(tables.clients)
        .groupBy("account")
        .agg(count_distinct("ucc").alias("n_clients"))
    )
    accounts = read_table(spark, data_dir, "distributor_accounts")
    summary = accounts.join(client_counts, "account", "left").join(
        per_account, "account", "left"
    )
    return fill_nulls(
        summary, dict.fromkeys(["n_clients", *count_cols, "n_both", "lumpsum_total"], 0)
    )
