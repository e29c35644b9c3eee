"""Data quality checks for the client list and the client codes that reference it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    max_by,
    sort_array,
    split,
    substring,
    when,
)

from foliopost.functions.text import (
    is_blank,
    is_filled,
    is_well_formed_email,
    last_non_blank,
    loose_code,
    mailbox,
    normalize_name,
    null_if_blank,
)
from foliopost.operators.digests import last_recipient
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import CLIENT, join_clients, drop_missing_client_codes
from foliopost.operators.messages import MESSAGE_KEYS_BY_NAME, count_messages
from foliopost.operators.selection import union_products, get_due_rows
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.scratch import checkpoint
from foliopost.sources.feed import read_clients, read_feed
from foliopost.sources.tables import read_table


def unmatched_client_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes with no match in the client list, suggesting a code when exactly one matches loosely."""
    feed = read_feed(spark, data_dir)
    is_sip = col("product") == "sip"
    referenced_codes = (
        drop_missing_client_codes(union_products(feed.sips, feed.transactions))
        .groupBy(*CLIENT)
        .agg(
            count_if(is_sip).alias("n_sips"), count_if(~is_sip).alias("n_transactions")
        )
    )
    listed_codes = drop_missing_client_codes(feed.clients).select(*CLIENT).distinct()
    candidates = listed_codes.groupBy("account", loose_code("ucc").alias("loose")).agg(
        count("*").alias("n_candidates"),
        when(count("*") == 1, F.min("ucc")).alias("suggested_ucc"),
    )
    return (
        referenced_codes.join(listed_codes, list(CLIENT), "left_anti")
        .withColumn("loose", loose_code("ucc"))
        .join(candidates, ["account", "loose"], "left")
        .fillna({"n_candidates": 0})
        .drop("loose")
    )


def duplicate_client_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return duplicate client keys, with the number of extra rows their join fan-out adds to the week's run."""
    feed = read_feed(spark, data_dir, run)
    duplicates = (
        drop_missing_client_codes(feed.clients)
        .groupBy(*CLIENT)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(null_if_blank("investor")).alias("n_names"),
            count_distinct(null_if_blank("email")).alias("n_emails"),
            last_recipient().alias("last_email"),
        )
        .filter(col("n_rows") > 1)
    )
    due_counts = get_due_rows(feed, run).groupBy(*CLIENT).agg(count("*").alias("n_due"))
    joined = duplicates.join(due_counts, list(CLIENT), "left").fillna({"n_due": 0})
    return joined.withColumn("n_surplus", col("n_due") * (col("n_rows") - 1))


def namesake_exposure(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Whose investments would be mailed to another client if confirmations were grouped by name alone."""
    feed = read_feed(spark, data_dir, run)
    client_messages = checkpoint(count_messages(feed.clients, get_due_rows(feed, run)))
    recipients = client_messages.groupBy(*MESSAGE_KEYS_BY_NAME).agg(
        max_by("ucc", "last_pos").alias("recipient_ucc"),
        max_by("to_address", "last_pos").alias("recipient_email"),
        count("*").alias("n_codes"),
    )
    name_collisions = skew_join(
        client_messages, recipients.filter(col("n_codes") > 1), MESSAGE_KEYS_BY_NAME
    )
    return name_collisions.filter(col("ucc") != col("recipient_ucc")).select(
        *MESSAGE_KEYS_BY_NAME,
        "ucc",
        "recipient_ucc",
        "recipient_email",
        col("to_address").alias("own_email"),
        "n_items",
        (mailbox("to_address") == mailbox("recipient_email")).alias("same_mailbox"),
    )


def holder_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose holder name differs from the client list, which may indicate a wrong client code."""
    client_names = (
        read_clients(spark, data_dir)
        .groupBy(*CLIENT)
        .agg(last_non_blank("investor", "client_pos").alias("listed_name"))
        .withColumn("ours", normalize_name("listed_name"))
    )
    transactions = read_table(spark, data_dir, "fund_transactions").filter(
        is_filled("investor")
    )
    transactions = transactions.withColumns(
        {"txn_name": col("investor"), "theirs": normalize_name("investor")}
    )
    token_cols = {name: split(name, " ") for name in ("theirs", "ours")}
    txn_name = col("theirs")
    listed_name = col("ours")
    mismatches = (
        join_clients(client_names, transactions)
        .filter(txn_name != listed_name)
        .withColumns(token_cols)
    )
    same_initial = substring(txn_name[0], 1, 1) == substring(listed_name[0], 1, 1)
    mismatch_type = (
        when(sort_array(txn_name) == sort_array(listed_name), "reordered")
        .when(
            (element_at(txn_name, -1) == element_at(listed_name, -1)) & same_initial,
            "abbreviated",
        )
        .otherwise("different")
    )
    return mismatches.select(
        "row_pos", *CLIENT, "txn_name", "listed_name", mismatch_type.alias("mismatch")
    )


def client_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email contact quality metrics for each account's client list."""
    well_formed = is_well_formed_email("email")
    code = null_if_blank("ucc")
    is_shared = is_filled("mailbox") & (F.min(code) != F.max(code))
    metrics = {
        "n_rows": count("*"),
        "n_blank_code": count_if(is_blank("ucc")),
        "n_blank_name": count_if(is_blank("investor")),
        "n_blank_email": count_if(is_blank("email")),
        "n_malformed": count_if(is_filled("email") & ~well_formed),
        "n_shared": when(is_shared, count(code)).otherwise(0),
        "n_reachable": count_if(is_filled("ucc") & is_filled("investor") & well_formed),
    }
    return (
        read_clients(spark, data_dir)
        .withColumn("mailbox", mailbox("email"))
        .groupBy("account", "mailbox")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("account")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
