"""Resolve client records into households and individuals, and fuzzy-match client names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    length,
    lit,
    trim,
    when,
)

from foliopost.functions.text import (
    is_filled,
    last_non_blank,
    mailbox,
    normalize_name,
    null_if_blank,
)
from foliopost.operators.components import assign_components
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.similarity import find_similar_pairs
from foliopost.sources.feed import read_clients

PLACEHOLDER_DOMAIN = ".invalid"


def investor_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client row to a household, linking rows across accounts by shared email, mobile or client key."""
    clients = assign_components(
        read_clients(spark, data_dir), "client_pos", [_client_key(), *_contact_keys()]
    )
    households = clients.groupBy("component").agg(
        F.min("client_pos").alias("household_id"),
        count("*").alias("n_rows"),
        count_distinct("account").alias("n_accounts"),
    )
    return skew_join(clients, households, ["component"]).select(
        "client_pos", "household_id", "n_rows", "n_accounts"
    )


def investor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person. Two client codes match only if they share both a name and an email or mobile."""
    name = null_if_blank(normalize_name("investor"))
    match_keys = [
        _client_key(),
        *(_composite_key(name, contact) for contact in _contact_keys()),
    ]
    identities = (
        assign_components(read_clients(spark, data_dir), "client_pos", match_keys)
        .groupBy("component")
        .agg(
            F.min("client_pos").alias("identity_id"),
            count("*").alias("n_rows"),
            count_distinct(_client_key()).alias("n_clients"),
            last_non_blank("investor", "client_pos").alias("investor"),
            last_non_blank("email", "client_pos").alias("email"),
        )
    )
    return identities.drop("component")


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate registrations: all name pairs within an account with an edit distance of 1 or 2."""
    names = (
        read_clients(spark, data_dir)
        .filter(is_filled("investor"))
        .withColumn("name", normalize_name("investor"))
    )
    return find_similar_pairs(names, "account", "name").withColumnsRenamed(
        {"text_a": "name_a", "text_b": "name_b"}
    )


def _client_key() -> Column:
    return _composite_key(col("account"), null_if_blank("ucc"))


def _contact_keys() -> tuple[Column, Column]:
    address = mailbox("email")
    return null_if_blank(trim("mobile")), when(
        is_filled("email") & ~address.endswith(PLACEHOLDER_DOMAIN), address
    )


def _composite_key(first: Column, second: Column) -> Column:
    """Concatenate two strings, or null if either is. The length prefix stops ``(ab, c)`` colliding with ``(a, bc)``."""
    return concat(length(first).cast("string"), lit(":"), first, second)
