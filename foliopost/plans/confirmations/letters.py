"""Render the week's confirmations without writing them to storage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, size

from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.operators.messages import (
    MESSAGE_KEYS_BY_NAME,
    compose_single_messages,
    get_run_items,
    compose_run_messages,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sources.feed import read_feed
from foliopost.sources.tables import read_templates

ITEMS_PER_PAGE = 10


def lumpsum_confirmations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Render one itemized confirmation per investor with a purchase of at least the minimum amount this week."""
    return _build_confirmations(spark, data_dir, run, product="lumpsum", kind="lumpsum")


def sip_single_confirmations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Render one confirmation per investor with exactly one SIP registered this week."""
    items = get_run_items(read_feed(spark, data_dir, run), run).filter(
        col("product") == "sip"
    )
    messages = compose_single_messages(
        items, {"sip_single": read_templates(spark, data_dir)["sip_single"]}
    )
    return messages.drop("product", "kind", "from_address")


def sip_digest_confirmations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Render one itemized digest per investor with two or more SIPs registered this week."""
    return _build_confirmations(spark, data_dir, run, product="sip", kind="sip_digest")


def confirmations_by_name(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """All confirmations grouped by name alone, so that one person's several codes share a message.

    Mere namesakes then share one too; ``namesake_exposure`` shows who would be affected.
    """
    tables = read_feed(spark, data_dir, run)
    templates = read_templates(spark, data_dir)
    messages = compose_run_messages(
        tables,
        replace(run, max_items=None),
        templates,
        keys=MESSAGE_KEYS_BY_NAME,
        listed=["code"],
    )
    n_codes = size(array_distinct("code")).cast("long").alias("n_codes")
    return messages.select(
        "account",
        "investor",
        "kind",
        "ucc",
        "to_address",
        "body_html",
        "n_items",
        n_codes,
    )


def paged_confirmations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Render all confirmations, paginating long digests to stay within mailbox size limits."""
    tables = read_feed(spark, data_dir, run)
    templates = read_templates(spark, data_dir)
    messages = compose_run_messages(
        tables, replace(run, max_items=run.max_items or ITEMS_PER_PAGE), templates
    )
    return messages.select(
        *INVESTOR_KEYS, "kind", "part", "to_address", "body_html", "n_items"
    )


def _build_confirmations(
    spark: SparkSession, data_dir: str, run: Run, product: str, kind: str
) -> DataFrame:
    tables = read_feed(spark, data_dir, run)
    templates = {kind: read_templates(spark, data_dir)[kind]}
    messages = compose_run_messages(tables, run, templates, product)
    return messages.filter(col("kind") == kind).drop("product", "kind", "from_address")
