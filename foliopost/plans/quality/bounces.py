"""Email deliverability checks based on mail server responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, trim, when

from foliopost.functions.text import is_well_formed_email, mailbox
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import (
    CLIENT,
    INVESTOR_KEYS,
    get_latest_contacts,
    drop_missing_client_codes,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.answers import get_responses_as_of
from foliopost.sinks.scratch import Scratch
from foliopost.sources.feed import read_clients
from foliopost.sources.tables import read_table

REVIEW_RUN = DEFAULT_RUN.shifted(1)

_FAILURE_OUTCOMES = ("refused", "bounced")


def undeliverable_clients(
    spark: SparkSession, data_dir: str, run: Run = REVIEW_RUN
) -> DataFrame:
    """Return clients whose email is refused or bounces as of the run, with the failure start time and other contacts.

    ``other_address`` is the client's last well-formed address that is currently accepted or has no recorded response.
    """
    clients = drop_missing_client_codes(read_clients(spark, data_dir)).withColumns(
        {"box": mailbox("email"), "email": trim("email")}
    )
    failing_mailboxes = Scratch(spark).keep(
        _find_failing_mailboxes(read_table(spark, data_dir, "mail_answers"), run)
    )
    deliverable = skew_join(
        clients.filter(is_well_formed_email("email")),
        failing_mailboxes,
        ["box"],
        "left_anti",
    )
    fallback_addresses = deliverable.groupBy(*CLIENT).agg(
        max_by("email", "client_pos").alias("other_address")
    )
    undeliverable = skew_join(
        get_latest_contacts(clients),
        failing_mailboxes.filter(col("outcome").isin(*_FAILURE_OUTCOMES)),
        ["box"],
    )
    return undeliverable.join(fallback_addresses, list(CLIENT), "left").select(
        *INVESTOR_KEYS,
        col("email").alias("to_address"),
        "mobile",
        "outcome",
        "failing_since",
        "other_address"
    )


def _find_failing_mailboxes(responses: DataFrame, run: Run) -> DataFrame:
    """Return mailboxes whose latest outcome isn't ``accepted``, with the first failure time since last acceptance."""
    responses = get_responses_as_of(responses, run.as_of)
    outcome = col("outcome")
    order = col("order")
    latest_outcomes = responses.groupBy("box").agg(
        max_by(outcome, order).alias("latest"),
        F.max(when(outcome == "accepted", order)).alias("last_accepted"),
    )
    is_unresolved_failure = outcome.isin(*_FAILURE_OUTCOMES) & (
        isnull("last_accepted") | (order > col("last_accepted"))
    )
    return (
        skew_join(responses, latest_outcomes.filter("latest != 'accepted'"), ["box"])
        .groupBy("box", "latest")
        .agg(
            F.min(when(is_unresolved_failure, order.valid_from)).alias("failing_since")
        )
        .withColumnRenamed("latest", "outcome")
    )
