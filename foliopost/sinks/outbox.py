"""The outbox: one row per message that is ready to send."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from foliopost.book import ReportTables
from foliopost.operators.messages import (
    MESSAGE_KEYS,
    compose_messages,
    message_id,
    message_keys,
    message_product,
    compose_run_messages,
)
from foliopost.run import Run
from foliopost.templates import Templates

# Default maximum items per message for jobs that, unlike a weekly run, can cover an unbounded time range.
PAGE_ITEMS = 1000

OUTBOX_SCHEMA = (
    "message_id string, account string, ucc string, investor string, kind string, from_address string, "
    "to_address string, subject string, body_html string, n_items long, client_pos long"
)
PAGED_OUTBOX_SCHEMA = f"{OUTBOX_SCHEMA}, part long"
BATCH_OUTBOX_SCHEMA = f"{OUTBOX_SCHEMA}, occasion string, ref_nos array<long>"

_COLUMNS = (
    *("account", "ucc", "investor", "kind"),
    *("from_address", "to_address", "subject", "body_html", "n_items", "client_pos"),
)


def to_outbox_rows(
    messages: DataFrame,
    scope_col: str,
    *extra_cols: str,
    keys: Sequence[str] = MESSAGE_KEYS,
) -> DataFrame:
    """Project messages to the outbox schema. ``scope_col``, a date or batch column, is an input to the message ID.

    Each page of a paginated digest keeps its ``part`` and gets its own ID.
    """
    id_cols = [scope_col, "part"] if "part" in messages.columns else [scope_col]
    return messages.select(
        message_id(*id_cols, keys=keys).alias("message_id"),
        *_COLUMNS,
        *id_cols,
        *extra_cols,
    )


def build_run_outbox(
    reports: ReportTables, templates: Templates, run: Run
) -> DataFrame:
    """Build the outbox rows for a run's date partition, covering all three kinds in one pass over both products."""
    return to_dated_outbox(
        compose_run_messages(reports, run, templates, keys=message_keys(run)), run
    )


def to_dated_outbox(messages: DataFrame, run: Run) -> DataFrame:
    """Convert messages to outbox rows for the run's date partition."""
    dated_messages = messages.withColumn("as_of_date", lit(run.day))
    return to_outbox_rows(dated_messages, "as_of_date", keys=message_keys(run)).drop(
        "as_of_date"
    )


def build_batch_outbox(
    items: DataFrame, templates: Templates, batch_id: str, max_items: int | None
) -> DataFrame:
    """Build outbox rows for items confirmed outside a weekly run, with the ``ref_nos`` that each message lists.

    ``batch_id`` must be unique per batch. A message lists at most ``max_items`` items; None means no limit.
    """
    messages = compose_messages(
        items, templates, max_items=max_items, listed=["ref_no"]
    )
    batch_messages = messages.withColumns(
        {"occasion": lit(batch_id), "ref_nos": col("ref_no")}
    )
    return to_outbox_rows(batch_messages, "occasion", "ref_nos")


def explode_outbox_items(outbox: DataFrame) -> DataFrame:
    """Explode the output of ``build_batch_outbox`` to one row per item, with its ``product`` and ``ref_no``."""
    return outbox.withColumns(
        {"product": message_product(), "ref_no": explode("ref_nos")}
    )
