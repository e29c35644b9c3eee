"""Mail spool: complete MIME messages, partitioned by date and account, for a relay to deliver."""

from collections.abc import Mapping
from datetime import date, datetime
from email.headerregistry import Address
from email.utils import format_datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, lit, substring_index, trim

from foliopost.functions.mime import CRLF, encode_header, build_html_message
from foliopost.functions.text import is_well_formed_email
from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.operators.messages import add_send_order
from foliopost.sinks.outbox import OUTBOX_SCHEMA
from foliopost.sinks.partitioned import (
    date_partition_path,
    read_date_partitions,
    read_committed_table,
    write_dated_tables,
)
from foliopost.sinks.scratch import Scratch
from foliopost.templates import Template, template_text_by_kind

_SPOOL_SCHEMA = (
    "message_id string, account string, ucc string, investor string, kind string, send_no long, sender string, "
    "to_address string, n_items long, mime_text string"
)


class MailHeaders(NamedTuple):
    """Template fields used in email headers."""

    sender_name: str
    sender_address: str
    subject: str


def write_spool(outbox: DataFrame, out: str, as_of: datetime) -> DataFrame:
    """Overwrite a date partition of ``out/spool`` with the messages from a run's stored outbox, and read it back.

    Each message is assigned a ``send_no`` within its account. Messages with a malformed address keep their ``send_no``
    and are written to ``out/undeliverable``. The outbox is the only input.
    """
    headers_by_kind = {}
    is_deliverable = is_well_formed_email("to_address")
    with Scratch(outbox.sparkSession) as scratch:
        # Materialize first: add_send_order scans its input twice, and a stored outbox has one file per account.
        outbox = scratch.keep(add_send_order(scratch.keep(outbox)))
        for kind, sender, subject in (
            outbox.groupBy("kind")
            .agg(F.max("from_address"), F.max("subject"))
            .collect()
        ):
            name, _, address = sender.removesuffix(">").rpartition(" <")
            headers_by_kind[kind] = MailHeaders(name, address, subject)
        spool = to_mime_messages(outbox.filter(is_deliverable), headers_by_kind, as_of)
        write_dated_tables(
            {"spool": spool, "undeliverable": outbox.filter(~is_deliverable)},
            out,
            as_of.date(),
        )
    return read_date_partitions(
        outbox.sparkSession, f"{out}/spool", spool.schema, as_of.date()
    )


def read_spool(
    spark: SparkSession, out: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Read the spooled and undeliverable messages that ``write_spool`` wrote for a date."""
    spool = read_committed_table(
        spark, date_partition_path(f"{out}/spool", run_date), _SPOOL_SCHEMA
    )
    return spool, read_committed_table(
        spark,
        date_partition_path(f"{out}/undeliverable", run_date),
        f"{OUTBOX_SCHEMA}, send_no long",
    )


def to_mime_messages(
    outbox: DataFrame,
    headers_by_kind: Mapping[str, MailHeaders | Template],
    as_of: datetime,
) -> DataFrame:
    """Build ``mime_text``, ``sender`` and ``to_address`` for each outbox row.

    Rows must already have a ``send_no`` and a well-formed address.
    """

    def encode_static_headers(headers: MailHeaders) -> str:
        sender = Address(headers.sender_name, addr_spec=headers.sender_address)
        header_values = {
            "From": sender,
            "Subject": headers.subject,
            "Date": format_datetime(as_of),
        }
        return "".join(
            encode_header(name, value) for name, value in header_values.items()
        )

    sender = template_text_by_kind(
        headers_by_kind, lambda headers: headers.sender_address
    )
    recipient = trim("to_address")
    message_id_header = format_string(
        "Message-ID: <%s@%s>", "message_id", substring_index(sender, "@", -1)
    )
    per_message_headers = concat(
        lit("To: "), recipient, lit(CRLF), message_id_header, lit(CRLF)
    )
    mime_text = build_html_message(
        concat(
            template_text_by_kind(headers_by_kind, encode_static_headers),
            per_message_headers,
        ),
        "body_html",
    )
    envelope = (sender.alias("sender"), recipient.alias("to_address"))
    return outbox.select(
        "message_id",
        *INVESTOR_KEYS,
        "kind",
        "send_no",
        *envelope,
        "n_items",
        mime_text.alias("mime_text"),
    )
