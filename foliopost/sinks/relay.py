"""Handing finished mail to a mail server."""

import os
import smtplib
import ssl
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from foliopost.folders import open_file_system
from foliopost.sinks.answers import ReplayServer
from foliopost.sinks.batches import BatchTable
from foliopost.sinks.scratch import Scratch

RECEIPT_SCHEMA = (
    "message_id string, to_address string, text_hash long, status string, reply string"
)
CONNECTIONS = 8

_ENVELOPE_COLUMNS = ("message_id", "send_no", "sender", "to_address", "mime_text")

# Takes the values of an envelope; gives "accepted", "refused" or "deferred" and the server's words.
Send = Callable[[str, int, str, str, str], tuple[str, str]]


class Relay(Protocol):
    """A way to reach a mail server from inside a task."""

    def connect(self) -> AbstractContextManager[Send]:
        """Open one connection for many messages."""


@dataclass(frozen=True)
class SmtpRelay:
    """A mail server that speaks SMTP with STARTTLS.

    ``password_variable`` names an environment variable on the executors, so the password never travels with the job.
    """

    host: str
    port: int = 587
    user: str | None = None
    password_variable: str = "SMTP_PASSWORD"

    @contextmanager
    def connect(self) -> Iterator[Send]:
        with smtplib.SMTP(self.host, self.port, timeout=60) as connection:
            connection.starttls(context=ssl.create_default_context())
            if self.user:
                connection.login(self.user, os.environ[self.password_variable])

            def send(
                message_id: str, send_no: int, sender: str, recipient: str, text: str
            ) -> tuple[str, str]:
                try:
                    connection.sendmail(sender, [recipient], text)
                except smtplib.SMTPRecipientsRefused as refusal:
                    return _classify_smtp_error(*refusal.recipients[recipient])
                except (smtplib.SMTPSenderRefused, smtplib.SMTPDataError) as refusal:
                    return _classify_smtp_error(refusal.smtp_code, refusal.smtp_error)
                return "accepted", ""

            yield send


@dataclass(frozen=True)
class PickupFolder:
    """A folder from which a mail server collects ``.eml`` files by name. Every executor must reach ``uri``."""

    uri: str

    @contextmanager
    def connect(self) -> Iterator[Send]:
        file_system, folder = open_file_system(self.uri)
        file_system.create_dir(folder)

        def send(
            message_id: str, send_no: int, sender: str, recipient: str, text: str
        ) -> tuple[str, str]:
            # Written under another name first, so the server never collects half a message.
            with file_system.open_output_stream(f"{folder}/{message_id}.part") as file:
                file.write(text.encode("ascii"))
            file_system.move(
                f"{folder}/{message_id}.part",
                f"{folder}/{send_no:012}-{message_id}.eml",
            )
            return "accepted", ""

        yield send


def text_hash() -> Column:
    """Tells whether a message is still the one that a receipt is for."""
    return xxhash64("mime_text")


def deliver(
    mail: DataFrame,
    relay: Relay | ReplayServer,
    receipts: BatchTable,
    connections: int = CONNECTIONS,
    wave_size: int = 100_000,
) -> None:
    """Hand over the mail that was neither accepted before nor refused at its address, and store a receipt for each.

    A server gets each account's messages over one connection, by ``send_no``. Receipts are stored after each wave of
    about ``wave_size`` messages, so a restart repeats at most one wave. Mail can't be taken back: a message whose
    receipt was lost with its task goes out again, under the same Message-ID.

    A pickup folder and a recorded server keep the order in their files' names. They are filled from all partitions in
    one job, which a restart repeats as a whole.
    """
    earlier, status = receipts.read(), col("status")
    unaccepted = mail.join(
        earlier.filter(status == "accepted"), "message_id", "left_anti"
    )
    pending = unaccepted.join(
        earlier.filter(status == "refused"), ["message_id", "to_address"], "left_anti"
    )
    pending = pending.select(
        "account", *_ENVELOPE_COLUMNS, text_hash().alias("text_hash")
    )
    hand_over = partial(_send_partition, relay)
    n_waves = -(-pending.count() // wave_size)
    if not n_waves:
        return
    with Scratch(mail.sparkSession) as scratch:
        if isinstance(relay, ReplayServer):
            attempts = [relay.take(pending, receipts.next_batch())]
        elif isinstance(relay, PickupFolder):
            attempts = [pending.mapInArrow(hand_over, RECEIPT_SCHEMA)]
        else:
            shares = (
                wave.repartition(connections, "account")
                for wave in _split_into_waves(pending, n_waves, wave_size, scratch)
            )
            attempts = (
                share.sortWithinPartitions("send_no").mapInArrow(
                    hand_over, RECEIPT_SCHEMA
                )
                for share in shares
            )
        for attempt in attempts:
            receipts.write(attempt, receipts.next_batch())


def _split_into_waves(
    mail: DataFrame, n_groups: int, size: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """The mail by groups of accounts. An account with more than ``size`` messages goes on in later waves."""
    wave = floor((col("send_no") - 1) / size) * n_groups + pmod(
        xxhash64("account"), lit(n_groups)
    )
    stored = scratch.keep(mail.withColumn("wave", wave), "wave")
    return (
        stored.filter(col("wave") == wave)
        for (wave,) in sorted(stored.select("wave").distinct().collect())
    )


def _send_partition(
    relay: Relay, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Receipts for a task's mail. If the connection fails the rest is deferred, as a retry would send all again."""
    connection, send, failure = ExitStack(), None, None

    def attempt(*message: str | int) -> tuple[str, str]:
        nonlocal send, failure
        if not failure:
            try:
                send = send or connection.enter_context(relay.connect())
                return send(*message)
            except OSError as error:
                failure = repr(error)
        return "deferred", failure

    try:
        for batch in batches:
            statuses, replies = zip(
                *map(
                    attempt,
                    *(batch[column].to_pylist() for column in _ENVELOPE_COLUMNS),
                )
            )
            receipts = batch.select(["message_id", "to_address", "text_hash"])
            yield receipts.append_column("status", pa.array(statuses)).append_column(
                "reply", pa.array(replies)
            )
    finally:
        with suppress(OSError):
            connection.close()


def _classify_smtp_error(code: int, words: bytes) -> tuple[str, str]:
    return (
        "refused" if code >= 500 else "deferred"
    ), f"{code} {words.decode(errors='replace')}"
