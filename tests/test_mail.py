"""Test email rendering and delivery. Senders, addresses and the password are fake, and no connection is ever opened."""

import email
import smtplib
from contextlib import contextmanager
from datetime import datetime
from email.policy import default
from unittest.mock import patch

import pytest

from foliopost.plans.confirmations.mail import mail_spool_export, outbox_delivery
from foliopost.sinks.batches import KeyedTable
from foliopost.sinks.relay import RECEIPT_SCHEMA, PickupFolder, SmtpRelay, deliver
from tests.awkward import generate_edge_case_tables
from tests.rows import TEMPLATE_ROWS, client, purchase, sip
from tests.support import (
    SimulatedFailure,
    failing_write,
    run_query,
    read_stored_rows,
    collect_tuples,
    write_tables,
)


def make_mail_df(spark, n_messages, n_partitions=3):
    message_exprs = (
        "'desk@example.com' sender",
        "'to@example.com' to_address",
        "'text' mime_text",
    )
    id_exprs = "string(id) message_id", "'007' account", "id + 1 send_no"
    return spark.range(n_messages, numPartitions=n_partitions).selectExpr(
        *id_exprs, *message_exprs
    )


def test_spooled_mail_decodes_to_original_message(spark, tmp_path):
    sender = 'Désk, "Funds"'
    subject = "₹ booked, " + "a long subject " * 9 + "indeed"
    templates = [
        {**row, "sender_name": sender, "subject": subject} for row in TEMPLATE_ROWS
    ]
    data_dir = write_tables(
        tmp_path / "in", message_templates=templates, **generate_edge_case_tables()
    )
    decoded = []
    for *key, to_address, text in collect_tuples(
        mail_spool_export(spark, data_dir, out=str(tmp_path))
    ):
        assert text.isascii() and max(map(len, text.split("\r\n"))) <= 998
        message = email.message_from_string(text, policy=default)
        (part,), (from_address,) = message.iter_parts(), message["From"].addresses
        assert (from_address.display_name, from_address.addr_spec) == (
            sender,
            "desk@example.com",
        )
        assert (message["To"], message["Subject"], message.defects) == (
            to_address,
            subject,
            [],
        )
        assert (part.get_content_type(), part.get_content_charset()) == (
            "text/html",
            "utf-8",
        )
        decoded.append((*key, to_address, part.get_content()))

    is_well_formed = r"regexp_full_match(trim(to_address, ' '), '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')"
    expected_sql = f"SELECT account, ucc, investor, kind, trim(to_address), body_html FROM messages WHERE {is_well_formed}"
    malformed = run_query(
        f"SELECT to_address FROM messages WHERE NOT {is_well_formed}", data_dir
    )
    assert sorted(decoded) == sorted(run_query(expected_sql, data_dir))
    assert malformed and read_stored_rows(
        tmp_path / "undeliverable", "to_address"
    ) == sorted(malformed)


def test_items_missing_from_ledger_are_delivered_exactly_once(spark, tmp_path):
    def run_delivery(**tables):
        result = outbox_delivery(
            spark,
            write_tables(tmp_path / "in", **tables),
            out=str(tmp_path),
            connections=2,
        )
        return sorted(collect_tuples(result, "ucc", "kind", "ref_nos", "status"))

    ledger_row = {
        "account": "007",
        "product": "lumpsum",
        "sent_at": datetime(2024, 1, 22, 9),
    }
    initial_deliveries = [
        ("1", "lumpsum", [1], "accepted"),
        ("1", "sip_single", [1], "accepted"),
    ]
    assert run_delivery(
        client_list=[
            client(1, "1"),
            client(2, "2", email="no address"),
            client(3, "3"),
        ],
        sip_register=[sip(1, "1")],
        fund_transactions=[
            purchase(1, "1"),
            purchase(2, "2"),
            purchase(3, "3"),
            purchase(4, "1"),
        ],
        sent_ledger=[{**ledger_row, "ref_no": 3}, {**ledger_row, "ref_no": 4}],
        message_templates=TEMPLATE_ROWS,
    ) == [*initial_deliveries, ("2", "lumpsum", [2], "bad_address")]
    mtimes = {file: file.stat().st_mtime_ns for file in (tmp_path / "pickup").iterdir()}
    assert [email.message_from_bytes(file.read_bytes())["To"] for file in mtimes] == [
        "1@example.com"
    ] * 2

    late_data = {
        "sip_register": [sip(2, "1")],
        "fund_transactions": [purchase(5, "1"), purchase(6, "1", order_no=1)],
    }
    new_deliveries = [
        (*row, "accepted")
        for row in (
            ("1", "lumpsum", [5]),
            ("1", "sip_single", [2]),
            ("2", "lumpsum", [2]),
        )
    ]
    assert (
        run_delivery(client_list=[client(4, "2")], **late_data)
        == run_delivery()
        == sorted(initial_deliveries + new_deliveries)
    )
    assert len(list((tmp_path / "pickup").iterdir())) == 5
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items())


def test_pickup_folder_is_written_from_all_partitions_in_one_batch(spark, tmp_path):
    mail_df = make_mail_df(spark, 60, n_partitions=12)
    receipts = KeyedTable(
        spark, str(tmp_path / "receipts"), RECEIPT_SCHEMA, ["message_id"]
    )
    for _ in range(2):
        deliver(
            mail_df,
            PickupFolder((tmp_path / "pickup").as_uri()),
            receipts,
            connections=2,
            wave_size=30,
        )
    assert (
        receipts.batches() == [0]
        and len(list((tmp_path / "receipts").rglob("*.parquet"))) == 12
    )
    assert collect_tuples(receipts.read(), "status") == [("accepted",)] * 60
    assert [
        int(file.stem.partition("-")[2]) for file in sorted(tmp_path.glob("pickup/*"))
    ] == list(range(60))


def test_dropped_connection_preserves_earlier_receipts(spark, tmp_path):
    log = tmp_path / "accepted"

    class FlakyRelay:
        """Drops each connection after three messages."""

        @contextmanager
        def connect(self):
            remaining_sends = iter(range(3))

            def send(message_id, send_no, sender, recipient, text):
                if next(remaining_sends, None) is None:
                    raise smtplib.SMTPServerDisconnected("gone")
                with log.open("a") as log_file:
                    log_file.write(message_id + "\n")
                return "accepted", ""

            yield send
            raise ConnectionResetError

    mail_df = make_mail_df(spark, 5)
    receipts = KeyedTable(
        spark, str(tmp_path / "receipts"), RECEIPT_SCHEMA, ["message_id"]
    )
    deliver(mail_df, FlakyRelay(), receipts, connections=1)
    assert (
        sorted(collect_tuples(receipts.read(), "status"))
        == [("accepted",)] * 3 + [("deferred",)] * 2
    )
    deliver(mail_df, FlakyRelay(), receipts, connections=1)
    assert sorted(log.read_text().split()) == list("01234")


def test_delivery_resumes_after_failure_and_retries_deferred_mail(spark, tmp_path):
    log = tmp_path / "attempts"

    class RejectingRelay:
        """Rejects message 0 permanently and defers message 1 on its first attempt."""

        @contextmanager
        def connect(self):
            yield self.send

        def send(self, message_id, send_no, sender, recipient, text):
            with log.open("a") as log_file:
                log_file.write(message_id + "\n")
            is_first_attempt = log.read_text().split().count(message_id) == 1
            return {
                "0": "refused",
                "1": "deferred" if is_first_attempt else "accepted",
            }.get(message_id, "accepted"), ""

    mail_df = make_mail_df(spark, 30)
    receipts = KeyedTable(
        spark, str(tmp_path / "receipts"), RECEIPT_SCHEMA, ["message_id"]
    )
    with failing_write("receipts", when="before", batch=1), pytest.raises(
        SimulatedFailure
    ):
        deliver(mail_df, RejectingRelay(), receipts, connections=2, wave_size=15)
    assert 0 < len(log.read_text().split()) < 30
    for _ in range(2):
        deliver(mail_df, RejectingRelay(), receipts, connections=2)
    assert list(map(int, log.read_text().split())) == [*range(15), 1, *range(15, 30)]
    assert sorted(collect_tuples(receipts.read(), "status")) == [("accepted",)] * 29 + [
        ("refused",)
    ]


def test_smtp_responses_map_to_delivery_statuses(monkeypatch):
    monkeypatch.setenv("SMTP_PASSWORD", "made-up")
    recipient_error = smtplib.SMTPRecipientsRefused(
        {"to@example.com": (550, b"unknown")}
    )
    responses = [{}, recipient_error, smtplib.SMTPDataError(451, b"busy")]
    with patch("smtplib.SMTP") as mock_smtp:
        connection = mock_smtp.return_value.__enter__.return_value
        connection.sendmail.side_effect = responses
        with SmtpRelay("mail.example.com", user="desk").connect() as send:
            results = [
                send("id", 1, "desk@example.com", "to@example.com", "text")
                for _ in responses
            ]
    assert results == [
        ("accepted", ""),
        ("refused", "550 unknown"),
        ("deferred", "451 busy"),
    ]
    assert [name for name, _, _ in connection.method_calls] == [
        "starttls",
        "login",
        *["sendmail"] * 3,
    ]
    connection.login.assert_called_once_with("desk", "made-up")
