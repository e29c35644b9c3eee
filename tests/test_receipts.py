"""End-to-end tests from downloads to receipts. All data is synthetic and no connection is opened."""

import email
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foliopost import cli
from foliopost.layouts import CLIENTS, SIPS, TRANSACTIONS
from foliopost.plans.downloads.files import stored_workbook_rows
from foliopost.plans.weekly import receipts
from foliopost.plans.weekly.outputs import reports_to_spool
from foliopost.plans.weekly.receipts import (
    END_TO_END_RUN,
    deliver_spool,
    reports_to_receipts,
)
from foliopost.run import DEFAULT_RUN
from foliopost.specs import with_common_tables
from tests.awkward import generate_edge_case_tables
from tests.rows import TEMPLATE_ROWS, make_sheet, make_workbook_tables
from tests.support import (
    assert_same_rows,
    copy_tables,
    read_tables,
    run_sql,
    read_stored_rows,
    collect_tuples,
    write_tables,
)
from tests.workbooks import text_workbook

EARLY, TODAY, LATER = (datetime(2024, 1, 22, 8, minute) for minute in (0, 1, 2))
CLIENT_ROWS = [
    ("1", "Ann", "old@example.com"),
    ("skipped", "", ""),
    ("2", "Bo", " Bo@Example.com "),
    ("3", "Cy", "nowhere"),
    ("4", "Ann", "ann@example.com"),
    ("5", "Di", "di@example.com"),
]
SIP_REPORT = make_sheet(
    SIPS, [(code, "Fund", "500", "18-01-2024", "") for code in "54321"]
)
ORDER_ROWS = [(code, "", "Fund", "20000", "18-01-2024") for code in "1555"]


def make_binary_file_row(account, name, mtime, content):
    return {
        "path": f"account={account}/{name}.xls",
        "account": account,
        "mtime": mtime,
        "content": content,
    }


def make_answer_row(answer_id, address, reply, valid_from=EARLY, **overrides):
    return {
        "answer_id": answer_id,
        "address": address,
        "reply": reply,
        "valid_from": valid_from,
        **overrides,
    }


def make_report_files(account):
    sheets = {
        "ActiveTrading": make_sheet(CLIENTS, CLIENT_ROWS),
        "Lumpsum_Report": make_sheet(TRANSACTIONS, ORDER_ROWS),
    }
    return [
        (account, name, EARLY, rows)
        for name, rows in (sheets | {"status": SIP_REPORT}).items()
    ]


def handed_over(out):
    """Return the (account, send_no) pairs submitted to the stub server per batch, in file and row order."""
    batch_dirs = sorted(out.glob("handed_over/*/batch=*"))
    files_by_batch = (sorted(batch_dir.glob("*.parquet")) for batch_dir in batch_dirs)
    return [
        [
            row
            for file in files
            for row in collect_tuples(pq.read_table(file), "account", "send_no")
        ]
        for files in files_by_batch
    ]


def test_reports_to_receipts_matches_sql_spec_on_parsed_workbooks(
    many_tasks, samples, tmp_path
):
    copy_tables(samples / "sf0.001", tmp_path / "in")
    data_dir = write_tables(tmp_path / "in", **generate_edge_case_tables())
    result = reports_to_receipts(many_tasks, data_dir, out=str(tmp_path)).toArrow()
    files = [
        file | {"content": None}
        for file in read_tables(tmp_path / "in")["workbook_files"]
    ]
    rows = (
        stored_workbook_rows(many_tasks, data_dir)
        .filter("error IS NULL")
        .toArrow()
        .to_pylist()
    )
    write_tables(tmp_path / "in", report_files=files, report_rows=rows)
    statement = with_common_tables(
        Path(receipts.__file__).with_name("receipts_by_name.sql").read_text()
    )
    assert_same_rows(result, run_sql(statement, data_dir))
    assert {file["account"] for file in files} & set(result["account"].to_pylist())
    valid_address_keys = [
        row[:2]
        for row in collect_tuples(result, "account", "send_no", "status")
        if row[2] != "bad_address"
    ]
    assert handed_over(tmp_path) == [sorted(valid_address_keys)]


def test_every_message_gets_a_receipt_and_rerun_skips_accepted_messages(
    spark, tmp_path
):
    binary_files = [
        make_binary_file_row(*metadata, text_workbook(rows))
        for *metadata, rows in make_report_files("007") + make_report_files("torn")
    ]
    # Deliberately truncate one account's latest SIP report.
    binary_files.append(
        make_binary_file_row("torn", "status2", TODAY, binary_files[0]["content"][:900])
    )
    answers = [
        make_answer_row(2, "bo@example.com", "451 busy"),
        make_answer_row(1, "bo@example.com", "250 ok"),
    ]
    answers += [
        make_answer_row(3, " DI@example.com", "550 unknown"),
        make_answer_row(4, "ann@example.com", "250 ok", bounce="full"),
    ]
    answers += [
        make_answer_row(
            5, "old@example.com", "550 gone", datetime(2024, 1, 22, 9, 0, 1)
        )
    ]
    tables = {
        "workbook_files": binary_files,
        "mail_answers": answers,
        "message_templates": TEMPLATE_ROWS,
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    out = tmp_path / "out"
    assert collect_tuples(
        reports_to_receipts(spark, data_dir, out=str(out)).orderBy("send_no")
    ) == [
        ("007", "Bo", "sip_single", 1, "Bo@Example.com", 1, "deferred"),
        ("007", "Cy", "sip_single", 2, "nowhere", 1, "bad_address"),
        ("007", "Di", "sip_single", 3, "di@example.com", 1, "refused"),
        ("007", "Ann", "sip_digest", 4, "ann@example.com", 2, "accepted"),
        ("007", "Di", "lumpsum", 5, "di@example.com", 3, "refused"),
        ("007", "Ann", "lumpsum", 6, "old@example.com", 1, "accepted"),
    ]
    assert read_stored_rows(
        out / "skipped_accounts", "account", "report", "problem"
    ) == [("torn", "sips", "damaged")]
    assert read_stored_rows(out / "spool", "send_no") == [(1,), (3,), (4,), (5,), (6,)]

    # Newer exports correct Di's address and add a purchase under Ann's other code. Bo's mailbox accepts mail again.
    clients = make_sheet(CLIENTS, [*CLIENT_ROWS[:-1], ("5", "Di", "new@example.com")])
    orders = make_sheet(TRANSACTIONS, [*ORDER_ROWS, ("4", *ORDER_ROWS[0][1:])])
    new_exports = make_workbook_tables(
        ("007", "ActiveTrading2", LATER, clients),
        ("007", "Lumpsum_Report2", LATER, orders),
    )
    write_tables(
        tmp_path / "in",
        mail_answers=[make_answer_row(6, "bo@example.com", "250 ok")],
        **new_exports,
    )
    cli.main(
        [
            "reports_to_receipts",
            "--input",
            data_dir,
            "--output",
            str(out),
            "--as-of",
            "2024-01-22T09:00",
        ]
    )
    assert handed_over(out) == [
        [("007", send_no) for send_no in batch]
        for batch in ([1, 3, 4, 5, 6], [1, 3, 5])
    ]
    assert read_stored_rows(
        out / "receipts/as_of_date=2024-01-22/account=007",
        "send_no",
        "status",
        "is_outdated",
    ) == [
        (send_no, "bad_address" if send_no == 2 else "accepted", send_no == 6)
        for send_no in range(1, 7)
    ]
    with pytest.raises(ValueError, match="grouped by name"):
        reports_to_receipts(
            spark, data_dir, replace(END_TO_END_RUN, group_by="client"), str(out)
        )


def test_spool_is_delivered_to_server_or_pickup_dir_in_send_order(spark, tmp_path):
    log_path = tmp_path / "sent"
    run = replace(DEFAULT_RUN, max_items=1)

    class LoggingRelay:
        @contextmanager
        def connect(self):
            yield self.send

        def send(self, message_id, send_no, sender, recipient, text):
            (part,) = email.message_from_string(text).get_payload()
            with log_path.open("ab") as log_file:
                log_file.write(part.get_payload(decode=True).split()[0] + b"\n")
            return "accepted", ""

    with pytest.raises(FileNotFoundError, match="spool"):
        deliver_spool(spark, str(tmp_path), run, str(tmp_path))
    data_dir = write_tables(
        tmp_path / "in",
        message_templates=TEMPLATE_ROWS,
        **make_workbook_tables(*make_report_files("007")),
    )
    reports_to_spool(spark, data_dir, run, str(tmp_path))
    deliver_spool(
        spark, str(tmp_path), run, str(tmp_path / "by_server"), LoggingRelay()
    )
    assert (
        log_path.read_text().split()
        == "Ann:[1 Bo:[1 Ann:[1 Di:[1 Ann:[1 Di:[1 Di:[2 Di:[3".split()
    )

    cli.main(
        [
            "deliver_spool",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path),
            "--as-of",
            "2024-01-22T09:00",
        ]
    )
    recipients = (
        email.message_from_bytes(file.read_bytes())["To"]
        for file in sorted(tmp_path.glob("pickup/*"))
    )
    assert [
        address.partition("@")[0] for address in recipients
    ] == "old Bo ann di old di di di".split()
