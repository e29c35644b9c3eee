"""Tests for the weekly job on hand-written reports. Client data is fictitious, and some cells are deliberately invalid."""

import csv
import email
import os
from dataclasses import replace
from datetime import datetime
from email.policy import default
from unittest.mock import patch

import pytest

from foliopost import cli
from foliopost.layouts import CLIENTS, PURCHASE, SIPS, TRANSACTIONS
from foliopost.plans.weekly.job import weekly_run, weekly_run_from_folder
from foliopost.plans.weekly.outputs import merged_report_sheets, reports_to_spool
from foliopost.plans.weekly.resume import account_outcomes, run_in_waves
from foliopost.plans.weekly.wider_settings import (
    WIDER_RUN,
    deliver_catch_up,
    settings_catch_up,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.partitioned import write_dated_tables
from foliopost.sources.reports import read_archive
from tests.awkward import to_csv_text
from tests.rows import TEMPLATE_ROWS, TEMPLATES, make_sheet, make_workbook_tables
from tests.support import (
    SimulatedFailure,
    get_parquet_mtimes,
    failing_write,
    read_stored_rows,
    collect_tuples,
    write_tables,
)
from tests.workbooks import text_workbook

CLIENT_REPORT = make_sheet(
    CLIENTS,
    [
        ("001", "Client One", "one@example.com"),
        ("002", "On The Skipped Row", "two@example.com"),
        ("003", "Same Name", "three@example.com"),
        ("004.0", "Same Name", "four@example.com"),
        ("005", "A & B", "five@example.com"),
        ("006", "No Address", None),
    ],
)
SIP_REPORT = make_sheet(
    SIPS,
    [
        ("001", "Fund B", "2500", "22-01-2024", "10-02-2024"),
        ("001", "Fund A", "1000", "16-01-2024", "05-02-2024"),
        ("001", "Fund C", "500", "15-01-2024", "05-02-2024"),
        ("002", "Fund A", "600", "18-01-2024", "05-02-2024"),
        ("003", "Fund A", "700", "18-01-2024", "05-02-2024"),
        ("004", "Fund B", "800", "18/1/2024", "05-02-2024"),
        ("005", "Fund A", "900", "23-01-2024", "05-02-2024"),
        ("005", "Fund B", "900", "31-02-2024", "05-03-2024"),
        ("999", "Fund A", "100", "18-01-2024", "05-02-2024"),
        ("006", "Fund A", "300", "19-01-2024", "05-02-2024"),
    ],
)
TRANSACTION_REPORT = make_sheet(
    TRANSACTIONS,
    [
        ("001", "C ONE", "Fund A", None, "16-01-2024", PURCHASE),
        ("001", "C ONE", "Fund D", "1,25,000.50", "22-01-2024", PURCHASE),
        ("001", "C ONE", "Fund C", "9,999.99", "17-01-2024", PURCHASE),
        ("001", "C ONE", "Fund B", "10,000.00", "15-01-2024", PURCHASE),
        ("005", "AB", "Fund A", "20000", "18-01-2024", PURCHASE),
        ("003", "S NAME", "Fund A", "abc", "18-01-2024", PURCHASE),
        ("004", "S NAME", "Fund A", "50,000", "14-01-2024", PURCHASE),
        ("004", "S NAME", "Fund B", "50,000", "18-01-2024", "Other"),
    ],
    "txn_type",
)
TODAY = datetime(2024, 1, 22, 8)
LAST_WEEK = datetime(2024, 1, 15, 8)


def make_report_files(
    account, clients=CLIENT_REPORT, sips=SIP_REPORT, transactions=TRANSACTION_REPORT
):
    reports = {"ActiveTrading": clients, "status": sips, "Lumpsum_Report": transactions}
    return [
        (account, name, TODAY, rows)
        for name, rows in reports.items()
        if rows is not None
    ]


REPORT_FILES = [
    *make_report_files("007"),
    (
        "007",
        "Lumpsum_Report_old",
        LAST_WEEK,
        make_sheet(TRANSACTIONS, [("003", "S", "Old", "90000", "15-01-2024")]),
    ),
    *make_report_files("no-orders", transactions=make_sheet(TRANSACTIONS, [])),
    *make_report_files("no-clients", clients=None),
    *make_report_files("empty-file", sips=[]),
    ("empty-file", "status_old", LAST_WEEK, SIP_REPORT),
]
EXPECTED_SIP_MESSAGES = [
    (
        "sip_digest",
        "001",
        "one@example.com",
        "Client One:[1 Fund B 2500][2 Fund A 1000].",
    ),
    ("sip_single", "003", "three@example.com", "Same Name:[1 Fund A 700]."),
    ("sip_single", "004", "four@example.com", "Same Name:[1 Fund B 800]."),
]
EXPECTED_MESSAGES = [
    (
        "lumpsum",
        "001",
        "one@example.com",
        "Client One:[1 Fund D 125,000.50][2 Fund B 10,000.00].",
    ),
    ("lumpsum", "005", "five@example.com", "A &amp; B:[1 Fund A 20,000.00]."),
    *EXPECTED_SIP_MESSAGES,
]
EXPECTED_OUTBOX = [("007", *message) for message in EXPECTED_MESSAGES] + [
    ("no-orders", *message) for message in EXPECTED_SIP_MESSAGES
]
MESSAGE_COLUMNS = ("account", "kind", "ucc", "to_address", "body_html")


def assert_run_is_complete(out):
    assert read_stored_rows(out / "outbox", *MESSAGE_COLUMNS) == EXPECTED_OUTBOX
    assert read_stored_rows(
        out / "skipped_accounts", "account", "report", "problem"
    ) == [
        ("empty-file", "sips", "bad_header"),
        ("no-clients", "clients", "missing_report"),
    ]
    partition = "as_of_date=2024-01-22/account=007"
    assert read_stored_rows(
        out / "rejects" / partition, "report", "row_pos", "reason"
    ) == [
        ("sips", 9, "bad_date"),
        ("sips", 11, "missing_email"),
        ("transactions", 8, "bad_amount"),
    ]
    assert read_stored_rows(out / "merged_sips" / partition, "row_pos") == [
        (2,),
        (3,),
        (6,),
        (7,),
        (11,),
    ]
    assert read_stored_rows(out / "merged_lumpsums" / partition, "row_pos") == [
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


@pytest.fixture
def landing(tmp_path):
    """Write the reports to a landing directory, client reports as XLS and the others as CSV."""
    for account, name, mtime, rows in REPORT_FILES:
        is_workbook = name == "ActiveTrading"
        file = (
            tmp_path
            / "landing"
            / f"account={account}"
            / f"{name}.{'xls' if is_workbook else 'csv'}"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(
            text_workbook(rows) if is_workbook else to_csv_text(rows).encode()
        )
        os.utime(file, (mtime.timestamp(),) * 2)
    return str(tmp_path / "landing")


def test_run_from_stored_workbooks_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        message_templates=TEMPLATE_ROWS,
        **make_workbook_tables(*REPORT_FILES),
    )
    out = tmp_path / "out"
    first_run_rows = sorted(collect_tuples(weekly_run(spark, data_dir, out=str(out))))
    assert (
        sorted(collect_tuples(weekly_run(spark, data_dir, out=str(out))))
        == first_run_rows
    )
    assert_run_is_complete(out)


def test_custom_layouts_include_skipped_row_and_extra_columns(spark, tmp_path):
    clients = replace(
        CLIENTS, skipped_rows=(), optional={**CLIENTS.optional, "note": "E-Mail ID"}
    )
    sips = replace(SIPS, optional={**SIPS.optional, "note": "SIP Submission Date"})
    data_dir = write_tables(
        tmp_path / "in",
        message_templates=TEMPLATE_ROWS,
        **make_workbook_tables(*make_report_files("007")),
    )
    weekly_run(
        spark,
        data_dir,
        replace(DEFAULT_RUN, layouts=(clients, sips, TRANSACTIONS)),
        str(tmp_path),
    )
    assert ("002", "two@example.com", "18-01-2024") in read_stored_rows(
        tmp_path / "merged_sips", "ucc", "note", "sip_note"
    )


def test_run_from_landing_directory(spark, tmp_path, landing):
    weekly_run_from_folder(
        spark, landing, TEMPLATES, DEFAULT_RUN, str(tmp_path / "out")
    )
    assert_run_is_complete(tmp_path / "out")


def test_cli_applies_run_options(spark, tmp_path, landing):
    run_args = ["--as-of", "2024-01-18T09:00", "--days", "1", "--minimum", "9000"]
    run_args += ["--sender", "Desk <desk@example.com>"]
    cli.main(
        [
            "weekly_run_from_folder",
            "--input",
            landing,
            "--output",
            str(tmp_path / "out"),
            *run_args,
        ]
    )
    messages = read_stored_rows(
        tmp_path / "out/outbox/as_of_date=2024-01-18/account=007",
        "kind",
        "ucc",
        "from_address",
    )
    expected = [
        ("lumpsum", "001"),
        ("lumpsum", "005"),
        ("sip_single", "003"),
        ("sip_single", "004"),
    ]
    assert messages == [(*message, "Desk <desk@example.com>") for message in expected]


def test_cli_writes_file_catalog(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **make_workbook_tables(*REPORT_FILES))
    cli.main(["file_catalog", "--input", data_dir, "--output", str(tmp_path / "out")])
    assert len(read_stored_rows(tmp_path / "out/file_catalog", "path")) == len(
        REPORT_FILES
    )


def test_resume_completes_failed_run_and_skips_finished_accounts(spark, tmp_path):
    accounts = [f"00{i}" for i in range(6)]
    out = tmp_path / "out"
    files = [
        file for account in accounts for file in make_report_files(account)
    ] + make_report_files("no-clients", clients=None)
    data_dir = write_tables(tmp_path / "in", **make_workbook_tables(*files))
    with failing_write("finished_accounts", when="before", batch=1), pytest.raises(
        SimulatedFailure
    ):
        run_in_waves(
            read_archive(spark, data_dir), TEMPLATES, DEFAULT_RUN, str(out), waves=2
        )
    finished = {
        account for (account,) in read_stored_rows(out / "finished_accounts", "account")
    }
    finished_account = min(set(accounts) & finished)
    pending_account = min(set(accounts) - finished)
    outbox = out / "outbox/as_of_date=2024-01-22"
    finished_mtimes = get_parquet_mtimes(outbox / f"account={finished_account}")
    (outbox / f"account={pending_account}/half-written.parquet").write_bytes(b"PAR1")
    write_tables(
        tmp_path / "in",
        **make_workbook_tables(
            (pending_account, "status_late", datetime(2024, 1, 22, 10), [])
        ),
    )

    run_in_waves(
        read_archive(spark, data_dir), TEMPLATES, DEFAULT_RUN, str(out), waves=5
    )
    assert get_parquet_mtimes(outbox / f"account={finished_account}") == finished_mtimes
    assert read_stored_rows(outbox, *MESSAGE_COLUMNS) == [
        (account, *message) for account in accounts for message in EXPECTED_MESSAGES
    ]
    expected_outcomes = [(account, "done", 5, 7) for account in accounts] + [
        ("no-clients", "missing_report", 0, 0)
    ]
    assert (
        sorted(collect_tuples(account_outcomes(spark, DEFAULT_RUN, str(out))))
        == expected_outcomes
    )

    outbox_mtimes = get_parquet_mtimes(outbox)
    run_in_waves(read_archive(spark, data_dir), TEMPLATES, DEFAULT_RUN, str(out))
    assert get_parquet_mtimes(outbox) == outbox_mtimes
    with pytest.raises(ValueError, match="days=7"):
        run_in_waves(
            read_archive(spark, data_dir),
            TEMPLATES,
            replace(DEFAULT_RUN, days=3),
            str(out),
        )


def test_resume_completes_failed_full_rerun(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        message_templates=TEMPLATE_ROWS,
        **make_workbook_tables(*make_report_files("007")),
    )
    out = str(tmp_path / "out")
    run_in_waves(read_archive(spark, data_dir), TEMPLATES, DEFAULT_RUN, out)
    write_tables(tmp_path / "in", **make_workbook_tables(*REPORT_FILES[3:]))
    with patch(
        "foliopost.plans.weekly.job.write_dated_tables", side_effect=SimulatedFailure
    ), pytest.raises(SimulatedFailure):
        weekly_run(spark, data_dir, out=out)
    run_in_waves(read_archive(spark, data_dir), TEMPLATES, DEFAULT_RUN, out, waves=1)
    assert_run_is_complete(tmp_path / "out")
    assert sorted(
        collect_tuples(
            account_outcomes(spark, DEFAULT_RUN, out), "status", "n_messages"
        )
    ) == [
        ("bad_header", 0),
        ("done", 3),
        ("done", 5),
        ("missing_report", 0),
    ]


def test_resumed_rerun_removes_stale_rows_for_skipped_and_empty_accounts(
    spark, tmp_path
):
    files = [
        file
        for account in ("stays", "turns-unsound", "nothing-due")
        for file in make_report_files(account)
    ]
    data_dir = write_tables(
        tmp_path / "in", message_templates=TEMPLATE_ROWS, **make_workbook_tables(*files)
    )
    resumed_dir = tmp_path / "resumed"
    clean_dir = tmp_path / "clean"
    newer_mtime = datetime(2024, 1, 22, 8, 30)
    weekly_run(spark, data_dir, out=str(resumed_dir))
    layouts = {"status2": SIPS, "Lumpsum_Report2": TRANSACTIONS}
    empty_reports = [
        ("nothing-due", name, newer_mtime, make_sheet(layout, []))
        for name, layout in layouts.items()
    ]
    write_tables(
        tmp_path / "in",
        **make_workbook_tables(
            ("turns-unsound", "status2", newer_mtime, []), *empty_reports
        ),
    )
    with patch(
        "foliopost.plans.weekly.job.write_dated_tables", side_effect=SimulatedFailure
    ), pytest.raises(SimulatedFailure):
        weekly_run(spark, data_dir, out=str(resumed_dir))
    run_in_waves(
        read_archive(spark, data_dir), TEMPLATES, DEFAULT_RUN, str(resumed_dir), waves=2
    )

    weekly_run(spark, data_dir, out=str(clean_dir))
    for table in ("outbox", "merged_sips", "merged_lumpsums", "rejects"):
        assert read_stored_rows(resumed_dir / table, "*") == read_stored_rows(
            clean_dir / table, "*"
        )
    expected_outcomes = [
        ("nothing-due", "done", 0, 0),
        ("stays", "done", 5, 7),
        ("turns-unsound", "bad_header", 0, 0),
    ]
    assert (
        sorted(collect_tuples(account_outcomes(spark, DEFAULT_RUN, str(resumed_dir))))
        == expected_outcomes
    )


def add_undeclared_column(report, layout, header, value):
    """Return the report with an extra column that no layout declares."""
    return [
        [*row, header if row_pos == layout.header_pos else value]
        for row_pos, row in enumerate(report)
    ]


def decoded(mime_text):
    message = email.message_from_string(mime_text, policy=default)
    return (
        message["From"],
        message["Subject"],
        message["To"],
        message.get_body().get_content(),
    )


def test_cli_writes_spreadsheets_and_spool_from_landing_directory(
    spark, tmp_path, landing
):
    report_csv = to_csv_text(add_undeclared_column(SIP_REPORT, SIPS, "Folio", "0071"))
    (tmp_path / "landing/account=007/status_new.csv").write_text(report_csv)
    out = tmp_path / "out"
    as_of_args = ["--as-of", "2024-01-22T09:00"]
    template_args = [
        "--templates",
        write_tables(tmp_path / "in", message_templates=TEMPLATE_ROWS),
    ]
    cli.main(
        [
            "weekly_run_from_folder",
            "--input",
            landing,
            "--output",
            str(out),
            "--spreadsheets",
            *as_of_args,
            *template_args,
        ]
    )
    cli.main(["spool_outbox", "--input", str(out), "--output", str(out), *as_of_args])

    (part_file,) = out.glob(
        "spreadsheets/as_of_date=2024-01-22/account=007/product=sip/*/part-*"
    )
    header, first_row, *other_rows = csv.reader(part_file.read_text().splitlines())
    assert header == [
        "UCC",
        "Investor",
        "E-Mail ID",
        *list(SIPS.required.values())[1:],
        "Folio",
    ]
    assert first_row == [
        *CLIENT_REPORT[2],
        "Fund B",
        "2500",
        "2024-01-22 00:00:00",
        "10-02-2024",
        "0071",
    ]
    assert len(other_rows) == 4
    messages = [
        (account, *decoded(mime_text))
        for account, mime_text in read_stored_rows(
            out / "spool", "account", "mime_text"
        )
    ]
    expected = [
        (account, "Desk <desk@example.com>", kind, *rest)
        for account, kind, _, *rest in EXPECTED_OUTBOX
    ]
    assert sorted(messages) == sorted(expected)


def test_spool_uses_newer_csv_export_and_excludes_malformed_addresses(spark, tmp_path):
    clients = make_sheet(
        CLIENTS,
        [("001", "One", " new@example.com "), ("", "", ""), ("005", "Five", "nowhere")],
    )
    csv_metadata = {
        "path": "account=007/ActiveTrading.csv",
        "account": "007",
        "mtime": datetime(2024, 1, 22, 8, 1),
    }
    write_tables(
        tmp_path / "in", report_files=[csv_metadata | {"content": to_csv_text(clients)}]
    )
    data_dir = write_tables(
        tmp_path / "in",
        message_templates=TEMPLATE_ROWS,
        **make_workbook_tables(*make_report_files("007")),
    )
    spool = sorted(collect_tuples(reports_to_spool(spark, data_dir, out=str(tmp_path))))
    assert [(*row, decoded(mime_text)[-1]) for *row, mime_text in spool] == [
        (
            "007",
            "001",
            "One",
            "lumpsum",
            "new@example.com",
            2,
            "One:[1 Fund D 125,000.50][2 Fund B 10,000.00].",
        ),
        (
            "007",
            "001",
            "One",
            "sip_digest",
            "new@example.com",
            2,
            "One:[1 Fund B 2500][2 Fund A 1000].",
        ),
    ]
    assert read_stored_rows(tmp_path / "undeliverable", "to_address") == [("nowhere",)]


def test_multipart_spreadsheets_preserve_special_characters_and_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("foliopost.sinks.spreadsheet.PART_LINES", 2)
    note = ' a, "b"\r\nc\\ '
    clients = add_undeclared_column(CLIENT_REPORT, CLIENTS, "Note", note)
    orders = add_undeclared_column(TRANSACTION_REPORT, TRANSACTIONS, "Note", "")
    tables = make_workbook_tables(
        *make_report_files("007", clients, make_sheet(SIPS, []), orders)
    )
    sheets_df = merged_report_sheets(spark, write_tables(tmp_path, **tables))
    lines = {
        (product, line_no): cells
        for _, product, line_no, cells in collect_tuples(sheets_df)
    }
    assert (
        sorted(lines) == [*(("lumpsum", line_no) for line_no in range(6)), ("sip", 0)]
        and sheets_df.count() == 7
    )
    assert lines["lumpsum", 0] == [
        *("UCC", "Investor_x", "E-Mail ID", "Note_x"),
        *(
            "Investor_y",
            "Scheme",
            "Investment Amt",
            "Transaction Date",
            "Transaction Type",
            "Note_y",
        ),
    ]
    assert lines["lumpsum", 5] == [
        *("005", "A & B", "five@example.com", note),
        *("AB", "Fund A", "20000", "2024-01-18", PURCHASE, None),
    ]


def test_catch_up_confirms_only_previously_excluded_items(spark, tmp_path):
    dates = ("16.1.2024", "15.1.2024 8:59", "16-01-2024", "soon", "16.1.2024")
    sip_rows = [("001", "Fund", "1", date, "") for date in dates]
    orders = [
        ("003", "", "Fund", "10000", *cells)
        for cells in (("22-1-24", "Switch In"), ("15-01-2024", "Switch In"))
    ]
    files = make_report_files(
        "007",
        sips=make_sheet(SIPS, sip_rows),
        transactions=make_sheet(TRANSACTIONS, orders, "txn_type"),
    )
    data_dir = write_tables(
        tmp_path / "in", message_templates=TEMPLATE_ROWS, **make_workbook_tables(*files)
    )
    out = tmp_path / "out"
    weekly_run(spark, data_dir, out=str(out))
    mtimes_before = get_parquet_mtimes(out / "outbox")
    assert (
        settings_catch_up(
            spark, data_dir, replace(WIDER_RUN, purchase_types=(PURCHASE,)), str(out)
        ).count()
        == 2
    )
    for _ in range(2):
        assert sorted(
            collect_tuples(
                settings_catch_up(spark, data_dir, out=str(out)),
                "product",
                "row_pos",
                "cause",
            )
        ) == [
            ("lumpsum", 3, "date_format"),
            ("lumpsum", 4, "purchase_type"),
            ("sip", 2, "date_format"),
            ("sip", 6, "date_format"),
        ]
    messages = read_stored_rows(out / "catch_up/outbox", "ucc", "kind", "n_items")
    assert messages == [("001", "sip_digest", 2), ("003", "lumpsum", 2)]
    assert read_stored_rows(out / "catch_up/rejects", "row_pos", "reason") == [
        (5, "bad_date")
    ]
    assert get_parquet_mtimes(out / "outbox") == mtimes_before


def make_switch_report(*orders):
    """Build a report of switch-in orders from (UCC, order number) pairs. Only the wider settings treat them as purchases."""
    rows = [
        (ucc, "", "Fund", "10000", "18-01-2024", "Switch In", order_no)
        for ucc, order_no in orders
    ]
    return make_sheet(TRANSACTIONS, rows, "txn_type", "order_no")


def test_catch_up_deduplicates_items_across_exports(spark, tmp_path):
    files = make_report_files(
        "007", transactions=make_switch_report(("001", "71"), ("004", None))
    )
    data_dir = write_tables(
        tmp_path / "in", message_templates=TEMPLATE_ROWS, **make_workbook_tables(*files)
    )
    settings_catch_up(spark, data_dir, out=str(tmp_path))
    newer_report = make_switch_report(
        ("003", "72"), ("004", None), ("004", None), ("001", "71")
    )
    write_tables(
        tmp_path / "in",
        **make_workbook_tables(
            ("007", "Lumpsum_Report2", datetime(2024, 1, 22, 8, 30), newer_report)
        ),
    )
    weekly_run(spark, data_dir, out=str(tmp_path))
    items = sorted(
        collect_tuples(
            settings_catch_up(spark, data_dir, out=str(tmp_path)), "row_pos", "ucc"
        )
    )
    assert items == [(3, "003"), (4, "004"), (5, "004"), (6, "001")]
    messages = read_stored_rows(tmp_path / "catch_up/outbox", "batch", "ucc", "n_items")
    assert messages == [
        ("0", "001", 1),
        ("0", "004", 1),
        ("1", "003", 1),
        ("1", "004", 1),
    ]


def test_catch_up_resumes_failed_run_with_original_settings(spark, tmp_path):
    sip_report = make_sheet(
        SIPS, [("001", "Fund", "1", date, "") for date in ("16.1.2024", "soon")]
    )
    files = make_report_files(
        "007", sips=sip_report, transactions=make_switch_report(("003", "71"))
    )
    data_dir = write_tables(
        tmp_path / "in", message_templates=TEMPLATE_ROWS, **make_workbook_tables(*files)
    )

    def write_outbox_then_fail(tables, *args):
        write_dated_tables({"outbox": tables["outbox"]}, *args)
        raise SimulatedFailure

    with patch(
        "foliopost.plans.weekly.job.write_dated_tables", write_outbox_then_fail
    ), pytest.raises(SimulatedFailure):
        weekly_run(
            spark,
            data_dir,
            replace(WIDER_RUN, purchase_types=(PURCHASE,)),
            str(tmp_path),
        )
    assert collect_tuples(
        settings_catch_up(spark, data_dir, out=str(tmp_path)), "ucc", "cause"
    ) == [("003", "purchase_type")]
    assert read_stored_rows(tmp_path / "outbox", "ucc") + read_stored_rows(
        tmp_path / "catch_up/outbox", "ucc"
    ) == [("001",), ("003",)]
    assert read_stored_rows(tmp_path / "rejects", "row_pos", "reason") == [
        (3, "bad_date")
    ]


def test_rerun_raises_if_it_would_duplicate_catch_up(spark, tmp_path):
    files = make_report_files("007", transactions=make_switch_report(("003", "71")))
    out = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "in", message_templates=TEMPLATE_ROWS, **make_workbook_tables(*files)
    )
    settings_catch_up(spark, data_dir, out=str(out))
    mtimes_before = get_parquet_mtimes(out)
    with pytest.raises(ValueError, match="rerun without .*Switch In"):
        weekly_run(spark, data_dir, WIDER_RUN, str(out))
    assert get_parquet_mtimes(out) == mtimes_before


def test_delivers_completed_catch_up_batches_once_and_skips_incomplete_ones(
    spark, tmp_path
):
    files = make_report_files("007", transactions=make_switch_report(("001", "71")))
    out = str(tmp_path)
    data_dir = write_tables(
        tmp_path / "in", message_templates=TEMPLATE_ROWS, **make_workbook_tables(*files)
    )
    with pytest.raises(FileNotFoundError, match="no finished catch-up"):
        deliver_catch_up(spark, out, DEFAULT_RUN, out)
    settings_catch_up(spark, data_dir, out=out)
    newer_report = make_switch_report(("003", "72"), ("003", "73"), ("001", "71"))
    write_tables(
        tmp_path / "in",
        **make_workbook_tables(
            ("007", "Lumpsum_Report2", datetime(2024, 1, 22, 8, 30), newer_report)
        ),
    )
    weekly_run(spark, data_dir, out=out)
    with failing_write("confirmed", "before"), pytest.raises(SimulatedFailure):
        settings_catch_up(spark, data_dir, out=out)
    assert collect_tuples(
        deliver_catch_up(spark, out, DEFAULT_RUN, out), "ucc", "status"
    ) == [("001", "accepted")]

    settings_catch_up(spark, data_dir, out=out)
    cli.main(
        [
            "deliver_catch_up",
            "--input",
            out,
            "--output",
            out,
            "--as-of",
            "2024-01-22T09:00",
        ]
    )
    receipts = read_stored_rows(
        tmp_path / "catch_up/receipts", "ucc", "n_items", "status", "is_outdated"
    )
    assert receipts == [("001", 1, "accepted", False), ("003", 2, "accepted", False)]
    recipients = [
        email.message_from_bytes(file.read_bytes())["To"]
        for file in tmp_path.glob("pickup/*")
    ]
    assert sorted(recipients) == ["one@example.com", "three@example.com"]


def test_run_settings_round_trip_through_json():
    layouts = (replace(CLIENTS, skipped_rows=()), SIPS, TRANSACTIONS)
    run = replace(
        WIDER_RUN,
        minimum=DEFAULT_RUN.minimum / 3,
        max_items=5,
        layouts=layouts,
        group_by="name",
    )
    assert Run.from_json(run.to_json()) == run
