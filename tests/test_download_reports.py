"""Tests for reports on downloaded files, using hand-computed expected rows. All names and figures are synthetic."""

from datetime import date, datetime

from foliopost.layouts import CLIENTS, SIPS, TRANSACTIONS
from foliopost.plans.downloads import files, sheets
from foliopost.plans.history.orders import sip_status_changes
from foliopost.plans.weekly.replay import archive_replay
from foliopost.streaming.downloads import stream_latest_exports
from tests.rows import make_sheet, make_workbook_tables
from tests.support import collect_tuples, write_tables


def january_datetime(day, hour=8, second=0):
    return datetime(2024, 1, day, hour, 0, second)


def write_file_listing(data_dir, *entries):
    return write_tables(
        data_dir,
        report_files=[
            dict(zip(("account", "path", "mtime"), entry)) for entry in entries
        ],
    )


def test_latest_files_breaks_mtime_ties_by_ascending_path(spark, tmp_path):
    data_dir = write_file_listing(
        tmp_path,
        *(
            ("1", name, january_datetime(22))
            for name in ("b.xls", "Lumpsum_Report.xls", "a.xls")
        ),
        ("1", "ActiveTrading.xls", january_datetime(22, second=1)),
        *(
            ("2", name, january_datetime(23))
            for name in ("activetrading.xls", "c.XLS", "d.csv")
        ),
    )
    assert sorted(
        collect_tuples(
            files.latest_files(spark, data_dir),
            "account",
            "recency",
            "path",
            "report",
            "full_set",
        )
    ) == [
        ("1", 1, "ActiveTrading.xls", "clients", True),
        ("1", 2, "Lumpsum_Report.xls", "transactions", True),
        ("1", 3, "a.xls", "sips", True),
        ("2", 1, "activetrading.xls", "sips", False),
    ]


def test_report_is_fresh_from_midnight_and_ties_break_by_descending_path(
    spark, tmp_path
):
    data_dir = write_file_listing(
        tmp_path,
        *(("1", name, january_datetime(22, hour=0)) for name in ("a.xls", "b.csv")),
        ("1", "ActiveTrading.xls", datetime(2024, 1, 21, 23, 59, 59)),
        ("", "notes.txt", january_datetime(22)),
    )
    result = files.report_per_kind(spark, data_dir)
    assert sorted(
        collect_tuples(result, "account", "report", "path", "n_exports", "status")
    ) == [
        *(
            ("", report, None, 0, "missing")
            for report in ("clients", "sips", "transactions")
        ),
        ("1", "clients", "ActiveTrading.xls", 1, "stale"),
        ("1", "sips", "b.csv", 2, "fresh"),
        ("1", "transactions", None, 0, "missing"),
    ]


def test_uncovered_days_counts_only_full_days_between_download_windows(spark, tmp_path):
    mtimes = [
        january_datetime(1, hour=23),
        january_datetime(9, hour=0),
        january_datetime(18),
        january_datetime(18),
    ]
    data_dir = write_file_listing(
        tmp_path,
        *(("1", f"Lumpsum_Report{n}.csv", mtime) for n, mtime in enumerate(mtimes)),
    )
    result = files.window_bounds(spark, data_dir).orderBy("path")
    assert collect_tuples(result, "window_start", "from_date", "uncovered_days") == [
        (datetime(2023, 12, 25, 23), "25-12-2023", None),
        (january_datetime(2, hour=0), "02-01-2024", 0),
        (january_datetime(11), "11-01-2024", 1),
        (january_datetime(11), "11-01-2024", 0),
    ]


def test_union_accounts_aligns_by_header_and_keeps_extra_columns(spark, tmp_path):
    code_col, name_col, email_col = CLIENTS.required.values()
    wide_sheet = [
        [],
        [name_col, " ", code_col, "Area", name_col, email_col],
        ["Pat", "lost", "7.0", "", "second", None, "beyond"],
        [],
        [],
    ]
    tables = make_workbook_tables(
        ("007", "ActiveTrading", january_datetime(22), wide_sheet),
        (
            "007",
            "ActiveTrading_old",
            january_datetime(15),
            make_sheet(CLIENTS, [("9", "Old", "old@example.com")]),
        ),
        (
            "7",
            "ActiveTrading",
            january_datetime(22),
            make_sheet(
                CLIENTS, [("7", None, "sam@example.com"), ("8", "Skipped", None)]
            ),
        ),
    )
    assert sorted(
        collect_tuples(sheets.union_accounts(spark, write_tables(tmp_path, **tables)))
    ) == [
        ("007", "clients", 2, "Area", ""),
        ("007", "clients", 2, code_col, "7.0"),
        ("007", "clients", 2, name_col, "Pat"),
        ("7", "clients", 2, code_col, "7"),
        ("7", "clients", 2, email_col, "sam@example.com"),
    ]


def test_headers_are_compared_as_sets_with_previous_download(spark, tmp_path):
    code_col, name_col, email_col = CLIENTS.required.values()
    headers = [
        [code_col, name_col, email_col],
        [email_col, " ", name_col, code_col, name_col],
        [code_col, "investor", email_col, "Mobile", "Area"],
    ]
    downloads = [
        ("1", f"ActiveTrading{n}", january_datetime(22), [[], header])
        for n, header in enumerate(headers)
    ]
    data_dir = write_tables(
        tmp_path,
        **make_workbook_tables(
            *downloads, ("1", "ActiveTrading3", january_datetime(23), [])
        ),
    )
    result = (
        sheets.header_validation(spark, data_dir)
        .orderBy("path")
        .drop("path", "account", "report")
    )
    assert collect_tuples(result) == [
        (2, "", "", True, False),
        (2, "", "", True, False),
        (2, "Investor", "Area|investor", False, True),
        (0, "Client Code (UCC)|E-Mail ID|Investor", "", False, True),
    ]


def test_footer_total_is_reconciled_with_full_body_row_count(spark, tmp_path):
    full_sheet = make_sheet(
        CLIENTS, [("1", "One", None), ("2", "Skipped", None), (None, None, None)]
    )
    bad_total_sheets = [
        [*full_sheet[:-2], ["Total Records", count], ["Total Records", "3"]]
        for count in ("4", "3.0")
    ]
    variants = [full_sheet, *bad_total_sheets, full_sheet[:-2], []]
    downloads = [
        ("1", f"ActiveTrading{n}", january_datetime(22), rows)
        for n, rows in enumerate(variants)
    ]
    result = sheets.footer_reconciliation(
        spark, write_tables(tmp_path, **make_workbook_tables(*downloads))
    ).orderBy("path")
    expected = [
        (3, 3, "match"),
        (3, 4, "mismatch"),
        (3, None, "no_total"),
        (1, None, "no_total"),
    ]
    assert collect_tuples(result, "n_body", "n_declared", "status") == expected


def test_replay_uses_only_exports_available_at_run_time(spark, tmp_path):
    sip_rows = [
        ("1", "Fund", "500", timestamp, "")
        for timestamp in ("8-1-2024 9:00", "15-1-2024 9:00", "15-1-2024 9:00:01", " ")
    ]
    tables = make_workbook_tables(
        (
            "1",
            "ActiveTrading",
            january_datetime(1),
            make_sheet(CLIENTS, [("1", "Pat", "old@example.com")]),
        ),
        (
            "1",
            "ActiveTrading2",
            january_datetime(15, 9, 1),
            make_sheet(CLIENTS, [("1", "Pat", "new@example.com")]),
        ),
        ("1", "plans", january_datetime(15, 9), make_sheet(SIPS, sip_rows)),
        (
            "1",
            "Lumpsum_Report",
            january_datetime(1),
            make_sheet(TRANSACTIONS, [("1", "", "Fund", "10000", "8-1-2024")]),
        ),
    )
    result = archive_replay(spark, write_tables(tmp_path, **tables))
    assert sorted(
        collect_tuples(result, "as_of_date", "kind", "to_address", "n_items")
    ) == [
        (date(2024, 1, 15), "lumpsum", "old@example.com", 1),
        (date(2024, 1, 15), "sip_digest", "old@example.com", 2),
        (date(2024, 1, 22), "sip_digest", "new@example.com", 2),
    ]


def test_dropped_client_items_are_counted_unless_code_is_blank(spark, tmp_path):
    def make_client_export(account, *codes):
        return (
            account,
            "ActiveTrading",
            january_datetime(22),
            make_sheet(CLIENTS, [(code, "Pat", "") for code in codes]),
        )

    timestamps = ("15-01-2024 9:00", "15-01-2024 9:00", "15-01-2024 8:59")
    sip_export = (
        "lost",
        "status",
        january_datetime(22),
        make_sheet(
            SIPS, [("2", "Fund", "1", timestamp, "") for timestamp in timestamps]
        ),
    )
    client_exports = (
        make_client_export("lost", "1", "2.0"),
        make_client_export("again", "2", "2"),
        make_client_export("blank", "1", " "),
        make_client_export("short", "1"),
    )
    result = sheets.dropped_client_impact(
        spark,
        write_tables(tmp_path, **make_workbook_tables(sip_export, *client_exports)),
    )
    assert sorted(collect_tuples(result)) == [
        ("again", "2", "Pat", True, 0, 0),
        ("lost", "2", "Pat", False, 2, 0),
    ]


def test_sip_status_changes_breaks_mtime_ties_by_path(spark, tmp_path):
    def make_sip_export(name, *statuses):
        rows = [("1", "Fund", "", "", "", "71", status) for status in statuses]
        return (
            "007",
            name,
            january_datetime(22),
            make_sheet(SIPS, rows, "reg_no", "status"),
        )

    exports = (
        make_sip_export("d", "active"),
        make_sip_export("c", "Active"),
        make_sip_export("b", " "),
        make_sip_export("a", "Pending", "Active", ""),
    )
    result = sip_status_changes(
        spark, write_tables(tmp_path, **make_workbook_tables(*exports))
    ).orderBy("path")
    assert collect_tuples(result, "old_status", "new_status") == [
        (None, "Active"),
        ("Active", "active"),
    ]


def test_account_is_ready_when_all_three_reports_share_a_date(spark, tmp_path):
    entries = [
        (account, f"{account}/{name}", january_datetime(22, 23))
        for account in "12"
        for name in ("a.xls", "b.csv")
    ]
    entries += [
        (account, f"{account}/Lumpsum_Report.xls", january_datetime(22))
        for account in "123"
    ]
    entries += [
        ("1", "1/ActiveTrading.xls", january_datetime(22, 0)),
        ("2", "2/ActiveTrading.xls", january_datetime(21, 23)),
    ]
    result = stream_latest_exports(
        spark,
        write_file_listing(
            tmp_path, *entries, ("4", "4/notes.txt", january_datetime(22))
        ),
    )
    expected = [("1", "1/b.csv", True), ("2", "2/b.csv", False), ("3", None, False)]
    assert (
        sorted(collect_tuples(result, "account", "sips_path", "is_ready")) == expected
    )
