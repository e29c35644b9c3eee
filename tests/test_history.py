"""Test that merges are order-independent, idempotent and safe to retry after a failure. All clients are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import dayofmonth

from foliopost.layouts import CLIENTS, TRANSACTIONS
from foliopost.plans.history.clients import (
    ClientMaster,
    client_detail_history,
    client_master_upsert,
)
from foliopost.plans.history.orders import TransactionHistory, transaction_history_merge
from foliopost.plans.ledger.catch_up import sent_ledger_merge
from foliopost.sources.reports import read_archive
from foliopost.specs import spec_sql
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    TEMPLATE_ROWS,
    client,
    purchase,
    make_sheet,
    sip,
    make_workbook_tables,
)
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    failing_write,
    run_query,
    run_sql,
    read_stored_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("archive"), **generate_edge_case_tables(seed=2)
    )


def test_client_upsert_is_order_independent_and_idempotent(spark, data_dir, tmp_path):
    archive = read_archive(spark, data_dir)
    master = ClientMaster(spark, str(tmp_path))
    sheets = archive.all_sheets([CLIENTS])
    master.apply(sheets.filter(dayofmonth("mtime") >= 15), archive.grid)
    master.apply(sheets.filter(dayofmonth("mtime") <= 15), archive.grid)
    assert_same_rows(master.read(), run_sql(spec_sql(client_master_upsert), data_dir))


def test_transaction_merge_is_order_independent_idempotent_and_retryable(
    spark, data_dir, tmp_path
):
    archive = read_archive(spark, data_dir)
    history = TransactionHistory(spark, str(tmp_path))
    sheets = archive.all_sheets([TRANSACTIONS])
    history.merge(sheets.filter(dayofmonth("mtime") >= 15), archive.grid)
    with failing_write("merged_exports", when="before"), pytest.raises(
        SimulatedFailure
    ):
        history.merge(sheets, archive.grid)
    history.merge(sheets, archive.grid)
    assert_same_rows(
        history.read(), run_sql(spec_sql(transaction_history_merge), data_dir)
    )
    invalid_rows_sql = """
        SELECT path, row_pos FROM workbook_rows
        WHERE report = 'transactions' AND (coalesce(trim(order_no), '') = '' OR txn_date IS NULL OR amount IS NULL)"""
    assert sorted(
        collect_tuples(history.quarantine.read(), "path", "row_pos")
    ) == sorted(run_query(invalid_rows_sql, data_dir))


def test_changed_or_reappearing_client_starts_new_version(spark, tmp_path):
    snapshots = [
        [("1", "Pat", None)],
        [("1.0", "Pat", None)],
        [],
        [("1", "Pat", None)],
        [("1", "Pat", "p@example.com")],
    ]
    files = [
        (
            "007",
            f"ActiveTrading{day}",
            datetime(2024, 1, day),
            make_sheet(CLIENTS, rows),
        )
        for day, rows in enumerate(snapshots, 1)
    ]
    history = client_detail_history(
        spark, write_tables(tmp_path, **make_workbook_tables(*files))
    )
    validity_ranges = history.select(
        "version", dayofmonth("valid_from"), dayofmonth("valid_to")
    )
    assert sorted(collect_tuples(validity_ranges)) == [
        (1, 1, 3),
        (2, 4, 5),
        (3, 5, None),
    ]


def test_catch_up_retry_or_rerun_creates_no_duplicate_confirmations(spark, tmp_path):
    ledger_row = {
        "account": "007",
        "product": "sip",
        "ref_no": 1,
        "sent_at": datetime(2024, 1, 22, 9),
    }
    data_dir = write_tables(
        tmp_path / "in",
        client_list=[client(1, "1"), client(2, "1")],
        sip_register=[sip(1, "1"), sip(2, "unlisted")],
        fund_transactions=[purchase(1, "1"), purchase(2, "1", "30000", order_no=1)],
        sent_ledger=[ledger_row, ledger_row],
        message_templates=TEMPLATE_ROWS,
    )
    with failing_write("catch_up_outbox", when="after"), pytest.raises(
        SimulatedFailure
    ):
        sent_ledger_merge(spark, data_dir, out=str(tmp_path))
    for _ in range(2):
        ledger = sent_ledger_merge(spark, data_dir, out=str(tmp_path))
        assert sorted(collect_tuples(ledger, "product", "n_sends", "is_new")) == [
            ("lumpsum", 1, True),
            ("sip", 2, False),
        ]
        assert read_stored_rows(tmp_path / "catch_up_outbox", "body_html") == [
            ("Client 1:[1 Fund 30,000.00].",)
        ]


def test_catch_up_merges_ledger_rows_added_between_runs(spark, tmp_path):
    def run_catch_up(**tables):
        ledger = sent_ledger_merge(
            spark,
            write_tables(tmp_path / "in", **tables),
            out=str(tmp_path),
            page_items=1,
        )
        return sorted(collect_tuples(ledger, "ref_no", "n_sends", "is_new"))

    ledger_row = {
        "account": "007",
        "product": "lumpsum",
        "sent_at": datetime(2024, 1, 22, 9),
    }
    tables = {"client_list": [client(1, "1")], "message_templates": TEMPLATE_ROWS}
    first_result = run_catch_up(
        fund_transactions=[purchase(0, "1"), purchase(1, "1")],
        sent_ledger=[ledger_row | {"ref_no": 9}],
        **tables,
    )
    assert first_result == [(0, 1, True), (1, 1, True), (9, 1, False)]
    second_result = run_catch_up(
        fund_transactions=[purchase(2, "1")],
        sent_ledger=[ledger_row | {"ref_no": ref_no} for ref_no in (2, 9, 77)],
    )
    assert second_result == [
        (0, 1, True),
        (1, 1, True),
        (2, 1, False),
        (9, 2, False),
        (77, 1, False),
    ]
    assert read_stored_rows(tmp_path / "catch_up_outbox", "ref_nos") == [([0],), ([1],)]


def test_catch_up_confirms_latest_deliverable_record_with_nulls_and_duplicates(
    many_tasks, tmp_path
):
    ledger_row = {
        "account": "007",
        "product": "lumpsum",
        "sent_at": datetime(2024, 1, 22, 9),
    }
    already_sent = [purchase(1, "1"), purchase(2, "2", order_no=1)]
    reassigned = [purchase(3, "1"), purchase(4, "2", "30000", order_no=3, scheme=None)]
    reassigned += [
        purchase(position, ucc, order_no=3)
        for position, ucc in enumerate(["3", "unlisted", " ", None], 5)
    ]
    missing_order_no = [
        purchase(9, "1", order_no=None),
        purchase(10, "1", "40000", order_no=None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        client_list=[
            client(1, "1"),
            client(2, "2"),
            client(3, "3", email=None),
            client(4, None),
        ]
        * 2,
        sip_register=[sip(1, "1")],
        fund_transactions=[
            *already_sent,
            *reassigned,
            *missing_order_no,
            purchase(11, "1", account=None),
        ]
        * 2,
        sent_ledger=[ledger_row | {"ref_no": ref_no} for ref_no in (1, 1, None)],
        message_templates=TEMPLATE_ROWS,
    )
    ledger = sent_ledger_merge(many_tasks, data_dir, out=str(tmp_path))
    assert collect_tuples(
        ledger.orderBy("product", "ref_no", "is_new"),
        "product",
        "ref_no",
        "n_sends",
        "is_new",
    ) == [
        ("lumpsum", None, 1, False),
        ("lumpsum", None, 1, True),
        ("lumpsum", 1, 2, False),
        ("lumpsum", 3, 1, True),
        ("sip", 1, 1, True),
    ]
    expected_bodies = [
        "Client 1:[1 Fund 40,000.00].",
        "Client 1:[1 Fund 500].",
        "Client 2:[1  30,000.00].",
    ]
    assert read_stored_rows(tmp_path / "catch_up_outbox", "body_html") == [
        (body,) for body in expected_bodies
    ]


def test_catch_up_handles_empty_tables(many_tasks, tmp_path):
    def run_catch_up(**tables):
        return collect_tuples(
            sent_ledger_merge(many_tasks, write_tables(tmp_path / "in", **tables)),
            "ref_no",
            "is_new",
        )

    assert run_catch_up(message_templates=TEMPLATE_ROWS) == []
    assert run_catch_up(client_list=[client(1, "1")], sip_register=[sip(1, "1")]) == [
        (1, True)
    ]
