"""Test that the weekly jobs read and write per-account files in executor tasks. Clients and addresses are synthetic."""

import pytest

from foliopost.plans.downloads.ingest import ingest_transaction_reports
from foliopost.plans.weekly.job import weekly_run, weekly_run_rejects
from foliopost.plans.weekly.outputs import reports_to_spool
from foliopost.plans.weekly.replay import archive_replay
from foliopost.plans.weekly.resume import weekly_run_resume
from foliopost.plans.weekly.wider_settings import settings_catch_up
from foliopost.run import DEFAULT_RUN
from foliopost.sinks.scratch import store_step
from foliopost.sources.landing import list_files, read_csv_grid
from tests.rows import TEMPLATE_ROWS, make_workbook_tables
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    executed_plans,
    get_parquet_writers,
    read_stored_rows,
    collect_tuples,
    write_tables,
)
from tests.test_weekly_run import (
    MESSAGE_COLUMNS,
    EXPECTED_MESSAGES,
    make_report_files,
    make_switch_report,
)

ACCOUNTS = [f"00{number}" for number in range(6)]
EXPECTED_OUTBOX = [
    (account, *message) for account in ACCOUNTS for message in EXPECTED_MESSAGES
]
REPORT_FILES = [file for account in ACCOUNTS for file in make_report_files(account)]
TASK_PARQUET_WRITERS = {"parquet-cpp-arrow"}
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def data_dir(tmp_path, monkeypatch):
    """Write reports for a few accounts and lower the threshold to force the many-accounts code path."""
    monkeypatch.setattr("foliopost.sinks.small_files.FEW_FOLDERS", 1)
    return write_tables(
        tmp_path / "in",
        message_templates=TEMPLATE_ROWS,
        **make_workbook_tables(*REPORT_FILES),
    )


@pytest.fixture
def method_limits(spark, monkeypatch):
    """Record the codegen hugeMethodLimit in effect each time typed rows are written."""
    limits = []

    def store_step_spy(df, *args):
        if "transaction_date" in df.columns:
            limits.append(int(spark.conf.get(HUGE_METHOD_LIMIT_KEY)))
        store_step(df, *args)

    monkeypatch.setattr("foliopost.sinks.scratch.store_step", store_step_spy)
    return limits


def test_spool_export_scans_outbox_once(spark, tmp_path, data_dir):
    with executed_plans(spark) as plans:
        spool = reports_to_spool(spark, data_dir, out=str(tmp_path / "out"))
    assert sorted(collect_tuples(spool, "account", "kind", "ucc", "to_address")) == [
        row[:4] for row in EXPECTED_OUTBOX
    ]
    operators = [line for plan in plans for line in plan.splitlines()]
    assert (
        sum(
            line.startswith("MapInArrow") and "read(" in line and "body_html" in line
            for line in operators
        )
        == 1
    )
    assert get_parquet_writers(tmp_path / "out/spool") == TASK_PARQUET_WRITERS


def test_later_batch_appends_accounts_without_swapping_directories(
    spark, tmp_path, data_dir
):
    outcomes = weekly_run_resume(spark, data_dir, out=str(tmp_path / "out"))
    assert sorted(collect_tuples(outcomes)) == [
        (account, "done", 5, 7) for account in ACCOUNTS
    ]
    assert set(read_stored_rows(tmp_path / "out/finished_accounts", "batch")) == {
        ("0",),
        ("1",),
    }
    assert (
        read_stored_rows(tmp_path / "out/outbox", *MESSAGE_COLUMNS) == EXPECTED_OUTBOX
    )
    assert get_parquet_writers(tmp_path / "out") == TASK_PARQUET_WRITERS


def test_rerun_with_fewer_accounts_overwrites_only_its_date_partition(
    spark, tmp_path, data_dir
):
    out = tmp_path / "out"
    weekly_run(spark, data_dir, DEFAULT_RUN.shifted(-1), str(out))
    last_week_mtimes = get_parquet_mtimes(out)
    assert (
        sorted(
            collect_tuples(weekly_run(spark, data_dir, out=str(out)), *MESSAGE_COLUMNS)
        )
        == EXPECTED_OUTBOX
    )
    subset_dir = write_tables(
        tmp_path / "fewer",
        message_templates=TEMPLATE_ROWS,
        **make_workbook_tables(*REPORT_FILES[3:]),
    )
    outbox = weekly_run(spark, subset_dir, out=str(out))
    assert (
        sorted(collect_tuples(outbox, *MESSAGE_COLUMNS))
        == EXPECTED_OUTBOX[len(EXPECTED_MESSAGES) :]
    )
    assert last_week_mtimes.items() <= get_parquet_mtimes(out).items()
    assert (outbox.inputFiles(), get_parquet_writers(out)) == ([], TASK_PARQUET_WRITERS)


def test_catch_up_partitions_rejects_from_both_runs_by_account(spark, tmp_path):
    files = [
        file
        for account in ACCOUNTS
        for file in make_report_files(
            account, transactions=make_switch_report(("003", "71"))
        )
    ]
    data_dir = write_tables(
        tmp_path / "in", message_templates=TEMPLATE_ROWS, **make_workbook_tables(*files)
    )
    items = settings_catch_up(spark, data_dir, out=str(tmp_path))
    assert sorted(collect_tuples(items, "account", "cause")) == [
        (account, "purchase_type") for account in ACCOUNTS
    ]
    expected_rejects = [
        (account, reason)
        for account in ACCOUNTS
        for reason in ("bad_date", "missing_email")
    ]
    for table_path in (tmp_path / "rejects", tmp_path / "catch_up/rejects"):
        assert (
            read_stored_rows(table_path, "account", "reason"),
            get_parquet_writers(table_path),
        ) == (expected_rejects, TASK_PARQUET_WRITERS)


def test_both_catch_up_runs_parse_rows_within_jit_method_limit(
    spark, data_dir, method_limits
):
    settings_catch_up(spark, data_dir)
    assert method_limits == [8000, 8000]
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None


@pytest.mark.parametrize(
    "job", [weekly_run, weekly_run_rejects, weekly_run_resume, archive_replay]
)
def test_weekly_jobs_parse_rows_within_jit_method_limit(
    spark, data_dir, method_limits, job
):
    job(spark, data_dir)
    assert set(method_limits) == {8000}


def test_small_files_are_packed_into_shared_tasks(spark, tmp_path):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    for account in range(20 * n_cores):
        (tmp_path / f"account={account}").mkdir()
        (tmp_path / f"account={account}/status.csv").write_text("a,b")
    grid = read_csv_grid(str(tmp_path), list_files(session, str(tmp_path)))
    assert collect_tuples(grid, "cells") == [(["a", "b"],)] * 20 * n_cores
    assert len(grid.inputFiles()) <= 2 * n_cores


def test_in_task_reader_matches_spark_reader_for_ingested_transactions(
    spark, tmp_path, data_dir
):
    actual_df = ingest_transaction_reports(spark, data_dir, out=str(tmp_path))
    assert sorted(collect_tuples(actual_df, "account", "row_no")) == [
        (account, row_no) for account in ACCOUNTS for row_no in range(7)
    ]
    expected_df = spark.read.schema(actual_df.schema).parquet(
        str(tmp_path / "transactions")
    )
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
    assert (actual_df.inputFiles(), get_parquet_writers(tmp_path / "transactions")) == (
        [],
        TASK_PARQUET_WRITERS,
    )
