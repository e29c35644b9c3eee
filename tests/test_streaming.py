"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries or where a failure occurs."""

import random
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from foliopost.jobs import discover_jobs
from foliopost.specs import spec_file, spec_sql
from foliopost.streaming.confirmations import stream_incremental_outbox
from foliopost.streaming.feed import stream_client_upsert, stream_purchase_sessions
from tests.awkward import generate_edge_case_tables
from tests.rows import TEMPLATE_ROWS, client, purchase
from tests.support import (
    assert_same_rows,
    failing_write,
    run_query,
    run_sql,
    submit_jobs,
    read_stored_rows,
    collect_tuples,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
NUM_INPUT_BATCHES = 3


def feed_in_pieces(spark, job, folder):
    """Write the input in random batches, restarting the stream for each, and force a replay of the second batch."""
    tables = generate_edge_case_tables(seed=3)
    rng = random.Random(4)
    for rows in tables.values():
        rng.shuffle(rows)
    static_tables = (
        {}
        if job is stream_client_upsert
        else {"client_list": tables.pop("client_list")}
    )
    data_dir = write_tables(
        folder / "in", message_templates=TEMPLATE_ROWS, **static_tables
    )
    out = folder / "out"
    for batch_id in range(NUM_INPUT_BATCHES):
        write_tables(
            folder / "in",
            **{name: rows[batch_id::NUM_INPUT_BATCHES] for name, rows in tables.items()}
        )
        result = job(spark, data_dir, out=str(out))
        if batch_id == 1:
            # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
            (commit_file,) = out.glob("*/checkpoint/commits/1")
            commit_file.unlink()
            commit_file.with_name(".1.crc").unlink(missing_ok=True)
    return result.toArrow(), data_dir, out


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    job_runners = {
        name: partial(feed_in_pieces, spark, job, tmp_path_factory.mktemp(name))
        for name, job in STREAMING_JOBS.items()
    }
    return submit_jobs(job_runners)


@pytest.mark.parametrize(
    "name", [name for name, job in STREAMING_JOBS.items() if spec_file(job).exists()]
)
def test_stream_matches_sql_spec_regardless_of_batching_order_and_replays(
    finished, name
):
    result, data_dir, out = finished[name].result()
    assert len(list(out.glob("*/checkpoint/commits/[0-9]"))) == NUM_INPUT_BATCHES
    assert_same_rows(result, run_sql(spec_sql(STREAMING_JOBS[name]), data_dir))


def test_each_item_is_in_exactly_one_stored_message(finished):
    result, data_dir, out = finished["stream_incremental_outbox"].result()
    items_sql = """
        SELECT DISTINCT account, ucc, product, ref_no, investor, email AS to_address
        FROM due JOIN contacts USING (account, ucc)"""
    assert sorted(collect_tuples(result.drop_columns("message_id"))) == sorted(
        run_query(items_sql, data_dir)
    )
    item_counts = Counter(collect_tuples(result, "message_id", "account", "ucc"))
    messages = read_stored_rows(
        out / "incremental_outbox/outbox", "message_id", "account", "ucc", "n_items"
    )
    assert messages == sorted(
        (*message_key, n_items) for message_key, n_items in item_counts.items()
    )
    assert (
        len(set(collect_tuples(result, "message_id", "product")))
        == len(set(collect_tuples(result, "message_id")))
        == len(messages)
    )


def test_blank_codes_are_quarantined_once(finished):
    _, data_dir, out = finished["stream_client_upsert"].result()
    blank_code_rows = run_query(
        "SELECT client_pos FROM client_list ANTI JOIN clients USING (client_pos)",
        data_dir,
    )
    assert read_stored_rows(out / "client_contacts/quarantine", "client_pos") == sorted(
        blank_code_rows
    )


def test_invalid_files_are_quarantined_once(finished):
    _, data_dir, out = finished["stream_report_ingest"].result()
    invalid_files = run_query(
        "SELECT path FROM sheets WHERE format = 'csv' AND NOT is_sound", data_dir
    )
    assert invalid_files and read_stored_rows(
        out / "report_ingest/quarantine", "path"
    ) == sorted(invalid_files)


def test_failure_between_table_writes_does_not_duplicate_messages(spark, tmp_path):
    write_tables(
        tmp_path / "in", client_list=[client(1, "1")], message_templates=TEMPLATE_ROWS
    )
    data_dir = write_tables(tmp_path / "in", fund_transactions=[purchase(1, "1")])
    run_stream = partial(stream_incremental_outbox, spark, data_dir, out=str(tmp_path))
    with failing_write("confirmed", when="before"), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    write_tables(
        tmp_path / "in",
        fund_transactions=[purchase(2, "1", order_no=1), purchase(3, "1", "30000")],
    )
    assert sorted(collect_tuples(run_stream(), "ref_no")) == [(1,), (3,)]
    bodies = read_stored_rows(tmp_path / "incremental_outbox/outbox", "body_html")
    assert bodies == [
        ("Client 1:[1 Fund 20,000.00].",),
        ("Client 1:[1 Fund 30,000.00].",),
    ]


def test_late_purchase_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*seconds):
        rows = [
            purchase(
                second, "1", received_at=datetime(2024, 1, 18) + timedelta(0, second)
            )
            for second in seconds
        ]
        data_dir = write_tables(tmp_path / "in", fund_transactions=rows)
        sessions = stream_purchase_sessions(spark, data_dir, out=str(tmp_path))
        return [
            n_items
            for _, n_items in sorted(collect_tuples(sessions, "first_at", "n_items"))
        ]

    assert ingest_and_get_session_sizes(0, 3600, 5401) == [1, 1, 1]
    assert ingest_and_get_session_sizes(1800) == [3, 1]


def test_large_batch_for_one_client_is_split_into_multiple_messages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("foliopost.operators.digests.CHUNK_ITEMS", 700)
    tables = {
        "client_list": [client(1, "1")],
        "fund_transactions": [purchase(n, "1") for n in range(2500)],
    }
    items = stream_incremental_outbox(
        spark, write_tables(tmp_path, message_templates=TEMPLATE_ROWS, **tables)
    )
    ref_nos, message_ids = zip(*sorted(collect_tuples(items, "ref_no", "message_id")))
    assert ref_nos == tuple(range(2500))
    assert list(Counter(message_ids).values()) == [1000, 1000, 500]
