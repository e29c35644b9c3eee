"""Tests for confirmation recipient and content rules. All clients and addresses are synthetic."""

from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import size

from foliopost.layouts import PURCHASE
from foliopost.operators import digests
from foliopost.operators.messages import MESSAGE_KEYS, compose_messages, get_run_items
from foliopost.operators.selection import fill_nulls
from foliopost.plans.confirmations import audit, letters, merged, outbox
from foliopost.plans.stages.grouping import collect_items
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sources.feed import read_feed
from foliopost.sources.tables import read_templates
from foliopost.streaming.confirmations import stream_weekly_digests
from tests.rows import TEMPLATE_ROWS, TEMPLATES, client, purchase, sip
from tests.support import get_parquet_mtimes, collect_tuples, write_tables


def feed(data_dir, clients=(), sips=(), purchases=()):
    tables = {
        "client_list": clients,
        "sip_register": sips,
        "fund_transactions": purchases,
    }
    return write_tables(data_dir, message_templates=TEMPLATE_ROWS, **tables)


def test_lumpsum_eligibility_is_checked_per_purchase_within_account(spark, tmp_path):
    clients = [
        client(1, "1"),
        client(2, "2"),
        client(3, "1", account="8"),
        client(4, " "),
        client(5, None),
    ]
    purchases = [
        purchase(1, "1", "1,25,000.50", transaction_date="22-01-2024 23:00"),
        purchase(2, "1", "9,999.99"),
        purchase(3, "1", "10000", transaction_date="15-01-2024"),
        purchase(4, "1", txn_type=PURCHASE + " "),
        *(
            purchase(5, "2", "6000"),
            purchase(6, "2", "6000"),
            purchase(7, " "),
            purchase(8, None),
            purchase(9, "01"),
        ),
    ]
    result = letters.lumpsum_confirmations(
        spark, feed(tmp_path, clients, purchases=purchases)
    )
    expected_body = "Client 1:[1 Fund 125,000.50][2 Fund 10,000.00]."
    assert collect_tuples(result, "account", "ucc", "body_html") == [
        ("007", "1", expected_body)
    ]


def test_duplicate_client_gets_digest_at_latest_address(spark, tmp_path):
    clients = [
        client(9, "1", email="later@example.com"),
        client(2, "1"),
        client(3, "2"),
    ]
    sips = [
        sip(1, "1", "15-01-2024 09:00"),
        sip(2, "2", "22-01-2024 09:00"),
        sip(3, "2", "15-01-2024"),
    ]
    data_dir = feed(tmp_path, clients, sips)
    columns = ("ucc", "to_address", "n_items", "client_pos")
    assert collect_tuples(
        letters.sip_digest_confirmations(spark, data_dir), *columns
    ) == [("1", "later@example.com", 2, 2)]
    assert collect_tuples(
        letters.sip_single_confirmations(spark, data_dir), *columns
    ) == [("2", "2@example.com", 1, 3)]


def test_only_first_row_can_be_placeholder(spark, tmp_path):
    purchases = [purchase(5, "1", None), purchase(6, "1", "7"), purchase(1, "2", "0")]
    result = merged.drop_placeholder(
        spark, feed(tmp_path, [client(1, "1"), client(2, "2")], purchases=purchases)
    )
    assert sorted(collect_tuples(result, "row_pos")) == [(1,), (6,)]


@pytest.fixture
def giant(tmp_path, monkeypatch):
    """Write a feed with a duplicated client whose purchases span several chunks."""
    monkeypatch.setattr(digests, "CHUNK_ITEMS", 700)
    positions = range(0, 10**12, 5 * 10**8)
    purchases = [
        purchase(position, "1", scheme=str(position))
        for position in reversed(positions)
    ]
    clients = [
        client(1, "1"),
        client(1 << 20, "1", email="later@example.com"),
        client(2, "2"),
    ]
    return feed(tmp_path, clients, purchases=[*purchases, purchase(1, "2")]), [
        *positions,
        *positions,
    ]


def lines(positions):
    return [
        f"[{item_no} {position} 20,000.00]"
        for item_no, position in enumerate(positions, 1)
    ]


def test_large_digest_is_complete_and_ordered(many_tasks, giant):
    data_dir, positions = giant
    messages_df = letters.lumpsum_confirmations(many_tasks, data_dir)
    assert sorted(
        collect_tuples(messages_df, "client_pos", "to_address", "n_items", "body_html")
    ) == [
        (1, "later@example.com", 4000, "Client 1:" + "".join(lines(positions)) + "."),
        (2, "2@example.com", 1, "Client 2:[1 Fund 20,000.00]."),
    ]
    numbered_df = audit.number_items(many_tasks, data_dir).filter("ucc = '1'")
    assert sorted(collect_tuples(numbered_df, "item_no", "row_pos")) == list(
        enumerate(positions, 1)
    )


def test_large_digest_is_aggregated_in_bounded_chunks(many_tasks, giant):
    chunks_df = digests.collect_items(
        get_run_items(read_feed(many_tasks, giant[0]), DEFAULT_RUN),
        MESSAGE_KEYS,
        ["scheme"],
    )
    assert sorted(collect_tuples(chunks_df.select(size("items")))) == [
        (1,),
        (500,),
        *[(700,)] * 5,
    ]


def test_digest_with_hundreds_of_chunks_produces_one_message(
    many_tasks, giant, monkeypatch
):
    monkeypatch.setattr(digests, "CHUNK_ITEMS", 10)
    data_dir, positions = giant
    messages_df = outbox.outbox_write(many_tasks, data_dir).filter("ucc = '1'")
    message_id = sha256(b"007:1:Client 1:lumpsum:2024-01-22").hexdigest()
    assert collect_tuples(
        messages_df, "message_id", "to_address", "n_items", "client_pos", "body_html"
    ) == [
        (
            message_id,
            "later@example.com",
            4000,
            1,
            f"Client 1:{''.join(lines(positions))}.",
        )
    ]
    weekly_df = stream_weekly_digests(many_tasks, data_dir).filter("ucc = '1'")
    assert collect_tuples(weekly_df, "n_items", "row_list") == [
        (4000, ",".join(map(str, positions)))
    ]
    assert collect_tuples(
        collect_items(many_tasks, data_dir).filter("ucc = '1'"), "row_positions"
    ) == [(positions,)]


def test_oversized_body_raises_with_message_key_unless_paginated(
    many_tasks, giant, monkeypatch
):
    monkeypatch.setattr(digests, "MAX_TEXT_BYTES", 50_000)
    with pytest.raises(
        SparkRuntimeException,
        match='"ucc":"1".*too long for one message; set max_items',
    ):
        letters.lumpsum_confirmations(many_tasks, giant[0]).collect()
    assert (
        letters.lumpsum_confirmations(
            many_tasks, giant[0], replace(DEFAULT_RUN, max_items=1000)
        ).count()
        == 5
    )


def test_pagination_includes_each_item_exactly_once(many_tasks, giant):
    data_dir, positions = giant
    pages_df = compose_messages(
        get_run_items(read_feed(many_tasks, data_dir), DEFAULT_RUN),
        TEMPLATES,
        max_items=900,
    )
    expected = [
        f"Client 1:{''.join(lines(positions)[start : start + 900])}."
        for start in range(0, 4000, 900)
    ]
    assert sorted(
        collect_tuples(pages_df.filter("ucc = '1'"), "part", "body_html")
    ) == list(enumerate(expected, 1))


def test_outbox_respects_run_config(spark, tmp_path):
    purchases = [
        purchase(n, "1", "600", transaction_date="02-01-2024") for n in range(3)
    ] + [purchase(7, "1", "much")]
    data_dir = feed(tmp_path / "in", [client(1, "1")], purchases=purchases)
    output_dir = tmp_path / "out"
    run = replace(DEFAULT_RUN, days=20, minimum=Decimal(600), max_items=2)
    result = outbox.outbox_write(spark, data_dir, run, str(output_dir))
    assert sorted(collect_tuples(result, "part", "n_items")) == [(1, 2), (2, 1)]
    assert len(set(collect_tuples(result, "message_id"))) == 2
    assert collect_tuples(
        spark.read.parquet(str(output_dir / "rejects")), "row_pos", "reason"
    ) == [(7, "bad_amount")]


def test_rerun_fully_overwrites_only_its_date_partition(spark, tmp_path):
    clients = [client(1, "1"), client(2, "1", account="8")]
    output_dir = tmp_path / "out"
    initial_dir = feed(
        tmp_path / "before",
        clients,
        [sip(1, "1", "10-01-2024"), sip(2, "1"), sip(3, "1", account="8")],
    )
    merged.merged_sip_export(
        spark, initial_dir, DEFAULT_RUN.shifted(-1), str(output_dir)
    )
    previous_week_mtimes = get_parquet_mtimes(output_dir)
    merged.merged_sip_export(spark, initial_dir, DEFAULT_RUN, str(output_dir))
    rerun_df = merged.merged_sip_export(
        spark,
        feed(tmp_path / "after", clients, [sip(4, "1")]),
        DEFAULT_RUN,
        str(output_dir),
    )
    assert collect_tuples(rerun_df, "account", "row_pos") == [("007", 4)]
    assert (
        previous_week_mtimes
        and previous_week_mtimes.items() <= get_parquet_mtimes(output_dir).items()
    )


def test_backfill_overwrites_only_weeks_in_input(spark, tmp_path):
    clients = [client(1, "1"), client(2, "1", account="a/8 +")]
    output_dir = str(tmp_path / "out")
    initial_dir = feed(
        tmp_path / "before",
        clients,
        [sip(1, "1", "14-01-2024"), sip(2, "1"), sip(3, "1", account="a/8 +")],
    )
    outbox.weekly_backfill(spark, initial_dir, out=output_dir)
    rerun_df = outbox.weekly_backfill(
        spark,
        feed(tmp_path / "after", clients, [sip(2, "1"), sip(4, "1")]),
        out=output_dir,
    )
    expected = [(date(2024, 1, 8), "007", 1), (date(2024, 1, 15), "007", 2)]
    assert (
        sorted(collect_tuples(rerun_df, "week_start", "account", "n_items")) == expected
    )


def test_missing_template_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="one message template for each"):
        read_templates(
            spark, write_tables(tmp_path, message_templates=TEMPLATE_ROWS[:2])
        )


def test_run_rejects_timezone_zero_lookback_and_incomplete_date_format():
    with pytest.raises(ValueError, match="zone"):
        Run(datetime(2024, 1, 22, tzinfo=timezone.utc))
    with pytest.raises(ValueError, match="at least one day"):
        Run(datetime(2024, 1, 22), days=0)
    with pytest.raises(ValueError, match="a date format needs"):
        Run(datetime(2024, 1, 22), date_formats=("d-M",))


def test_date_formats_and_purchase_types_are_configurable(spark, tmp_path):
    dates = [
        "18.1.2024",
        " 2024-01-19 9:30",
        "Jan 20, 24",
        "18-01-2024",
        "18x1x2024",
        "31.2.2024",
        "2024-1-19",
    ]
    purchases = [
        purchase(n, "1", transaction_date=date_str, txn_type="Switch In")
        for n, date_str in enumerate(dates)
    ]
    data_dir = feed(
        tmp_path,
        [client(1, "1")],
        purchases=[*purchases, purchase(9, "1", transaction_date=dates[0])],
    )
    run = replace(
        DEFAULT_RUN,
        date_formats=("d.M.yyyy", "yyyy-MM-dd", "MMM d, yy"),
        purchase_types=("Switch In",),
    )
    assert sorted(
        collect_tuples(audit.number_items(spark, data_dir, run), "row_pos")
    ) == [(0,), (1,), (2,)]


def test_fill_nulls_preserves_column_types(spark):
    df = spark.createDataFrame(
        [(None, None, None)], "amount decimal(18,2), day date, name string"
    )
    filled_df = fill_nulls(df, {"amount": 0, "day": date(2024, 1, 1)})
    assert filled_df.dtypes == df.dtypes
    assert collect_tuples(filled_df) == [(Decimal(0), date(2024, 1, 1), None)]
