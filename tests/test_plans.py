"""Tests for query plan properties that affect performance at scale."""

import re

import pytest

from foliopost.operators.messages import get_run_items
from foliopost.plans.confirmations.letters import lumpsum_confirmations
from foliopost.plans.downloads.files import file_catalog, latest_files
from foliopost.plans.downloads.ingest import (
    ingest_client_reports,
    ingest_sip_reports,
    ingest_transaction_reports,
)
from foliopost.plans.insights.inflow import (
    CANDIDATE_MIN_AMOUNTS,
    split_purchases,
    threshold_sensitivity,
)
from foliopost.plans.ledger.catch_up import sent_ledger_merge
from foliopost.plans.weekly.job import weekly_run
from foliopost.run import DEFAULT_RUN
from foliopost.sources.feed import read_feed
from tests.rows import client, purchase
from tests.support import (
    executed_plans,
    get_final_plan,
    measure_shuffle_bytes,
    write_tables,
)


def test_run_items_prune_columns_push_down_filters_and_parse_dates_once(
    many_tasks, samples
):
    items = get_run_items(read_feed(many_tasks, str(samples / "sf0.001")), DEFAULT_RUN)
    plan = get_final_plan(
        items.filter("product = 'lumpsum'").select("investor", "scheme", "amount_text")
    )
    scans = {
        re.search(r"(\w+)\.parquet", line)[1]: line
        for line in plan.splitlines()
        if "FileScan" in line
    }
    assert plan.count("FileScan") == 2 and set(scans) == {
        "client_list",
        "fund_transactions",
    }
    pushed_filters = scans["fund_transactions"].partition("PushedFilters")[2]
    assert (
        "(txn_type,Purchase (PIP))" in pushed_filters
        and "StringContains(transaction_date,1-2024)" in pushed_filters
    )
    assert (
        "investor" not in scans["fund_transactions"]
        and "mobile" not in scans["client_list"]
    )
    assert plan.count("find_in_set") == 1
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


def test_lumpsum_confirmations_counts_on_pruned_columns_then_collects_items_in_one_plan(
    many_tasks, samples
):
    with executed_plans(many_tasks) as plans:
        lumpsum_confirmations(many_tasks, str(samples / "sf0.001")).collect()
    count_plan, collect_plan = (plan for plan in plans if "fund_transactions" in plan)
    assert not re.search("scheme|find_in_set|collect_list", count_plan)
    assert (
        len(re.findall("^Exchange", collect_plan, re.MULTILINE)) == 3
        and "ExistingRDD" not in collect_plan
    )
    assert not any(re.search("InsertInto|Python|Cartesian", plan) for plan in plans)


@pytest.mark.parametrize(
    "job",
    [weekly_run, ingest_client_reports, ingest_sip_reports, ingest_transaction_reports],
)
def test_archive_is_scanned_once_and_dates_are_parsed_in_one_query(
    many_tasks, samples, job
):
    with executed_plans(many_tasks) as plans:
        job(many_tasks, str(samples / "sf0.001")).collect()
    assert (
        len(re.findall("^Scan .*report_rows.parquet", "\n".join(plans), re.MULTILINE))
        == 1
    )
    assert sum("find_in_set" in plan for plan in plans) <= 1


def test_file_catalog_does_not_read_file_contents(many_tasks, samples):
    assert "content" not in get_final_plan(
        file_catalog(many_tasks, str(samples / "sf0.001"))
    )


def test_latest_files_applies_window_group_limit_before_shuffle(many_tasks, samples):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(latest_files(many_tasks, str(samples / "sf0.001"))),
    )


def test_ledger_merge_drops_existing_items_and_prunes_columns_before_client_join(
    many_tasks, samples
):
    with executed_plans(many_tasks) as plans:
        sent_ledger_merge(many_tasks, str(samples / "sf0.001"))
    (selection_plan,) = (plan for plan in plans if "client_list" in plan)
    first_join, second_join = re.findall(
        "^SortMergeJoin.*", selection_plan, re.MULTILINE
    )
    assert "ref_no" in first_join and "ucc" in second_join
    assert not re.search("(mobile|status)#", selection_plan)
    assert (
        len(re.findall("^Scan .*sent_ledger.parquet", "\n".join(plans), re.MULTILINE))
        == 1
    )


def test_split_purchases_shuffle_size_is_independent_of_large_order_schemes(
    many_tasks, tmp_path
):
    def get_shuffle_bytes(n_schemes):
        purchases = [
            purchase(n, "1", scheme=f"Fund {n % n_schemes:03}") for n in range(200)
        ]
        data_dir = write_tables(tmp_path / str(n_schemes), fund_transactions=purchases)
        return measure_shuffle_bytes(split_purchases(many_tasks, data_dir))

    assert get_shuffle_bytes(200) == get_shuffle_bytes(1) > 0


def test_more_candidate_thresholds_do_not_increase_shuffle_size_per_client(
    many_tasks, tmp_path
):
    clients, purchases = (
        [make_row(n, str(n)) for n in range(1000)] for make_row in (client, purchase)
    )
    data_dir = write_tables(tmp_path, client_list=clients, fund_transactions=purchases)
    single_df, multi_df = (
        threshold_sensitivity(many_tasks, data_dir, thresholds)
        for thresholds in ([1000], CANDIDATE_MIN_AMOUNTS)
    )
    assert measure_shuffle_bytes(multi_df) < 1.1 * measure_shuffle_bytes(single_df)


def test_purchases_are_aggregated_per_client_before_thresholds_are_applied(
    many_tasks, tmp_path
):
    def get_shuffle_bytes(n_orders):
        purchases = [purchase(n, "1", str(20000 + n)) for n in range(n_orders)]
        data_dir = write_tables(
            tmp_path / str(n_orders),
            client_list=[client(1, "1")],
            fund_transactions=purchases,
        )
        return measure_shuffle_bytes(threshold_sensitivity(many_tasks, data_dir))

    assert get_shuffle_bytes(1000) == get_shuffle_bytes(1) > 0
