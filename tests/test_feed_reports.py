"""Tests for feed reports, using hand-computed expected rows. All names, addresses and figures are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from foliopost.plans.confirmations import audit, letters, merged, outbox
from foliopost.plans.insights import inflow
from foliopost.plans.insights.estimates import approx_heavy_clients
from foliopost.plans.ledger import review
from foliopost.plans.models.forecast import message_volume_forecast
from foliopost.plans.quality import clients as client_quality
from foliopost.plans.quality.bounces import undeliverable_clients
from foliopost.plans.quality.feed import (
    confirmation_funnel,
    unusual_purchases,
    weekly_window_gaps,
)
from foliopost.run import Run
from foliopost.streaming.confirmations import stream_overdue_confirmations
from foliopost.streaming.feed import stream_feed_health
from tests.rows import TEMPLATE_ROWS, client, purchase, sip
from tests.support import collect_tuples, write_tables

RUN = datetime(2024, 1, 22, 9)
WEEK = timedelta(days=7)
SECOND = timedelta(seconds=1)


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a helper that runs a job on the given rows and collects the selected columns as sorted tuples."""

    def run(job, columns, clients=(), sips=(), purchases=(), **extra_tables):
        tables = {
            "client_list": clients,
            "sip_register": sips,
            "fund_transactions": purchases,
            **extra_tables,
        }
        result = job(
            spark, write_tables(tmp_path, message_templates=TEMPLATE_ROWS, **tables)
        )
        return collect_tuples(result.select(*columns.split()).orderBy(*columns.split()))

    return run


def sent(product, ref_no, sent_at=RUN):
    return {"account": "007", "product": product, "ref_no": ref_no, "sent_at": sent_at}


def test_send_order_sorts_by_kind_then_item_count_then_position(run_job):
    clients = [client(n, str(n)) for n in (1, 2, 3)] + [
        client(4, "4", email=" "),
        client(5, "1", account="8"),
    ]
    sips = [
        sip(1, "1"),
        sip(2, "1"),
        sip(3, "3"),
        sip(4, "2"),
        sip(5, "4"),
        sip(6, "1", account="8"),
    ]
    purchases = [
        purchase(1, "2", "10000"),
        purchase(2, "2", "9999"),
        *map(purchase, (3, 4, 5), "133"),
    ]
    assert run_job(
        audit.dispatch_order,
        "account send_no kind ucc n_items",
        clients,
        sips,
        purchases,
    ) == [
        ("007", 1, "sip_single", "2", 1),
        ("007", 2, "sip_single", "3", 1),
        ("007", 3, "sip_digest", "1", 2),
        ("007", 4, "lumpsum", "3", 2),
        ("007", 5, "lumpsum", "1", 1),
        ("007", 6, "lumpsum", "2", 1),
        ("8", 1, "sip_single", "1", 1),
    ]


def test_cohorts_count_joined_rows_and_require_name_but_not_email(run_job):
    clients = [
        client(1, "1", email=None),
        client(2, "2"),
        client(3, "2"),
        client(4, "3", investor=" "),
    ]
    sips = [
        sip(1, "1", "22-01-2024 09:00"),
        sip(2, "1", "22-01-2024 09:00:01"),
        sip(3, "2"),
        sip(4, "3"),
    ]
    expected = [(1, 1, 1, "single"), (2, 3, 2, "multiple"), (3, 3, 2, "multiple")]
    assert (
        run_job(
            audit.sip_cohort_rows, "client_pos row_pos n_items cohort", clients, sips
        )
        == expected
    )


def test_distinct_investors_deduplicates_by_exact_name(run_job):
    contacts = [
        ("Pat", " "),
        ("Pat", "pat@example.com"),
        ("PAT", None),
        ("", "pat@example.com"),
    ]
    clients = [
        client(n, "1", investor=name, email=email)
        for n, (name, email) in enumerate(contacts)
    ]
    clients += [client(9, "2")]
    purchases = [
        purchase(1, "1", "9999.995"),
        purchase(2, "1"),
        purchase(3, "2", "9999.994"),
        purchase(4, "2", "5000"),
    ]
    expected = [("1", "PAT", False), ("1", "Pat", True)]
    assert (
        run_job(
            audit.distinct_investors,
            "ucc investor has_email",
            clients,
            purchases=purchases,
        )
        == expected
    )


def test_each_name_gets_one_message_addressed_from_its_last_row(run_job):
    names_by_code = {"9": "Pat", "1": "Pat", "5": "Pat ", " ": "Pat"}
    clients = [
        client(position, code, investor=name)
        for position, (code, name) in enumerate(names_by_code.items())
    ]
    sips = [
        sip(1, "1", scheme="A"),
        sip(3, "9", scheme="B"),
        sip(2, "9", scheme="C"),
        sip(4, "5"),
        sip(5, " "),
    ]
    assert run_job(
        letters.confirmations_by_name,
        "investor ucc to_address body_html n_codes",
        clients,
        sips,
    ) == [
        ("Pat", "1", "1@example.com", "Pat:[1 C 500][2 B 500][3 A 500].", 2),
        ("Pat ", "5", "5@example.com", "Pat :[1 Fund 500].", 1),
    ]


def test_merged_export_round_trip_preserves_leading_zeros_quotes_and_whitespace(
    run_job,
):
    clients = [client(1, "01", investor=' "Pat", Doe\\', email="")]
    purchases = [
        purchase(2, "01", None, scheme="two\nlines"),
        purchase(3, "01", "much"),
        purchase(4, "1"),
    ]
    columns = "row_pos account ucc investor email scheme amount submitted_at"
    assert run_job(
        merged.merged_export,
        columns,
        clients,
        [sip(1, "01", "15-01-2024 9:00")],
        purchases,
    ) == [
        (1, "007", "01", ' "Pat", Doe\\', None, "Fund", None, RUN - WEEK),
        (2, "007", "01", ' "Pat", Doe\\', None, "two\nlines", Decimal(0), None),
    ]


def test_late_row_updates_current_week_message_but_not_previous_week(run_job):
    arrivals = [("10-01-2024", RUN - WEEK), ("10-01-2024", RUN - WEEK + SECOND)]
    arrivals += [("18-01-2024", RUN), ("18-01-2024", RUN + WEEK)]
    sips = [
        sip(n, "1", date_str, received_at=received_at)
        for n, (date_str, received_at) in enumerate(arrivals)
    ] + [sip(9, "1", " ")]
    expected = [
        (date(2024, 1, 15), "sip_single", 1),
        (date(2024, 1, 22), "sip_digest", 2),
    ]
    assert (
        run_job(outbox.outbox_rerun, "as_of_date kind n_items", [client(1, "1")], sips)
        == expected
    )


def test_window_boundary_rows_are_processed_twice_and_late_rows_are_missed(run_job):
    sips = [
        sip(1, "1", "22-01-2024 09:00", received_at=RUN),
        sip(2, "1", received_at=RUN),
        sip(3, None, received_at=RUN + SECOND),
        sip(4, "1", ""),
    ]
    purchases = [
        purchase(n, "1", transaction_date="22-01-2024", received_at=RUN + n * SECOND)
        for n in (0, 1)
    ]
    expected = [("lumpsum", 0, 2), ("sip", 1, 2), ("sip", 3, 0)]
    assert (
        run_job(
            weekly_window_gaps, "product row_pos n_runs", sips=sips, purchases=purchases
        )
        == expected
    )


def test_purchase_is_outlier_at_ten_times_median_given_at_least_five_prior_purchases(
    run_job,
):
    amounts = ["1", "2000", "2000", "9000", "9000", "1", "", "-5"]
    history = [
        purchase(10 + n, "1", amount, transaction_date="17-01-2024")
        for n, amount in enumerate(amounts)
    ]
    purchases = [
        *history,
        purchase(1, "1", "20000"),
        purchase(2, "1", "19999.99"),
        purchase(3, "2"),
        purchase(4, " "),
    ]
    expected = [(1, 6, 2000, True), (2, 6, 2000, False), (3, 0, None, False)]
    assert (
        run_job(
            unusual_purchases,
            "order_no n_earlier usual_amount is_unusual",
            purchases=purchases,
        )
        == expected
    )


def test_scheme_ranking_uses_latest_record_per_order(run_job):
    backdated_update = purchase(
        9, "1", order_no=1, transaction_date="01-12-2023", received_at=RUN
    )
    purchases = [
        purchase(n, "1", scheme=name)
        for n, name in enumerate(["b", "Gone", " a", "C", "c ", " "])
    ]
    expected = [(1, "C", 2), (2, "A", 1), (3, "B", 1)]
    assert (
        run_job(
            inflow.top_schemes,
            "place scheme_key n_orders",
            purchases=[*purchases, backdated_update],
        )
        == expected
    )


def test_ledger_is_reconciled_per_item(run_job):
    purchases = [
        purchase(1, None),
        purchase(2, "1"),
        purchase(3, "1", "5", order_no=2),
        purchase(4, "1", "9999.99"),
    ]
    ledger = [
        sent("lumpsum", 2),
        sent("lumpsum", 2),
        sent("lumpsum", 4),
        sent("sip", 1),
        sent("sip", 2),
    ]
    columns = "product state n_items n_sends"
    tables = {"sips": [sip(1, "1")], "purchases": purchases}
    assert run_job(
        review.ledger_reconciliation, columns, sent_ledger=ledger, **tables
    ) == [
        ("lumpsum", "not_due", 1, 1),
        ("lumpsum", "repeated", 1, 2),
        ("lumpsum", "unsent", 1, 0),
        ("sip", "once", 1, 1),
        ("sip", "unknown", 1, 1),
    ]


def test_corrections_include_only_changes_after_last_confirmation(run_job):
    updates = [
        (1, "30000", RUN + SECOND),
        (2, "30000", RUN),
        (3, "20,000.00", RUN + SECOND),
        (4, " ", RUN + SECOND),
    ]
    purchases = [purchase(n, "1") for n, _, _ in updates]
    purchases += [
        purchase(10 + n, "1", amount, order_no=n, received_at=received_at)
        for n, amount, received_at in updates
    ]
    ledger = [
        sent("lumpsum", n, sent_at)
        for n, _, _ in updates
        for sent_at in (RUN - SECOND, RUN)
    ]
    tables = {"purchases": purchases, "sent_ledger": ledger}
    expected = [(1, 20000, 30000), (4, 20000, 0)]
    assert (
        run_job(
            review.confirmation_corrections,
            "ref_no told_amount current_amount",
            **tables,
        )
        == expected
    )


def test_confirmation_matches_row_within_one_week_before_or_after_arrival(run_job):
    received_at = RUN - WEEK
    sips = [sip(n, None, received_at=received_at) for n in range(1, 5)] + [
        sip(5, "1", received_at=received_at + SECOND)
    ]
    send_times = [received_at - WEEK, received_at - WEEK - SECOND, RUN, RUN + SECOND]
    ledger = [sent("sip", n, sent_at) for n, sent_at in enumerate(send_times, 1)] + [
        sent("lumpsum", 2)
    ]
    overdue = run_job(
        stream_overdue_confirmations, "ref_no deadline", sips=sips, sent_ledger=ledger
    )
    assert overdue == [(2, RUN), (4, RUN)]


def test_failing_since_is_first_failure_after_last_successful_delivery(run_job):
    review_time = RUN + WEEK
    smtp_responses = [
        ("1@example.com", RUN - 2 * WEEK, "550 unknown", None),
        ("1@example.com", RUN - WEEK, "250 ok", " "),
        (" 1@EXAMPLE.com", RUN - WEEK, "550 unknown", None),
        ("1@example.com", RUN, "451 busy", None),
        ("1@example.com", review_time, "250 ok", "mailbox full"),
        ("1@example.com", review_time + SECOND, "250 ok", None),
        ("busy@example.com", RUN, " 250 ok", None),
    ]
    response_columns = ("answer_id", "address", "valid_from", "reply", "bounce")
    rows = [
        dict(zip(response_columns, (response_id, *response)))
        for response_id, response in enumerate(smtp_responses)
    ]
    local_parts = {0: "old", 5: "busy", 6: ""}
    clients = [
        client(n, "1", investor=None, email=f"{local_part}@example.com")
        for n, local_part in local_parts.items()
    ]
    clients += [
        client(1, "1"),
        client(2, "2", email="1@example.com "),
        client(3, "3", email="busy@example.com"),
    ]
    columns = "ucc to_address outcome failing_since other_address"
    assert run_job(undeliverable_clients, columns, clients, mail_answers=rows) == [
        ("1", "1@example.com", "bounced", RUN - WEEK, "old@example.com"),
        ("2", "1@example.com", "bounced", RUN - WEEK, None),
    ]


def test_funnel_classifies_each_row_by_first_failed_check(run_job):
    clients = [
        client(1, "1"),
        client(2, "1"),
        client(3, "2", email=" "),
        client(4, "2", investor=""),
        client(5, " "),
    ]
    sips = [
        sip(1, "1", "15-01-2024 9:00"),
        sip(2, "1", "15-01-2024 8:59:59"),
        sip(3, " "),
        sip(4, "2"),
    ]
    purchases = [
        purchase(1, "1", "x", transaction_date=""),
        purchase(2, "1", "x", txn_type=None),
    ]
    purchases += [
        purchase(3, "1", txn_type=None),
        purchase(4, "9", ""),
        purchase(5, "1", "9,999.995"),
    ]
    assert run_job(
        confirmation_funnel, "product outcome n_rows", clients, sips, purchases
    ) == [
        *(
            ("lumpsum", outcome, 1)
            for outcome in (
                "bad_amount",
                "bad_date",
                "below_minimum",
                "confirmed",
                "other_type",
            )
        ),
        *(
            ("sip", outcome, 1)
            for outcome in ("confirmed", "no_client", "no_contact", "outside_week")
        ),
    ]


def test_run_summary_counts_duplicates_and_zero_fills_inactive_accounts(run_job):
    clients = [
        client(1, "1"),
        client(2, "1"),
        client(3, "2"),
        client(4, " "),
        client(5, "1", account="unlisted"),
    ]
    rows = [sip(1, "1"), sip(2, "2"), sip(3, " ")], [
        purchase(1, "1", "10000"),
        purchase(2, "2", "9999.99"),
    ]
    accounts = [
        {"account": account, "account_name": "Desk"} for account in ("007", "idle")
    ]
    columns = (
        "account n_clients n_sip_single n_sip_digest n_lumpsum n_both lumpsum_total"
    )
    actual = run_job(
        audit.account_run_summary,
        columns,
        clients,
        *rows,
        distributor_accounts=accounts,
    )
    assert actual == [("007", 2, 1, 1, 1, 1, 20000), ("idle", 0, 0, 0, 0, 0, 0)]


def test_client_code_is_suggested_only_for_unique_normalized_match(run_job):
    clients = [
        *map(client, range(5), ["007", "07", "0K1", "0K1", " "]),
        client(5, "9", account="other"),
    ]
    sips = list(map(sip, range(4), ["7", "7", " ", "00"]))
    purchases = list(map(purchase, range(3), [" k1", "7", "9"]))
    columns = "ucc n_sips n_transactions n_candidates suggested_ucc"
    actual = run_job(
        client_quality.unmatched_client_codes, columns, clients, sips, purchases
    )
    assert actual == [
        (" k1", 0, 1, 1, "0K1"),
        ("00", 1, 0, 0, None),
        ("7", 2, 1, 2, None),
        ("9", 0, 1, 0, None),
    ]


def test_duplicate_clients_report_last_email_even_if_blank(run_job):
    clients = [
        client(1, "1"),
        client(2, "1", investor="CLIENT 1"),
        client(9, "1", investor=" ", email=" "),
    ]
    clients += map(client, range(3, 8), ["2", "2", " ", " ", "3"])
    rows = [sip(1, "1", "22-01-2024 9:00"), sip(2, "1", "22-01-2024 9:01")], [
        purchase(1, "1", "10000")
    ]
    columns = "ucc n_rows n_names n_emails last_email n_due n_surplus"
    actual = run_job(client_quality.duplicate_client_keys, columns, clients, *rows)
    assert actual == [("1", 3, 2, 1, " ", 2, 4), ("2", 2, 1, 1, "2@example.com", 0, 0)]


def test_name_collision_exposes_data_to_last_client_with_an_item(run_job):
    emails = [
        "own@example.com",
        " PAT@example.com",
        "pat@example.com",
        " ",
        "early@example.com",
    ]
    clients = [
        client(n, str(n), investor="Pat", email=email) for n, email in enumerate(emails)
    ]
    sips = [*map(sip, range(5), "00123"), sip(5, "4", "15-01-2024 8:59")]
    actual = run_job(
        client_quality.namesake_exposure,
        "ucc recipient_ucc own_email n_items same_mailbox",
        clients,
        sips,
    )
    assert actual == [("0", "2", emails[0], 2, False), ("1", "2", emails[1], 1, True)]


def test_holder_names_are_compared_with_last_non_blank_client_name(run_job):
    clients = [
        client(n, "1", investor=name)
        for n, name in enumerate(["Old Name", "Ann Amy Lee", " "])
    ]
    names = [
        " ann  AMY lee",
        "Amy Ann Lee",
        "A Lee",
        "Ann Amy Lee Amy",
        "Old Name",
        " ",
    ]
    purchases = [purchase(n, "1", investor=name) for n, name in enumerate(names)]
    actual = run_job(
        client_quality.holder_name_mismatches,
        "row_pos mismatch",
        clients,
        purchases=purchases,
    )
    assert actual == [
        (1, "reordered"),
        (2, "abbreviated"),
        (3, "different"),
        (4, "different"),
    ]


def test_email_counts_as_shared_only_with_another_non_blank_code(run_job):
    emails = [
        "a@example.com",
        " A@Example.com",
        *["b@example.com"] * 3,
        "dotless@example",
        " ",
    ]
    clients = [
        client(n, code, email=email)
        for n, (code, email) in enumerate(zip("1233 45", emails))
    ]
    columns = "n_rows n_blank_code n_blank_name n_blank_email n_malformed n_shared n_reachable"
    actual = run_job(
        client_quality.client_contact_quality,
        columns,
        [*clients, client(7, "6", investor=None)],
    )
    assert actual == [(8, 1, 1, 1, 1, 2, 4)]


def test_confirmation_delay_is_measured_from_first_arrival_to_first_send(run_job):
    delays = [-SECOND / 2, WEEK, WEEK, WEEK + SECOND, 9 * WEEK]
    purchases = [
        purchase(n, None, received_at=RUN - delay) for n, delay in enumerate(delays)
    ]
    rows = [sip(0, "1", received_at=RUN + SECOND / 2)], [
        *purchases,
        purchase(9, "1", order_no=3, received_at=RUN),
    ]
    ledger = [
        *(sent("lumpsum", n) for n in range(4)),
        sent("lumpsum", 1, RUN + WEEK),
        sent("sip", 0),
    ]
    columns = "product n_items p50_seconds p95_seconds max_seconds n_over_week"
    actual = run_job(review.confirmation_delay, columns, [], *rows, sent_ledger=ledger)
    assert actual == [
        ("lumpsum", 4, 604800, 604801, 604801, 1),
        ("sip", 1, -1, -1, -1, 0),
    ]


def test_thresholds_are_inclusive_and_week_of_blank_amounts_is_zero_filled(run_job):
    purchases = [
        purchase(1, "1", "5000", transaction_date="15-01-2024"),
        purchase(2, "1", "1000"),
        purchase(3, "2"),
    ]
    purchases.append(purchase(4, "1", " ", transaction_date="14-01-2024 23:59"))
    clients = [client(1, "1"), client(2, "1")]
    columns = "week_start minimum n_messages n_items total"
    actual = run_job(
        inflow.threshold_sensitivity, columns, clients, purchases=purchases
    )
    expected_nonzero = [
        (date(2024, 1, 15), 1000, 1, 4, 12000),
        (date(2024, 1, 15), 5000, 1, 2, 10000),
    ]
    assert (
        len(actual) == 12
        and [row for row in actual if row[2:] != (0, 0, 0)] == expected_nonzero
    )


def test_sensitivity_accepts_unsorted_thresholds_counts_duplicates_and_skips_null_keys(
    run_job,
):
    job = partial(inflow.threshold_sensitivity, minimums=(500, 0, 9000, 100, 700))
    columns = "minimum n_messages n_items total"
    assert run_job(job, columns) == []
    clients = [
        client(1, "1"),
        client(1, "1"),
        client(2, "1", investor="Other"),
        client(3, "2"),
    ]
    clients += [
        client(4, "3", email=None),
        client(5, None),
        client(6, "1", account=None),
    ]
    purchases = list(
        map(
            purchase,
            range(7),
            "1112223",
            ["100", "800", "-5", None, "499.99", "x", "9000"],
        )
    )
    purchases += [
        purchase(7, None),
        purchase(8, "1", account=None),
        purchase(9, "1", transaction_date=None),
    ]
    assert run_job(job, columns, clients, purchases=purchases * 2) == [
        (0, 3, 16, Decimal("6399.98")),
        (100, 3, 14, Decimal("6399.98")),
        (500, 2, 6, 4800),
        (700, 2, 6, 4800),
        (9000, 0, 0, 0),
    ]


def test_split_purchases_reach_threshold_only_in_aggregate(run_job):
    purchases = [
        purchase(1, "1"),
        purchase(2, "1", "9999.99", order_no=1),
        purchase(3, "1", "0.01", scheme=" "),
    ]
    purchases += map(
        purchase,
        range(4, 11),
        "12233  ",
        ["", "10000", "1", "5000", "4999.99", "6000", "6000"],
    )
    actual = run_job(
        inflow.split_purchases,
        "ucc n_orders total largest n_schemes",
        purchases=purchases,
    )
    assert actual == [("1", 2, 10000, Decimal("9999.99"), 1)]


def test_split_purchases_handle_nulls_and_duplicate_rows(run_job):
    columns = "account n_orders total largest n_schemes"
    assert run_job(inflow.split_purchases, columns) == []
    purchases = [
        purchase(n, "1", "4000", scheme=scheme)
        for n, scheme in enumerate(["Fund", "Fund", "fund", None])
    ]
    purchases += [
        purchase(4, "1", None),
        purchase(5, "1", transaction_date=None),
        purchase(6, "1", txn_type=None),
    ]
    purchases += [purchase(7, "1", order_no=None), purchase(8, "1", "1", order_no=None)]
    purchases += [purchase(n, None, "6000") for n in (9, 10)]
    purchases += [purchase(n, "1", "6000", account=None, scheme=None) for n in (11, 12)]
    actual = run_job(inflow.split_purchases, columns, purchases=purchases * 2)
    assert actual == [(None, 2, 12000, 6000, 0), ("007", 5, 16001, 4000, 2)]


@pytest.mark.parametrize("minimum", ["99.51", "99.501"])
def test_split_purchases_exclude_week_when_one_order_meets_fractional_threshold(
    run_job, minimum
):
    purchases = list(
        map(purchase, range(6), "112233", ["99.50", "1", "99.51", "1", "5000", "1"])
    )
    job = partial(inflow.split_purchases, run=Run(RUN, minimum=Decimal(minimum)))
    assert run_job(job, "ucc total largest", purchases=purchases) == [
        ("1", Decimal("100.50"), Decimal("99.50"))
    ]


def test_reminders_cover_next_seven_days_using_latest_sip_records(run_job):
    sip_starts = [
        ("22-01-2024 23:59", "1"),
        ("23-01-2024", "20"),
        ("29-01-2024 23:59", " "),
        ("30-01-2024", "300"),
    ]
    sip_starts += [("25-01-2024", "unreadable"), ("25-01-2024", "4000")]
    sips = [
        sip(n, "1", start_date=start, installment_amt=amount)
        for n, (start, amount) in enumerate(sip_starts)
    ]
    sips.append(sip(9, "1", reg_no=5, start_date="25-01-2024", status="Cancelled"))
    clients = [
        client(1, "1"),
        client(2, "1", email="new@example.com"),
        client(3, "1", email=""),
    ]
    actual = run_job(
        inflow.sip_start_reminders,
        "to_address n_plans first_start total_instalment",
        clients,
        sips,
    )
    assert actual == [("new@example.com", 3, date(2024, 1, 23), 20)]


def test_client_with_one_percent_of_rows_is_heavy_hitter(run_job):
    codes = ["a"] * 3 + ["b"] * 3 + [" "] * 50 + list(map(str, range(294)))
    actual = run_job(
        approx_heavy_clients,
        "ucc est_rows account_rows",
        purchases=list(map(purchase, range(350), codes)),
    )
    assert actual == [("a", 3, 300), ("b", 3, 300)]


def test_forecast_includes_empty_weeks_and_is_clamped_at_zero(run_job):
    dates = ["15-01-2024", "21-01-2024 23:59", "21-01-2024", "22-01-2024", "05-11-2023"]
    rows = list(map(sip, range(5), "11 23", dates)), [
        purchase(1, "1", "10000", transaction_date="06-11-2023")
    ]
    lumpsum_forecast, sip_forecast = run_job(
        message_volume_forecast, "product slope intercept forecast", [], *rows
    )
    assert lumpsum_forecast[1:] == pytest.approx((-1 / 22, 7 / 22, 0)) and sip_forecast[
        1:
    ] == pytest.approx((1 / 22, -3 / 22, 8 / 22))


def test_row_is_late_from_second_day_and_can_fail_multiple_checks(run_job):
    purchases = [
        purchase(1, "1", " ", transaction_date="17-01-2024"),
        purchase(2, " ", "x", transaction_date=None),
    ]
    purchases.append(purchase(3, "1", transaction_date="16-01-2024 23:59"))
    clients = list(map(client, range(3), "11 "))
    columns = "product n_rows n_bad_date n_bad_amount n_no_client n_late"
    actual = run_job(
        stream_feed_health,
        columns,
        clients,
        [sip(1, "2", installment_amt="x")],
        purchases,
    )
    assert actual == [("lumpsum", 3, 1, 1, 1, 1), ("sip", 1, 0, 1, 1, 0)]
