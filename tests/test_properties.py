"""Property-based tests comparing confirmations for generated feeds with a pure Python reference model."""

from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from foliopost.book import ReportTables
from foliopost.operators.messages import (
    MESSAGE_KEYS,
    compose_messages,
    count_messages,
    get_run_items,
)
from foliopost.operators.selection import get_due_rows
from foliopost.run import DEFAULT_RUN
from foliopost.sources.feed import read_feed
from tests.rows import TEMPLATES, client, purchase, sip
from tests.support import collect_tuples, write_tables

CLIENT_CODES = st.sampled_from([None, *"123456789"])
CLIENTS = st.lists(
    st.tuples(CLIENT_CODES, st.sampled_from(["Pat", "Sam", None])),
    min_size=10,
    max_size=20,
)
ROWS = st.lists(
    st.tuples(CLIENT_CODES, st.integers(13, 24), st.integers(9998, 10002)),
    min_size=15,
    max_size=40,
)


def expected_messages(clients, plans, orders):
    due_by_product = {
        "sip": [(code, str(amount)) for code, day, amount in plans if 16 <= day <= 22],
        "lumpsum": [
            (code, f"{amount:,}.00")
            for code, day, amount in orders
            if 15 <= day <= 22 and amount >= 10000
        ],
    }
    digests = defaultdict(list)
    for position, (code, name) in enumerate(clients):
        for product, rows in due_by_product.items():
            digests[code, name, product] += [
                (position, amount) for row_code, amount in rows if row_code == code
            ]
    for (code, name, product), items in digests.items():
        if code and name and items:
            kind = (
                "lumpsum"
                if product == "lumpsum"
                else "sip_single" if len(items) == 1 else "sip_digest"
            )
            lines = "".join(
                f"[{item_no} Fund {amount}]"
                for item_no, (_, amount) in enumerate(items, 1)
            )
            yield "007", code, name, product, kind, f"{items[-1][0]}@example.com", len(
                items
            ), f"{name}:{lines}."


@given(clients=CLIENTS, plans=ROWS, orders=ROWS, partitions=st.integers(1, 5))
def test_messages_and_counts_match_reference_model(
    spark, tmp_path_factory, clients, plans, orders, partitions
):
    data_dir = write_tables(
        tmp_path_factory.mktemp("feed"),
        client_list=[
            client(n, code, investor=name, email=f"{n}@example.com")
            for n, (code, name) in enumerate(clients)
        ],
        sip_register=[
            sip(n, code, f"{day}-01-2024", installment_amt=str(amount))
            for n, (code, day, amount) in enumerate(plans)
        ],
        fund_transactions=[
            purchase(n, code, str(amount), transaction_date=f"{day}/1/2024")
            for n, (code, day, amount) in enumerate(orders)
        ],
    )
    tables = ReportTables(
        *(table.repartition(partitions) for table in read_feed(spark, data_dir))
    )
    expected = sorted(expected_messages(clients, plans, orders))
    columns = (*MESSAGE_KEYS, "kind", "to_address", "n_items")

    messages_df = compose_messages(get_run_items(tables, DEFAULT_RUN), TEMPLATES)
    assert sorted(collect_tuples(messages_df, *columns, "body_html")) == expected
    counts_df = count_messages(tables.clients, get_due_rows(tables, DEFAULT_RUN))
    assert sorted(collect_tuples(counts_df, *columns)) == [
        message[:-1] for message in expected
    ]
