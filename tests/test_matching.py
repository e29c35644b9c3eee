"""Test connected components and fuzzy name matching against brute-force results. All names are synthetic."""

import random
from itertools import combinations, product

import pytest

from foliopost.operators.components import connected_components
from foliopost.plans.identity.matching import (
    investor_households,
    investor_identities,
    similar_client_names,
)
from tests.rows import client
from tests.support import read_tables, collect_tuples, write_tables


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("last_step_edges", [0, 50, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, monkeypatch, last_step_edges
):
    monkeypatch.setattr(
        "foliopost.operators.components.LAST_STEP_EDGES", last_step_edges
    )
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 3000)]
    edges = spark.createDataFrame(
        [*chain, *star, (5000, 5001), (5001, 5000), (7000, 7000)], "a long, b long"
    )
    components = {}
    for node, component_id in sorted(collect_tuples(connected_components(edges))):
        components.setdefault(component_id, []).append(node)
    assert sorted(components.values()) == [
        list(range(201)),
        list(range(1000, 3000)),
        [5000, 5001],
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_family_resolves_to_one_household_with_separate_identities(spark, tmp_path):
    clients = [
        client(1, "1", investor="Pat Doe", mobile="555"),
        client(
            2,
            "2",
            investor=" pat  DOE",
            mobile=" 555",
            email="Home@example.com",
            account="8",
        ),
        client(3, "3", investor="Sam Doe", email="home@example.com"),
        client(4, "4", investor="Pat Doe", email="none@example.invalid"),
        client(5, "5", investor="Pat Doe", email="none@example.invalid"),
    ]
    data_dir = write_tables(tmp_path, client_list=clients)
    expected_households = [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 1),
    ]
    assert (
        sorted(collect_tuples(investor_households(spark, data_dir)))
        == expected_households
    )
    identities = collect_tuples(
        investor_identities(spark, data_dir), "identity_id", "n_clients"
    )
    assert sorted(identities) == [(1, 2), (3, 1), (4, 1), (5, 1)]


def test_finds_all_name_pairs_within_edit_distance(
    spark, samples, tmp_path, monkeypatch
):
    monkeypatch.setattr("foliopost.operators.similarity.MAX_OWNERS", 8)
    rng = random.Random(5)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name))
            name = (
                name[:index]
                + rng.choice(["", "x", "\U0001f331"])
                + name[index + rng.randrange(2) :]
            )
        return name

    short_names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab\U0001f331", repeat=length)
    ]
    shared_suffix_names = [
        "".join(rng.choices("abcdef", k=rng.randrange(3, 6))) + "-rao"
        for _ in range(300)
    ]
    long_name = "".join(rng.choices("abcdefgh", k=300))
    names = (
        short_names
        + shared_suffix_names
        + [
            add_typos(name)
            for name in [long_name] * 6
            + ["vroureth-dvounaer"] * 40
            + shared_suffix_names[:60]
        ]
    )
    clients = [
        client(10**6 + i, "1", investor=name, account="made")
        for i, name in enumerate(names)
    ]
    clients += read_tables(samples / "sf0.001")["client_list"]

    distinct_names = sorted(
        {
            (row["account"], " ".join((row["investor"] or "").lower().split()))
            for row in clients
        }
    )
    expected = [
        (account, a, b, distance)
        for (account, a), (other_account, b) in combinations(distinct_names, 2)
        if account == other_account
        and a
        and abs(len(a) - len(b)) <= 2
        and (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        sorted(
            collect_tuples(
                similar_client_names(spark, write_tables(tmp_path, client_list=clients))
            )
        )
        == expected
    )


def test_distinguishes_thousands_of_long_names_with_shared_prefixes(spark, tmp_path):
    rng = random.Random(6)

    def make_random_string(length):
        return "".join(rng.choices("abcdefgh", k=length))

    short_prefix = make_random_string(330)
    long_prefix = make_random_string(870)
    names = [short_prefix + make_random_string(570) for _ in range(2000)] + [
        long_prefix + make_random_string(30) for _ in range(1000)
    ]
    misspellings = {
        name: name[:500] + "x" + name[501:880] + name[881:] for name in names[::100]
    }
    clients = [
        client(i, "1", investor=name)
        for i, name in enumerate([*names, *misspellings.values()])
    ]
    expected = sorted(("007", *sorted(pair), 2) for pair in misspellings.items())
    assert (
        sorted(
            collect_tuples(
                similar_client_names(spark, write_tables(tmp_path, client_list=clients))
            )
        )
        == expected
    )
