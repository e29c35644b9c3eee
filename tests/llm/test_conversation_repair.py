"""Test conversation repair against exhaustive search over edit scripts. All chat turns are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, lit, size

from foliopost.llm.conversation_repair import (
    RepairConfig,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from foliopost.llm.path_ranking import ShortestPaths
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT
from tests.llm.repairs import (
    repair_by_brute_force,
    diagnose_turns,
    generate_turns,
    build_expected_report,
)
from tests.support import get_final_plan, collect_tuples


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMNS, "talk", "block", "place", "edits", "cost"],
            lit("own"),
        )
    )


def assert_report_matches_reference(repairs_df, rows, config):
    expected = Counter(
        (conv_id, *build_expected_report(turns, config))
        for conv_id, turns in diagnose_turns(rows).items()
    )
    assert Counter(collect_tuples(build_repair_report(repairs_df))) == expected


def test_shortest_paths_are_ranked_lexicographically_on_random_graphs():
    rng = np.random.default_rng(0)
    lengths = np.array([0, 1, 2, 3, 5, 6, 7] * 4)
    costs = rng.choice([1, 1, 2, np.inf], (lengths.sum(), 3, 3))
    heads = rng.integers(3, 6, (lengths.sum(), 3, 3))
    paths = ShortestPaths(costs, heads, lengths)
    for (segment, stop), entry in product(enumerate(np.cumsum(lengths)), range(3)):
        walks = [(0, [], entry)]
        for step in range(stop - lengths[segment], stop):
            walks = [
                (
                    cost + costs[step, state, label],
                    [*labels, label],
                    heads[step, state, label] - 3,
                )
                for (cost, labels, state), label in product(walks, range(3))
            ]
        shortest = {
            end: (cost, labels)
            for cost, labels, end in sorted(walks, reverse=True)
            if cost < np.inf
        }
        assert list(paths.costs[segment, entry]) == [
            shortest.get(end, [np.inf])[0] for end in range(3)
        ]
        assert sorted(
            shortest, key=lambda end: paths.ranks[segment, entry, end]
        ) == sorted(shortest, key=lambda end: shortest[end][1])
        for end, (_, labels) in shortest.items():
            path = paths.follow(
                np.full(len(lengths), entry), np.full(len(lengths), end)
            )
            assert (
                list(path.label[path.offsets[segment] : path.offsets[segment + 1]])
                == labels
            )


def test_short_conversations_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        turn
        for conv_id in range(120)
        for turn in generate_turns(rng, conv_id, rng.randint(1, 3))
    ]
    repairs_df = repair_conversations(make_conversations_df(spark, rows))
    best = {
        conv_id: repair_by_brute_force(turns)
        for conv_id, turns in sorted(diagnose_turns(rows).items())
    }
    assert sorted(
        collect_tuples(build_repair_report(repairs_df), "conv_id", "cost", "audit")
    ) == [(conv_id, *best[conv_id][:2]) for conv_id in best]
    repaired = collect_tuples(
        get_repaired_turns(repairs_df).orderBy("conv_id", "position"),
        "conv_id",
        "role",
        "text",
    )
    assert repaired == [
        (conv_id, *turn) for conv_id, (_, _, turns) in best.items() for turn in turns
    ]
    assert get_final_plan(build_repair_report(repairs_df)).count("Exchange") == 1


def test_known_repairs_and_tie_breaking(spark):
    turns_by_audit = {
        "KKK": [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")],
        "D": [("user", "Anyone?")],
        "KR": [("user", "One."), ("user", "Two.")],
        "DKK": [("user", "One."), ("user", "Two."), ("assistant", "Three.")],
        "KDDK": [
            ("user", "One."),
            ("user", "One."),
            (None, None),
            ("assistant", "One."),
        ],
        "DDDD": [
            ("user", "One."),
            ("assistant", "cut"),
            ("user", "cut"),
            ("assistant", "cut off"),
        ],
        # Deleting every turn costs 6, as does KKR with its truncation penalty. Only the exit state ranks break the tie.
        "DDD": [("system", "cut"), ("user", "cut"), ("user", "One.")],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(turns_by_audit.values())
        for turn, message in enumerate(turns)
    ]
    report_df = build_repair_report(
        repair_conversations(make_conversations_df(spark, rows))
    ).orderBy("conv_id")
    assert collect_tuples(report_df, "audit", "cost") == list(
        zip(turns_by_audit, [0, 2, 1, 2, 4, 8, 6])
    )


@pytest.mark.parametrize(
    "repair", [RepairConfig(), RepairConfig(rerole=4, delete=3, insert=1, truncated=1)]
)
def test_longer_conversations_and_edge_cases_match_reference(spark, repair):
    rng = random.Random(2)
    rows = [
        turn
        for conv_id in [None, *range(150)]
        for turn in generate_turns(rng, conv_id, rng.randint(1, 14))
    ]
    rows += [
        (-1, None, "user", LONG_TEXT + "."),
        (-1, 10**12, "assistant", "Long."),
    ] * 2 + [(-2, None, None, None)]
    assert_report_matches_reference(
        repair_conversations(make_conversations_df(spark, rows), repair), rows, repair
    )


def test_conversations_split_into_multilevel_blocks_match_reference(many_tasks):
    rng = random.Random(3)
    config = RepairConfig(rerole=2, insert=2, truncated=1, block_turns=4)
    rows = [
        turn
        for conv_id in [None, *range(30)]
        for turn in generate_turns(rng, conv_id, rng.randint(1, 40))
    ]
    rows += (
        [(-1, 7, "user", "Again.")] * 50
        + [(-1, 8, "assistant", "Once.")]
        + [(-2, None, "user", "")] * 9
    )
    repairs_df = repair_conversations(make_conversations_df(many_tasks, rows), config)
    assert_report_matches_reference(repairs_df, rows, config)
    assert repairs_df.agg(F.max(size(array_compact("edits.was")))).first()[0] == 4


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert (
        build_repair_report(
            repair_conversations(make_conversations_df(spark, []))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="cost"):
        RepairConfig(insert=0)
