"""Test temperature-based source mixing against its reference formulas."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import lit, xxhash64

from foliopost.llm.columns import word_count
from foliopost.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from foliopost.llm.queries import MIXTURE_CONFIG, source_mixture
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows, split_words
from tests.support import get_final_plan, collect_tuples

RNG = random.Random(1)
SOURCES = ["web"] * 1500 + ["books"] * 300 + [None] * 100 + ["rare"] * 30
ROWS = [
    (doc_id, "word " * RNG.randint(1, 9), source)
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_BY_DOC = {doc_id: len(text.split()) for doc_id, text, _ in ROWS}
TOKENS_BY_SOURCE = {
    name: sum(TOKENS_BY_DOC[doc_id] for doc_id, _, source in ROWS if source == name)
    for name in set(SOURCES)
}
TOTAL_TOKENS = sum(TOKENS_BY_SOURCE.values())


def table(spark, rows=ROWS):
    return documents(spark, rows, "doc_id text source")


def collect_plan_by_source(spark, config):
    plan_df = plan_mixture(table(spark), word_count("text"), config)
    return {row.origin.source: row for row in plan_df.collect()}


def reference_weights(token_totals):
    """Compute the source weights and exponent for ``MIXTURE_CONFIG`` by bisection."""

    def compute_weights(exponent):
        return {
            source: n**exponent
            / sum(total**exponent for total in token_totals.values())
            for source, n in token_totals.items()
        }

    def compute_entropy(exponent):
        return -sum(
            weight * math.log(weight) for weight in compute_weights(exponent).values()
        )

    low = 0
    high = 1
    target = compute_entropy(1) + MIXTURE_CONFIG.entropy * (
        compute_entropy(0) - compute_entropy(1)
    )
    for _ in range(24):
        mid = (low + high) / 2
        epochs = max(
            weight * sum(token_totals.values()) / token_totals[source]
            for source, weight in compute_weights(mid).items()
        )
        low, high = (
            (low, mid)
            if compute_entropy(mid) <= target and epochs <= MIXTURE_CONFIG.max_epochs
            else (mid, high)
        )
    return compute_weights(high), high


def test_query_reweighting_and_sampling_match_reference(spark, samples):
    rows = read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text", "source")
    docs_by_source = defaultdict(list)
    # Each source fits in a single block, so every epoch reads it in hashed id order.
    sort_keys = dict(
        collect_tuples(
            table(spark, rows).select(
                "doc_id", xxhash64(lit(MIXTURE_CONFIG.seed), "doc_id")
            )
        )
    )
    for doc_id, text, source in sorted(rows, key=lambda row: sort_keys[row[0]]):
        docs_by_source[source].append((doc_id, len(split_words(text))))
    token_totals = {
        source: sum(size for _, size in docs) for source, docs in docs_by_source.items()
    }
    (weights, exponent), expected = reference_weights(token_totals), []
    for source, docs in docs_by_source.items():
        candidates, quota = list(product(range(2), docs)), round(
            weights[source] * sum(token_totals.values())
        )
        cumulative_tokens = accumulate(size for _, (_, size) in candidates)
        expected += [
            (doc_id, epoch)
            for (epoch, (doc_id, _)), n_tokens in zip(candidates, cumulative_tokens)
            if n_tokens <= quota
        ]
    assert (
        exponent < 0.9
        and {epoch for _, epoch in expected} == {0, 1}
        and len(dict(expected)) < len(rows)
    )
    assert sorted(
        collect_tuples(
            source_mixture(spark, str(samples / "sf0.01")), "doc_id", "epoch"
        )
    ) == sorted(expected)


def test_exponent_meets_target_entropy(spark):
    plan = collect_plan_by_source(spark, MixtureConfig(entropy=0.9, max_epochs=100))
    assert -sum(
        row.weight * math.log(row.weight) for row in plan.values()
    ) == pytest.approx(0.9 * math.log(4))
    raw_weights = {
        source: total ** plan["web"].exponent
        for source, total in TOKENS_BY_SOURCE.items()
    }
    assert {
        source: row.weight * sum(raw_weights.values()) for source, row in plan.items()
    } == pytest.approx(raw_weights)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    plan = collect_plan_by_source(
        spark, MixtureConfig(entropy=1, max_epochs=3, budget_tokens=TOTAL_TOKENS)
    )
    assert max(
        row.weight * TOTAL_TOKENS / TOKENS_BY_SOURCE[source]
        for source, row in plan.items()
    ) == pytest.approx(3)
    assert sum(row.quota for row in plan.values()) == pytest.approx(TOTAL_TOKENS, abs=2)


def test_budget_is_capped_by_max_epochs(spark):
    plan = collect_plan_by_source(spark, MixtureConfig(budget_share=9, max_epochs=2))
    assert {source: row.quota for source, row in plan.items()} == {
        source: 2 * n for source, n in TOKENS_BY_SOURCE.items()
    }


def test_sampling_fills_each_quota_in_permuted_blocks(many_tasks):
    mixed_df = mix_sources(
        table(many_tasks),
        word_count("text"),
        MixtureConfig(max_epochs=4.5, block_docs=8),
    )
    sampled_rows = sorted(
        collect_tuples(mixed_df, "position", "source", "doc_id", "epoch", "weight"),
        key=lambda row: row[0],
    )
    assert "Python" not in get_final_plan(mixed_df)
    for name in TOKENS_BY_SOURCE:
        source_rows = [
            (doc_id, epoch, weight)
            for _, source, doc_id, epoch, weight in sampled_rows
            if source == name
        ]
        sample_counts = Counter(doc_id for doc_id, _, _ in source_rows)
        assert (
            -1
            < source_rows[0][2] * 0.8 * TOTAL_TOKENS
            - sum(TOKENS_BY_DOC[doc_id] * n for doc_id, n in sample_counts.items())
            < 10
        )
        assert (
            max(sample_counts.values())
            - min(sample_counts[doc_id] for doc_id, _, source in ROWS if source == name)
            <= 1
        )
        assert (
            len(set(source_rows)) == len(source_rows)
            and sorted(source_rows, key=lambda row: row[1]) == source_rows
        )
        assert (
            0.35
            < sum(
                source == name
                for _, source, *_ in sampled_rows[: len(sampled_rows) // 2]
            )
            / len(source_rows)
            < 0.65
        )
    first_epoch, second_epoch = (
        [row[2] for row in sampled_rows if (row[1], row[3]) == (None, epoch)]
        for epoch in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and first_epoch != second_epoch


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(docs_df, seed):
        return sorted(
            collect_tuples(
                mix_sources(docs_df, lit(1), MixtureConfig(seed=seed)),
                "doc_id",
                "epoch",
            )
        )

    assert (
        collect_sample(table(spark).coalesce(1), 0)
        == collect_sample(table(spark), 0)
        != collect_sample(table(spark), 1)
    )


def test_proportional_mixture_samples_each_edge_case_row_once(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [(1, "a b", None)]
    mixed_df = mix_sources(
        table(spark, [*rows, (2, None, "wordless")]),
        word_count("text"),
        MixtureConfig(1.0, entropy=0),
    )
    columns = ("doc_id", "text", "source", "epoch", "origin", "plan", "a.b")
    assert Counter(collect_tuples(mixed_df, *columns)) == Counter(
        (*row, 0, "own", "own", "own") for row in rows
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mix_sources(table(spark, []), word_count("text")).count() == 0
    with pytest.raises(ValueError, match="entropy"):
        MixtureConfig(entropy=2)
