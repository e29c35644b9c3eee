"""Test cross-entropy difference scoring against a pure-Python reference and on held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from foliopost.llm.lm_scoring import NgramSettings, cross_entropy_difference
from foliopost.llm.queries import entropy_differences
from foliopost.llm.words import hash_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_words,
    read_sample_rows,
    split_words,
)
from tests.support import collect_tuples

COLUMNS = ("doc_id", "n_tokens", "target_entropy", "background_entropy")


def brute_force(rows, target_ids, settings):
    def count_ngrams(words):
        return Counter(
            ngram
            for n in range(settings.order)
            for ngram in zip(*(words[offset:] for offset in range(n + 1)))
        )

    tokenized_docs = [(doc_id, split_words(ascii_lower(text))) for doc_id, text in rows]
    vocab_size = len({word for _, words in tokenized_docs for word in words})
    target_counts = Counter()
    background_counts = Counter()
    for doc_id, words in tokenized_docs:
        for counts in [background_counts] + [target_counts] * (doc_id in target_ids):
            counts.update(count_ngrams(words))
            counts[()] += len(words)

    def compute_cross_entropy(words, get_count, corpus_size):
        bits = 0
        for end in range(1, len(words) + 1):
            probability = (get_count(tuple(words[end - 1 : end])) + 1) / (
                corpus_size + vocab_size
            )
            for ngram in (
                tuple(words[end - n : end])
                for n in range(2, min(settings.order, end) + 1)
            ):
                probability = (get_count(ngram) + settings.smoothing * probability) / (
                    get_count(ngram[:-1]) + settings.smoothing
                )
            bits -= math.log2(probability)
        return pytest.approx(bits / len(words)) if words else None

    def score_document(doc_id, words):
        doc_counts = count_ngrams(words)
        is_target = doc_id in target_ids
        target_size = target_counts[()] - is_target * len(words)
        scale = target_size / max(background_counts[()] - len(words), 1)
        target_entropy = compute_cross_entropy(
            words,
            lambda ngram: target_counts[ngram] - is_target * doc_counts[ngram],
            target_size,
        )
        return (
            doc_id,
            len(words),
            target_entropy,
            compute_cross_entropy(
                words,
                lambda ngram: (background_counts[ngram] - doc_counts[ngram]) * scale,
                target_size,
            ),
        )

    return sort_rows(score_document(*doc) for doc in tokenized_docs)


def sort_rows(rows):
    return sorted(rows, key=lambda row: str(row[:2]))


def test_query_scores_match_reference(spark, samples):
    rows = read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    target_ids = {
        doc_id
        for doc_id, label in read_sample_rows(
            samples / "sf0.001", "labels", "doc_id", "quality"
        )
        if label
    }
    result_df = entropy_differences(spark, str(samples / "sf0.001"))
    assert sort_rows(collect_tuples(result_df, *COLUMNS)) == brute_force(
        rows, target_ids, NgramSettings()
    )


@pytest.mark.parametrize("fan_out", [3, 100], ids=["three hops", "one hop"])
def test_edge_cases_match_reference_across_batches_and_shards(many_tasks, fan_out):
    rng = random.Random(7)
    settings = NgramSettings(
        order=3, smoothing=5, bundle_bytes=300, shard_tokens=20_000, fan_out=fan_out
    )
    rows = EDGE_CASE_ROWS + [
        (doc_id, " ".join(generate_words(rng, rng.randrange(40), "abC")))
        for doc_id in range(60)
    ]
    scored_df = cross_entropy_difference(
        documents(many_tasks, rows), col("doc_id") % 5 == 0, settings
    )
    assert sort_rows(collect_tuples(scored_df, *COLUMNS)) == brute_force(
        rows, range(-5, 60, 5), settings
    )


def test_words_with_colliding_low_hash_bits_are_counted_separately(spark):
    numbers = pa.array(np.arange(5_000_000)).cast(pa.string())
    low_bits = (hash_words(numbers) >> 8) % (1 << 41)
    sort_order = np.argsort(low_bits)
    first_collision = np.flatnonzero(np.diff(low_bits[sort_order]) == 0)[0]
    word_a, word_b = sort_order[first_collision : first_collision + 2]
    rows = [
        (0, f"{word_a} {word_a} a"),
        (1, f"{word_b} a"),
        (2, f"a {word_a}"),
        (3, f"{word_b} b"),
    ]
    scored_df = cross_entropy_difference(documents(spark, rows), col("doc_id") % 2 == 0)
    assert sort_rows(collect_tuples(scored_df, *COLUMNS)) == brute_force(
        rows, {0, 2}, NgramSettings()
    )


def test_unlabeled_in_domain_documents_score_lowest(spark):
    rng = random.Random(8)
    rows = [
        (n, " ".join(generate_words(rng, 80, "abcde" if n < 100 else "defgh")))
        for n in range(300)
    ]
    scored_df = cross_entropy_difference(
        documents(spark, rows), col("doc_id") < 50
    ).filter("NOT is_target")
    assert sorted(collect_tuples(scored_df.orderBy("score").limit(50), "doc_id")) == [
        (n,) for n in range(50, 100)
    ]


def test_handles_empty_target_set_and_empty_input(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "b c d"), (3, None)])
    assert sorted(
        collect_tuples(cross_entropy_difference(docs_df, lit(None)), "doc_id", "score")
    ) == [(1, 0), (2, 0), (3, None)]
    assert cross_entropy_difference(documents(spark, []), lit(True)).count() == 0
