"""Test the quality rules against a Python reference and both quality models against held-out labels."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from foliopost.llm.quality_classifier import (
    Features,
    QualityModel,
    TrainingConfig,
    extract_features,
    fit_quality_model,
    quality_score,
)
from foliopost.llm.quality_rules import (
    QualityRulesConfig,
    anomaly_scores,
    apply_quality_rules,
    calibrate_threshold,
    fit_isolation_forest,
)
from foliopost.llm.queries import (
    fit_production_model,
    quality_rule_verdicts,
    quality_scores,
)
from foliopost.llm.tables import read_documents, read_quality_labels
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    read_sample_rows,
    split_words,
)
from tests.support import collect_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labels_df(spark, *rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def test_query_counts_match_python_reference(spark, samples):
    rows = read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    result = quality_rule_verdicts(spark, str(samples / "sf0.01")).toArrow()
    assert Counter(collect_tuples(result, *BASE_COLUMNS)) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    assert set(collect_tuples(result, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_counts_edge_case_rows_and_applies_only_base_rules_without_negative_labels(
    spark,
):
    words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        words,
        words[1:],
        words[:39] + words[:13],
        words[:38] + words[:13],
    ]
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "a b c A b c",
        "x\nx\r\nx\n \n \n x\nx",
        "<#> $%&|*",
        *map(" ".join, boundary_cases),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    verdicts_df = apply_quality_rules(
        documents(spark, rows),
        make_labels_df(spark, (-4, 1), (6, None), (None, 0), (8, 7)),
    )
    expected = [(doc_id, *base_counts(text)) for doc_id, text in rows]
    assert Counter(collect_tuples(verdicts_df, *BASE_COLUMNS, "kept")) == Counter(
        (*row, not row[-1]) for row in expected
    )


@pytest.mark.parametrize("labels", [[(0, 0)], [(0, 0), (1, 1)]])
def test_applies_only_base_rules_with_too_few_positive_labels(spark, labels):
    rows = [(n, " ".join(generate_words(random.Random(n), 80))) for n in range(20)] + [
        (20, "too short")
    ]
    verdicts_df = apply_quality_rules(
        documents(spark, rows), make_labels_df(spark, *labels)
    )
    assert sorted(collect_tuples(verdicts_df, "doc_id", "kept")) == [
        (n, n < 20) for n in range(21)
    ]


def test_anomaly_scores_match_recursive_tree_traversal():
    rng = np.random.default_rng(2)
    forest = fit_isolation_forest(
        rng.normal(size=(99, 3)), QualityRulesConfig(n_trees=9, tree_rows=20)
    )
    points = rng.normal(0, 2, (40, 3))

    def compute_path_length(point, tree, node=1):
        index = tree, node
        if forest.split[index] == np.inf:
            return forest.length[index]
        value = point[forest.feature[index]]
        low = forest.low[index]
        high = forest.high[index]
        descend_prob = (high - low) / (max(high, value) - min(low, value))
        return 1 + descend_prob * compute_path_length(
            point, tree, 2 * node + (value > forest.split[index])
        )

    mean_path_lengths = np.array(
        [
            np.mean([compute_path_length(point, tree) for tree in range(9)])
            for point in points
        ]
    )
    assert anomaly_scores(forest, points) == pytest.approx(
        2 ** (-mean_path_lengths / forest.usual_length)
    )


def test_isolation_forest_rejects_held_out_low_quality_documents(spark, samples):
    docs, labels = (
        read(spark, str(samples / "sf0.01"))
        for read in (read_documents, read_quality_labels)
    )
    verdicts_df = apply_quality_rules(docs, labels.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        collect_tuples(
            verdicts_df.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "label", "kept"
        )
    )
    assert (
        confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
        and confusion_matrix[1, True] > 49 * confusion_matrix[1, False]
    )


def test_anomaly_score_increases_with_distance_from_training_data():
    points = np.column_stack(
        [np.random.default_rng(0).normal(size=(999, 2)), np.zeros(999)]
    )
    forest = fit_isolation_forest(points, QualityRulesConfig())
    scores = anomaly_scores(
        forest, np.array([[0, 0, 0], [2, 0, 0], [4, 0, 0], [40, 0, 0], [40, 0, 1.0]])
    )
    assert scores[0] < 0.5 < scores[2] and list(scores) == sorted(set(scores))


def test_threshold_is_midpoint_of_minimum_error_interval(spark):
    examples = [(0.3, 1), (0.35, 0), (0.4, 1), (0.4, 1), (0.8, 0), (0.8, 0), (0.9, 1)]
    assert calibrate_threshold(
        spark.createDataFrame(examples, "score double, label int")
    ) == pytest.approx(0.6, abs=0.002)


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.4, (9, 5))
    indices = np.array([0, 3, 4, 8, 2])
    values = rng.random(5)
    scores, _ = QualityModel(TrainingConfig(), 1, 0.2, parameters).forward(
        Features(np.array([0, 4, 5]), indices, values)
    )
    terms = parameters[indices[:4]] * values[:4, None]
    logit = (
        0.2
        + terms[:, 0].sum()
        + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    )
    assert scores[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_document_scores_match_pairwise_reference(spark):
    config = TrainingConfig(word_buckets=64, rank=3)
    rng = random.Random(6)
    model = QualityModel(
        config, 1, 0.1, np.random.default_rng(6).normal(0, 0.2, (config.n_features, 4))
    )
    texts = ["", *(" ".join(generate_words(rng, rng.randrange(60))) for _ in range(15))]

    def reference_score(text):
        _, indices, values = extract_features(
            pa.array([text]), np.zeros((1, 0), int), config
        )
        terms = model.parameters[indices] * values[:, None]
        logit = (
            0.1
            + terms[:, 0].sum()
            + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
        )
        return pytest.approx(1 / (1 + np.exp(-logit)))

    docs = documents(spark, list(enumerate(texts)))
    assert sorted(
        collect_tuples(docs.select("doc_id", quality_score(docs, model)))
    ) == list(enumerate(map(reference_score, texts)))


def test_classifier_is_accurate_on_held_out_documents(spark, samples):
    labels = dict(read_sample_rows(samples / "sf0.01", "labels", "doc_id", "quality"))
    rows = collect_tuples(quality_scores(spark, str(samples / "sf0.01")))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (0.7 <= score <= 1)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and labels.get(row[0]) == label
                ]
            )
            > 0.9
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, samples):
    docs, labels = (
        read(spark, str(samples / "sf0.001"))
        for read in (read_documents, read_quality_labels)
    )
    flipped_labels = labels.withColumn(
        "label", expr("if(crc32(string(doc_id)) % 4 = 2, 1 - label, label)")
    )
    baseline_model = fit_production_model(docs, labels)
    refit_model = fit_production_model(docs.repartition(5), flipped_labels)
    assert np.array_equal(baseline_model.parameters, refit_model.parameters)


def test_factorization_machine_learns_word_metadata_interaction(spark):
    rows = [
        (n, ["red", "blue"][n % 2], ["forum", "wiki"][n // 2 % 2]) for n in range(400)
    ]
    docs = documents(spark, rows, "doc_id text site")
    labels = [(n, n % 2 ^ n // 2 % 2) for n in range(400)]
    model = fit_quality_model(
        docs,
        make_labels_df(spark, *labels),
        TrainingConfig(metadata=("site",), max_examples=100),
    )
    assert model.n_examples == 100
    assert (
        sorted(
            collect_tuples(docs.select("doc_id", F.round(quality_score(docs, model))))
        )
        == labels
    )


def test_scores_all_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("n_chars", length("text"))
    labels = make_labels_df(
        spark,
        (-1, 0),
        (-3, 0),
        (-5, 1),
        (-5, 1),
        (-6, 0),
        (-6, 1),
        (None, 1),
        (-2, None),
        (99, 1),
    )
    model = fit_quality_model(docs, labels, TrainingConfig(metadata=("n_chars",)))
    scores = collect_tuples(docs.select("doc_id", quality_score(docs, model)))
    assert (
        model.n_examples == 4
        and len(scores) == len(EDGE_CASE_ROWS) == len(set(scores)) + 1
    )
    assert dict(scores)[-1] < 0.5 < dict(scores)[-5] and all(
        0 <= score <= 1 for _, score in scores
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    null_text_df = documents(spark, [(1, None)])
    assert apply_quality_rules(empty_df, make_labels_df(spark)).count() == 0
    assert collect_tuples(
        null_text_df.select(
            quality_score(
                null_text_df, fit_quality_model(empty_df, make_labels_df(spark))
            )
        )
    ) == [(0.5,)]
