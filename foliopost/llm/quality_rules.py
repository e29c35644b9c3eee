"""Quality rules: fixed limits on text counts, plus an isolation forest to detect other outliers.

The forest (Liu, Ting and Zhou, "Isolation forest", 2008) splits randomly on the ratios from ``text_statistics``. A
document unlike the good examples is isolated after few splits, so a short mean path gives a high anomaly score. The
rejection threshold minimises the number of misclassified labelled documents.

Null or empty text has zero counts and fails the fixed limits, and long texts are never truncated. Every row is
evaluated, including duplicates and rows without an id. With fewer than two good examples the forest can't be fitted and
all scores are 0.5. In that case, or with no bad examples, the threshold is 1 and only the fixed limits reject rows.
Other columns are ignored, and empty input returns an empty result.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct

from foliopost.llm.labelled import deterministic_sample, deduplicate_labels
from foliopost.llm.text_statistics import COUNTS, normalize_counts, text_counts
from foliopost.llm.words import limit_arrow_batch_size
from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch

_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityRulesConfig:
    """Fixed limits and forest size. The forest is fitted on at most ``n_trees * tree_rows`` rows labelled as good."""

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 128
    tree_rows: int = 256
    seed: int = 0


class IsolationForest(NamedTuple):
    """Full binary trees, one per row of each array, in which node n has the children 2n and 2n + 1.

    A node splits ``feature`` at ``split``, between the ``low`` and ``high`` of its rows, and adds ``length`` to a path.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    usual_length: float


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityRulesConfig = QualityRulesConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``COUNTS``, ``base_failed``, ``anomaly_score`` (0 to 1), ``threshold`` and ``kept``.

    ``labels`` has the id and ``label``, 1 for good and 0 for bad. A row is kept if it passes the fixed limits and
    scores below the threshold.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scratch = Scratch(docs.sparkSession)
    n_words = col("n_words")
    base_failed = (n_words < config.min_words) | (
        100 * col("n_repeat_words") > config.max_repeat_percent * n_words
    )
    doc_stats = docs.select(
        col(id_col).alias("id"), text_counts(text_col).alias("counts")
    ).select("id", "counts.*")
    doc_stats = scratch.keep(doc_stats).withColumn("base_failed", base_failed)
    examples = scratch.keep(
        skew_join(
            doc_stats.filter(~base_failed),
            deduplicate_labels(labels, docs, id_col),
            ["id"],
        )
    )

    sample = deterministic_sample(
        examples.filter("label = 1"), config.n_trees * config.tree_rows, config.seed
    ).toArrow()
    forest = fit_isolation_forest(
        normalize_counts({name: sample[name].to_numpy() for name in COUNTS}), config
    )
    score = _anomaly_score(forest)
    threshold = (
        calibrate_threshold(examples.select(score.alias("score"), "label"))
        if forest.usual_length
        else 1.0
    )
    scored = doc_stats.select(
        col("id").alias(id_col), *COUNTS, "base_failed", score.alias("anomaly_score")
    )
    passes_rules = ~col("base_failed") & (col("anomaly_score") < threshold)
    return scored.withColumns({"threshold": lit(threshold), "kept": passes_rules})


def calibrate_threshold(examples: DataFrame) -> float:
    """Return the ``score`` threshold with the fewest errors against ``label``, taking the middle candidate on ties.

    Examples are aggregated into a 1,000-bin histogram in Spark, so only the histogram is collected to the driver.
    """
    histogram = (
        examples.groupBy(floor(col("score") * _THRESHOLD_STEPS), "label")
        .count()
        .collect()
    )
    if all(label == 1 for _, label, _ in histogram):
        return 1.0
    gain = Counter()
    for bin_index, label, count in histogram:
        gain[bin_index] += count if label == 1 else -count
    cumulative_gain = list(
        accumulate(
            (gain[bin_index] for bin_index in range(_THRESHOLD_STEPS)), initial=0
        )
    )
    best_bins = np.flatnonzero(np.equal(cumulative_gain, max(cumulative_gain)))
    return int(best_bins[len(best_bins) // 2]) / _THRESHOLD_STEPS


def fit_isolation_forest(
    points: np.ndarray, config: QualityRulesConfig
) -> IsolationForest:
    """Fit each tree on a sample of up to ``config.tree_rows`` points, limiting its depth to that of a balanced tree."""
    rng = np.random.default_rng(config.seed)
    sample_size = min(config.tree_rows, len(points))
    first_leaf = 1 << max(sample_size - 1, 1).bit_length()
    shape = (config.n_trees, 2 * first_leaf)
    initial_bounds = (np.full(shape, bound) for bound in (np.inf, -np.inf, np.inf))
    forest = IsolationForest(
        np.zeros(shape, np.intp),
        *initial_bounds,
        np.zeros(shape),
        _average_path_length(sample_size)
    )
    for tree in range(config.n_trees):
        stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
        while stack:
            node, rows = stack.pop()
            index = tree, node
            if len(rows) < 2 or node >= first_leaf:
                forest.length[index] = _average_path_length(len(rows))
                continue
            forest.feature[index] = rng.integers(points.shape[1])
            values = rows[:, forest.feature[index]]
            forest.low[index], forest.high[index], forest.length[index] = (
                values.min(),
                values.max(),
                1,
            )
            forest.split[index] = rng.uniform(forest.low[index], forest.high[index])
            right_mask = values > forest.split[index]
            stack += [(2 * node, rows[~right_mask]), (2 * node + 1, rows[right_mask])]
    return forest


def anomaly_scores(forest: IsolationForest, points: np.ndarray) -> np.ndarray:
    """Return each point's anomaly score, ``2 ** -(mean path length / expected path length)``.

    A point outside a node's range would have widened that range had it been in the training sample, so its path ends
    there with the probability that the split would have isolated it. Otherwise, far outliers would score the same as
    points at the edge of the training range.
    """
    if not forest.usual_length:
        return np.full(len(points), 0.5)
    total_length = np.zeros(len(points))
    rows = np.arange(len(points))
    for feature, split, low, high, length in zip(
        forest.feature, forest.split, forest.low, forest.high, forest.length
    ):
        nodes = np.ones(len(points), np.intp)
        reach_prob = np.ones(len(points))
        for _ in range(len(feature).bit_length() - 1):
            total_length += reach_prob * length[nodes]
            values = points[rows, feature[nodes]]
            node_min = low[nodes]
            node_max = high[nodes]
            distance = np.maximum(node_min - values, values - node_max)
            out_of_range = np.flatnonzero(distance > 0)
            width = node_max[out_of_range] - node_min[out_of_range]
            reach_prob[out_of_range] *= width / (width + distance[out_of_range])
            nodes = 2 * nodes + (values > split[nodes])
    return 2 ** (-total_length / len(forest.feature) / forest.usual_length)


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(
            anomaly_scores(
                forest,
                normalize_counts(
                    {name: counts.field(name).to_numpy() for name in COUNTS}
                ),
            )
        )

    return score(struct(*COUNTS))


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of additional random splits needed to isolate one of ``n_rows`` rows."""
    return (
        2 * (math.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)
        if n_rows > 2
        else float(n_rows == 2)
    )
