"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Each feature has a weight and a short vector of latent factors, and every pair of a document's features interacts via
the dot product of their vectors (Rendle, "Factorization machines", 2010). The sum over all pairs is half the difference
between the squared sum and the sum of squares, so scoring is linear in text length and needs no shuffle.

Null text is scored as empty, long texts are never truncated, and a null metadata value is its own category. Every row
is scored, including duplicates and rows without an id, and equal inputs get equal scores. With no training examples,
every score is 0.5. Empty input returns an empty result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    log1p,
    rint,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from foliopost.llm.columns import null_to_empty
from foliopost.llm.labelled import deterministic_sample, deduplicate_labels
from foliopost.llm.text_statistics import (
    compute_text_counts,
    term_frequencies,
    normalize_counts,
)
from foliopost.llm.words import (
    hash_words,
    limit_arrow_batch_size,
    slice_texts,
    split_words,
)
from foliopost.operators.hot_keys import skew_join

# Each statistic is interpolated between its two nearest log-spaced bin edges, so its effect can be non-linear.
_BIN_EDGES = np.array([0, *np.geomspace(1 / 64, 16, 21), np.finfo(float).max])
_STRUCTURE_SLOTS = 1 << 9
_METADATA_SLOTS = 1 << 12
_STEP_ROWS, _MIN_STEPS = 64, 400


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, whose features are collected to the driver at 8 bytes per
    distinct word per document. ``metadata`` lists additional input columns. Numeric values are bucketed by order of
    magnitude and other values are treated as categorical.
    """

    metadata: tuple[str, ...] = ()
    word_buckets: int = 1 << 17
    rank: int = 8
    max_examples: int = 12_000
    epochs: int = 4
    learning_rate: float = 0.05
    penalty: float = 0.002
    seed: int = 0

    @property
    def n_features(self) -> int:
        return _STRUCTURE_SLOTS + _METADATA_SLOTS + self.word_buckets


class Features(NamedTuple):
    """A CSR sparse matrix with no empty rows: row r holds the entries from ``offsets[r]`` up to ``offsets[r + 1]``."""

    offsets: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        offsets = np.append(0, np.cumsum(sizes))
        entry_indices = np.repeat(self.offsets[rows] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        return Features(offsets, self.index[entry_indices], self.value[entry_indices])


class QualityModel(NamedTuple):
    """A fitted factorisation machine. Row f of ``parameters`` holds feature f's weight followed by its factors.

    ``saw_both`` is true if the training data had both good and bad examples. Otherwise scores can't separate the two.
    """

    training: TrainingConfig
    n_examples: int
    bias: float
    parameters: np.ndarray
    saw_both: bool = False

    def forward(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability of being good, along with its weight and factor sums."""
        terms = self.parameters[features.index] * features.value[:, None]
        sums = np.add.reduceat(terms, features.offsets[:-1])
        sum_of_squares = np.add.reduceat(
            np.einsum("ef,ef->e", terms[:, 1:], terms[:, 1:]), features.offsets[:-1]
        )
        logits = (
            self.bias
            + sums[:, 0]
            + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits.astype(float) / 2)) / 2, sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on the documents whose ids appear in ``labels``, where ``label`` is 1 for good and 0 for bad."""
    limit_arrow_batch_size(docs.sparkSession)
    inputs = docs.select(
        col(id_col).alias("id"),
        _build_model_inputs(docs, text_col, config.metadata).alias("inputs"),
    )
    matched_labels = skew_join(
        deduplicate_labels(labels, docs, id_col), inputs.select("id").distinct(), ["id"]
    )
    sampled_labels = broadcast(
        deterministic_sample(matched_labels, config.max_examples, config.seed)
    )

    @arrow_udf("array<struct<index int, value float>>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for offsets, index, value in _feature_slices(batches, config):
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays([index, value], ["index", "value"])
            )

    deduped = (
        inputs.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.max("inputs").alias("inputs"))
    )
    examples = deduped.select(
        "id", "label", featurize("inputs").alias("entries")
    ).toArrow()
    sparse_rows = examples["entries"].combine_chunks()
    features = Features(
        sparse_rows.offsets.to_numpy(),
        *(field.to_numpy() for field in sparse_rows.flatten().flatten()),
    )
    return _fit_adagrad(
        features,
        examples["label"].to_numpy(),
        pc.sort_indices(examples["id"]).to_numpy(),
        config,
    )


def quality_score(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> Column:
    """Return a column with the probability, from 0 to 1, that each row of ``docs`` is good."""
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model.parameters)
    model_without_params = model._replace(parameters=None)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_model = model_without_params._replace(parameters=broadcast_params.value)
        for features in _feature_slices(batches, task_model.training):
            yield pa.array(task_model.forward(features)[0])

    return score(_build_model_inputs(docs, text_col, model.training.metadata))


def extract_features(
    texts: pa.Array, categories: np.ndarray, config: TrainingConfig
) -> Features:
    """Extract sparse features from texts. ``categories`` has one row of hashed metadata values per text."""
    words = split_words(texts)
    counts = compute_text_counts(texts, words)
    statistics = np.column_stack(
        [normalize_counts(counts), np.log1p(counts["n_words"])]
    )
    bin_position = np.interp(statistics, _BIN_EDGES, np.arange(len(_BIN_EDGES))) + len(
        _BIN_EDGES
    ) * np.arange(statistics.shape[1])
    fraction, lower_bin = np.modf(bin_position)
    dense_index = np.hstack(
        [lower_bin, lower_bin + 1, _STRUCTURE_SLOTS + categories % _METADATA_SLOTS]
    )
    dense_value = np.hstack([1 - fraction, fraction, np.ones(categories.shape)])

    terms, frequencies = term_frequencies(words)
    buckets = (
        _STRUCTURE_SLOTS
        + _METADATA_SLOTS
        + hash_words(words.vocabulary) % config.word_buckets
    )
    normalized_tf = np.sqrt(frequencies / counts["n_words"][terms.owners])
    sizes = terms.per_text()
    row_starts = np.repeat(np.cumsum(sizes) - sizes, dense_index.shape[1])
    return Features(
        np.append(0, np.cumsum(sizes + dense_index.shape[1])).astype(np.int32),
        np.insert(
            buckets.astype(np.int32)[terms.ids],
            row_starts,
            dense_index.ravel().astype(np.int32),
        ),
        np.insert(normalized_tf.astype(np.float32), row_starts, dense_value.ravel()),
    )


def _build_model_inputs(
    docs: DataFrame, text_col: str, metadata_cols: Sequence[str]
) -> Column:
    def hash_category(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log1p(F.abs(value.cast("double"))))
        return xxhash64(lit(name), value.cast("string"))

    categories = array(*map(hash_category, metadata_cols)).cast("array<long>")
    return struct(null_to_empty(text_col).alias("text"), categories.alias("categories"))


def _feature_slices(
    batches: Iterator[pa.StructArray], config: TrainingConfig
) -> Iterator[Features]:
    for batch in batches:
        texts, category_lists = batch.flatten()
        categories = (
            category_lists.flatten()
            .to_numpy()
            .reshape(len(texts), len(config.metadata))
        )
        for row_slice in slice_texts(texts):
            yield extract_features(texts[row_slice], categories[row_slice], config)


def _fit_adagrad(
    features: Features, labels: np.ndarray, order: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Minimise L2-regularised log loss with AdaGrad. ``order`` makes sampling independent of the input row order."""
    rng = np.random.default_rng(config.seed)
    shape = (config.n_features, 1 + config.rank)
    if not len(labels):
        return QualityModel(config, 0, 0.0, np.zeros(shape, np.float32))
    n_bad, n_good = np.bincount(labels, minlength=2).tolist()
    prior_log_odds = float(np.log((n_good + 1) / (n_bad + 1)))
    parameters = rng.normal(0, 0.01, shape).astype(np.float32)
    model = QualityModel(
        config, len(labels), prior_log_odds, parameters, saw_both=min(n_bad, n_good) > 0
    )
    squared_grad_sum = np.ones(shape, np.float32)
    for _ in range(max(_MIN_STEPS, config.epochs * len(labels) // _STEP_ROWS)):
        rows = rng.choice(order, min(_STEP_ROWS, len(order)), replace=False).astype(
            np.intp
        )
        batch = features.take(rows)
        scores, sums = model.forward(batch)
        entry_rows = np.repeat(np.arange(len(rows)), np.diff(batch.offsets))
        entry_params = model.parameters[batch.index]
        entry_grads = sums[entry_rows] - entry_params * batch.value[:, None]
        entry_grads[:, 0] = 1
        entry_grads = (
            entry_grads * ((scores - labels[rows])[entry_rows] * batch.value)[:, None]
            + config.penalty * entry_params
        )
        feature_ids, inverse = np.unique(batch.index, return_inverse=True)
        gradient = np.column_stack(
            [np.bincount(inverse, column) for column in entry_grads.T]
        )
        squared_grad_sum[feature_ids] += np.square(gradient)
        model.parameters[feature_ids] -= (
            config.learning_rate * gradient / np.sqrt(squared_grad_sum[feature_ids])
        )
    return model
