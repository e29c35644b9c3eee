"""Convert Arrow batches of text into NumPy arrays of word ids."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

BATCH_BYTES = 8_000_000
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words in text order. ``ids`` index into ``vocabulary`` and ``owners`` into the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word integer ``values`` for each text. Defaults to the word count."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured.

    Each task holds several off-heap copies of a batch, and with full texts each copy would reach the default limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes, so that working memory doesn't depend on the Arrow batch size."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def slice_by_size(row_sizes: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to about ``size``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes, dtype=np.int64) // size, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(row_sizes)]))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words."""
    parts = pc.ascii_split_whitespace(texts)
    return dictionary_encode_parts(parts, pc.not_equal(parts.flatten(), ""))


def dictionary_encode_parts(parts: pa.ListArray, mask: pa.BooleanArray) -> Words:
    """Flatten the split texts and dictionary-encode the parts selected by ``mask``."""
    encoded = parts.flatten().filter(mask).dictionary_encode()
    text_indices = pc.list_parent_indices(parts).filter(mask)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        text_indices.to_numpy(),
        len(parts),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct pair of ids, in order of first occurrence."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def first_occurrence_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence. Ids must be numbered in order of first occurrence."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))
