"""Word shingle sets, and the sketches that approximate them during similarity search.

A text's shingle set contains its distinct n-grams of ``width`` words, with ASCII letters lowercased. A text with fewer
words has a single shingle containing all of them, and a text with no words has an empty set.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_digest

from foliopost.functions.text import ColumnOrName
from foliopost.llm.columns import null_to_empty
from foliopost.llm.words import hash_words, mix64, slice_texts, split_words

N_TOKENS = 128

_MIN_PARITY_BITS = 1 << 9
_MAX_PARITY_BITS = 1 << 18
_MULTIPLIERS = mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
_SKETCH_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.binary(),
        "parity": pa.binary(),
    }
)


def sketch(text: ColumnOrName, width: int) -> Column:
    """Return a struct column that summarizes a text's shingle set.

    ``size`` is the shingle count and ``digest`` is a fingerprint of the exact set. ``tokens`` holds ``N_TOKENS`` 16-bit
    MinHash values, each of which matches between two sets with probability equal to their Jaccard similarity.
    ``parity`` is a bitmap in which every shingle flips one bit, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference.
    """

    @arrow_udf("size long, digest binary, tokens binary, parity binary")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[part] for batch in batches for part in slice_texts(batch)):
            yield pa.array(
                [_compute_sketch(hashes) for hashes in _shingle_hashes(texts, width)],
                _SKETCH_TYPE,
            )

    return compute_sketches(null_to_empty(text))


def shingle_hashes(text: ColumnOrName, width: int) -> Column:
    """Return an array column with the hash of each distinct shingle in a text."""

    @arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[part] for batch in batches for part in slice_texts(batch)):
            yield pa.array(
                [hashes.view(np.int64) for hashes in _shingle_hashes(texts, width)],
                pa.list_(pa.int64()),
            )

    return hash_shingles(null_to_empty(text))


def is_similar(
    left: ColumnOrName, right: ColumnOrName, width: int, percent: int
) -> Column:
    """Check whether the Jaccard similarity of two texts is at least ``percent``.

    Compares the full shingle sets rather than their hashes. Both texts must contain at least one word.
    """

    def to_shingles(text: pa.StringScalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))

    @arrow_udf("boolean")
    def check_similarity(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        overlaps = (
            (len(a & b), len(a) + len(b))
            for a, b in zip(map(to_shingles, lefts), map(to_shingles, rights))
        )
        return pa.array(
            [
                100 * shared >= percent * (size_sum - shared)
                for shared, size_sum in overlaps
            ],
            pa.bool_(),
        )

    return check_similarity(left, right)


def similarity_bounds(
    sizes: np.ndarray, parities: Sequence[bytes], percent: int
) -> np.ndarray:
    """Return a matrix of upper bounds on pairwise Jaccard similarity, with 0 where the bound is below ``percent``.

    The sets must be sorted by ascending size.
    """
    bitmaps = [np.frombuffer(parity, np.uint64) for parity in parities]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    ends = np.searchsorted(percent * sizes, 100 * sizes, side="right")
    bounds = np.zeros((len(sizes), len(sizes)))
    for width in set(widths.tolist()):
        start, stop = np.searchsorted(widths, [width, width + 1])
        folded = np.stack(
            [
                np.bitwise_xor.reduce(bits.reshape(-1, width))
                for bits in bitmaps[start : ends[stop - 1]]
            ]
        )
        for row, end in zip(range(start, stop), ends[start:stop]):
            hamming = np.bitwise_count(
                folded[row + 1 - start : end - start] ^ folded[row - start]
            ).sum(1, np.int64)
            size_sum = sizes[row] + sizes[row + 1 : end]
            is_candidate = 100 * (size_sum - hamming) >= percent * (size_sum + hamming)
            bounds[row, row + 1 : end] = (
                is_candidate * (size_sum - hamming) / (size_sum + hamming)
            )
    return bounds + bounds.T


def _shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.vocabulary)[words.ids]
    lengths = words.per_text()
    ngram_hashes = [word_hashes]
    for offset in range(1, width):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[offset:])
    for start, length in zip((np.cumsum(lengths) - lengths).tolist(), lengths.tolist()):
        max_offset = max(min(width, length) - 1, 0)
        hashes = np.sort(ngram_hashes[max_offset][start : start + length - max_offset])
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_sketch(hashes: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
    minhashes = np.full(N_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(high_bits), 1024):
        np.minimum(
            minhashes,
            (_MULTIPLIERS[:, None] * high_bits[start : start + 1024]).min(axis=1),
            out=minhashes,
        )
    n_bits = min(max(2 << len(hashes).bit_length(), _MIN_PARITY_BITS), _MAX_PARITY_BITS)
    parity = (
        np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits).astype(
            np.uint8
        )
        & 1
    )
    return (
        len(hashes),
        xxh3_128_digest(hashes),
        minhashes.astype(np.uint16).tobytes(),
        np.packbits(parity).tobytes(),
    )
