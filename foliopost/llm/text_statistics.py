"""Counts that describe a text's structure, and the derived ratios used as quality features."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from foliopost.functions.text import ColumnOrName
from foliopost.llm.columns import null_to_empty
from foliopost.llm.words import (
    Words,
    dictionary_encode_parts,
    first_occurrence_indices,
    factorize_pairs,
    slice_texts,
    split_words,
)

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any three-word window that the text has twice or more",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
    "n_short_words": "words of up to three characters",
    "n_upper_words": "words with capitals and no small letters",
    "n_alpha_words": "words of letters alone",
}

Counts = Mapping[str, np.ndarray]


def text_counts(text: ColumnOrName) -> Column:
    """Return a struct column of the ``COUNTS`` for the full text. All counts are 0 for null input."""

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[part] for batch in batches for part in slice_texts(batch)):
            counts = compute_text_counts(texts, split_words(texts))
            yield pa.StructArray.from_arrays(
                [counts[name] for name in COUNTS], list(COUNTS)
            )

    return compute_counts(null_to_empty(text))


def compute_text_counts(texts: pa.Array, words: Words) -> Counts:
    """Compute the ``COUNTS`` for a batch of texts that are already split into words."""

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.per_text(vocab_values.to_numpy(zero_copy_only=False)[words.ids])

    raw_lines = pc.split_pattern(texts, "\n")
    lines = dictionary_encode_parts(
        raw_lines, pc.not_equal(pc.ascii_trim_whitespace(raw_lines.flatten()), "")
    )
    distinct_words, frequencies = term_frequencies(words)
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, distinct_words.owners, frequencies)
    lengths = pc.utf8_length(words.vocabulary)
    return {
        "n_words": words.per_text(),
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_lines": lines.per_text(),
        "n_dup_lines": lines.per_text() - term_frequencies(lines)[0].per_text(),
        "n_repeat_words": words.per_text(_in_repeated_window(words)),
        "n_distinct_words": distinct_words.per_text(),
        "n_top_word": max_frequency,
        "n_short_words": sum_per_text(pc.less_equal(lengths, 3)),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_alpha_words": sum_per_text(pc.utf8_is_alpha(words.vocabulary)),
    }


def term_frequencies(words: Words) -> tuple[Words, np.ndarray]:
    """Return each text's distinct words and their frequencies within that text."""
    pair_ids = factorize_pairs(words.owners, words.ids)
    first_indices = first_occurrence_indices(pair_ids)
    return words._replace(
        ids=words.ids[first_indices], owners=words.owners[first_indices]
    ), np.bincount(pair_ids)


def normalize_counts(counts: Counts) -> np.ndarray:
    """Return one row per text of per-word and per-line ratios, which are roughly independent of text length."""
    n_words = np.maximum(counts["n_words"], 1)
    n_lines = np.maximum(counts["n_lines"], 1)
    per_word = [
        counts[name] / n_words
        for name in COUNTS
        if name not in ("n_words", "n_lines", "n_dup_lines")
    ]
    return np.column_stack([*per_word, counts["n_dup_lines"] / n_lines])


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    window_ids = words.owners[starts]
    for offset in range(3):
        window_ids = factorize_pairs(window_ids, words.ids[starts + offset])
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    mask = np.zeros(len(words.ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
