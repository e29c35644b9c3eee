"""Align the tokens of two tokenizers by byte offset, for distillation or embedding transfer between models.

Both tokenizers encode the text with a leading space. A *link* joins an A token and a B token whose byte spans overlap,
and shared token boundaries divide the tokens into *groups*. Each task computes these with ``merge_path`` on a megabyte
of text at a time, so no text is shuffled. Spark then computes the document frequency of every linked pair of ids.

A text has no tokens if it is null or empty, or if its tokens don't round-trip byte for byte. Long texts are never
truncated. Every row counts as a document, including duplicates and rows with a null id. All pairs that tie for an id's
highest count are best matches. Other columns pass through, and empty input returns an empty result.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    desc,
    inline,
    monotonically_increasing_id,
    try_validate_utf8,
    zeroifnull,
)

from foliopost.functions.text import ColumnOrName
from foliopost.llm.columns import unique_column_name
from foliopost.llm.merge_path import find_overlaps
from foliopost.llm.vocabularies import Vocabulary
from foliopost.llm.words import slice_texts
from foliopost.session import session_defaults
from foliopost.sinks.scratch import Scratch

FIELDS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "array<struct<a_stop int, b_stop int, byte_stop int>>",
    "links": "array<struct<a int, b int, n_bytes int>>",
    "pairs": "array<struct<a_id int, b_id int, n_links int>>",
    "sizes": "struct<n_a long, n_b long, n_groups long, n_links long>",
    "notation": "string",
}

# Broadcast the counts of up to this many of the most frequent pairs, so the join on the rest has no hot keys.
BROADCAST_PAIRS = 1 << 20

# Delimiter after an id in the notation: within one side of a group, after side A, after the group and after the text.
_DELIMITERS = (",", "|", ";", "")
# Each document has thousands of pairs, so use a smaller Parquet reader batch size than the default.
_WIDE_ROW_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


class AgreementStats(NamedTuple):
    """Result of ``count_pairs``.

    ``pairs`` has ``a_id``, ``b_id``, their document frequency ``n_docs``, and ``is_best``, which is true if no other
    pair with that ``a_id`` is more frequent. ``documents`` has ``n_best``, the number of a row's links that are best
    matches, and ``count_sum``, the sum of ``n_docs`` over all its links.
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokens(
    text: ColumnOrName,
    a: Vocabulary,
    b: Vocabulary,
    fields: Sequence[str] = ("a_ids", "b_ids", "groups", "links"),
) -> Column:
    """Return a struct column with the requested ``FIELDS`` of a text's token alignment.

    Positions are zero-based, and the leading space is byte 0. ``groups`` holds each group's exclusive end offsets in
    tokens and bytes, and ``links`` holds the indices of two tokens and their overlap in bytes. ``pairs`` counts the
    links per id pair. ``notation`` formats the groups' ids as in ``a1,a2|b1;a3|b2,b3``.
    """

    @arrow_udf(", ".join(f"{name} {FIELDS[name]}" for name in fields))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_strings = pa.array(
            np.arange(max(len(a.surfaces()), len(b.surfaces())))
        ).cast(pa.string())
        labels = pa.concat_arrays(
            [
                pc.binary_join_element_wise(id_strings, delimiter, "")
                for delimiter in _DELIMITERS
            ]
        )
        for texts in (batch[part] for batch in batches for part in slice_texts(batch)):
            alignment = _Alignment(*_tokenize_lossless(texts.to_pylist(), a, b), labels)
            yield pa.StructArray.from_arrays(
                [getattr(alignment, name)() for name in fields], fields
            )

    return align(try_validate_utf8(text))


def count_pairs(aligned: DataFrame, pairs_col: str = "pairs") -> AgreementStats:
    """Count id pairs across all rows and score each row, replacing ``pairs_col`` with ``n_best`` and ``count_sum``."""
    spark = aligned.sparkSession
    scratch = Scratch(aligned.sparkSession)
    aligned = aligned.drop("n_best", "count_sum")
    row_id = unique_column_name(aligned, "row")
    join_keys = ["a_id", "b_id"]
    materialized = scratch.keep(
        aligned.withColumn(row_id, monotonically_increasing_id())
    )
    exploded = materialized.select(row_id, inline(pairs_col))
    with session_defaults(spark, _WIDE_ROW_CONF):
        is_best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
        pairs = scratch.keep(
            exploded.groupBy(*join_keys)
            .agg(count("*").alias("n_docs"))
            .withColumn("is_best", is_best)
        )
        is_common = F.col("n_docs") > _rare_pair_threshold(pairs)
        common_pairs = broadcast(pairs.filter(is_common))
        rare_pairs = pairs.filter(~is_common)
        joined = exploded.join(common_pairs, join_keys)
        if not rare_pairs.isEmpty():
            joined = joined.unionByName(
                exploded.join(common_pairs, join_keys, "left_anti").join(
                    rare_pairs, join_keys
                )
            )
        metrics = {
            "n_best": F.col("is_best").cast("long"),
            "count_sum": F.col("n_docs"),
        }
        sums = joined.groupBy(row_id).agg(
            *(
                F.sum(col * F.col("n_links")).alias(name)
                for name, col in metrics.items()
            )
        )
        documents = (
            materialized.drop(pairs_col)
            .join(scratch.keep(sums), row_id, "left")
            .drop(row_id)
        )
    return AgreementStats(
        pairs, documents.withColumns({name: zeroifnull(name) for name in metrics})
    )


def _rare_pair_threshold(pairs: DataFrame) -> int:
    """Return the smallest document frequency that at most ``BROADCAST_PAIRS`` pairs exceed."""
    histogram = (
        pairs.groupBy("n_docs")
        .count()
        .orderBy(desc("n_docs"))
        .limit(BROADCAST_PAIRS + 1)
    )
    cumulative = histogram.withColumn(
        "n_pairs", F.sum("count").over(Window.orderBy(desc("n_docs")))
    )
    return (
        cumulative.filter(F.col("n_pairs") > BROADCAST_PAIRS)
        .agg(F.max("n_docs"))
        .first()[0]
        or 0
    )


class _Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: their ``ids``, their bytes, and the ``offsets`` that delimit each text."""

    ids: np.ndarray
    surfaces: pa.BinaryArray
    offsets: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Byte offsets of the token boundaries. Token n spans ``bounds[n]`` to ``bounds[n + 1]``."""
        return np.frombuffer(self.surfaces.buffers()[1], np.int32, len(self.ids) + 1)


def _tokenize_lossless(
    texts: list[str | None], *vocabularies: Vocabulary
) -> list[_Tokens]:
    """Tokenize texts with each vocabulary. A text gets no tokens unless it round-trips through all of them."""

    def flatten_tokens(vocabulary: Vocabulary, encoded: list[np.ndarray]) -> _Tokens:
        ids = np.concatenate(encoded).astype(np.int32)
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return _Tokens(ids, vocabulary.surfaces().take(ids), offsets)

    empty_ids = np.empty(0, np.uint32)
    expected = pa.array([f" {text}" if text else "" for text in texts], pa.binary())
    encoded = [
        [
            (
                vocabulary.encode(text if vocabulary.adds_space else f" {text}")
                if text
                else empty_ids
            )
            for text in texts
        ]
        for vocabulary in vocabularies
    ]
    tokenizations = list(map(flatten_tokens, vocabularies, encoded))
    decoded = [
        pc.binary_join(pa.ListArray.from_arrays(t.offsets, t.surfaces), b"")
        for t in tokenizations
    ]
    is_lossless = np.all([pc.equal(actual, expected) for actual in decoded], axis=0)
    if is_lossless.all():
        return tokenizations
    filtered = [
        [ids if is_valid else empty_ids for ids, is_valid in zip(batch, is_lossless)]
        for batch in encoded
    ]
    return list(map(flatten_tokens, vocabularies, filtered))


class _Alignment:
    """Compute the ``FIELDS`` for a batch of texts.

    The whole batch is aligned in a single merge, since the end of a text is a token boundary for both tokenizers.
    """

    def __init__(self, a: _Tokens, b: _Tokens, labels: pa.Array) -> None:
        self._a = a
        self._b = b
        self._labels = labels
        self._n_ids = len(labels) // len(_DELIMITERS)
        self._links = links = find_overlaps(a.bounds[1:], b.bounds[1:])
        group_ends = np.flatnonzero(np.diff(links.group, append=-1))
        self._a_stops = links.a[group_ends] + 1
        self._b_stops = links.b[group_ends] + 1
        self._link_offsets = np.searchsorted(links.a, a.offsets)
        self._group_offsets = np.searchsorted(self._a_stops, a.offsets, side="right")

    def a_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._a.offsets, self._a.ids)

    def b_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._b.offsets, self._b.ids)

    def groups(self) -> pa.Array:
        a_first, b_first = self._first_tokens(self._group_offsets)
        stops = {"a_stop": self._a_stops - a_first, "b_stop": self._b_stops - b_first}
        return _build_list_array(
            self._group_offsets,
            **stops,
            byte_stop=self._a.bounds[self._a_stops] - self._a.bounds[a_first],
        )

    def links(self) -> pa.Array:
        (a, b, _), (a_first, b_first) = self._links, self._first_tokens(
            self._link_offsets
        )
        start = np.maximum(self._a.bounds[a], self._b.bounds[b])
        stop = np.minimum(self._a.bounds[a + 1], self._b.bounds[b + 1])
        return _build_list_array(
            self._link_offsets, a=a - a_first, b=b - b_first, n_bytes=stop - start
        )

    def pairs(self) -> pa.Array:
        bases = np.arange(len(self._link_offsets)) * self._n_ids**2
        pair_keys = (
            self._a.ids[self._links.a] * np.int64(self._n_ids)
            + self._b.ids[self._links.b]
        )
        keys, n_links = np.unique(
            np.repeat(bases[:-1], np.diff(self._link_offsets)) + pair_keys,
            return_counts=True,
        )
        a_id = keys // self._n_ids % self._n_ids
        b_id = keys % self._n_ids
        return _build_list_array(
            np.searchsorted(keys, bases), a_id=a_id, b_id=b_id, n_links=n_links
        )

    def sizes(self) -> pa.Array:
        offset_arrays = (
            self._a.offsets,
            self._b.offsets,
            self._group_offsets,
            self._link_offsets,
        )
        counts = [np.diff(offsets).astype(np.int64) for offsets in offset_arrays]
        return pa.StructArray.from_arrays(counts, ["n_a", "n_b", "n_groups", "n_links"])

    def notation(self) -> pa.Array:
        a_stops = np.append(0, self._a_stops)
        b_stops = np.append(0, self._b_stops)
        run_lengths = np.column_stack([np.diff(a_stops), np.diff(b_stops)]).ravel()
        is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        (ids, delimiter_ids), offsets = (
            np.zeros((2, len(is_a)), np.int32),
            self._a.offsets + self._b.offsets,
        )
        ids[is_a], ids[~is_a] = self._a.ids, self._b.ids
        for i, stops in enumerate(
            [
                a_stops[1:] + b_stops[:-1],
                a_stops[1:] + b_stops[1:],
                offsets[offsets > 0],
            ],
            1,
        ):
            delimiter_ids[stops - 1] = i
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._labels.take(delimiter_ids * self._n_ids + ids)
            ),
            "",
        )

    def _first_tokens(self, offsets: np.ndarray) -> list[np.ndarray]:
        """For each element of the lists with these offsets, return the index of its text's first token in A and B."""
        return [
            np.repeat(tokens.offsets[:-1], np.diff(offsets))
            for tokens in (self._a, self._b)
        ]


def _build_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
