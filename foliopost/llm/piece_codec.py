"""SentencePiece encoding and decoding of whole texts, without a shuffle.

Each task pre-tokenizes its texts into words and segments only the distinct words missing from its cache, using the
shared-prefix search in ``piece_model``. Token ids match the SentencePiece library, except that a literal U+2581 is
encoded with byte fallback instead of being treated as a space, so every valid UTF-8 text round-trips exactly.

Null input returns null, empty text returns no ids, and long texts are never truncated. Invalid UTF-8 bytes are replaced
with U+FFFD. Decoding skips null, out-of-range and control ids. Both operations are column expressions that read no
other row or column, so duplicate rows, other columns and empty tables pass through unchanged.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from foliopost.functions.text import ColumnOrName
from foliopost.llm.piece_model import PieceModel, Segmenter
from foliopost.llm.words import limit_arrow_batch_size, slice_texts

_MAX_REMEMBERED_BYTES = 2 << 20


class PieceCodec:
    """Encode and decode column expressions for a model that is broadcast once to each executor."""

    def __init__(self, spark: SparkSession, model: PieceModel) -> None:
        limit_arrow_batch_size(spark)
        self._shared = spark.sparkContext.broadcast(tuple(model))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of token ids."""
        broadcast_model = self._shared

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                ids for _, ids in _encode(batches, PieceModel(*broadcast_model.value))
            )

        return encode(make_valid_utf8(text))

    def encode_checked(self, text: ColumnOrName) -> Column:
        """Return a struct of ``token_ids`` and ``round_trips``, which is true if the ids decode back to the text."""
        broadcast_model = self._shared

        @arrow_udf("token_ids array<int>, round_trips boolean")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = PieceModel(*broadcast_model.value)
            surfaces = pa.array(model.surfaces)
            for texts, ids in _encode(batches, model):
                round_trips = pc.equal(_decode(ids, surfaces), texts).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["token_ids", "round_trips"]
                )

        return encode_and_decode(make_valid_utf8(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text."""
        broadcast_model = self._shared

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            surfaces = pa.array(PieceModel(*broadcast_model.value).surfaces)
            return (_decode(batch, surfaces) for batch in batches)

        return decode(ids)


def _encode(
    batches: Iterator[pa.Array], model: PieceModel
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield each slice of the input texts together with its token ids."""
    segmenter = Segmenter(model)
    boundary_table = _build_word_boundary_table(model)
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.binary())
    for texts in (
        batch[row_slice] for batch in batches for row_slice in slice_texts(batch)
    ):
        while cached_words.nbytes > _MAX_REMEMBERED_BYTES:
            # Words are cached in first-seen order, so evicting the newer half keeps the frequent ones.
            cached_words, cached_ids = (
                cached_words[: len(cached_words) // 2],
                cached_ids[: len(cached_words) // 2],
            )
        word_lists = _pretokenize(texts, boundary_table)
        words = pa.concat_arrays([cached_words, word_lists.values]).dictionary_encode()
        new_words = words.dictionary[len(cached_words) :]
        order = pc.sort_indices(new_words)
        new_ids = pa.array(
            segmenter.segment(new_words.take(order).to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        cached_ids = pa.concat_arrays(
            [cached_ids, new_ids.take(pc.sort_indices(order))]
        )
        cached_words, encoded_words = words.dictionary, cached_ids.take(
            words.indices[len(cached_words) :]
        )
        offsets, ids = (
            np.frombuffer(buffer, np.int32) for buffer in encoded_words.buffers()[1:]
        )
        yield texts, pa.ListArray.from_arrays(
            offsets[word_lists.offsets] // 4, ids, mask=texts.is_null()
        )


def _build_word_boundary_table(model: PieceModel) -> np.ndarray:
    """Flag the byte pairs that are word boundaries: the second byte starts a character and no piece has the pair."""
    boundary_table = np.ones((256, 256), bool)
    boundary_table[:, 0x80:0xC0] = False
    for left, right in {
        pair for piece in model.ids for pair in pairwise(piece.encode())
    }:
        boundary_table[left, right] = False
    return boundary_table


def _pretokenize(texts: pa.Array, boundary_table: np.ndarray) -> pa.ListArray:
    """Prefix each text with a space and split it into words. Null and empty texts produce no words."""
    prefixed = [
        b" " + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text_offsets = np.cumsum([0, *map(len, prefixed)])
    data = b"".join(prefixed)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table[byte_values[:-1], byte_values[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _decode(id_lists: pa.ListArray, surfaces: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(surfaces))), ids, None
    )
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    pieces = pa.ListArray.from_arrays(
        offsets, surfaces.take(valid_ids).fill_null(b""), mask=id_lists.is_null()
    )
    texts = pc.binary_join(pieces, b"").to_pylist()
    return pa.array(
        [text and text.removeprefix(b" ").decode(errors="replace") for text in texts],
        pa.string(),
    )
