"""Test SentencePiece encoding and decoding against the reference library, brute force and round trips."""

import os
import random
from array import array
from itertools import product
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor

from foliopost.llm.piece_codec import _encode
from foliopost.llm.piece_model import PieceModel, Segmenter, load_piece_model
from foliopost.llm.queries import PIECE_MODEL_FILE, encoded_documents, piece_codec
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, read_sample_rows
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def test_query_token_ids_match_sentencepiece(spark, samples, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    rows = sorted(read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text"))
    expected = [
        (doc_id, ids := reference.encode(text), True, len(ids)) for doc_id, text in rows
    ]
    assert (
        sorted(collect_tuples(encoded_documents(spark, str(samples / "sf0.001"))))
        == expected
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model_file):
    rng = random.Random(5)
    reference = SentencePieceProcessor(model_file=model_file)
    pieces = [
        *load_piece_model(model_file).ids,
        *[" ", "  ", "\n", "\U0001f9a6", "<s>", "<0x41>"] * 999,
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    texts += [char * count for char in " a=." for count in range(50)] + ["ab" * 20_000]
    codec = piece_codec(spark)
    encoded_df = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)]).select(
        "text", codec.encode("text").alias("ids")
    )
    rows = collect_tuples(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert len(rows) == len(EDGE_CASE_ROWS) + len(texts)
    for text, ids, decoded in rows:
        assert decoded == text and ids == (
            None if text is None else reference.encode(text)
        )


@pytest.mark.parametrize("remembered_bytes", [0, 500, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(
    model_file, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(
        "foliopost.llm.piece_codec._MAX_REMEMBERED_BYTES", remembered_bytes
    )
    rng = random.Random(12)
    reference = SentencePieceProcessor(model_file=model_file)
    texts = [
        " ".join(generate_words(rng, n_words, "abcé"))
        for n_words in (0, 200, 1, 200, 0, 200)
    ] * 2
    encoded = _encode(
        (pa.array([text]) for text in texts), load_piece_model(model_file)
    )
    assert [ids[0].as_py() for _, ids in encoded] == reference.encode(texts)


def test_preserves_literal_word_boundary_marker_and_replaces_invalid_input(spark):
    codec = piece_codec(spark)
    marker_text = "a\N{LOWER ONE EIGHTH BLOCK}b"
    texts = [lit(marker_text), unhex(lit("61FF")).cast("string")]
    malformed_ids = F.array(*map(lit, [1, 100, None, -1, 10**6, 2, 258]))
    decoded_df = spark.range(1).select(
        F.array(
            *(codec.decode(ids) for ids in [*map(codec.encode, texts), malformed_ids])
        )
    )
    assert collect_tuples(decoded_df) == [([marker_text, "a\ufffd", "a\ufffd"],)]
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_unigram_model_finds_most_likely_segmentation_in_one_step_per_prefix():
    rng = random.Random(6)
    words = sorted(
        "".join(letters)
        for length in range(1, 7)
        for letters in product("abc", repeat=length)
    )
    scores = {
        piece: -9 * rng.random()
        for piece in words
        if len(piece) == 1 or len(piece) < 5 and rng.random() < 0.4
    }
    ids = {piece: token_id for token_id, piece in enumerate(scores)}

    def enumerate_segmentations(word):
        prefixes = (
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        )
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in enumerate_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    segmenter = Segmenter(PieceModel(ids, scores, [], [], is_bpe=False))
    steps_spy = segmenter._steps = MagicMock(
        **{"__getitem__.side_effect": segmenter._steps.__getitem__}
    )
    best = (
        max(
            enumerate_segmentations(word),
            key=lambda pieces: sum(map(scores.get, pieces)),
        )
        for word in words
    )
    for actual, expected in zip(segmenter.segment(words), best, strict=True):
        assert sorted(array("i", actual)) == sorted(map(ids.get, expected))
    assert steps_spy.__getitem__.call_count == len(words)


@pytest.mark.parametrize("is_bpe, expected", [(False, [0, 1]), (True, [1, 0])])
def test_tie_breaking_prefers_longer_last_piece_or_leftmost_merge(is_bpe, expected):
    model = PieceModel(
        {"a": 0, "aa": 1}, {"a": -1.0, "aa": -2.0}, range(256), [b"a", b"aa"], is_bpe
    )
    assert [
        list(memoryview(ids).cast("i")) for ids in Segmenter(model).segment(["aaa"])
    ] == [expected]
