"""Test sequence packing against the tokenizers library and a linear-scan best-fit reference. Texts are synthetic."""

import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from struct import pack

import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from foliopost.llm.queries import BYTE_MODEL_FILE, packed_pieces, get_tokenizer_path
from foliopost.llm.sequence_packing import (
    OpenBins,
    PackingConfig,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from foliopost.llm.vocabularies import ByteBpe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_MODEL_FILE))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteBpe(spark, get_tokenizer_path(BYTE_MODEL_FILE), read_special=True)


def reference_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        for piece in range(-(-len(ids) // capacity)):
            length = (len(ids) - start) % capacity or capacity
            yield doc_id, piece, start, length, pack(
                f"<{length}I", *ids[start : start + length]
            )
            start += length


def reference_best_fit(lengths, capacity, max_open_bins):
    """Yield the best-fit bin ID and offset for each length. ``bin_loads`` holds the open bins in LRU order."""
    bin_loads, n_bins = {}, 0
    for length in lengths:
        candidates = [
            bin_id
            for bin_id in reversed(bin_loads)
            if bin_loads[bin_id] + length <= capacity
        ]
        bin_id = max(candidates, key=bin_loads.get, default=n_bins)
        n_bins = n_bins + (not candidates)
        offset = bin_loads.pop(bin_id, 0)
        bin_loads[bin_id] = offset + length
        if bin_loads[bin_id] == capacity or len(bin_loads) > max_open_bins:
            del bin_loads[max(reversed(bin_loads), key=bin_loads.get)]
        yield bin_id, offset


def sequence_lengths(packed, capacity):
    """Return the length of each sequence, asserting that it is contiguous and within capacity."""
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == length_by_sequence[sequence_id] <= capacity - length
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@pytest.mark.parametrize("limit", [1, 3, 20])
def test_bitset_bin_selection_and_eviction_match_linear_scan(limit):
    lengths = random.Random(limit).choices(range(1, 41), k=3000)
    bins = OpenBins(40, limit)
    assert list(map(bins.place, lengths)) == list(
        reference_best_fit(lengths, 40, limit)
    )


def test_fullest_bin_is_evicted_first():
    assert list(map(OpenBins(10, 2).place, [7, 8, 6, 2, 4])) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (0, 7),
        (2, 6),
    ]


def test_query_matches_reference_token_ids_and_packs_near_optimally(
    spark, samples, library
):
    packed = packed_pieces(spark, str(samples / "sf0.01")).toArrow()
    expected_pieces = reference_pieces(
        library,
        read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text"),
        2048,
    )
    actual = collect_tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(actual) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces
    )
    lengths = sequence_lengths(packed, 2048)
    assert len(lengths) < sum(lengths) / 2048 + 2


def test_edge_case_rows_are_split_packed_and_assembled(many_tasks, library, vocabulary):
    config = PackingConfig(capacity=512, open_bins=2, lane_pieces=300)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "one<|endoftext|>two"),
        *((n, " a" * n) for n in (510, 511, 512, 1023, 1024)),
    ]
    packed = pack_pieces(
        split_documents(documents(many_tasks, rows), vocabulary, config), config
    )
    actual = collect_tuples(
        packed.orderBy("sequence_id", "offset"),
        "doc_id",
        "piece",
        "start",
        "length",
        "token_ids",
    )
    assert Counter(actual) == Counter(reference_pieces(library, rows, 512))
    sequences = collect_tuples(
        assemble_sequences(packed).orderBy("sequence_id"), "token_ids", "offsets"
    )
    assert [len(ids) // 4 for ids, _ in sequences] == sequence_lengths(packed, 512)
    assert b"".join(ids for ids, _ in sequences) == b"".join(
        piece[-1] for piece in actual
    )
    assert sum(len(offsets) for _, offsets in sequences) == len(actual)


def test_skewed_duplicate_rows_spread_across_lanes_and_pack_near_optimally(many_tasks):
    length = expr("if(id < 10000, 60, pmod(hash(id), 50) + 1)").alias("length")
    pieces = many_tasks.range(30_000).select(
        length, *map(lit("own").alias, ("ticket", "offset", "a.b"))
    )
    packed = pack_pieces(
        pieces, PackingConfig(capacity=100, open_bins=128, lane_pieces=4000)
    ).toArrow()
    lengths = sequence_lengths(packed, 100)
    pieces_per_lane = Counter(n >> 32 for (n,) in collect_tuples(packed, "sequence_id"))
    assert Counter(collect_tuples(packed, "ticket", "a.b")) == {("own", "own"): 30_000}
    # Lower bound: one sequence per 60-token piece, plus one per two pieces too long to share a sequence with one.
    lower_bound = sum(
        1 if length == 60 else (length > 40) / 2
        for (length,) in collect_tuples(packed, "length")
    )
    assert (
        len(pieces_per_lane) == 8
        and max(pieces_per_lane.values()) < 4000
        and len(lengths) < 1.002 * lower_bound
    )


def test_encoding_matches_reference_for_unicode_and_long_runs(library, vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    random_text = "".join(
        random.Random(5).choices(
            [*" \n\t\r\x1c\x85  'st1é!", "<|endoftext|>"], k=20_000
        )
    )
    for text in (
        "'s".join(characters),
        random_text,
        " " * 1_100_000 + "x<|endoftext|>",
        "a" * 50_000,
    ):
        assert (
            vocabulary.encode(text).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_handles_empty_table_and_rejects_invalid_inputs(spark, vocabulary, tmp_path):
    assert (
        assemble_sequences(
            pack_pieces(split_documents(documents(spark, []), vocabulary))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (2048,), (2049,)], "length long")
        )
    tokenizer_config = json.loads(
        Path(get_tokenizer_path(BYTE_MODEL_FILE)).read_text()
    ) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe(spark, str(tmp_path / "other.json"))
