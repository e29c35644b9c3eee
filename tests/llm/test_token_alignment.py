"""Test token alignment against both tokenizer libraries and a byte-by-byte reference. Texts are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foliopost.llm import token_alignment
from foliopost.llm.merge_path import find_overlaps, split_diagonals
from foliopost.llm.queries import (
    BYTE_MODEL_FILE,
    PIECE_MODEL_FILE,
    token_alignments,
    get_tokenizer_path,
)
from foliopost.llm.token_alignment import align_tokens, count_pairs
from foliopost.llm.vocabularies import ByteBpe, SentencePieceVocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import collect_tuples

EDGE_CASE_TEXTS = [
    "a▁b",
    "<|endoftext|> <s> <0x41>",
    " ",
    "  two  spaces ",
    "日本語 \U0001f331́",
    "x",
    None,
    "�",
]


class ReferenceAligner:
    def __init__(self):
        self.a = Tokenizer.from_file(get_tokenizer_path(BYTE_MODEL_FILE))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))
        pieces = (
            self.b.id_to_piece(n).replace("▁", " ") for n in range(self.b.vocab_size())
        )
        self.b_bytes = [
            bytes.fromhex(p[3:5]) if self.b.is_byte(n) else p.encode()
            for n, p in enumerate(pieces)
        ]

    def __call__(self, text):
        """Return the token IDs from both tokenizers, the alignment groups and the links."""
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        b_ids = self.b.encode(text or "")
        if not text or b"".join(self.b_bytes[n] for n in b_ids) != f" {text}".encode():
            return [], [], [], []
        return (
            a_encoding.ids,
            b_ids,
            *align_by_bytes(
                list(map(len, a_encoding.tokens)), [len(self.b_bytes[n]) for n in b_ids]
            ),
        )


def align_by_bytes(*token_lengths):
    byte_to_token = (
        [index for index, length in enumerate(side) for _ in range(length)]
        for side in token_lengths
    )
    a_stops, b_stops = (
        {end: count for count, end in enumerate(accumulate(side), 1)}
        for side in token_lengths
    )
    groups = [(a_stops[end], b_stops[end], end) for end in a_stops if end in b_stops]
    return groups, [
        (*indices, n_bytes) for indices, n_bytes in Counter(zip(*byte_to_token)).items()
    ]


def reference_report(rows):
    align = ReferenceAligner()
    alignments = [(doc_id, *align(text)) for doc_id, text in rows]
    pairs_per_doc = [
        [(a_ids[a], b_ids[b]) for a, b, _ in links]
        for _, a_ids, b_ids, _, links in alignments
    ]
    pair_counts = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, a_ids, b_ids, groups, _), pairs in zip(alignments, pairs_per_doc):
        grouped_ids = (
            (a_ids[a:a_stop], b_ids[b:b_stop])
            for (a, b, _), (a_stop, b_stop, _) in pairwise([(0,) * 3, *groups])
        )
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in grouped_ids
        )
        sizes = map(len, (a_ids, b_ids, groups, pairs))
        n_best = sum(pair_counts[pair] == max_counts[pair[0]] for pair in pairs)
        count_sum = sum(map(pair_counts.get, pairs))
        yield doc_id, *sizes, n_best, count_sum, serialized and sha256(
            serialized.encode()
        ).hexdigest()


@pytest.fixture(scope="module")
def vocabularies(spark):
    return ByteBpe(spark, get_tokenizer_path(BYTE_MODEL_FILE)), SentencePieceVocabulary(
        spark, get_tokenizer_path(PIECE_MODEL_FILE)
    )


@pytest.mark.parametrize("piece_steps", [1, 2, 7, 500])
def test_overlaps_are_independent_of_merge_path_partition_size(piece_steps):
    rng = random.Random(piece_steps)
    for _ in range(60):
        a_ends, b_ends = (
            np.array(
                [*sorted(rng.sample(range(1, 90), rng.choice([0, 3, 40, 89]))), 90]
            )
            for _ in "ab"
        )
        merged = [
            side
            for _, side in sorted(
                [*((end, "a") for end in a_ends), *((end, "b") for end in b_ends)]
            )
        ]
        diagonals = np.arange(len(merged) + 1)
        assert split_diagonals(a_ends, b_ends, diagonals).tolist() == [
            merged[:n].count("a") for n in diagonals
        ]
        groups, links = align_by_bytes(
            np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        )
        expected = [
            (a, b, sum(a >= a_stop for a_stop, _, _ in groups)) for a, b, _ in links
        ]
        assert list(zip(*find_overlaps(a_ends, b_ends, piece_steps))) == expected


def test_query_counts_match_python_reference(spark, samples, tmp_path):
    rows = [
        *read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert Counter(collect_tuples(token_alignments(spark, str(tmp_path)))) == Counter(
        reference_report(rows)
    )


def test_pairs_over_broadcast_limit_fall_back_to_join(many_tasks, samples, monkeypatch):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 300)
    rows = read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    assert sorted(
        collect_tuples(token_alignments(many_tasks, str(samples / "sf0.001")))
    ) == sorted(reference_report(rows))


def test_token_ids_groups_and_links_match_reference(spark, samples, vocabularies):
    texts = EDGE_CASE_TEXTS + [
        text
        for (text,) in read_sample_rows(samples / "sf0.001", "documents", "text")[:20]
    ]
    docs = documents(spark, list(enumerate(texts))).withColumn(
        "found", align_tokens("text", *vocabularies)
    )
    actual = [
        (
            a_ids,
            b_ids,
            *(
                [tuple(entry.values()) for entry in entries]
                for entries in (groups, links)
            ),
        )
        for a_ids, b_ids, groups, links in collect_tuples(
            docs.orderBy("doc_id").select("found.*")
        )
    ]
    assert actual == list(map(ReferenceAligner(), texts))


def test_tied_pairs_are_all_marked_best_and_extra_columns_are_preserved(spark):
    rows = [
        ("one", [(1, 5, 2), (1, 6, 1)]),
        ("two", [(1, 5, 1), (1, 6, 3), (1, 7, 4)]),
        (None, []),
        (None, None),
    ]
    agreement = count_pairs(
        spark.createDataFrame(
            rows, f"row string, pairs {token_alignment.FIELDS['pairs']}"
        )
    )
    assert sorted(collect_tuples(agreement.pairs)) == [
        (1, 5, 2, True),
        (1, 6, 2, True),
        (1, 7, 1, False),
    ]
    assert Counter(collect_tuples(agreement.documents)) == {
        ("one", 3, 6): 1,
        ("two", 4, 12): 1,
        (None, 0, 0): 2,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_empty_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(collect_tuples(token_alignments(spark, str(tmp_path)))) == [
        (doc_id, *[0] * 6, "") for doc_id, _ in rows
    ]
