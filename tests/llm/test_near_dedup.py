"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    concat_ws,
    lit,
    sequence,
    transform,
)

from foliopost.llm import tiles
from foliopost.llm.chosen_path import SimilarityConfig, descend, root_nodes
from foliopost.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from foliopost.llm.queries import near_duplicates
from foliopost.llm.shingles import sketch
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_words,
    read_sample_rows,
    split_words,
)
from tests.support import collect_tuples

SEARCH = SimilarityConfig(width=3, percent=85)


def brute_force(rows, config):
    def get_shingles(text):
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - config.width + 1, bool(words)))
        return {tuple(words[start : start + config.width]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * (overlap := len(left & right)) >= config.percent * (
            len(left) + len(right) - overlap
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def crowd(rng, n_words, n_copies, max_edits):
    """Generate copies of one text with a few words replaced, only some of which meet the similarity threshold."""
    original = generate_words(rng, n_words)
    edit_positions = (
        rng.sample(range(n_words), rng.randint(0, max_edits)) for _ in range(n_copies)
    )
    return [
        " ".join(
            rng.choice("XYZ") if i in positions else word
            for i, word in enumerate(original)
        )
        for positions in edit_positions
    ]


def test_query_matches_brute_force(spark, samples):
    rows = read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    assert Counter(
        collect_tuples(near_duplicates(spark, str(samples / "sf0.01")))
    ) == brute_force(rows, SEARCH)


def test_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{number}" for number in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(100, 300, 5)]
    at_threshold = [
        " ".join(words[start:stop])
        for start, stop in ((0, 19), (0, 22), (30, 48), (30, 51))
    ]
    short_texts = [
        "One",
        "oNE",
        "one ID",
        "one id too",
        "no id at all",
        "é\u00a0two \U0001f331 texts\x00\x1c",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*chain, *at_threshold, *short_texts, LONG_TEXT[50_000:], None]),
    ]
    assert Counter(
        collect_tuples(near_duplicate_groups(documents(spark, rows), SEARCH))
    ) == brute_force(rows, SEARCH)


def test_large_buckets_are_resolved_split_and_tiled_without_missing_matches(
    many_tasks, monkeypatch
):
    monkeypatch.setattr("foliopost.llm.near_dedup._TILED_BLOCKS", 2)
    rng = random.Random(2)
    config = SimilarityConfig(leaf_size=12)
    boilerplate = " ".join(generate_words(rng, 90))
    templated_texts = [
        f"{boilerplate} {' '.join(generate_words(rng, 40))}" for _ in range(150)
    ]
    texts = (
        crowd(rng, 120, 300, 6)
        + crowd(rng, 60, 100, 3)
        + templated_texts
        + [text + " more" for text in templated_texts[::9]]
    )
    rows = list(enumerate(texts))
    assert Counter(
        collect_tuples(near_duplicate_groups(documents(many_tasks, rows), config))
    ) == brute_force(rows, config)


def test_matches_templated_documents_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    config = SimilarityConfig(leaf_size=16)
    tile_row_counts = []
    boilerplate = generate_words(rng, 170)
    docs = [boilerplate + generate_words(rng, 30) for _ in range(900)]
    # Add matches on rare shingles and on the boilerplate alone, including a document just short enough to match.
    docs += [doc[:-5] for doc in docs[:9]] + [
        boilerplate[5:] + generate_words(rng, n_extra) for n_extra in range(10, 30, 2)
    ]
    rows = list(enumerate(map(" ".join, docs)))

    def possible_pairs_spy(members_df, *args):
        tile_row_counts.append(members_df.count())
        return tiles.possible_pairs(members_df, *args)

    monkeypatch.setattr("foliopost.llm.near_dedup.possible_pairs", possible_pairs_spy)
    assert Counter(
        collect_tuples(near_duplicate_groups(documents(spark, rows), config))
    ) == brute_force(rows, config)
    assert sum(tile_row_counts) < len(rows) ** 2 / config.leaf_size / 5


def test_finds_all_matches_when_bitmap_filter_prunes_nothing(spark, monkeypatch):
    monkeypatch.setattr(
        tiles, "similarity_bounds", lambda sizes, *_: 1 - np.eye(len(sizes))
    )
    rows = list(enumerate(crowd(random.Random(3), 100, 30, 5)))
    assert Counter(
        collect_tuples(near_duplicate_groups(documents(spark, rows), SEARCH))
    ) == brute_force(rows, SEARCH)


def test_trees_reach_target_recall_at_threshold(spark):
    config = SimilarityConfig(width=1, percent=80, recall=0.9, stride_levels=8)

    def get_deepest_nodes(first, last):
        words = transform(
            sequence(lit(first), lit(last)), lambda word: concat_ws("-", "id", word)
        )
        return descend(
            root_nodes(config.n_trees(1)),
            sketch(array_join(words, " "), 1).tokens,
            config,
        )

    recall = (
        spark.range(3000)
        .filter(arrays_overlap(get_deepest_nodes(1, 90), get_deepest_nodes(11, 100)))
        .count()
        / 3000
    )
    assert 0.87 < recall < 0.99


def test_tree_depth_grows_faster_than_tree_count_with_corpus_size():
    shallow = SEARCH.n_strides(0)
    deep = SEARCH.n_strides(10**10)
    assert (shallow, deep) == (2, 7) and SEARCH.n_trees(deep) < 2 * SEARCH.n_trees(
        shallow
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(4), 200))
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (2, text + " more"),
            (None, text),
            (5, None),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "kept")) == Counter(
        (doc_id, "own") for doc_id in (2, None, 5, 6)
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(recall=1)
