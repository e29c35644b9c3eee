"""Test exact deduplication against SQL and pure-Python references."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, raise_error, when

from foliopost.llm import exact_dedup
from foliopost.llm.exact_dedup import PREFIX_CHARS, drop_exact_copies, mark_exact_copies
from foliopost.llm.queries import exact_duplicates
from foliopost.specs import spec_file
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, ascii_lower
from tests.support import assert_same_rows, get_final_plan, collect_tuples

SHARED_PREFIX = "x" * PREFIX_CHARS
TEXTS = [
    "Same",
    "sAME",
    "same",
    "samE ",
    "some",
    "É",
    "é",
    SHARED_PREFIX + "A",
    SHARED_PREFIX + "a",
    SHARED_PREFIX + "b",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate([*TEXTS, LONG_TEXT.upper(), LONG_TEXT[:-1] + "!", "No id at all"]),
]
DUPLICATE_GROUPS = {
    ascii_lower(text): [
        doc_id for doc_id, other in ROWS if ascii_lower(other) == ascii_lower(text)
    ]
    for _, text in ROWS
}
RETAINED_IDS = {
    text: max(doc_id for doc_id in ids if doc_id is not None)
    for text, ids in DUPLICATE_GROUPS.items()
}


def test_query_matches_sql_spec_without_python_udfs(spark, samples):
    result_df = exact_duplicates(spark, str(samples / "sf0.01"))
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(samples / "sf0.01/documents.parquet")
        )
        assert_same_rows(
            result_df, pa.table(connection.sql(spec_file(exact_duplicates).read_text()))
        )
    assert "Python" not in get_final_plan(result_df)


def test_marks_every_row_and_preserves_other_columns(spark):
    marked_df = mark_exact_copies(documents(spark, ROWS))
    assert "text" not in marked_df.columns
    expected = [
        (
            doc_id,
            RETAINED_IDS[ascii_lower(text)],
            len(DUPLICATE_GROUPS[ascii_lower(text)]),
        )
        for doc_id, text in ROWS
    ]
    assert Counter(
        collect_tuples(
            marked_df, "doc_id", "keep_id", "group_size", "kept", "digest", "_tag"
        )
    ) == Counter((*row, row[0] == row[1], "own", "own") for row in expected)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    retained_rows = {
        (doc_id, text)
        for doc_id, text in ROWS
        if doc_id == RETAINED_IDS[ascii_lower(text)]
    }
    assert_same_rows(
        drop_exact_copies(documents(spark, ROWS)), documents(spark, list(retained_rows))
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    original_digest = exact_dedup.text_digest
    guarded_digest = when(
        col("text").startswith("copy"), original_digest("text")
    ).otherwise(raise_error("hashed needlessly"))
    monkeypatch.setattr(exact_dedup, "text_digest", lambda _: guarded_digest)
    docs_df = documents(
        spark,
        list(
            enumerate(
                ["copy", "copy", "lone", SHARED_PREFIX + "a", SHARED_PREFIX + "ab"]
            )
        ),
    )
    assert drop_exact_copies(docs_df).count() == 4


def test_results_are_unchanged_when_groups_exceed_broadcast_limit(
    spark, many_tasks, monkeypatch
):
    expected = [
        operator(documents(spark, ROWS))
        for operator in (mark_exact_copies, drop_exact_copies)
    ]
    monkeypatch.setattr("foliopost.operators.hot_keys.BROADCAST_KEYS", 0)
    assert_same_rows(mark_exact_copies(documents(many_tasks, ROWS)), expected[0])
    assert_same_rows(drop_exact_copies(documents(many_tasks, ROWS)), expected[1])


def test_handles_empty_input(spark):
    assert (
        mark_exact_copies(documents(spark, [])).count()
        == drop_exact_copies(documents(spark, [])).count()
        == 0
    )
