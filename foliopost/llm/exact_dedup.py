"""Exact deduplication by progressive refinement: compare length, then prefix, then SHA-256.

Texts are duplicates if they are identical after ASCII lowercasing. Each stage only considers groups that still have
multiple rows. The first two stages therefore shuffle just 12 bytes per document, and only the remaining candidates are
lowercased and hashed in full. Candidates are selected by a join on their groups' hashes. If those hashes are few enough
to broadcast, no other text is shuffled; otherwise, the texts are shuffled once.

Null text is treated as empty, and texts are compared in full regardless of length. Repeated rows all count towards the
group size, and a null id sorts before any other. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from foliopost.functions.text import ColumnOrName
from foliopost.llm.columns import (
    fold_case,
    null_to_empty,
    quoted_columns,
    unique_column_name,
)
from foliopost.operators.hot_keys import split_by_key_hash, skew_join
from foliopost.sinks.scratch import Scratch

PREFIX_CHARS = 128


def text_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 of the normalized text as lowercase hex."""
    return sha2(fold_case(null_to_empty(text)), 256)


def mark_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the text column and add ``keep_id`` (the largest id in the duplicate group), ``group_size`` and ``kept``.

    Existing columns with these names are replaced. ``kept`` is true when the row's id equals ``keep_id``, so repeated
    rows get the same flag.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    scratch = Scratch(docs.sparkSession)
    fingerprint_col = unique_column_name(docs, "probe")
    digest_col = unique_column_name(docs, "digest")
    fingerprinted = scratch.keep(
        docs.withColumn(fingerprint_col, _fingerprint(text_col)).drop(text_col)
    )
    duplicate_keys = scratch.keep(
        _find_duplicate_fingerprints(fingerprinted.select(f"{fingerprint_col}.*"))
    )
    unique_docs = split_by_key_hash(fingerprinted, duplicate_keys, fingerprint_col)[
        1
    ].drop(fingerprint_col)
    candidates = split_by_key_hash(docs, duplicate_keys, _fingerprint(text_col))[0]
    candidates = scratch.keep(
        candidates.withColumn(digest_col, unhex(text_digest(text_col))).drop(text_col)
    )
    groups = candidates.groupBy(digest_col).agg(
        F.max(id_col).alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_docs.withColumns(
        {"keep_id": col(id_col), "group_size": lit(1).cast("long")}
    )
    marked = singletons.unionByName(
        skew_join(candidates, groups, [digest_col]).drop(digest_col)
    )
    return marked.withColumn("kept", col(id_col).eqNullSafe(col("keep_id")))


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id in each group. Columns are unchanged."""
    scratch = Scratch(docs.sparkSession)
    fingerprint = _fingerprint(text_col)
    duplicate_keys = scratch.keep(
        _find_duplicate_fingerprints(
            scratch.keep(docs.select(fingerprint.alias("probe")).select("probe.*"))
        )
    )
    candidates, unique_docs = split_by_key_hash(docs, duplicate_keys, fingerprint)
    max_id_row = max_by(
        struct(*quoted_columns(docs)), struct(id_col, xxhash64(text_col))
    )
    return unique_docs.union(
        candidates.groupBy(unhex(text_digest(text_col)))
        .agg(max_id_row.alias("row"))
        .select("row.*")
    )


def _fingerprint(text_col: str) -> Column:
    """Return a struct of the text's byte ``length`` and its ``prefix`` hash."""
    prefix_hash = xxhash64(
        fold_case(substring(null_to_empty(text_col), 1, PREFIX_CHARS))
    )
    return struct(
        octet_length(null_to_empty(text_col)).alias("length"),
        prefix_hash.alias("prefix"),
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return fingerprints shared by multiple rows, as ``probe``. Prefixes are only compared for duplicate lengths."""
    same_length = skew_join(
        fingerprints,
        _find_duplicate_keys(fingerprints, "length"),
        ["length"],
        "left_semi",
    )
    return _find_duplicate_keys(same_length, "length", "prefix").select(
        struct("length", "prefix").alias("probe")
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)
