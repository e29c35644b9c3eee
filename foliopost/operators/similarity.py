"""Exact similarity self-join that finds all string pairs within edit distance 2 without a cross join.

Two edits leave at least one of a string's three segments unchanged, so a matching pair must share a segment at nearly
the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each segment defines a *bucket* that holds its *indexed*
strings (``is_own``), all of the same length, and the *probe* strings that contain it at a compatible position. This is
enough unless the segment is very frequent, as with a common surname. Similar strings remain similar once the shared
segment is removed, so an oversized bucket is split again on the remainder until each has few indexed strings.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    split,
    struct,
    xxhash64,
    zip_with,
)

from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch

MAX_EDITS = 2
MAX_OWNERS = 256

_SEGMENTS = MAX_EDITS + 1

# Positions at which a string may contain a segment of a match that is `length_diff` characters shorter. There is always
# an unchanged segment with at most as many edits on either side as there are segments on that side, which bounds `shift`.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_similar_pairs(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Find all pairs of distinct strings within edit distance 2 in each group.

    The result has ``group_col``, ``text_a``, ``text_b`` and ``distance``.
    """
    scratch, matches = Scratch(df.sparkSession), []
    texts = df.select(group_col, col(text_col).alias("text")).distinct()
    entries = texts.withColumn(
        "shorter", explode(lit(list(range(MAX_EDITS + 1))))
    ).withColumns(
        {
            "rest": col("text"),
            "bucket": xxhash64(group_col),
            "is_own": col("shorter") == 0,
        }
    )
    while True:
        entries = scratch.keep(
            _split_buckets(entries.filter(_owner_length() >= 0), group_col)
        )
        matches.append(
            _match_within_buckets(entries.filter(~col("is_crowded")), group_col)
        )
        if entries.filter("is_crowded").isEmpty():
            return reduce(DataFrame.union, matches).distinct()
        entries = _strip_common_affixes(entries.filter("is_crowded"))


def _owner_length() -> Column:
    """Return the length of ``rest`` for a bucket's indexed strings."""
    return F.length("rest") - col("shorter")


def _split_buckets(entries: DataFrame, group_col: str) -> DataFrame:
    """Rebucket each entry by the segments of its ``rest``, keeping only buckets that can produce a candidate pair."""
    probes = array(*(struct(*map(lit, probe)) for probe in _PROBES))
    length = _owner_length()
    start, end = (
        floor((col("segment") + offset) * length / _SEGMENTS).cast("int")
        for offset in (0, 1)
    )
    position = start + col("shift") + 1
    entries = (
        entries.select("*", inline(probes).alias("difference", "segment", "shift"))
        .filter(
            (col("difference") == col("shorter"))
            & position.between(1, F.length("rest") - (end - start) + 1)
        )
        .select(
            *(group_col, "text", "shorter"),
            overlay("rest", lit(""), position, end - start).alias("rest"),
            xxhash64(
                "bucket", length, "segment", col("rest").substr(position, end - start)
            ).alias("bucket"),
            (col("is_own") & (col("shift") == 0)).alias("is_own"),
        )
    )
    # Indexed strings with at most two characters remaining all match each other, so further splitting doesn't help.
    is_oversized = (count_if("is_own") > MAX_OWNERS) & (
        F.max(_owner_length()) > MAX_EDITS
    )
    has_candidates = bool_or("is_own") & (count("*") > 1)
    buckets = entries.groupBy("bucket").agg(
        is_oversized.alias("is_crowded"), has_candidates.alias("is_shared")
    )
    return skew_join(entries, buckets.filter("is_shared").drop("is_shared"), ["bucket"])


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``. This preserves edit distances."""

    def get_common_prefix_length(text: Column) -> Column:
        char_matches = zip_with(
            split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    prefix_length = least(get_common_prefix_length(col("rest")), F.min(_owner_length()))
    suffix_length = least(
        get_common_prefix_length(reverse("rest")),
        F.min(_owner_length()) - prefix_length,
    )
    affix_lengths = entries.groupBy("bucket").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    stripped = col("rest").substr(
        col("head") + 1, F.length("rest") - col("head") - col("tail")
    )
    return skew_join(entries, affix_lengths, ["bucket"]).withColumn("rest", stripped)


def _match_within_buckets(entries: DataFrame, group_col: str) -> DataFrame:
    """Match indexed strings against all strings in their bucket, comparing each indexed pair only once."""
    indexed = entries.filter("is_own").select(
        group_col, "bucket", col("text").alias("one")
    )
    candidate_pairs = skew_join(
        entries.withColumnRenamed("text", "other"), indexed, [group_col, "bucket"]
    )
    return (
        candidate_pairs.filter("one < other OR NOT is_own")
        .select(
            group_col,
            least("one", "other").alias("text_a"),
            greatest("one", "other").alias("text_b"),
            levenshtein("one", "other", MAX_EDITS).cast("long").alias("distance"),
        )
        .filter(col("distance") > 0)
    )
