"""Joins and window calculations that stay parallel when keys are heavily skewed.

A regular window sorts each key's rows in one task. These operators split each key into *blocks* of consecutive rows,
process the blocks in parallel, and pass only one summary row per block through the per-key window.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    xxhash64,
)

from foliopost.functions.text import ColumnOrName

BLOCK_BITS = 16
BROADCAST_KEYS = 1_000_000

_BLOCK_KEYS = ["_hash", "_block"]


def position_block(position: ColumnOrName, bits: int = BLOCK_BITS) -> Column:
    """Return the block id of an integer position. A block has at most ``2 ** bits`` rows if positions are unique."""
    return shiftright(position, bits)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    AQE skips skew optimization if one side is already partitioned by an aggregation, or if the next operator reuses
    the join's partitioning. Adding a hash of the keys as an extra join key prevents both and matches the same rows.
    Spark still broadcasts a side that is small enough.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys of different types would hash differently: {mismatched_keys}"
        )
    hash_col = _unique_tag_name(*left_types, *right_types)
    key_hash = xxhash64(*keys)
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in the materialized ``keys_df``, which is counted and broadcast if small."""
    return skew_join(df, _broadcast_if_small(keys_df.select(key)), [key], "left_semi")


def split_by_key_hash(
    df: DataFrame, keys_df: DataFrame, *keys: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key hash matches a row of ``keys_df`` and rows whose hash doesn't.

    This lets unmatched rows skip an expensive exact step. ``keys_df`` should be materialized and must have the same
    column types as ``keys``. If it is small, its hashes are broadcast (eight bytes per key) and ``df`` isn't shuffled.
    Otherwise both outputs reuse the same shuffle.
    """
    hash_col = _unique_tag_name(*df.columns)
    hashes = _broadcast_if_small(
        keys_df.select(xxhash64(*keys_df.columns).alias(hash_col))
    )
    join_condition = xxhash64(*keys) == col(hash_col)
    return df.join(hashes, join_condition, "left_semi"), df.join(
        hashes, join_condition, "left_anti"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    weight: Column,
) -> DataFrame:
    """Add per-key sums of ``weight``: ``before`` over the preceding rows in ``order``, and ``overall`` over all rows.

    ``block`` must be non-decreasing with respect to ``order``.
    """
    with_blocks = _with_block(df, keys, block)
    across_blocks, within_block = _block_windows(keys, order)
    block_totals = with_blocks.groupBy(*_BLOCK_KEYS).agg(F.sum(weight).alias("_weight"))
    offsets = block_totals.withColumns(_totals(col("_weight"), across_blocks)).drop(
        "_weight"
    )
    prefix_sum = col("before") + _totals(weight, within_block)["before"]
    return (
        with_blocks.join(offsets, _BLOCK_KEYS)
        .withColumn("before", prefix_sum)
        .drop(*_BLOCK_KEYS)
    )


def renumber_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str = "row_no",
    start: int = 0,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers within each key. ``order`` is ascending and must end with an integer position.

    ``ties`` lists the tiebreaker columns for rows at the same position.
    """
    *leading_cols, position = order
    numbered = running_total(
        df,
        keys,
        [*order, *ties],
        struct(*leading_cols, position_block(position)),
        lit(1),
    )
    return numbered.select(*df.columns, (col("before") + start).alias(name))


def with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    columns: Sequence[str],
    direction: Literal["previous", "next"],
) -> DataFrame:
    """Add a struct named after ``direction`` with ``columns`` from the key's previous or next row, or null if none.

    ``block`` must be non-decreasing with respect to ``order``.
    """
    offset_fn, boundary_agg = (
        (lag, max_by) if direction == "previous" else (lead, min_by)
    )
    with_blocks = _with_block(df, keys, block)
    across_blocks, within_block = _block_windows(keys, order)
    boundary_rows = (
        with_blocks.groupBy(*_BLOCK_KEYS)
        .agg(boundary_agg(struct(*columns), struct(*order)).alias("_edge"))
        .select(*_BLOCK_KEYS, offset_fn("_edge").over(across_blocks).alias(direction))
    )
    adjacent_row = coalesce(offset_fn(struct(*columns)).over(within_block), direction)
    return (
        with_blocks.join(boundary_rows, _BLOCK_KEYS)
        .withColumn(direction, adjacent_row)
        .drop(*_BLOCK_KEYS)
    )


def _broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    return broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df


def _unique_tag_name(*existing_names: str) -> str:
    name = "_tag"
    while name in map(str.lower, existing_names):
        name += "_"
    return name


def _with_block(df: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    # Struct equality is null-safe for fields, so the join keeps rows with null keys. The hash speeds up sorting.
    return df.withColumn("_block", struct(*keys, block.alias("_place"))).withColumn(
        "_hash", xxhash64("_block")
    )


def _block_windows(
    keys: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[WindowSpec, WindowSpec]:
    across_blocks = Window.partitionBy(*(f"_block.{key}" for key in keys)).orderBy(
        "_block._place"
    )
    return across_blocks, Window.partitionBy(*_BLOCK_KEYS).orderBy(*order)


def _totals(weight: Column, window: WindowSpec) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": F.sum(weight).over(running_window) - weight,
        "overall": F.sum(weight).over(full_window),
    }
