"""All-pairs comparison of the sets in a leaf node, using bounded-size tiles to avoid materializing every pair."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foliopost.llm.shingles import similarity_bounds
from foliopost.operators.hot_keys import skew_join

# Selects pairs of a tile's members, given their similarity upper bounds and a mask of the pairs that share a label.
PairSelector = Callable[[np.ndarray, np.ndarray], Iterable[tuple[int, int]]]

_PAIRS_TYPE = pa.list_(
    pa.struct({"first": pa.int32(), "second": pa.int32(), "bound": pa.float64()})
)


def count_leaf_blocks(leaves: DataFrame, block_size: int) -> DataFrame:
    """Count the blocks that each ``node`` needs for its *main* members and for its other members.

    Main members don't need to be compared with each other. They are the larger of two groups: members with the most
    frequent ``label``, which is then the ``main_label``, and members where ``leads`` is false.
    """
    counts = leaves.groupBy("node", "label").agg(
        count("*").alias("n"), count_if(~col("leads")).alias("n_led")
    )
    n_main = greatest(F.max("n"), F.sum("n_led"))
    return counts.groupBy("node").agg(
        when(F.max("n") == n_main, F.max(struct("n", "label")).label).alias(
            "main_label"
        ),
        ceil(n_main / block_size).alias("main_blocks"),
        ceil((F.sum("n") - n_main) / block_size).alias("other_blocks"),
    )


def partition_into_tiles(leaves: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign members to tiles so that any two members of a ``node`` share a tile, unless both are main members.

    Main members and other members are hashed into separate blocks, and a tile is a pair of blocks. Returns ``tile``,
    ``id`` and ``label``.
    """
    leaves = skew_join(leaves, block_counts.filter("other_blocks > 0"), ["node"])
    other_blocks = col("other_blocks")
    main_blocks = col("main_blocks")
    is_main = coalesce(col("label") == col("main_label"), ~col("leads"))
    row_hash = xxhash64("node", "id")
    block = when(is_main, other_blocks + pmod(row_hash, main_blocks)).otherwise(
        pmod(row_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0), other_blocks + when(is_main, 0).otherwise(main_blocks) - 1
    )
    replicated = leaves.select(
        "node",
        "id",
        "label",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile = xxhash64("node", least("block", "partner"), greatest("block", "partner"))
    return replicated.filter("block != partner").select(
        tile.alias("tile"), "id", "label"
    )


def possible_pairs(
    tiles: DataFrame, sketches: DataFrame, percent: int, select_pairs: PairSelector
) -> DataFrame:
    """Select candidate pairs per ``tile``, with ids ``a`` and ``b``, ``labels`` and a similarity upper ``bound``."""

    @arrow_udf("array<struct<first int, second int, bound double>>")
    def find_pairs(batch: pa.Array) -> pa.Array:
        members = batch.flatten()
        sizes = members.field("size").to_numpy()
        labels = members.field("label").dictionary_encode().indices.to_numpy()
        pairs = []
        for start, stop in pairwise(
            batch.offsets.to_numpy() - batch.offsets[0].as_py()
        ):
            bounds = similarity_bounds(
                sizes[start:stop],
                members.field("parity")[start:stop].to_pylist(),
                percent,
            )
            same_label = labels[start:stop, None] == labels[start:stop]
            pairs.append(
                [
                    (first, second, bounds[first, second])
                    for first, second in select_pairs(bounds, same_label)
                ]
            )
        return pa.array(pairs, _PAIRS_TYPE)

    members_by_size = sort_array(collect_list(struct("size", "id", "label", "parity")))
    tile_members = (
        skew_join(tiles, sketches.select("id", "size", "parity"), ["id"])
        .groupBy("tile")
        .agg(members_by_size.alias("sets"))
        .filter(array_min("sets.label") < array_max("sets.label"))
    )
    first = get("sets", "first")
    second = get("sets", "second")
    return tile_members.select("tile", "sets", inline(find_pairs("sets"))).select(
        "tile",
        first.id.alias("a"),
        second.id.alias("b"),
        sort_array(array(first.label, second.label)).alias("labels"),
        "bound",
    )


def spanning_forest(
    bounds: np.ndarray, same_label: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the candidate pairs in a maximum spanning forest weighted by similarity bound (Prim's algorithm).

    If all of these pairs pass verification, they produce the same connected components as the full candidate set.
    """
    weights = np.where(same_label, 2.0, bounds)
    best_weight = np.zeros(len(bounds))
    parent = np.zeros(len(bounds), int)
    unvisited = np.ones(len(bounds), bool)
    for _ in bounds:
        vertex = np.where(unvisited, best_weight, -1).argmax()
        unvisited[vertex] = False
        if 0 < best_weight[vertex] <= 1:
            yield min(parent[vertex], vertex), max(parent[vertex], vertex)
        parent[weights[vertex] > best_weight] = vertex
        np.maximum(best_weight, weights[vertex], out=best_weight)


def all_between_labels(
    bounds: np.ndarray, same_label: np.ndarray
) -> Iterable[tuple[int, int]]:
    """Return every candidate pair whose members are not yet known to be connected."""
    return zip(*np.nonzero(np.triu(bounds > 0) & ~same_label))
