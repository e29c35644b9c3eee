"""Random trees for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples positions of the MinHash sketch and routes every set to one child per position, keyed by the set's
token at that position. A node samples 1 / similarity positions on average, so a pair at the threshold shares one child
in expectation and has a reasonable probability of colliding at any depth, while less similar pairs separate quickly.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, flatten, lit, transform, xxhash64

from foliopost.functions.text import ColumnOrName
from foliopost.llm.shingles import N_TOKENS
from foliopost.llm.words import mix64

# Number of independent subtrees grown from a node that is still oversized after a stride. Such nodes are rare, so this
# is far cheaper than the extra full trees that their pairs would otherwise need.
_SUBTREES = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tree parameters for the join.

    Sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent`` percent. ``recall`` is the
    minimum probability of finding a pair exactly at that threshold; recall is higher for more similar pairs. Trees grow
    in strides of ``stride_levels`` levels, and a node with at most ``leaf_size`` sets is compared pairwise, not split.
    """

    width: int = 5
    percent: int = 80
    recall: float = 0.99999
    leaf_size: int = 256
    stride_levels: int = 4

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "percent must be from 50 to 100, and recall between 0 and 1"
            )
        if min(self.width, self.leaf_size, self.stride_levels) < 1:
            raise ValueError("width, leaf_size and stride_levels must be positive")

    def n_strides(self, n_sets: int) -> int:
        """Return the maximum depth in strides: enough to split the sets into leaves even if all share half their text."""
        return max(
            math.ceil(math.log2(n_sets / self.leaf_size + 1) / self.stride_levels), 2
        )

    def paths_per_tree(self, n_strides: int) -> float:
        """Return the expected number of nodes a set reaches per tree at this depth, assuming no earlier leaves."""
        return (100 / self.percent) ** (n_strides * self.stride_levels) * _SUBTREES ** (
            n_strides - 1
        )

    def n_trees(self, n_strides: int) -> int:
        """Return the minimum number of independent trees that meets the target recall, even at maximum depth."""
        similarity, (min_children, extra_prob) = self.percent / 100, divmod(
            100 / self.percent, 1
        )
        n_matches = np.arange(N_TOKENS + 1)
        binomial_coeffs = np.array([math.comb(N_TOKENS, n) for n in n_matches], float)
        match_pmf = (
            binomial_coeffs
            * similarity**n_matches
            * (1 - similarity) ** (N_TOKENS - n_matches)
        )
        collision_prob = np.ones(N_TOKENS + 1)
        for _ in range(n_strides):
            collision_prob = 1 - (1 - collision_prob) ** _SUBTREES
            for _ in range(self.stride_levels):
                child_prob = collision_prob * n_matches / N_TOKENS
                collision_prob = 1 - (1 - child_prob) ** min_children * (
                    1 - extra_prob * child_prob
                )
        return next(
            n
            for n in count(1)
            if match_pmf @ (1 - collision_prob) ** n <= 1 - self.recall
        )


def root_nodes(n_trees: int) -> Column:
    """Return an array column with the root node id of each tree."""
    return array(*(xxhash64(lit(tree)) for tree in range(n_trees)))


def subtree_roots(nodes: Column) -> Column:
    """Expand an array of nodes into a flat array of their subtree roots."""
    return flatten(
        transform(
            nodes,
            lambda node: array(*(xxhash64(node, lit(n)) for n in range(_SUBTREES))),
        )
    )


def descend(nodes: Column, tokens: ColumnOrName, config: SimilarityConfig) -> Column:
    """Return the array of nodes that a set with these tokens reaches one stride below ``nodes``."""
    min_children, extra_prob = divmod(100 / config.percent, 1)
    levels = config.stride_levels

    @arrow_udf("array<long>")
    def expand_nodes(start_nodes: pa.Array, sketches: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
            -1, N_TOKENS
        )
        rows = pc.list_parent_indices(start_nodes).to_numpy()
        node_ids = start_nodes.flatten().to_numpy().view(np.uint64)
        for _ in range(levels):
            n_children = min_children + (node_ids / 2**64 < extra_prob)
            parent_idx, child_idx = np.nonzero(
                np.arange(min_children + 1) < n_children[:, None]
            )
            rows = rows[parent_idx]
            branch_hashes = mix64(node_ids[parent_idx] + child_idx.astype(np.uint64))
            node_ids = mix64(branch_hashes ^ values[rows, branch_hashes % N_TOKENS])
        offsets = np.searchsorted(rows, np.arange(len(start_nodes) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), node_ids.view(np.int64)
        )

    return expand_nodes(nodes, tokens)
