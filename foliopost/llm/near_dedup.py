"""Near-duplicate detection using the connected components of a chosen-path set similarity join.

1. Sketch each text and deduplicate identical shingle sets.
2. Route the sets down independent random trees (``chosen_path``), pruning nodes that contain only one set.
3. In a hot node, compare every set once with the node's most central set, the pivot. Sets that match it are *settled*
   and need no edges to each other, so a very large group of near duplicates takes linear time.
4. Treat small nodes and nodes at the maximum depth as leaves. Branching cannot split a *dense cluster* of very similar
   sets, so all large nodes filled by one cluster are merged into a single leaf. Leaves with many unsettled sets are
   prefix-filtered, which keeps sets together only if they share one of their rarest shingles (``prefixes``). Leaves are
   partitioned into tiles of bounded size and compared exhaustively using a bitmap filter with no false negatives
   (``tiles``).
5. Emit only a spanning forest of each tile's candidate pairs, and verify those pairs on the full sets. If this leaves a
   tile disconnected, also verify all of its candidate pairs between different components.

A text that is null or has no words has an empty set and matches nothing. Rows with a null id also match nothing. Rows
with the same id count as one document, with the matches of all its texts. Long texts are never truncated. Other columns
are ignored, and empty input produces empty output.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from foliopost.llm.chosen_path import (
    SimilarityConfig,
    descend,
    root_nodes,
    subtree_roots,
)
from foliopost.llm.columns import quoted_columns
from foliopost.llm.prefixes import prefix_nodes
from foliopost.llm.shingles import is_similar, sketch
from foliopost.llm.tiles import (
    all_between_labels,
    partition_into_tiles,
    count_leaf_blocks,
    possible_pairs,
    spanning_forest,
)
from foliopost.llm.words import limit_arrow_batch_size
from foliopost.operators.components import connected_components
from foliopost.operators.hot_keys import split_by_key_hash, skew_join
from foliopost.sinks.scratch import Scratch

# Thresholds that select the cheaper strategy for a node and do not affect results. In order: the set count above which
# pivot matching is worthwhile, the share of paths that indicates a dense cluster, and the block counts up to which
# all-pairs comparison is cheaper than branching and than prefix filtering.
_BUSY_SETS = 32
_CROWD_SHARE = 0.35
_TILED_BLOCKS = 16
_UNFILTERED_BLOCKS = 4


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if the row has that id.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    sketches = scratch.keep(
        texts.select("id", sketch("text", config.width).alias("set")).select(
            "id", "set.*"
        )
    )
    groups = _SimilarityJoin(
        sketches.filter("id IS NOT NULL AND size > 0"), texts, config, scratch
    ).groups()
    return _with_label(sketches.select("id", "size"), groups).select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        col("label").alias("component_id"),
        expr("id <=> label").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, with the minimum id and unchanged columns. Rows with a null id are all kept."""
    groups = near_duplicate_groups(docs, config, id_col, text_col).select(
        col(id_col).alias("id"), "kept"
    )
    id_counts = groups.filter("id IS NOT NULL").groupBy("id", "kept").count()
    duplicates = Scratch(docs.sparkSession).keep(
        id_counts.filter("NOT kept OR count > 1")
    )
    affected, unaffected = split_by_key_hash(docs, duplicates.select("id"), id_col)
    dropped_ids = duplicates.filter("NOT kept").select(col("id").alias(id_col))
    retained = skew_join(affected, dropped_ids, [id_col], "left_anti")
    representative = max_by(struct(*quoted_columns(docs)), xxhash64(text_col))
    return unaffected.union(
        retained.groupBy(id_col).agg(representative.alias("row")).select("row.*")
    )


class _SimilarityJoin:
    """The join's stages and materialized intermediate tables. Ids with the same ``label`` are known to be connected."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        config: SimilarityConfig,
        scratch: Scratch,
    ) -> None:
        self.search = config
        self.scratch = scratch
        self.keep = scratch.keep
        aggs = (any_value(name).alias(name) for name in ("size", "tokens", "parity"))
        sets = self.keep(
            sketches.groupBy("digest").agg(
                F.min("id").alias("id"), F.max("id").alias("last"), *aggs
            )
        )
        representatives = sets.filter("id < last").select(
            "digest", col("id").alias("label")
        )
        self.links = [
            skew_join(sketches, representatives, ["digest"]).select("id", "label")
        ]
        self.n_strides = config.n_strides(sets.count())
        self.n_trees = config.n_trees(self.n_strides)
        paths = self._paths(sets.withColumn("nodes", root_nodes(self.n_trees)))
        # The number of shared nodes grows with the corpus, so force a sort-merge join instead of a broadcast.
        self.top_nodes = self.keep(
            paths.join(self.keep(self._shared(paths)).hint("merge"), "node")
        )

        # At this depth most sets share no node in any tree. Only the remaining candidates are read again.
        candidate_ids = self.keep(self.top_nodes.select("id").distinct())
        self.sets, self.texts = (
            self.keep(split_by_key_hash(df, candidate_ids, "id")[0])
            for df in (sets, texts.dropna())
        )

    def groups(self) -> DataFrame:
        """Return ``id`` and ``label`` (the group's minimum id) for every document that matches another."""
        tiles = self.keep(self._tiles())
        candidates = self.keep(
            possible_pairs(tiles, self.sets, self.search.percent, spanning_forest)
        )
        best_pairs = (
            candidates.groupBy("labels")
            .agg(F.max(struct("bound", "a", "b")).alias("pair"))
            .select("pair.*")
        )
        groups = self._connect([*self.links, self._confirm(best_pairs)])

        labeled_pairs = _with_label(
            _with_label(candidates, groups, "a", "group_a"), groups, "b", "group_b"
        )
        disconnected_tiles = self.keep(
            labeled_pairs.filter("group_a != group_b").select("tile")
        )
        if disconnected_tiles.isEmpty():
            return groups
        retry_tiles = _with_label(
            skew_join(tiles.drop("label"), disconnected_tiles, ["tile"], "left_semi"),
            groups,
        )
        remaining_pairs = possible_pairs(
            retry_tiles, self.sets, self.search.percent, all_between_labels
        )
        new_edges = self.keep(
            self._confirm(remaining_pairs.select("a", "b").distinct())
        )
        return groups if new_edges.isEmpty() else self._connect([groups, new_edges])

    def _paths(self, sets: DataFrame) -> DataFrame:
        """Return ``id`` and ``node`` for every node that a set reaches one stride below its ``nodes``."""
        return sets.select(
            "id", explode(descend(col("nodes"), "tokens", self.search)).alias("node")
        )

    def _shared(self, paths: DataFrame, condition: Column | bool = True) -> DataFrame:
        """Return ``node`` and ``n_sets`` for nodes with multiple sets, deduplicating leaves with identical members."""
        n_sets = when(lit(condition), count("*")).alias("n_sets")
        node_sizes = paths.groupBy("node").agg(
            n_sets, bit_xor(xxhash64("id")).alias("members")
        )
        dedup_key = when(
            col("n_sets") <= self.search.leaf_size, col("members")
        ).otherwise(col("node"))
        shared_nodes = (
            node_sizes.filter("n_sets > 1")
            .groupBy("n_sets", dedup_key)
            .agg(F.min("node").alias("node"))
        )
        return shared_nodes.select("node", "n_sets")

    def _tiles(self) -> DataFrame:
        """Return ``tile``, ``id`` and ``label`` for the members of all leaves."""
        members = self.top_nodes
        settled = self.links[0].limit(0)
        small_leaves = []
        large_leaves = []
        n_sets = col("n_sets")
        leaf_size = self.search.leaf_size
        for stride in range(1, self.n_strides + 1):
            hot_members = skew_join(
                members.filter(n_sets > _BUSY_SETS), settled, ["id"], "left_anti"
            )
            if not hot_members.isEmpty():
                settled = settled.union(self._settle(hot_members))
            small_leaves.append(
                members.filter(n_sets <= leaf_size).selectExpr("node AS tile", "id")
            )
            if members.filter(n_sets > leaf_size).isEmpty():
                break
            n_paths = self.n_trees * self.search.paths_per_tree(stride)
            nodes = self.keep(
                _with_dense_cluster(members.filter(n_sets > leaf_size), n_paths)
            )
            should_split = (
                isnull("crowd")
                & (n_sets > _TILED_BLOCKS * leaf_size)
                & lit(stride < self.n_strides)
            )
            large_leaves.append(
                nodes.filter(~should_split).select(
                    coalesce("crowd", "node").alias("node"), "id"
                )
            )
            if nodes.filter(should_split).isEmpty():
                break
            frontier = (
                nodes.filter(should_split)
                .groupBy("id")
                .agg(subtree_roots(collect_set("node")).alias("nodes"))
            )
            paths = self.keep(self._paths(self.sets.join(frontier, "id")))
            members = self.keep(skew_join(paths, self._shared(paths), ["node"]))
        self.links.append(settled)
        tiles = _with_label(reduce(DataFrame.union, small_leaves), settled)
        if large_leaves:
            leaves = _with_label(
                reduce(DataFrame.union, large_leaves).distinct(), settled
            )
            tiles = tiles.unionByName(
                self._large_tiles(
                    self.keep(leaves).withColumn("leads", lit(True)), settled
                )
            )
        return tiles

    def _large_tiles(self, leaves: DataFrame, settled: DataFrame) -> DataFrame:
        """Partition large leaves into tiles, first prefix-filtering those with many unsettled sets (``prefixes``)."""
        leaf_size = self.search.leaf_size
        sizes = self.keep(count_leaf_blocks(leaves, leaf_size))
        is_dense = col("other_blocks") > _UNFILTERED_BLOCKS
        tiles = partition_into_tiles(leaves, sizes.filter(~is_dense))
        if sizes.filter(is_dense).isEmpty():
            return tiles
        dense_leaves = skew_join(
            leaves.drop("leads"), sizes.filter(is_dense), ["node"], "left_semi"
        )
        prefixes = prefix_nodes(
            skew_join(self.texts, dense_leaves, ["id"], "left_semi"),
            self.search,
            self.scratch,
        )
        prefix_matches = self.keep(
            skew_join(prefixes, self._shared(prefixes, bool_or("leads")), ["node"])
        )
        small_tiles = prefix_matches.filter(col("n_sets") <= leaf_size).selectExpr(
            "node AS tile", "id"
        )
        # Sets with many prefix matches co-occur in many nodes, so keep them in their leaf and tile them only once.
        hot_sets = (
            prefix_matches.filter(col("n_sets") > leaf_size)
            .groupBy("id")
            .agg(bool_or("leads").alias("leads"))
        )
        remaining = self.keep(dense_leaves.join(hot_sets, "id"))
        tiles = tiles.unionByName(
            partition_into_tiles(remaining, count_leaf_blocks(remaining, leaf_size))
        )
        return tiles.unionByName(_with_label(small_tiles, settled))

    def _settle(self, members: DataFrame) -> DataFrame:
        """Return ``id`` and ``label`` for sets that match the pivot of their largest node, and for those pivots."""
        ranked = _with_node_stats(members)
        pivots = ranked.groupBy("node").agg(F.max("centrality").id.alias("b"))
        pairs = skew_join(
            ranked.filter("node = largest.node"), pivots, ["node"]
        ).selectExpr("id AS a", "b")
        endpoints = self._confirm(pairs.filter("a != b")).select(
            explode(array("a", "b")).alias("id"), "b"
        )
        return self.keep(endpoints.groupBy("id").agg(F.min("b").alias("label")))

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the id pairs (``a``, ``b``) whose full shingle sets meet the similarity threshold."""
        for side in ("a", "b"):
            with_text = skew_join(pairs.withColumn("id", col(side)), self.texts, ["id"])
            pairs = with_text.drop("id").withColumnRenamed("text", f"text_{side}")
        is_match = is_similar(
            "text_a", "text_b", self.search.width, self.search.percent
        )
        return pairs.filter(is_match).select("a", "b")

    def _connect(self, edges: list[DataFrame]) -> DataFrame:
        components = self.keep(
            connected_components(reduce(DataFrame.union, edges).toDF("a", "b"))
        )
        min_ids = components.groupBy("leader").agg(F.min("node").alias("label"))
        return self.keep(
            skew_join(components, min_ids, ["leader"]).select(
                col("node").alias("id"), "label"
            )
        )


def _with_label(
    df: DataFrame, labels: DataFrame, id_col: str = "id", name: str = "label"
) -> DataFrame:
    """Add each id's label, falling back to the id itself."""
    return skew_join(df, labels.toDF(id_col, name), [id_col], "left").withColumn(
        name, coalesce(name, id_col)
    )


def _with_node_stats(members: DataFrame) -> DataFrame:
    """Add each set's node count (``n_nodes``), ``largest`` node and ``centrality``.

    A set near the centre of a group follows the majority in every tree, so it has the largest sum of node sizes.
    """
    id_window = Window.partitionBy("id")
    return members.select(
        "*",
        count("*").over(id_window).alias("n_nodes"),
        F.max(struct("n_sets", "node")).over(id_window).alias("largest"),
        struct(F.sum("n_sets").over(id_window).alias("company"), "id").alias(
            "centrality"
        ),
    )


def _with_dense_cluster(members: DataFrame, n_paths: float) -> DataFrame:
    """Add the dense cluster id ``crowd`` to large nodes whose sets reach a large node on many of their paths.

    The cluster id is the hashed id of the node's most central set.
    """
    is_dense_cluster = avg("n_nodes") >= _CROWD_SHARE * n_paths
    cluster_id = when(is_dense_cluster, xxhash64(F.max("centrality").id)).alias("crowd")
    return skew_join(
        members, _with_node_stats(members).groupBy("node").agg(cluster_id), ["node"]
    )
