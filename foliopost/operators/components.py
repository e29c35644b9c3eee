"""Connected components of rows that are linked by shared keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch

# With this few edges left, further distributed iterations aren't worthwhile, so a single task finishes the graph.
LAST_STEP_EDGES = 1_000


def assign_components(
    df: DataFrame, id_col: str, link_cols: Sequence[Column]
) -> DataFrame:
    """Add a ``component`` column that identifies each row's connected component.

    Two rows are linked if they have the same non-null value in any string column of ``link_cols``. Each row gets an
    edge only to the lowest id with that value, so the edge count stays linear even if millions of rows share it.
    """
    link_values = df.select(
        col(id_col).alias("a"), posexplode(array(*link_cols)).alias("link", "value")
    ).dropna()
    min_ids = (
        link_values.groupBy("link", "value")
        .agg(F.min("a").alias("b"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    components = connected_components(
        skew_join(link_values, min_ids, ["link", "value"]).select("a", "b")
    )
    return _relabel(df.withColumn("component", col(id_col)), "component", components)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in the edge list (``a``, ``b``) to its component's representative, ``leader``.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours, then drops the
    self-loops. The graph shrinks by a constant factor each time, so even a long chain needs only O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). A single task finishes the graph once
    at most ``LAST_STEP_EDGES`` edges remain. Each iteration is materialized to shared storage, so losing an executor
    recomputes only part of one iteration.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.keep(_normalize_edges(edges))
    leaders_by_iteration = []
    while edges.count() > LAST_STEP_EDGES:
        leaders = scratch.keep(_choose_leaders(edges))
        edges = scratch.keep(
            _normalize_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
        )
        leaders_by_iteration.append(leaders)
    components = edges.coalesce(1).mapInArrow(
        _compute_local_components, edges.toDF("node", "leader").schema
    )
    for leaders in reversed(leaders_by_iteration):
        components = _relabel(leaders, "leader", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame) -> DataFrame:
    lower_hash_node = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), lower_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64("leader")).alias("leader")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        nodes = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in batches]
        ).dictionary_encode()
        endpoints = nodes.indices.to_numpy().reshape(2, -1)
        leaders = np.arange(len(nodes.dictionary))
        while (endpoints := leaders[endpoints]).size:
            np.minimum.at(leaders, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(leaders, leaders[leaders]):
                leaders = leaders[leaders]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch(
            {"node": nodes.dictionary, "leader": nodes.dictionary.take(leaders)}
        )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    label_mapping = leaders.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    joined = skew_join(df, label_mapping, [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
