"""Exact prefix filtering for sets that share most of their shingles, such as form letters.

With shingles sorted by ascending frequency, two similar sets must share a shingle within a short prefix of each, and
the smaller set needs an even shorter prefix (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008). Boilerplate sorts last, so sets that share nothing else never become a candidate pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    explode,
    row_number,
    xxhash64,
)

from foliopost.llm.chosen_path import SimilarityConfig
from foliopost.llm.shingles import shingle_hashes
from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch


def prefix_nodes(
    texts: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return one row per shingle in each text's prefix: the text's ``id``, the shingle as ``node``, and ``leads``.

    ``leads`` marks the shorter indexing prefix. Any two similar sets share a node where it is true for at least one.
    """
    hashed = texts.select(
        "id",
        xxhash64("text").alias("version"),
        shingle_hashes("text", config.width).alias("set"),
    )
    shingles = scratch.keep(
        hashed.select(
            "id", "version", F.size("set").alias("size"), explode("set").alias("node")
        )
    )
    repeated_shingles = shingles.groupBy("node").count().filter("count > 1")
    frequency_window = Window.partitionBy("id", "version").orderBy(
        asc_nulls_first("count"), "node"
    )
    # From their first shared shingle onward, both sets must have enough shingles left to reach the required overlap.
    size = col("size").cast("long")
    remaining = col("rest")
    ranked = skew_join(shingles, repeated_shingles, ["node"], "left")
    ranked = ranked.withColumn("rest", size + 1 - row_number().over(frequency_window))
    in_index_prefix = (100 + config.percent) * remaining >= 2 * config.percent * size
    prefix_shingles = ranked.filter(100 * remaining >= config.percent * size)
    return scratch.keep(
        prefix_shingles.groupBy("id", "node").agg(
            bool_or(in_index_prefix).alias("leads")
        )
    )
