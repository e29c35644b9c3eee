"""Compute exact percentiles without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from foliopost.operators.hot_keys import position_block, running_total


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute cumulative row counts per key and distinct integer ``value``.

    ``n_rows`` counts the rows with that value, ``before`` those with a smaller value and ``overall`` all of the key's.
    """
    counts = df.groupBy(*keys, value.alias("value")).agg(count("*").alias("n_rows"))
    return running_total(
        counts, keys, ["value"], position_block("value"), col("n_rows")
    )


def percentile(percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of ``compute_cumulative_counts``."""
    reaches_percentile = (col("before") + col("n_rows")) * 100 >= col(
        "overall"
    ) * percent
    return F.min(when(reaches_percentile, col("value")))
