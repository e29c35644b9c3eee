"""Planning estimates computed in a single pass over the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    when,
)

from foliopost.functions.amounts import from_paise, to_paise
from foliopost.functions.dates import week_start
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import CLIENT, drop_missing_client_codes
from foliopost.operators.selection import (
    get_all_time_due_rows,
    filter_positive_purchases,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sources.feed import read_feed, read_transactions

PERCENTILES = (25, 50, 75, 90, 99)

# Sketch sizes, for a standard error of 0.8% in distinct counts and a rank error below 0.1 percentage points.
HLL_BITS = 14
KLL_SIZE = 4096


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate the number of distinct clients due a confirmation per week and over the trailing four weeks.

    Each week's client codes go into a fixed-size HLL sketch. The four-week count merges sketches rather than rows.
    """
    weekly_sketches = (
        drop_missing_client_codes(
            get_all_time_due_rows(read_feed(spark, data_dir, run), run)
        )
        .groupBy("account", week_start("event_date").alias("week"))
        .agg(hll_sketch_agg("ucc", HLL_BITS).alias("codes"))
    )
    rolling_weeks = array(*(date_add("week", 7 * offset) for offset in range(4)))
    weekly_estimate = when(
        col("week") == col("week_start"), hll_sketch_estimate("codes")
    )
    return (
        weekly_sketches.withColumn("week_start", explode(rolling_weeks))
        .groupBy("account", "week_start")
        .agg(
            F.max(weekly_estimate).alias("week_clients"),
            hll_sketch_estimate(hll_union_agg("codes")).alias("four_week_clients"),
        )
        .filter(col("week_clients").isNotNull())
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate purchase amount quantiles per account and overall (rows with a null account).

    The sketches store integer paise, so every quantile is an observed amount, with no precision loss on large values.
    """
    account_sketches = (
        filter_positive_purchases(read_transactions(spark, data_dir))
        .groupBy("account")
        .agg(kll_sketch_agg_bigint(to_paise("amount"), KLL_SIZE).alias("sketch"))
    )
    rollup_sketches = account_sketches.rollup("account").agg(
        kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch")
    )
    quantiles = (
        struct(
            lit(percent).cast("long").alias("percent"),
            kll_sketch_get_n_bigint("sketch").alias("n_rows"),
            from_paise(
                kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
            ).alias("amount"),
        )
        for percent in percentiles
    )
    return rollup_sketches.select("account", inline(array(*quantiles)))


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, percent: int = 1
) -> DataFrame:
    """Find heavy hitters: clients with at least ``percent`` of their account's transactions and oversized digests.

    Partial aggregation before the shuffle makes counting about as cheap as a sketch, so ``est_rows`` is exact.
    """
    client_counts = (
        drop_missing_client_codes(read_transactions(spark, data_dir))
        .groupBy(*CLIENT)
        .agg(count("*").alias("est_rows"))
    )
    account_counts = client_counts.groupBy("account").agg(
        F.sum("est_rows").alias("account_rows")
    )
    return skew_join(client_counts, account_counts, ["account"]).filter(
        col("est_rows") * 100 >= col("account_rows") * percent
    )
