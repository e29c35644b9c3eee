"""Exact investment inflow metrics."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    row_number,
    trim,
    when,
)

from foliopost.functions.amounts import AMOUNT_TYPE, parse_amount, total
from foliopost.functions.dates import parse_day, week_start
from foliopost.functions.text import ascii_upper, is_filled, null_if_blank
from foliopost.operators.joins import (
    CLIENT,
    INVESTOR_KEYS,
    filter_by_cohort,
    get_latest_contacts,
    has_contact,
    drop_missing_client_codes,
)
from foliopost.operators.selection import (
    union_products,
    add_columns_without_inlining,
    is_purchase,
    deduplicate_deliveries,
    purchase_extract,
    trailing_window,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.scratch import Scratch
from foliopost.sources.feed import (
    read_clients,
    read_settled_purchases,
    read_sips,
    read_transactions,
)

CANDIDATE_MIN_AMOUNTS = (1000, 5000, 10000, 25000, 50000, 100000)
LIVE_STATUSES = ("Active", "Pending")


def weekly_inflow_rollup(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate lump-sum inflow by account and week, with subtotals and the portion that meets the minimum amount."""
    qualifying_amount = when(col("amount") >= run.minimum, col("amount"))
    weekly_totals = (
        read_settled_purchases(spark, data_dir, run)
        .groupBy("account", week_start("txn_date").alias("week_start"))
        .agg(
            count("*").alias("n_orders"),
            total("amount").alias("total"),
            count(qualifying_amount).alias("n_large"),
            total(qualifying_amount).alias("large_total"),
        )
    )
    metrics = (
        coalesce(F.sum("n_orders"), lit(0)).alias("n_orders"),
        total("total").alias("total"),
        coalesce(F.sum("n_large"), lit(0)).alias("n_large"),
        total("large_total").alias("large_total"),
    )
    grouping_sets = [["account", "week_start"], ["account"], ["week_start"]]
    subtotals = weekly_totals.groupingSets(grouping_sets, "account", "week_start").agg(
        *metrics
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no orders.
    rollup = subtotals.unionByName(
        weekly_totals.agg(*metrics), allowMissingColumns=True
    )
    by_account = col("account").isNotNull()
    by_week = col("week_start").isNotNull()
    level = (
        when(by_account & by_week, "account_week")
        .when(by_account, "account")
        .when(by_week, "week")
    )
    return rollup.select(level.otherwise("all").alias("level"), "*")


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, minimums: Sequence[int] = CANDIDATE_MIN_AMOUNTS
) -> DataFrame:
    """Compute weekly lump-sum message counts, item counts and total amounts for each candidate minimum.

    Each purchase is bucketed into one *band*: the highest minimum it meets, or null. A client's messages are counted
    in their highest band of the week. The result for each minimum sums the week's bands at or above it.
    """

    def zero_below_minimum(metric: str) -> Column:
        return when(col("band") >= col("minimum"), col(metric)).otherwise(0)

    transactions = add_columns_without_inlining(
        read_transactions(spark, data_dir), "txn_date", "amount"
    )
    purchases = transactions.filter(
        is_purchase() & isnotnull("txn_date") & isnotnull("amount")
    )
    band = coalesce(
        *(
            when(col("amount") >= minimum, minimum)
            for minimum in sorted(minimums, reverse=True)
        )
    )
    client_bands = (
        purchases.groupBy(
            *CLIENT, week_start("txn_date").alias("week_start"), band.alias("band")
        )
        .agg(count("*").alias("n_rows"), total("amount").alias("total"))
        # The window and the join share one shuffle. Skew is bounded: a client has at most one row per week and band.
        .repartition(*CLIENT)
        .withColumn(
            "top_band", F.max("band").over(Window.partitionBy(*CLIENT, "week_start"))
        )
    )
    listing_counts = (
        drop_missing_client_codes(read_clients(spark, data_dir))
        .filter(has_contact())
        .groupBy(*CLIENT)
        .agg(
            count("*").alias("n_listings"), count_distinct("investor").alias("n_names")
        )
    )
    weekly_bands = (
        client_bands.join(listing_counts, list(CLIENT))
        .groupBy("week_start", "band")
        .agg(
            F.sum(
                when(col("band") == col("top_band"), col("n_names")).otherwise(0)
            ).alias("n_messages"),
            F.sum(col("n_rows") * col("n_listings")).alias("n_items"),
            total(col("total") * col("n_listings")).alias("total"),
        )
    )
    scenarios = weekly_bands.withColumn("minimum", explode(lit(list(minimums))))
    return scenarios.groupBy(
        "week_start", col("minimum").cast("long").alias("minimum")
    ).agg(
        F.sum(zero_below_minimum("n_messages")).alias("n_messages"),
        F.sum(zero_below_minimum("n_items")).alias("n_items"),
        total(zero_below_minimum("total")).alias("total"),
    )


def split_purchases(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find weeks in which a client's total meets the minimum but no single order does, so no confirmation is sent."""
    # An order that meets the minimum excludes its week, so its exact amount and scheme don't need to be shuffled.
    capped_amount = least("amount", ceil(lit(run.minimum))).cast(AMOUNT_TYPE)
    scheme = when(col("amount") < run.minimum, null_if_blank("scheme"))
    weekly_totals = (
        drop_missing_client_codes(read_settled_purchases(spark, data_dir, run))
        .groupBy(*CLIENT, week_start("txn_date").alias("week_start"))
        .agg(
            count("*").alias("n_orders"),
            total(capped_amount).alias("total"),
            F.max(capped_amount).alias("largest"),
            count_distinct(scheme).alias("n_schemes"),
        )
    )
    return weekly_totals.filter(
        (col("total") >= run.minimum) & (col("largest") < run.minimum)
    )


def top_schemes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, places: int = 5
) -> DataFrame:
    """Return this week's top schemes by inflow for each account and product."""

    def get_latest_in_week(
        df: DataFrame, ref_col: str, filter_week: Callable[[DataFrame, Run], DataFrame]
    ) -> DataFrame:
        # Prefilter before deduplicating: only a key with a delivery in the week can have its latest delivery there.
        candidate_keys = Scratch(spark).keep(
            filter_week(df, run).select("account", ref_col)
        )
        return filter_week(
            deduplicate_deliveries(
                filter_by_cohort(df, candidate_keys, ["account", ref_col]), ref_col
            ),
            run,
        )

    sips = get_latest_in_week(
        read_sips(spark, data_dir, run), "reg_no", trailing_window
    )
    orders = get_latest_in_week(
        read_transactions(spark, data_dir, run), "order_no", purchase_extract
    )
    scheme_totals = (
        union_products(sips, orders)
        .filter((col("amount") > 0) & is_filled("scheme"))
        .groupBy("account", "product", ascii_upper(trim("scheme")).alias("scheme_key"))
        .agg(count("*").alias("n_orders"), total("amount").alias("total"))
    )
    rank_window = Window.partitionBy("account", "product").orderBy(
        desc("total"), "scheme_key"
    )
    top_n = scheme_totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    return top_n.select(
        "account",
        "product",
        col("place").cast("long"),
        "scheme_key",
        "n_orders",
        "total",
    )


def sip_start_reminders(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return clients whose first SIP debit falls in the coming week, with the email and amount for a reminder."""
    sips = deduplicate_deliveries(read_sips(spark, data_dir, run), "reg_no").withColumn(
        "starts", parse_day("start_date")
    )
    is_upcoming = col("starts").between(
        run.day + timedelta(days=1), run.day + timedelta(days=run.days)
    )
    upcoming_starts = (
        add_columns_without_inlining(sips, "starts")
        .filter(col("status").isin(*LIVE_STATUSES) & is_upcoming)
        .groupBy(*CLIENT)
        .agg(
            count("*").alias("n_plans"),
            F.min("starts").alias("first_start"),
            total(parse_amount("installment_amt")).alias("total_instalment"),
        )
    )
    reminders = upcoming_starts.join(
        get_latest_contacts(read_clients(spark, data_dir)), list(CLIENT)
    )
    return reminders.select(
        *INVESTOR_KEYS,
        col("email").alias("to_address"),
        "n_plans",
        "first_start",
        "total_instalment"
    )
