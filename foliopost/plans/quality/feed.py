"""Data quality checks for unparseable, unconfirmed and outlier feed rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    when,
)

from foliopost.functions.amounts import amount_shape, from_paise, to_paise
from foliopost.functions.dates import (
    SECONDS_PER_WEEK,
    date_shape,
    days,
    timestamp_ntz_literal,
    seconds_between,
)
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import CLIENT, has_contact, drop_missing_client_codes
from foliopost.operators.percentiles import compute_cumulative_counts, percentile
from foliopost.operators.rejects import flag_ineligible_rows
from foliopost.operators.selection import (
    filter_by_min_amount,
    is_dated_in_lookback,
    get_all_time_due_rows,
)
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.scratch import Scratch
from foliopost.sources.feed import read_feed, read_settled_purchases
from foliopost.sources.tables import read_table

# A purchase is an outlier if it is at least OUTLIER_FACTOR times the median of OUTLIER_MIN_HISTORY or more prior ones.
OUTLIER_FACTOR = 10
OUTLIER_MIN_HISTORY = 5


def cell_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's date and amount cells by format, including unparseable values."""

    def classify_formats(
        table: str, classifiers: Mapping[str, Callable[[str], Column]]
    ) -> DataFrame:
        formats = read_table(spark, data_dir, table).withColumns(
            {name: classify(name) for name, classify in classifiers.items()}
        )
        return formats.unpivot(
            ["account", "row_pos"], list(classifiers), "column_name", "shape"
        )

    sip_classifiers = {
        "submission_date": date_shape,
        "start_date": date_shape,
        "installment_amt": amount_shape,
    }
    transaction_classifiers = {
        "transaction_date": date_shape,
        "investment_amt": amount_shape,
    }
    return (
        classify_formats("sip_register", sip_classifiers)
        .unionByName(classify_formats("fund_transactions", transaction_classifiers))
        .groupBy("account", "column_name", "shape")
        .agg(count("*").alias("n_cells"), F.min("row_pos").alias("first_row_pos"))
    )


def confirmation_funnel(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count feed rows by account, product and outcome in the run: ``confirmed`` or the first exclusion reason."""
    feed = read_feed(spark, data_dir, run)
    # Only due rows need a client lookup. Null the other codes so they aggregate to a few rows per account pre-join.
    due_code = when(col("obstacle").isNull(), col("ucc")).alias("ucc")
    counts = (
        flag_ineligible_rows(feed, run)
        .groupBy("account", due_code, "product", "obstacle")
        .count()
    )
    clients = (
        drop_missing_client_codes(feed.clients)
        .groupBy(*CLIENT)
        .agg(bool_or(has_contact()).alias("is_reachable"))
    )
    is_reachable = col("is_reachable")
    lookup_outcome = (
        when(is_reachable.isNull(), "no_client")
        .when(is_reachable, "confirmed")
        .otherwise("no_contact")
    )
    return (
        counts.join(clients, list(CLIENT), "left")
        .groupBy(
            "account", "product", coalesce("obstacle", lookup_outcome).alias("outcome")
        )
        .agg(F.sum("count").alias("n_rows"))
    )


def weekly_window_gaps(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return due rows that a weekly schedule at this run's weekday and time would miss or confirm more than once.

    Once received, a row is selected by every run from its event time until one lookback period later. The number of
    runs is computed arithmetically rather than by enumerating them.
    """
    # Purchases are selected by calendar date, so treat them as occurring at the run's time of day.
    run_time_of_day = timestamp_ntz_literal(run.as_of) - timestamp_ntz_literal(run.day)
    event_at = coalesce(
        "submitted_at", col("event_date").cast("timestamp_ntz") + run_time_of_day
    )
    eligible_from = greatest(event_at, "received_at")
    eligible_until = event_at + days(run.days)
    first_run = -floor(
        seconds_between(eligible_from, timestamp_ntz_literal(run.as_of))
        / SECONDS_PER_WEEK
    )
    last_run = floor(
        seconds_between(timestamp_ntz_literal(run.as_of), eligible_until)
        / SECONDS_PER_WEEK
    )
    n_runs = greatest(last_run - first_run + 1, lit(0)).alias("n_runs")
    due_rows = get_all_time_due_rows(read_feed(spark, data_dir, run), run)
    return due_rows.select(
        "product", "row_pos", "account", "event_date", "received_at", n_runs
    ).filter("n_runs != 1")


def unusual_purchases(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare each purchase due this week with the median of the client's prior purchases to catch mistyped amounts."""
    orders = drop_missing_client_codes(
        read_settled_purchases(spark, data_dir, run)
    ).select(*CLIENT, "order_no", "txn_date", "amount")
    orders = Scratch(spark).keep(orders)
    due_orders = filter_by_min_amount(
        orders.filter(is_dated_in_lookback(run)), run.minimum
    )

    # A client's same-day purchases share a history, so the join repeats an order at most once per lookback day.
    client_day_keys = [*CLIENT, "txn_date"]
    past_orders = orders.select(
        *CLIENT, col("txn_date").alias("earlier_date"), "amount"
    )
    history = skew_join(
        past_orders, due_orders.select(*client_day_keys).distinct(), CLIENT
    ).filter("earlier_date < txn_date")
    medians = (
        compute_cumulative_counts(history, client_day_keys, to_paise("amount"))
        .groupBy(*client_day_keys)
        .agg(
            F.sum("n_rows").alias("n_earlier"),
            from_paise(percentile(50)).alias("usual_amount"),
        )
    )
    is_outlier = (col("n_earlier") >= OUTLIER_MIN_HISTORY) & (
        col("amount") >= col("usual_amount") * OUTLIER_FACTOR
    )
    return (
        skew_join(due_orders, medians, client_day_keys, "left")
        .fillna({"n_earlier": 0})
        .select(
            "account",
            "order_no",
            "ucc",
            "amount",
            "n_earlier",
            "usual_amount",
            is_outlier.alias("is_unusual"),
        )
    )
