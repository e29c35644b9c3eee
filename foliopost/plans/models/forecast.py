"""Forecast the coming week's message volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, greatest, lit

from foliopost.operators.joins import drop_missing_client_codes
from foliopost.operators.selection import get_all_time_due_rows
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sources.feed import read_feed


def message_volume_forecast(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, weeks: int = 11
) -> DataFrame:
    """Forecast the clients due a confirmation in the run's week, per account and product, by least-squares regression.

    The line is fitted to the preceding calendar weeks, indexed from 0. Weeks without volume count as 0; they
    contribute nothing to either regression sum, so they don't need to be zero-filled.
    """
    first_monday = run.day - timedelta(days=run.day.weekday(), weeks=weeks)
    week_index = floor(datediff("event_date", lit(first_monday)) / 7).alias("week")
    sums = (
        drop_missing_client_codes(
            get_all_time_due_rows(read_feed(spark, data_dir, run), run)
        )
        .select("account", "product", "ucc", week_index)
        .filter(col("week").between(0, weeks - 1))
        .distinct()
        .groupBy("account", "product")
        .agg(count("*").alias("y"), F.sum("week").alias("xy"))
    )
    # Use integer arithmetic until the final division, so a flat trend has a slope of exactly 0.
    sum_x = sum(range(weeks))
    sum_xx = sum(x**2 for x in range(weeks))
    sum_y = col("y")
    sum_xy = col("xy")
    slope_numerator = weeks * sum_xy - sum_x * sum_y
    intercept_numerator = sum_xx * sum_y - sum_x * sum_xy
    denominator = weeks * sum_xx - sum_x**2
    return sums.select(
        "account",
        "product",
        (slope_numerator / denominator).alias("slope"),
        (intercept_numerator / denominator).alias("intercept"),
        (
            greatest(intercept_numerator + weeks * slope_numerator, lit(0))
            / denominator
        ).alias("forecast"),
    )
