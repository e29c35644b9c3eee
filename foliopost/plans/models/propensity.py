"""Propensity models for repeat purchases and SIP rejections."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    struct,
    to_date,
    when,
)

from foliopost.functions.amounts import parse_amount
from foliopost.functions.dates import timestamp_ntz_literal, parse_day
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import CLIENT, drop_missing_client_codes
from foliopost.operators.selection import is_purchase, deduplicate_deliveries
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.scratch import Scratch
from foliopost.sources.feed import read_clients, read_sips, read_transactions

HORIZON_DAYS = 14

# Thresholds for days of notice before the first debit. Each yields a binary feature: notice is below the threshold.
NOTICE_LIMITS = (4, 7, 10, 14, 21)

# Prior weight, in number of SIPs, used to smooth each account's rejection rate towards the global rate.
PRIOR_PLANS = 50


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each client's predicted probability of a large purchase, with the actual outcome.

    The prediction window is the two weeks from the start of the lookback window. The model is trained with a cutoff
    two weeks earlier, so no data from the prediction window leaks into the scores.
    """
    cutoff = run.start.date()
    training_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    purchase_amount = when(is_purchase(run) & (col("amount") > 0), col("amount"))
    transactions = read_transactions(spark, data_dir, run).select(
        *CLIENT,
        to_date("received_at").alias("day"),
        purchase_amount.alias("bought"),
        (purchase_amount >= run.minimum).alias("is_large"),
    )
    first_day = (
        transactions.filter(col("day") < training_cutoff).agg(F.min("day")).first()[0]
        or training_cutoff
    )

    # Union in the client list as rows with a null day, to keep clients with no history and avoid a join.
    listed_clients = read_clients(spark, data_dir).select(
        *CLIENT, lit(True).alias("is_listed")
    )
    client_features = Scratch(spark).keep(
        drop_missing_client_codes(
            transactions.unionByName(listed_clients, allowMissingColumns=True)
        )
        .groupBy(*CLIENT)
        .agg(
            bool_or("is_listed").alias("is_listed"),
            _aggregate_purchase_features(first_day, training_cutoff).alias("then"),
            _aggregate_purchase_features(first_day, cutoff).alias("now"),
        )
        .filter("is_listed")
    )
    training_data = client_features.select("then.*")
    probability = fit_logistic_regression(
        training_data,
        [name for name in training_data.columns if name != "bought"],
        "bought",
    )
    return client_features.select(*CLIENT, "now.*").select(
        *CLIENT, probability.alias("probability"), "bought"
    )


def sip_rejection_model(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the rejection probability and actual outcome of each SIP received since two weeks before the run.

    The model is trained on earlier SIPs. Its features are the instalment amount, the notice before the first debit and
    the account's historical rejection rate.
    """
    instalment = parse_amount("installment_amt")
    notice_days = datediff(
        parse_day("start_date"), to_date(coalesce("submitted_at", "received_at"))
    )
    sips = Scratch(spark).keep(
        deduplicate_deliveries(read_sips(spark, data_dir, run), "reg_no").select(
            "account",
            "reg_no",
            when(instalment > 0, log(instalment)).alias("size"),
            notice_days.alias("notice"),
            col("status").eqNullSafe("Rejected").alias("rejected"),
            (
                col("received_at")
                < timestamp_ntz_literal(run.day - timedelta(days=HORIZON_DAYS))
            ).alias("is_known"),
        )
    )
    training_sips = sips.filter("is_known")
    rejected_flag = col("rejected").cast("int")
    global_rate = training_sips.agg(
        (coalesce(F.sum(rejected_flag), lit(0)) + 1) / (count("*") + 2)
    ).first()[0]
    account_stats = training_sips.groupBy("account").agg(
        count("*").alias("n_plans"), F.sum(rejected_flag).alias("n_rejected")
    )

    # Leave-one-out encoding: exclude each training SIP from its account's rate to avoid target leakage.
    training_flag = col("is_known").cast("int")
    rate = (
        col("n_rejected") - training_flag * rejected_flag + PRIOR_PLANS * global_rate
    ) / (col("n_plans") - training_flag + PRIOR_PLANS)
    features = {
        "log_instalment": coalesce("size", lit(0.0)),
        "no_instalment": col("size").isNull(),
        "no_notice": col("notice").isNull(),
        **{
            f"notice_under_{limit}": coalesce(col("notice") < limit, lit(False))
            for limit in NOTICE_LIMITS
        },
        "account_log_odds": log(rate / (1 - rate)),
    }
    sips_with_stats = skew_join(sips, account_stats, ["account"], "left").fillna(
        0, ["n_plans", "n_rejected"]
    )
    sip_features = sips_with_stats.withColumns(features)
    probability = fit_logistic_regression(
        sip_features.filter("is_known"), list(features), "rejected"
    )
    return sip_features.filter(~col("is_known")).select(
        "account", "reg_no", probability.alias("probability"), "rejected"
    )


def fit_logistic_regression(
    training_data: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the feature columns.

    Uses iteratively reweighted least squares, which needs only a few passes over the data. Falls back to the smoothed
    positive rate if either class is missing.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    examples = (
        assembler.transform(training_data)
        .select("features", col(label_col).cast("double").alias("label"))
        .persist()
    )
    try:
        n_rows, n_positive = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if n_positive in (0, n_rows):
            return lit((n_positive + 1) / (n_rows + 2))
        model = GeneralizedLinearRegression(
            family="binomial", regParam=10 / n_rows, tol=1e-4
        ).fit(examples)
    finally:
        examples.unpersist()
    terms = (
        col(name).cast("double") * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 8)


def _aggregate_purchase_features(first_day: date, cutoff: date) -> Column:
    """Aggregate a client's features from before the cutoff, and the ``bought`` label for the horizon starting at it."""
    age_days = datediff(lit(cutoff), "day")
    is_past = age_days > 0
    is_large = col("is_large")
    # Normalize counts per fortnight of history so they are comparable across cutoffs.
    fortnights = max((cutoff - first_day).days / HORIZON_DAYS, 1)
    return struct(
        log1p(count_if(is_past & is_large) / fortnights).alias("large_purchases"),
        log1p(count_if(is_past & col("bought").isNotNull()) / fortnights).alias(
            "purchases"
        ),
        log1p(count_if(is_past) / fortnights).alias("transactions"),
        log1p(count_if(age_days.between(1, HORIZON_DAYS) & is_large)).alias(
            "recent_large_purchases"
        ),
        coalesce(avg(when(is_past, is_large.cast("int"))), lit(0.0)).alias(
            "large_share"
        ),
        (count_if(age_days.between(1 - HORIZON_DAYS, 0) & is_large) > 0).alias(
            "bought"
        ),
    )
