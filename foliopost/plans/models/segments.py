"""Client segmentation by purchase behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, log

from foliopost.functions.amounts import total
from foliopost.operators.joins import CLIENT, drop_missing_client_codes
from foliopost.operators.selection import filter_positive_purchases
from foliopost.sinks.scratch import Scratch
from foliopost.sources.feed import read_transactions


def investor_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster clients with purchases using k-means on standardized log purchase count and log average amount."""
    client_stats = Scratch(spark).keep(
        drop_missing_client_codes(
            filter_positive_purchases(read_transactions(spark, data_dir))
        )
        .groupBy(*CLIENT)
        .agg(count("*").alias("n_purchases"), total("amount").alias("total"))
    )
    # K-means fails unless there are at least two distinct points.
    if len(client_stats.select("n_purchases", "total").distinct().take(2)) < 2:
        return client_stats.withColumn("segment", lit(0).cast("long"))
    features = client_stats.withColumns(
        {"often": log("n_purchases"), "much": log(col("total") / col("n_purchases"))}
    )
    stages = [
        VectorAssembler(inputCols=["often", "much"], outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=n_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"),
    ]
    segmented = Pipeline(stages=stages).fit(features).transform(features)
    return segmented.select(*client_stats.columns, col("segment").cast("long"))
