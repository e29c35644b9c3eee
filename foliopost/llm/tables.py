"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and any other columns in the files."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the annotated documents, where 1 is good and 0 is bad."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col("quality").alias("label")
    )
